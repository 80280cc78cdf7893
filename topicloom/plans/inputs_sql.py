"""DuckDB SQL expressions and CTEs for the shared inputs.

Each ``*_sql`` module holds DuckDB reference queries for the jobs in its sibling module. The tests compare the results.
"""

# DuckDB lower-cases one character at a time; the full Unicode rules turn the dotted capital I into two.
LOWER_TEXT = "lower(replace(coalesce(text, ''), chr(304), 'i' || chr(775)))"
TOKENS = f"regexp_extract_all({LOWER_TEXT}, '[a-z0-9_]{{4,}}')"
BUCKET = "(('0x' || substr(md5(review_id), 1, 8))::BIGINT % 100)::INT"
SPLIT = f"CASE WHEN {BUCKET} < 80 THEN 'train' ELSE 'test' END"
SIZE_BUCKET = "('0x' || substr(md5(review_id), 9, 8))::BIGINT % 5"
SIZES = "(VALUES (1), (2), (3), (4), (5)) sizes(size)"
SPLITS = "(VALUES ('train'), ('test')) splits(split)"

PARSED_LINES = r"""
objects AS (
    SELECT line_id, line,
           CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END AS object
    FROM review_lines
),
parsed_lines AS (
    SELECT line_id,
           CASE WHEN regexp_full_match(coalesce(line, ''), '[ \t]*') THEN 'blank'
                WHEN object IS NULL THEN 'malformed'
                WHEN (object ->> '$.review_id') IS NULL THEN 'no_id'
                ELSE 'ok' END AS status,
           object ->> '$.review_id' AS review_id,
           CASE WHEN status = 'ok' THEN object ->> '$.text' END AS text
    FROM objects
)"""

# Requires a "docs" CTE. Defines "words" (one row per token) and "terms" (one row per term occurrence).
_WORDS = f"""
tokens AS (
    SELECT doc, split, size_bucket, unnest(found) AS term, generate_subscripts(found, 1) AS place
    FROM (SELECT *, {TOKENS} AS found FROM docs)
),
words AS MATERIALIZED (
    SELECT tokens.*, tag, stop_words.word IS NULL AS is_kept,
           is_kept AND (tag IS NULL OR contains(tag, 'NN')) AS is_term
    FROM tokens LEFT JOIN stop_words ON stop_words.word = term LEFT JOIN word_tags ON word_tags.word = term
),
terms AS (SELECT * FROM words WHERE is_term)"""

REVIEW_TERMS = f"""
docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, *, {SPLIT} AS split, {SIZE_BUCKET} AS size_bucket FROM reviews
),
{_WORDS}"""

LINE_TERMS = f"""{PARSED_LINES},
docs AS MATERIALIZED (
    SELECT line_id AS doc, *, {SPLIT} AS split, {SIZE_BUCKET} AS size_bucket FROM parsed_lines WHERE status = 'ok'
),
{_WORDS}"""

TRAIN_VOCABULARY = """
train_counts AS (
    SELECT term, count(*) AS term_count, count(DISTINCT doc) AS doc_freq FROM terms WHERE split = 'train' GROUP BY term
),
vocabulary AS MATERIALIZED (
    SELECT (row_number() OVER (ORDER BY term_count DESC, term) - 1)::INT AS term_index, *
    FROM train_counts QUALIFY term_index < 262144
)"""

CLEAN_RUNS = """
runs AS (
    SELECT DISTINCT * REPLACE (
        abs(fit_seconds) AS fit_seconds,
        abs(eval_seconds) AS eval_seconds,
        CASE WHEN isfinite(train_log_likelihood) THEN train_log_likelihood END AS train_log_likelihood,
        CASE WHEN isfinite(test_log_perplexity) THEN test_log_perplexity END AS test_log_perplexity)
    FROM run_stats
)"""
