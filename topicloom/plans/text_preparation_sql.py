"""DuckDB SQL equivalents of the text preprocessing jobs."""

from topicloom.plans.inputs_sql import (
    BUCKET,
    LOWER_TEXT,
    REVIEW_TERMS,
    SPLIT,
    SPLITS,
    TOKENS,
)

TOKENIZE_REVIEWS = f"SELECT review_id, {TOKENS} AS tokens FROM reviews"

TOKENIZE_UNICODE_DOCUMENTS = rf"""
SELECT doc_id, regexp_extract_all({LOWER_TEXT}, '[\pL\pN_]{{4,}}') AS tokens, len({TOKENS})::INT AS ascii_tokens
FROM documents"""

REMOVE_STOP_WORDS = f"""
WITH {REVIEW_TERMS}
SELECT review_id,
       coalesce(list(term ORDER BY place) FILTER (is_kept), []) AS kept,
       (count(*) FILTER (NOT is_kept))::INT AS removed
FROM docs LEFT JOIN words USING (doc)
GROUP BY doc, review_id"""

KEEP_NOUNS = f"""
WITH {REVIEW_TERMS}
SELECT review_id,
       coalesce(list(term ORDER BY place) FILTER (is_term), []) AS nouns,
       (count(*) FILTER (is_kept AND NOT is_term))::INT AS dropped,
       (count(*) FILTER (is_term AND tag IS NULL))::INT AS unlisted
FROM docs LEFT JOIN words USING (doc)
GROUP BY doc, review_id"""

NOUN_RULE_ACCURACY = """
WITH occurrences AS (
    SELECT unnest(words) AS written, unnest(tags) AS hand_tag FROM tagged_sentences WHERE tags IS NOT NULL
),
judged AS (
    SELECT unnest(['all', if(tag IS NULL, 'unlisted', 'listed')]) AS scope,
           contains(hand_tag, 'NN') AS truly, tag IS NULL OR contains(tag, 'NN') AS by_rule
    FROM occurrences LEFT JOIN word_tags ON word = lower(written)
    WHERE regexp_full_match(lower(written), '[a-z0-9_]{4,}') AND lower(written) NOT IN (SELECT word FROM stop_words)
)
SELECT scope,
       count(*) FILTER (by_rule AND truly) AS true_pos,
       count(*) FILTER (by_rule AND NOT truly) AS false_pos,
       count(*) FILTER (NOT by_rule AND truly) AS false_neg,
       count(*) FILTER (NOT by_rule AND NOT truly) AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS noun_precision,
       true_pos / nullif(true_pos + false_neg, 0) AS noun_recall
FROM (VALUES ('listed'), ('unlisted'), ('all')) scopes(scope) LEFT JOIN judged USING (scope)
GROUP BY scope"""

HANDLE_EMPTY_DOCUMENTS = f"""
WITH {REVIEW_TERMS}
SELECT review_id,
       CASE WHEN text IS NULL THEN 'null_text'
            WHEN count(term) = 0 THEN 'no_tokens'
            WHEN NOT bool_or(is_kept) THEN 'only_stop_words'
            ELSE 'no_nouns' END AS reason,
       if(reason = 'no_nouns', [], ['na']) AS placeholder
FROM docs LEFT JOIN words USING (doc)
GROUP BY doc, review_id, text
HAVING count(*) FILTER (is_term) = 0"""

TRAIN_TEST_SPLIT = (
    f"SELECT review_id, {BUCKET} AS bucket, {SPLIT} AS split FROM reviews"
)

PREPROCESSING_FUNNEL = f"""
WITH {REVIEW_TERMS},
staged AS (
    SELECT 'tokens' AS stage, * FROM words
    UNION ALL SELECT 'no_stop_words', * FROM words WHERE is_kept
    UNION ALL SELECT 'nouns', * FROM words WHERE is_term
),
measured AS (SELECT *, count(*) OVER (PARTITION BY stage, doc) AS length FROM staged),
wanted AS (SELECT split, unnest(['tokens', 'no_stop_words', 'nouns']) AS stage FROM {SPLITS})
SELECT split, stage,
       (SELECT count(*) FROM docs WHERE docs.split = wanted.split) AS documents,
       count(DISTINCT doc) AS nonempty_documents, count(term) AS tokens, count(DISTINCT term) AS distinct_terms,
       coalesce(max(length), 0)::INT AS longest
FROM wanted LEFT JOIN measured USING (split, stage)
GROUP BY split, stage"""
