"""DuckDB SQL equivalents of the vocabulary jobs."""

from topicloom.plans.inputs_sql import REVIEW_TERMS, SPLITS, TOKENS, TRAIN_VOCABULARY

BUILD_VOCABULARY = f"WITH {REVIEW_TERMS}, {TRAIN_VOCABULARY} SELECT * FROM vocabulary"

BOUNDED_VOCABULARY = f"""
WITH {REVIEW_TERMS}, {TRAIN_VOCABULARY}
SELECT (row_number() OVER (ORDER BY term_count DESC, term) - 1)::INT AS term_index, *
FROM train_counts
WHERE doc_freq >= 5 AND 10 * doc_freq <= (SELECT count(*) FROM docs WHERE split = 'train')
QUALIFY term_index < 1000"""

DOC_TERM_COUNTS = f"""
WITH tokens AS (SELECT review_id, unnest({TOKENS}) AS term FROM (SELECT DISTINCT review_id, text FROM reviews))
SELECT review_id, term_index, count(*)::INT AS n
FROM tokens JOIN vocabularies USING (term)
WHERE corpus = '5G'
GROUP BY review_id, term_index"""

VOCABULARY_COVERAGE = f"""
WITH {REVIEW_TERMS}, {TRAIN_VOCABULARY},
limited AS (
    SELECT *, unnest([1000, 4000, 16000, 64000, 262144]) AS size_limit FROM terms LEFT JOIN vocabulary USING (term)
),
judged AS (SELECT *, coalesce(term_index < size_limit, false) AS inside, split = 'test' AS in_test FROM limited)
SELECT size_limit,
       (count(DISTINCT term) FILTER (inside))::INT AS vocab_size,
       count(*) FILTER (inside AND NOT in_test) AS train_tokens,
       count(*) FILTER (inside AND in_test) AS test_tokens,
       test_tokens / nullif(count(*) FILTER (in_test), 0) AS test_coverage,
       count(DISTINCT doc) FILTER (in_test) - count(DISTINCT doc) FILTER (inside AND in_test) AS emptied_test_documents
FROM judged
GROUP BY size_limit"""

EXTEND_VOCABULARY = f"""
WITH {REVIEW_TERMS},
saved AS (SELECT term_index, term FROM vocabularies WHERE corpus = '5G'),
counts AS (SELECT term, count(*) AS term_count FROM terms GROUP BY term)
SELECT term_index, term, coalesce(term_count, 0) AS term_count, false AS is_new FROM saved LEFT JOIN counts USING (term)
UNION ALL
SELECT ((SELECT max(term_index) FROM saved) + row_number() OVER (ORDER BY term_count DESC, term))::INT AS next_index,
       term, term_count, true
FROM counts ANTI JOIN saved USING (term)
QUALIFY next_index < 262144"""

UNIGRAM_BASELINE_PERPLEXITY = f"""
WITH {REVIEW_TERMS}, {TRAIN_VOCABULARY},
model AS (SELECT term, term_count / sum(term_count) OVER () AS probability FROM vocabulary)
SELECT split,
       count(probability) AS tokens,
       count(term) - count(probability) AS unknown_tokens,
       coalesce(sum(ln(probability)), 0) AS log_likelihood,
       -avg(ln(probability)) AS log_perplexity,
       exp(log_perplexity) AS perplexity
FROM {SPLITS} LEFT JOIN terms USING (split) LEFT JOIN model USING (term)
GROUP BY split"""
