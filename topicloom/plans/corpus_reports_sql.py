"""DuckDB reference queries for the exact corpus reports."""

from topicloom.plans.inputs_sql import REVIEW_TERMS, SIZE_BUCKET, SIZES

WRITE_CORPUS_SIZES = f"""
SELECT size, count(review_id) AS documents, count(DISTINCT review_id) AS distinct_reviews,
       count(review_id) - count(text) AS null_texts, coalesce(sum(strlen(text)), 0)::BIGINT AS text_bytes,
       min(review_id) AS first_id, max(review_id) AS last_id
FROM {SIZES} LEFT JOIN reviews ON {SIZE_BUCKET} < size
GROUP BY size"""

CORPUS_SIZE_PROFILE = f"""
WITH {REVIEW_TERMS}
SELECT size, count(DISTINCT docs.doc) AS documents,
       count(DISTINCT docs.doc) FILTER (docs.split = 'train') AS train_documents,
       count(term) AS train_tokens, count(DISTINCT term) AS distinct_terms,
       least(distinct_terms, 262144)::INT AS vocab_size
FROM {SIZES}
LEFT JOIN docs ON docs.size_bucket < size
LEFT JOIN (SELECT doc, term FROM terms WHERE split = 'train') train ON train.doc = docs.doc
GROUP BY size"""
