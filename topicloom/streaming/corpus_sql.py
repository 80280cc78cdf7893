"""DuckDB SQL for the expected output of the corpus streams after they have processed the whole input table."""

from topicloom.plans.inputs_sql import LINE_TERMS, REVIEW_TERMS, TRAIN_VOCABULARY

STREAM_REVIEW_INGEST = f"""
WITH {LINE_TERMS}
SELECT line_id, review_id, docs.split, coalesce(list(term ORDER BY place) FILTER (is_term), []) AS terms
FROM docs LEFT JOIN terms USING (doc)
GROUP BY line_id, review_id, docs.split"""

STREAM_TERM_COUNTS = (
    f"WITH {REVIEW_TERMS}, {TRAIN_VOCABULARY} SELECT * FROM train_counts"
)

STREAM_VOCABULARY_DRIFT = f"""
WITH {REVIEW_TERMS},
firsts AS (SELECT * FROM docs WHERE posted_at IS NOT NULL QUALIFY doc = min(doc) OVER (PARTITION BY review_id)),
saved AS (SELECT term, term_index FROM vocabularies WHERE corpus = '5G')
SELECT date_trunc('week', posted_at)::DATE AS week_start,
       count(DISTINCT doc) AS reviews,
       count(DISTINCT doc) FILTER (loaded_at > posted_at + INTERVAL 168 HOURS) AS late_reviews,
       count(term) AS tokens,
       count(term) - count(term_index) AS unknown_tokens,
       unknown_tokens / nullif(count(term), 0) AS unknown_rate
FROM firsts LEFT JOIN terms USING (doc) LEFT JOIN saved USING (term)
GROUP BY week_start"""
