"""DuckDB SQL equivalent of the count vectorization used by the topic jobs."""

from topicloom.plans.inputs_sql import LINE_TERMS, TRAIN_VOCABULARY

PREPARE_COUNT_VECTORS = f"""
WITH {LINE_TERMS}, {TRAIN_VOCABULARY},
cells AS (SELECT doc, term_index, count(*)::INT AS n FROM terms JOIN vocabulary USING (term) GROUP BY doc, term_index)
SELECT line_id, review_id, split, (SELECT count(*) FROM vocabulary)::INT AS vocab_size,
       coalesce(list(term_index ORDER BY term_index) FILTER (n > 0), []) AS term_indices,
       coalesce(list(n ORDER BY term_index) FILTER (n > 0), []) AS term_counts
FROM docs LEFT JOIN cells USING (doc)
GROUP BY line_id, review_id, split"""
