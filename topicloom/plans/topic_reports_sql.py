"""DuckDB SQL equivalents of the topic reports for saved models."""

from topicloom.plans.inputs_sql import REVIEW_TERMS

_WEIGHTS = """
ranked AS (
    SELECT *, weight / sum(weight) OVER (PARTITION BY model, topic) AS probability,
           row_number() OVER (PARTITION BY model, topic ORDER BY weight DESC, term_index) AS by_weight
    FROM (SELECT model, term_index, term, unnest(weights) AS weight, (generate_subscripts(weights, 1) - 1)::INT AS topic
          FROM model_terms)
),
top_terms AS (SELECT * FROM ranked WHERE by_weight <= 10)"""

DESCRIBE_TOPICS = f"""
WITH {_WEIGHTS}
SELECT model, topic, list(term_index ORDER BY by_weight) AS term_indices,
       list(probability ORDER BY by_weight) AS term_weights, list(term ORDER BY by_weight) AS term_words
FROM top_terms GROUP BY model, topic"""

TOPIC_COHERENCE = f"""
WITH {REVIEW_TERMS}, {_WEIGHTS},
holders AS (SELECT term, list(DISTINCT doc) AS held_by FROM tokens GROUP BY term),
held AS (
    SELECT model, topic, by_weight, coalesce(held_by, []) AS held_by FROM top_terms LEFT JOIN holders USING (term)
),
pairs AS (
    SELECT model, topic, len(a.held_by) AS da, len(b.held_by) AS db, len(list_intersect(a.held_by, b.held_by)) AS dab,
           (SELECT count(*) FROM reviews) AS n
    FROM held a JOIN held b USING (model, topic) WHERE a.by_weight < b.by_weight
),
scores AS (
    SELECT model, topic, sum(CASE WHEN da > 0 THEN ln((dab + 1) / da) END) AS umass,
           avg(CASE WHEN dab = 0 THEN -1 WHEN dab = n THEN 1 ELSE ln(n * dab / (da * db)) / ln(n / dab) END) AS npmi
    FROM pairs GROUP BY model, topic
)
SELECT model, topic, coalesce(umass, 0) AS umass, npmi, (count(*) FILTER (held_by = []))::INT AS unseen_terms
FROM held LEFT JOIN scores USING (model, topic) GROUP BY ALL"""

DISTINCTIVE_TOPIC_TERMS = f"""
WITH {REVIEW_TERMS}, {_WEIGHTS},
counts AS (SELECT term, count(*) AS term_count FROM tokens GROUP BY term),
scored AS (
    SELECT *, ln(probability) - 0.4 * ln(term_count / sum(term_count) OVER (PARTITION BY model, topic)) AS relevance
    FROM ranked JOIN counts USING (term)
)
SELECT model, topic, row_number() OVER (PARTITION BY model, topic ORDER BY relevance DESC, term_index)::INT AS rank,
       term, term_count, relevance
FROM scored QUALIFY rank <= 10"""
