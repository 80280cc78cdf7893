"""DuckDB SQL equivalents of the run history reports."""

from topicloom.plans.inputs_sql import CLEAN_RUNS, REVIEW_TERMS

_LISTS = """
lists AS (SELECT *, list_distinct(term_indices) AS members FROM (SELECT DISTINCT * FROM run_topics)),
entries AS (
    SELECT listed.*, term
    FROM (SELECT run_id, topic, corpus, unnest(term_indices) AS term_index,
                 generate_subscripts(term_indices, 1) AS place
          FROM lists) listed
    LEFT JOIN vocabularies USING (corpus, term_index)
)"""

COMPARE_OPTIMIZERS = f"""
WITH {CLEAN_RUNS},
sides AS (
    SELECT corpus, k, iterations, optimizer, count(*) AS n, avg(fit_seconds) AS took, min(test_log_perplexity) AS best
    FROM runs GROUP BY ALL
)
SELECT corpus, k, iterations, em.n AS em_runs, online.n AS online_runs,
       em.took AS em_seconds, online.took AS online_seconds, em.best AS em_best, online.best AS online_best,
       online.took / nullif(em.took, 0) AS time_ratio,
       ['EM', 'tie', 'Online'][2 + sign(em.took - online.took)] AS faster,
       ['EM', 'tie', 'Online'][2 + sign(em.best - online.best)] AS better
FROM sides em JOIN sides online USING (corpus, k, iterations)
WHERE em.optimizer = 'EM' AND online.optimizer = 'Online'"""

BEST_RUNS = f"""
WITH {CLEAN_RUNS}
SELECT corpus, optimizer,
       row_number() OVER (PARTITION BY corpus, optimizer
                          ORDER BY test_log_perplexity, fit_seconds NULLS LAST, run_id)::INT AS rank,
       run_id, alpha, beta, k, iterations, fit_seconds, test_log_perplexity
FROM runs WHERE test_log_perplexity IS NOT NULL
QUALIFY rank <= 3"""

CONVERGENCE_POINTS = f"""
WITH {CLEAN_RUNS},
points AS (
    SELECT corpus, optimizer, k, iterations, count(*) AS runs,
           avg(test_log_perplexity) AS mean_log_perplexity, avg(fit_seconds) AS mean_seconds
    FROM runs WHERE test_log_perplexity IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (best),
       mean_log_perplexity / nullif(lag(mean_log_perplexity) OVER (curve ORDER BY iterations), 0) AS ratio_to_previous,
       min(iterations) FILTER (mean_log_perplexity - best <= 0.01 * abs(best)) OVER curve AS enough_iterations
FROM (SELECT *, min(mean_log_perplexity) OVER (PARTITION BY corpus, optimizer, k) AS best FROM points)
WINDOW curve AS (PARTITION BY corpus, optimizer, k)"""

TIME_PER_ITERATION = f"""
WITH {CLEAN_RUNS}
SELECT corpus, optimizer, k, count(*) AS runs,
       CASE WHEN count(DISTINCT iterations) > 1 THEN regr_slope(fit_seconds, iterations) END AS seconds_per_iteration,
       avg(fit_seconds) - seconds_per_iteration * avg(iterations) AS setup_seconds,
       avg(eval_seconds) AS mean_eval_seconds
FROM runs WHERE fit_seconds IS NOT NULL
GROUP BY corpus, optimizer, k"""

TIME_QUALITY_FRONTIER = f"""
WITH {CLEAN_RUNS}
SELECT run_id, corpus, optimizer, k, iterations, fit_seconds, test_log_perplexity
FROM runs run
WHERE fit_seconds IS NOT NULL AND test_log_perplexity IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM runs other
    WHERE other.corpus = run.corpus
      AND other.fit_seconds <= run.fit_seconds AND other.test_log_perplexity <= run.test_log_perplexity
      AND (other.fit_seconds < run.fit_seconds OR other.test_log_perplexity < run.test_log_perplexity))"""

CHECK_TOPIC_OUTPUT = f"""
WITH {_LISTS},
copies AS (SELECT run_id, topic, count(*) AS copies FROM run_topics GROUP BY ALL),
unknown AS (SELECT DISTINCT run_id, topic, true AS has_unknown FROM entries WHERE term IS NULL),
expected AS (SELECT DISTINCT run_id, k FROM run_stats),
checked AS (
    SELECT *,
           len(list_filter(term_weights, lambda w, i: w <= 0 OR (i > 1 AND w > term_weights[i - 1]))) > 0 AS disordered
    FROM lists JOIN copies USING (run_id, topic)
    LEFT JOIN unknown USING (run_id, topic)
    LEFT JOIN expected USING (run_id)
)
SELECT run_id, count(*)::INT AS topics, sum(copies - 1)::INT AS repeated_rows, k AS expected_k,
       (k - count(*) FILTER (topic >= 0 AND topic < k))::INT AS missing_topics,
       (count(*) FILTER (len(term_indices) <> 10))::INT AS bad_length,
       (count(*) FILTER (disordered OR list_sum(term_weights) > 1.000001))::INT AS bad_weights,
       (count(*) FILTER (has_unknown OR len(members) < len(term_indices)))::INT AS bad_indices,
       coalesce(k = topics AND missing_topics + repeated_rows + bad_length + bad_weights + bad_indices = 0, false) AS ok
FROM checked GROUP BY run_id, k"""

DECODE_TERM_INDICES = f"""
WITH {_LISTS}
SELECT run_id, topic,
       coalesce(list(term ORDER BY place) FILTER (place IS NOT NULL), []) AS term_words,
       (count(place) - count(term))::INT AS unknown,
       coalesce(array_to_string((list(term ORDER BY place) FILTER (term IS NOT NULL))[1:3], ' '), '') AS label
FROM lists LEFT JOIN entries USING (run_id, topic)
GROUP BY run_id, topic"""

TOPIC_DIVERSITY = f"""
WITH {_LISTS}
SELECT run_id, count(*)::INT AS topics, sum(len(members))::INT AS listed_terms,
       list_unique(flatten(list(members)))::INT AS distinct_terms,
       distinct_terms / nullif(listed_terms, 0) AS diversity,
       (SELECT max(len(list_intersect(a.members, b.members)))::INT
        FROM lists a JOIN lists b USING (run_id) WHERE a.run_id = run.run_id AND a.topic < b.topic) AS max_overlap
FROM lists run GROUP BY run_id"""

TOPIC_STABILITY = f"""
WITH {_LISTS},
links AS (
    SELECT run_id, lag(run_id) OVER (PARTITION BY corpus ORDER BY run_id) AS previous_run_id
    FROM (SELECT DISTINCT corpus, run_id FROM lists)
)
SELECT later.run_id, later.topic, previous_run_id, earlier.topic AS previous_topic,
       CASE WHEN previous_run_id IS NOT NULL
            THEN len(list_intersect(later.members, earlier.members))
                 / greatest(list_unique(later.members || earlier.members), 1) END AS jaccard
FROM lists later JOIN links USING (run_id) LEFT JOIN lists earlier ON earlier.run_id = previous_run_id
QUALIFY row_number() OVER (PARTITION BY later.run_id, later.topic ORDER BY jaccard DESC, earlier.topic) = 1"""

GENERIC_TOPIC_TERMS = f"""
WITH {_LISTS},
firsts AS (SELECT corpus, term, run_id, topic, min(place) AS place FROM entries WHERE term IS NOT NULL GROUP BY ALL),
corpora AS (SELECT corpus, count(*) AS all_lists FROM lists GROUP BY corpus)
SELECT corpus, term, count(*) AS lists, count(DISTINCT run_id) AS runs, count(*) / all_lists AS list_share,
       avg(place) AS mean_position
FROM firsts JOIN corpora USING (corpus)
GROUP BY corpus, term, all_lists
HAVING 10 * count(*) >= all_lists"""

SQL_TOPIC_MENTIONS = f"""
WITH {REVIEW_TERMS},
counts AS (
    SELECT term, count(*) AS n FROM terms WHERE doc IN (SELECT min(doc) FROM docs GROUP BY review_id) GROUP BY term
),
lists AS ({DECODE_TERM_INDICES})
SELECT run_id, topic, term_words,
       coalesce(sum(n), 0)::BIGINT AS mentions, (len(list_distinct(term_words)) - count(n))::INT AS unseen_words
FROM lists LEFT JOIN counts ON list_contains(term_words, term)
GROUP BY run_id, topic, term_words"""
