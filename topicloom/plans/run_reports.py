"""Reports on optimizers, hyperparameters and compute cost, based on past runs' statistics and stored topics."""

from pyspark.sql import DataFrame, SparkSession

from topicloom.operators import run_history, topic_history
from topicloom.operators.sql_functions import (
    register_text_functions,
    register_vocabulary_functions,
)
from topicloom.operators.terms import TermRule
from topicloom.operators.upserts import deduplicate_by_key
from topicloom.plans.inputs import read_review_texts
from topicloom.sources.tables import read_table

# Spark SQL, as a user would write it with this library's functions. Term lists contain only vocabulary words, and
# index_words has validated the vocabulary size, so the counts are broadcast to avoid shuffling the lists by word.
TOPIC_MENTIONS = """
WITH term_counts AS (
    SELECT term, count(*) AS occurrences
    FROM (SELECT text_terms(text) AS terms FROM {reviews}) LATERAL VIEW OUTER explode(terms) AS term
    GROUP BY term
),
word_counts AS (SELECT * FROM term_counts LEFT SEMI JOIN (SELECT /*+ BROADCAST */ term FROM {words}) USING (term)),
lists AS (
    SELECT run_id, topic, index_words(corpus, term_indices) AS term_words
    FROM (SELECT DISTINCT run_id, topic, corpus, term_indices FROM {run_topics})
),
listed AS (SELECT lists.*, word FROM lists LATERAL VIEW OUTER explode(array_distinct(term_words)) AS word)
SELECT /*+ BROADCAST(word_counts) */ run_id, topic, term_words,
       coalesce(sum(occurrences), 0) AS mentions,
       CAST(count(word) - count(occurrences) AS INT) AS unseen_words
FROM listed LEFT JOIN word_counts ON word = term
GROUP BY run_id, topic, term_words
"""


def compare_optimizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare EM and Online on fit time and test perplexity across runs with the same corpus, k and iterations."""
    return run_history.compare_optimizers(read_table(spark, data_dir, "run_stats"))


def best_runs(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return the best runs and their hyperparameters for each corpus and optimizer."""
    return run_history.select_best_runs(read_table(spark, data_dir, "run_stats"), count)


def convergence_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute convergence curves from past runs and the iterations each configuration needs to converge."""
    return run_history.compute_convergence_curves(
        read_table(spark, data_dir, "run_stats")
    )


def time_per_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress fit time on iteration count and report mean evaluation time, for cluster capacity planning."""
    return run_history.estimate_iteration_costs(
        read_table(spark, data_dir, "run_stats")
    )


def time_quality_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs on each corpus's Pareto frontier of fit time and test perplexity."""
    return run_history.find_pareto_frontier(read_table(spark, data_dir, "run_stats"))


def check_topic_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run's stored topics against its statistics and vocabulary to find runs that must be repeated."""
    run_topics = read_table(spark, data_dir, "run_topics")
    run_stats = read_table(spark, data_dir, "run_stats")
    return topic_history.audit_run_topics(
        run_topics, run_stats, read_table(spark, data_dir, "vocabularies")
    )


def decode_term_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each stored topic's term indices into words and a short label, using its corpus's vocabulary."""
    run_topics = read_table(spark, data_dir, "run_topics")
    return topic_history.decode_indices(
        run_topics, read_table(spark, data_dir, "vocabularies")
    )


def sql_topic_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each stored topic's words in the reviews, using the library's Spark SQL functions."""
    register_text_functions(spark, TermRule.from_tables(spark, data_dir))
    vocabularies = read_table(spark, data_dir, "vocabularies")
    run_topics = read_table(spark, data_dir, "run_topics")
    register_vocabulary_functions(spark, vocabularies)
    reviews = deduplicate_by_key(
        read_review_texts(spark, data_dir, "review_id"), "review_id"
    )
    return spark.sql(
        TOPIC_MENTIONS, reviews=reviews, run_topics=run_topics, words=vocabularies
    )


def topic_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's topic diversity: the ratio of distinct to total top terms across its topics."""
    return topic_history.compute_topic_diversity(
        read_table(spark, data_dir, "run_topics")
    )


def topic_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure stability by matching each topic to the most similar one in the previous run on the same corpus."""
    return topic_history.compute_topic_stability(
        read_table(spark, data_dir, "run_topics")
    )


def generic_topic_terms(
    spark: SparkSession, data_dir: str, one_list_in: int = 10
) -> DataFrame:
    """Find words that appear in the top terms of many topics, as candidates for corpus-specific stop words."""
    run_topics = read_table(spark, data_dir, "run_topics")
    return topic_history.find_generic_terms(
        run_topics, read_table(spark, data_dir, "vocabularies"), one_list_in
    )
