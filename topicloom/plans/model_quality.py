"""Evaluation of saved models on the current reviews. Lower perplexity is better."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from topicloom.functions.buckets import TEST, assign_split
from topicloom.operators import evaluation
from topicloom.plans.inputs import (
    EM_MODEL,
    ONLINE_MODEL,
    model_terms,
    read_review_texts,
    load_saved_model,
)
from topicloom.settings import ONLINE
from topicloom.sources.tables import read_table

# Maximum number of models a task holds in memory at once when comparing models.
MODELS_PER_PASS = 4


def map_log_likelihood(
    spark: SparkSession, data_dir: str, model: str = EM_MODEL
) -> DataFrame:
    """Compute a saved EM model's log likelihood and log perplexity on the train and test splits."""
    topic_model = load_saved_model(spark, data_dir, model)
    return evaluation.likelihood_by_split(
        read_review_texts(spark, data_dir, assign_split().alias("split")), topic_model
    )


def variational_log_perplexity(
    spark: SparkSession, data_dir: str, model: str = ONLINE_MODEL
) -> DataFrame:
    """Compute a saved online model's variational bound and log perplexity on the train and test splits."""
    topic_model = load_saved_model(spark, data_dir, model, ONLINE)
    return evaluation.bound_by_split(
        read_review_texts(spark, data_dir, assign_split().alias("split")), topic_model
    )


def heldout_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document-completion perplexity for all saved models.

    Half of each test review is predicted from the other half, so the metric favours neither optimizer.
    """
    test_reviews = read_review_texts(spark, data_dir, split=TEST)
    model_names = [
        row.model
        for row in model_terms(spark, data_dir).select("model").distinct().collect()
    ]
    batch_results = []
    for start in range(0, len(model_names), MODELS_PER_PASS):
        models = {
            name: load_saved_model(spark, data_dir, name)
            for name in model_names[start : start + MODELS_PER_PASS]
        }
        batch_results.append(evaluation.heldout_perplexities(test_reviews, models))
    return reduce(DataFrame.union, batch_results)


def sampled_log_perplexity(
    spark: SparkSession, data_dir: str, model: str = EM_MODEL
) -> DataFrame:
    """Estimate a saved EM model's log perplexity for routine checks, sampling at most 10% of a large corpus."""
    topic_model = load_saved_model(spark, data_dir, model)
    return evaluation.sampled_log_perplexity(
        read_table(spark, data_dir, "reviews"), topic_model
    )
