"""Topic reports for saved models: top terms, coherence and topic alignment between models."""

from pyspark.sql import DataFrame, SparkSession

from topicloom.cluster import new_shared_path
from topicloom.operators import topic_terms
from topicloom.plans.inputs import (
    EM_MODEL,
    ONLINE_MODEL,
    read_token_pattern,
    model_terms,
    read_review_texts,
)
from topicloom.sources.topic_json import read_topics_by_model, write_topics_by_model


def describe_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write each topic's top ten terms as JSON Lines, one directory per model, and return all stored output.

    If ``model`` is set, only that model's directory is overwritten. ``single_file`` writes one file per directory.
    """
    output_dir = output_dir or new_shared_path(spark, "topics")
    write_topics_by_model(
        topic_terms.describe_topics(model_terms(spark, data_dir, model)),
        output_dir,
        single_file,
    )
    return read_topics_by_model(spark, output_dir)


def topic_coherence(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Compute each saved topic's coherence from the co-occurrence of its top terms in the reviews."""
    terms = model_terms(spark, data_dir, model)
    reviews = read_review_texts(spark, data_dir)
    return topic_terms.compute_coherence(
        terms, reviews, pattern=read_token_pattern(spark, model)
    )


def distinctive_topic_terms(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Rank each saved topic's terms by relevance, penalizing corpus frequency so common words do not dominate."""
    terms = model_terms(spark, data_dir, model)
    reviews = read_review_texts(spark, data_dir)
    return topic_terms.find_distinctive_terms(
        terms, reviews, pattern=read_token_pattern(spark, model)
    )


def align_optimizer_topics(
    spark: SparkSession,
    data_dir: str,
    em_model: str = EM_MODEL,
    online_model: str = ONLINE_MODEL,
) -> DataFrame:
    """Compute pairwise topic distances between saved EM and online models, and find the closest matching."""
    pairs = topic_terms.align_topics(
        model_terms(spark, data_dir, em_model),
        model_terms(spark, data_dir, online_model),
    )
    return pairs.withColumnsRenamed(
        {"left_topic": "em_topic", "right_topic": "online_topic"}
    )
