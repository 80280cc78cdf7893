"""Five nested corpus sizes for scaling experiments, and cheap approximate corpus statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from topicloom.cluster import new_shared_path
from topicloom.functions.buckets import min_corpus_size, assign_split
from topicloom.operators import corpus_profiles, sketches
from topicloom.plans.inputs import read_review_terms, read_review_texts
from topicloom.sources.corpus_sizes import read_sized_corpora, write_sized_corpora


def write_corpus_sizes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write five nested JSON-lines corpora to ``sizes/size=<n>``, then read them back and summarize each."""
    output_dir = output_dir or new_shared_path(spark, "sizes")
    write_sized_corpora(read_review_texts(spark, data_dir, "review_id"), output_dir)
    return corpus_profiles.summarize_written_sizes(
        read_sized_corpora(spark, output_dir)
    )


def corpus_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the document count, training token count and vocabulary size at each nested corpus size."""
    columns = assign_split().alias("split"), min_corpus_size().alias("smallest_size")
    return corpus_profiles.profile_corpus_sizes(
        read_review_terms(spark, data_dir, *columns)
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct term count at each corpus size, to see when it exceeds the vocabulary limit."""
    return sketches.estimate_vocabulary_growth(
        read_review_terms(spark, data_dir, min_corpus_size().alias("smallest_size"))
    )


def approx_frequent_terms(
    spark: SparkSession, data_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Find stop word candidates: terms that make up approximately ``min_share`` or more of all tokens."""
    return sketches.find_frequent_terms(read_review_terms(spark, data_dir), min_share)


def approx_document_lengths(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of terms per document, to detect short and very long documents before training."""
    return sketches.compute_length_quantiles(
        read_review_terms(spark, data_dir, assign_split().alias("split")), percentiles
    )
