"""Jobs that build, extend and evaluate vocabularies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from topicloom.cluster import new_shared_path
from topicloom.functions.buckets import TRAIN, assign_split
from topicloom.operators import corpus_profiles, vocabulary
from topicloom.operators.vectors import count_document_terms
from topicloom.plans.inputs import SAVED_CORPUS, read_review_terms, read_review_texts
from topicloom.settings import VOCABULARY_LIMIT
from topicloom.sources.keyed_table import KeyedTable
from topicloom.sources.tables import read_table, read_vocabulary, write_table

COVERAGE_LIMITS = (1_000, 4_000, 16_000, 64_000, VOCABULARY_LIMIT)


def build_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: int = VOCABULARY_LIMIT,
) -> DataFrame:
    """Write the training vocabulary: the most frequent terms and their counts, in a deterministic order."""
    ranked_terms = vocabulary.build_vocabulary(
        read_review_terms(spark, data_dir, split=TRAIN), limit
    )
    return write_table(
        ranked_terms, output_dir or new_shared_path(spark, "vocabulary"), "vocabulary"
    )


def bounded_vocabulary(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1_000,
    min_doc_freq: int = 5,
    max_doc_percent: int = 10,
) -> DataFrame:
    """Build a small training vocabulary, filtered by minimum and maximum document frequency."""
    train_doc_count = (
        read_table(spark, data_dir, "reviews").filter(assign_split() == TRAIN).count()
    )
    max_doc_freq = train_doc_count * max_doc_percent // 100
    return vocabulary.build_vocabulary(
        read_review_terms(spark, data_dir, split=TRAIN),
        limit,
        min_doc_freq,
        max_doc_freq,
    )


def doc_term_counts(
    spark: SparkSession, data_dir: str, corpus: str = SAVED_CORPUS
) -> DataFrame:
    """Count occurrences of each saved vocabulary term per distinct review, in long format."""
    saved_vocab = vocabulary.collect_vocabulary(
        read_vocabulary(spark, data_dir, corpus)
    )
    return count_document_terms(
        read_review_texts(spark, data_dir, "review_id"), saved_vocab
    )


def vocabulary_coverage(
    spark: SparkSession, data_dir: str, limits: Sequence[int] = COVERAGE_LIMITS
) -> DataFrame:
    """Compute train and test token coverage at each vocabulary size limit, to help choose a limit."""
    return corpus_profiles.compute_vocabulary_coverage(
        read_review_terms(spark, data_dir, assign_split().alias("split")), limits
    )


def extend_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    corpus: str = SAVED_CORPUS,
) -> DataFrame:
    """Append new review terms to a saved vocabulary, preserving existing indices so stored topics still decode.

    The result is upserted into the ``extended_vocabulary`` table. Later calls with the same ``output_dir`` extend it.
    """
    path = f"{output_dir or new_shared_path(spark, 'vocabulary')}/extended_vocabulary"
    table = KeyedTable(
        spark,
        path,
        "term",
        "term_index int, term string, term_count bigint, is_new boolean",
    )
    saved_vocab = (
        table.read() if table.exists() else read_vocabulary(spark, data_dir, corpus)
    )
    table.upsert(
        vocabulary.extend_vocabulary(saved_vocab, read_review_terms(spark, data_dir))
    )
    return table.read()


def unigram_baseline_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unigram model perplexity per split, as the baseline that every topic model should beat."""
    return corpus_profiles.compute_unigram_perplexity(
        read_review_terms(spark, data_dir, assign_split().alias("split"))
    )
