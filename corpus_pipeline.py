"""Corpus pipeline: quality filtering, near-deduplication, benchmark decontamination, PII masking and tokenization.

Each stage takes a session, the previous stage's output, and the data directory. Its result is checkpointed as Parquet
under ``spark.checkpoint.dir`` and read back, so losing an executor only requires recomputing part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size

from topicloom.cluster import new_shared_path
from topicloom.llm import bpe, decontamination, near_duplicates, pii, quality
from topicloom.llm.queries import load_multilingual_vocabulary
from topicloom.llm.tables import null_to_empty, read_table, temporary_tables
from topicloom.sources.tables import write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null or empty, or that fail the base rules or their language and source thresholds."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest doc_id in each group of documents connected by a five-word shingle similarity of at least 0.8."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, decontamination.split_items(read_table(spark, sf_dir, "benchmark"))
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute n_chars. No rows are dropped."""
    masked_df = pii.mask_personal_data(
        docs, pii.train_tagger(pii.label_by_patterns(docs))
    )
    return masked_df.withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning doc_id, lang, source, token_ids, n_tokens and round_trip.

    ``round_trip`` is true if the token ids decode to the original text. Null text is treated as an empty string.
    """
    texts_df = docs.select(
        "doc_id",
        "lang",
        "source",
        "text",
        sha2(null_to_empty("text"), 256).alias("digest"),
    )
    return bpe.encode_and_decode(texts_df, load_multilingual_vocabulary(spark)).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (sha2("decoded", 256) == col("digest")).alias("round_trip"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("pii_masking", mask_personal_data),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir`` and return the final stage's output.

    Each stage writes its table to ``output_dir``; its temporary tables are removed before the next stage starts.
    """
    output_path = output_dir or new_shared_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_tables(spark):
            docs = write_table(stage(spark, docs, sf_dir), output_path, name)
    return docs
