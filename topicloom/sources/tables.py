"""Parquet tables in a data directory, each stored as ``<name>.parquet`` (a single file or a directory of files)."""

import re
from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicloom.cluster import ensure_min_partitions

SCHEMAS = {
    "reviews": (
        "review_id string, user_id string, business_id string, stars int, text string, "
        "posted_at timestamp_ntz, loaded_at timestamp_ntz"
    ),
    "review_lines": "line_id bigint, file_name string, line string",
    "documents": "doc_id bigint, text string",
    "stop_words": "word string",
    "word_tags": "word string, tag string",
    "tagged_sentences": "sentence_id bigint, words array<string>, tags array<string>",
    "param_files": "file_name string, optimizer string, content string",
    "vocabularies": "corpus string, term_index int, term string",
    "model_terms": "model string, term_index int, term string, weights array<double>",
    "run_stats": (
        "run_id bigint, corpus string, optimizer string, alpha double, beta double, k int, iterations int, "
        "vocab_size int, fit_seconds bigint, eval_seconds bigint, train_log_likelihood double, "
        "test_log_perplexity double"
    ),
    "stats_files": "file_id bigint, corpus string, content string",
    "run_topics": "run_id bigint, corpus string, topic int, term_indices array<int>, term_weights array<double>",
}
# Maximum input size per micro-batch, so that a large backlog is processed and committed incrementally.
STREAM_BATCH_BYTES = 256 << 30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a text table with enough partitions to run tokenization on all cores."""
    return ensure_min_partitions(read_table(spark, data_dir, name))


def read_vocabulary(spark: SparkSession, data_dir: str, corpus: str) -> DataFrame:
    """Read the saved vocabulary for one corpus: term_index, term."""
    return (
        read_table(spark, data_dir, "vocabularies")
        .where(col("corpus") == corpus)
        .drop("corpus")
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table as a file stream, including files that are added later."""
    # The file source treats a plain path as a directory; a glob pattern also matches a single file.
    pattern = re.sub(r"([\\*?\[\]{}])", r"\\\1", f"{data_dir}/{name}") + ".{parquet}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", STREAM_BATCH_BYTES)
        .parquet(pattern)
    )


def write_table(
    df: DataFrame,
    output_dir: str,
    name: str,
    partition_by: str | list[str] | None = None,
) -> DataFrame:
    """Write ``df`` as the Parquet table ``name`` in ``output_dir``, and return a DataFrame that reads it back."""
    path = f"{output_dir}/{name}"
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def records_to_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a small set of records, such as one per fit. Keys not in ``schema`` are ignored."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(StructType.fromDDL(schema)))
    )
