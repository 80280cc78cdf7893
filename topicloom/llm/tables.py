"""Read input tables from a data directory and manage intermediate tables on shared storage."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from topicloom.cluster import broadcast_if_small, new_shared_path, scratch_folder
from topicloom.sources.tables import write_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_scratch: ContextVar[str | None] = ContextVar("scratch", default=None)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def store(frame: DataFrame, name: str) -> DataFrame:
    """Materialize ``frame`` as a Parquet table under ``spark.checkpoint.dir`` so that it survives executor loss."""
    return write_table(frame, new_table_path(frame.sparkSession), name)


def new_table_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage. It is deleted when the innermost ``temporary_tables``, if any, exits."""
    scratch_dir = _scratch.get()
    return (
        f"{scratch_dir}/{uuid.uuid4().hex}"
        if scratch_dir
        else new_shared_path(spark, "llm")
    )


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete tables that ``store`` creates in this block on exit. Write out any results before leaving the block."""
    with scratch_folder(spark, "llm") as scratch_dir:
        reset_token = _scratch.set(scratch_dir)
        try:
            yield
        finally:
            _scratch.reset(reset_token)


def null_to_empty(column: str) -> Column:
    return coalesce(col(column), lit(""))


def row_key(*columns: str | Column) -> Column:
    """Build a composite join key from doc_id and a hash of ``columns``. It works even with null or duplicate IDs."""
    return struct(col("doc_id"), xxhash64(*columns).alias("content"))


def exclude_keys(
    docs: DataFrame, key: Column, excluded_keys_df: DataFrame
) -> DataFrame:
    """Anti-join ``docs`` on ``key`` against ``excluded_keys_df``, which should be a materialized single-column table.

    The documents are not shuffled as long as the excluded keys are small enough to broadcast.
    """
    key_name = "_" * max(map(len, docs.columns)) + "key"
    return docs.join(
        broadcast_if_small(excluded_keys_df.toDF(key_name)),
        key == col(key_name),
        "left_anti",
    )
