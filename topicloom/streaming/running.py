"""Helpers to run streaming queries and protect stateful operators from skew caused by heavily duplicated reviews."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from topicloom.sources import files

# The state has one entry per review or term, too many for the JVM heap. Session settings override these defaults.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with the RocksDB state store defaults. The query keeps them; the session config is restored."""
    unset_keys = [
        key for key in STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_CONFIG[key])
    try:
        return writer.start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str, table: str
) -> None:
    """Update ``table`` with all data that has arrived since its checkpoint in ``checkpoints/<table>``, then stop.

    Tables skip batch IDs they have already committed. A query with a new checkpoint restarts at batch 0 and would lose
    its first batches, so the table records its query ID and rejects any other.
    """
    checkpoint_dir = f"{output_dir}/checkpoints/{table}"
    owner_path = f"{output_dir}/{table}/_stream.json"
    owner = files.read_json(spark, owner_path)
    if owner and owner["id"] != (
        files.read_json(spark, f"{checkpoint_dir}/metadata") or {}
    ).get("id"):
        raise ValueError(
            f"{output_dir}/{table} was written from another checkpoint; restore it, or use a new folder"
        )
    query = start(
        spark,
        writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True),
    )
    try:
        if not owner:
            files.write_json(spark, owner_path, {"id": str(query.id)})
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by key across its entire history, without a watermark.

    Streaming ``dropDuplicates`` shuffles all rows for a key to one task, so deduplicate locally first to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch[key].dictionary_encode("encode").indices, return_index=True
            )
            yield batch.take(first_indices)

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])
