"""Slab serialization: each table row holds a few hundred documents of similar length as binary arrays.

EM transfers every document to Python on each iteration. Binary columns need only a byte copy, whereas array columns
would be converted element by element.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from topicloom.functions.bags import Bags

# A slab is keyed by task ID and slab ID. Its documents' topic mixtures are stored separately under the same key.
SLAB_KEY = ["task", "slab"]
SLAB_SCHEMA = pa.schema(
    {"documents": pa.int32(), "terms": pa.binary(), "counts": pa.binary()}
)
MIX_SCHEMA = pa.schema({"task": pa.int32(), "slab": pa.int64(), "mixes": pa.binary()})
# Large binary rows gain nothing from dictionary encoding or column statistics. Small row groups limit reader memory.
SLAB_WRITE_OPTIONS = {
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
    "parquet.block.size": 16 << 20,
    # Row sizes vary widely, so check the size after every row. Otherwise a row group can far exceed its limit.
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}
# Partitions up to this size are cached in memory. Larger ones are cached on local disk to avoid heap pressure.
MAX_HEAP_BYTES = 32 << 20


def pack_slabs(vectors_df: DataFrame) -> DataFrame:
    """Pack count vectors into slabs without a shuffle. Counts use the smallest dtype that fits the slab's maximum."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slabs = [
                {
                    "documents": len(rows),
                    "terms": terms.astype(np.int32).tobytes(),
                    "counts": counts.astype(np.min_scalar_type(counts.max())).tobytes(),
                }
                for rows, terms, counts in Bags.from_arrow(
                    batch["term_indices"], batch["term_counts"]
                ).slabs()
            ]
            yield pa.RecordBatch.from_pylist(slabs, SLAB_SCHEMA)

    slabs_df = vectors_df.mapInArrow(pack_partition, from_arrow_schema(SLAB_SCHEMA))
    return slabs_df.withColumns(
        {"task": spark_partition_id(), "slab": monotonically_increasing_id()}
    )


def load_and_cache_slabs(
    spark: SparkSession, path: str, tasks: int, cells: int
) -> DataFrame:
    """Load and cache slabs, partitioned by task and sorted so that every fit reads them in the same order.

    Uses a separate session with adaptive query execution disabled, since AQE would run three jobs per iteration.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", tasks)
    schema = from_arrow_schema(SLAB_SCHEMA).add("task", "integer").add("slab", "long")
    slabs_df = session.read.schema(schema).parquet(path)
    # Estimate five bytes per cell: four for the term ID and usually one for the count.
    return (
        slabs_df.repartitionById(tasks, "task")
        .sortWithinPartitions(*SLAB_KEY)
        .persist(choose_storage_level(5 * cells / tasks))
    )


def choose_storage_level(partition_bytes: float) -> StorageLevel:
    return (
        StorageLevel.MEMORY_AND_DISK_DESER
        if partition_bytes <= MAX_HEAP_BYTES
        else StorageLevel.DISK_ONLY
    )


def decode_slab(
    documents: int, terms: bytes, counts: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a slab into its ``(terms, counts)`` arrays."""
    term_ids = np.frombuffer(terms, np.int32).reshape(documents, -1)
    return term_ids, np.frombuffer(counts, f"u{len(counts) // term_ids.size}").reshape(
        term_ids.shape
    )


def unpack_slabs(
    batch: pa.RecordBatch, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(terms, counts, mixes)`` per row. Null mixtures, as before the first iteration, default to uniform."""
    for num_docs, terms, counts, mixes in zip(
        *batch.select([*SLAB_SCHEMA.names, "mixes"]).columns
    ):
        terms, counts = decode_slab(
            num_docs.as_py(), terms.as_buffer(), counts.as_buffer()
        )
        mixes = (
            np.frombuffer(mixes.as_buffer())
            if mixes.is_valid
            else np.full(len(terms) * k, 1 / k)
        )
        yield terms, counts, mixes.reshape(-1, k)


def max_terms_per_partition(slabs_df: DataFrame, vocab_size: int) -> int:
    """Return the maximum number of distinct terms in any partition of the slabs."""

    def count_distinct_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(vocab_size, bool)
        for terms in (terms for batch in batches for terms in batch["terms"]):
            seen[np.frombuffer(terms.as_buffer(), np.int32)] = True
        yield pa.record_batch({"terms": [int(seen.sum())]})

    return (
        slabs_df.select("terms")
        .mapInArrow(count_distinct_terms, "terms bigint")
        .agg(F.max("terms"))
        .collect()[0][0]
        or 0
    )
