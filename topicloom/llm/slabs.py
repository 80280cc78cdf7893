"""Helpers for running Python tasks on chunks: Arrow batches of a few megabytes, regardless of row length."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicloom.cluster import map_batches

CHUNK_BYTES = 2 << 20


def map_chunks(
    df: DataFrame,
    column: str,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func``, which returns the columns of ``schema``, to chunks of about ``size`` bytes of ``column``."""
    return _map_arrow_chunks(df, column, func, StructType.fromDDL(schema), size)


def derive_columns(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace ``column`` with the columns of ``schema``, which ``func`` derives from it, one row per input row.

    Other columns are passed through unless a derived column has the same name.
    """
    derived_schema = StructType.fromDDL(schema)
    df = df.drop(*(name for name in derived_schema.names if name != column))
    passthrough_indices = [
        index for index, name in enumerate(df.columns) if name != column
    ]
    output_schema = StructType(
        [df.schema[index] for index in passthrough_indices] + derived_schema.fields
    )
    return _map_arrow_chunks(
        df,
        column,
        lambda chunk: [
            *chunk.select(passthrough_indices).columns,
            *func(chunk[column]),
        ],
        output_schema,
        size,
    )


def cuts(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split ``sizes`` into balanced index ranges. A range's total may exceed ``limit`` by less than its last item."""
    total = int(sizes.sum())
    target_size = total // (total // limit + 1) + 1
    chunk_ids = (np.cumsum(sizes) - sizes) // target_size
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lookup_sorted(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query value in the sorted ``keys``, or -1 if it is missing."""
    if not len(keys):
        return np.full(len(queries), -1)
    indices = np.minimum(keys.searchsorted(queries), len(keys) - 1)
    return np.where(keys[indices] == queries, indices, -1)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique``, which hashes integers first."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _map_arrow_chunks(
    df: DataFrame, column: str, func: Callable, schema: StructType, size: int
) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length_func = (
                pc.list_value_length
                if pa.types.is_list(batch[column].type)
                else pc.binary_length
            )
            for start, end in cuts(
                length_func(batch[column]).fill_null(0).to_numpy(), size
            ):
                columns = zip(
                    func(batch.slice(start, end - start)),
                    arrow_schema.types,
                    strict=True,
                )
                yield pa.record_batch(
                    [_to_arrow_array(values, dtype) for values, dtype in columns],
                    schema=arrow_schema,
                )

    def process_and_release_memory(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from process_batches(batches)
        # Workers are reused in rotation across tasks, so each would otherwise retain its peak memory allocation.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return map_batches(df, process_and_release_memory, schema)


def _to_arrow_array(values: Sequence, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
