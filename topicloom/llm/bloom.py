"""A Bloom filter over 64-bit hashes, used to drop most non-matching rows before a join.

There are no false negatives. The filter size is capped, so exceeding its capacity only raises the false positive rate.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from topicloom.llm.slabs import map_chunks

MAX_CELLS = 1 << 22
_ROWS_PER_CELL = 6
_BITS_PER_ROW = 4


def build_filter(
    df: DataFrame,
    rows: int,
    column: str,
    hash_fn: Callable[[pa.RecordBatch], np.ndarray],
) -> np.ndarray:
    """Build a filter of 64-bit cells, sized for ``rows`` rows, by applying ``hash_fn`` to chunks of ``column``."""
    cells = np.zeros(min(rows // _ROWS_PER_CELL + 1, MAX_CELLS), np.int64)
    size = len(cells)
    masks_df = map_chunks(
        df,
        column,
        lambda chunk: _get_cells_and_masks(hash_fn(chunk), size),
        "cell int, bits bigint",
    )
    cell_indices, masks = masks_df.groupBy("cell").agg(bit_or("bits")).toArrow().columns
    cells[cell_indices.to_numpy()] = masks.to_numpy()
    return cells


def might_contain(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    cell_indices, masks = _get_cells_and_masks(hashes, len(cells))
    return cells[cell_indices] & masks == masks


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Map 64-bit integers to well-distributed hashes using the SplitMix64 finalizer."""
    values = values.view(np.uint64)
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def _get_cells_and_masks(
    hashes: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell index and bitmask for each hash."""
    masks = np.zeros(len(hashes), np.uint64)
    for i in range(_BITS_PER_ROW):
        masks |= np.uint64(1) << (hashes >> 6 * i & 63)
    return ((hashes >> 32) * size >> 32).astype(np.int32), masks.view(np.int64)
