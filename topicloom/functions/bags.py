"""Sparse bag-of-words batches and their conversion to padded dense blocks (slabs) for vectorized computation."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Size slabs so that their topic weights fit in the CPU cache and padding overhead stays low.
SLAB_CELLS = 8192
SLAB_PADDING = 1024
# Above this number of topics, the cells per slab are scaled down proportionally.
SLAB_TOPICS = 64


class Bags(NamedTuple):
    """Term counts in CSR format: document ``d`` has sorted ``terms[offsets[d]:offsets[d + 1]]`` and aligned ``counts``."""

    offsets: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @classmethod
    def from_arrow(cls, terms: pa.ListArray, counts: pa.ListArray) -> "Bags":
        offsets = np.append(0, pc.list_value_length(terms).to_numpy().cumsum())
        return cls(offsets, terms.flatten().to_numpy(), counts.flatten().to_numpy())

    def to_arrow(self) -> list[pa.ListArray]:
        offsets = pa.array(self.offsets, pa.int32())
        return [
            pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32()))
            for values in (self.terms, self.counts)
        ]

    @property
    def documents(self) -> int:
        return len(self.offsets) - 1

    @property
    def tokens(self) -> np.ndarray:
        """The number of term occurrences in each document."""
        return np.diff(np.append(0, self.counts.cumsum())[self.offsets])

    def slabs(
        self, rows: np.ndarray | None = None, k: int = 1
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Bucket documents by length and yield dense ``(rows, terms, counts)`` slabs, padded with zero counts.

        Each non-empty document appears in full in exactly one slab. Pass ``rows`` to select a subset of documents.
        """
        lengths = np.diff(self.offsets)
        max_cells = SLAB_CELLS * SLAB_TOPICS // max(k, SLAB_TOPICS)
        rows = np.flatnonzero(lengths) if rows is None else rows[lengths[rows] > 0]
        pending_rows = rows[np.argsort(-lengths[rows], kind="stable")]
        while len(pending_rows):
            width = lengths[pending_rows[0]]
            padding = (
                width - lengths[pending_rows[: max(1, max_cells // width)]]
            ).cumsum()
            slab_rows, pending_rows = np.split(
                pending_rows, [padding.searchsorted(SLAB_PADDING, side="right")]
            )
            valid_mask = np.arange(width) < lengths[slab_rows, None]
            cell_indices = self.offsets[slab_rows, None] + np.arange(width) * valid_mask
            yield slab_rows, self.terms[cell_indices], self.counts[
                cell_indices
            ] * valid_mask


class Occurrences(NamedTuple):
    """The in-vocabulary tokens of a batch in text order: token ``i`` is ``terms[i]``, in document ``rows[i]``."""

    documents: int
    rows: np.ndarray
    terms: np.ndarray

    @classmethod
    def look_up(cls, tokens: pa.ListArray, vocabulary: pa.Array) -> "Occurrences":
        term_ids = pc.index_in(tokens.flatten(), value_set=vocabulary)
        rows = pc.list_parent_indices(tokens).filter(term_ids.is_valid())
        return cls(len(tokens), rows.to_numpy(), term_ids.drop_null().to_numpy())

    @classmethod
    def from_cells(cls, cells: Bags) -> "Occurrences":
        return cls(
            cells.documents,
            np.repeat(np.arange(cells.documents), np.diff(cells.offsets)),
            cells.terms,
        )

    def cells(self) -> Bags:
        """Return one cell per token, in text order, so tokens can be serialized in the count vector format."""
        return Bags(
            self.rows.searchsorted(np.arange(self.documents + 1)),
            self.terms,
            np.ones_like(self.terms),
        )

    def bags(self) -> Bags:
        packed_keys, counts = np.unique(
            self.rows.astype(np.int64) << 32 | self.terms, return_counts=True
        )
        offsets = (packed_keys >> 32).searchsorted(np.arange(self.documents + 1))
        return Bags(
            offsets,
            (packed_keys & 0xFFFFFFFF).astype(np.int32),
            counts.astype(np.int32),
        )

    def halves(self) -> tuple["Occurrences", "Occurrences"]:
        """Split each document's tokens by alternating position: (1st, 3rd, ...) and (2nd, 4th, ...)."""
        is_even_index = (
            np.arange(len(self.rows)) - self.rows.searchsorted(self.rows)
        ) % 2 == 0
        return (
            Occurrences(
                self.documents, self.rows[is_even_index], self.terms[is_even_index]
            ),
            Occurrences(
                self.documents, self.rows[~is_even_index], self.terms[~is_even_index]
            ),
        )


def group_into_lists(
    values: pa.Array, rows: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group values into ``num_lists`` lists, with ``values[i]`` in list ``rows[i]``. ``rows`` must be ascending."""
    return pa.ListArray.from_arrays(
        pa.array(rows.searchsorted(np.arange(num_lists + 1)), pa.int32()), values
    )


def matrix_to_arrow(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        pa.array(np.arange(num_rows + 1) * num_cols, pa.int32()),
        pa.array(matrix.ravel()),
    )
