"""A BM25 inverted index with batched block-max WAND search (Ding and Suel, SIGIR 2011).

A posting's impact is its BM25 weight divided by the score its entry would get from a query containing all its terms.
One threshold between 0 and 1 therefore works for entries of any length, and a search returns every entry that meets it.

Blocks are ranges of entries shared by all terms. A query skips blocks where the maximum impacts of its terms sum to
less than the threshold, and advances its cursors from pivot to pivot within the remaining blocks.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from topicloom.llm.slabs import cuts, lookup_sorted, lengths_to_offsets, concat_ranges

K1, B = 1.2, 0.75
BLOCK_ENTRIES = 8
# Approximate number of (query, block) pairs whose upper bounds are computed per batch.
_CELLS = 1 << 18
# Floating-point rounding can leave a sum of impacts just below the threshold.
_ROUNDING_TOLERANCE = 1e-9


class CollectionStats(NamedTuple):
    """Collection-wide BM25 statistics, including entries in other indexes."""

    n_entries: int
    n_words: int
    n_holding: np.ndarray  # Document frequency of each term in this index.


class Index(NamedTuple):
    n_entries: int
    postings: np.ndarray  # term * n_entries + entry, ascending
    impacts: np.ndarray
    term_blocks: (
        np.ndarray
    )  # The posting blocks of term t span [term_blocks[t], term_blocks[t + 1]).
    block_starts: (
        np.ndarray
    )  # The postings of block b span [block_starts[b], block_starts[b + 1]).
    block_numbers: np.ndarray  # entry // BLOCK_ENTRIES
    block_maxima: np.ndarray

    @classmethod
    def of(
        cls,
        terms: np.ndarray,
        entries: np.ndarray,
        n_terms: int,
        n_entries: int,
        whole: CollectionStats | None = None,
    ) -> "Index":
        """Build an index from zero-based (term, entry) occurrences. For a shard, pass global stats as ``whole``."""
        postings, tf = np.unique(terms * n_entries + entries, return_counts=True)
        term_ids, entry_ids = np.divmod(postings, max(n_entries, 1))
        entry_lengths = np.bincount(entries, minlength=n_entries)
        whole = whole or CollectionStats(
            n_entries, len(entries), np.bincount(term_ids, minlength=n_terms)
        )
        idf = np.log1p(
            (whole.n_entries - whole.n_holding + 0.5) / (whole.n_holding + 0.5)
        )
        length_norm = K1 * (
            1
            - B
            + B * entry_lengths[entry_ids] * whole.n_entries / max(whole.n_words, 1)
        )
        weights = idf[term_ids] * tf * (K1 + 1) / (tf + length_norm)
        impacts = weights / np.bincount(entry_ids, weights)[entry_ids]

        blocks = entry_ids // BLOCK_ENTRIES
        starts = np.flatnonzero(np.diff(term_ids * n_entries + blocks, prepend=-1))
        term_blocks = lengths_to_offsets(
            np.bincount(term_ids[starts], minlength=n_terms)
        )
        maxima = np.maximum.reduceat(impacts, starts)
        return cls(
            n_entries,
            postings,
            impacts,
            term_blocks,
            np.append(starts, len(postings)),
            blocks[starts],
            maxima,
        )

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (query, entry, score) for scores >= ``threshold``. Input pairs must be distinct and sorted by query."""
        n_blocks = self.n_entries // BLOCK_ENTRIES + 1
        blocks_per_term = np.diff(self.term_blocks)
        offsets = lengths_to_offsets(np.bincount(queries))
        query_costs = (
            np.bincount(queries, blocks_per_term[terms]).astype(np.int64) + n_blocks
        )
        for start, end in cuts(query_costs, _CELLS):
            batch = slice(offsets[start], offsets[end])
            counts = blocks_per_term[terms[batch]]
            blocks = concat_ranges(self.term_blocks[terms[batch]], counts)
            cells = (
                np.repeat((queries[batch] - start) * n_blocks, counts)
                + self.block_numbers[blocks]
            )
            eligible = (
                np.bincount(cells, self.block_maxima[blocks])
                >= threshold - _ROUNDING_TOLERANCE
            )[cells]
            for cell, entry, score in self._wand(
                cells[eligible], blocks[eligible], threshold - _ROUNDING_TOLERANCE
            ):
                yield start + cell // n_blocks, entry, score

    def score(self, terms: np.ndarray, entry: int) -> float:
        """Score one entry against a query of distinct terms."""
        positions = lookup_sorted(self.postings, terms * self.n_entries + entry)
        return float(self.impacts[positions[positions >= 0]].sum())

    def _wand(
        self, cells: np.ndarray, blocks: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Run WAND vectorized across all cells. A cell is a (query, block) pair with one cursor per term."""
        cursors = self.block_starts[blocks]
        while len(cursors):
            entries = self.postings[cursors] % self.n_entries
            order = (cells * BLOCK_ENTRIES + entries % BLOCK_ENTRIES).argsort()
            cells, blocks, cursors, entries = (
                cells[order],
                blocks[order],
                cursors[order],
                entries[order],
            )
            is_group_start = np.diff(cells, prepend=-1) != 0
            group_starts, groups = (
                np.flatnonzero(is_group_start),
                np.cumsum(is_group_start) - 1,
            )

            # The pivot is the first entry where the cumulative sum of the cursors' block maxima meets the threshold.
            prefix_sums = np.append(0, np.cumsum(self.block_maxima[blocks]))
            meets_threshold = (
                prefix_sums[1:] - prefix_sums[group_starts][groups] >= threshold
            )
            pivots = np.minimum.reduceat(
                np.where(meets_threshold, entries, self.n_entries), group_starts
            )
            active = pivots[groups] < self.n_entries
            cell_ids = cells[group_starts]
            cells, groups, blocks, cursors, entries = (
                arr[active] for arr in (cells, groups, blocks, cursors, entries)
            )

            targets = self.postings[cursors] - entries + pivots[groups]
            pivot_positions = lookup_sorted(self.postings, targets)
            scores = np.bincount(
                groups, np.where(pivot_positions >= 0, self.impacts[pivot_positions], 0)
            )
            hits = np.flatnonzero(scores >= threshold)
            yield from zip(
                cell_ids[hits].tolist(),
                pivots[hits].tolist(),
                scores[hits].tolist(),
                strict=True,
            )

            cursors = self.postings.searchsorted(targets, side="right")
            active = cursors < self.block_starts[blocks + 1]
            cells, blocks, cursors = cells[active], blocks[active], cursors[active]
