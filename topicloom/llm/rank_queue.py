"""A bucket priority queue for small integer ranks, indexed by a hierarchical bitmap."""

from itertools import pairwise

import numpy as np

_WORD_BITS = 64


class RankQueue:
    """Priority queue that groups positions by rank and pops the entire lowest-rank bucket.

    Each bit in the bottom bitmap marks a non-empty bucket, and each bit in a higher bitmap marks a non-zero word in
    the level below. Finding the lowest rank takes one find-first-set per level: three steps for up to 262,144 ranks,
    regardless of queue size. Deletion is lazy: entries are never looked up or removed, so callers must skip stale ones.
    """

    def __init__(self, n_ranks: int) -> None:
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._bitmaps: list[list[int]] = []
        while not self._bitmaps or n_ranks > 1:
            n_ranks = -(-n_ranks // _WORD_BITS)
            self._bitmaps.append([0] * n_ranks)

    def __bool__(self) -> bool:
        return self._bitmaps[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, ignoring negative ranks."""
        order = np.flatnonzero(ranks >= 0)
        if not len(order):
            return
        order = order[ranks[order].argsort()]
        ranks, positions = ranks[order], positions[order]
        for start, end in pairwise(
            [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        ):
            rank = int(ranks[start])
            if rank not in self._buckets:
                self._occupy(rank)
            self._buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest non-empty bucket and return its rank and its positions, in arbitrary order."""
        rank = 0
        for bitmap in reversed(self._bitmaps):
            word = bitmap[rank]
            rank = rank * _WORD_BITS + (word & -word).bit_length() - 1
        index = rank
        for bitmap in self._bitmaps:
            index, bit = divmod(index, _WORD_BITS)
            bitmap[index] ^= 1 << bit
            if bitmap[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))

    def _occupy(self, rank: int) -> None:
        self._buckets[rank] = []
        index = rank
        for bitmap in self._bitmaps:
            index, bit = divmod(index, _WORD_BITS)
            bitmap[index] |= 1 << bit
