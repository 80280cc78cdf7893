"""K-way merge using a loser tree (Knuth, The Art of Computer Programming, 5.4.1)."""

from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

Item = TypeVar("Item")


def merge(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge ascending runs, which must not contain None. The merge is stable: ties go to the earlier run.

    Each internal node stores the loser of its comparison. After the winner is yielded, the next item from its run
    repeats only the comparisons on the path to the root, one per level.
    """
    iterators = [iter(run) for run in runs]
    k = len(runs)
    if not k:
        return

    def read_next_entry(run_idx: int) -> tuple[bool, Item | None, int]:
        item = next(iterators[run_idx], None)
        return item is None, item, run_idx

    # Nodes 1 to k - 1 are internal, and k to 2k - 1 are leaves (one per run). Node n has children 2n and 2n + 1.
    winners = [None] * k + [read_next_entry(run_idx) for run_idx in range(k)]
    losers = [None] * k
    for node in range(k - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    exhausted, item, run_idx = winners[1]
    while not exhausted:
        yield item
        winner = read_next_entry(run_idx)
        node = (k + run_idx) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2
        exhausted, item, run_idx = winner
