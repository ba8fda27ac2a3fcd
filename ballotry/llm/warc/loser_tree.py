"""K-way merge of sorted runs using a loser tree (tournament tree)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator


def merge_runs(runs: Iterable[Iterable[str]]) -> Iterator[str]:
    """Merge k sorted ``runs`` in order, buffering one line per run and making log k comparisons per line."""
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)
    if not num_runs:
        return

    def sorts_before(run_a: int, run_b: int) -> bool:
        return heads[run_b] is None or (
            heads[run_a] is not None and heads[run_a] < heads[run_b]
        )

    # Node n has children 2n and 2n + 1, and the leaf for run r is at index num_runs + r.
    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if sorts_before(left, right) else (right, left)
        )

    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (num_runs + winner) // 2
        while node:
            if sorts_before(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
