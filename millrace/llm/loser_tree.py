"""K-way merge of sorted string runs using a longest common prefix (LCP) loser tree (Ng and Kakehi, 2008)."""

from collections.abc import Sequence

_EXHAUSTED = -1


def merge_runs(
    strings: Sequence[bytes], lcps: list[int], run_lengths: Sequence[int]
) -> list[int]:
    """Merge concatenated, non-empty sorted runs and return the string indices in sorted order.

    ``lcps`` holds each string's LCP length with its predecessor in its run, and is updated in place to refer to its
    predecessor in the merged order. During the merge, it refers to the string it last lost to. Any two strings being
    compared last lost to the same string, so the longer LCP wins without reading either. Bytes are compared only on a
    tie, starting after the known prefix.
    """
    n_runs, sentinel = len(run_lengths), len(strings)
    parents = [
        (n_runs + run) // 2
        for run, length in enumerate(run_lengths)
        for _ in range(length)
    ]
    successors = list(range(1, sentinel + 1))
    pending = []
    start = 0
    for length in run_lengths:
        pending.append((start, parents[start]))
        start += length
        successors[start - 1] = sentinel
    lcps.append(_EXHAUSTED)

    # Sift each candidate up from its run's leaf. Store it at an empty node; otherwise compare and advance the winner.
    losers: list[int | None] = [None] * n_runs
    order = []
    while pending:
        winner, node = pending.pop()
        winner_lcp = lcps[winner]
        while node:
            opponent = losers[node]
            if opponent is None:
                losers[node] = winner
                break
            if lcps[opponent] > winner_lcp:
                losers[node], winner, winner_lcp = winner, opponent, lcps[opponent]
            elif lcps[opponent] == winner_lcp != _EXHAUSTED:
                left = strings[winner]
                right = strings[opponent]
                lcp = winner_lcp
                limit = len(left) if len(left) < len(right) else len(right)
                while lcp < limit and left[lcp] == right[lcp]:
                    lcp += 1
                opponent_wins = (
                    right[lcp] < left[lcp] if lcp < limit else len(right) < len(left)
                )
                if opponent_wins:
                    winner, opponent = opponent, winner
                losers[node], lcps[opponent] = opponent, lcp
            node >>= 1
        else:
            if winner != sentinel:
                order.append(winner)
                pending.append((successors[winner], parents[winner]))
    lcps.pop()
    return order
