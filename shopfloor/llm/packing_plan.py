"""How many bins of which contents: the configuration linear program over a length histogram.

A configuration says how often each length occurs in one bin. The linear program takes configurations so
that every length is covered as often as it occurs, with the fewest bins in total. It has far too many
configurations to list, but multiplicative weights need only the best ones at current prices, and those are
solutions of one knapsack problem over the capacity, solved by dynamic programming: the best way to fill a
bin around each length. Lengths that are covered well get cheaper, others dearer.

The solution is rounded as it is built: a configuration is taken a whole number of times, as often as its
scarcest length allows, and the program goes on with what is left. Each time uses up a length, so there are
few configurations. All work is on the histogram, whose size the capacity bounds, whatever the number of
pieces.
"""

from __future__ import annotations

import numpy as np

#: How fast a length gets cheaper as it is covered.
RATE = 0.1
#: Prices grow a little faster than lengths: long pieces go first, and short ones fill gaps later.
LONG_FIRST = 1.2


def _knapsack(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best total price for each amount of room, and a length to put there (0: leave one place free).

    ``prices`` has an entry per length from 0 on, negative for lengths that there are none of.
    """
    capacity = len(prices) - 1
    value, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    behind = np.zeros(capacity + 1)  # value from the end, so that each step adds two plain slices
    for room in range(1, capacity + 1):
        worth = behind[capacity - room + 1 :] + prices[1 : room + 1]
        best = int(worth.argmax())
        value[room] = value[room - 1]
        if worth[best] > value[room]:
            value[room], choice[room] = worth[best], best + 1
        behind[capacity - room] = value[room]
    return value, choice


def _filled(length: int, choice: np.ndarray) -> dict[int, int]:
    """The best configuration that holds ``length``."""
    counts, room = {length: 1}, len(choice) - 1 - length
    while room > 0:
        if chosen := int(choice[room]):
            counts[chosen] = counts.get(chosen, 0) + 1
        room -= chosen or 1
    return counts


def _from_left(counts: dict[int, int], left: np.ndarray) -> dict[int, int]:
    """``counts`` without pieces that are used up, with the longest that fit in their place."""
    found, room = {}, len(left) - 1
    for length in sorted(counts, reverse=True):
        found[length] = min(counts[length], int(left[length]))
        room -= found[length] * length
    for length in np.flatnonzero(left[: room + 1])[::-1].tolist():
        more = min(room // length, int(left[length]) - found.get(length, 0))
        found[length] = found.get(length, 0) + more
        room -= more * length
    return {length: n for length, n in found.items() if n}


def plan_bins(histogram: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Bins for all pieces of a histogram ``{length: number}``: contents and how many such bins.

    Every piece is placed exactly once. Lengths run from 1 to ``capacity``.
    """
    wanted = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in histogram.items():
        if count:
            if not 1 <= length <= capacity:
                raise ValueError("lengths must lie between 1 and the capacity")
            wanted[length] = count
    left, bins = wanted.copy(), []
    fair = (np.arange(capacity + 1) / capacity) ** LONG_FIRST
    while len(lengths := np.flatnonzero(left)):
        covered = 1 - left[lengths] / wanted[lengths]
        prices = np.full(capacity + 1, -1.0)
        prices[lengths] = fair[lengths] * np.exp(-RATE * (covered - covered.min()))
        value, choice = _knapsack(prices)
        best_first = lengths[np.argsort(-(prices[lengths] + value[capacity - lengths]), kind="stable")]
        for place, length in enumerate(best_first.tolist()):
            counts = _filled(length, choice)
            if any(left[n] < count for n, count in counts.items()):
                if place:
                    continue  # other prices will find a better one
                counts = _from_left(counts, left)
            times = min(int(left[n]) // count for n, count in counts.items())
            for n, count in counts.items():
                left[n] -= times * count
            bins.append((counts, times))
    return bins
