"""Fill bins of one size with pieces of few lengths: cutting stock by column generation.

A pattern says how many pieces of each length share a bin.  A linear program over the
patterns found so far prices the lengths; a knapsack over those prices finds the pattern
that helps most, until none helps.  The fractional solution is rounded down and the few
pieces left over are packed first-fit.
"""

from __future__ import annotations

from collections import Counter

import numpy as np


def _best_pattern(prices: np.ndarray, lengths: np.ndarray, size: int) -> tuple[float, np.ndarray]:
    """The most valuable pattern within ``size`` (an unbounded knapsack)."""
    worth, pick = np.zeros(size + 1), np.full(size + 1, -1)
    for room in range(1, size + 1):
        fits = np.searchsorted(lengths, room, "right")
        worth[room] = worth[room - 1]
        if fits:
            values = worth[room - lengths[:fits]] + prices[:fits]
            k = int(values.argmax())
            if values[k] > worth[room] + 1e-12:
                worth[room], pick[room] = values[k], k
    pattern, room = np.zeros(len(lengths)), size
    while room > 0:
        if pick[room] < 0:
            room -= 1
        else:
            pattern[pick[room]] += 1
            room -= lengths[pick[room]]
    return float(worth[size]), pattern


def _first_patterns(need: np.ndarray, lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A first basis, its inverse and how often each pattern is used.

    There is one pattern per length, filled longest first and used until a length runs out.
    A pattern holds no length that ran out before, so the basis is triangular in that order
    and substitution inverts it.
    """
    m = len(lengths)
    left, open_, basis, used, order = need.copy(), np.ones(m, bool), np.zeros((m, m)), np.zeros(m), []
    for t in range(m):
        room = size
        for i in range(m - 1, -1, -1):
            if open_[i] and lengths[i] <= room:
                basis[i, t] = room // lengths[i]
                room -= int(basis[i, t]) * lengths[i]
        held = np.flatnonzero(basis[:, t])
        ends = held[(left[held] / basis[held, t]).argmin()]
        used[t] = left[ends] / basis[ends, t]
        left = np.maximum(left - used[t] * basis[:, t], 0)
        open_[ends] = False
        order.append(ends)
    triangle, solved = basis[order], np.eye(m)
    for i in range(m):
        solved[i] = (solved[i] - (triangle[i, :i, None] * solved[:i]).sum(0)) / triangle[i, i]
    inverse = np.empty_like(solved)
    inverse[:, order] = solved
    return basis, inverse, used


def solve(demand: dict[int, int], size: int, gap: float = 0.002) -> list[tuple[dict[int, int], int]]:
    """``(pattern, bins)`` pairs that hold every piece; patterns map a length to its pieces.

    ``demand`` counts the pieces of each length, ``1 <= length <= size``.  The program stops
    within ``gap`` of its optimum or of bins without any waste.  Work depends on the number
    of lengths, not of pieces.
    """
    demand = {int(k): int(v) for k, v in demand.items() if v > 0}
    if not demand:
        return []
    if min(demand) < 1 or max(demand) > size:
        raise ValueError("lengths must lie between 1 and the size of a bin")
    lengths = np.array(sorted(demand))
    unit = int(np.gcd.reduce(lengths))  # lengths of one grid make the knapsack smaller
    least = float(np.dot(lengths, [demand[x] for x in lengths])) / size
    need = np.array([demand[x] for x in lengths], float)
    basis, inverse, used = _first_patterns(need, lengths, size)
    for _ in range(4 * len(lengths) + 200):
        if used.sum() <= least * (1 + gap):
            break
        prices = inverse.sum(0)
        worth, pattern = _best_pattern(prices, lengths // unit, size // unit)
        if worth <= 1 + gap:
            break
        change = (inverse * pattern).sum(1)
        ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        step = ratio[out]
        used = np.maximum(used - step * change, 0)
        used[out] = step
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        basis[:, out] = pattern
    bins = np.floor(used + 1e-9).astype(np.int64)
    left = need.astype(np.int64) - (basis @ bins).astype(np.int64)
    plan = [({int(x): int(n) for x, n in zip(lengths, basis[:, j]) if n}, int(bins[j])) for j in np.flatnonzero(bins)]
    # First fit, longest first, for what rounding down has left.
    rest: list[tuple[int, Counter]] = []
    for x, n in sorted(zip(lengths.tolist(), left.tolist()), reverse=True):
        for _ in range(max(0, n)):
            for i, (room, held) in enumerate(rest):
                if room >= x:
                    held[x] += 1
                    rest[i] = (room - x, held)
                    break
            else:
                rest.append((size - x, Counter({x: 1})))
    return plan + [(dict(held), 1) for _, held in rest]
