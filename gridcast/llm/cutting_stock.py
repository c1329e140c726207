"""Cutting-stock patterns for a histogram of lengths, by column generation.

The histogram has a bounded number of length classes whatever the number of
pieces, so this runs on Spark's driver in about a second.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_EPS = 1e-9


@dataclass
class Pattern:
    """``times`` sequences that each hold ``copies[i]`` pieces of class i."""

    copies: np.ndarray
    times: int


def length_classes(capacity: int, exact: int = 128) -> np.ndarray:
    """Largest length of each class: every length up to ``exact``, then ``exact / 2`` classes an octave.

    Counting a piece as its class's largest length wastes under 0.8 percent on average.
    """
    tops, width, top = list(range(1, min(exact, capacity) + 1)), 2, exact
    while top < capacity:
        tops += range(top + width, min(2 * top, capacity) + 1, width)
        top, width = 2 * top, 2 * width
    return np.array(sorted({*tops, capacity}))


def _best_fills(values: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Unbounded knapsack: the best value for each capacity, and the class taken last (-1: none)."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(int(lengths[0]), capacity + 1):
        n = fitting[room]
        value = best[room - lengths[:n]] + values[:n]
        i = int(value.argmax())
        if value[i] > best[room - 1]:
            best[room], last[room] = value[i], i
        else:
            best[room], last[room] = best[room - 1], -1
    return best, last


def _fill(last: np.ndarray, lengths: np.ndarray, room: int) -> np.ndarray:
    copies = np.zeros(len(lengths))
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            copies[last[room]] += 1
            room -= lengths[last[room]]
    return copies


def _first_basis(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """A solution to start from: fill sequences longest first, each pattern until it uses up a class.

    No later pattern holds that class, so the patterns are independent.
    """
    left, open_, basis, use = counts.astype(float), np.ones(len(lengths), bool), [], []
    for _ in lengths:
        room, copies = capacity, np.zeros(len(lengths))
        for i in np.flatnonzero(open_)[::-1]:
            copies[i] = room // lengths[i]
            room -= int(copies[i]) * lengths[i]
            if room < lengths[0]:
                break
        often = np.where(copies > 0, left / np.maximum(copies, 1), np.inf)
        spent = int(often.argmin())
        basis.append(copies)
        use.append(often[spent])
        left = np.maximum(left - copies * often[spent], 0)
        open_[spent] = False
    return np.array(basis), np.array(use)


def _relaxed(lengths: np.ndarray, counts: np.ndarray, capacity: int, gap: float, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Solves the linear program: patterns (rows) and how often to use each, not rounded.

    Dual prices of the classes come from the present basis, the knapsack finds
    patterns worth more than the one sequence they cost, and simplex steps
    bring them in.  Prices are drawn towards those of the best bound so far,
    which keeps them from swinging.  It stops when that bound shows at most
    ``gap`` to gain.
    """
    m = len(lengths)
    basis, use = _first_basis(lengths, counts, capacity)
    inverse = np.linalg.inv(basis)
    centre, bound = lengths / capacity, counts @ lengths / capacity
    for _ in range(rounds):
        prices = inverse.sum(1)
        for trust in (0.15, 0.5, 1.0):
            mixed = np.maximum(trust * prices + (1 - trust) * centre, 0)
            best, last = _best_fills(mixed, lengths, capacity)
            if counts @ mixed / max(best[capacity], 1) > bound:
                centre, bound = mixed / max(best[capacity], 1), counts @ mixed / max(best[capacity], 1)
            likely = np.argsort(-(mixed + best[capacity - lengths]))[: max(32, m // 2)]
            pool = np.array([_fill(last, lengths, capacity - lengths[i]) + (np.arange(m) == i) for i in likely])
            if (pool @ prices).max() > 1 + 1e-6:
                break
        if bound >= use.sum() * (1 - gap):
            break
        for _ in range(2 * len(pool)):
            value = pool @ inverse.sum(1)
            entering = int(value.argmax())
            if value[entering] <= 1 + 1e-7:
                break
            step = inverse.T @ pool[entering]
            rows = np.flatnonzero(step > _EPS)
            leaving = rows[np.argmin(use[rows] / step[rows])]
            amount = max(use[leaving] / step[leaving], 0.0)
            use = np.maximum(use - amount * step, 0)
            use[leaving] = amount
            basis[leaving] = pool[entering]
            column = inverse[:, leaving] / step[leaving]
            step[leaving] -= 1
            inverse -= np.outer(column, step)
    return basis, use


def cut_patterns(lengths: np.ndarray, counts: np.ndarray, capacity: int, gap: float = 5e-4, rounds: int = 20) -> list[Pattern]:
    """Patterns that place every piece exactly once, in little more than the fewest sequences.

    ``lengths`` ascend and fit the capacity, ``counts`` are the pieces of each
    class.  The linear program's patterns are used as often as its solution
    says, rounded down; what is left fills further sequences, longest first.
    """
    present = np.flatnonzero(counts)
    if not len(present):
        return []
    sizes, left, out = lengths[present], counts[present].astype(np.int64), []

    def use(copies: np.ndarray, times: int) -> None:
        full = np.zeros(len(lengths), np.int64)
        full[present] = copies
        out.append(Pattern(full, times))
        left[:] -= copies * times

    basis, often = _relaxed(sizes, left.astype(float), capacity, gap, rounds)
    for copies, x in zip(basis.round().astype(np.int64), often, strict=True):
        taken = copies > 0
        times = min(int(x + 1e-6), int((left[taken] // copies[taken]).min()))
        if times > 0:
            use(copies, times)
    while left.any():
        room, copies = capacity, np.zeros(len(sizes), np.int64)
        for i in np.flatnonzero(left)[::-1]:
            copies[i] = min(left[i], room // sizes[i])
            room -= copies[i] * sizes[i]
        taken = copies > 0
        use(copies, int((left[taken] // copies[taken]).min()))
    return out
