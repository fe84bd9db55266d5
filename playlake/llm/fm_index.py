"""A full-text index over a sequence of numbers: find phrases and where they occur."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in their order, by doubling the length that is sorted."""
    size = len(symbols)
    rank, length = symbols.astype(np.int64), 1
    while True:
        following = np.zeros(size, np.int64)
        following[: size - length] = rank[length:] + 1
        key = rank * (max(size, int(rank.max()) + 1) + 2) + following
        order = np.argsort(key, kind="stable")
        changes = np.diff(key[order]) != 0
        rank = np.empty(size, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(changes)])
        if changes.all() or length >= size:
            return order
        length *= 2


class WaveletMatrix:
    """Counts of any symbol in any beginning of a sequence, in one step for each bit."""

    def __init__(self, symbols: np.ndarray) -> None:
        bits = max(1, int(symbols.max()).bit_length())
        self.levels: list[tuple[int, np.ndarray]] = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit) & 1 == 1
            zeros_before = np.concatenate([[0], np.cumsum(~ones)])
            self.levels.append((bit, zeros_before))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def _follow(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        for bit, zeros in self.levels:
            left = zeros[ends]
            ends = np.where((symbols >> bit) & 1, zeros[-1] + ends - left, left)
        return ends

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each end."""
        return self._follow(symbols, ends) - self._follow(symbols, np.zeros_like(ends))


class FmIndex:
    """An index of a sequence in which 0 parts the stretches; it must end with 0."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 16) -> None:
        order = suffix_order(symbols)
        self.before_each = symbols[order - 1]
        self.wavelet = WaveletMatrix(self.before_each)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        # The start of each stretch is sampled too, so no walk has to cross a 0.
        self.sampled = (order % sample_every == 0) | (self.before_each == 0)
        self.position = order[self.sampled]
        self.samples_before = np.cumsum(self.sampled) - self.sampled
        self.size = len(symbols)

    def _step(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self.smaller[symbols] + self.wavelet.rank(symbols, rows)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The phrases (rows of one length) that occur, with their first and last row."""
        known = (phrases < len(self.smaller) - 1).all(axis=1)
        found = np.flatnonzero(known)
        first, last = np.zeros(len(found), np.int64), np.full(len(found), self.size)
        for column in reversed(range(phrases.shape[1])):
            symbols = phrases[found, column]
            first, last = self._step(symbols, first), self._step(symbols, last)
            left = last > first
            found, first, last = found[left], first[left], last[left]
        return found, first, last

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes in these rows start: walk back to the nearest sample."""
        starts, walking, steps = np.empty(len(rows), np.int64), np.arange(len(rows)), 0
        while len(walking):
            done = self.sampled[rows]
            starts[walking[done]] = self.position[self.samples_before[rows[done]]] + steps
            walking, rows, steps = walking[~done], rows[~done], steps + 1
            rows = self._step(self.before_each[rows], rows)
        return starts


def expand(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges, and the number of the range that each is from."""
    sizes = last - first
    source = np.repeat(np.arange(len(first)), sizes)
    offset = np.arange(len(source)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return first[source] + offset, source
