"""An FM-index over a sequence of word numbers, searched for many phrases at once."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions in the order of the suffixes that start there.

    Prefix doubling: each round sorts by twice as many symbols. Zeros separate
    runs; each counts as a symbol of its own, so that no comparison runs on
    into the next run.
    """
    n = len(symbols)
    gaps = np.flatnonzero(symbols == 0)
    key = symbols.astype(np.int64) + len(gaps)
    key[gaps] = np.arange(len(gaps))
    length = 1
    while True:
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.zeros(n, dtype=np.int64)
        rank[order[1:]] = np.cumsum(ordered[1:] != ordered[:-1])
        if length >= n or rank[order[-1]] == n - 1:
            return order
        key = rank * (n + 1)
        key[:-length] += rank[length:] + 1
        length *= 2


class WaveletMatrix:
    """Counts of a symbol before a position, in one step for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit) & 1
            before = np.zeros(len(symbols) + 1, dtype=np.int64)
            np.cumsum(ones, out=before[1:])
            self.levels.append((bit, before, len(symbols) - before[-1]))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def ranks(self, symbol: np.ndarray, *positions: np.ndarray) -> list[np.ndarray]:
        """How often each ``symbol`` stands before each of the positions."""
        places = [np.zeros_like(symbol), *positions]
        for bit, before, zeros in self.levels:
            is_one = (symbol >> bit) & 1 == 1
            places = [np.where(is_one, zeros + before[p], p - before[p]) for p in places]
        return [p - places[0] for p in places[1:]]


class FMIndex:
    """Searches a text of symbols 1 and up, in which zeros separate runs.

    The text position of a found suffix comes from the nearest sampled suffix
    to its left: every ``sample``-th position and the start of every run.
    """

    def __init__(self, symbols: np.ndarray, n_symbols: int, sample: int = 16):
        symbols = np.concatenate([[0], symbols, [0]]).astype(np.int64)
        order = suffix_order(symbols)
        self.last = symbols[order - 1]
        self.tree = WaveletMatrix(self.last, max(1, int(n_symbols).bit_length()))
        self.smaller = np.zeros(n_symbols + 2, dtype=np.int64)
        np.cumsum(np.bincount(symbols, minlength=n_symbols + 1), out=self.smaller[1:])
        self.position = np.where((order % sample == 0) | (self.last == 0), order, -1)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of phrases of one length: a row of symbols for each."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), len(self.last), dtype=np.int64)
        for symbol in phrases.T[::-1]:
            before_low, before_high = self.tree.ranks(symbol, low, high)
            low, high = self.smaller[symbol] + before_low, self.smaller[symbol] + before_high
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where in the text the suffixes of these rows start."""
        found, steps, rows = np.full(len(rows), -1, dtype=np.int64), 0, rows.copy()
        left = np.arange(len(rows))
        while len(left):
            at = self.position[rows[left]]
            found[left[at >= 0]] = at[at >= 0] + steps
            left = left[at < 0]
            symbol = self.last[rows[left]]
            rows[left] = self.smaller[symbol] + self.tree.ranks(symbol, rows[left])[0]
            steps += 1
        return found - 1
