"""Vectorised word arrays over Arrow text batches.

A text column arrives from Spark as one byte buffer with document offsets, so
words, their hashes and the hashes of word sequences come from a few numpy
passes over bytes, without a Python object for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes between words: space and the ASCII control blanks (tab to carriage return).
BLANKS = np.zeros(256, dtype=bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes between words: every ASCII byte but digits and letters. Others belong to words.
PUNCTUATION = np.zeros(256, dtype=bool)
PUNCTUATION[:0x80] = True
PUNCTUATION[[*b"0123456789", *range(0x41, 0x5B), *range(0x61, 0x7B)]] = False

#: Texts are worked on in pieces of about this many bytes, which bounds the memory of a task.
PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[0x41:0x5B] = _BYTE_VALUES[0x61:0x7B]
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = 1 << max(12, (n - 1).bit_length())
        have = np.full(size, base, dtype=np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        _powers[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that sums of them stay well spread."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A polynomial hash of ``values[start:end]`` for each range, the same wherever the range lies."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers_of(_BASE, len(values)), out=sums[1:])
    return (sums[end] - sums[start]) * _powers_of(_INVERSE, len(values) + 1)[start]


@dataclass
class Words:
    """The words of some whole documents, in order.

    ``start`` and ``end`` are byte positions in ``data``; ``first`` holds, for
    each document and one past the last, the index of its first word.
    """

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    folded: bool

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes (A-Z as a-z if folded)."""
        if not len(self.start):
            return np.zeros(0, dtype=np.uint64)
        values = (_FOLDED_VALUES if self.folded else _BYTE_VALUES)[self.data]
        return mix(span_hashes(values, self.start, self.end) + (self.end - self.start).astype(np.uint64))

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def document_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def sequence_hashes(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and hashes of all runs of ``length`` words that lie in one document."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    if not counts.sum():
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    skipped = np.repeat(first[:-1] - (np.cumsum(counts) - counts), counts)
    start = np.arange(counts.sum()) + skipped
    return start, mix(span_hashes(hashes, start, start + length))


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and its document bounds; nulls are empty texts."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data, bounds


def pieces(column: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole documents of about ``piece_bytes`` each: first row, end row, bytes and bounds."""
    data, bounds = buffers(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + piece_bytes, side="right")) - 1)
        yield row, end, data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


def split_words(data: np.ndarray, bounds: np.ndarray, between: np.ndarray = BLANKS, folded: bool = False) -> Words:
    """The longest runs of bytes that are not ``between`` words, never across documents."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(between[data], out=inside[:-1])
    starts, ends = inside[:-1].copy(), inside[:-1].copy()
    starts[1:] &= ~inside[:-2]
    ends &= ~inside[1:]
    edge = bounds[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]
    starts[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(data, bounds, start, end, np.searchsorted(start, bounds), folded)


def byte_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes and the length of each range."""
    return mix(span_hashes(_BYTE_VALUES[data], start, end) + (end - start).astype(np.uint64))
