"""Canonical length-limited Huffman codes, with numpy coding of whole blocks."""

from __future__ import annotations

import numpy as np

#: Longest code in bits; a decoding table has an entry for every pattern of so many bits.
MOST_BITS = 16

#: Ids between two checkpoints. All stretches of a block are decoded side by side.
STRETCH = 256


def code_lengths(counts: np.ndarray, most_bits: int = MOST_BITS) -> np.ndarray:
    """Bits for each symbol, 0 for those that don't occur, by the package-merge method."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) > 1 << most_bits:
        raise ValueError(f"{len(used)} symbols need codes of more than {most_bits} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    levels, packages = [], np.zeros(0)
    for _ in range(most_bits):
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(weights))
        merged = merged[order]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(used) - 2
    for is_symbol in reversed(levels):
        symbols = int(is_symbol[:take].sum())
        lengths[used[:symbols]] += 1
        take = 2 * (take - symbols)
    return lengths


class Code:
    """The canonical code with these lengths: shorter codes first, then smaller symbols."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.uint64)
        used = np.flatnonzero(lengths)
        used = used[np.argsort(lengths[used], kind="stable")]
        room = np.left_shift(1, MOST_BITS - lengths[used].astype(np.int64))
        first = np.cumsum(room) - room
        self.codes = np.zeros(len(lengths), dtype=np.uint64)
        self.codes[used] = first >> (MOST_BITS - lengths[used].astype(np.int64))
        self.symbol = np.zeros(1 << MOST_BITS, dtype=np.uint32)
        self.symbol[: room.sum()] = np.repeat(used, room)
        self.step = np.ones(1 << MOST_BITS, dtype=np.int64)
        self.step[: room.sum()] = np.repeat(lengths[used], room)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The packed bits of ``ids``, and the bit position of every stretch."""
        if not len(ids):
            return b"", np.zeros(0, dtype=np.int64)
        bits = self.lengths[ids]
        ends = np.cumsum(bits)
        starts = ends - bits
        word = (starts >> np.uint64(6)).astype(np.int64)
        free = np.int64(64) - (starts & np.uint64(63)).astype(np.int64) - bits.astype(np.int64)
        codes = self.codes[ids]
        whole = np.where(free >= 0, codes << np.maximum(free, 0).astype(np.uint64), codes >> np.maximum(-free, 0).astype(np.uint64))
        packed = np.zeros(word[-1] + 2, dtype=np.uint64)
        packed[:-1] = np.bitwise_or.reduceat(whole, np.flatnonzero(np.diff(word, prepend=-1)))
        over = np.flatnonzero(free < 0)
        packed[word[over] + 1] |= codes[over] << (64 + free[over]).astype(np.uint64)
        return packed.astype(">u8").tobytes()[: int(ends[-1] + np.uint64(7)) // 8], starts[::STRETCH].astype(np.int64)

    def decode(self, packed: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids of a block; each checkpoint's stretch is decoded on its own."""
        data = np.frombuffer(packed + bytes(2 * STRETCH + 8), dtype=np.uint8).astype(np.uint32)
        at = checkpoints.astype(np.int64)
        out = np.zeros((STRETCH, len(at)), dtype=np.uint32)
        for row in out:
            byte = at >> 3
            seen = (data[byte] << 16) | (data[byte + 1] << 8) | data[byte + 2]
            seen = (seen >> (8 - (at & 7))) & 0xFFFF
            row[:] = self.symbol[seen]
            at += self.step[seen]
        return out.T.ravel()[:n]
