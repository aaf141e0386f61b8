"""Fast whole-text encoding with a byte-level BPE tokenizer.

Such a tokenizer cuts a text before every space that a visible character
follows, so each space-led word has the same token ids wherever it stands. The
tokenizer library encodes each distinct word once; repeats come from a table
keyed by a 64-bit hash of the word and its length.
"""

from __future__ import annotations

import os

import numpy as np

from plantilla.llm.words import byte_hashes

#: Words kept by a worker process; the table starts afresh when it is full.
CACHED_WORDS = 1_500_000

#: Bytes that may begin a white-space character, before which a text is not cut.
_MAYBE_BLANK = np.zeros(256, dtype=bool)
_MAYBE_BLANK[[*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = True


class WordTable:
    """An open-addressing hash table from 64-bit keys to rows 0, 1, 2, ..."""

    def __init__(self, most: int):
        self.mask = (1 << (2 * most - 1).bit_length()) - 1
        self.keys = np.zeros(self.mask + 1, dtype=np.uint64)
        self.rows = np.full(self.mask + 1, -1, dtype=np.int32)
        self.size = 0

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, or -1."""
        slot = (keys & np.uint64(self.mask)).astype(np.int64)
        rows = self.rows[slot]
        left = np.flatnonzero((rows >= 0) & (self.keys[slot] != keys))
        while len(left):
            slot[left] = (slot[left] + 1) & self.mask
            rows[left] = self.rows[slot[left]]
            left = left[(rows[left] >= 0) & (self.keys[slot[left]] != keys[left])]
        return rows

    def add(self, keys: np.ndarray) -> None:
        """Give new, distinct keys the next rows, in their order."""
        rows = np.arange(self.size, self.size + len(keys), dtype=np.int32)
        slot = (keys & np.uint64(self.mask)).astype(np.int64)
        left = np.arange(len(keys))
        while len(left):
            free = left[self.rows[slot[left]] < 0]
            self.rows[slot[free]] = rows[free]
            won = free[self.rows[slot[free]] == rows[free]]
            self.keys[slot[won]] = keys[won]
            placed = np.zeros(len(keys), dtype=bool)
            placed[won] = True
            left = left[~placed[left]]
            slot[left] = (slot[left] + 1) & self.mask
        self.size += len(keys)


class CachedEncoder:
    """Encodes pieces of text; ``definition`` is the content of a tokenizers JSON file."""

    def __init__(self, definition: str, cached_words: int = CACHED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.lengths = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self.lengths[list(vocabulary.values())] = [len(x) for x in vocabulary]
        self.most = cached_words
        self.clear()

    def clear(self) -> None:
        self.table = WordTable(self.most)
        self.first = np.zeros(1, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _encode_words(self, words: list[bytes], led: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has."""
        texts, ends = [], []
        cuts = np.flatnonzero(~led | (np.arange(len(words)) % 64 == 0)).tolist()
        for start, end in zip(cuts, [*cuts[1:], len(words)], strict=True):
            texts.append(b"".join(words[start:end]).decode())
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.array(x.ids, dtype=np.uint32) for x in encoded])
        ends = np.cumsum([len(x) for x in words])
        reached = np.searchsorted(np.cumsum(self.lengths[ids]), ends) + 1
        return ids, np.diff(reached, prepend=0)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some whole documents in a row, and how many each document has."""
        if not len(data):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(bounds) - 1, dtype=np.int64)
        cut = data == 0x20
        cut[:-1] &= ~_MAYBE_BLANK[data[1:]]
        cut[-1] = False
        edge = bounds[1:-1]
        cut[edge[edge < len(data)] - 1] &= False
        cut[bounds[:-1][bounds[:-1] < len(data)]] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data))
        keys = byte_hashes(data, start, end)
        rows = self.table.find(keys)
        missing = np.flatnonzero(rows < 0)
        if len(missing):
            new, at = np.unique(keys[missing], return_index=True)
            if self.table.size + len(new) > self.most:
                self.clear()
                missing = np.arange(len(keys))
                new, at = np.unique(keys, return_index=True)
                if len(new) > self.most:
                    self.most = 2 * len(new)
                    self.clear()
            at = missing[at]
            raw = data.tobytes()
            words = [raw[s:e] for s, e in zip(start[at].tolist(), end[at].tolist(), strict=True)]
            ids, counts = self._encode_words(words, data[start[at]] == 0x20)
            self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(counts)])
            self.ids = np.concatenate([self.ids, ids])
            self.table.add(new)
            rows[missing] = self.table.find(keys[missing])
        counts = self.first[rows + 1] - self.first[rows]
        ends = np.cumsum(counts)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.first[rows] - (ends - counts), counts)]
        words_before = np.searchsorted(start, bounds)
        return ids, np.diff(np.concatenate([[0], ends])[words_before])
