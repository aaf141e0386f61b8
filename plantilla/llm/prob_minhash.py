"""Sketches of weighted shingle sets for their probability Jaccard similarity.

Every shingle is a Poisson process whose rate is its weight: its arrivals come
at exponential intervals, each in a random slot. A slot keeps the shingle that
arrived first. Two documents agree in a slot with the probability Jaccard
similarity of their shingles. A shingle's later arrivals stop to matter once
they come after the latest of its document's first arrivals.
"""

from __future__ import annotations

import numpy as np

from plantilla.llm.words import Words, mix, sequence_hashes


def weighted_shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, hash and count of every distinct shingle; a shorter document is one shingle."""
    hashes = words.hashes()
    counts = words.counts()
    start, shingle = sequence_hashes(hashes, words.first, length)
    document = np.searchsorted(words.first, start, side="right") - 1
    short = np.flatnonzero((counts > 0) & (counts < length))
    if len(short):
        whole = np.array([mix(np.bitwise_xor.reduce(mix(hashes[a:b] + np.arange(b - a, dtype=np.uint64)), keepdims=True))[0] for a, b in zip(words.first[short], words.first[short + 1], strict=True)], dtype=np.uint64)
        document, shingle = np.concatenate([document, short]), np.concatenate([shingle, whole])
    order = np.lexsort((shingle, document))
    document, shingle = document[order], shingle[order]
    first = np.flatnonzero(np.concatenate([[True], (shingle[1:] != shingle[:-1]) | (document[1:] != document[:-1])])) if len(order) else order
    return document[first], shingle[first], np.diff(np.append(first, len(order)))


def sketches(document: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_documents: int, slots: int) -> np.ndarray:
    """For each document the shingle that came first in every slot; zeros where a document has none."""
    first = np.full(n_documents * slots, np.inf)
    holder = np.zeros(n_documents * slots, dtype=np.uint64)
    time = np.zeros(len(shingle))
    arrival = 0
    while len(shingle):
        arrival += 1
        chance = mix(shingle + np.uint64(0x9E3779B97F4A7C15 * arrival % (1 << 64)))
        time = time - np.log(((chance >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / weight
        slot = document * slots + (mix(chance) >> np.uint64(32)).astype(np.int64) % slots
        early = time < first[slot]
        np.minimum.at(first, slot[early], time[early])
        won = early & (time == first[slot])
        holder[slot[won]] = shingle[won]
        latest = first.reshape(n_documents, slots).max(axis=1)
        open_ = time < latest[document]
        document, shingle, weight, time = document[open_], shingle[open_], weight[open_], time[open_]
    return holder.reshape(n_documents, slots)


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """The exact similarity of two documents, each given as sorted shingles and their weights."""
    shared, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    if not len(shared):
        return 0.0
    # sum over shared x of 1 / sum over all y of max(a_y / a_x, b_y / b_x): sorted by a_x / b_x,
    # the larger one of the two is b_y / b_x exactly for the shingles y with a smaller ratio a_y / b_y
    own_a, own_b = a[1][i].astype(np.float64), b[1][j].astype(np.float64)
    order = np.argsort(own_a / own_b, kind="stable")
    own_a, own_b = own_a[order], own_b[order]
    only_a, only_b = a[1].sum() - own_a.sum(), b[1].sum() - own_b.sum()
    b_before = np.concatenate([[0.0], np.cumsum(own_b)[:-1]]) + only_b
    a_from = own_a.sum() - np.concatenate([[0.0], np.cumsum(own_a)[:-1]]) + only_a
    return float((1 / (a_from / own_a + b_before / own_b)).sum())
