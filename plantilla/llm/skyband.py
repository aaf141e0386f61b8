"""Points that few others dominate."""

from __future__ import annotations

import numpy as np

_BLOCK = 1024


def skyband(high: np.ndarray, low: np.ndarray, early: np.ndarray, k: int) -> np.ndarray:
    """The points that fewer than ``k`` others dominate, as sorted indices.

    A point dominates another if it is at least as high, at most as low, and
    earlier; no two points are equally early. Whatever ranks points by height,
    then lowness, or by any mixture of them, and equal ones by earliness, finds its
    first ``k`` in the skyband.
    """
    chosen = _likely(high, low, early, k)
    chosen = chosen[np.lexsort((early[chosen], low[chosen], -high[chosen]))]
    low_band, early_band, band = np.zeros(0, low.dtype), np.zeros(0, early.dtype), []
    for start in range(0, len(chosen), _BLOCK):
        # dominating points come first in this order, and k of them are in the band if there are as many
        block = chosen[start : start + _BLOCK]
        lows, earlies = low[block], early[block]
        before = ((low_band[None] <= lows[:, None]) & (early_band[None] < earlies[:, None])).sum(axis=1)
        before += np.tril((lows[None] <= lows[:, None]) & (earlies[None] < earlies[:, None]), -1).sum(axis=1)
        stay = before < k
        band.append(block[stay])
        low_band, early_band = np.append(low_band, lows[stay]), np.append(early_band, earlies[stay])
    return np.sort(np.concatenate(band)) if band else chosen


def _likely(high: np.ndarray, low: np.ndarray, early: np.ndarray, k: int) -> np.ndarray:
    """Leaves out most dominated points: those later than k points that are beyond the next powers of two."""
    up = np.ceil(np.log2(np.maximum(high, 1))).astype(np.int64)
    down = np.floor(np.log2(np.maximum(low, 1))).astype(np.int64)
    stay = np.ones(len(high), dtype=bool)
    for u in np.unique(up):
        higher = np.flatnonzero(high >= 2.0**u)
        for d in np.unique(down[up == u]):
            better = early[higher[low[higher] <= 2.0**d]]
            if len(better) >= k:
                stay[(up == u) & (down == d) & (early > np.partition(better, k - 1)[k - 1])] = False
    return np.flatnonzero(stay)
