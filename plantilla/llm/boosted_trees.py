"""Gradient-boosted trees on binned features, for two classes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Full binary trees of one depth, flattened: node i has the children 2i+1 and 2i+2."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of label 1; all trees are walked side by side."""
        trees = np.arange(len(self.value))
        total = np.full(len(rows), self.base)
        for start in range(0, len(rows), 1024):
            part = rows[start : start + 1024]
            node = np.zeros((len(part), len(trees)), dtype=np.int64)
            for _ in range(self.value.shape[1].bit_length() - 1):
                seen = np.take_along_axis(part, self.feature[trees, node], axis=1)
                node = 2 * node + 1 + (seen > self.threshold[trees, node])
            total[start : start + 1024] += self.value[trees, node - self.feature.shape[1]].sum(axis=1)
        return total

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(rows), -30, 30)))


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, n_trees: int = 120, depth: int = 5, rate: float = 0.15, bins: int = 64, smoothing: float = 5.0
) -> Trees:
    """Newton boosting of the logistic loss; a level of a tree is grown from one histogram for each feature.

    Without rows, or with one class only, the score is the smoothed share of label 1.
    """
    rows, labels = np.asarray(rows, dtype=np.float64), np.asarray(labels, dtype=np.float64)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    inner, leaves = 2**depth - 1, 2**depth
    trees = Trees(np.zeros((n_trees, inner), dtype=np.int64), np.full((n_trees, inner), np.inf), np.zeros((n_trees, leaves)), float(np.log(share / (1 - share))))
    if not len(labels) or labels.min() == labels.max():
        return trees
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1])) for x in rows.T]
    binned = np.stack([np.searchsorted(e, x) for e, x in zip(edges, rows.T, strict=True)])
    margin = np.full(len(labels), trees.base)
    for t in range(n_trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(labels), dtype=np.int64)
        for level in range(depth):
            n = 2**level
            best, choice = np.zeros(n), np.full((n, 2), -1)
            for f, column in enumerate(binned):
                if not len(edges[f]):
                    continue
                key = node * bins + column
                g = np.bincount(key, slope, n * bins).reshape(n, bins).cumsum(axis=1)
                h = np.bincount(key, curve, n * bins).reshape(n, bins).cumsum(axis=1)
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + smoothing) + (all_g - g) ** 2 / (all_h - h + smoothing) - all_g**2 / (all_h + smoothing)
                gain = gain[:, : len(edges[f])]
                at = gain.argmax(axis=1)
                better = gain[np.arange(n), at] > best + 1e-9
                best[better] = gain[better, at[better]]
                choice[better] = np.stack([np.full(n, f), at], axis=1)[better]
            places = n - 1 + np.arange(n)
            split = choice[:, 0] >= 0
            trees.feature[t, places[split]] = choice[split, 0]
            trees.threshold[t, places[split]] = [edges[f][b] for f, b in choice[split]]
            right = split[node] & (binned[choice[node, 0], np.arange(len(node))] > choice[node, 1])
            node = 2 * node + right
        g, h = np.bincount(node, slope, leaves), np.bincount(node, curve, leaves)
        trees.value[t] = rate * g / (h + smoothing)
        margin += trees.value[t][node]
    return trees
