"""A small network that predicts a word's class from the words on both sides."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Words seen on each side, and the sizes of the network's layers.
SIDE, EMBEDDED, HIDDEN = 3, 16, 48


def _shapes(groups: int) -> list[tuple[int, ...]]:
    return [(groups**2 + 1, EMBEDDED), (2 * SIDE * EMBEDDED, HIDDEN), (HIDDEN,), (HIDDEN, groups), (groups,), (groups, HIDDEN, groups), (groups, groups)]


def _log_shares(margins: np.ndarray) -> np.ndarray:
    margins -= margins.max(axis=1, keepdims=True)
    margins -= np.log(np.exp(margins).sum(axis=1, keepdims=True))
    return margins


def _by_group(group: np.ndarray, groups: int) -> Iterator[tuple[int, slice]]:
    """The rows of each group that has any, where rows are sorted by group."""
    bounds = np.searchsorted(group, np.arange(groups + 1)).tolist()
    return ((g, slice(a, b)) for g, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if a < b)


@dataclass
class Network:
    """Class embeddings of the neighbours, one hidden layer, and two softmaxes: over groups of classes, and within a group.

    There are as many groups as classes in each, so the work for a word grows
    with the square root of the number of classes.
    """

    parameters: list[np.ndarray]

    @property
    def groups(self) -> int:
        return len(self.parameters[4])

    @classmethod
    def new(cls, class_counts: np.ndarray, seed: int = 5) -> Network:
        """Random layers for a square number of classes; before any training it predicts the classes' shares."""
        groups, random = int(round(len(class_counts) ** 0.5)), np.random.default_rng(seed)
        layers = [(random.standard_normal(s) / np.sqrt(s[-2] if i else 4)).astype(np.float32) if len(s) > 1 else np.zeros(s, dtype=np.float32) for i, s in enumerate(_shapes(groups))]
        layers[3] *= 0.1
        layers[5] *= 0.1
        counts = (class_counts + 1).reshape(groups, groups)
        layers[4] = np.log(counts.sum(axis=1) / counts.sum()).astype(np.float32)
        layers[6] = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
        return cls(layers)

    @classmethod
    def unpack(cls, packed: bytes, groups: int) -> Network:
        flat, at, layers = np.frombuffer(packed, dtype=np.float32), 0, []
        for shape in _shapes(groups):
            layers.append(flat[at : at + int(np.prod(shape))].reshape(shape).copy())
            at += int(np.prod(shape))
        return cls(layers)

    def pack(self) -> bytes:
        return b"".join(x.astype(np.float32).tobytes() for x in self.parameters)

    def _hidden(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        seen = self.parameters[0][around].reshape(len(around), -1)
        return seen, np.tanh(seen @ self.parameters[1] + self.parameters[2])

    def log_chances(self, around: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Log-probability of each target class, given the classes around it."""
        to_group, group_bias, to_class, class_bias = self.parameters[3:]
        out = np.empty(len(target), dtype=np.float32)
        for start in range(0, len(target), 1 << 14):
            order = start + np.argsort((target[start : start + (1 << 14)] // self.groups).astype(np.uint16), kind="stable")
            group, member = np.divmod(target[order], self.groups)
            hidden = self._hidden(around[order])[1]
            chances = _log_shares(hidden @ to_group + group_bias)[np.arange(len(order)), group]
            for g, rows in _by_group(group, self.groups):
                inside = _log_shares(hidden[rows] @ to_class[g] + class_bias[g])
                chances[rows] += inside[np.arange(len(inside)), member[rows]]
            out[order] = chances
        return out

    def gradient(self, around: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        """Of the mean negative log-probability."""
        order = np.argsort(target)
        around, (group, member) = around[order], np.divmod(target[order], self.groups)
        _, inner, _, to_group, group_bias, to_class, class_bias = self.parameters
        seen, hidden = self._hidden(around)

        def slopes(margins: np.ndarray, wanted: np.ndarray) -> np.ndarray:
            margins -= margins.max(axis=1, keepdims=True)
            chance = np.exp(margins, out=margins)
            chance /= chance.sum(axis=1, keepdims=True) * len(target)
            chance[np.arange(len(wanted)), wanted] -= 1 / len(target)
            return chance

        chance = slopes(hidden @ to_group + group_bias, group)
        back = chance @ to_group.T
        classes, biases = np.zeros_like(to_class), np.zeros_like(class_bias)
        for g, rows in _by_group(group, self.groups):
            inside = slopes(hidden[rows] @ to_class[g] + class_bias[g], member[rows])
            back[rows] += inside @ to_class[g].T
            classes[g], biases[g] = hidden[rows].T @ inside, inside.sum(axis=0)
        back *= 1 - hidden**2
        to_seen = (back @ inner.T).reshape(-1, EMBEDDED)
        place = around.ravel()
        embedding = np.stack([np.bincount(place, x, self.groups**2 + 1) for x in to_seen.T], axis=1)
        return [embedding, seen.T @ back, back.sum(axis=0), hidden.T @ chance, chance.sum(axis=0), classes, biases]


class Trainer:
    """Adam steps over batches of masked words."""

    def __init__(self, network: Network, rate: float):
        self.network, self.rate, self.steps = network, rate, 0
        self.mean = [np.zeros_like(x) for x in network.parameters]
        self.square = [np.zeros_like(x) for x in network.parameters]

    def step(self, around: np.ndarray, target: np.ndarray) -> None:
        self.steps += 1
        for value, slope, mean, square in zip(self.network.parameters, self.network.gradient(around, target), self.mean, self.square, strict=True):
            slope = slope.astype(np.float32)
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value -= self.rate * (mean / (1 - 0.9**self.steps)) / (np.sqrt(square / (1 - 0.99**self.steps)) + 1e-8)


def neighbours(classes: np.ndarray, first: np.ndarray, position: np.ndarray, outside: int) -> np.ndarray:
    """The classes on both sides of each word in reading order; texts don't see each other, but ``outside``."""
    document = np.searchsorted(first, position, side="right") - 1
    low, high = first[document], first[document + 1]
    around = np.empty((len(position), 2 * SIDE), dtype=np.int64)
    for column, step in enumerate([*range(-SIDE, 0), *range(1, SIDE + 1)]):
        at = position + step
        inside = (at >= low) & (at < high)
        around[:, column] = np.where(inside, classes[np.where(inside, at, 0)], outside)
    return around
