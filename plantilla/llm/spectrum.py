"""Leading eigenvalues of a symmetric matrix by spectrum slicing."""

from __future__ import annotations

import numpy as np

#: A diagonal pivot is taken if it is at least this share of the greatest element beside the diagonal.
_PIVOT = (1 + 17**0.5) / 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``.

    By the law of inertia they are as many as the positive pivots in the LDLᵀ
    factorisation of the shifted matrix. Where the diagonal is small, a block of
    two rows is the pivot; it has one eigenvalue of each sign.
    """
    left = matrix - shift * np.eye(len(matrix))
    positive = 0
    while len(left):
        diagonal = np.abs(np.diag(left))
        beside = np.abs(left)
        np.fill_diagonal(beside, 0)
        i, (a, b) = int(diagonal.argmax()), divmod(int(beside.argmax()), len(left))
        if diagonal[i] == 0 and beside[a, b] == 0:
            break
        pivots = [i] if diagonal[i] >= _PIVOT * beside[a, b] else [a, b]
        positive += int(left[i, i] > 0) if len(pivots) == 1 else 1
        rest = np.delete(np.arange(len(left)), pivots)
        across = left[np.ix_(rest, pivots)]
        left = left[np.ix_(rest, rest)] - across @ np.linalg.solve(left[np.ix_(pivots, pivots)], across.T)
    return positive


def _refined(matrix: np.ndarray, value: float, earlier: np.ndarray, rounding: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``value``, at right angles to the ``earlier`` eigenvectors."""
    vector = np.random.default_rng(len(earlier)).standard_normal(len(matrix))
    for step in range(12):
        try:
            vector = np.linalg.solve(matrix - value * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (value + rounding) * np.eye(len(matrix)), vector)
        for _ in range(2):
            vector = vector - earlier.T @ (earlier @ vector)
            vector /= np.linalg.norm(vector)
        if step:  # the first step turns the random vector towards the eigenvector
            value = float(vector @ matrix @ vector)
        if step and np.linalg.norm(matrix @ vector - value * vector) <= rounding:
            break
    return value, vector


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest positive eigenvalues, falling, and their unit eigenvectors, one a row.

    Inertia counts halve an interval until it holds only the eigenvalue of the
    wanted number, or equal ones. Rayleigh quotient iteration finds the value
    from there, and two more counts confirm its number; if they don't, halving
    goes on. Fewer than ``wanted`` come back if the others are zero.
    """
    size = len(matrix)
    bound = float(np.abs(matrix).sum(axis=1).max()) if size else 0.0
    rounding = 8 * size * np.finfo(float).eps * bound
    values, vectors = np.zeros(0), np.zeros((0, size))
    for number in range(1, min(wanted, size) + 1):
        low, high = rounding, bound + rounding
        if count_above(matrix, low) < number:
            break
        n_low, n_high = size, 0
        while True:
            middle = (low + high) / 2
            narrow = high - low <= 4 * rounding
            if narrow or (n_low == number and n_high == number - 1):
                value, vector = _refined(matrix, middle, vectors, rounding)
                if narrow or (count_above(matrix, value + 2 * rounding) < number <= count_above(matrix, value - 2 * rounding)):
                    break
            above = count_above(matrix, middle)
            low, high, n_low, n_high = (middle, high, above, n_high) if above >= number else (low, middle, n_low, above)
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors
