"""Whitening against numpy's own eigenvectors, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from plantilla.llm.spectrum import count_above, leading_eigenpairs
from plantilla.llm.whitening import whiten_vectors


@pytest.mark.parametrize("values", [[9, 5, 4, 3, 1], [7, 7, 7, 2, 0], [3, 0, 0, 0, 0], [5, 5 - 1e-9, 5 - 2e-9, 1, 1], [0] * 5, [1e-9, 1e-12, 0, 0, 0], [2]])
def test_eigenpairs(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values),) * 2))[0]
    matrix = turn @ np.diag(np.array(values, dtype=float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    want = [x for x in values[:4] if x > 0]
    found, vectors = leading_eigenpairs(matrix, 4)
    assert np.allclose(found, want, atol=1e-13 * max(values), rtol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(want)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-12 * max(values))
    for shift in (-1, 0.5, 3.5, 6, 10):
        assert count_above(matrix, shift) == sum(x > shift for x in values)


def test_counts_with_an_empty_diagonal():
    assert count_above(np.array([[0.0, 2, 0], [2, 0, 0], [0, 0, 0]]), 0) == 1


def test_whitening_matches_numpy(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.standard_normal((300, 6)) * [3, 2, 1.5, 1, 0.5, 0.2] + 5).tolist()
    rows = [(i, v, "x") for i, v in enumerate(vectors + vectors[:40] * 3)]
    odd = [None, [], [None, *vectors[0][1:]], [float("nan")] * 6, [float("inf")] * 6, vectors[0][:5]]
    rows += [(900 + i, v, None) for i, v in enumerate(odd)] + [(None, vectors[7], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string").repartition(3)
    found = whiten_vectors(table).collect()
    steps = np.floor(256 * np.array(vectors)).astype(np.int64)
    values, turn = np.linalg.eigh(np.cov(steps.T, bias=True))
    values, turn = values[::-1][:4], turn[:, ::-1][:, :4]
    want = (steps - steps.mean(axis=0)) @ turn / np.sqrt(values)
    assert len(found) == 4 * 421 and {r.n for r in found} == {300} and found[0].identity_error < 1e-9
    signs = {r.component: np.sign(r.whitened * want[0, r.component - 1]) for r in found if r.vec_id == 0}
    for r in found:
        i = 7 if r.vec_id is None else r.vec_id if r.vec_id < 300 else (r.vec_id - 300) % 40
        assert abs(r.whitened * signs[r.component] - want[i, r.component - 1]) < 1e-9
        assert r.deviation == sum((300 * int(x) - int(s)) ** 2 for x, s in zip(steps[i], steps.sum(axis=0), strict=True))
        assert abs(r.explained - values[r.component - 1] / np.cov(steps.T, bias=True).trace()) < 1e-12


def test_few_or_huge_vectors(spark):
    def table(vectors: list):
        return spark.createDataFrame(list(enumerate(vectors)), "vec_id int, embedding array<float>")

    assert whiten_vectors(table([])).count() == 0
    assert whiten_vectors(table([[1.0, 2.0]] * 3)).count() == 0
    found = whiten_vectors(table([[1e30, 0.0], [-1e30, 0.0]])).collect()
    assert [(r.component, abs(r.whitened), r.deviation) for r in found] == [(1, 1.0, 2**64)] * 2
