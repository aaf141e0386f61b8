"""Near-duplicate texts and similar vectors against all pairs of small made-up tables."""

from __future__ import annotations

import random

import numpy as np

from plantilla.llm import links
from plantilla.llm.near_duplicates import BANDS, ROWS, _classes, near_duplicate_classes
from plantilla.llm.prob_minhash import probability_jaccard, sketches
from plantilla.llm.similar_vectors import link_similar_vectors


def test_near_copies_share_a_class(spark):
    draw = random.Random(4)
    base = [[f"w{draw.randrange(9999)}" for _ in range(120)] for _ in range(6)]
    near = [[*b[:60], "changed", *b[61:]] for b in base[:3]]
    rows = [" ".join(x) for x in base + near] + [" ".join(base[0]).upper() + " !", "", None, "...", "two words", "Two, words"]
    found = near_duplicate_classes(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    classes = {r.doc_id: r.class_id for r in found}
    assert [classes[i] for i in range(len(rows))] == [0, 1, 2, 3, 4, 5, 0, 1, 2, 0, 10, 11, 12, 13, 13]


def test_no_texts_and_repeated_null_ids(spark):
    rows = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (3, "a b c d e f")], "doc_id long, text string")
    assert near_duplicate_classes(rows.limit(0)).count() == 0
    assert {r.class_id for r in near_duplicate_classes(rows).collect()} == {3}


def test_sketches_estimate_probability_jaccard():
    draw = np.random.default_rng(5)
    a = np.unique(draw.integers(1, 1 << 60, 300, dtype=np.uint64))
    b = np.unique(np.concatenate([a[:240], draw.integers(1, 1 << 60, 60, dtype=np.uint64)]))
    weight_a, weight_b = draw.integers(1, 5, len(a)), draw.integers(1, 5, len(b))
    weights = {x: (u, 0) for x, u in zip(a.tolist(), weight_a.tolist(), strict=True)}
    weights |= {x: (weights.get(x, (0, 0))[0], v) for x, v in zip(b.tolist(), weight_b.tolist(), strict=True)}
    exact = sum(1 / sum(max(p / u, q / v) for p, q in weights.values()) for u, v in weights.values() if u and v)
    assert abs(probability_jaccard((a, weight_a), (b, weight_b)) - exact) < 1e-9
    found = sketches(np.repeat([0, 1], [len(a), len(b)]), np.concatenate([a, b]), np.concatenate([weight_a, weight_b]), 2, 4000)
    assert abs((found[0] == found[1]).mean() - exact) < 0.04


def test_alike_texts_are_compared_though_their_sketches_agree_less():
    text = (np.arange(9, dtype=np.uint32), np.ones(9, dtype=np.uint32))
    sketch = np.zeros((2, BANDS * ROWS), dtype=np.uint32)
    sketch[1, 82:] = 1  # at similarity 0.8, 1 pair in 10,000 agrees in so few slots or fewer
    assert _classes([text, text], sketch, np.arange(2), np.zeros(2), 0.8) == [(0, 1)]


def test_vector_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(links, "BLOCK", 16)  # so that large buckets are cut
    draw = np.random.default_rng(6)
    centres = draw.standard_normal((4, 16))
    vectors = [(centres[i % 4] + 0.05 * draw.standard_normal(16)).tolist() for i in range(120)]
    vectors[40:70:3] = [vectors[4]] * 10  # copies, some of them under another label
    rows = [(i, v, i % 3 if i % 7 else None) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None, *vectors[0][1:]], [float("nan"), *vectors[0][1:]], [float("inf"), *vectors[0][1:]], vectors[0][:8]]
    rows += [(200 + i, v, 0) for i, v in enumerate(odd)]
    found = link_similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    labels = np.array([-i if r[2] is None else r[2] + 1 for i, r in enumerate(rows[:120], 1)])
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels) & ~np.eye(120, dtype=bool)
    root = np.arange(120)
    for _ in range(120):
        root = np.minimum(root, np.where(near, root, 999).min(axis=1))
    want = {i: (int(near[i].sum()), int(root[i])) for i in range(120)} | {200 + i: (0, 200 + i) for i in range(len(odd))}
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == want
