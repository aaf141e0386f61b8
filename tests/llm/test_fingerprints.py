"""Fingerprints against exact similarities of small made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from plantilla.llm.fingerprints import SAMPLES, fingerprints, likeness, likeness_after_edit


def _similarity(a: str, b: str) -> float:
    a, b = Counter(a.split()), Counter(b.split())
    return sum((a & b).values()) / sum((a | b).values())


def test_likeness_estimates_generalised_jaccard(spark):
    draw = random.Random(3)
    pairs = []
    for i in range(150):
        a = [f"w{i}x{int(draw.paretovariate(0.7))}" for _ in range(200)]  # words of its own, so that errors are independent
        kept = draw.randrange(200)
        b = a[:kept] + [f"v{i}x{int(draw.paretovariate(0.7))}" for _ in range(200 - kept)]
        pairs.append((i, " ".join(a), " ".join(b)))
    table = spark.createDataFrame(pairs, "i int, a string, b string")
    a = fingerprints(table, ["i"], "a").withColumnRenamed("fingerprint", "x")
    b = fingerprints(table, ["i"], "b").withColumnRenamed("fingerprint", "y")
    found = {r.i: r.near for r in a.join(b, "i").select("i", likeness(F.col("x"), F.col("y")).alias("near")).collect()}
    errors = [found[i] - _similarity(x, y) for i, x, y in pairs]
    assert abs(sum(errors) / len(errors)) < 0.02
    assert (sum(e**2 for e in errors) / len(errors)) ** 0.5 < 0.5 / SAMPLES**0.5 * 1.15


def test_odd_texts(spark):
    texts = [None, "", "!!", "??", "One two", "two, ONE", "word " * 30_000, "é", "日本", "one two", "a b"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "a", "x"), (None, "b", "y")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, fingerprint string")
    found = {r.doc_id: r.fingerprint for r in fingerprints(docs).collect()}
    assert len(found) == len(texts) + 1 and all(len(x) == 4 * SAMPLES for x in found.values())
    assert found[0] == found[1] and found[4] == found[5] == found[9] and found[None] == found[10]
    assert len(set(found.values())) == len(texts) - 3
    assert fingerprints(docs.limit(0)).count() == 0


def test_edits_take_the_next_document_by_falling_id(spark):
    texts = {5: "abcd", 9: None, 1: "日本語 text", -3: "x", 40: "z" * 7, 12: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    order = sorted(texts, reverse=True)
    found = {r.doc_id: r for r in likeness_after_edit(docs).collect()}
    assert sorted(found) == sorted(texts)
    for i, after in zip(order, [*order[1:], order[0]], strict=True):
        text, other = texts[i] or "", texts[after] or ""
        cut = len(text) // 2
        edited = text[: len(text) - cut] + other[:cut]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert found[i].near_next == (1 if text == other else 0)
        assert found[i].near_edited == 1 if edited == text else found[i].near_edited < 1
    assert likeness_after_edit(docs.limit(0)).count() == 0
