"""Repeated passages and benchmark passages against brute-force searches on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from plantilla.llm import decontamination
from plantilla.llm.decontamination import find_benchmark_passages
from plantilla.llm.fm_index import FMIndex
from plantilla.llm.repeated_passages import remove_repeated_passages
from plantilla.llm.words import PUNCTUATION, pieces, split_words

SCHEMA = "doc_id long, text string, _text string, phrase int"


def texts(seed: int) -> list[str | None]:
    """Made-up texts over few words, so that passages recur, with odd ones among them."""
    draw = random.Random(seed)
    passage = " ".join(draw.choices("abcdefgh", k=30))
    made = [" ".join(draw.choices(["a", "b", "c", "É", "x,y", "Z"], k=draw.randint(0, 40))) for _ in range(12)]
    made += [f"{x}\t{passage}\n{y}" for x, y in zip(made[:4], made[4:8], strict=True)]
    return [*made, made[3], made[3], None, "", "   ", "solo", "w " * 60, "long " + passage * 50]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(rows)], SCHEMA)


def test_repeated_passages_match_brute_force(spark):
    rows, window = texts(1), 9
    words = [(t or "").encode().split() for t in rows]
    seen = Counter(tuple(w[s : s + window]) for w in words for s in range(len(w) - window + 1))
    found = {r.doc_id: r for r in remove_repeated_passages(frame(spark, rows), window).collect()}
    assert len(found) == len(rows)
    for i, w in enumerate(words):
        gone = {k for s in range(len(w) - window + 1) if seen[tuple(w[s : s + window])] > 1 for k in range(s, s + window)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone).decode()
        assert (found[i].kept_text, found[i].n_words, found[i].n_removed) == (kept, len(w), len(gone))


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = " ".join(map(str, range(20)))
    rows = spark.createDataFrame([(None, text), (None, text), (None, "1 2 3"), (5, None)], "doc_id long, text string")
    assert sorted(r.n_removed for r in remove_repeated_passages(rows, 10).collect()) == [0, 0, 20, 20]
    assert remove_repeated_passages(rows.limit(0), 10).count() == 0


def test_benchmark_passages_match_brute_force(spark, monkeypatch):
    rows = texts(2)
    items = [("i1", rows[2]), ("i2", rows[5]), ("i3", "B c"), ("i4", None), ("i5", "?!"), (None, rows[6]), ("i2", "solo")]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    phrases: dict[tuple, set] = {}
    for name, text in items:
        w = pattern.findall((text or "").translate(fold))
        for s in range(len(w) - min(6, len(w)) + 1) if w else ():
            phrases.setdefault(tuple(w[s : s + min(6, len(w))]), set()).add(name)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for block in (1 << 20, 20):  # one pass over the documents, then several
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
        found = {r.doc_id: r for r in find_benchmark_passages(frame(spark, rows), benchmark, 6).collect()}
        for i, text in enumerate(rows):
            w = pattern.findall((text or "").translate(fold))
            hits = [(s, p) for p in phrases for s in range(len(w) - len(p) + 1) if tuple(w[s : s + len(p)]) == p]
            covered = {k for s, p in hits for k in range(s, s + len(p))}
            assert {k for x in found[i].spans for k in range(x.first, x.last + 1)} == covered
            assert found[i].n_words == len(w)
            assert found[i]["items"] == sorted({n for _, p in hits for n in phrases[p] if n})
    assert find_benchmark_passages(frame(spark, rows), benchmark.limit(0)).where("size(spans) > 0").count() == 0


def test_index_finds_all_places():
    draw = np.random.default_rng(3)
    symbols = draw.integers(0, 4, 400)
    index = FMIndex(symbols, 3)
    for length in (1, 2, 5):
        phrases = draw.integers(1, 4, (30, length))
        for phrase, low, high in zip(phrases, *index.search(phrases), strict=True):
            want = [i for i in range(len(symbols) - length + 1) if (symbols[i : i + length] == phrase).all()]
            assert sorted(index.locate(np.arange(low, high)).tolist()) == want


def test_words_never_cross_documents():
    column = pa.array(["ab", "cd e", None, "", "É1-x"])
    for _, _, data, bounds in pieces(column):
        words = split_words(data, bounds, PUNCTUATION)
        assert [bytes(data[a:b]).decode() for a, b in zip(words.start, words.end, strict=True)] == ["ab", "cd", "e", "É1", "x"]
        assert words.counts().tolist() == [1, 2, 0, 0, 2]
