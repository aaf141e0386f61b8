"""Classes of near-duplicate documents by ProbMinHash sketches.

1. Every document becomes a sketch of its weighted shingles, cut into bands;
   documents that share a whole band share a bucket. Of equal texts one stands
   for all.
2. Members of a bucket are compared, the most alike first, by the exact
   similarity of their shingles, until no two of them that may be alike are
   left in different classes.
3. The first bands settle most classes. The others only look at buckets whose
   members still belong to several classes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.llm.keys import KEY, keyed_texts
from plantilla.llm.links import comparisons, components, each_comparison, together
from plantilla.llm.prob_minhash import probability_jaccard, sketches, weighted_shingles
from plantilla.llm.saved import saved
from plantilla.llm.words import PUNCTUATION, mix, pieces, span_hashes, split_words

#: Two documents of similarity 0.8 share one of these bands but for 5 in 100,000 cases;
#: with those that ``ALLOWANCE`` loses, 6 in 100,000 are missed.
BANDS, ROWS = 25, 5

#: Bands that are compared in the first round.
FIRST_BANDS = 4

#: Sketches that agree in a share of slots this far below the wanted similarity are not compared
#: (at 0.8 this loses 1 in 100,000).
ALLOWANCE = 0.16

_PIECE = 4 << 20


def _sketched(data: np.ndarray, bounds: np.ndarray, shingle: int) -> tuple:
    words = split_words(data, bounds, PUNCTUATION, folded=True)
    found = weighted_shingles(words, shingle)
    return words, found, sketches(*found, len(bounds) - 1, BANDS * ROWS)


def _band_rows(shingle: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in pieces(batch.column("_text"), _PIECE):
                words, _, sketch = _sketched(data, bounds, shingle)
                n = end - row
                buckets = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (n, BANDS))
                for column in np.moveaxis(sketch.reshape(n, BANDS, ROWS), 2, 0):
                    buckets = mix(buckets + column)
                counts = words.counts()
                text = mix(span_hashes(words.hashes(), words.first[:-1], words.first[1:]) + counts.astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(k).slice(row, n) for k in (*KEY, "_id")),
                        pa.array(text.view(np.int64), mask=counts == 0),
                        pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * BANDS, pa.int32()), pa.array(np.ascontiguousarray(buckets).view(np.int64).ravel())),
                    ],
                    names=[*KEY, "_id", "node", "buckets"],
                )

    return rows


def _shingle_rows(shingle: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in pieces(batch.column("_text"), _PIECE):
                _, (document, hashes, weight), sketch = _sketched(data, bounds, shingle)
                # half of a hash is enough within two documents; the shingles of one that share it count as one
                half = hashes >> np.uint64(32)
                one = np.flatnonzero(np.concatenate([[True], (half[1:] != half[:-1]) | (document[1:] != document[:-1])])) if len(half) else half.astype(np.int64)
                weight = np.add.reduceat(weight, one) if len(one) else weight
                first = np.searchsorted(document[one], np.arange(end - row + 1))
                each = np.stack([half[one], np.minimum(weight, (1 << 32) - 1).astype(np.uint64)], axis=1).astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("node").slice(row, end - row),
                        pa.array([x.tobytes() for x in (sketch >> np.uint64(32)).astype("<u4")], pa.binary()),
                        pa.array([each[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary()),
                    ],
                    names=["node", "sketch", "shingles"],
                )

    return rows


def _classes(rows: list[tuple[np.ndarray, np.ndarray]], sketch: np.ndarray, label: np.ndarray, side: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Pairs of rows that are alike and join all classes that can be joined."""
    _, label = np.unique(label, return_inverse=True)
    parent = list(range(int(label.max()) + 1))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    least = int(np.ceil((similarity - ALLOWANCE) * sketch.shape[1]))
    found = []
    for start in range(0, len(rows), 256):
        part = sketch[start : start + 256]
        agree = np.zeros((len(part), len(rows)), dtype=np.uint8 if sketch.shape[1] < 256 else np.uint16)
        for slot in range(sketch.shape[1]):
            agree += part[:, slot, None] == sketch[:, slot]
        a, b = np.nonzero(agree >= least)
        score = agree[a, b]
        a += start
        fit = (a < b) & (label[a] != label[b])
        if side.min() != side.max():
            fit &= side[a] != side[b]
        found.append(np.stack([a[fit], b[fit], score[fit]]))
    pairs = np.concatenate(found, axis=1)
    pairs = pairs[:2, np.argsort(-pairs[2], kind="stable")]
    links = []
    for a, b in pairs.T.tolist():
        x, y = root(label[a]), root(label[b])
        if x != y and probability_jaccard(rows[a], rows[b]) >= similarity:
            parent[y] = x
            links.append((a, b))
    return links


def _compare_rows(similarity: float):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in each_comparison(batches):
            node, one = np.unique(group.column("node").to_numpy(), return_index=True)
            if len(node) < 2:
                continue
            group = group.take(pa.array(one))
            sketch = np.frombuffer(b"".join(group.column("sketch").to_pylist()), dtype="<u4").reshape(len(node), -1)
            shingles = [np.frombuffer(x, dtype="<u4").reshape(-1, 2) for x in group.column("shingles").to_pylist()]
            links = _classes([(x[:, 0], x[:, 1]) for x in shingles], sketch, group.column("label").to_numpy(), group.column("block").to_numpy(), similarity)
            if links:
                a, b = np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], names=["a", "b"])

    return rows


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8, shingle: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The class of every document: documents linked, directly or by others, by a similarity of ``similarity`` or more.

    Compared are the shingles of ``shingle`` words (runs of letters and digits,
    A-Z as a-z), each as often as it occurs; a shorter text is one shingle.
    Similarity is the probability Jaccard: the Jaccard similarity where no
    shingle repeats. Returns one row for each input row: the id and
    ``class_id``, the least id of its class. Texts without words are alone.
    Rows that share an id and a text are one document.
    """
    texts = keyed_texts(docs, id_col, text_col)
    kinds = dict(texts.dtypes)
    key_type = ", ".join(f"{k} {kinds[k]}" for k in (*KEY, "_id"))
    banded = saved(texts.mapInArrow(_band_rows(shingle), f"{key_type}, node long, buckets array<long>"), "text-bands")
    distinct = banded.where("node IS NOT NULL").groupBy("node").agg(F.min(F.struct(*KEY)).alias("key"), F.min("buckets").alias("buckets"))
    members = distinct.select("node", F.posexplode("buckets").alias("band", "bucket"))
    shared = members.groupBy("bucket").count().where("count > 1").select("bucket")
    members = saved(members.join(shared, "bucket"), "shared-buckets")
    keys = distinct.join(members.select("node").distinct(), "node").select("node", "key.*")
    shingles = saved(
        texts.drop("_id").join(keys, KEY).select("node", "_text").mapInArrow(_shingle_rows(shingle), "node long, sketch binary, shingles binary"),
        "shingles",
    )

    def compared(rows: DataFrame) -> DataFrame:
        rows = together(comparisons(rows.select("bucket", "node", "label")).join(shingles, "node"))
        return saved(rows.mapInArrow(_compare_rows(similarity), "a long, b long"), "similar-texts")

    first = compared(members.where(F.col("band") < FIRST_BANDS).withColumn("label", F.col("node")))
    classes = components(first)
    labelled = members.where(F.col("band") >= FIRST_BANDS).join(classes, "node", "left").withColumn("label", F.coalesce("root", "node"))
    mixed = labelled.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("bucket")
    classes = components(first.unionByName(compared(labelled.join(mixed, "bucket"))))
    rooted = banded.select("_id", "node").join(classes, "node", "left").select("_id", F.coalesce("root", "node").alias("root"))
    least = rooted.where("root IS NOT NULL").groupBy("root").agg(F.min("_id").alias("class_id"))
    return rooted.join(least, "root", "left").select(F.col("_id").alias(id_col), F.coalesce("class_id", "_id").alias("class_id"))


def document_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate class of every document; the least id of each class is kept."""
    found = near_duplicate_classes(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return found.select("*", (F.col("doc_id") == F.col("class_id")).alias("kept"))
