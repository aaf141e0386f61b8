"""A quality classifier: boosted trees over statistics of whole documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.llm.boosted_trees import Trees, fit_trees
from plantilla.llm.saved import saved
from plantilla.llm.words import pieces, split_words

#: About how many labelled documents a model is fitted on at most, chosen by a hash of their ids.
FIT_ROWS = 40_000

#: Score from which a document counts as good.
GOOD = 0.7

# Classes of bytes that are counted: lower case, upper case, digits, blanks, line ends, non-ASCII
# first and following bytes, then marks of sentences, of mark-up, of separation, of shouting and other ones.
_CLASS = np.full(256, 12, dtype=np.uint8)
for _number, _members in enumerate(
    [range(0x61, 0x7B), range(0x41, 0x5B), b"0123456789", b" \t\r", b"\n", range(0xC0, 0x100), range(0x80, 0xC0), b".", b",;:", b"{}<>=/\\[]()_", b"|", b"!?"]
):
    _CLASS[[*_members]] = _number
_CLASSES = 13


def _per_document(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return sums[first[1:]] - sums[first[:-1]]


def document_statistics(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of numbers for each document; all of them are 0 for an empty text."""
    n = len(bounds) - 1
    kinds = _CLASS[data]
    documents = np.repeat(np.arange(n), np.diff(bounds))
    counts = np.bincount(documents * _CLASSES + kinds, minlength=n * _CLASSES).reshape(n, _CLASSES)
    size = np.maximum(np.diff(bounds), 1)
    words = split_words(data, bounds)
    n_words = np.maximum(words.counts(), 1)
    lengths = words.end - words.start
    owner = words.document_of_word()
    hashes = words.hashes()
    again = np.zeros(len(hashes), dtype=bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    order = np.lexsort((hashes, owner))
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    at = np.flatnonzero(fresh)
    repeats = np.diff(np.append(at, len(order)))
    most = np.zeros(n)
    np.maximum.at(most, owner[order][at], repeats)
    first_kind, last_kind = kinds[words.start], kinds[words.end - 1]
    before_last = kinds[np.maximum(words.end - 2, words.start)]
    shares = [
        first_kind == 1,
        last_kind == 7,
        last_kind == 8,
        last_kind >= 9,
        (last_kind >= 7) & (before_last >= 7) & (lengths > 1),
        lengths == 1,
        lengths > 12,
        (first_kind == 1) & (last_kind == 1) & (lengths > 1),
        first_kind >= 7,
        again,
    ]
    return np.column_stack(
        [
            counts / size[:, None],
            *(_per_document(x, words.first) / n_words for x in shares),
            _per_document(lengths, words.first) / n_words,
            np.sqrt(np.maximum(_per_document(lengths.astype(np.float64) ** 2, words.first) / n_words - (_per_document(lengths, words.first) / n_words) ** 2, 0)),
            np.bincount(owner[order][at], minlength=n) / n_words,
            np.bincount(owner[order][at], minlength=n) / np.sqrt(n_words),
            most / n_words,
            np.log1p(words.counts()),
            counts[:, 4] / n_words,
        ]
    ).astype(np.float32)


def _statistics_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, bounds in pieces(batch.column("text")):
            found = document_statistics(data, bounds)
            packed = [x.tobytes() for x in found]
            yield pa.RecordBatch.from_arrays([batch.column("id").slice(row, end - row), pa.array(packed, pa.binary())], names=["id", "statistics"])


def statistics_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``statistics`` (32-bit floats packed in bytes) of every whole text; null counts as empty."""
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return texts.mapInArrow(_statistics_rows, f"id {texts.schema['id'].dataType.simpleString()}, statistics binary")


def fit_quality(statistics: DataFrame, labels: DataFrame, most_rows: int = FIT_ROWS, id_col: str = "doc_id", label_col: str = "quality") -> Trees:
    """Fit the trees on all labelled documents, or on about ``most_rows`` of them if there are more; rows without an id or a label are left out. Without any, all documents score alike."""
    known = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("int").alias("label")).dropna()
    part = most_rows / max(known.count(), 1)
    known = known.where(F.shiftrightunsigned(F.xxhash64("id"), 11) / float(1 << 53) < part)
    rows = statistics.join(known, "id").select("statistics", "label").toPandas()
    features = [np.frombuffer(bytes(x), dtype=np.float32) for x in rows["statistics"]]
    return fit_trees(features, rows["label"].to_numpy())


def score_quality(statistics: DataFrame, model: Trees) -> DataFrame:
    """The id and the ``score`` of every row of statistics: 0 to 1, higher where label 1 is likelier."""
    trees = statistics.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = b"".join(batch.column("statistics").to_pylist())
            scores = trees.value.scores(np.frombuffer(packed, dtype=np.float32).reshape(batch.num_rows, -1)) if packed else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores)], names=["id", "score"])

    return statistics.mapInArrow(rows, f"id {statistics.schema['id'].dataType.simpleString()}, score double")


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a model that never saw the fourth of the ids held out from it.

    One row for each document, repeated rows and null ids included: doc_id,
    ``held_out``, ``score`` and ``predicted``. Only the text decides a score.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    statistics = saved(statistics_of(docs), "document-statistics")
    model = fit_quality(statistics, labels.where(~held_out))
    return score_quality(statistics, model).select(
        F.col("id").alias("doc_id"),
        F.coalesce(F.crc32(F.col("id").cast("string").cast("binary")) % 4 == 2, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality score of every document, with the documents held out from fitting marked."""
    return quality_scores(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/labels.parquet"))
