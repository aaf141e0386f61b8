"""Removal of passages that recur anywhere in a corpus.

A window is a fixed number of consecutive words. Every window contains one
*anchor*: of its phrases of eight words, the one with the least hash. Equal
windows have equal anchors, so a window can recur only where its anchor does.

1. All documents give their anchors, about one for every 14 words. Counting
   them confirms which phrases recur, and whether they always recur inside the
   same surrounding passage.
2. Each task compiles the recurring phrases of its own share of documents into
   an Aho-Corasick automaton and streams these documents through it. Every
   document is read once, however many phrases the corpus holds, and no
   automaton outgrows the documents of its task.
3. Where a phrase always stands in the same passage, all its windows recur.
   The windows of the others are counted one by one.

A word is coded as one byte for phrases, so that a phrase is a string of eight
letters and a number of 64 bits at once. Different phrases that share a code
cost time only: the decision always rests on 64-bit hashes of whole windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.llm.keys import KEY, keyed_texts
from plantilla.llm.saved import saved
from plantilla.llm.words import mix, pieces, sequence_hashes, span_hashes, split_words

#: Words in a phrase: eight codes of one byte make one 64-bit number.
PHRASE = 8

_ONCE, _SAME_PASSAGE, _VARYING = 0, 1, 2


def _least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` values the position of its least, the first among equals."""
    least, at, have = values, np.arange(len(values)), 1
    while have < width:
        step = min(have, width - have)
        later = least[step:] < least[:-step]
        least = np.where(later, least[step:], least[:-step])
        at = np.where(later, at[step:], at[:-step])
        have += step
    return at


class _Anchors:
    """The anchors of a piece of documents."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, window: int):
        self.words = split_words(data, bounds)
        self.hashes = self.words.hashes()
        self.codes = (self.hashes >> np.uint64(56)).astype(np.uint8)
        self.start, self.window_hash = sequence_hashes(self.hashes, self.words.first, window)
        if not len(self.start):
            self.phrase = self.at = self.group = self.size = np.zeros(0, dtype=np.int64)
            return
        phrases = np.lib.stride_tricks.sliding_window_view(self.codes, PHRASE)
        self.phrase = np.ascontiguousarray(phrases).view(">u8").ravel().astype(np.uint64)
        self.at = _least_in_window(mix(self.phrase), window - PHRASE + 1)[self.start]
        changes = (self.at[1:] != self.at[:-1]) | (self.start[1:] != self.start[:-1] + 1)
        self.group = np.flatnonzero(np.concatenate([[True], changes]))
        self.size = np.diff(np.append(self.group, len(self.start)))

    def documents(self, position: np.ndarray) -> np.ndarray:
        """The document, counted within the piece, that holds the window at each position."""
        return np.searchsorted(self.words.first, self.start[position], side="right") - 1


def _anchor_rows(window: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, bounds in pieces(batch.column("_text")):
                found = _Anchors(data, bounds, window)
                if not len(found.group):
                    continue
                first = found.start[found.group]
                passage = span_hashes(found.hashes, first, first + found.size + window - 1)
                passage = mix(passage + (found.at[found.group] - first).astype(np.uint64))
                source = pa.array(row + found.documents(found.group))
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(k).take(source) for k in KEY),
                        pa.array(found.phrase[found.at[found.group]].view(np.int64)),
                        pa.array(passage.view(np.int64)),
                    ],
                    names=[*KEY, "phrase", "passage"],
                )

    return rows


def _locate_rows(window: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("phrases")
            for row, end, data, bounds in pieces(batch.column("_text")):
                recurring = lists.slice(row, end - row).flatten()
                if not len(recurring):
                    continue
                automaton = ahocorasick.Automaton()
                phrases = recurring.field("phrase").to_numpy().astype(">i8").tobytes().decode("latin-1")
                for i, kind in enumerate(recurring.field("kind").to_pylist()):
                    automaton.add_word(phrases[i * PHRASE : (i + 1) * PHRASE], kind)
                automaton.make_automaton()
                found = _Anchors(data, bounds, window)
                located = np.zeros(len(found.codes) + 1, dtype=np.int8)
                for last, kind in automaton.iter(found.codes.tobytes().decode("latin-1")):
                    located[last - PHRASE + 1] = kind
                kinds = located[found.at]
                same = np.concatenate([[False], kinds == _SAME_PASSAGE, [False]])
                step = np.concatenate([[True], found.start[1:] != found.start[:-1] + 1, [True]]) if len(kinds) else np.ones(1, dtype=bool)
                opens = np.flatnonzero(same[1:-1] & (~same[:-2] | step[:-1]))
                closes = np.flatnonzero(same[1:-1] & (~same[2:] | step[1:]))
                single = np.flatnonzero(kinds == _VARYING)
                position = np.concatenate([opens, single])
                if not len(position):
                    continue
                source = pa.array(row + found.documents(position))
                base = found.words.first[found.documents(position)]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(k).take(source) for k in KEY),
                        pa.array((found.start[position] - base).astype(np.int32)),
                        pa.array((found.start[np.concatenate([closes, single])] - base).astype(np.int32)),
                        pa.array(
                            found.window_hash[position].view(np.int64),
                            mask=np.arange(len(position)) < len(opens),
                        ),
                    ],
                    names=[*KEY, "first", "last", "window_hash"],
                )

    return rows


def _cut_rows(window: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, totals, removed = [], [], []
            for text, spans in zip(batch.column("_text"), batch.column("spans"), strict=True):
                words = (text.as_py() or "").encode().split()
                totals.append(len(words))
                if spans.is_valid:
                    first = spans.values.field("first").to_numpy()
                    last = spans.values.field("last").to_numpy()
                    edges = np.bincount(first, minlength=len(words) + 1)
                    edges -= np.bincount(last + window, minlength=len(words) + 1)
                    keep = np.cumsum(edges)[:-1] == 0
                    words = list(compress(words, keep.tolist()))
                removed.append(totals[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())],
                names=["_id", "kept_text", "n_words", "n_removed"],
            )

    return rows


def remove_repeated_passages(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Take out every word that lies in a window of words occurring elsewhere too.

    Words are what ASCII spaces and control blanks separate, unchanged. All
    occurrences go, the first included; windows are judged on the input.
    Returns one row for each input row: the id, ``kept_text`` (the words left,
    joined by single spaces), ``n_words`` and ``n_removed``. A null or empty
    text has no words; a text shorter than a window keeps all of them. Repeated
    rows are copies of each other, so their windows recur. Other columns of
    ``docs`` are not read.
    """
    if window < PHRASE:
        raise ValueError(f"a window needs at least {PHRASE} words")
    texts = keyed_texts(docs, id_col, text_col)
    key_type = ", ".join(f"{k} {t}" for k, t in texts.dtypes[:2])
    anchors = texts.drop("_id").mapInArrow(_anchor_rows(window), f"{key_type}, phrase long, passage long")
    recurring = (
        anchors.groupBy("phrase")
        .agg(F.count("*").alias("n"), F.min("passage").alias("low"), F.max("passage").alias("high"))
        .where("n > 1")
        .select("phrase", F.when(F.col("low") == F.col("high"), _SAME_PASSAGE).otherwise(_VARYING).alias("kind"))
    )
    by_document = (
        anchors.drop("passage").join(recurring, "phrase").groupBy(*KEY).agg(F.collect_set(F.struct("phrase", "kind")).alias("phrases"))
    )
    located = texts.drop("_id").join(by_document, KEY)
    places = saved(located.mapInArrow(_locate_rows(window), f"{key_type}, first int, last int, window_hash long"), "recurring-windows")
    counted = places.where("window_hash IS NOT NULL")
    repeated = counted.groupBy("window_hash").count().where("count > 1").select("window_hash")
    spans = (
        places.where("window_hash IS NULL")
        .drop("window_hash")
        .unionByName(counted.join(repeated, "window_hash").drop("window_hash"))
        .groupBy(*KEY)
        .agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    )
    id_type = texts.schema["_id"].dataType.simpleString()
    return (
        texts.join(spans, KEY, "left")
        .drop(*KEY)
        .mapInArrow(_cut_rows(window), f"_id {id_type}, kept_text string, n_words long, n_removed long")
        .withColumnRenamed("_id", id_col)
    )


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document once passages of 35 words that recur are removed, as a digest."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
