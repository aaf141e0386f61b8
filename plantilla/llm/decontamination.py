"""Search of training documents for passages of benchmark items.

The benchmark's windows of words are the phrases. Each task indexes its share
of the documents, shard by shard, and looks all phrases up by backward search.
Words that occur in no phrase cannot be part of a hit; they separate the runs
of words that are indexed, and runs shorter than every phrase are left out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.llm.fm_index import FMIndex
from plantilla.llm.keys import KEY, keyed_texts
from plantilla.llm.saved import saved
from plantilla.llm.words import PUNCTUATION, buffers, pieces, span_hashes, split_words

#: A shard is indexed once it holds this many words that occur in phrases.
SHARD_WORDS = 1 << 20

#: Benchmark text that is searched for in one pass over the documents. Its phrases take about ten times
#: as much memory in every task.
BLOCK_BYTES = 8 << 20

_FOUND = "n_words long, spans array<struct<first:int,last:int>>, items array<string>"


@dataclass
class Phrases:
    """The distinct windows of some benchmark items, as numbers of distinct words.

    ``owners`` holds, for the windows of each length, the items that contain
    them as places in ``names``, and where the items of each window begin.
    """

    vocabulary: np.ndarray
    by_length: dict[int, np.ndarray]
    owners: dict[int, tuple[np.ndarray, np.ndarray]]
    names: list[str]

    @classmethod
    def of(cls, ids: list[str | None], texts: list[str | None], window: int) -> Phrases:
        data, bounds = buffers(pa.array(texts, pa.string()))
        words = split_words(data, bounds, PUNCTUATION, folded=True)
        hashes, counts = words.hashes(), words.counts()
        vocabulary, symbols = np.unique(hashes, return_inverse=True)
        symbols = (symbols + 1).astype(np.int32)
        names = sorted({x for x in ids if x is not None})
        place = {name: i for i, name in enumerate(names)}
        item_name = np.array([place.get(x, -1) for x in ids], dtype=np.int64)
        found = cls(vocabulary, {}, {}, names)
        lengths = np.minimum(counts, window)
        for length in np.unique(lengths[lengths > 0]).tolist():
            items = np.flatnonzero(lengths == length)
            n = counts[items] - length + 1
            start = np.arange(n.sum()) + np.repeat(words.first[items] - (np.cumsum(n) - n), n)
            _, one, which = np.unique(span_hashes(hashes, start, start + length), return_index=True, return_inverse=True)
            found.by_length[length] = np.lib.stride_tricks.sliding_window_view(symbols, length)[start[one]]
            name = np.repeat(item_name[items], n)
            owned = np.unique((which * len(names) + name)[name >= 0])
            owner = owned // max(len(names), 1)
            found.owners[length] = np.searchsorted(owner, np.arange(len(one) + 1)), owned - owner * len(names)
        return found


class _Shard:
    """Documents of a task that wait for being indexed together."""

    def __init__(self, phrases: Phrases):
        self.phrases, self.shortest = phrases, min(phrases.by_length, default=1)
        self.clear()

    def clear(self) -> None:
        self.batches, self.symbols, self.words, self.first, self.total, self.size = [], [], [], [], 0, 0

    def add(self, keys: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray) -> None:
        words = split_words(data, bounds, PUNCTUATION, folded=True)
        self.batches.append(keys)
        self.first.append(words.first[:-1] + self.total)
        vocabulary = self.phrases.vocabulary
        if len(vocabulary) and len(words.start):
            hashes = words.hashes()
            place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = vocabulary[place] == hashes
            # a run ends at an unknown word and at the end of a document
            ends = np.zeros(len(known) + 1, dtype=bool)
            ends[words.first] = True
            ends[:-1] |= ~known
            ends[1:] |= ~np.append(known, False)[:-1]
            edges = np.flatnonzero(ends)
            start, length = edges[:-1], np.diff(edges)
            good = known[start] & (length >= self.shortest)
            start, length = start[good], length[good] + 1
            offset = np.repeat(start - (np.cumsum(length) - length), length)
            at = np.arange(length.sum()) + offset
            last = np.cumsum(length) - 1
            symbols = place[np.minimum(at, len(place) - 1)] + 1
            symbols[last] = 0
            self.symbols.append(symbols)
            self.words.append(at + self.total)
            self.size += len(at)
        self.total += len(words.start)

    def results(self) -> Iterator[pa.RecordBatch]:
        if not self.batches:
            return
        first = np.append(np.concatenate(self.first), self.total)
        edges = np.zeros(self.total + 1, dtype=np.int64)
        n_names = max(len(self.phrases.names), 1)
        hits = [np.zeros(0, dtype=np.int64)]
        if self.size:
            at = np.concatenate(self.words)
            index = FMIndex(np.concatenate(self.symbols), len(self.phrases.vocabulary))
            for length, phrases in self.phrases.by_length.items():
                low, high = index.search(phrases)
                count = high - low
                which = np.repeat(np.arange(len(phrases)), count)
                rows = np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)
                start = at[index.locate(rows)]
                np.add.at(edges, start, 1)
                np.add.at(edges, start + length, -1)
                document = np.searchsorted(first, start, side="right") - 1
                pairs = np.unique(document * len(phrases) + which)
                document, which = pairs // len(phrases), pairs % len(phrases)
                begin, names = self.phrases.owners[length]
                count = begin[which + 1] - begin[which]
                owner = np.arange(count.sum()) + np.repeat(begin[which] - (np.cumsum(count) - count), count)
                hits.append(np.unique(np.repeat(document, count) * n_names + names[owner]))
        inside = np.cumsum(edges)[:-1] > 0
        starts, ends = inside.copy(), inside.copy()
        edge = first[1:-1]
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edge = edge[(edge > 0) & (edge < self.total)]
        starts[edge], ends[edge - 1] = inside[edge], inside[edge - 1]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
        document = np.searchsorted(first, starts, side="right") - 1
        spans = pa.StructArray.from_arrays(
            [pa.array((x - first[document]).astype(np.int32)) for x in (starts, ends)], names=["first", "last"]
        )
        found = np.unique(np.concatenate(hits))
        items = pa.array(self.phrases.names, pa.string()).take(pa.array(found % n_names))
        begin = np.searchsorted(found // n_names, np.arange(len(first)))
        keys = pa.Table.from_batches(self.batches).combine_chunks()
        yield from (
            keys.append_column("n_words", pa.array(np.diff(first)))
            .append_column("spans", pa.ListArray.from_arrays(pa.array(np.searchsorted(document, np.arange(len(first))), pa.int32()), spans))
            .append_column("items", pa.ListArray.from_arrays(pa.array(begin, pa.int32()), items))
            .to_batches(max_chunksize=10_000)
        )
        self.clear()


def _search_rows(phrases: Phrases):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _Shard(phrases)
        for batch in batches:
            keys = batch.select([x for x in batch.schema.names if x != "_text"])
            for row, end, data, bounds in pieces(batch.column("_text")):
                shard.add(keys.slice(row, end - row), data, bounds)
                if shard.size >= SHARD_WORDS or shard.total >= 8 * SHARD_WORDS:
                    yield from shard.results()
        yield from shard.results()

    return rows


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, window: int) -> Iterator[Phrases]:
    """The benchmark's phrases, a bounded block of items at a time."""
    ids, texts, size = [], [], 0
    items = benchmark.select(F.col(f"`{id_col}`").cast("string"), F.col(f"`{text_col}`")).where(F.col(f"`{text_col}`").isNotNull())
    for name, text in items.toLocalIterator():
        if ids and size + len(text) > BLOCK_BYTES:
            yield Phrases.of(ids, texts, window)
            ids, texts, size = [], [], 0
        ids.append(name)
        texts.append(text)
        size += len(text)
    yield Phrases.of(ids, texts, window)


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Find every place where a document repeats a window of a benchmark item.

    Words are runs of letters and digits (every non-ASCII character counts as a
    letter), with A-Z as a-z. An item of fewer words than a window is one
    shorter window; an item without words matches nothing. Returns one row for
    each input row: the id, ``n_words``, ``spans`` (merged runs of hit words,
    counted from 0, both ends included) and ``items`` (ids of the items found,
    sorted as text). Null texts have no words; items without an id mark words
    but are not listed. A large benchmark is searched for in several passes,
    each over all documents.
    """
    texts = keyed_texts(docs, id_col, text_col)
    id_type = texts.schema["_id"].dataType.simpleString()
    blocks = _blocks(benchmark, item_col, item_text_col, window)
    first, second = next(blocks), next(blocks, None)
    if second is None:
        found = texts.drop(*KEY).mapInArrow(_search_rows(first), f"_id {id_type}, {_FOUND}")
        return found.withColumnRenamed("_id", id_col)
    key_type = ", ".join(f"{k} {t}" for k, t in texts.dtypes[:2])
    # each pass is written before the next block is read, so that the driver holds a few blocks only
    passes = [
        saved(texts.mapInArrow(_search_rows(block), f"{key_type}, _id {id_type}, {_FOUND}"), "benchmark-passages") for block in chain([first, second], blocks)
    ]
    union = reduce(DataFrame.unionByName, passes)
    merged = F.aggregate(
        F.array_sort(F.flatten(F.collect_list("spans"))),
        F.expr("CAST(array() AS array<struct<first:int,last:int>>)"),
        lambda done, x: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["last"] + 1 >= x["first"]),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(F.struct(F.element_at(done, -1)["first"].alias("first"), F.greatest(F.element_at(done, -1)["last"], x["last"]).alias("last"))),
            ),
        ).otherwise(F.concat(done, F.array(x))),
    )
    return (
        union.groupBy(*KEY, "_id")
        .agg(
            F.max("n_words").alias("n_words"),
            merged.alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
            (F.count("*") / len(passes)).cast("int").alias("_rows"),
        )
        .withColumn("_rows", F.explode(F.sequence(F.lit(1), "_rows")))
        .drop(*KEY, "_rows")
        .withColumnRenamed("_id", id_col)
    )


def benchmark_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document repeat benchmark passages of ten words, and of which items."""
    found = find_benchmark_passages(
        spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet")
    )
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["last"] - x["first"] + 1)
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
