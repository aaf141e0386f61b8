"""How the sources of each language differ in their words.

A term's share of a group is smoothed and counted in billionths, so that every
step is exact integer arithmetic. A term stands out for a source if its share
there exceeds its share of the language. Which terms stand out most follows from
two counts alone: many occurrences in the source, few in the language. So each
task keeps only the terms that few others beat in both, and the exact ranking
looks at those.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantilla.llm.saved import saved
from plantilla.llm.skyband import skyband
from plantilla.llm.words import mix, pieces, split_words

#: Bytes between terms: every ASCII byte but letters.
BETWEEN = np.zeros(256, dtype=bool)
BETWEEN[:0x80] = True
BETWEEN[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = False

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32

UNIT = 1_000_000_000

#: Rows that a task holds before it works on them.
_ROWS = 200_000


def reference_sql() -> str:
    """The whole report as SQL over ``documents``, for checking it with another engine."""
    return (resources.files("plantilla.llm") / "source_divergence.sql").read_text(encoding="utf-8")


def _term_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms of some documents: language, source, term, occurrences, and documents that hold it."""
    for batch in batches:
        group = pc.struct_field(batch.column("group"), "lang"), pc.struct_field(batch.column("group"), "source")
        for row, end, data, bounds in pieces(batch.column("text"), 4 << 20):
            words = split_words(data, bounds, BETWEEN, folded=True)
            if not len(words.start):
                continue
            langs, sources = (x.slice(row, end - row).dictionary_encode() for x in group)
            kind = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
            hashes, document = words.hashes(), words.document_of_word()
            at, times = np.unique(hashes ^ mix(document.astype(np.uint64)), return_index=True, return_counts=True)[1:]
            kind = kind[document[at]]
            first, which = np.unique(hashes[at] ^ mix(kind.astype(np.uint64)), return_index=True, return_inverse=True)[1:]
            place = at[first]
            lengths = words.end[place] - words.start[place]
            ends = np.concatenate([[0], np.cumsum(lengths)])
            letters = _LOWER[data[np.arange(ends[-1]) + np.repeat(words.start[place] - ends[:-1], lengths)]]
            terms = pa.LargeStringArray.from_buffers(len(place), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters.tobytes()))
            lang, source = np.divmod(kind[first], len(sources.dictionary))
            yield pa.RecordBatch.from_arrays(
                [
                    langs.dictionary.take(pa.array(lang)),
                    sources.dictionary.take(pa.array(source)),
                    terms.cast(pa.string()),
                    pa.array(np.bincount(which, times, len(place)).astype(np.int64)),
                    pa.array(np.bincount(which, minlength=len(place))),
                ],
                names=["lang", "source", "term", "n", "documents"],
            )


def common_terms(docs: DataFrame, least_documents: int = 3) -> DataFrame:
    """The terms of each language that occur in enough of its documents: ``lang``, ``term``, ``in_lang`` and ``counts`` by source."""
    found = docs.select(F.struct("lang", "source").alias("group"), "text").mapInArrow(_term_rows, "lang string, source string, term string, n long, documents long")
    found = found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    counts = F.collect_list(F.struct("source", "n")).alias("counts")
    terms = found.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("in_lang"), counts)
    return saved(terms.where(F.col("documents") >= least_documents).drop("documents"), "common-terms")


def share(count: np.ndarray, total: int) -> np.ndarray:
    """Smoothed shares in billionths; three steps, so that no product leaves 64 bits."""
    whole, rest = np.zeros_like(count), count + 1
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + more
    return whole + 1


def _share(count: str, total: str) -> Column:
    return F.expr(f"1 + ({UNIT}BD * ({count} + 1)) div {total}")


def _pair_rows(totals: dict[str, dict[str, int]]):
    """Sums, over a task's terms, of how far each source's shares lie from each other source's."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                own = totals[lang]
                places, smoothed = pa.array(list(own)), list(own.values())
                counts = batch.column("counts").filter(pc.equal(langs.indices, code))
                size = max(1, (1 << 21) // len(own))
                for start in range(0, len(counts), size):
                    part = counts.slice(start, size)
                    cells = part.flatten()
                    table = np.zeros((len(part), len(own)), dtype=np.int64)
                    row = np.repeat(np.arange(len(part)), part.value_lengths().to_numpy())
                    table[row, pc.index_in(pc.struct_field(cells, "source"), places).to_numpy()] = pc.struct_field(cells, "n").to_numpy()
                    shares = np.stack([share(x, t) for x, t in zip(table.T, smoothed, strict=True)])
                    total = sums.setdefault(lang, np.zeros((len(own),) * 2, dtype=np.int64))
                    for i, mine in enumerate(shares):
                        total[i] += ((mine - shares) ** 2 // shares).sum(axis=1)
        for lang, total in sums.items():
            names = list(totals[lang])
            i, j = np.nonzero(~np.eye(len(names), dtype=bool))
            columns = [pa.array([lang] * len(i), pa.string()), pa.array(names).take(pa.array(i)), pa.array(names).take(pa.array(j)), pa.array(total[i, j])]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "item", "value"])

    return rows


def _band_rows(k: int):
    """Of each group's terms, those that fewer than ``k`` others in the same task beat in all ways."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, 0

        def band(held: list) -> pa.Table:
            table = pa.Table.from_batches(held).combine_chunks()
            group = np.unique(table["group"].to_numpy(), return_inverse=True)[1]
            order = np.argsort(group, kind="stable")
            early = np.empty(len(table), dtype=np.int64)
            early[pc.sort_indices(table["term"]).to_numpy()] = np.arange(len(table))
            n, in_lang = table["n"].to_numpy(), table["in_lang"].to_numpy()
            stay = [own[skyband(n[own], in_lang[own], early[own], k)] for own in np.split(order, np.flatnonzero(np.diff(group[order])) + 1)]
            return table.take(pa.array(np.concatenate(stay)))

        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            size += batch.num_rows
            if size > 2 * last + _ROWS:
                kept = band(held)
                held, size = kept.to_batches(), len(kept)
                last = size
                if size > 5 * _ROWS:  # very many groups: they are merged later
                    yield from held
                    held, size, last = [], 0, 0
        if held:
            yield from band(held).to_batches()

    return rows


def source_divergence(docs: DataFrame, most_terms: int = 200, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Compare the term shares of each source with the other sources of its language, and with the language.

    With p the share in the source and q the one compared with, the value is
    (p - q)² / q, rounded down. Returns ``lang``, ``source``, ``part``, ``item``,
    ``value`` and ``rank``: part ``pair`` has every other source of the language, by
    the sum over all terms, and part ``term`` the ``most_terms`` terms of the
    source that stand out most. Equal values rank by item. Null languages, sources and
    texts are empty ones; repeated rows count as documents of their own.
    """
    docs = docs.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(name) for name, c in (("lang", lang_col), ("source", source_col), ("text", text_col))])
    terms = common_terms(docs)
    each = terms.select("lang", "term", "in_lang", F.inline("counts"))
    sizes = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("in_all"))
    groups = docs.select("lang", "source").distinct().join(each.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
    groups = groups.join(sizes, "lang", "left").select("lang", "source", (F.coalesce("n", F.lit(0)) + F.col("terms")).alias("total"), (F.col("in_all") + F.col("terms")).alias("lang_total"))
    groups = saved(groups, "source-sizes")
    # one number for each source; the result has a row for each two of them
    totals: dict[str, dict[str, int]] = {}
    for r in groups.where("total IS NOT NULL").toLocalIterator():
        totals.setdefault(r.lang, {})[r.source] = r.total
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = terms.select("lang", "counts").mapInArrow(_pair_rows(totals), "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = groups.select("lang", "source").join(others, "lang").where("source <> item").join(pairs, ["lang", "source", "item"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    banded = each.select(F.xxhash64("lang", "source").alias("group"), "lang", "source", "term", "n", "in_lang")
    banded = banded.mapInArrow(_band_rows(most_terms), banded.schema).join(groups, ["lang", "source"])
    banded = banded.select("lang", "source", "term", _share("n", "total").alias("p"), _share("in_lang", "lang_total").alias("q")).where("p > q")
    banded = banded.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = [x.withColumn("rank", F.row_number().over(order)) for x in (pairs, banded)]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= most_terms))


def divergence_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the sources of all documents differ in their words, by language."""
    return source_divergence(spark.read.parquet(f"{source_dir}/documents.parquet"))
