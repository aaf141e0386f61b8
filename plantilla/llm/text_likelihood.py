"""Masked pseudo-likelihood of documents under a model trained on the corpus itself.

A word's probability is that of its class, given the words on both sides, times
its share of the class. The number of classes grows with the vocabulary. The
most frequent words are classes of their own; hashes deal the others out to the
remaining classes. Every word keeps its own count: tasks hold those of frequent
words, and the others are joined to the documents. Each text is split and looked up
once; training and scoring read the classes of its words. Every word of every
document trains the network once: each task trains a copy on its own documents,
and the copies are averaged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.llm.masked_network import Network, Trainer, neighbours
from plantilla.llm.saved import saved
from plantilla.llm.words import PUNCTUATION, mix, pieces, split_words

#: Most words whose counts are sent to all tasks; a join finds the counts of the others.
SENT_WORDS = 1 << 16

#: Fewest groups of classes; there are as many classes in each.
LEAST_GROUPS = 16

#: Learning rates of the training rounds, which share out the words among them.
RATES = (0.01, 0.003)

#: Networks that are averaged at once, so that the driver never holds more of them.
AVERAGED = 16

#: Words that are worked on at once.
_PIECE_WORDS = 1 << 18

_BATCH = 4096
_POSITIVE = (1 << 63) - 1


def _place(sorted_words: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``words`` are listed, and where those are."""
    if not len(sorted_words):
        return np.zeros(len(words), dtype=bool), np.zeros(0, dtype=np.int64)
    place = np.minimum(np.searchsorted(sorted_words, words), len(sorted_words) - 1)
    listed = sorted_words[place] == words
    return listed, place[listed]


@dataclass
class FrequentWords:
    """What every task knows: frequent words by their 64-bit hash, with their counts, and the classes.

    ``own_class`` is -1 for words that share a class.
    """

    words: np.ndarray
    counts: np.ndarray
    own_class: np.ndarray
    class_counts: np.ndarray

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class and the count of each word; 0 for words that aren't frequent."""
        shared = len(self.class_counts) // 2
        classes = (shared + (words & np.uint64(_POSITIVE)) % np.uint64(len(self.class_counts) - shared)).astype(np.int64)
        counts = np.zeros(len(words))
        listed, place = _place(self.words, words)
        counts[listed] = self.counts[place]
        own = self.own_class[place]
        classes[listed] = np.where(own >= 0, own, classes[listed])
        return classes, counts


@dataclass
class Vocabulary:
    """``counts`` has every word's hash and count."""

    counts: DataFrame
    frequent: FrequentWords


def _count_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words, counts, size = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)], 0

    def merged() -> tuple[np.ndarray, np.ndarray]:
        word, at = np.unique(np.concatenate(words), return_inverse=True)
        return word, np.bincount(at, np.concatenate(counts), len(word)).astype(np.int64)

    for batch in batches:
        for _, _, data, bounds in pieces(batch.column("text"), 4 << 20):
            word, n = np.unique(split_words(data, bounds, PUNCTUATION, folded=True).hashes(), return_counts=True)
            words.append(word)
            counts.append(n)
            size += len(word)
        if size > 4_000_000:
            word, n = merged()
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], names=["word", "n"])
            words, counts, size = words[:1], counts[:1], 0
    word, n = merged()
    yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], names=["word", "n"])


def learn_vocabulary(texts: DataFrame) -> Vocabulary:
    """Count the words of all texts."""
    counts = saved(texts.mapInArrow(_count_rows, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    # the most frequent words: those above a count that at most SENT_WORDS of them reach
    steps = counts.groupBy(F.floor(F.log2("n") * 16).alias("step")).count().orderBy(F.desc("step")).toPandas()
    reached = steps["step"][steps["count"].cumsum() <= SENT_WORDS]
    least = int(reached.min()) if len(reached) else 1 << 16
    top = counts.where(F.floor(F.log2("n") * 16) >= least).toPandas().sort_values(["n", "word"], ascending=[False, True])
    groups = max(LEAST_GROUPS, int(np.ceil(float(steps["count"].sum()) ** 0.25)))
    n_own = groups**2 // 2
    hashed = F.lit(n_own) + F.col("word").bitwiseAND(F.lit(_POSITIVE)) % F.lit(groups**2 - n_own)
    totals = counts.groupBy(hashed.alias("class")).agg(F.sum("n").alias("n")).toPandas()
    word, n = top["word"].to_numpy(dtype=np.int64).view(np.uint64), top["n"].to_numpy(dtype=np.float64)
    class_counts = np.zeros(groups**2)
    class_counts[totals["class"].to_numpy(dtype=np.int64)] = totals["n"]
    home = FrequentWords(word[:0], n[:0], np.zeros(0, dtype=np.int64), class_counts).look_up(word[:n_own])[0]
    np.subtract.at(class_counts, home, n[:n_own])
    class_counts[: len(home)] = n[:n_own]
    own_class = np.where(np.arange(len(word)) < n_own, np.arange(len(word)), -1)
    order = np.argsort(word)
    return Vocabulary(counts, FrequentWords(word[order], n[order], own_class[order], class_counts))


def round_of_words(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The training round in which each word is predicted, and a random order of the words.

    The round depends only on the place in the text and the text's length, so
    that it is the same however the texts are dealt out to tasks.
    """
    counts = np.diff(first)
    place = np.arange(first[-1]) - np.repeat(first[:-1], counts)
    draw = mix(place.astype(np.uint64) + np.repeat(mix(counts.astype(np.uint64)), counts))
    return (draw % np.uint64(len(RATES))).astype(np.int64), np.argsort(mix(np.arange(first[-1], dtype=np.uint64)))


def look_up_words(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Split every whole text once: the classes of its words, and what the frequent ones add to its log-probability.

    The other words are listed, each with how often the text has it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary.frequent)
    kind = _class_type(len(vocabulary.frequent.class_counts))

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        log_class_counts = np.log(np.maximum(known.class_counts, 1))
        for batch in batches:
            for row, end, data, bounds in pieces(batch.column("text")):
                words = split_words(data, bounds, PUNCTUATION, folded=True)
                hashes = words.hashes()
                classes, counts = known.look_up(hashes)
                sums = np.concatenate([[0.0], np.cumsum(np.log(np.maximum(counts, 1)) - log_class_counts[classes])])
                # the other words of each text, each once with how often it occurs
                other = np.flatnonzero(counts == 0)
                text, word = words.document_of_word()[other], hashes[other]
                order = np.lexsort((word, text))
                text, word = text[order], word[order]
                new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (word[1:] != word[:-1])])[: len(text)])
                first = pa.array(np.searchsorted(text[new], np.arange(end - row + 1)), pa.int32())
                ends = pa.py_buffer((words.first * kind.itemsize).astype(np.int64))
                packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), end - row, [None, ends, pa.py_buffer(classes.astype(kind).tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(row, end - row),
                        packed.cast(pa.binary()),
                        pa.array(sums[words.first[1:]] - sums[words.first[:-1]]),
                        pa.ListArray.from_arrays(first, pa.array(word[new].view(np.int64))),
                        pa.ListArray.from_arrays(first, pa.array(np.diff(new, append=len(text)))),
                    ],
                    names=["id", "classes", "known", "words", "times"],
                )

    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    found = texts.mapInArrow(rows, f"id {id_type}, classes binary, known double, words array<long>, times array<long>")
    return saved(found.withColumn("row", F.monotonically_increasing_id()), "word-classes")


def _class_type(classes: int) -> np.dtype:
    return np.dtype("<u2" if classes <= 1 << 16 else "<u4")


def _class_pieces(column: pa.Array, kind: np.dtype) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts: first row, end row, the classes of all words, and the first word of each text."""
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(column).to_numpy())]) // kind.itemsize
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(ends, ends[row] + _PIECE_WORDS, side="right")) - 1)
        classes = np.frombuffer(b"".join(column.slice(row, end - row).to_pylist()), dtype=kind).astype(np.int64)
        yield row, end, classes, ends[row : end + 1] - ends[row]
        row = end


def train_network(texts: DataFrame, vocabulary: Vocabulary) -> Network:
    """Train on every word of every text, looked up before, once, in as many rounds as there are ``RATES``."""
    network = Network.new(vocabulary.frequent.class_counts)
    groups = network.groups
    kind = _class_type(groups**2)
    for number, rate in enumerate(RATES):
        start = network.pack()

        def rows(batches: Iterable[pa.RecordBatch], start=start, rate=rate, number=number) -> Iterator[pa.RecordBatch]:
            trainer, trained = Trainer(Network.unpack(start, groups), rate), 0
            for batch in batches:
                for _, _, classes, first in _class_pieces(batch.column("classes"), kind):
                    turn, order = round_of_words(first)
                    masked = order[turn[order] == number]
                    around = neighbours(classes, first, masked, groups**2)
                    for at in range(0, len(masked), _BATCH):
                        trainer.step(around[at : at + _BATCH], classes[masked[at : at + _BATCH]])
                    trained += len(masked)
            if trained:
                yield pa.RecordBatch.from_arrays([pa.array([trainer.network.pack()], pa.binary()), pa.array([float(trained)])], names=["network", "weight"])

        copies = saved(texts.select("classes").mapInArrow(rows, "network binary, weight double"), "networks")
        left = copies.count()
        while left > AVERAGED:
            left = -(-left // AVERAGED)
            copies = saved(copies.repartition(left).mapInArrow(_average_rows, "network binary, weight double"), "networks")
        averaged = _average(copies.collect())
        network = Network.unpack(averaged[0], groups) if averaged[1] else network
    return network


def _average(copies: list) -> tuple[bytes, float]:
    """The weighted mean of packed networks, and the sum of their weights."""
    total, mean = 0.0, np.zeros(0)
    for packed, weight in copies:
        values = np.frombuffer(packed, dtype=np.float32).astype(np.float64)
        total += weight
        mean = mean + (values - mean) * (weight / total) if len(mean) else values
    return mean.astype(np.float32).tobytes(), total


def _average_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packed, total = _average([(x.as_py(), w.as_py()) for b in batches for x, w in zip(b.column(0), b.column(1), strict=True)])
    if total:
        yield pa.RecordBatch.from_arrays([pa.array([packed], pa.binary()), pa.array([total])], names=["network", "weight"])


def score_texts(texts: DataFrame, vocabulary: Vocabulary, network: Network, id_col: str = "doc_id") -> DataFrame:
    """Sum over all words of a text, looked up before, the log-probability of the word, given the others around it.

    A word that the vocabulary lacks counts as seen half a time. Returns one row
    for each input row: the id, ``n_words``, ``log_likelihood`` (0 without
    words) and ``perplexity`` (null without words).
    """
    shared = texts.sparkSession.sparkContext.broadcast((network.pack(), network.groups))
    kind = _class_type(network.groups**2)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained = Network.unpack(*shared.value)
        for batch in batches:
            for row, end, classes, first in _class_pieces(batch.column("classes"), kind):
                chances = trained.log_chances(neighbours(classes, first, np.arange(len(classes)), trained.groups**2), classes)
                sums = np.concatenate([[0.0], np.cumsum(chances, dtype=np.float64)])
                known = batch.column("known").slice(row, end - row).to_numpy() + sums[first[1:]] - sums[first[:-1]]
                own = [batch.column(c).slice(row, end - row) for c in ("row", "id")]
                yield pa.RecordBatch.from_arrays([*own, pa.array(np.diff(first)), pa.array(known)], names=["row", "id", "n_words", "known"])

    id_type = texts.schema["id"].dataType.simpleString()
    found = texts.select("row", "id", "classes", "known").mapInArrow(rows, f"row long, id {id_type}, n_words long, known double")
    others = texts.select("row", F.explode(F.arrays_zip("words", "times")).alias("x")).select("row", F.col("x.words").alias("word"), F.col("x.times").alias("times"))
    others = others.join(vocabulary.counts, "word", "left").groupBy("row").agg(F.sum(F.col("times") * F.log(F.coalesce("n", F.lit(0.5)))).alias("others"))
    total = F.col("known") + F.coalesce("others", F.lit(0.0))
    return found.join(others, "row", "left").select(
        F.col("id").alias(id_col),
        "n_words",
        F.when(F.col("n_words") > 0, total).otherwise(0.0).alias("log_likelihood"),
        F.when(F.col("n_words") > 0, F.exp(-total / F.col("n_words"))).alias("perplexity"),
    )


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well each document fits a language model of the whole corpus."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    vocabulary = learn_vocabulary(docs.select("text"))
    texts = look_up_words(docs, vocabulary)
    return score_texts(texts, vocabulary, train_network(texts, vocabulary))
