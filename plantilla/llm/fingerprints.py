"""Fingerprints of documents by consistent weighted sampling, in plain Spark expressions.

A document is a set of terms, its words, each weighted by how often it occurs.
For every sample each term draws two gamma values and a uniform one from its own
hash. The weight, rounded down on a grid of powers that these set, gives the time
at which the term arrives, and the earliest arrival is the sample. Two documents
share a sample with a chance equal to their generalised Jaccard similarity: the sum
of the lesser weights over the sum of the greater ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantilla.llm.saved import saved

#: Samples in a fingerprint. The likeness of two fingerprints has a standard error of 0.06 at most.
SAMPLES = 64

#: Hexadecimal digits of one sample. Different samples agree by chance once in 65,536.
DIGITS = 4

#: Arrivals surely later than this many times the expected first one are not worked out. One sample in
#: ten million has no earlier one; it is a sample like any other, with the value of an empty set.
LATEST = 16.0

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out a single time for each row."""
    return F.element_at(F.transform(F.array(value), use), 1)


def weighted_terms(text: Column) -> Column:
    """The hashed words of a text, A-Z as a-z, each with how often it occurs, as an array of (term, weight, words in all).

    A text without words has one term, itself.
    """

    def runs(hashes: Column) -> Column:
        n = F.size(hashes)
        starts = F.filter(F.sequence(F.lit(0), n - 1), lambda i: (i == 0) | (F.get(hashes, i) != F.get(hashes, i - 1)))

        def terms(starts: Column) -> Column:
            return F.transform(
                starts, lambda at, i: F.struct(F.get(hashes, at).alias("term"), (F.coalesce(F.get(starts, i + 1), n) - at).alias("weight"), n.alias("n_words"))
            )

        return _once(starts, terms)

    words = F.transform(F.array_remove(F.split(F.lower(text), _BETWEEN_WORDS), ""), lambda w: F.xxhash64(w))
    return _once(F.sort_array(_once(words, lambda w: F.when(F.size(w) > 0, w).otherwise(F.array(F.xxhash64(text))))), runs)


def _uniform(bits: Column, first: int, width: int) -> Column:
    """A number between 0 and 1, never either, from some bits of a hash."""
    part = F.shiftrightunsigned(bits, first).bitwiseAND(F.lit((1 << width) - 1))
    return part * F.lit(2.0**-width) + F.lit(2.0 ** -(width + 1))


def _arrival(number: int) -> Column:
    """The logarithm of when a term arrives in one sample; null if surely too late to be the first.

    The negative logarithm of a product of two uniform numbers is a gamma value
    of shape 2. Such a value is at least 1 less the product, which bounds the
    arrival from below without a logarithm.
    """
    bits = F.xxhash64("term", F.lit(number))
    shrink, late = _uniform(bits, 0, 12) * _uniform(bits, 12, 12), _uniform(bits, 24, 14) * _uniform(bits, 38, 14)
    offset = _uniform(bits, 52, 12)
    step = -F.ln(shrink)
    arrival = F.ln(-F.ln(late)) - step * (F.floor(F.col("log_weight") / step + offset) - offset + 1)
    return F.when((1 - late) * shrink <= F.col("latest"), arrival)


def fingerprints(docs: DataFrame, id_cols: Sequence[str] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """The fingerprint of every whole text: ``id_cols`` and ``fingerprint``, a text of hexadecimal digits.

    Texts with the same words, equally often, have the same fingerprint. A null
    text is an empty one. Rows that share an id, null ones included, are parts of
    one document. Other columns are left out.
    """
    keys = [F.col(f"`{c}`").alias(f"id_{i}") for i, c in enumerate(id_cols)]
    terms = docs.select(*keys, F.inline(weighted_terms(F.coalesce(F.col(f"`{text_col}`"), F.lit("")))))
    terms = terms.select(*terms.columns[: len(keys)], "term", F.ln("weight").alias("log_weight"), (F.col("weight") * LATEST / F.col("n_words")).alias("latest"))
    samples = terms.groupBy(*terms.columns[: len(keys)]).agg(*[F.min(_arrival(i)).alias(f"sample_{i}") for i in range(SAMPLES)])
    digits = [F.lpad(F.hex(F.hash(f"sample_{i}").bitwiseAND(F.lit((1 << 4 * DIGITS) - 1))), DIGITS, "0") for i in range(SAMPLES)]
    return samples.select(*[F.col(f"id_{i}").alias(c) for i, c in enumerate(id_cols)], F.concat(*digits).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """The share of samples that two fingerprints have in common: an estimate of the documents' similarity."""
    same = F.filter(F.sequence(F.lit(1), F.lit(SAMPLES * DIGITS), F.lit(DIGITS)), lambda i: F.substr(a, i, F.lit(DIGITS)) == F.substr(b, i, F.lit(DIGITS)))
    return F.size(same) / F.lit(float(SAMPLES))


def _next_ids(ids: DataFrame) -> DataFrame:
    """Adds ``next_id`` to rows with a unique ``doc_id``: the next lower one, or the highest after the lowest.

    Each task orders a range of ids; only the first id of each range is looked at globally.
    """
    ordered = ids.repartitionByRange(F.desc("doc_id")).sortWithinPartitions(F.desc("doc_id"))
    ordered = saved(ordered.withColumn("part", F.spark_partition_id()), "ordered-ids")
    firsts = ordered.groupBy("part").agg(F.max("doc_id").alias("first"))
    every = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    firsts = firsts.select("part", F.coalesce(F.lead("first").over(Window.orderBy("part")), F.max("first").over(every)).alias("first_after"))
    within = ordered.withColumn("next_id", F.lead("doc_id").over(Window.partitionBy("part").orderBy(F.desc("doc_id"))))
    return within.join(firsts, "part").select(*ids.columns, F.coalesce("next_id", "first_after").alias("next_id"))


def likeness_after_edit(docs: DataFrame) -> DataFrame:
    """How much the fingerprint of each document stays alike when the next document's beginning replaces its second half.

    ``docs`` has unique ids ``doc_id`` and a ``text``. Documents follow each
    other by falling id, and the first one comes after the last.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = _next_ids(texts.select("doc_id", F.length("text").cast("long").alias("n_chars")))
    pairs = pairs.withColumn("cut", F.floor(F.col("n_chars") / 2).cast("int"))
    # both joins take the texts by their ids, so that they are shuffled once
    wanted = pairs.select(F.col("doc_id").alias("before"), "next_id", "n_chars", "cut")
    begins = texts.join(wanted, F.col("doc_id") == F.col("next_id"))
    begins = begins.select(F.col("before").alias("doc_id"), "n_chars", "cut", F.substr("text", F.lit(1), F.col("cut")).alias("begin"))
    edited = F.concat(F.substr("text", F.lit(1), (F.col("n_chars") - F.col("cut")).cast("int")), "begin")
    both = texts.join(begins, "doc_id").select("doc_id", "text", edited.alias("edited"))
    versions = F.array(F.struct(F.lit("").alias("edited_sha256"), F.col("text")), F.struct(F.sha2("edited", 256).alias("edited_sha256"), F.col("edited").alias("text")))
    found = saved(fingerprints(both.select("doc_id", F.inline(versions)), ["doc_id", "edited_sha256"]), "fingerprints")
    own = found.where("edited_sha256 = ''").select("doc_id", "fingerprint")
    changed = found.where("edited_sha256 <> ''").withColumnRenamed("fingerprint", "edited_fingerprint")
    following = own.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    return (
        pairs.join(following, "next_id")
        .join(own, "doc_id")
        .join(changed, "doc_id")
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            "fingerprint",
            "edited_fingerprint",
            likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
            likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        )
    )


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how alike they stay after an edit and are to the next document's."""
    return likeness_after_edit(spark.read.parquet(f"{source_dir}/documents.parquet"))
