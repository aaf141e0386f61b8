"""License mentions in documents, by ordered signature rules in plain Spark expressions."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.llm.license_rules import BETWEEN, EVIDENCE, license_rules

#: Phrases that are always reported: their label, and their words.
BASE_PHRASES = {"gpl": "gnu general public license", "apache": "apache license", "cc-by": "cc by", "mit": "mit license"}

_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
_RULE = "array<struct<priority:int,label:string,keyword:string,pattern:string,certainty:double>>"


def _count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"{_WORD}+")).cast("long")


def _phrase_places(text: Column, n_words: Column, label: str, phrase: str) -> Column:
    """How often a phrase stands in the text, and the word that its first and last place start at."""
    words = phrase.split()
    parts = F.split(text, f"(?i)(?<!{_WORD}){BETWEEN.join(words)}(?!{_WORD})", -1)
    n = F.size(parts) - 1
    return F.when(
        n > 0,
        F.struct(
            F.lit(label).alias("label"),
            n.cast("long").alias("n"),
            _count_words(F.element_at(parts, 1)).alias("first"),
            (n_words - len(words) - _count_words(F.element_at(parts, -1))).alias("last"),
        ),
    )


def _matches(text: Column, rule: Column) -> Column:
    """All places of one rule's signature, as spans of characters."""
    between = F.split(text, rule["pattern"], -1)
    found = F.regexp_extract_all(text, rule["pattern"], F.lit(0))

    def length(parts: Column) -> Column:
        return F.aggregate(parts, F.lit(0), lambda n, x: n + F.length(x))

    def span(match: Column, i: Column) -> Column:
        start = length(F.slice(between, F.lit(1), i + 1)) + length(F.slice(found, F.lit(1), i))
        return F.struct(
            rule["priority"].alias("priority"), rule["label"].alias("label"), rule["certainty"].alias("certainty"), start.alias("start"), (start + F.length(match)).alias("end")
        )

    return F.transform(found, span)


def scan_licenses(docs: DataFrame, rules: list[dict] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find license statements in every whole text.

    A cheap pattern first sets aside the documents without any evidence; of the
    rest, only rules whose keyword occurs are tried. A match inside another
    one's span gives way to it unless its own rule comes first.

    Returns one row for each document: the id, ``n_words``, ``base`` (an array
    with label, n, first and last word of each base phrase found) and
    ``detections`` (label, certainty, priority and span of every match that
    stays). Null and empty texts have no words and no matches.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    listed = F.from_json(F.lit(json.dumps(license_rules() if rules is None else rules)), _RULE)
    read = docs.select(F.col(f"`{id_col}`").alias("_id"), text.alias("_text")).select(
        "_id", "_text", F.col("_text").rlike(f"(?i){EVIDENCE}").alias("_evidence"), _count_words(F.col("_text")).alias("n_words")
    )
    plain = F.concat(F.lit(" "), F.regexp_replace(F.lower("_text"), BETWEEN, " "), F.lit(" "))
    phrases = [_phrase_places(F.col("_text"), F.col("n_words"), k, v) for k, v in BASE_PHRASES.items()]
    base_type = "array<struct<label:string,n:long,first:long,last:long>>"
    read = read.select(
        "_id",
        "n_words",
        F.when(F.col("_evidence"), F.array_compact(F.array(*phrases))).otherwise(F.expr(f"CAST(array() AS {base_type})")).alias("base"),
        F.when(F.col("_evidence"), plain).alias("_plain"),
    )
    tried = F.filter(listed, lambda r: F.contains(F.col("_plain"), r["keyword"]))
    found = F.when(F.col("_plain").isNotNull(), F.flatten(F.transform(tried, lambda r: _matches(F.col("_plain"), r))))
    read = read.select("_id", "n_words", "base", found.alias("_found"))

    def hidden(x: Column) -> Column:
        def covers(y: Column) -> Column:
            wider = (y["start"] <= x["start"]) & (y["end"] >= x["end"])
            return wider & (y["priority"] < x["priority"])

        return F.exists("_found", covers)

    stays = F.filter("_found", lambda x: ~hidden(x))
    return read.select(F.col("_id").alias(id_col), "n_words", "base", F.coalesce(stays, F.filter(F.array(F.lit(None)), lambda x: F.lit(False)).cast("array<struct<priority:int,label:string,certainty:double,start:int,end:int>>")).alias("detections"))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Base phrases and detected licenses of every document, with how certain the surest statement is."""
    found = scan_licenses(spark.read.parquet(f"{source_dir}/documents.parquet"))
    base, detected = F.transform("base", lambda x: x["label"]), F.transform("detections", lambda x: x["label"])
    return found.select(
        "doc_id",
        "n_words",
        F.aggregate("base", F.lit(0).cast("long"), lambda n, x: n + x["n"]).alias("n_base"),
        F.array_min(F.transform("base", lambda x: x["first"])).alias("first_word"),
        F.array_max(F.transform("base", lambda x: x["last"])).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, detected)), ",").alias("labels"),
        F.greatest(
            F.coalesce(F.array_max(F.transform("detections", lambda x: x["certainty"])), F.lit(0.0)),
            F.when(F.size("base") > 0, F.lit(0.5)).otherwise(F.lit(0.0)),
        ).alias("score"),
    )
