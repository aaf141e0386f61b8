"""From raw documents to token files for training, in five stages.

Each stage takes the documents that the one before kept, as a table, and
returns those it keeps itself; the last one writes token files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.llm.decontamination import find_benchmark_passages
from plantilla.llm.mixing import WEIGHTS, count_tokens, mix_to_weights
from plantilla.llm.near_duplicates import near_duplicate_classes
from plantilla.llm.quality_model import GOOD, fit_quality, score_quality, statistics_of
from plantilla.llm.saved import saved
from plantilla.llm.token_files import token_file_index


def _row(docs: DataFrame) -> Column:
    """What a decision is about: an id and its text, so that different texts with one id are judged apart."""
    return F.struct(docs["doc_id"].alias("doc_id"), F.xxhash64(docs["text"]).alias("text"))


def _texts(docs: DataFrame, *more: str) -> DataFrame:
    return docs.select(_row(docs).alias("row"), "text", *more)


def _keep(docs: DataFrame, chosen: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``docs`` that are among the chosen ones (``row``)."""
    chosen = chosen.select(F.col("row").alias("_chosen_row"))
    return docs.join(chosen, _row(docs) == chosen["_chosen_row"], how)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep what the quality classifier, fitted on all labels, calls good. Null texts are judged as empty ones."""
    statistics = saved(statistics_of(_texts(docs), "row"), "document-statistics")
    model = fit_quality(statistics.withColumn("id", F.col("id.doc_id")), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _keep(docs, score_quality(statistics, model).where(F.col("score") >= GOOD).withColumnRenamed("id", "row"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates: the one with the least id.

    Of rows that repeat an id and its text, one stays. Texts without words are
    duplicates of nothing else.
    """
    kept = _keep(docs, near_duplicate_classes(_texts(docs), id_col="row").where("row = class_id"))
    repeated = saved(docs.groupBy(_row(docs).alias("row")).count().where("count > 1"), "repeated-rows")
    return _keep(kept, repeated, "left_anti").unionByName(_keep(kept, repeated).dropDuplicates(["doc_id", "text"]))


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that repeat no passage of a benchmark item."""
    found = find_benchmark_passages(_texts(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col="row")
    return _keep(docs, found.where(F.size("spans") == 0))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep nine tenths of the tokens, nearer to the target weights; no document is repeated.

    Rows without a source or a language form parts of their own. Rows that
    repeat an id and its text stay or go together.
    """
    texts = _texts(docs, "source", "lang")
    return _keep(docs, mix_to_weights(texts, count_tokens(), share=0.9, weights=WEIGHTS, most_epochs=1, id_col="row").where("copies > 0"))


def token_output(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents' token ids to files and return each document's place in them; null texts have the end id only."""
    return token_file_index(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("mixing to target weights", mixed_documents),
    ("token output", token_output),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each one's result is written before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
