"""Exports of source rows to files, each read back to prove nothing changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantilla.plans.steps import reviews
from plantilla.schemas import REVIEW, REVIEW_COLUMNS
from plantilla.sinks.files import write_csv, write_json
from plantilla.sources.files import read_csv, read_json_lines
from plantilla.workspace import run_dir


def export_reviews_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every review as UTF-8 CSV with a header, then read it back."""
    path = run_dir(spark, "reviews-csv")
    write_csv(reviews(spark, source_dir), path, REVIEW_COLUMNS)
    return read_csv(spark, path, REVIEW)


def export_reviews_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every review as a JSON document per line, then read it back."""
    path = run_dir(spark, "reviews-json")
    write_json(reviews(spark, source_dir), path)
    return read_json_lines(spark, path, REVIEW)
