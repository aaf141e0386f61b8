"""Readers for files the sinks write: CSV, JSON lines and partitioned Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# CSV options that keep every value as written: quotes doubled inside quoted
# fields, no trimming, multi-line fields, NULL as an empty unquoted field and
# empty text as "".
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "enforceSchema": "false",
    "mode": "FAILFAST",
}


# When reading, an unquoted empty field is NULL and a quoted "" is empty text.
# The parser reports the first as ``nullValue`` and Spark then nulls any value
# equal to it, so a NUL character (never part of text data) stands in for it.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": ""}


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files with a header, checking the header against ``schema``."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON-lines documents with a declared schema (splittable files)."""
    return spark.read.schema(schema).json(path)


def read_partitioned_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned Parquet folder with a declared schema.

    The partition column comes back from folder names as the declared type, so
    text values such as '007' stay text. An empty folder gives zero rows with
    the full schema.
    """
    return spark.read.schema(schema).parquet(path)
