"""Publishing data as catalog tables with Spark's own catalog.

A write does not publish: a partitioned table shows a new or removed
partition folder only after its partitions are synced with storage.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantilla.schemas import ddl


def quote(name: str) -> str:
    """Back-quote each part of a possibly qualified name."""
    return ".".join("`" + p.replace("`", "``") + "`" for p in name.split("."))


def literal(text: str) -> str:
    """A SQL string literal for ``text`` (quotes and backslashes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}")


def create_external_table(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    location: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    properties: Mapping[str, str] | None = None,
) -> None:
    """Declare a table over existing files unless it already exists.

    ``schema`` lists the data columns followed by the partition columns.
    """
    parts = f" PARTITIONED BY ({', '.join(quote(c) for c in partition_by)})" if partition_by else ""
    props = ""
    if properties:
        props = " TBLPROPERTIES (" + ", ".join(f"{literal(k)}={literal(v)}" for k, v in properties.items()) + ")"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote(table)} ({ddl(schema)}) USING {fmt}{parts}"
        f" LOCATION {literal(location)}{props}"
    )


def sync_partitions(spark: SparkSession, table: str) -> None:
    """Register partition folders found in storage and drop those that are gone."""
    spark.sql(f"MSCK REPAIR TABLE {quote(table)} SYNC PARTITIONS")


def clear_partitions(spark: SparkSession, table: str, column: str, values: Iterable[str | None]) -> None:
    """Overwrite partitions of a single-column partitioned table with no rows, which also removes their folders."""
    schema = T.StructType([f for f in spark.table(table).schema.fields if f.name != column])
    for value in values:
        stated = "NULL" if value is None else literal(value)
        spark.sql(f"INSERT OVERWRITE TABLE {quote(table)} PARTITION ({quote(column)} = {stated}) SELECT * FROM {{nothing}}", nothing=spark.createDataFrame([], schema))


# Partition paths escape characters that are special in paths as %XX; the
# default partition holds NULL and empty values.
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_values(spark: SparkSession, table: str, column: str) -> DataFrame:
    """Registered partitions of a single-column partitioned table, as values."""
    parts = spark.sql(f"SHOW PARTITIONS {quote(table)}")
    raw = F.regexp_extract(F.col("partition"), f"^{column}=(.*)$", 1)
    decoded = F.url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))
    return parts.select(F.when(raw == _DEFAULT_PARTITION, F.lit(None)).otherwise(decoded).alias(column))


def table_columns(spark: SparkSession, table: str) -> DataFrame:
    """Columns of a table: position from 1, name, type and partition flag."""
    cols = spark.catalog.listColumns(table)
    rows = [(i + 1, c.name, c.dataType, bool(c.isPartition)) for i, c in enumerate(cols)]
    schema = "position int, col_name string, data_type string, is_partition boolean"
    return spark.createDataFrame(rows, schema)


def table_location(spark: SparkSession, table: str) -> str | None:
    """Storage location of a registered table, or None if it is absent."""
    if not spark.catalog.tableExists(table):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(table)}").where("col_name = 'Location'").collect()
    return rows[0].data_type if rows else None


def same_location(a: str, b: str) -> bool:
    def norm(p: str) -> str:
        p = p[len("file:"):] if p.startswith("file:") else p
        while p.startswith("//"):
            p = p[1:]
        return p.rstrip("/")

    return norm(a) == norm(b)


def register_current(spark: SparkSession, table: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Register files as a table, re-pointing an existing registration elsewhere.

    The table is external: dropping a stale registration leaves its files alone.
    """
    current = table_location(spark, table)
    if current is not None and not same_location(current, path):
        spark.sql(f"DROP TABLE {quote(table)}")
    return register_path(spark, table, path, fmt)


def register_path(
    spark: SparkSession, table: str, path: str, fmt: str = "parquet", options: Mapping[str, str] | None = None
) -> DataFrame:
    """Register existing files as a table (schema discovered from them) unless it exists."""
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, path=path, source=fmt, **dict(options or {}))
    return spark.table(table)


def infer_parquet_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Register a partitioned Parquet folder by discovering columns and partitions."""
    register_path(spark, table, path, "parquet")
    try:
        spark.catalog.recoverPartitions(table)
    except Exception as err:  # an unpartitioned folder has nothing to recover
        if "not partitioned" not in str(err).lower() and "NOT_A_PARTITIONED_TABLE" not in str(err):
            raise
    return spark.table(table)


def infer_csv_table(spark: SparkSession, table: str, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Register CSV files with a header, inferring column types from the data.

    Inference reads the data once; on large inputs a ``sampling_ratio`` below
    1 bounds that cost.
    """
    opts = {
        "header": "true",
        "inferSchema": "true",
        "samplingRatio": str(sampling_ratio),
        "multiLine": "true",
        "escape": '"',
    }
    return register_path(spark, table, path, "csv", opts)
