"""Reading named tables with a declared schema.

A *source folder* holds one Parquet dataset per table, named ``<table>.parquet``.
Catalog tables are read by name. Either way the job states the columns it
needs, fails naming any that is missing, and reads only those columns, so
Parquet scans prune everything else.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Most bytes of files for one task that sorts what it reads: in memory, such rows take about ten times as much.
SORTED_READ_BYTES = 16 * 1024 * 1024


@contextmanager
def small_reads(spark: SparkSession) -> Iterator[None]:
    """Let tasks of jobs that run meanwhile read few enough bytes of files to sort them in memory.

    All rows are read, by more tasks. A lower limit of the session stays.
    """
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    limit = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    spark.conf.set(setting, str(min(limit, SORTED_READ_BYTES)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def _resolver(df: DataFrame) -> dict[str, str]:
    # Column names resolve case-insensitively, as Spark SQL does by default.
    out: dict[str, str] = {}
    for c in df.columns:
        out.setdefault(c.lower(), c)
    for c in df.columns:
        out[c] = c
    return out


def require_columns(df: DataFrame, required: list[str], source: str) -> None:
    """Raise naming every required column the source lacks."""
    names = _resolver(df)
    missing = [c for c in required if c not in names and c.lower() not in names]
    if missing:
        raise ValueError(f"source {source!r} lacks required column(s): {', '.join(missing)}")


def conform(df: DataFrame, schema: T.StructType, source: str, strict: bool = True) -> DataFrame:
    """Select the schema's columns in order, cast to its types.

    With ``strict``, a missing column is an error; otherwise it is filled with
    NULL (used for optional columns only).
    """
    if strict:
        require_columns(df, schema.fieldNames(), source)
    types = {f.name: f.dataType for f in df.schema.fields}
    names = _resolver(df)
    cols = []
    for f in schema.fields:
        actual = names.get(f.name, names.get(f.name.lower()))
        if actual is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif types[actual] == f.dataType:
            cols.append(F.col(f"`{actual}`").alias(f.name))
        else:
            cols.append(F.col(f"`{actual}`").try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


@dataclass(frozen=True)
class SourceSpec:
    """Where one source of the job lives and how to read it.

    ``kind`` is one of ``parquet`` (a path), ``table`` (a catalog name),
    ``jdbc`` (``location`` is the table, ``options`` carry url and driver),
    ``documents`` (a document collection through any Spark data source;
    ``options`` carry ``format`` and its options; an empty location leaves the
    place to them), ``csv`` or ``json`` (paths). ``columns`` gives the source's
    own name of a column where it differs, as in ``{"antiguedad": "antigüedad"}``.
    """

    kind: str
    location: str
    options: dict = field(default_factory=dict)
    columns: dict = field(default_factory=dict)


def _read_documents(spark: SparkSession, fmt: str, options: dict, location: str, schema: T.StructType, source: str) -> DataFrame:
    """Read documents with the declared columns, failing on any that no document names.

    Documents have no columns of their own; their names come from one pass over
    all of them. A field that is always null is named.
    """
    reader = spark.read.format(fmt).options(**options)
    found = reader.load(location or None)
    declared = spark.read.format(fmt).options(**options).schema(schema).load(location or None)
    if found.columns or not declared.isEmpty():
        require_columns(found, schema.fieldNames(), source)
    return declared


def read_source(spark: SparkSession, spec: SourceSpec, schema: T.StructType, name: str) -> DataFrame:
    """Read one source and conform it to ``schema``, failing on missing columns."""
    opts = dict(spec.options)
    own_name = {c: spec.columns.get(c, c) for c in schema.fieldNames()}
    declared = T.StructType([T.StructField(own_name[f.name], f.dataType) for f in schema.fields])
    if spec.kind == "parquet":
        raw = spark.read.parquet(spec.location)
    elif spec.kind == "table":
        raw = spark.table(spec.location)
    elif spec.kind == "jdbc":
        from plantilla.sources.jdbc import read_jdbc

        raw = read_jdbc(spark, opts.pop("url"), spec.location, **opts)
    elif spec.kind == "documents":
        fmt = opts.pop("format", "json")
        raw = _read_documents(spark, fmt, opts, spec.location, declared, name)
        if "_id" in raw.columns:
            # Document ids exported as {"$oid": "..."} objects read as their hex text.
            raw = raw.withColumn("_id", F.coalesce(F.get_json_object("_id", "$['$oid']"), F.col("_id")))
    elif spec.kind == "csv":
        from plantilla.sources.files import CSV_READ_OPTIONS

        # The header names the columns, in any order; all are read as text.
        raw = spark.read.options(**{**CSV_READ_OPTIONS, **opts}).csv(spec.location)
    elif spec.kind == "json":
        raw = _read_documents(spark, "json", opts, spec.location, declared, name)
    else:
        raise ValueError(f"unknown source kind {spec.kind!r}")
    return conform(raw.withColumnsRenamed({theirs: c for c, theirs in own_name.items() if theirs != c}), schema, name)


def read_table(spark: SparkSession, source_dir: str, table: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``<source_dir>/<table>.parquet``, conformed to ``schema`` if given."""
    df = spark.read.parquet(table_path(source_dir, table))
    return conform(df, schema, table) if schema is not None else df
