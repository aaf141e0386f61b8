"""File sinks that keep every row and every value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from plantilla.sources.files import CSV_OPTIONS

#: Most rows of a CSV file. A field may hold line breaks, so a task reads whole files.
CSV_FILE_ROWS = 100_000


def write_partitioned_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    max_records_per_file: int | None = None,
) -> None:
    """Replace everything under ``path`` with Parquet split by ``partition_by``.

    The overwrite is static: partitions absent from the new rows are removed
    too. Rows are first rebalanced on the partition columns, so each value's
    rows are written by few tasks (few files), while adaptive execution splits
    a value that holds a large share of the rows over several tasks.
    """
    cols = list(partition_by)
    out = df.hint("rebalance", *cols)
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.partitionBy(*cols).parquet(path)


def replace_partitions(df: DataFrame, path: str, column: str) -> set[str | None]:
    """Replace the folders of those values of ``column`` that ``df`` holds, and return the values.

    Other values keep their files. Old files go only once all new ones are
    complete, so ``df`` may read what it replaces, and a stopped write changes nothing.
    """
    written = Observation()
    values = F.collect_set(F.struct(F.expr(f"nullif(`{column}`, '')").alias("value")))
    out = df.observe(written, values.alias("values")).hint("rebalance", column)
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)
    return {x["value"] for x in written.get.get("values") or []}


def _csv_writer(df: DataFrame, mode: str):
    opts = {k: v for k, v in CSV_OPTIONS.items() if k not in ("multiLine", "enforceSchema", "mode")}
    return df.write.mode(mode).options(**opts).option("maxRecordsPerFile", CSV_FILE_ROWS)


def write_csv(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> None:
    """Write UTF-8 CSV files with a header, columns in the given order.

    Values are written as they are: no trimming, quoted where they hold commas,
    quotes or line breaks, NULL as an empty field and empty text as "".
    """
    out = df.select(*columns) if columns else df
    _csv_writer(out, "overwrite").csv(path)


def append_csv(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> None:
    """Add rows to a CSV dataset as new files, each with its own header.

    Existing files are left unchanged; readers skip each file's header, so no
    first record is lost.
    """
    out = df.select(*columns) if columns else df
    _csv_writer(out, "append").csv(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write one JSON document per line; non-ASCII text is written unescaped.

    A NULL field is left out of its document and reads back as NULL.
    """
    df.write.mode(mode).option("encoding", "UTF-8").json(path)

