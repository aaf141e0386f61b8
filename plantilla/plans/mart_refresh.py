"""Keeping the published employee table up to date with newly arrived source rows.

A new row can only change the published rows of its own key. So only the keys that
arrived are cleaned and joined again, and only departments in which a row then
differs are rewritten. The table always equals a full run over all source rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.operators.clean import dedup_by_key, filter_blank_keys
from plantilla.operators.combine import union_sources
from plantilla.plans import employee_mart as job
from plantilla.plans.raw_inputs import write_quarantine
from plantilla.schemas import EMPLOYEE_COLUMNS, KEY, PARTITION_COLUMN
from plantilla.sinks.files import replace_partitions
from plantilla.sources import csv_lines, documents
from plantilla.sources.tables import small_reads
from plantilla.workspace import run_dir


def _staged(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def surviving_rows(source: DataFrame, keys: DataFrame, order: str | None = None) -> DataFrame:
    """The one row of each of the ``keys`` that the job keeps.

    Rows of a key are collapsed before the join, so a very common address doesn't fill one task.
    Spark itself filters first where the keys are few enough to be sent to all tasks.
    """
    return dedup_by_key(source, KEY, order).join(keys, KEY, "left_semi").select(*source.columns)


def refresh_employee_mart(spark: SparkSession, config: job.MartConfig, sources: tuple[DataFrame, DataFrame, DataFrame], arrived: DataFrame) -> DataFrame:
    """Bring the table that the job published before up to date, and return it.

    ``sources`` are all employees, assignments and reviews, the new ones included;
    ``arrived`` has the e-mails of the new rows.
    """
    folder = run_dir(spark, "refresh")
    keys = _staged(filter_blank_keys(arrived.select(KEY)).distinct(), f"{folder}/keys")
    own = [surviving_rows(s, keys, order) for s, order in zip(sources, (None, None, config.rules.review_order), strict=True)]
    after = job.build_mart(*own, config.rules).withColumn(PARTITION_COLUMN, F.expr(f"nullif({PARTITION_COLUMN}, '')"))
    with small_reads(spark):
        after = _staged(after, f"{folder}/rows")
    table = spark.table(config.table)
    before = table.join(keys, KEY, "left_semi").select(*table.columns)
    changed = before.exceptAll(after).unionByName(after.exceptAll(before)).select(PARTITION_COLUMN).distinct()
    departments = {r[0] for r in changed.collect()}
    if not departments:
        return table
    is_changed = F.coalesce(F.col(PARTITION_COLUMN).isin([d for d in departments if d is not None]), F.lit(None in departments))
    rest = table.where(is_changed).join(keys, KEY, "left_anti").select(*table.columns)
    written = replace_partitions(rest.unionByName(after.where(is_changed)), config.output_path, PARTITION_COLUMN)
    return job.publish_partitions(spark, config, written, among=departments)


def refresh_with_new_files(
    spark: SparkSession, config: job.MartConfig, sources: tuple[DataFrame, DataFrame, DataFrame], lines: DataFrame, docs: DataFrame, quarantine: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Add the records of new employee files and exported reviews to the published table.

    Returns the sources extended by them, for the next refresh. Malformed lines
    and documents go to the ``quarantine`` folder.
    """
    write_quarantine(quarantine, lines, docs)
    employees = csv_lines.parse_employee_lines(lines).select(*EMPLOYEE_COLUMNS)
    reviews = documents.conform_documents(docs)
    extended = union_sources([sources[0], employees]), sources[1], union_sources([sources[2], reviews])
    refresh_employee_mart(spark, config, extended, employees.select(KEY).unionByName(reviews.select(KEY)))
    return extended
