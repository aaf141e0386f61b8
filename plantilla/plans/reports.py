"""Reports over the published employee table, read by name.

Each is one aggregation or filter that Catalyst plans against the Parquet
files: counts are partial-then-final hash aggregates (a handful of groups, so
the shuffle carries a few rows per task), and filters on the department are
resolved against partition folders before any file is opened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.plans.employee_mart import published_mart


def count_by(df: DataFrame, *columns: str) -> DataFrame:
    """Rows per distinct combination of values; NULL forms its own group."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))


def rows_equal(df: DataFrame, column: str, value: str) -> DataFrame:
    """All rows whose column equals the value exactly."""
    return df.where(F.col(column) == F.lit(value))


def any_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows, as a quick look; not a ranking."""
    return df.limit(n)


def totals(df: DataFrame) -> DataFrame:
    """Row count, salary and hours totals (64-bit) and the top-rated count."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("sueldo").cast("bigint")).alias("sum_sueldo"),
        F.sum(F.col("horas_trabajadas").cast("bigint")).alias("sum_horas"),
        F.count(F.when(F.col("nivel_rendimiento") == "Muy Alto", 1)).alias("muy_alto"),
    )


def count_by_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headcount per department."""
    return count_by(published_mart(spark, source_dir), "departamento")


def rating_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headcount per rating level."""
    return count_by(published_mart(spark, source_dir), "nivel_rendimiento")


def salary_band_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headcount per salary band."""
    return count_by(published_mart(spark, source_dir), "categoria_sueldo")


def department_band_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headcount per department and salary band."""
    return count_by(published_mart(spark, source_dir), "departamento", "categoria_sueldo")


def project_headcount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headcount per project (each employee appears once)."""
    return count_by(published_mart(spark, source_dir), "proyecto")


def mart_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row of summary measures of the published table."""
    return totals(published_mart(spark, source_dir))


def filter_equals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every employee whose rating level is exactly 'Muy Alto'."""
    return rows_equal(published_mart(spark, source_dir), "nivel_rendimiento", "Muy Alto")


def filter_limit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Any ten employees rated exactly 'Muy Alto'."""
    return any_rows(rows_equal(published_mart(spark, source_dir), "nivel_rendimiento", "Muy Alto"), 10)


def department_rows(spark: SparkSession, source_dir: str, department: str = "IT") -> DataFrame:
    """One department's rows, reading only that department's partition."""
    return rows_equal(published_mart(spark, source_dir), "departamento", department)
