"""Derived columns of the published table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantilla.functions import SALARY_BANDS, band
from plantilla.functions.labels import SALARY_TOP_LABEL, BandRule


def copy_column(df: DataFrame, source: str = "rendimiento", target: str = "nivel_rendimiento") -> DataFrame:
    """Add ``target`` as an exact copy of ``source`` (no normalisation)."""
    return df.withColumn(target, F.col(source))


def band_column(
    df: DataFrame,
    source: str = "sueldo",
    target: str = "categoria_sueldo",
    rules: tuple[BandRule, ...] = SALARY_BANDS,
    otherwise: str = SALARY_TOP_LABEL,
    null_label: str | None = SALARY_TOP_LABEL,
) -> DataFrame:
    """Add ``target`` labelling ``source`` by ordered bound rules."""
    return df.withColumn(target, band(source, rules, otherwise, null_label))


def drop_column(df: DataFrame, column: str = "rendimiento", enabled: bool = True) -> DataFrame:
    """Drop ``column`` when enabled (the employee job keeps it by default)."""
    return df.drop(column) if enabled else df
