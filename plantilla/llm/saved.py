"""Intermediate results kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plantilla.workspace import checkpoint_root, run_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below the session's checkpoint folder and read it back.

    This cuts the lineage: what reads the result later needs no executor that
    took part in making it, and the work is not repeated for each reader.
    """
    checkpoint_root(df.sparkSession)
    path = run_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
