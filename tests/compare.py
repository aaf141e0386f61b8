"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["empleados", "proyectos_empleados", "evaluaciones", "empleados_lineas", "evaluaciones_json", "publicaciones_empleados"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows(values) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in values), key=_key)


def assert_same(spark_df, con, sql: str) -> None:
    got = rows(spark_df.collect())
    rel = con.sql(sql)
    want = rows(rel.fetchall())
    assert list(spark_df.columns) == list(rel.columns), (spark_df.columns, rel.columns)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, diff[:3]
