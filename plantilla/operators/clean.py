"""Per-source cleaning: deduplication, key tests, lenient casts and ranges.

Deduplication is an aggregation, never a window over the key: each map task
collapses its rows of a key before the shuffle, so a key that carries a third
of all rows still sends one row per task over the network, and no task ever
holds the whole group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantilla.functions import is_not_blank, lenient_int

_PICK = "__survivor"


def dedup_by_key(
    df: DataFrame,
    keys: str | Sequence[str],
    order: str | Sequence[str] | None = None,
    latest: bool = True,
) -> DataFrame:
    """Keep one whole row per distinct key value (NULL is one value).

    With ``order``, the survivor is the row greatest (``latest=True``) or least
    in those columns; remaining columns break ties. Without an order the
    survivor is the least row in column order, NULL first: any row is a valid
    survivor, and this one is repeatable across runs and partitionings.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [order] if isinstance(order, str) else list(order or [])
    rest = [c for c in df.columns if c not in keys and c not in order]
    # Struct comparison is field by field with NULL lowest, i.e. the order of
    # ORDER BY c1, c2, ... NULLS FIRST.
    ranked = F.struct(*[F.col(f"`{c}`").alias(c) for c in order + rest])
    pick = F.max(ranked) if order and latest else F.min(ranked)
    return (
        df.groupBy(*[F.col(f"`{k}`") for k in keys])
        .agg(pick.alias(_PICK))
        .select(*[F.col(f"`{k}`") if k in keys else F.col(_PICK).getField(k).alias(k) for k in df.columns])
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove fully identical rows; NULL equals NULL."""
    return df.distinct()


def filter_blank_keys(df: DataFrame, key: str = "email") -> DataFrame:
    """Drop rows whose key is NULL, empty or only U+0020 spaces."""
    return df.where(is_not_blank(key))


def cast_if_present(df: DataFrame, columns: Sequence[str] = ("sueldo", "antiguedad")) -> DataFrame:
    """Repair the given columns into 32-bit integers, skipping absent ones."""
    types = {f.name: f.dataType for f in df.schema.fields}
    present = {c: lenient_int(c, types[c]) for c in columns if c in types}
    return df.withColumns(present) if present else df


def filter_ranges(df: DataFrame, bounds: Mapping[str, tuple[int, int]]) -> DataFrame:
    """Keep rows whose every bounded column lies in its inclusive range.

    A NULL value fails. Every bounded column must exist.
    """
    missing = [c for c in bounds if c not in df.columns]
    if missing:
        raise ValueError(f"missing column(s) for range filter: {', '.join(missing)}")
    cond = F.lit(True)
    for c, (lo, hi) in bounds.items():
        cond = cond & F.col(c).between(lo, hi)
    return df.where(F.coalesce(cond, F.lit(False)))


def filter_range_if_present(df: DataFrame, column: str, lo: int, hi: int) -> DataFrame:
    """Keep rows with ``lo <= column <= hi``; pass the frame through if absent."""
    if column not in df.columns:
        return df
    return filter_ranges(df, {column: (lo, hi)})


def filter_positive(df: DataFrame, column: str = "sueldo") -> DataFrame:
    """Keep rows whose column is above zero; NULL fails."""
    return df.where(F.col(column) > 0)
