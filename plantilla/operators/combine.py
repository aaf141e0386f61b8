"""Combining sources: renaming keys, equi-joins and the qualified projection.

Joins are plain equi-joins on the raw key; Catalyst chooses broadcast or
sort-merge from runtime sizes (adaptive execution), so no side is forced into
memory. When each side was deduplicated on the key, the join reuses that
hash partitioning and adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one key on either side that are joined by one task.
BLOCK_ROWS = 4096


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; names that are absent are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def join_inner(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Inner equi-join on exact key equality; unmatched rows vanish.

    All pairs of a very frequent key are far more than its rows. So its rows are dealt out to
    blocks on both sides, and every two blocks meet in a task of their own.
    """
    return join_blocks(left, right, left_key, right_key, key_counts(left, left_key), key_counts(right, right_key))


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """The number of rows ``n`` of each value ``key``."""
    return df.groupBy(F.col(f"`{key}`").alias("key")).agg(F.count("*").alias("n"))


def join_blocks(left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_counts: DataFrame, right_counts: DataFrame) -> DataFrame:
    """:func:`join_inner` for sides whose rows have been counted."""
    frequent = [c.where(F.col("n") > BLOCK_ROWS).select("key", F.ceil(F.col("n") / BLOCK_ROWS).alias(b)) for c, b in ((left_counts, "_lefts"), (right_counts, "_rights"))]
    # few keys have as many rows as a block
    blocks = F.broadcast(frequent[0].join(frequent[1], "key", "full_outer").withColumnRenamed("key", "_key"))

    def dealt(df: DataFrame, key: str, own: str, other: str, names: tuple[str, str]) -> DataFrame:
        block = F.when(F.col(own) > 1, F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.col(own))).otherwise(F.lit(0))
        all_others = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(other, F.lit(1)) - 1))
        return df.join(blocks, df[key] == blocks["_key"], "left").select(*[df[c] for c in df.columns], block.alias(names[0]), all_others.alias(names[1]))

    a = dealt(left, left_key, "_lefts", "_rights", ("_left", "_right"))
    b = dealt(right, right_key, "_rights", "_lefts", ("_right_own", "_left_other"))
    met = (a[left_key] == b[right_key]) & (F.col("_left") == F.col("_left_other")) & (F.col("_right") == F.col("_right_own"))
    return a.join(b, met).drop("_left", "_right", "_right_own", "_left_other")


def join_sources(
    base: DataFrame, others: Sequence[tuple[DataFrame, str]], key: str = "email"
) -> DataFrame:
    """Fold inner joins of several sources onto ``base`` by its key.

    Each other source is given with the name its key column carries there, so
    only keys present, exactly spelled, in every source survive.
    """
    out = base
    for other, other_key in others:
        out = out.join(other, base[key] == other[other_key], "inner")
    return out


def project_qualified(
    joined: DataFrame, sources: Mapping[str, DataFrame], columns: Sequence[tuple[str, str]]
) -> DataFrame:
    """Select ``(source, column)`` pairs from joined rows, in order, dropping the rest."""
    return joined.select(*[sources[s][c].alias(c) for s, c in columns])


def union_sources(frames: Sequence[DataFrame]) -> DataFrame:
    """Union-all of frames by column name (a source extended by new batches)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
