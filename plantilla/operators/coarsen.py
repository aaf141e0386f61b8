"""Coarsening rows until nobody can be told apart from fewer than k people.

All rows start as one group. In each round, every group that has a cut with at least k
rows on both sides is split there, and all groups of a round are split by the same Spark job.
Equal rows travel as one row with a count, and each round is written, so a
lost executor costs no more than that round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantilla.workspace import run_dir

#: Rounds in which all tasks get every cut, at most two to the power of this number. Later groups are small.
SENT_ROUNDS = 16


def _comparable(df: DataFrame, column: str) -> Column:
    """A value in a form that all columns share, in order: null first, then numbers or text by code point."""
    is_text = dict(df.dtypes)[column] == "string"
    text, number = (F.col(column), F.lit(None)) if is_text else (F.lit(None), F.col(column))
    return F.struct(text.cast("string").alias("text"), number.cast("long").alias("number"))


def _best_cuts(cells: DataFrame, k: int) -> DataFrame:
    """For each group that can be split: the column and the greatest value of the lower part, with halves as even as possible."""
    values = cells.select("group", "n", F.posexplode("place").alias("axis", "value"))
    counts = values.groupBy("group", "axis", "value").agg(F.sum("n").alias("n"))
    axis = Window.partitionBy("group", "axis")
    below = F.sum("n").over(axis.orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    cuts = counts.select("group", "axis", "value", below.alias("below"), F.sum("n").over(axis).alias("all"))
    cuts = cuts.where((F.col("below") >= k) & (F.col("all") - F.col("below") >= k))
    unevenness = F.abs(2 * F.col("below") - F.col("all"))
    return cuts.groupBy("group").agg(F.min(F.struct(unevenness.alias("unevenness"), "axis", "value")).alias("cut"))


def _with_cuts(cells: DataFrame, k: int, sent: bool) -> DataFrame:
    """All cells with the cut of their group. Early groups are too large for one task each, so there the cuts are ``sent``."""
    cuts = _best_cuts(cells, k)
    return cells.join(F.broadcast(cuts) if sent else cuts, "group", "left")


def coarsen(rows: DataFrame, columns: Sequence[str], keep: Sequence[str], k: int) -> DataFrame:
    """Each row with the least and greatest value of its group in ``columns``, and ``keep`` unchanged.

    Columns hold text or whole numbers; null is below every value. Every group has at least ``k``
    rows, no two groups overlap, and none could be cut further. Fewer than ``k``
    rows in all give no result.
    """
    spark = rows.sparkSession
    path = run_dir(spark, "coarsen")
    place = F.array(*[_comparable(rows, c) for c in columns]).alias("place")
    cells = rows.groupBy(*columns, *keep).agg(F.count("*").alias("n")).select("*", place, F.lit("").alias("group"))
    cells.withColumn("open", F.lit(True)).write.parquet(f"{path}/0")
    schema = spark.read.parquet(f"{path}/0").schema

    def rounds(*numbers: int) -> DataFrame:
        return spark.read.schema(schema).parquet(*[f"{path}/{i}" for i in numbers])

    last = 0
    while not (cells := rounds(last).where("open")).isEmpty():
        split = _with_cuts(cells, k, sent=last < SENT_ROUNDS)
        upper = F.get("place", F.col("cut.axis")) > F.col("cut.value")
        group = F.concat("group", F.coalesce(upper.cast("int").cast("string"), F.lit("")))
        last += 1
        split.select(*columns, *keep, "n", "place", group.alias("group"), F.col("cut").isNotNull().alias("open")).write.parquet(f"{path}/{last}")

    done = rounds(*range(last + 1)).where("NOT open")
    least = [F.min(F.struct(c))[c].alias(f"{c}_min") for c in columns]
    greatest = [F.max(c).alias(f"{c}_max") for c in columns]
    groups = done.groupBy("group").agg(F.sum("n").alias("size"), *least, *greatest).where(F.col("size") >= k)
    bounds = [f"{c}_{end}" for c in columns for end in ("min", "max")]
    each = F.explode(F.sequence(F.lit(1), F.col("n")))
    return done.select("group", *keep, "n").join(groups, "group").select(*bounds, *keep, each.alias("copy")).drop("copy")
