"""Choosing documents so that a corpus meets target weights for its parts.

Documents form a tree, by default domain, language and source. A token budget
runs down the tree by weight. A part that cannot use its share, even by
repeating its documents, leaves the rest to its siblings; only what a whole
branch cannot use goes to the branch's own siblings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantilla.llm.saved import saved

LEVELS = ("domain", "lang", "source")

#: Weights by level; a value that is not named has weight 1. English is to have as much as two other languages.
WEIGHTS: dict[str, dict[str, float]] = {"lang": {"en": 2.0}}


def domain_of(source: Column) -> Column:
    """The domain that a source belongs to: its name without a number at the end."""
    return F.regexp_replace(source, r"[-_./]?[0-9]+$", "")


def _weight(level: str, weights: dict[str, dict[str, float]]) -> Column:
    known = weights.get(level, {})
    return reduce(lambda rest, x: F.when(F.col(level) == x[0], F.lit(float(x[1]))).otherwise(rest), known.items(), F.lit(1.0))


def share_budget(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], total: Column) -> DataFrame:
    """Add ``budget`` to each leaf (``levels`` and ``room``, the most it can use).

    Siblings are filled in the order of their room for each unit of weight:
    those that fall short of their share are full, and the others divide what
    is left by weight.
    """
    shared = leaves.withColumn("_above", total.cast("double"))
    for depth, level in enumerate(levels):
        above = levels[:depth]
        nodes = shared.groupBy(*levels[: depth + 1]).agg(F.sum("room").alias("_room"), F.first("_above").alias("_all"))
        nodes = nodes.withColumn("_weight", _weight(level, weights)).where("_weight > 0")
        siblings = Window.partitionBy(*above) if above else Window.partitionBy(F.lit(0))
        order = siblings.orderBy(F.col("_room") / F.col("_weight"), level)
        before = F.sum("_room").over(order.rowsBetween(Window.unboundedPreceding, -1))
        weight_left = F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("_level", (F.col("_all") - F.coalesce(before, F.lit(0.0))) / weight_left)
        is_open = F.col("_room") / F.col("_weight") > F.col("_level")
        common = F.min(F.when(is_open, F.struct((F.col("_room") / F.col("_weight")).alias("r"), F.col(level).alias("v"), F.col("_level").alias("l")))).over(siblings)
        budget = F.least("_room", F.coalesce(F.col("_weight") * common["l"], F.col("_room")))
        nodes = nodes.select(*levels[: depth + 1], budget.alias("_share"))
        shared = shared.drop("_above").join(nodes, levels[: depth + 1], "left").withColumn("_above", F.coalesce("_share", F.lit(0.0))).drop("_share")
    return shared.withColumnRenamed("_above", "budget")


def mix_to_weights(
    docs: DataFrame,
    tokens: Column,
    share: float,
    weights: dict[str, dict[str, float]] | None = None,
    levels: dict[str, Column] | None = None,
    most_epochs: int = 2,
    seed: int = 7,
    id_col: str = "doc_id",
) -> DataFrame:
    """Decide how often to take each document, given its number of ``tokens``.

    The budget is ``share`` of all tokens. ``levels`` names the tree's levels
    from the top; null values form a part of their own, "(none)". Every leaf
    takes its documents in a seeded order that is new in each of up to
    ``most_epochs`` epochs, for as long as they fit its budget.

    Returns one row for each input row: the id, the levels, ``n_tokens`` and
    ``copies`` (0: left out). Repeated rows count as separate documents, but
    follow each other in the order. Documents without tokens are always taken
    with the first epoch that reaches them.
    """
    chosen = levels or {"domain": domain_of(F.col("source")), "lang": F.col("lang"), "source": F.col("source")}
    names = list(chosen)
    rows = saved(
        docs.select(
            F.col(f"`{id_col}`").alias("_id"),
            *(F.coalesce(c.cast("string"), F.lit("(none)")).alias(n) for n, c in chosen.items()),
            F.coalesce(tokens, F.lit(0)).cast("long").alias("n_tokens"),
        ),
        "document-tokens",
    )
    leaves = rows.groupBy(*names).agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("n"))
    total = rows.agg(F.sum("n_tokens")).first()[0] or 0
    leaves = share_budget(leaves.withColumn("room", F.col("tokens").cast("double") * most_epochs), names, weights or {}, F.lit(total * share))
    full = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(F.lit(1)).cast("int")
    leaves = saved(
        leaves.select(
            *names,
            full.alias("full"),
            (F.col("budget") - full * F.col("tokens")).alias("rest"),
            F.ceil(F.sqrt("n")).cast("int").alias("parts"),
        ),
        "leaf-budgets",
    )
    # a running sum in two steps: over parts of the order, then within a part, so that no task sorts a whole leaf
    order = F.xxhash64(F.lit(seed), F.col("full"), F.col("_id"))
    part = F.floor((F.shiftrightunsigned(order, 11) / F.lit(float(1 << 53))) * F.col("parts")).cast("int")
    placed = rows.join(leaves, names).withColumn("_order", order).withColumn("_part", part)
    parts = placed.groupBy(*names, "_part").agg(F.sum("n_tokens").alias("_sum"))
    before = F.sum("_sum").over(Window.partitionBy(*names).orderBy("_part")) - F.col("_sum")
    parts = parts.select(*names, "_part", before.alias("_before"))
    within = F.sum("n_tokens").over(Window.partitionBy(*names, "_part").orderBy("_order", "_id").rowsBetween(Window.unboundedPreceding, 0))
    placed = placed.withColumn("_until", within).join(parts, [*names, "_part"])
    fits = (F.col("_before") + F.col("_until") <= F.col("rest") + 1e-6).cast("int")
    return placed.select(F.col("_id").alias(id_col), *names, "n_tokens", F.least(F.col("full") + fits, F.lit(most_epochs)).alias("copies"))


def count_tokens(text: str = "text") -> Column:
    """Words between white space, as a measure of tokens that needs no tokenizer."""
    return F.regexp_count(F.col(text), F.lit(r"\S+"))


def mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each document goes into a training mixture of six tenths of the corpus's size."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return mix_to_weights(docs, count_tokens(), share=0.6, weights=WEIGHTS)
