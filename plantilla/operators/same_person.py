"""Rows under different keys that are probably the same person.

Two rows are compared by how far their names, their departments and titles, their salaries
and their tenures agree. How much each agreement says is learned from the data, without
examples: how often unrelated rows agree follows from how common each value is, and
how often rows of one person agree is fitted to the number of pairs with each pattern of
agreement (expectation maximisation). The program that runs the job sees only these few counts.

Only pairs that agree in enough to be one person are compared: they share one of the
blocks in :func:`_blocks`. Pairs outside are counted, not listed, so they take part in the fit.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantilla.workspace import run_dir

#: Names: other, one letter apart, equal. Work: other, same department, same title, both.
LEVELS = {"name": 3, "work": 4, "pay": 2, "tenure": 2}
_CELLS = np.array(list(product(*map(range, LEVELS.values()))))
_ROUNDS = 200


def _blocks() -> list[Column]:
    """What two rows must share, at least one of these, to be compared; a null shares nothing."""
    words = F.split("nombre", " ")
    keys = [
        ["nombre", "sueldo"],
        ["nombre", "puesto", "antiguedad"],
        [F.element_at(words, 1), "sueldo", "antiguedad"],
        [F.element_at(words, -1), "sueldo", "antiguedad"],
    ]
    known = [[F.col(k) if isinstance(k, str) else k for k in key] for key in keys]
    return [F.when(~F.exists(F.array(*k), F.isnull), F.xxhash64(F.lit(i), *k)) for i, k in enumerate(known)]


def _compared(cells: np.ndarray) -> np.ndarray:
    """Whether pairs with these levels always share a block. Only such pairs are kept."""
    name, work, pay, tenure = cells.T
    return ((name == 2) & ((pay == 1) | ((work >= 2) & (tenure == 1)))) | ((name == 1) & (pay == 1) & (tenure == 1))


def _pattern() -> Column:
    """The row of ``_CELLS`` that holds the levels of agreement of ``a`` and ``b``."""

    def same(c: str) -> Column:
        return F.coalesce(F.col(f"a.{c}") == F.col(f"b.{c}"), F.lit(False))

    near = F.coalesce(F.levenshtein("a.nombre", "b.nombre", 1) == 1, F.lit(False))
    name = F.when(same("nombre"), 2).when(near, 1).otherwise(0)
    levels = [name, same("departamento").cast("int") + 2 * same("puesto").cast("int"), same("sueldo").cast("int"), same("antiguedad").cast("int")]
    code = F.lit(0)
    for size, level in zip(LEVELS.values(), levels):
        code = code * size + level
    return code


def _chance_agreement(people: DataFrame) -> tuple[float, list[np.ndarray]]:
    """The number of pairs of rows, and how likely two unrelated rows have each level."""
    both = F.when(F.col("departamento").isNotNull() & F.col("puesto").isNotNull(), F.to_json(F.array("departamento", "puesto")))
    values = {"nombre": F.col("nombre"), "departamento": F.col("departamento"), "puesto": F.col("puesto"), "both": both}
    values |= {"sueldo": F.col("sueldo"), "antiguedad": F.col("antiguedad"), "all": F.lit("")}
    cells = people.select(F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), v.alias("value")) for k, v in values.items()])).alias("v"))
    counts = cells.select("v.*").where("value IS NOT NULL").groupBy("kind", "value").agg(F.count("*").cast("double").alias("n"))
    pairs = {r.kind: r.pairs for r in counts.groupBy("kind").agg(F.sum(F.col("n") * (F.col("n") - 1) / 2).alias("pairs")).collect()}
    total = max(pairs.get("all", 0.0), 1.0)
    name, dept, title, work, pay, tenure = (pairs.get(k, 0.0) / total for k in ("nombre", "departamento", "puesto", "both", "sueldo", "antiguedad"))
    # names one letter apart are taken to be as common as equal ones
    levels = [[1 - 2 * name, name, name], [1 - dept - title + work, dept - work, title - work, work], [1 - pay, pay], [1 - tenure, tenure]]
    return total, [np.clip(np.array(x), 1e-12, 1) for x in levels]


def match_probabilities(counts: np.ndarray, total: float, chance: list[np.ndarray]) -> np.ndarray:
    """The probability that a pair is one person, for each row of ``_CELLS``.

    ``counts`` holds the pairs compared with each pattern, and ``total`` is the number of all pairs.
    """
    seen = _compared(_CELLS)
    unrelated = np.prod([chance[c][_CELLS[:, c]] for c in range(len(chance))], axis=0)
    agree = [np.array([0.1] * (size - 1) + [1 - 0.1 * (size - 1)]) for size in LEVELS.values()]
    share = min(0.1, (counts.sum() + 1) / total)
    for _ in range(_ROUNDS):
        related = share * np.prod([agree[c][_CELLS[:, c]] for c in range(len(agree))], axis=0)
        either = related + (1 - share) * unrelated
        # pairs that were not compared lie in the other cells, as the model expects
        hidden = np.where(seen, 0, either)
        pairs = np.where(seen, counts, (total - counts.sum()) * hidden / hidden.sum())
        matches = pairs * related / either
        share = matches.sum() / total
        agree = [np.bincount(_CELLS[:, c], matches + 1e-9, size) / (matches + 1e-9).sum() for c, size in enumerate(LEVELS.values())]
    return related / either


def same_person_links(people: DataFrame, key: str = "email", least: float = 0.5) -> DataFrame:
    """Pairs of keys whose rows are one person with a probability above ``least``.

    ``people`` holds one row for each key, with name, department, title, salary and tenure,
    all text. Null and blank values agree with nothing.
    Work grows with the pairs that share a block, so it is quadratic only in people
    who have the same name and the same salary or title and tenure.
    """
    spark = people.sparkSession
    fields = ["nombre", "departamento", "puesto", "sueldo", "antiguedad"]
    people = people.select(F.col(key).alias("key"), *[F.when(F.trim(c) != "", F.col(c)).alias(c) for c in fields])
    index = people.withColumn("block", F.explode(F.array_compact(F.array(*_blocks()))))
    shared = index.alias("a").join(index.alias("b"), (F.col("a.block") == F.col("b.block")) & (F.col("a.key") < F.col("b.key")))
    kept = [int(i) for i in np.flatnonzero(_compared(_CELLS))]
    pairs = shared.select(F.col("a.key").alias(key), F.col("b.key").alias(f"other_{key}"), _pattern().alias("pattern"))
    path = run_dir(spark, "person-pairs")
    pairs.where(F.col("pattern").isin(kept)).distinct().write.parquet(path)
    pairs = spark.read.parquet(path)

    counts = np.zeros(len(_CELLS))
    for row in pairs.groupBy("pattern").count().collect():
        counts[row["pattern"]] = row["count"]
    found = match_probabilities(counts, *_chance_agreement(people))
    probability = F.element_at(F.array(*[F.lit(float(p)) for p in found]), F.col("pattern") + 1)
    return pairs.select(key, f"other_{key}", probability.alias("probability")).where(F.col("probability") > least)
