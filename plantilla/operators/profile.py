"""Data-quality profiles of the raw sources, for reports on what the job drops.

Every profile aggregates in two steps where a key may be hot: rows are first
collapsed per (key, value) with map-side partial aggregation, then per key, so
a key that carries a third of all rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantilla.functions import is_blank, is_not_blank, lenient_int, loose_key


def unmatched_keys(sources: Mapping[str, DataFrame], key: str = "email") -> DataFrame:
    """Non-blank keys present in at least one source but not in all of them.

    Output: the key and one boolean ``in_<name>`` column per source. All
    sources go through one aggregation on the key; map-side partial
    aggregation collapses repeated keys before the shuffle.
    """
    tagged = None
    for name, df in sources.items():
        part = df.where(is_not_blank(key)).select(
            F.col(key), *[F.lit(n == name).alias(f"in_{n}") for n in sources]
        )
        tagged = part if tagged is None else tagged.unionByName(part)
    flags = [f"in_{n}" for n in sources]
    merged = tagged.groupBy(key).agg(*[F.max(F.col(f)).alias(f) for f in flags])
    everywhere = F.lit(True)
    for f in flags:
        everywhere = everywhere & F.col(f)
    return merged.where(~everywhere)


def key_variants(frames: list[DataFrame], key: str = "email") -> DataFrame:
    """Keys spelled differently only by ASCII case or outer white space.

    One row per loose form with at least two distinct raw spellings:
    ``variants`` (distinct raw values) and ``rows`` (rows carrying them).
    """
    raw = None
    for df in frames:
        part = df.where(is_not_blank(key)).select(key)
        raw = part if raw is None else raw.unionByName(part)
    per_value = raw.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return (
        per_value.groupBy(loose_key(key).alias("norm_email"))
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("rows").cast("bigint").alias("rows"))
        .where(F.col("variants") >= 2)
    )


def conflicting_duplicates(df: DataFrame, key: str = "email") -> DataFrame:
    """Keys carried by at least two distinct rows (rows equal when all columns are)."""
    versions = df.where(is_not_blank(key)).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        versions.groupBy(key)
        .agg(F.sum("copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") >= 2)
    )


def multi_project_keys(df: DataFrame, key: str = "email", project: str = "proyecto", hours: str = "horas_trabajadas") -> DataFrame:
    """Keys with at least two distinct non-NULL projects, with row and hour totals."""
    per_project = (
        df.where(is_not_blank(key))
        .groupBy(key, project)
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col(hours).cast("bigint")).alias("horas"))
    )
    return (
        per_project.groupBy(key)
        .agg(
            F.count(F.col(project)).alias("projects"),
            F.sum("rows").cast("bigint").alias("rows"),
            F.sum("horas").cast("bigint").alias("total_horas"),
        )
        .where(F.col("projects") >= 2)
        .select(key, "projects", "rows", "total_horas")
    )


def approx_distinct_keys(sources: Mapping[str, DataFrame], key: str = "email", rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-blank keys per source (HyperLogLog++, ``rsd`` relative error).

    All sources feed one grouped aggregation, so each task keeps one small
    sketch per source and only sketches cross the network.
    """
    tagged = None
    for name, df in sources.items():
        part = df.select(F.lit(name).alias("source"), F.when(is_not_blank(key), F.col(key)).alias(key))
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.groupBy("source").agg(F.approx_count_distinct(key, rsd).cast("double").alias("distinct_emails"))


def _count(cond: Column) -> Column:
    return F.count(F.when(cond, 1))


def _distinct_with_null(key: str) -> Column:
    return F.count_distinct(F.col(key)) + F.max(F.col(key).isNull().cast("int"))


def rule_counts(df: DataFrame, source: str, rules: Mapping[str, Column], key: str = "email") -> DataFrame:
    """Rows breaking each rule, plus ``duplicate_key``: rows minus distinct keys.

    Each rule is tested on every raw row independently. Output: one row per
    (source, rule) with the ``failing`` count, zero included.
    """
    aggs = [_count(c).alias(name) for name, c in rules.items()]
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("__rows"), *aggs)
    totals = per_key.agg(
        *[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in rules],
        (F.coalesce(F.sum("__rows"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("duplicate_key"),
    )
    names = list(rules) + ["duplicate_key"]
    return totals.select(
        F.lit(source).alias("source"),
        F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("failing")) for n in names])).alias("r"),
    ).select("source", "r.rule", "r.failing")


def employee_rules(salary=(15000, 120000), tenure=(0, 30)) -> dict[str, Column]:
    sueldo, antig = lenient_int("sueldo"), lenient_int("antiguedad")
    return {
        "blank_key": is_blank("email"),
        "sueldo_unreadable": sueldo.isNull(),
        "sueldo_out_of_range": sueldo.isNotNull() & ~sueldo.between(*salary),
        "antiguedad_unreadable": antig.isNull(),
        "antiguedad_out_of_range": antig.isNotNull() & ~antig.between(*tenure),
    }


def assignment_rules(hours=(0, 250)) -> dict[str, Column]:
    h = F.col("horas_trabajadas")
    return {
        "blank_key": is_blank("email"),
        "horas_null": h.isNull(),
        "horas_out_of_range": h.isNotNull() & ~h.between(*hours),
    }


def review_rules() -> dict[str, Column]:
    return {"blank_key": is_blank("email")}


def value_variants(df: DataFrame, column: str) -> DataFrame:
    """Values of a text column that differ only by ASCII case or outer white space.

    One row per loose form with at least two distinct raw values: ``variants``
    and ``rows`` (rows carrying any of them). NULL is not a value here.
    """
    per_value = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    return (
        per_value.groupBy(loose_key(column).alias(f"norm_{column}"))
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("rows").cast("bigint").alias("rows"))
        .where(F.col("variants") >= 2)
    )


def repaired_texts(df: DataFrame, column: str) -> DataFrame:
    """Distinct texts whose lenient integer reading is not the text itself.

    One row per such text (NULL included): the text, the integer it reads as
    (NULL when rejected) and how many rows carry it.
    """
    value = lenient_int(column)
    changed = value.isNull() | (value.cast("string") != F.col(column))
    return (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(changed)
        .select(F.col(column).alias(f"{column}_texto"), value.alias(f"{column}_entero"), "n")
    )


def load_day(id_col: str = "_id") -> Column:
    """The UTC day a document was loaded, from the Unix seconds in the id's first 8 hex digits."""
    seconds = F.conv(F.substring(F.col(id_col), 1, 8), 16, 10).cast("bigint")
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86400).cast("int"))


def late_loads(df: DataFrame, min_days: int = 30, id_col: str = "_id", date_col: str = "fecha_ultima_evaluacion") -> DataFrame:
    """Documents loaded at least ``min_days`` after their ISO review date, per load month.

    Review dates that are not valid ``YYYY-MM-DD`` text are not counted.
    Output: ``mes_carga`` (yyyy-MM), ``n`` and the largest delay in days.
    """
    iso = F.when(F.col(date_col).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(F.col(date_col), "yyyy-MM-dd"))
    delay = F.datediff(load_day(id_col), iso)
    return (
        df.select(F.date_format(load_day(id_col), "yyyy-MM").alias("mes_carga"), delay.alias("dias"))
        .where(F.col("dias") >= min_days)
        .groupBy("mes_carga")
        .agg(F.count(F.lit(1)).alias("n"), F.max("dias").alias("max_dias"))
    )


def date_text_formats(df: DataFrame, column: str) -> DataFrame:
    """How a text date column is written: one row per format with its count.

    Formats, first match wins: ``nulo`` (NULL), ``vacio`` (empty or spaces),
    ``con_espacios`` (outer white space around other text), ``iso``
    (a real ``YYYY-MM-DD`` date), ``iso_imposible`` (that shape, impossible
    date), ``barras`` (``YYYY/MM/DD``), ``dia_primero`` (``DD-MM-YYYY``),
    ``con_hora`` (``YYYY-MM-DD`` followed by a time) and ``otro``.
    """
    c = F.col(column)
    iso_shape = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    fmt = (
        F.when(c.isNull(), "nulo")
        .when(~c.rlike("[^ ]"), "vacio")
        .when(c.rlike(r"^\s|\s\z"), "con_espacios")
        .when(iso_shape & F.try_to_date(c, "yyyy-MM-dd").isNotNull(), "iso")
        .when(iso_shape, "iso_imposible")
        .when(c.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z"), "barras")
        .when(c.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"), "dia_primero")
        .when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}"), "con_hora")
        .otherwise("otro")
    )
    return df.groupBy(fmt.alias("formato")).agg(F.count(F.lit(1)).alias("n"))


# Canonical rating levels, lowest first, and the digit each is also written as.
RATING_LEVELS = ["Bajo", "Medio", "Alto", "Muy Alto"]


def rating_levels(df: DataFrame, column: str) -> DataFrame:
    """Each distinct rating text, the canonical level it spells and its count.

    A text spells a level when, after trimming white space, collapsing inner
    runs of white space and lower-casing, it equals the level's name or its
    position 1 to 4; anything else (NULL included) has no level.
    """
    norm = F.lower(F.regexp_replace(F.trim(F.col(column), F.lit(" \t\r\n\f\x0b")), r"\s+", " "))
    level = None
    for i, name in enumerate(RATING_LEVELS, start=1):
        test = norm.isin(name.lower(), str(i))
        level = F.when(test, F.lit(name)) if level is None else level.when(test, F.lit(name))
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("n")).select(
        F.col(column), level.alias("nivel_canonico"), "n"
    )


def changes_between(old: DataFrame, new: DataFrame, key: str = "email") -> DataFrame:
    """Rows added, removed or changed between two tables with a unique key.

    One row per key that differs: ``cambio`` is ``alta`` (only in ``new``),
    ``baja`` (only in ``old``) or ``modificado``, and for changed rows
    ``columnas`` lists the columns whose values differ (NULL equals NULL).
    One shuffle join on the key.
    """
    cols = [c for c in new.columns if c != key]
    o = old.select(F.col(key), F.struct(*cols).alias("o"))
    n = new.select(F.col(key), F.struct(*cols).alias("n"))
    joined = o.join(n, key, "full_outer")
    change = (
        F.when(F.col("o").isNull(), F.lit("alta"))
        .when(F.col("n").isNull(), F.lit("baja"))
        .when(~F.col("o").eqNullSafe(F.col("n")), F.lit("modificado"))
    )
    differing = F.filter(
        F.array(*[F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")), F.lit(c)) for c in cols]),
        lambda x: x.isNotNull(),
    )
    return joined.select(
        F.col(key),
        change.alias("cambio"),
        F.when(change == "modificado", differing).alias("columnas"),
    ).where(F.col("cambio").isNotNull())
