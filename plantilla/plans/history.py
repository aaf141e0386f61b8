"""Reports over successive publications of the employee table, and an overview of all staff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantilla.operators.clean import cast_if_present, filter_blank_keys, filter_range_if_present, filter_ranges
from plantilla.plans import steps
from plantilla.sources.tables import table_path

DATE = "fecha_publicacion"


def publications(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    """All publications without repeated rows, or only some of their ``columns``.

    Whole rows decide what is repeated. A hash stands for the columns that aren't wanted, so
    that tasks needn't hold them.
    """
    rows = spark.read.parquet(table_path(source_dir, "publicaciones_empleados"))
    if not columns:
        return rows.distinct()
    # a hash passes over nulls, so it also gets where they are
    row = F.xxhash64(*rows.columns, *[F.col(c).isNull() for c in rows.columns])
    return rows.select(*columns, row.alias("_row")).distinct().select(*columns)


def _values(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in (DATE, "email")]


def changes_between_runs(spark: SparkSession, source_dir: str, earlier: str | None = None, later: str | None = None) -> DataFrame:
    """Employees added, removed or changed between two publications, by default the two latest.

    One row per e-mail that differs, with the names of the changed columns and
    their earlier and later values as text.
    """
    rows = publications(spark, source_dir)
    dates = [str(r[0]) for r in rows.select(DATE).distinct().orderBy(F.desc(DATE)).limit(2).collect()] + [None, None]
    old = rows.where(F.col(DATE) == F.lit(earlier or dates[1]).cast("date"))
    new = rows.where(F.col(DATE) == F.lit(later or dates[0]).cast("date"))
    columns = _values(rows)
    packed = F.struct(*[F.col(c).cast("string").alias(c) for c in columns])
    both = old.select("email", packed.alias("o")).join(new.select("email", packed.alias("n")), "email", "full")
    cells = F.array(*[F.struct(F.lit(c).alias("c"), F.col(f"o.{c}").alias("o"), F.col(f"n.{c}").alias("n")) for c in columns])
    change = F.when(F.col("o").isNull(), "added").when(F.col("n").isNull(), "removed").otherwise("changed")
    differing = F.when(change == "changed", F.filter(cells, lambda x: ~x["o"].eqNullSafe(x["n"]))).otherwise(F.slice(cells, 1, 0))
    found = both.select("email", change.alias("change"), differing.alias("d")).where("change <> 'changed' OR size(d) > 0")
    return found.select(
        "email",
        "change",
        F.transform("d", lambda x: x["c"]).alias("changed_columns"),
        F.transform("d", lambda x: x["o"]).alias("old_values"),
        F.transform("d", lambda x: x["n"]).alias("new_values"),
    )


def employee_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every published version of each employee, with the period in which it was valid.

    A version ends where a publication lacks the employee or differs in any
    column; ``valid_to`` is null for what the latest publication still holds.
    """
    rows = publications(spark, source_dir)
    columns = _values(rows)
    # one row for each publication date of the table
    dates = rows.select(DATE).distinct().withColumn("_n", F.row_number().over(Window.orderBy(DATE)))
    dates = dates.withColumn("_next", F.lead(DATE).over(Window.orderBy(DATE)))
    state = F.struct(*columns)
    by_email = Window.partitionBy("email").orderBy("_n")
    numbered = rows.join(F.broadcast(dates), DATE).withColumn("_state", state)
    same = F.lag("_state").over(by_email).eqNullSafe(F.col("_state")) & (F.lag("_n").over(by_email) == F.col("_n") - 1)
    versions = numbered.withColumn("_new", F.when(same, 0).otherwise(1)).withColumn("_version", F.sum("_new").over(by_email))
    return (
        versions.groupBy("email", "_version")
        .agg(F.min(DATE).alias("valid_from"), F.max(F.struct("_n", "_next"))["_next"].alias("valid_to"), F.first("_state").alias("_state"))
        .select("email", "valid_from", "valid_to", *[F.col(f"_state.{c}").alias(c) for c in columns])
    )


def salary_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each employee's salary among colleagues with the same department and title, in the latest publication.

    Peers are first counted by salary, so no task sorts the rows of a large group.
    """
    rows = publications(spark, source_dir).where("sueldo IS NOT NULL")
    latest = publications(spark, source_dir).agg(F.max(DATE).alias("_latest"))
    rows = rows.join(F.broadcast(latest), rows[DATE] == latest["_latest"]).select("email", "departamento", "puesto", "sueldo")
    group = ["departamento", "puesto"]
    amounts = rows.groupBy(*group, "sueldo").agg(F.count("*").alias("_n"))
    peers = Window.partitionBy(*group)
    ranked = (
        amounts.withColumn("peers", F.sum("_n").over(peers))
        .withColumn("_to", F.sum("_n").over(peers.orderBy("sueldo")))
        .withColumn("position", F.col("peers") - F.col("_to") + 1)
    )
    low, high = F.floor((F.col("peers") + 1) / 2), F.floor((F.col("peers") + 2) / 2)

    def at(place: F.Column) -> F.Column:
        return F.min(F.when(F.col("_to") >= place, F.col("sueldo"))).over(peers)

    ranked = ranked.withColumn("median_sueldo", (at(low).cast("double") + at(high)) / 2).drop("_n", "_to")
    named = ranked.select(*[F.col(c).alias(f"_{c}") for c in (*group, "sueldo")], "peers", "median_sueldo", "position")
    match = (F.col("sueldo") == F.col("_sueldo")) & F.col("departamento").eqNullSafe(F.col("_departamento")) & F.col("puesto").eqNullSafe(F.col("_puesto"))
    ratio = F.when(F.col("median_sueldo") != 0, F.col("sueldo") / F.col("median_sueldo"))
    return rows.join(named, match).select("email", *group, "sueldo", "peers", "median_sueldo", ratio.alias("ratio"), "position")


def department_rating_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews per rating level, by month and the department the employee was in at the time.

    Each review takes the department of the latest publication on or before its
    date. Publications become periods first, so the join needs no ranking of reviews,
    and an address with very many reviews brings one row for each day and rating.
    """
    rows = publications(spark, source_dir).groupBy("email", DATE).agg(F.first("departamento").alias("departamento"))
    until = F.lead(DATE).over(Window.partitionBy("email").orderBy(DATE))
    periods = rows.select("email", "departamento", F.col(DATE).alias("_from"), until.alias("_to"))
    text = F.col("fecha_ultima_evaluacion")
    day = F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))
    reviews = steps.reviews(spark, source_dir).select("email", "rendimiento", day.alias("_day")).where("_day IS NOT NULL")
    reviews = reviews.groupBy("email", "_day", "rendimiento").agg(F.count("*").alias("_n"))
    counts = [F.sum(F.when(F.col("rendimiento") == v, F.col("_n")).otherwise(0)).alias(n) for n, v in (("bajo", "Bajo"), ("medio", "Medio"), ("alto", "Alto"), ("muy_alto", "Muy Alto"))]
    met = reviews.join(periods, "email").where("_from <= _day AND (_to IS NULL OR _day < _to)")
    return met.groupBy(F.date_format("_day", "yyyy-MM").alias("mes"), "departamento").agg(F.sum("_n").alias("reviews"), *counts)


def employee_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per valid employee with all project hours and the latest review; nobody is lost for lack of either."""
    typed = cast_if_present(filter_blank_keys(steps.employees(spark, source_dir)), ("sueldo", "antiguedad"))
    valid = filter_ranges(typed, {"sueldo": steps.SALARY, "antiguedad": steps.TENURE})
    columns = ["nombre", "departamento", "puesto", "sueldo", "antiguedad"]
    staff = valid.groupBy("email").agg(F.min(F.struct(*columns)).alias("s")).select("email", "s.*")
    rows = filter_range_if_present(steps.assignments(spark, source_dir), "horas_trabajadas", *steps.HOURS).distinct()
    by_project = rows.groupBy("email", "proyecto").agg(F.sum("horas_trabajadas").alias("h"))
    most = F.min(F.when(F.col("proyecto").isNotNull(), F.struct((-F.col("h")).alias("h"), F.col("proyecto").alias("p"))))
    work = by_project.groupBy("email").agg(F.count("proyecto").alias("projects"), F.sum("h").alias("total_horas"), most["p"].alias("main_project"))
    latest = F.max(F.struct("_id", "rendimiento", "fecha_ultima_evaluacion")).alias("r")
    reviews = steps.reviews(spark, source_dir).groupBy("email").agg(F.count("*").alias("reviews"), latest)
    none = F.lit(0).cast("long")
    return staff.join(work, "email", "left").join(reviews, "email", "left").select(
        "email", *columns, F.coalesce("projects", none).alias("projects"), F.coalesce("total_horas", none).alias("total_horas"), "main_project",
        F.coalesce("reviews", none).alias("reviews"), F.col("r.rendimiento").alias("rendimiento"), F.col("r.fecha_ultima_evaluacion").alias("fecha_ultima_evaluacion"),
    )
