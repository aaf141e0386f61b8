"""Salaries that are unusual among peers, how payrolls move, and samples of staff by their hours.

Bounds of the usual come from the data: each publication gets a small quantile sketch for every department and job title. The
sketches of a period merge into its bounds, so that no period needs its rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantilla import catalog
from plantilla.operators.coarsen import coarsen
from plantilla.plans.history import DATE, publications
from plantilla.workspace import run_dir

#: Size of a sketch. Its quartiles are off by about 0.3 % of the peers at most.
SKETCH_SIZE = 1000

PEERS = ["departamento", "puesto"]

_BRIDGE = ["staff_before", "joiners", "leavers", "moved_in", "moved_out", "staff_after"]
_BRIDGE += ["pay_before", "pay_joiners", "pay_leavers", "pay_moved_in", "pay_moved_out", "pay_raises", "pay_after"]


def write_salary_sketches(rows: DataFrame, path: str) -> None:
    """Store one sketch of salaries for each publication, department and job title; only those publications are replaced."""
    sketch = F.kll_sketch_agg_bigint(F.col("sueldo").cast("long"), SKETCH_SIZE).alias("sketch")
    found = rows.where("sueldo IS NOT NULL").groupBy(DATE, *PEERS).agg(sketch)
    found.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DATE).parquet(path)


def salary_bounds(sketches: DataFrame) -> DataFrame:
    """The quartiles ``q1`` and ``q3`` of each department and job title, over all publications in ``sketches``."""
    merged = sketches.groupBy(*PEERS).agg(F.kll_merge_agg_bigint("sketch").alias("sketch"))
    return merged.select(*PEERS, *[F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).cast("double").alias(name) for name, rank in (("q1", 0.25), ("q3", 0.75))])


def salary_outliers(spark: SparkSession, source_dir: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """Salaries in a period's latest publication that lie far from the quartiles of all peers in that period.

    Far is more than one and a half times the distance between the quartiles.
    ``first`` and ``last`` are the dates of the period, by default of all publications.
    """
    rows = publications(spark, source_dir, "email", DATE, *PEERS, "sueldo")
    path = run_dir(spark, "salary-sketches")
    write_salary_sketches(rows, path)
    period = F.col(DATE).between(F.coalesce(F.lit(first).cast("date"), F.col(DATE)), F.coalesce(F.lit(last).cast("date"), F.col(DATE)))
    bounds = salary_bounds(spark.read.parquet(path).where(period))
    latest = rows.where(period).agg(F.max(DATE)).first()[0]
    staff = rows.where((F.col(DATE) == F.lit(latest)) & F.col("sueldo").isNotNull()).select("email", *PEERS, "sueldo")
    same = [staff[c].eqNullSafe(bounds[c]) for c in PEERS]
    far = 1.5 * (F.col("q3") - F.col("q1"))
    unusual = (F.col("sueldo") < F.col("q1") - far) | (F.col("sueldo") > F.col("q3") + far)
    return staff.join(bounds, same[0] & same[1]).where(unusual).select("email", *[staff[c] for c in PEERS], "sueldo", "q1", "q3")


def anonymous_mart(spark: SparkSession, source_dir: str, k: int = 10, table: str = "empresa_db.empleados_anonimos") -> DataFrame:
    """Publish the latest ratings without names or addresses, among at least ``k`` people who can't be told apart.

    Department, title, salary and tenure are given as the range of each group. The
    rows become a table of their own, which replaces the earlier one once it is complete.
    """
    rows = publications(spark, source_dir, "email", DATE, *PEERS, "sueldo", "antiguedad", "rendimiento")
    latest = rows.agg(F.max(DATE)).first()[0]
    staff = rows.where(F.col(DATE) == F.lit(latest))
    path = run_dir(spark, "anonymous-staff")
    coarsen(staff, ["departamento", "puesto", "sueldo", "antiguedad"], ["rendimiento"], k).write.parquet(path)
    catalog.create_database(spark, table.split(".")[0])
    spark.sql(f"DROP TABLE IF EXISTS {catalog.quote(table)}")
    spark.catalog.createTable(table, path=path, source="parquet")
    return spark.table(table)


def payroll_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the headcount and payroll of each department moved from one publication to the next.

    Each row of a publication counts towards its own date and towards the next one, where
    it is the earlier state of the same e-mail. So one grouping by e-mail and date compares
    them, without a join. People who come back after a gap are joiners; a null salary is 0.
    """
    rows = publications(spark, source_dir).select("email", DATE, "departamento", F.coalesce("sueldo", F.lit(0)).cast("long").alias("pay"))
    # one row for each date of publication
    dates = rows.select(DATE).distinct().withColumn("next", F.lead(DATE).over(Window.orderBy(DATE)))
    first = F.min(DATE).over(Window.partitionBy()) == F.col(DATE)
    dated = rows.join(F.broadcast(dates.withColumn("first", first)), DATE)
    state = F.struct("departamento", "pay")
    later = F.when(~F.col("first"), F.struct(F.col(DATE).alias("date"), F.lit(True).alias("later"), state.alias("state")))
    earlier = F.when(F.col("next").isNotNull(), F.struct(F.col("next").alias("date"), F.lit(False).alias("later"), state.alias("state")))
    sides = dated.select("email", F.explode(F.array_compact(F.array(earlier, later))).alias("s")).select("email", "s.*")
    people = sides.groupBy("email", "date").agg(
        F.max(F.when(~F.col("later"), F.col("state"))).alias("old"), F.max(F.when(F.col("later"), F.col("state"))).alias("new")
    )

    joined, left = F.col("old").isNull(), F.col("new").isNull()
    stayed = ~joined & ~left & F.col("old.departamento").eqNullSafe(F.col("new.departamento"))
    moved = ~joined & ~left & ~stayed

    def line(side: str, **measures: Column) -> Column:
        values = [F.coalesce(measures.get(m, F.lit(0)).cast("long"), F.lit(0)).alias(m) for m in _BRIDGE]
        return F.when(F.col(side).isNotNull(), F.struct(F.col(f"{side}.departamento").alias("departamento"), *values))

    def pay(side: str, when: Column) -> Column:
        return F.when(when, F.col(f"{side}.pay"))

    before = line(
        "old", staff_before=F.lit(1), leavers=left, moved_out=moved,
        pay_before=F.col("old.pay"), pay_leavers=pay("old", left), pay_moved_out=pay("old", moved),
    )
    after = line(
        "new", staff_after=F.lit(1), joiners=joined, moved_in=moved, pay_after=F.col("new.pay"), pay_joiners=pay("new", joined),
        pay_moved_in=pay("new", moved), pay_raises=F.when(stayed, F.col("new.pay") - F.col("old.pay")),
    )
    lines = people.select(F.col("date").alias(DATE), F.explode(F.array_compact(F.array(before, after))).alias("l")).select(DATE, "l.*")
    return lines.groupBy(DATE, "departamento").agg(*[F.sum(m).alias(m) for m in _BRIDGE])


def weighted_staff_sample(spark: SparkSession, source_dir: str, n: int = 1000, seed: int = 1) -> DataFrame:
    """Draw ``n`` people of each department in the latest publication, or all if there are fewer, favouring many project hours.

    Everyone gets an exponential waiting time from their e-mail and the seed,
    divided by their hours; the first ``n`` are drawn. So each next one is drawn with a chance in
    proportion to their hours, and the sample doesn't depend on the order of the
    rows. Tasks pass on no more than ``n`` people of a department.
    """
    rows = publications(spark, source_dir).where("horas_trabajadas > 0")
    latest = publications(spark, source_dir).agg(F.max(DATE)).first()[0]
    staff = rows.where(F.col(DATE) == F.lit(latest)).select("email", "departamento", "horas_trabajadas")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "email"), 11) + F.lit(0.5)) * F.lit(2.0**-53)
    waits = staff.withColumn("_wait", -F.ln(uniform) / F.col("horas_trabajadas"))
    place = F.row_number().over(Window.partitionBy("departamento").orderBy("_wait", "email"))
    return waits.withColumn("_place", place).where(F.col("_place") <= n).select(*staff.columns)
