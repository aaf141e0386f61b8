"""Employees without a review in the 90 days after a publication, found while both arrive.

Publications and reviews are read as one stream. Each micro-batch adds its rows to a folder of
its own, and they wait there until no review can come any more for some published rows. How far
time has come is read from the rows themselves, less the time by which they may be late. When it
moves past the 90th day of published rows, these are joined to the reviews, and those without
one are reported. So what waits lies on disk, not in memory, however much it is, and files
that hold only other times are skipped by their statistics.

A folder counts once Spark has marked its write as complete. A run that stops at any point
replays its batch into the same folders, so nothing is lost or reported twice.

When the sources are complete, no later row moves time on. :func:`close` says so in a
folder that the stream reads too, so that the last open rows are decided in the same query.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from plantilla.sources.tables import table_path
from plantilla.streaming.review_upsert import complete_batches
from plantilla.workspace import run_dir

DAYS = 90

#: Longer than any file of the employee data spans, so that no row is late.
NEVER_LATE = 36_500

_PUBLISHED = "email string, fecha_publicacion date, departamento string"
_REVIEWED = "_id string, email string"
_CLOCK = T.StructType([T.StructField("time", T.TimestampType())])
_ARRIVED = "source string, email string, time timestamp, fecha_publicacion date, departamento string"
_LATEST = "published long, reviewed long"


@dataclass(frozen=True)
class UnreviewedStaff:
    """Where the job keeps its result, its progress and the times up to which the sources are complete."""

    path: str
    lateness_days: int = NEVER_LATE

    @property
    def result(self) -> str:
        return f"{self.path}/result"

    @property
    def checkpoint(self) -> str:
        return f"{self.path}/checkpoint"

    @property
    def arrived(self) -> str:
        return f"{self.path}/arrived"

    @property
    def latest(self) -> str:
        return f"{self.path}/latest"

    @property
    def clock(self) -> str:
        return f"{self.path}/clock"


def loaded_at(review_id: str = "_id") -> F.Column:
    """The UTC day on which a review was loaded, as the time of its first moment."""
    seconds = F.conv(F.substring(review_id, 1, 8), 16, 10).cast("long")
    return F.timestamp_seconds(seconds - seconds % 86400)


def _published_at() -> F.Column:
    days = F.datediff("fecha_publicacion", F.lit("1970-01-01").cast("date"))
    return F.timestamp_seconds(days.cast("long") * 86400)


def arrivals(publications: DataFrame, reviews: DataFrame, clock: DataFrame) -> DataFrame:
    """The rows of the three streams in one, each with its source and its time."""
    staff = publications.select(F.lit("published").alias("source"), "email", _published_at().alias("time"), "fecha_publicacion", "departamento")
    seen = reviews.select(F.lit("reviewed").alias("source"), "email", loaded_at().alias("time"))
    ticks = clock.select(F.lit("clock").alias("source"), "time")
    return staff.unionByName(seen, allowMissingColumns=True).unionByName(ticks, allowMissingColumns=True)


def unreviewed(arrived: DataFrame, since: int | None, until: int) -> DataFrame:
    """The published rows without a review from their publication to 90 days after it.

    Only those whose 90th day is from ``since`` on and before ``until``, in seconds of Unix time.
    Repeated rows count once. Reviews of one e-mail and day count once before the join, so a very
    common address sends it few rows.
    """
    span = F.expr(f"INTERVAL {DAYS} DAYS")
    first = F.lit(True) if since is None else F.col("time") >= F.timestamp_seconds(F.lit(since)) - span
    end = F.timestamp_seconds(F.lit(until))
    staff = arrived.where((F.col("source") == "published") & first & (F.col("time") < end - span))
    staff = staff.select("email", F.col("time").alias("published"), "fecha_publicacion", "departamento")
    seen = arrived.where((F.col("source") == "reviewed") & first & (F.col("time") < end))
    seen = seen.select(F.col("email").alias("reviewed"), F.col("time").alias("loaded")).distinct()
    in_time = F.col("loaded").between(F.col("published"), F.col("published") + span)
    found = staff.join(seen, (F.col("email") == F.col("reviewed")) & in_time, "left_anti")
    return found.dropDuplicates(["email", "published"]).select("email", "fecha_publicacion", "departamento")


def _latest(spark: SparkSession, job: UnreviewedStaff, before: int) -> tuple[int | None, int | None]:
    """The latest time of either source in all batches ``before`` the given one."""
    batches = [n for n in complete_batches(spark, job.latest) if n < before]
    return tuple(spark.read.schema(_LATEST).parquet(f"{job.latest}/{batches[-1]}").first()) if batches else (None, None)


def _decided_until(latest: tuple[int | None, int | None], lateness_days: int) -> int | None:
    """The time before which no row can come any more; None while a source has brought none."""
    return None if None in latest else min(latest) - lateness_days * 86400


def decide_batch(batch: DataFrame, batch_id: int, job: UnreviewedStaff) -> None:
    """Keep the rows of one batch and report what can be decided since; a repeated batch changes nothing."""
    spark = batch.sparkSession
    batch.write.mode("overwrite").parquet(f"{job.arrived}/{batch_id}")
    rows = spark.read.schema(_ARRIVED).parquet(f"{job.arrived}/{batch_id}")
    times = {r.source: r.time for r in rows.groupBy("source").agg(F.max(F.unix_seconds("time")).alias("time")).collect()}
    before = _latest(spark, job, batch_id)
    latest = tuple(
        max((t for t in (old, times.get(source), times.get("clock")) if t is not None), default=None)
        for old, source in zip(before, ("published", "reviewed"))
    )
    since, until = (_decided_until(t, job.lateness_days) for t in (before, latest))
    if until is not None and (since is None or until > since):
        kept = [f"{job.arrived}/{n}" for n in complete_batches(spark, job.arrived) if n <= batch_id]
        found = unreviewed(spark.read.schema(_ARRIVED).parquet(*kept), since, until)
        found.write.mode("overwrite").parquet(f"{job.result}/{batch_id}")
    spark.createDataFrame([latest], _LATEST).coalesce(1).write.mode("overwrite").parquet(f"{job.latest}/{batch_id}")


def start(spark: SparkSession, publications: str, reviews: str, job: UnreviewedStaff, files_per_batch: int = 1000) -> StreamingQuery:
    """Process what has arrived in two Parquet folders since the last start, and add to the result."""
    spark.createDataFrame([], _CLOCK).write.mode("append").parquet(job.clock)

    def stream(schema: str | T.StructType, path: str) -> DataFrame:
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)

    arriving = arrivals(stream(_PUBLISHED, publications), stream(_REVIEWED, reviews), stream(_CLOCK, job.clock))
    writer = arriving.writeStream.foreachBatch(lambda df, batch_id: decide_batch(df, batch_id, job))
    return writer.option("checkpointLocation", job.checkpoint).trigger(availableNow=True).start()


def close(spark: SparkSession, latest: dt.datetime, job: UnreviewedStaff) -> None:
    """Say that all rows up to the day ``latest`` have arrived; the next start decides those whose 90th day is before it."""
    # half a day less keeps the rows whose 90th day is the latest day itself
    time = F.lit(latest).cast("timestamp") + F.expr(f"INTERVAL {job.lateness_days} DAYS") - F.expr("INTERVAL 12 HOURS")
    spark.range(1).select(time.alias("time")).write.mode("append").parquet(job.clock)


def read_result(spark: SparkSession, job: UnreviewedStaff) -> DataFrame:
    batches = [f"{job.result}/{n}" for n in complete_batches(spark, job.result)]
    return spark.read.schema(_PUBLISHED).parquet(*batches) if batches else spark.createDataFrame([], _PUBLISHED)


def unreviewed_staff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees for whom no review was loaded within 90 days of a publication that lists them."""
    # a table may be one file, which Spark takes as a stream only if a pattern names it
    publications, reviews = (table_path(source_dir, t).removesuffix("t") + "[t]" for t in ("publicaciones_empleados", "evaluaciones"))
    job = UnreviewedStaff(run_dir(spark, "unreviewed-staff"))
    start(spark, publications, reviews, job).awaitTermination()
    latest = spark.read.schema(_REVIEWED).parquet(reviews).agg(F.max(loaded_at())).first()[0]
    if latest is not None:
        close(spark, latest, job)
        start(spark, publications, reviews, job).awaitTermination()
    return read_result(spark, job)
