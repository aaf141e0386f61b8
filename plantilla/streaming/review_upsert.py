"""Keeping one current review per e-mail as documents arrive.

Each micro-batch is collapsed to one candidate per non-blank e-mail (the
greatest id, i.e. the latest loaded document) with a map-side-combined
aggregation, so a hot key costs one row per task. The candidates go to a folder
of the batch's own. Every few batches the table as it then stands is written
to a new folder too, so that readers merge that one and the few batches since.

A folder counts once Spark has marked its write as complete, and no batch
touches another one's folder. A run that stops at any point therefore loses
nothing: the batch is replayed into the same folder. "Greatest id wins" is
associative and commutative, so the table does not depend on batching or
arrival order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plantilla.functions import is_not_blank
from plantilla.operators.clean import dedup_by_key
from plantilla.schemas import REVIEW, REVIEW_COLUMNS


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, merged anew after every ``merge_every`` batches.

    ``path`` and ``checkpoint`` belong together: batches are numbered by the checkpoint.
    """

    path: str
    checkpoint: str
    merge_every: int = 20


def latest_per_key(reviews: DataFrame) -> DataFrame:
    """One row per non-blank e-mail: the one with the greatest id."""
    return dedup_by_key(reviews.where(is_not_blank("email")), "email", order="_id", latest=True)


def complete_batches(spark: SparkSession, folder: str) -> list[int]:
    """The numbers of the batches whose folder below ``folder`` is complete."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    files = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(int(f.getPath().getParent().getName()) for f in files or [])


def _merged(spark: SparkSession, table: KeyedTable, merges: list[int]) -> DataFrame:
    """The latest of ``merges`` with all batches since."""
    last = merges[-1:]
    paths = [f"{table.path}/merged/{n}" for n in last]
    paths += [f"{table.path}/batches/{n}" for n in complete_batches(spark, f"{table.path}/batches") if not last or n > last[0]]
    if not paths:
        return spark.createDataFrame([], REVIEW)
    return latest_per_key(spark.read.schema(REVIEW).parquet(*paths))


def merge_batch(batch: DataFrame, batch_id: int, table: KeyedTable) -> None:
    """Merge one batch of reviews into the keyed table; a repeated batch changes nothing."""
    spark = batch.sparkSession
    latest_per_key(batch.select(*REVIEW_COLUMNS)).write.mode("overwrite").parquet(f"{table.path}/batches/{batch_id}")
    if (batch_id + 1) % table.merge_every == 0:
        earlier = [n for n in complete_batches(spark, f"{table.path}/merged") if n < batch_id]
        _merged(spark, table, earlier).write.mode("overwrite").parquet(f"{table.path}/merged/{batch_id}")


def start_upsert(reviews: DataFrame, table: KeyedTable, available_now: bool = True) -> StreamingQuery:
    """Start merging a stream of review rows into the keyed table."""
    writer = (
        reviews.writeStream.foreachBatch(lambda df, batch_id: merge_batch(df, batch_id, table))
        .option("checkpointLocation", table.checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_reviews_stream(spark: SparkSession, landing: str, fmt: str = "parquet", files_per_batch: int | None = None) -> DataFrame:
    """A stream of review rows from files dropped into ``landing``."""
    reader = spark.readStream.format(fmt).schema(REVIEW)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(landing)


def read_keyed_table(spark: SparkSession, table: KeyedTable) -> DataFrame:
    """The current review per e-mail."""
    return _merged(spark, table, complete_batches(spark, f"{table.path}/merged")).select(*REVIEW_COLUMNS)
