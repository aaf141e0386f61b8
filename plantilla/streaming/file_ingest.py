"""Ingesting newly arriving employee CSV files, each record exactly once.

Arriving files are read as a stream of lines (``archivo``, ``linea``,
``texto``; one landing file per employee file). Each micro-batch is parsed
line by line, with no shuffle, and two file sinks receive the records and
the quarantined malformed lines. Spark's file sink commits every batch
atomically through its metadata log, and the checkpoint records which files
were consumed, so a stopped job resumes where it left off: no record is lost
and none is written twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantilla.schemas import CSV_LINES, EMPLOYEE_RECORDS
from plantilla.sources.csv_lines import malformed_lines, parse_employee_lines


def read_arriving_lines(spark: SparkSession, landing: str, fmt: str = "parquet", files_per_batch: int | None = None) -> DataFrame:
    """A stream of CSV lines from files dropped into ``landing``."""
    reader = spark.readStream.format(fmt).schema(CSV_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(landing)


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString().rstrip("/") + "/"


def read_arriving_csv_files(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of raw CSV lines from text files dropped anywhere below ``landing``.

    Each file is read whole (one task per file; files are bounded batches of
    records) and split on LF into numbered lines; a CR before the LF stays on
    its line and a final LF ends the last line without adding an empty one.
    ``archivo`` is the file's path relative to ``landing``.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    files = reader.text(landing, wholetext=True)
    root = _qualified(spark, landing)
    # File paths arrive URL-encoded ('+' stays literal, so it is protected
    # first); the landing root is plain text, so decode before cutting it off.
    full = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    archivo = F.substring(full, len(root) + 1, 1 << 30)
    parts = F.split(F.col("value"), "\n", -1)
    exploded = files.select(archivo.alias("archivo"), F.size(parts).alias("n"), F.posexplode(parts).alias("pos", "texto"))
    last_empty = (F.col("pos") == F.col("n") - 1) & (F.col("texto") == "")
    return exploded.where(~last_empty).select(
        "archivo", (F.col("pos") + 1).cast("int").alias("linea"), "texto"
    )


@dataclass(frozen=True)
class IngestTargets:
    """Where records, quarantined lines and stream progress are kept."""

    records: str
    quarantine: str
    checkpoint: str


def start_ingest(lines: DataFrame, targets: IngestTargets, available_now: bool = True) -> list[StreamingQuery]:
    """Start the record and quarantine streams; returns both running queries.

    With ``available_now`` each stream processes every file present and stops,
    which suits scheduled runs; otherwise it keeps polling for new files.
    """
    out = []
    for name, frame, path in [
        ("records", parse_employee_lines(lines), targets.records),
        ("quarantine", malformed_lines(lines), targets.quarantine),
    ]:
        writer = (
            frame.writeStream.format("parquet")
            .option("path", path)
            .option("checkpointLocation", f"{targets.checkpoint}/{name}")
            .outputMode("append")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        out.append(writer.start())
    return out


def run_until_caught_up(lines: DataFrame, targets: IngestTargets) -> None:
    """Process every file that has arrived, then stop."""
    for q in start_ingest(lines, targets, available_now=True):
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def read_ingested(spark: SparkSession, targets: IngestTargets) -> DataFrame:
    """The raw employee table: committed records only."""
    return spark.read.schema(EMPLOYEE_RECORDS).parquet(targets.records)
