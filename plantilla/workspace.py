"""Shared working folders for jobs that write intermediate or published data.

Jobs that need somewhere to write (published tables, staged loads, streaming
checkpoints) use a folder below the session's checkpoint directory, which on a
cluster is the shared, fault-tolerant folder named by ``spark.checkpoint.dir``.
Only a local session may name none: it gets a fresh local folder. On a cluster
every executor would write to a disk of its own, so that is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory; a local session without one gets a new folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="plantilla-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder below the checkpoint root, e.g. for a published table."""
    return "/".join([checkpoint_root(spark), "plantilla", *parts])


def run_dir(spark: SparkSession, label: str) -> str:
    """A folder unique to one run, for staged files that belong to that run."""
    return work_dir(spark, "runs", f"{label}-{uuid.uuid4().hex[:12]}")
