"""Comparing the members of hash buckets, and classes of linked members."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantilla.llm.saved import saved

#: Members of a bucket that are compared with each other at once. Larger buckets are cut into
#: blocks of about this size, and every pair of blocks is a comparison of its own.
BLOCK = 1024


def comparisons(members: DataFrame) -> DataFrame:
    """Spread ``members`` (bucket, node) over comparisons that together cover all pairs of a bucket.

    Adds ``low`` and ``high``, the two blocks compared, and ``block``, the
    member's own. Buckets with one member are left out.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / BLOCK).cast("int")
    return (
        members.join(sizes, "bucket")
        .withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("low", F.least("block", "_other"))
        .withColumn("high", F.greatest("block", "_other"))
        .drop("_n", "_other")
    )


def together(rows: DataFrame) -> DataFrame:
    """Bring the rows of each comparison to one task, one after the other."""
    keys = ["bucket", "low", "high"]
    return rows.repartition(*keys).sortWithinPartitions(*keys)


def each_comparison(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one comparison at a time, from a stream in which they follow each other."""
    waiting: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in ("bucket", "low", "high")])
        edges = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            key = tuple(keys[:, start])
            if key != last and waiting:
                yield pa.concat_tables(waiting)
                waiting = []
            last = key
            waiting.append(pa.Table.from_batches([batch.slice(start, end - start)]))
    if waiting:
        yield pa.concat_tables(waiting)


def components(edges: DataFrame) -> DataFrame:
    """Classes of nodes joined by ``edges`` (a, b): one row (node, root) for each node but the least of its class.

    Alternating star contractions: every node's larger neighbours move to its
    least neighbour, then its smaller ones do. No step gathers a node's
    neighbours in one place, and the number of rounds grows with the logarithm
    of the longest chain.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    while True:
        edges = saved(edges, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b"))
        edges = small.where("a > b").unionByName(least.select("a", F.col("m").alias("b"))).distinct()
