"""Links between vectors of high cosine similarity.

Unit vectors of a high cosine lie close together. Each of several tables rounds
a few random projections of a vector down to a grid; close vectors share all
cells of at least one table almost surely. Whatever shares a bucket is compared
by its exact cosine. Of equal vectors only one takes part, with their number, so
that a large group of copies costs no more than one vector.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.llm.links import comparisons, components, each_comparison, together
from plantilla.llm.saved import saved
from plantilla.llm.words import mix

#: Hash tables, projections in each, and the width of a cell. Of pairs at cosine 0.98 (0.2 apart)
#: a table joins 35 in 100, so that all tables together miss about 1 in 30,000.
TABLES, PROJECTIONS, WIDTH = 24, 6, 1.0


def _buckets(unit: np.ndarray, group: np.ndarray) -> np.ndarray:
    """The bucket of each vector in each table; ``group`` keeps labels apart."""
    random = np.random.default_rng(unit.shape[1])
    directions = random.standard_normal((unit.shape[1], TABLES * PROJECTIONS))
    cells = np.floor((unit @ directions + random.uniform(0, WIDTH, TABLES * PROJECTIONS)) / WIDTH).astype(np.int64)
    found = mix(group[:, None] + np.arange(1, TABLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    for cell in np.moveaxis(cells.reshape(len(unit), TABLES, PROJECTIONS), 2, 0):
        found = mix(found + cell.astype(np.uint64))
    return found.view(np.int64)


def _hash_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.column("vector")
        lengths = vectors.value_lengths().to_numpy()
        for size in np.unique(lengths).tolist():
            own = vectors.filter(pa.array(lengths == size))
            values = own.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
            scale = np.abs(values).max(axis=1, keepdims=True)
            values = values / scale
            unit = values / np.sqrt((values**2).sum(axis=1, keepdims=True))
            labels = batch.column("group").to_numpy()[lengths == size].astype(np.uint64)
            buckets = _buckets(unit, mix(labels + np.uint64(size)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("node").filter(pa.array(lengths == size)),
                    pa.array([x.tobytes() for x in unit], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(unit) + 1) * TABLES, pa.int32()), pa.array(buckets.ravel())),
                    batch.column("group").filter(pa.array(lengths == size)),
                ],
                names=["node", "unit", "buckets", "group"],
            )


def _link_rows(least_cosine: float):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, counts, roots = [], [], []
        for group in each_comparison(batches):
            node = group.column("node").to_numpy()
            unit = np.frombuffer(b"".join(group.column("unit").to_pylist()), dtype=np.float64).reshape(len(node), -1)
            buckets = np.frombuffer(group.column("buckets").combine_chunks().flatten().to_numpy(), dtype=np.int64).reshape(len(node), TABLES)
            table = int(np.flatnonzero(buckets[0] == group.column("bucket")[0].as_py())[0])
            block = group.column("block").to_numpy()
            copies = group.column("copies").to_numpy()
            across = group.column("low")[0].as_py() != group.column("high")[0].as_py()
            links = np.zeros(len(node), dtype=np.int64)
            root = node.copy()
            pairs = []
            for start in range(0, len(node), 256):
                near = unit[start : start + 256] @ unit.T >= least_cosine
                a, b = np.nonzero(near)
                a += start
                fit = (a < b) & (node[a] != node[b])
                if across:
                    fit &= block[a] != block[b]
                a, b = a[fit], b[fit]
                # a pair counts in the first table that joins it
                new = np.ones(len(a), dtype=bool)
                for t in range(table):
                    new &= buckets[a, t] != buckets[b, t]
                pairs.append(np.stack([a[new], b[new]]))
            a, b = np.concatenate(pairs, axis=1)
            if not len(a):
                continue
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            while True:
                low = np.minimum(root[a], root[b])
                if (root[a] == low).all() and (root[b] == low).all():
                    break
                np.minimum.at(root, a, low)
                np.minimum.at(root, b, low)
            linked = links > 0
            nodes.append(node[linked])
            counts.append(links[linked])
            roots.append(root[linked])
            if sum(map(len, nodes)) > 100_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (nodes, counts, roots)], names=["node", "links", "root"])
                nodes, counts, roots = [], [], []
        if nodes:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (nodes, counts, roots)], names=["node", "links", "root"])

    return rows


def link_similar_vectors(
    vectors: DataFrame, least_cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Link vectors with the same label whose cosine, in double precision, is ``least_cosine`` or more.

    Returns one row for each input row: the id, ``n_links`` (other ids linked
    directly) and ``component_id`` (the least id that links lead to, its own
    included). Rows without a label, and vectors that are null, empty, all zero
    or hold a null or non-finite component, link with nothing; nor do vectors of
    different lengths. Ids are integers; of rows that share one, a single vector
    is compared, and a null id stays alone.
    """
    found = vectors.select(F.col(f"`{id_col}`").cast("long").alias("node"), F.col(f"`{vector_col}`").alias("vector"), F.col(f"`{label_col}`").alias("label"))
    finite = F.forall("vector", lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    usable = finite & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull() & F.col("node").isNotNull()
    usable_vectors = found.where(usable).select("node", "vector", F.xxhash64("label").alias("group")).dropDuplicates(["node"])
    hashed = usable_vectors.mapInArrow(_hash_rows, "node long, unit binary, buckets array<long>, group long")
    value = F.md5(F.concat("unit", F.encode(F.col("group").cast("string"), "utf-8")))
    hashed = saved(hashed.withColumn("value", value).drop("group"), "vector-buckets")
    distinct = hashed.groupBy("value").agg(F.min("node").alias("node"), F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("unit", "buckets")))
    distinct = saved(distinct, "distinct-vectors")
    members = distinct.select("node", F.explode("buckets").alias("bucket"))
    compared = together(comparisons(members).join(distinct.drop("value"), "node"))
    linked = saved(compared.mapInArrow(_link_rows(least_cosine), "node long, links long, root long"), "vector-links")
    counts = linked.groupBy("node").agg(F.sum("links").alias("n_links"))
    roots = components(linked.select(F.col("node").alias("a"), F.col("root").alias("b")))
    classes = distinct.select("value", "node", "copies").join(counts, "node", "left").join(roots, "node", "left")
    classes = classes.select("value", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("root"))
    return (
        found.select("node")
        .join(hashed.select("node", "value").join(classes, "value"), "node", "left")
        .select(F.col("node").alias(id_col), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("root", "node").alias("component_id"))
    )


def vector_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and classes of near-duplicate embeddings; the least id of each class is kept."""
    found = link_similar_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    return found.select("*", (F.col("vec_id") == F.col("component_id")).alias("kept"))
