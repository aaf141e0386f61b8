"""Whitening of vectors along the leading components of their covariance.

Vectors are rounded down to a grid, and each different one counts once, however
many copies there are. Tasks add up the centred products of their own vectors;
only the covariance matrix reaches the driver, which finds its leading
eigenvectors by spectrum slicing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.llm.saved import saved
from plantilla.llm.spectrum import leading_eigenpairs

#: Components are counted in steps of 1/256. Any beyond 2^31 steps count as that many.
STEPS, MOST_STEPS = 256, 2**31

#: Rows of vectors that are worked on at once.
_ROWS = 4096


def _grid_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.column("vector")
        steps = np.clip(np.floor(STEPS * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)), -MOST_STEPS, MOST_STEPS).astype("<i8")
        ends = np.concatenate([[0], np.cumsum(vectors.value_lengths().to_numpy())]) * 8
        packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(vectors), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(steps.tobytes())])
        yield pa.RecordBatch.from_arrays([batch.column("id"), packed.cast(pa.binary())], names=["id", "steps"])


def _unpacked(column: pa.Array) -> Iterator[np.ndarray]:
    for start in range(0, len(column), _ROWS):
        rows = column.slice(start, _ROWS)
        yield np.frombuffer(b"".join(rows.to_pylist()), dtype="<i8").reshape(len(rows), -1)


def _sum_rows(size: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for steps in _unpacked(batch.column("steps")):
                total += steps.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], names=["i", "total"])

    return rows


def _product_rows(mean: np.ndarray):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            for steps in _unpacked(batch.column("steps")):
                centred = steps - mean
                total += centred.T @ centred
        i, j = np.triu_indices(len(mean))
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], names=["i", "j", "total"])

    return rows


@dataclass
class Whitening:
    """``n`` different vectors, the sum of each dimension, and the components: variance, share of all variance and direction."""

    n: int
    sums: list[int]
    variances: np.ndarray
    shares: np.ndarray
    directions: np.ndarray

    def apply(self, steps: np.ndarray) -> np.ndarray:
        """Each vector along the components, in standard deviations."""
        mean = np.array([s / self.n for s in self.sums])
        return (steps - mean) @ self.directions.T / np.sqrt(self.variances)

    def deviations(self, steps: np.ndarray) -> list[Decimal]:
        """The exact squared distance of each vector from the mean, times ``n`` squared."""
        small = self.n * MOST_STEPS * 2 < 2**63 and float(np.abs(steps).max(initial=1)) * self.n * 2 < (2**62 / max(1, len(self.sums))) ** 0.5
        kind = np.int64 if small else object
        return [Decimal(int(x)) for x in ((steps.astype(kind) * self.n - np.array(self.sums, dtype=kind)) ** 2).sum(axis=1)]


def fit_whitening(distinct: DataFrame, size: int, n: int, components: int) -> Whitening:
    """Fit to ``n`` different vectors, each packed in a row of ``steps``."""
    found = distinct.mapInArrow(_sum_rows(size), "i long, total long").groupBy("i").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    sums = [int(r.total) for r in found.orderBy("i").collect()]
    products = distinct.mapInArrow(_product_rows(np.array([s / n for s in sums])), "i long, j long, total double")
    products = products.groupBy("i", "j").agg(F.sum("total").alias("total")).toPandas()
    covariance = np.zeros((size, size))
    covariance[products["i"], products["j"]] = covariance[products["j"], products["i"]] = products["total"] / n
    variances, directions = leading_eigenpairs(covariance, components)
    return Whitening(n, sums, variances, variances / max(np.trace(covariance), np.finfo(float).tiny), directions)


def _identity_error(distinct: DataFrame, whitening: Whitening) -> float:
    """The greatest difference between the covariance of the whitened vectors and the identity matrix."""
    size = len(whitening.variances)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for steps in _unpacked(batch.column("steps")):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in whitening.apply(steps).T], names=[f"c{i}" for i in range(size)])

    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    whitened = distinct.mapInArrow(rows, ", ".join(f"c{i} double" for i in range(size)))
    found = whitened.agg(*[F.covar_pop(f"c{i}", f"c{j}") for i, j in pairs]).first()
    return max(abs(x - (i == j)) for x, (i, j) in zip(found, pairs, strict=True))


def whiten_vectors(vectors: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Give each vector's place along the ``components`` of greatest variance, in standard deviations from the mean.

    Returns for each row and component: the id, ``component`` (from 1), ``n``
    (different vectors), ``deviation`` (exact squared distance from the mean, times
    ``n`` squared), ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error`` (how far the covariance of the result is from
    the identity matrix, at most). Left out are vectors that are null, empty or
    hold a null or non-finite component, those that aren't as long as most
    different ones, and components without variance. Null ids and repeated rows stay.
    """
    vector = F.col("vector")
    found = vectors.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").alias("vector"))
    finite = F.forall(vector, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    id_type = found.schema["id"].dataType.simpleString()
    usable = found.where(finite & (F.size(vector) > 0)).mapInArrow(_grid_rows, f"id {id_type}, steps binary")
    distinct = saved(usable.select("steps").distinct(), "distinct-vectors")
    lengths = distinct.groupBy((F.length("steps") / 8).cast("int").alias("size")).agg(F.count("*").alias("n"))
    most = lengths.orderBy(F.desc("n"), F.desc("size")).first()
    result = f"id {id_type}, deviation decimal(38,0), whitened array<double>"
    n, shares, error = 0, [], 0.0
    if most:
        n, size = most["n"], most["size"]
        distinct, usable = (x.where(F.length("steps") == 8 * size) for x in (distinct, usable))
        whitening = fit_whitening(distinct, size, n, components)
        shares = whitening.shares.tolist()
        error = _identity_error(distinct, whitening) if shares else 0.0

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if shares else []:
            start = 0
            for steps in _unpacked(batch.column("steps")):
                ends = pa.array(np.arange(len(steps) + 1) * len(shares), pa.int32())
                whitened = pa.ListArray.from_arrays(ends, pa.array(whitening.apply(steps).ravel()))
                deviations = pa.array(whitening.deviations(steps), pa.decimal128(38, 0))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(start, len(steps)), deviations, whitened], names=["id", "deviation", "whitened"])
                start += len(steps)

    placed = usable.mapInArrow(rows, result).select("id", "deviation", F.posexplode("whitened").alias("i", "whitened"))
    return placed.select(
        F.col("id").alias(id_col),
        (F.col("i") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.array(*map(F.lit, shares or [0.0])), F.col("i")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings along the four components that explain most of their variance."""
    found = whiten_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))
