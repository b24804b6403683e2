"""Centroid clustering of vectors, with Ptolemaic bounds in place of most distances.

Vectors are rounded down to whole numbers, so every distance, sum and mean is
exact and a rerun gives the same clusters.  Each vector keeps its distances to
fixed pivots, the centroids of some rounds.  By Ptolemy's inequality, for two
pivots p and s,

    distance(x, c) * distance(p, s) >= |distance(x, p) * distance(c, s) - distance(x, s) * distance(c, p)|

so these distances bound how near a vector can be to a centroid without
touching its components.  The bounds are rounded down; only centroids that
could still be nearest are compared exactly.  A bound is close where a pivot is
near the centroid, so moving centroids become the pivots now and then.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.session import stored

#: Whole steps to which one unit of a component is rounded.
STEPS = 256
#: Rounded components stay below this, so that squared distances fit in 64 bits.
LARGEST = 1 << 27
#: For so many rounds the pivots stay.
FIXED_ROUNDS = 2
ROWS = 2048
#: More than the relative rounding error of any bound; distances to pivots are kept in single precision.
SLACK = 2.0**-20


def whole_vectors(vectors: DataFrame, size: int, column: str = "embedding") -> DataFrame:
    """``(vec_id, point)``: the rounded vectors of exactly ``size`` components.

    Vectors with a missing or non-finite component are left out, as are those
    with a component of ``LARGEST / STEPS`` or more, whose distances would not fit.
    """
    fits = (F.size(column) == size) & F.forall(column, lambda x: F.abs(x.cast("double")) * STEPS < LARGEST)
    point = F.transform(column, lambda x: F.floor(x.cast("double") * STEPS).cast("int"))
    return vectors.where(fits).select("vec_id", point.alias("point"))


def first_centroids(points: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` points whose ids have the smallest hashes, in the order of these."""
    order = F.sha2(F.concat_ws(":", F.lit(seed), F.col("vec_id")), 256)
    return np.array([r.point for r in points.orderBy(order, "point").limit(k).collect()], np.int64)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of each row of ``a`` to each of ``b``."""
    return np.stack([np.square(a - row).sum(1) for row in b], 1)


def _points(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def with_pivots(points: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``points`` with ``near``, the distance to each pivot, written to the shared folder."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = np.sqrt(_squares(_points(batch.column("point")).astype(np.int64), pivots)).astype(np.float32).reshape(-1)
            ends = np.arange(0, len(near) + 1, len(pivots), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([*batch.select(["vec_id", "point"]).columns, pa.ListArray.from_arrays(ends, near)], ["vec_id", "point", "near"])

    return stored(points.select("vec_id", "point").mapInArrow(measure, "vec_id long, point array<int>, near array<float>"), "vectors")


class Centroids:
    """Centroids, with their distances to the pivots."""

    def __init__(self, points: np.ndarray, pivots: np.ndarray):
        self.points = points
        self.near = np.sqrt(_squares(points, pivots))
        gaps = np.sqrt(_squares(pivots, pivots))
        self.pairs = [(i, j, gaps[i, j]) for i, j in enumerate(gaps.argmax(1)) if gaps[i, j]]  # each pivot with the farthest

    def bounds(self, near: np.ndarray) -> np.ndarray:
        """For each vector and centroid, a number that their distance is not below."""
        near, low = near.astype(float), np.zeros((len(near), len(self.points)))
        for i, j, gap in self.pairs:
            one, two = near[:, i, None] * self.near[None, :, j], near[:, j, None] * self.near[None, :, i]
            np.maximum(low, (np.abs(one - two) - SLACK * (one + two)) / gap, out=low)
        return low * (1 - SLACK)

    def nearest(self, points: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and exact squared distance of each vector's nearest centroid (of equals, the first)."""
        low = self.bounds(near)
        best = np.square(points - self.points[low.argmin(1)]).sum(1)
        row, number = np.nonzero(np.square(low) * (1 - SLACK) <= best[:, None] * (1 + SLACK))
        exact = np.full(low.shape, np.iinfo(np.int64).max)
        exact[row, number] = np.square(points[row] - self.points[number]).sum(1)
        number = exact.argmin(1)
        return number, exact[np.arange(len(points)), number]

    def each(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        """Runs of rows of bounded size, with their points, nearest centroids and squared distances."""
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                points = _points(part.column("point")).astype(np.int64)
                yield part, points, *self.nearest(points, _points(part.column("near")))


def moved(points: DataFrame, centroids: Centroids) -> np.ndarray:
    """The centroids after one round: each becomes the rounded-down mean of its vectors.

    Every task adds up its own vectors, so one number per task, centroid and
    component is shuffled.
    """
    k, size = centroids.points.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for _, points, number, _ in centroids.each(batches):
            order = number.argsort(kind="stable")
            found, first = np.unique(number[order], return_index=True)
            sums[found] += np.add.reduceat(points[order], first)
            counts += np.bincount(number, minlength=k)
        used = np.flatnonzero(counts)
        columns = [np.repeat(used, size), np.tile(np.arange(size), len(used)), sums[used].reshape(-1), np.repeat(counts[used], size)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["number", "part", "total", "n"])

    totals = points.select("point", "near").mapInArrow(add_up, "number long, part long, total long, n long")
    new = centroids.points.copy()
    for r in totals.groupBy("number", "part").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        new[r.number, r.part] = r.total // r.n
    return new


def cluster(vectors: DataFrame, k: int = 40, rounds: int = 5, size: int = 64, seed: int = 2, column: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, cluster, distance)`` per vector, and the centroids by their number.

    Starts from ``k`` vectors chosen by a hash of their id, or from all if there
    are fewer, and moves the centroids ``rounds`` times; one without vectors
    stays where it is.  ``distance`` is squared, in steps.  Repeated rows count
    each; an empty table gives no rows and no centroids.
    """
    points = whole_vectors(vectors, size, column)
    centroids = first_centroids(points, k, seed)
    if not len(centroids):
        return points.selectExpr("vec_id", "0 as cluster", "0L as distance"), centroids
    for done in range(rounds + 1):
        if done % FIXED_ROUNDS == 0:
            points, pivots = with_pivots(points, centroids), centroids
        model = Centroids(centroids, pivots)
        centroids = moved(points, model) if done < rounds else centroids

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, number, distance in model.each(batches):
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(number, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return points.mapInArrow(assign, "vec_id long, cluster int, distance long"), centroids


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Per embedding: its cluster, its squared distance, and how tight its cluster and all clusters are."""
    found, centroids = cluster(spark.read.parquet(f"{root}/embeddings.parquet"))
    found = stored(found, "clusters")
    tight = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    whole = sum(tight.values())
    about = [(c, total, whole, hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for c, total in tight.items()]
    totals = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
