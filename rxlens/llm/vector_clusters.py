"""Centroid clustering with a progressive search in Walsh-Hadamard coefficients.

Vectors of whole numbers are clustered exactly: the same vectors give the same
clusters on any number of machines. The Walsh-Hadamard transform of a vector is
again whole, and squared distances between transformed vectors are the true ones
times the number of components. Its first coefficients hold most of a vector's
coarse shape, so a search adds up their differences from coarse to fine, and a
centroid goes as soon as what it has gathered exceeds a distance already known.
Those that are left have all coefficients counted.

Each round reads the vectors once and sends one sum per cluster and component
from each task. Only centroids pass through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlens.plans.broadcast import settle

# Components of this size and more could lead to distances beyond 64 bits.
LARGEST = 1 << 24
# Coefficients added between two looks at which centroids are left.
STEP = 8
# Pairs of a vector and a centroid compared at a time.
PAIRS = 1 << 17


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 0, components: int = 64) -> tuple[DataFrame, DataFrame]:
    """Each vector's cluster, and the clusters.

    ``vectors`` has a unique ``id`` and a ``vector`` of whole numbers; other
    columns are ignored. Rows without an id and vectors with a null, with a
    component of ``LARGEST`` or more, or without exactly ``components`` (a power
    of two) of them take no part. The first centroids are the ``k`` vectors
    whose SHA-256 of ``seed:id`` is smallest. In each round, every vector joins
    the nearest centroid (ties: the smaller number), and each centroid that has
    vectors moves to their mean, rounded down in every component.

    The first result has id, cluster and distance (squared); the second has
    cluster, centroid, size and inertia (the distances of its vectors added up).
    Fewer than ``k`` vectors make as many clusters; an empty table makes none.
    """
    spark = vectors.sparkSession
    whole = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    vectors = vectors.where(F.col("id").isNotNull() & (F.size("vector") == components) & whole)
    points = settle(vectors.select("id", F.col("vector").cast("array<bigint>").alias("vector")).mapInArrow(_transformed, "id bigint, point array<int>"))

    drawn = points.select("id").orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), "id").limit(k)
    order = [r["id"] for r in drawn.collect()]
    found = {r["id"]: r["point"] for r in points.where(F.col("id").isin(order)).collect()}
    centroids = np.array([found[i] for i in order], dtype=np.int64).reshape(-1, components)

    for _ in range(rounds if order else 0):
        sums = np.zeros((len(order), components + 1), dtype=np.int64)
        gathered = points.mapInArrow(_gathered(centroids), "cluster int, sums array<bigint>")
        places = gathered.select("cluster", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("col").alias("total"))
        for row in places.collect():
            sums[row["cluster"], row["pos"]] = row["total"]
        filled = sums[:, -1] > 0
        means = back(sums[filled, :-1]) // sums[filled, -1:]
        centroids[filled] = transform(means)

    assigned = settle(points.mapInArrow(_assigned(centroids), "id bigint, cluster int, distance bigint"))
    rows = [(i, c) for i, c in enumerate(back(centroids).tolist())]
    clusters = spark.createDataFrame(rows, "cluster int, centroid array<bigint>")
    sizes = assigned.groupBy("cluster").agg(F.count("*").alias("size"), F.sum("distance").alias("inertia"))
    clusters = clusters.join(sizes, "cluster", "left").fillna(0, ["size", "inertia"])
    return assigned, clusters


def _butterfly(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, in natural order."""
    width, half = rows.shape[1], 1
    while half < width:
        pairs = rows.reshape(-1, width // (2 * half), 2, half)
        rows = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2)
        half *= 2
    return rows.reshape(-1, width)


def _coarse_to_fine(width: int) -> np.ndarray:
    """Coefficients in the order of their patterns' sign changes."""
    patterns = _butterfly(np.eye(width, dtype=np.int64))
    return np.argsort((patterns[:, 1:] != patterns[:, :-1]).sum(axis=1), kind="stable")


def transform(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of each row, coarse ones first."""
    return _butterfly(rows)[:, _coarse_to_fine(rows.shape[1])]


def back(points: np.ndarray) -> np.ndarray:
    """The rows that ``transform`` made ``points`` from."""
    rows = np.empty_like(points)
    rows[:, _coarse_to_fine(points.shape[1])] = points
    return _butterfly(rows) // points.shape[1]


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each point's nearest centroid and the squared distance, both in transformed coordinates."""
    width, k = points.shape[1], len(centroids)
    row, number = np.divmod(np.arange(len(points) * k), k)
    gathered, beat = np.zeros(len(row), dtype=np.int64), None
    for at in range(0, width, STEP):
        part = slice(at, at + STEP)
        gathered += ((points[row, part] - centroids[number, part]) ** 2).sum(axis=1)
        if beat is None:  # the whole distance to the centroid with the most similar coarse shape
            beat = ((points - centroids[gathered.reshape(-1, k).argmin(axis=1)]) ** 2).sum(axis=1)
        left = gathered <= beat[row]
        row, number, gathered = row[left], number[left], gathered[left]
    order = np.lexsort((number, gathered, row))
    first = order[np.flatnonzero(np.diff(row[order], prepend=-1))]
    return number[first], gathered[first] // width


def _points(batch: pa.RecordBatch, column: str) -> np.ndarray:
    values = batch.column(column).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return values.reshape(batch.num_rows, -1)


def _transformed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        points = transform(_points(batch, "vector")).astype(np.int32)
        ends = np.arange(0, points.size + 1, points.shape[1], dtype=np.int32)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(ends, points.ravel())], names=["id", "point"])


def _searched(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
    """Runs of points with their ids, clusters and distances."""
    size = max(1, PAIRS // len(centroids)) if len(centroids) else 1
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            run = batch.slice(at, size)
            points = _points(run, "point")
            yield run.column("id"), points, *nearest(points, centroids)


def _gathered(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each cluster of a task, the sum of its points and, at the end, their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), dtype=np.int64)
        for _, points, number, _ in _searched(batches, centroids):
            for cluster in np.unique(number):
                members = points[number == cluster]
                sums[cluster, :-1] += members.sum(axis=0)
                sums[cluster, -1] += len(members)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(sums)), pa.int32()), pa.array(sums.tolist(), pa.list_(pa.int64()))], names=["cluster", "sums"]
        )

    return run


def _assigned(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, number, distance in _searched(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(number.astype(np.int32)), pa.array(distance)], names=["id", "cluster", "distance"])

    return run
