"""Exact k-means over whole-number vectors, with most distances never computed.

Vectors are turned so that their first coordinates carry most of the variance.
Only those leading coordinates and the length of the rest are compared first:
the distance between them plus the squared difference of the lengths is never
above the real distance. Centroids that this bound cannot rule out are measured
in whole numbers, so results do not depend on rounding or on the order of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import run_folder

LEADING = 8
#: Larger components could make distances too large for 64 bits.
LARGEST = 1 << 27
#: How much rounding may lift a bound, relative to the squared lengths.
SLACK = 1e-9


@dataclass(frozen=True)
class Turned:
    """The rotation and what it is centred on."""

    middle: np.ndarray
    rotation: np.ndarray

    def reduce(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The leading coordinates of each vector, and the length of the rest."""
        turned = (vectors - self.middle) @ self.rotation
        return turned[:, :LEADING], np.sqrt((turned[:, LEADING:] ** 2).sum(axis=1))


def _whole_vectors(batch: pa.RecordBatch, dimensions: int, scale: int) -> tuple[pa.Array, np.ndarray]:
    """Ids and rounded-down components of the usable vectors of a batch."""
    lengths = pc.fill_null(pc.list_value_length(batch.column("embedding")), -1)
    batch = batch.filter(pc.and_(pc.equal(lengths, dimensions), pc.is_valid(batch.column("vec_id"))))
    scaled = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dimensions)
    with np.errstate(over="ignore", invalid="ignore"):
        scaled = np.floor(scaled * scale)
        usable = (np.abs(scaled) < LARGEST).all(axis=1)
    return batch.column("vec_id").filter(pa.array(usable)), scaled[usable].astype(np.int64)


def _moments(dimensions: int, scale: int):
    """Sums of components and of their products, over all rows of a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions + 1, dimensions + 1))
        for batch in batches:
            vectors = _whole_vectors(batch, dimensions, scale)[1].astype(float)
            vectors = np.column_stack([vectors, np.ones(len(vectors))])
            total += vectors.T @ vectors
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size), pa.int32()), pa.array(total.ravel())],
                                         ["place", "total"])
    return run


def _fit_rotation(vectors: DataFrame, dimensions: int, scale: int) -> Turned:
    found = (vectors.mapInArrow(_moments(dimensions, scale), "place int, total double")
             .groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").toArrow())
    if not found.num_rows:
        return Turned(np.zeros(dimensions), np.eye(dimensions))
    total = found["total"].to_numpy().reshape(dimensions + 1, dimensions + 1)
    count = max(total[-1, -1], 1)
    middle = total[-1, :-1] / count
    return Turned(middle, np.linalg.eigh(total[:-1, :-1] / count - np.outer(middle, middle))[1][:, ::-1])


def _prepared(turned: Turned, dimensions: int, scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = _whole_vectors(batch, dimensions, scale)
            if len(ids):
                leading, rest = turned.reduce(vectors)
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.FixedSizeListArray.from_arrays(pa.array(x.ravel(), kind), x.shape[1])
                            .cast(pa.list_(kind)) for x, kind in ((vectors, pa.int32()), (leading, pa.float64()))),
                     pa.array(rest)], ["vec_id", "vector", "leading", "rest"])
    return run


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest_centroids(vectors: np.ndarray, leading: np.ndarray, rest: np.ndarray,
                      centroids: np.ndarray, turned: Turned) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smaller of equals) and the squared distance, of each vector."""
    centroid_leading, centroid_rest = turned.reduce(centroids)
    bound = (rest[:, None] - centroid_rest) ** 2
    for i in range(leading.shape[1]):
        bound += (leading[:, i, None] - centroid_leading[:, i]) ** 2
    slack = SLACK * (1 + (leading ** 2).sum(axis=1) + rest ** 2 + (centroid_leading ** 2).sum(axis=1).max()
                     + (centroid_rest ** 2).max())

    def measured(rows: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        apart = vectors[rows].astype(np.int64) - centroids[numbers]
        return np.einsum("ij,ij->i", apart, apart)

    nearest = bound.argmin(axis=1)
    distance = measured(np.arange(len(vectors)), nearest)
    guess = nearest.copy()
    for number in range(len(centroids)):
        rows = np.flatnonzero((bound[:, number] - slack <= distance) & (guess != number))
        found = measured(rows, np.full(len(rows), number))
        better = (found < distance[rows]) | ((found == distance[rows]) & (number < nearest[rows]))
        distance[rows[better]], nearest[rows[better]] = found[better], number
    return nearest, distance


def _assigned(centroids: np.ndarray, turned: Turned, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = _matrix(batch.column("vector"))
    return vectors, *nearest_centroids(vectors, _matrix(batch.column("leading")), batch.column("rest").to_numpy(),
                                       centroids, turned)


def _cluster_sums(centroids: np.ndarray, turned: Turned):
    """Per cluster, the sum of each component and (last) the number of vectors, over all rows of a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                vectors, nearest, _ = _assigned(centroids, turned, batch)
                for number in np.unique(nearest):
                    mine = vectors[nearest == number]
                    sums[number] += [*mine.sum(axis=0, dtype=np.int64), len(mine)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size), pa.int32()), pa.array(sums.ravel())],
                                         ["place", "total"])
    return run


def _labelled(centroids: np.ndarray, turned: Turned):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, nearest, distance = _assigned(centroids, turned, batch)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(nearest, pa.int32()), pa.array(distance, pa.int64())],
                    ["vec_id", "cluster", "distance"])
    return run


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64,
                    scale: int = 64, seed: int = 1) -> DataFrame:
    """The nearest of ``clusters`` centroids for every usable vector.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Components are multiplied by ``scale`` and rounded down. Vectors without an
    id, of other than ``dimensions`` components, or with a component that is
    NULL, not finite or 2^27 or more after scaling take no part. Repeated rows
    each count and each get a row. Without usable vectors there are no rows.

    Centroids start as the vectors whose id has the smallest SHA-256 of
    ``<seed>:<vec_id>`` (all, if fewer than ``clusters``). Each round replaces
    them by the rounded-down mean of the vectors nearest to them; an empty
    cluster keeps its centroid. ``distance`` is squared; ``cluster_inertia``
    and ``inertia`` are its sums over the cluster and over all vectors, NULL
    where 64 bits cannot hold them. ``centroid_sha256`` is the hash of the
    centroid's components, joined by commas.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "cluster_vectors")
    vectors = vectors.select("vec_id", "embedding")
    turned = _fit_rotation(vectors, dimensions, scale)
    vectors.mapInArrow(_prepared(turned, dimensions, scale), """
        vec_id long, vector array<int>, leading array<double>, rest double""").write.parquet(f"{folder}/vectors")
    stored = spark.read.parquet(f"{folder}/vectors")
    first = (stored.orderBy(F.sha2(F.concat_ws(":", F.lit(seed), "vec_id"), 256), "vector").limit(clusters)
             .select("vector").collect())
    centroids = np.array([row.vector for row in first], np.int64).reshape(-1, dimensions)
    for _ in range(rounds if first else 0):
        sums = (stored.mapInArrow(_cluster_sums(centroids, turned), "place int, total long")
                .groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").toArrow())
        sums = sums["total"].to_numpy().reshape(len(centroids), -1)
        filled = sums[:, -1] > 0
        centroids[filled] = sums[filled, :-1] // sums[filled, -1:]

    if first:
        stored.mapInArrow(_labelled(centroids, turned), "vec_id long, cluster int, distance long").write.parquet(f"{folder}/labels")
        labels = spark.read.parquet(f"{folder}/labels")
    else:
        labels = spark.createDataFrame([], "vec_id long, cluster int, distance long")
    # One row per centroid, so this is small at any size of the input.
    inertia = dict(labels.groupBy("cluster").agg(F.try_sum("distance")).collect())
    total = None if None in inertia.values() else sum(inertia.values())
    per_cluster = spark.createDataFrame(
        [(i, inertia.get(i), total if total is None or total < 1 << 63 else None,
          hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest())
         for i, centroid in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return labels.join(F.broadcast(per_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
