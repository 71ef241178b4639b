"""k-means over whole-number vectors, with Orchard's search for the nearest centroid.

Each centroid lists all others by their distance from it. A vector walks the list of the
closest centroid it knows and jumps to the list of any closer one it meets. It stops where
the list is strictly more than twice as far as the vector itself: by the triangle
inequality, nothing beyond can be closer or as close.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.session import stored

CLUSTER_SCHEMA = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def whole_vectors(embeddings: DataFrame, size: int = 64, scale: int = 64) -> DataFrame:
    """``vec_id, vector`` with components floor(scale * x), of vectors with ``size`` finite components and an id."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(F.col("vec_id").isNotNull() & (F.size("embedding") == size) & sound).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector (ties: the smallest) and the squared distance to it."""
    apart = ((centroids[:, None] - centroids[None]) ** 2).sum(axis=2)
    neighbours = np.argsort(apart, axis=1, kind="stable")
    nearest, at = np.zeros(len(vectors), np.int64), np.zeros(len(vectors), np.int64)
    distance = ((vectors - centroids[0]) ** 2).sum(axis=1)
    visited = np.zeros((len(vectors), len(centroids)), bool)
    visited[:, 0] = True
    walking = np.arange(len(vectors))
    while len(walking):
        other = neighbours[nearest[walking], at[walking]]
        within = apart[nearest[walking], other] <= 4 * distance[walking]
        walking, other = walking[within], other[within]
        at[walking] += 1
        new = ~visited[walking, other]
        rows, other = walking[new], other[new]
        visited[rows, other] = True
        found = ((vectors[rows] - centroids[other]) ** 2).sum(axis=1)
        closer = (found < distance[rows]) | (found == distance[rows]) & (other < nearest[rows])
        rows = rows[closer]
        nearest[rows], distance[rows], at[rows] = other[closer], found[closer], 0
        walking = walking[at[walking] < len(centroids)]
    return nearest, distance


def _matrix(column: pa.ListArray, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the floor of its vectors' mean; those without vectors stay."""
    size = centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            part = _matrix(batch.column(0), size)
            nearest, _ = nearest_centroids(part, centroids)
            counts += np.bincount(nearest, minlength=len(centroids))
            for number in np.unique(nearest):
                totals[number] += part[nearest == number].sum(axis=0)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), pa.array(totals[used].tolist(), pa.list_(pa.int64()))],
                                         ["cluster", "rows", "total"])

    sums = (vectors.select("vector").mapInArrow(run, "cluster long, rows long, total array<long>")
            .select("cluster", "rows", F.posexplode("total").alias("place", "total"))
            .groupBy("cluster", "place").agg(F.sum("rows").alias("rows"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
    moved = centroids.copy()
    for row in sums.collect():  # one row per centroid and component
        moved[row["cluster"], row["place"]] = int(row["total"]) // row["rows"]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Cluster the whole-number ``vector`` of every row, all of one length, and describe each row's cluster.

    The first centroids are the vectors with the smallest SHA-256 of ``seed:vec_id``, in that
    order; then come ``rounds`` of assigning and moving, and a last assignment. Returns one row
    per row: ``vec_id, cluster, distance`` (squared), ``cluster_inertia`` and ``inertia`` (its sum
    over the cluster and over all; null beyond 64 bits) and ``centroid_sha256`` of the centroid's
    components joined by commas. Equally near centroids: the smaller number. Repeated rows are
    vectors of their own. Fewer vectors than ``clusters`` make fewer clusters, none an empty
    table. Rows with a null ``vec_id`` or ``vector`` are left out; other columns are ignored. Only
    the centroids and their sums reach the driver.
    """
    spark = vectors.sparkSession
    vectors = stored(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"))
                     .dropna(), "whole-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(order, "vector").limit(clusters).select("vector").collect()
    if not first:
        return spark.createDataFrame([], CLUSTER_SCHEMA)
    centroids = np.array([row["vector"] for row in first], np.int64)
    for _ in range(rounds):
        centroids = _moved(vectors, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest, distance = nearest_centroids(_matrix(batch.column(1), centroids.shape[1]), centroids)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(nearest.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    assigned = stored(vectors.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    sums = {row["cluster"]: row["total"] for row in  # one row per centroid
            assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    fitting = lambda total: int(total) if total < 1 << 63 else None
    about = [(number, fitting(sums[number]), fitting(sum(sums.values())), hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
             for number, centroid in enumerate(centroids.tolist()) if number in sums]
    named = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (assigned.join(F.broadcast(named), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
