"""Clustering of integer vectors around centroids, with a pivot table (LAESA).

The distance of every vector to a few fixed pivots is measured once and stored
with the vectors.  In each round the centroids' own distances to the pivots are
compared with the stored ones: by the triangle inequality their difference is a
lower bound of the distance between vector and centroid.  Only centroids whose
bound doesn't exceed an exact distance already known are measured exactly.

Vectors stay in packed blocks on the executors.  What reaches the driver is one
sum for each centroid and component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.session import checkpoint_root

BLOCK_ROWS = 4096
#: Larger components could overflow a squared distance.
LARGEST = 1 << 24


def _squares(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    away = vectors - point
    return np.einsum("ij,ij->i", away, away)


def far_apart(points: np.ndarray, n: int) -> np.ndarray:
    """``n`` of the points, each as far as possible from those chosen before."""
    chosen = [0]
    nearest = _squares(points, points[0])
    while len(chosen) < min(n, len(points)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _squares(points, points[chosen[-1]]))
    return points[chosen]


def _with_pivots(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """(ids, vectors, away): blocks of up to BLOCK_ROWS vectors with the distance
    of each to each pivot."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(at, BLOCK_ROWS)
                values = block.column(1).flatten().to_numpy(zero_copy_only=False).astype("<i8").reshape(block.num_rows, -1)
                away = np.sqrt(np.stack([_squares(values, p) for p in pivots], axis=1))
                ids = block.column(0).to_numpy(zero_copy_only=False).astype("<i8")
                yield pa.record_batch(
                    [pa.array([x.tobytes()], pa.binary()) for x in (ids, values, away)], ["ids", "vectors", "away"]
                )

    return vectors.mapInArrow(pack, "ids binary, vectors binary, away binary")


def nearest_centroids(
    vectors: np.ndarray, away: np.ndarray, centroids: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the number of its nearest centroid, the smaller of equally
    near ones, and the squared distance.  ``away`` holds distances to the pivots."""
    bounds = np.zeros((len(vectors), len(centroids)))
    for i, pivot in enumerate(pivots):
        bounds = np.maximum(bounds, np.abs(away[:, i, None] - np.sqrt(_squares(centroids, pivot))))
    first = bounds.argmin(axis=1)
    to_first = vectors - centroids[first]
    known = np.einsum("ij,ij->i", to_first, to_first)
    # Roots are rounded, so bounds get a little slack.
    open_ = bounds <= np.sqrt(known)[:, None] * (1 + 1e-9) + 1e-6
    exact = np.full(bounds.shape, np.iinfo("i8").max)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(open_[:, number])
        exact[rows, number] = _squares(vectors[rows], centroid)
    found = exact.argmin(axis=1)
    return found, exact[np.arange(len(vectors)), found]


def _read(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray):
    """(ids, vectors, clusters, distances) of each stored block."""
    for batch in batches:
        for ids, values, away in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            ids = np.frombuffer(ids, "<i8")
            values = np.frombuffer(values, "<i8").reshape(len(ids), -1)
            yield ids, values, *nearest_centroids(values, np.frombuffer(away).reshape(len(ids), -1), centroids, pivots)


def _moved(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floored mean of their vectors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), "<i8")
        for _, values, clusters, _ in _read(batches, centroids, pivots):
            for number in np.unique(clusters):
                mine = values[clusters == number]
                sums[number] += [*mine.sum(axis=0), len(mine)]
        full = np.flatnonzero(sums[:, -1])
        yield pa.record_batch([pa.array(full, pa.int32()), pa.array(sums[full].tolist(), pa.list_(pa.int64()))], ["cluster", "sums"])

    parts = table.mapInArrow(add, "cluster int, sums array<bigint>").select("cluster", F.posexplode("sums").alias("place", "part"))
    totals = {(r.cluster, r.place): r.total for r in parts.groupBy("cluster", "place").agg(F.sum("part").alias("total")).collect()}
    moved = centroids.copy()
    for number in {cluster for cluster, _ in totals}:
        n = totals[number, centroids.shape[1]]
        moved[number] = [totals[number, i] // n for i in range(centroids.shape[1])]
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, n_pivots: int = 8) -> DataFrame:
    """One row per vector: (vec_id, cluster, distance, centroid).

    ``vectors`` holds (vec_id, vector), integer vectors of one length.  The first
    centroids are the ``k`` vectors with the smallest SHA-256 of ``1:<vec_id>``,
    numbered in that order, or all vectors if there are fewer.  Each round moves
    every centroid to the floored mean of the vectors nearest to it; one without
    vectors stays where it is.  Then vectors are assigned once more.  ``distance``
    is the squared Euclidean distance, and ties go to the smaller number.

    Rows with a NULL id or vector, with a NULL component, or with a component
    beyond 2**24 take no part.  A repeated row counts each time.  Without any
    vectors there are no rows."""
    checkpoint_root(vectors.sparkSession)
    usable = vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL").where(
        F.forall("vector", lambda x: F.coalesce(x.between(-LARGEST, LARGEST), F.lit(False)))
    ).select(F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>"))
    kind = "vec_id bigint, cluster int, distance bigint"
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    seeds = usable.orderBy(order, "vec_id", "vector").limit(k).collect()
    if not seeds:
        return vectors.sparkSession.createDataFrame([], f"{kind}, centroid array<bigint>")

    centroids = np.array([s.vector for s in seeds], "<i8")
    pivots = far_apart(centroids, n_pivots)
    table = _with_pivots(usable, pivots).checkpoint()
    for _ in range(rounds):
        centroids = _moved(table, centroids, pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, clusters, distances in _read(batches, centroids, pivots):
            yield pa.record_batch([pa.array(ids), pa.array(clusters, pa.int32()), pa.array(distances)], ["vec_id", "cluster", "distance"])

    final = vectors.sparkSession.createDataFrame(list(enumerate(centroids.tolist())), "cluster int, centroid array<bigint>")
    return table.mapInArrow(assign, kind).join(F.broadcast(final), "cluster").select("vec_id", "cluster", "distance", "centroid")
