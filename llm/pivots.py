"""Clustering integer vectors around centroids, with distances to pivots to rule centroids out.

Every vector's distances to a few fixed pivots are worked out once and stored
with it. In each pass, the difference between a vector's and a centroid's
distance to a pivot bounds their own distance from below, so most centroids
are ruled out without looking at the vector; the rest get exact integer
distances. Tasks return the sums of the vectors of each centroid, so a pass
shuffles and sends to the driver as many numbers as the centroids have.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityframe.session import stored

# Squared distances of smaller components fit a 64-bit number for up to 64 components.
LARGEST = 1 << 27


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(-1)


def spread_out(points: np.ndarray, n: int) -> np.ndarray:
    """`n` of the points at most, each the farthest from those before it."""
    chosen = points[:1]
    while len(chosen) < min(n, len(points)):
        far = squared(points[:, None], chosen).min(1)
        if not far.max():
            break
        chosen = np.vstack([chosen, points[far.argmax()]])
    return chosen


def nearest(x: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid, the smaller of equals, and the squared distance."""
    between = np.sqrt(squared(centroids[:, None], pivots))
    bound = np.zeros((len(x), len(centroids)))
    for own, other in zip(to_pivots.T, between.T):
        np.maximum(bound, np.abs(own[:, None] - other), out=bound)
    at_most = squared(x, centroids[bound.argmin(1)])
    # A little slack keeps rounding from ruling out a centroid that is as near.
    open_ = bound <= np.sqrt(at_most)[:, None] * (1 + 1e-9) + 1e-6 * (1 + to_pivots.max(1, keepdims=True) * 1e-6)
    exact = np.full(open_.shape, np.iinfo(np.int64).max)
    for i, centroid in enumerate(centroids):
        rows = np.flatnonzero(open_[:, i])
        exact[rows, i] = squared(x[rows], centroid)
    cluster = exact.argmin(1)
    return cluster, exact[np.arange(len(x)), cluster]


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, width: int = 64, scale: int = 256, seed: int = 2,
                    n_pivots: int = 12) -> DataFrame:
    """Cluster vectors of `width` components, each turned into floor(scale * component).

    Takes vec_id and embedding; other columns are ignored. Centroids start as
    the vectors whose `<seed>:<vec_id>` has the smallest SHA-256, and move to
    the floored mean of their vectors `rounds` times; one without vectors
    stays. Returns one row per vector: vec_id, cluster, distance (squared),
    cluster_inertia and inertia (distance summed over the cluster and over
    all) and centroid_sha256.

    Vectors of another length, or with null or non-finite components, are
    left out, as are those with scaled components of 2^27 or more, whose
    distances may not fit 64 bits. Rows that repeat, also by vec_id, count
    each; rows without a vec_id start no centroid while others can.
    """
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST - 1))
    kept = vectors.where((F.size("embedding") == width) & sound).select(F.col("vec_id").cast("long").alias("vec_id"), scaled.cast("array<long>").alias("x"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "x").limit(clusters).collect()
    centroids = np.array([r.x for r in first], np.int64).reshape(-1, width)
    pivots = spread_out(centroids, n_pivots)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            far = np.sqrt(squared(matrix(b["x"], width)[:, None], pivots)) if b.num_rows else np.zeros((0, 1))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(far.ravel()), far.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*b.columns, lists], ["vec_id", "x", "to_pivots"])

    table = stored(kept.mapInArrow(measured, "vec_id long, x array<long>, to_pivots array<double>"), "pivot-distances")

    def assigned(b: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = matrix(b["x"], width)
        return x, *nearest(x, matrix(b["to_pivots"], len(pivots)), centroids, pivots)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), width + 1), np.int64)
        for b in batches:
            if b.num_rows:
                x, cluster, _ = assigned(b)
                for i in np.unique(cluster):
                    own = x[cluster == i]
                    total[i] += np.append(own.sum(0), len(own))
        i, component = np.nonzero(total[:, -1:] + np.zeros(width + 1, np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(component), pa.array(total[i, component])], ["cluster", "component", "total"])

    for _ in range(rounds):
        # At most `clusters` times `width` + 1 rows.
        moved = table.mapInArrow(sums, "cluster long, component long, total long").groupBy("cluster", "component").agg(F.sum("total").alias("total")).collect()
        total = np.zeros((len(centroids), width + 1), np.int64)
        for r in moved:
            total[r.cluster, r.component] = r.total
        filled = total[:, -1] > 0
        centroids = centroids.copy()
        centroids[filled] = total[filled, :-1] // total[filled, -1:]

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                _, cluster, distance = assigned(b)
                yield pa.RecordBatch.from_arrays([b["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    out = stored(table.mapInArrow(numbered, "vec_id long, cluster int, distance long"), "clusters")
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    inertia = {r.cluster: r.inertia for r in out.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}  # a row per centroid
    about = vectors.sparkSession.createDataFrame(
        [(i, inertia.get(i, 0), sum(inertia.values()), digest) for i, digest in digests],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return out.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
