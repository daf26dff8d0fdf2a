"""Centroid clustering of vectors in whole numbers, with exact results.

Distances from every vector to a few fixed pivots are computed once and stored with it. By Ptolemy's
inequality, two pivots p and s bound the distance of a vector v to a centroid c from below:

    |v, c| >= | |v, p| * |c, s| - |v, s| * |c, p| | / |p, s|

The bounds are rounded down by more than floating point can err. Only centroids whose bound doesn't
exceed the best distance found so far are compared component by component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadledger.llm.tables import column, saved

#: Components are kept within these bounds after scaling, so that squared distances fit in 64 bits.
MOST = 1 << 24
#: Share of a number that covers all rounding errors of a bound.
ROUNDING = 1e-12


def cluster(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    components: int = 64,
    scale: int = 64,
    n_clusters: int = 16,
    rounds: int = 3,
    n_pivots: int = 4,
) -> DataFrame:
    """One row per vector: ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``.

    A component x counts as ``floor(scale * x)``, within plus or minus ``MOST``. Vectors that are
    NULL, have another number of components, or hold a NULL or non-finite one are left out. The
    first centroids are the vectors whose ids have the smallest hashes (repeated rows by their
    components), fewer if the table is smaller. ``distance`` is the squared distance to the nearest
    centroid, the first of equally near ones; a sum of distances beyond 64 bits is NULL.
    """
    vector = column(vector_column).cast("array<double>")
    whole = F.transform(vector, lambda x: F.floor(F.greatest(F.lit(-MOST), F.least(F.lit(MOST), x * scale))).cast("int"))
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    kept = vectors.filter((F.size(vector) == components) & finite).select(
        column(id_column).cast("long").alias("vec_id"), whole.alias("whole")
    )
    order = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(order, "whole").limit(n_clusters).collect()
    centroids = np.array([r.whole for r in first], dtype=np.int64).reshape(-1, components)
    pivots = _far_apart(centroids, n_pivots)
    cached = saved(
        kept.mapInArrow(partial(_with_pivot_distances, pivots=pivots), "vec_id long, whole array<int>, to_pivots array<double>"),
        "clustering",
    )
    for _ in range(rounds if len(centroids) else 0):
        sums = cached.mapInArrow(partial(_sums, centroids=centroids, pivots=pivots), "cluster int, total array<long>")
        totals = sums.select("cluster", F.posexplode("total")).groupBy("cluster", "pos").agg(F.sum("col").alias("total"))
        found = {(r.cluster, r.pos): r.total for r in totals.collect()}
        for i in {i for i, _ in found}:
            centroids[i] = [found[i, j] // found[i, components] for j in range(components)]

    nearest = saved(
        cached.mapInArrow(partial(_nearest, centroids=centroids, pivots=pivots), "vec_id long, cluster int, distance long"),
        "clustering",
    )
    sums = nearest.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total"))
    inertia = {r.cluster: int(r.total) for r in sums.collect()}
    about = [
        (i, _long(inertia[i]), _long(sum(inertia.values())), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
        for i, c in enumerate(centroids.tolist())
        if i in inertia
    ]
    schema = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    # One row per centroid on the small side.
    return nearest.join(F.broadcast(vectors.sparkSession.createDataFrame(about, schema)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def _long(n: int) -> int | None:
    return n if n < 1 << 63 else None


def _far_apart(points: np.ndarray, n: int) -> np.ndarray:
    """Some of the points, each the farthest from those before; fewer if the rest repeat them."""
    chosen: list[int] = []
    while len(chosen) < min(n, len(points)):
        gaps = _squared(points[:, None], points[chosen or [0]]).min(axis=1)
        if not gaps.any():
            break
        chosen.append(int(gaps.argmax()))
    return points[chosen]


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    gap = a - b
    return np.einsum("...i,...i->...", gap, gap)


def _matrix(column: pa.Array, width: int, dtype: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(column), width)


def _with_pivot_distances(batches: Iterator[pa.RecordBatch], pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        whole = _matrix(batch.column("whole"), -1, np.int64)
        distances = np.empty((len(whole), len(pivots)))
        for i, pivot in enumerate(pivots):
            distances[:, i] = np.sqrt(_squared(whole, pivot))
        offsets = np.arange(len(whole) + 1, dtype=np.int32) * len(pivots)
        to_pivots = pa.ListArray.from_arrays(pa.array(offsets), pa.array(distances.ravel()))
        yield pa.RecordBatch.from_arrays([*batch.columns, to_pivots], ["vec_id", "whole", "to_pivots"])


def lower_bounds(to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each vector (rows) and centroid (columns), a number that their distance is never below."""
    bounds = np.zeros((len(to_pivots), len(centroids)))
    of_centroids = np.sqrt(_squared(centroids[:, None], pivots[None]))
    for p, s in combinations(range(len(pivots)), 2):
        one = to_pivots[:, p, None] * of_centroids[None, :, s]
        other = to_pivots[:, s, None] * of_centroids[None, :, p]
        apart = np.sqrt(_squared(pivots[p], pivots[s])) * (1 + ROUNDING)
        np.maximum(bounds, (np.abs(one - other) - ROUNDING * (one + other)) / apart, out=bounds)
    return bounds


def assign(
    whole: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector and its squared distance; the first of equally near ones."""
    bounds = lower_bounds(to_pivots, centroids, pivots)
    best = bounds.argmin(axis=1)
    distance = _squared(whole, centroids[best])
    for i, centroid in enumerate(centroids):
        rows = np.flatnonzero((bounds[:, i] <= np.sqrt(distance) * (1 + ROUNDING)) & (best != i))
        found = _squared(whole[rows], centroid)
        better = (found < distance[rows]) | ((found == distance[rows]) & (i < best[rows]))
        rows = rows[better]
        best[rows], distance[rows] = i, found[better]
    return best, distance


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray) -> Iterator[tuple]:
    for batch in batches:
        if batch.num_rows:
            whole = _matrix(batch.column("whole"), centroids.shape[1], np.int64)
            to_pivots = _matrix(batch.column("to_pivots"), len(pivots), np.float64)
            yield batch.column("vec_id"), whole, *assign(whole, to_pivots, centroids, pivots)


def _sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per cluster and task: the sums of its vectors' components, then their number."""
    totals = np.zeros((len(centroids), centroids.shape[1] + 1), dtype=np.int64)
    for _, whole, best, _ in _assigned(batches, centroids, pivots):
        for i in np.unique(best):
            own = whole[best == i]
            totals[i] += [*own.sum(axis=0), len(own)]
    filled = np.flatnonzero(totals[:, -1])
    yield pa.RecordBatch.from_arrays(
        [pa.array(filled.astype(np.int32)), pa.array(totals[filled].tolist(), pa.list_(pa.int64()))], ["cluster", "total"]
    )


def _nearest(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    for ids, _, best, distance in _assigned(batches, centroids, pivots):
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(best.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"]
        )
