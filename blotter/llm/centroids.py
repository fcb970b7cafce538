"""Cluster vectors around centroids, ruling most centroids out without computing their distances.

By Ptolemy's inequality the distances from two pivots ``s`` and ``t`` bound a
distance from below: ``d(x, c) >= |d(x, s) d(c, t) - d(x, t) d(c, s)| / d(s, t)``.
The pivots are the centroids after a few rounds, when they move little.  Each
vector's distances to them are written once beside it, so a later round reads them
and compares in full only the centroids that the bounds leave.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.staging import read_table, stage

#: Components beyond this are set to it, so squared distances stay exact in 64 bits.
LARGEST = 1 << 27
#: Share by which a bound is lowered, far above the rounding of its few operations.
SLACK = 1e-9
ROWS = 4096


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of the rows of ``a`` to those of ``b``, row by row."""
    gap = a - b
    return np.einsum("ij,ij->i", gap, gap)


def all_distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared distance of every row to every point."""
    return np.stack([squared_distances(rows, p[None, :]) for p in points], axis=1)


class Bounds:
    """Lower bounds of distances to ``centroids`` from distances to fixed pairs of pivots."""

    def __init__(self, pivots: np.ndarray, centroids: np.ndarray) -> None:
        k = len(pivots)
        between = np.sqrt(all_distances(pivots, pivots))
        # Each pivot is paired with the one farthest from it; equal pivots bound nothing.
        pairs = {(min(s, t), max(s, t)) for s, t in enumerate(between.argmax(axis=1)) if between[s, t] > 0}
        self.first = np.array([s for s, _ in sorted(pairs)], int)
        self.second = np.array([t for _, t in sorted(pairs)], int)
        to_pivots = np.sqrt(all_distances(centroids, pivots)) if k else np.empty((len(centroids), 0))
        width = between[self.first, self.second]
        self.by_first = to_pivots[:, self.second] / width
        self.by_second = to_pivots[:, self.first] / width

    def of(self, distances: np.ndarray) -> np.ndarray:
        """Bounds on the squared distances, from each row's distances to the pivots."""
        one, two = distances[:, self.first], distances[:, self.second]
        least = np.zeros((len(distances), len(self.by_first)))
        for c, (f, s) in enumerate(zip(self.by_first, self.by_second)):
            a, b = one * f, two * s
            gap = np.abs(a - b) - SLACK * (a + b)
            least[:, c] = gap.max(axis=1, initial=0)
        return least * least * (1 - SLACK)


def nearest(rows: np.ndarray, centroids: np.ndarray, bounds: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest centroid (the first of equals), its squared distance, and how many distances that took."""
    if bounds is None:
        exact = all_distances(rows, centroids)
        return exact.argmin(axis=1), exact.min(axis=1), exact.size
    guess = bounds.argmin(axis=1)
    exact = np.full(bounds.shape, np.iinfo(np.int64).max)
    at = np.arange(len(rows))
    exact[at, guess] = known = squared_distances(rows, centroids[guess])
    left = bounds <= known[:, None]
    left[at, guess] = False
    row, centroid = np.nonzero(left)
    exact[row, centroid] = squared_distances(rows[row], centroids[centroid])
    return exact.argmin(axis=1), exact.min(axis=1), len(rows) + len(row)


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1).astype(kind, copy=False)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray | None]]:
    """Ids, components and, where the table has them, pivot distances of a bounded number of rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            yield (part.column(0), _matrix(part.column(1), np.int64),
                   _matrix(part.column(2), float) if part.num_columns > 2 else None)


def _new_centroids(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray | None) -> np.ndarray:
    """Assign every vector and move each centroid to the floor of its vectors' mean."""
    size = centroids.shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), size + 1), np.int64)
        bounds = Bounds(pivots, centroids) if pivots is not None else None
        for _, rows, distances in _parts(batches):
            cluster = nearest(rows, centroids, bounds and bounds.of(distances))[0]
            for c in np.unique(cluster):
                mine = rows[cluster == c]
                total[c] += np.append(mine.sum(axis=0), len(mine))
        cluster, place = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(v.ravel()) for v in (cluster, place, total)],
                                         ["cluster", "place", "total"])

    new = np.zeros((len(centroids), size + 1), object)
    added = table.mapInArrow(sums, "cluster long, place long, total long").groupBy("cluster", "place").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    for cluster, place, total in added.collect():
        new[cluster, place] = int(total)
    return np.array([[int(v) // n for v in row] if n else old.tolist()
                     for old, (*row, n) in zip(centroids, new)], np.int64)


def whole_components(table: DataFrame, size: int, scale: int) -> DataFrame:
    """``vec_id, x`` with ``x = floor(scale * component)``, for vectors of ``size`` finite components."""
    rows = table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("e"))
    rows = rows.where(F.size("e") == size)
    finite = F.forall("e", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    bounded = lambda v: F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), v * F.lit(float(scale))))
    return rows.where(finite).select("vec_id", F.transform("e", lambda v: F.floor(bounded(v)).cast("long")).alias("x"))


def cluster_vectors(table: DataFrame, k: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024,
                    seed: int = 3, settling: int = 4) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of each vector that takes part.

    Components become ``floor(scale * x)``, and all distances are squared and
    exact.  The ``k`` vectors whose ``seed:vec_id`` has the smallest SHA-256 start
    as centroids.  Each of ``rounds`` rounds gives every vector to its nearest
    centroid (the first of equals) and moves each centroid to the floor of its
    vectors' mean; one without vectors stays.  The inertias sum the distances of
    a cluster and of all; they are null beyond the range of a long.  The centroids
    after ``settling`` rounds are the pivots; the choice doesn't change the result.

    Vectors of another size, or with null or non-finite components, are left out;
    components beyond 2**27 after scaling count as 2**27.  Repeated rows and null
    ids take part like others.  With fewer than ``k`` vectors each starts a
    cluster; an empty table has no rows.
    """
    spark = table.sparkSession
    result = "vec_id long, cluster int, distance long"
    vectors = whole_components(table, size, scale)
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    centroids = np.array([r.x for r in vectors.orderBy(mark, "x").limit(k).collect()], np.int64).reshape(-1, size)
    if not len(centroids):
        return spark.createDataFrame([], f"{result}, cluster_inertia long, inertia long, centroid_sha256 string")

    def with_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, rows, _ in _parts(batches):
            distances = np.sqrt(all_distances(rows, pivots))
            arrays = [pa.FixedSizeListArray.from_arrays(v.ravel(), v.shape[1]) for v in (rows, distances)]
            yield pa.RecordBatch.from_arrays([ids, *(a.cast(pa.list_(a.type.value_type)) for a in arrays)],
                                             ["vec_id", "x", "distances"])

    rows, pivots = vectors, None
    for done in range(rounds + 1):
        if done == min(settling, rounds):
            pivots = centroids
            rows = stage(vectors.mapInArrow(with_distances, "vec_id long, x array<long>, distances array<double>"),
                         "vectors")
        if done < rounds:
            centroids = _new_centroids(rows, centroids, pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = Bounds(pivots, centroids)
        for ids, rows, distances in _parts(batches):
            cluster, distance, _ = nearest(rows, centroids, bounds.of(distances))
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    assigned = stage(rows.mapInArrow(assign, result), "clusters")
    inertia = {r.cluster: int(r.total) for r in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    whole = lambda n: n if n < 1 << 63 else None
    clusters = spark.createDataFrame(
        [(c, whole(n), whole(sum(inertia.values())), sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
         for c, n in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(*assigned.columns, *clusters.columns[1:])


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings in eight clusters."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))
