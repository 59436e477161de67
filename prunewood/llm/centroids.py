"""Centroid clustering that keeps each vector's dot products with the centroids.

Vectors are whole numbers, so dot products and distances are exact. A stored table holds every
vector with its dot products. When a centroid moves, only its changed components are multiplied
with the vectors and added; the nearest centroid then follows from the products alone. Centroid
sums change only by the vectors that moved to another cluster. Both steps are passes over the rows
where they lie; what reaches the driver is one sum per cluster and component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prunewood.llm.tables import remove, store

LARGEST_PART = 1 << 26  # keeps distances and dot products of up to a hundred parts within 64 bits

STATE = "vec_id long, parts array<long>, products array<long>, cluster int, previous int, distance long"
RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def whole_vectors(vectors: DataFrame, width: int, scale: float) -> DataFrame:
    """(vec_id, parts) with parts = floor(scale * x), of the vectors with ``width`` finite parts.

    Parts beyond 2**26 count as that.
    """
    x = F.col("embedding")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    limit = F.lit(float(LARGEST_PART))
    return (vectors.filter((F.size(x) == width) & ~bad)
            .select("vec_id", F.transform(x, lambda v: F.floor(
                F.greatest(F.least(v.cast("double") * scale, limit), -limit)).cast("long")).alias("parts")))


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def _lists(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(0, rows.size + 1, max(1, rows.shape[1]), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.ascontiguousarray(rows).ravel())


def _assign(centroids: np.ndarray, change: np.ndarray):
    """Update the products by the centroids' changes and find each vector's nearest centroid."""
    squares = (centroids ** 2).sum(1)
    moved = [(c, np.flatnonzero(row)) for c, row in enumerate(change) if row.any()]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = _rows(batch.column("parts"), centroids.shape[1])
            products = _rows(batch.column("products"), len(centroids)).copy()
            for c, at in moved:
                products[:, c] += parts[:, at] @ change[c, at]
            distances = squares - 2 * products
            cluster = distances.argmin(1)  # the first of equal ones
            distance = (parts ** 2).sum(1) + distances[np.arange(len(parts)), cluster]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("parts"), _lists(products), pa.array(cluster.astype(np.int32)),
                 batch.column("cluster"), pa.array(distance)],
                ["vec_id", "parts", "products", "cluster", "previous", "distance"])
    return assign


def _moved_sums(clusters: int, width: int):
    """What the vectors that changed their cluster add to each cluster's sums and to its size."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((clusters, width + 1), np.int64)
        for batch in batches:
            parts = _rows(batch.column("parts"), width)
            parts = np.column_stack([parts, np.ones(len(parts), np.int64)])
            for name, sign in (("cluster", 1), ("previous", -1)):
                of = batch.column(name).to_numpy()
                for c in np.unique(of[of >= 0]):
                    total[c] += sign * parts[of == c].sum(0)
        cluster, part = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(part), pa.array(total[cluster, part])],
                                         ["cluster", "part", "change"])
    return sums


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, width: int = 64, scale: float = 1024.0,
                    seed: int = 3) -> DataFrame:
    """The cluster of every vector after ``rounds`` of moving the centroids to their vectors' means.

    ``vectors`` has vec_id and embedding; other columns are ignored. Parts are scaled and rounded
    down to whole numbers. Vectors of another length, null ones and those with a null, NaN or
    infinite part are left out. The first centroids are the vectors with the smallest hashes of
    seed and id, fewer if there are fewer vectors. Means are rounded down, an empty centroid stays,
    and equal distances go to the smaller number. A repeated row is a vector of its own, and
    without vectors there are no rows. Once no centroid moves, later rounds would change nothing
    and are left out.
    """
    spark = vectors.sparkSession
    kept = whole_vectors(vectors, width, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("null"))), 256)
    centroids = np.array([r["parts"] for r in kept.orderBy(order, "parts").limit(clusters).collect()], np.int64)
    if not len(centroids):
        return spark.createDataFrame([], RESULT)
    k = len(centroids)
    state, path = kept.select("*", F.array_repeat(F.lit(0).cast("long"), k).alias("products"),
                              F.lit(-1).alias("cluster")), None
    totals, change = np.zeros((k, width + 1), np.int64), centroids
    for after in range(rounds + 1):
        older = path
        state, path = store(state.mapInArrow(_assign(centroids, change), STATE), "vectors-with-products")
        if older:
            remove(spark, older)
        if after == rounds:
            break
        moved = state.filter("cluster <> previous").select("parts", "cluster", "previous")
        for r in (moved.mapInArrow(_moved_sums(k, width), "cluster long, part long, change long")
                  .groupBy("cluster", "part").agg(F.sum("change").alias("change")).collect()):
            totals[r["cluster"], r["part"]] += r["change"]
        sizes = totals[:, -1:]
        means = np.where(sizes > 0, totals[:, :-1] // np.maximum(sizes, 1), centroids)
        change, centroids = means - centroids, means
        if not change.any():
            break
    inertia = {r["cluster"]: int(r["total"]) for r in
               state.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    limit = (1 << 63) - 1
    summary = [(c, min(limit, total), min(limit, sum(inertia.values())),
                hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
               for c, total in inertia.items()]
    of_cluster = spark.createDataFrame(summary, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (state.select("vec_id", "cluster", "distance").join(F.broadcast(of_cluster), "cluster")  # one row per centroid
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
