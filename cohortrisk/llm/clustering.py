"""Centroid clustering of vectors in exact integer arithmetic.

A component takes few different integer values, so each round tabulates the
squared difference between every value that occurs in a dimension and every
centroid. A vector's distances are then sums of table entries. Tasks send only
sums by cluster, so results don't depend on how the vectors are dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrisk.llm.vector_blocks import finite, matrix, scaled
from cohortrisk.sources.sinks import stage_table

_RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first of several, and the squared distance."""
    squares = np.zeros((len(vectors), len(centroids)), np.int64)
    for column, centres in zip(vectors.T, centroids.T, strict=True):
        values, place = np.unique(column, return_inverse=True)
        table = (values[:, None] - centres) ** 2
        squares += table[place]
    cluster = squares.argmin(1)
    return cluster, squares[np.arange(len(vectors)), cluster]


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round; those without vectors stay."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            vectors = matrix(batch["vector"], centroids.shape[1])
            np.add.at(sums, nearest(vectors, centroids)[0], np.pad(vectors, ((0, 0), (0, 1)), constant_values=1))
        yield pa.record_batch({"cluster": pa.array(range(len(sums)), pa.int32()), "sums": pa.array(sums.tolist(), pa.list_(pa.int64()))})

    parts = points.select("vector").mapInArrow(add, "cluster int, sums array<long>").select("cluster", F.posexplode("sums").alias("place", "part"))
    total = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    for cluster, place, part in parts.groupBy("cluster", "place").agg(F.sum("part")).collect():  # as many as the centroids have components
        total[cluster, place] = part
    count = total[:, -1:]
    return np.where(count > 0, total[:, :-1] // np.maximum(count, 1), centroids)


def cluster_vectors(
    embeddings: DataFrame, clusters: int = 40, rounds: int = 5, dims: int = 64, scale: int = 256, seed: int = 2, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Assign each vector of ``dims`` components to one of ``clusters`` centroids.

    Components become ``floor(scale * x)``. The vectors whose ids have the
    smallest hashes with ``seed`` are the first centroids; ``rounds`` times,
    vectors go to the nearest and each centroid moves to the rounded-down mean
    of its vectors. Returns ``vec_id, cluster, distance, cluster_inertia,
    inertia, centroid_sha256``: the squared distance, its sum over the cluster
    and over all, and a digest of the final centroid.

    Vectors of another size, null ones and those with null or non-finite
    components are left out. Rows that share an id, or have none, are separate
    vectors. With fewer vectors than ``clusters`` each begins as a centroid; no
    vectors give an empty result. Squared distances must fit 64 bits.
    """
    spark = embeddings.sparkSession
    usable = embeddings.where(finite(vector_col) & (F.size(vector_col) == dims))
    points = stage_table(usable.select(F.col(id_col).cast("long").alias("vec_id"), scaled(vector_col, scale).alias("vector")), "points")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = points.orderBy(drawn, "vector").limit(clusters).select("vector").collect()
    if not first:
        return spark.createDataFrame([], _RESULT)
    centroids = np.array([r[0] for r in first], np.int64)
    for _ in range(rounds):
        centroids = _moved(points, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(matrix(batch["vector"], dims), centroids)
            yield pa.record_batch({"vec_id": batch["vec_id"], "cluster": pa.array(cluster, pa.int32()), "distance": pa.array(distance)})

    assigned = stage_table(points.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())  # one row for each centroid
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = [(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()]
    described = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(described), "cluster").select(*(f.split(" ")[0] for f in _RESULT.split(", ")))
