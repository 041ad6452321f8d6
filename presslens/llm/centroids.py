"""Exact k-means on integer vectors with lower bounds that centroid moves loosen little.

A vector keeps its cluster without a scan while its own centroid is nearer than
a lower bound on the distance to every other. When centroids move, the bound
falls by no more than the geometry allows: all members of a cluster lie in a
sphere around its old centroid, and in the plane through that sphere's centre
and a moved centroid the tangent to the sphere gives the least angle at which a
member can see the move. Only its share along that angle brings the centroid
nearer. Vectors whose bound no longer decides are compared with every centroid
in exact integer arithmetic, so results equal those of full scans.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.llm.common import read_table, settle

CLUSTERS = 40
ROUNDS = 5
SEED = 2
SCALE = 256
DIMS = 64
# Components up to this size keep all squared distances exact in 64-bit integers.
MAX_COMPONENT = 2**27
# Up to this size sums of products are also exact in floating point, which is faster.
EXACT_FLOAT = 2**21
# Bounds must decide by this relative margin, well above the rounding of square roots.
MARGIN = 1e-9


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to every centroid."""
    if max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) <= EXACT_FLOAT:
        v, c = vectors.astype(np.float64), centroids.astype(np.float64)
        found = (v * v).sum(axis=1)[:, None] - 2 * (v @ c.T) + (c * c).sum(axis=1)
        return found.astype(np.int64)
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """How far the lower bound of each cluster's members falls when centroids move.

    For a member x and a centroid that moves from a by d, the distance shrinks
    by at most |d| cos(t), with t the angle at a between d and x. The members'
    sphere, seen from a, spans an angle asin(radius / distance) on each side of
    its centre, which bounds t from below. The result may be negative: then the
    other centroids moved away.
    """
    move = (new - old).astype(np.float64)
    drift = np.linalg.norm(move, axis=1)
    centre = (old[:, None, :] - old[None, :, :]).astype(np.float64)
    reach = np.linalg.norm(centre, axis=2)
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.einsum("ijd,jd->ij", centre, move) / (reach * drift)
        spread = np.where(radius[:, None] < reach, np.arcsin(np.minimum(radius[:, None] / reach, 1)), np.pi)
    angle = np.arccos(np.clip(np.nan_to_num(cosine, nan=1.0), -1, 1))
    fall = drift * np.cos(np.maximum(angle - spread, 0))
    np.fill_diagonal(fall, -np.inf)
    return fall.max(axis=1) + MARGIN * drift.max(initial=0)


def reassign(
    vectors: np.ndarray, cluster: np.ndarray, lower: np.ndarray, centroids: np.ndarray, loosen: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """New cluster, lower bound and squared distance of each vector."""
    cluster, lower = cluster.copy(), lower - loosen[cluster]
    distance = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
    unsure = np.flatnonzero(~(np.sqrt(distance) * (1 + MARGIN) < lower * (1 - MARGIN)))
    if len(unsure):
        found = squared_distances(vectors[unsure], centroids)
        best = found.argmin(axis=1)
        rows = np.arange(len(unsure))
        cluster[unsure], distance[unsure] = best, found[rows, best]
        others = found.astype(np.float64)
        others[rows, best] = np.inf
        lower[unsure] = np.sqrt(others.min(axis=1))
    return cluster, lower, distance


def assign(state: DataFrame, centroids: np.ndarray, loosen: np.ndarray) -> DataFrame:
    """The vectors with their nearest of the given centroids."""
    dims = centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vector = batch.column("vector")
            flat = vector.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            found = reassign(
                flat.reshape(-1, dims),
                batch.column("cluster").to_numpy(zero_copy_only=False),
                batch.column("lower").to_numpy(zero_copy_only=False),
                centroids,
                loosen,
            )
            columns = [pa.array(found[0], pa.int32()), pa.array(found[1]), pa.array(found[2])]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), vector, *columns], schema_names)

    schema_names = ["vec_id", "vector", "cluster", "lower", "distance"]
    schema = state.select("vec_id", "vector", "cluster", "lower").schema.add("distance", "long")
    return state.select("vec_id", "vector", "cluster", "lower").mapInArrow(run, schema)


def whole_vectors(rows: DataFrame, dims: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """Vectors with all their components, each turned into floor(scale * x).

    Vectors that are null, of another length, or hold a null or non-finite
    component are left out. A component too large for exact distances is an error.
    """
    v = F.col(f"`{vector_col}`")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def whole(x):
        y = x.cast("double") * scale
        return F.when(F.abs(y) <= MAX_COMPONENT, F.floor(y)).otherwise(F.raise_error(F.lit("vector component out of range"))).cast("int")

    kept = rows.where((F.size(v) == dims) & finite)
    return kept.select(F.col(f"`{id_col}`").alias("vec_id"), F.transform(v, whole).alias("vector"))


def cluster_vectors(
    rows: DataFrame,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    seed: int = SEED,
    dims: int = DIMS,
    scale: int = SCALE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """Cluster and squared distance of each whole vector, and the final centroids.

    Returns a frame (vec_id, cluster, distance) and an integer array with one
    row per centroid. Centroids start as the vectors whose seeded id hash is
    smallest; each round moves them to the floor of their members' mean, and
    empty ones stay. Equal distances go to the smaller number. Null ids start
    last, equal ids are ordered by their vector. With fewer vectors than
    clusters, every vector starts one; without any, the frame is empty.
    """
    vectors = whole_vectors(rows, dims, scale, id_col, vector_col)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    if not first:
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), np.zeros((0, dims), np.int64)
    centroids = np.array([r["vector"] for r in first], np.int64)
    state = vectors.withColumns({"cluster": F.lit(0), "lower": F.lit(float("-inf"))})
    loosen = np.zeros(len(centroids))
    members = [F.sum(F.get("vector", F.lit(i))) for i in range(dims)]
    for _ in range(rounds):
        state = settle(assign(state, centroids, loosen), "clusters")
        radius, moved = np.zeros(len(centroids)), centroids.copy()
        for r in state.groupBy("cluster").agg(F.max("distance"), F.count(F.lit(1)), *members).collect():
            radius[r[0]] = np.sqrt(r[1]) * (1 + MARGIN)
            moved[r[0]] = [total // r[2] for total in r[3:]]
        loosen = loosening(centroids, moved, radius)
        centroids = moved
    return settle(assign(state, centroids, loosen).select("vec_id", "cluster", "distance"), "clusters"), centroids


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every whole embedding, with the spread of its cluster and a digest of its centroid."""
    found, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    spread = {r["cluster"]: r["spread"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("spread")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    table = [(i, spread.get(i, 0), sum(spread.values()), d) for i, d in enumerate(digests)]
    described = spark.createDataFrame(table, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
