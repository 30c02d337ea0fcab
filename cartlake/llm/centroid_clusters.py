"""Clusters of vectors around centroids, found through a vantage-point tree.

In each round the centroids are put into a tree, which every task receives. The
tree's nodes know how far their centroids are from the vantage point above them,
so the triangle inequality gives the least distance that a node can hold. Each
vector visits its nodes from the most promising one on, until no node left can
hold a centroid as near as the best one so far. Nodes that could tie are visited
too, and the smaller number wins a tie.

Vectors are whole numbers, and so are squared distances, sums and centroids:
the result is exact and does not depend on the order of rows.

Vectors that are null, of another length, or that hold components which are null,
not finite or beyond ``LARGEST`` take no part. Rows that repeat an id or a vector
count as often as they stand there. With fewer vectors than clusters, each starts
one. Without vectors the result is empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from cartlake.llm.tables import read, saved

#: Largest component after scaling; squared distances of up to 64 such components fit in 64 bits.
LARGEST = 1 << 27
#: Most centroids in a leaf of the tree.
LEAF = 4
#: Share by which bounds are loosened, so that rounded square roots never hide a tie.
SLACK = 1e-12


class Node(NamedTuple):
    """Some centroids, and for each child its number and the range of distances from the first of them."""

    centroids: np.ndarray
    children: tuple[tuple[int, float, float], ...]


def _squared(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    apart = vectors[:, None, :] - centroids[None, :, :]
    return np.einsum("ijk,ijk->ij", apart, apart)


def tree(centroids: np.ndarray) -> list[Node]:
    """Nodes of the vantage-point tree; the first is the root."""
    nodes: list[Node] = []

    def add(members: np.ndarray) -> int:
        at = len(nodes)
        nodes.append(Node(members, ()))
        if len(members) > LEAF:
            vantage, rest = members[:1], members[1:]
            away = np.sqrt(_squared(centroids[vantage], centroids[rest])[0].astype(float))
            order = np.argsort(away, kind="stable")
            halves = np.array_split(order, 2)
            nodes[at] = Node(vantage, tuple((add(rest[h]), away[h[0]], away[h[-1]]) for h in halves))
        return at

    add(np.arange(len(centroids)))
    return nodes


def nearest(vectors: np.ndarray, centroids: np.ndarray, nodes: list[Node]) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, and the squared distance to it."""
    n = len(vectors)
    best, which = np.full(n, np.iinfo(np.int64).max), np.zeros(n, np.int64)
    least = np.full((n, len(nodes)), np.inf)  # of the nodes still to visit
    least[:, 0] = 0.0
    left = np.arange(n)
    while len(left):
        promising = least[left].argmin(axis=1)
        bound = least[left, promising]
        open_ = bound <= np.sqrt(best[left].astype(float))
        left, promising = left[open_ & np.isfinite(bound)], promising[open_ & np.isfinite(bound)]
        for number in np.unique(promising):
            node, rows = nodes[number], left[promising == number]
            least[rows, number] = np.inf
            away = _squared(vectors[rows], centroids[node.centroids])
            for k, centroid in enumerate(node.centroids):
                better = (away[:, k] < best[rows]) | ((away[:, k] == best[rows]) & (centroid < which[rows]))
                best[rows[better]], which[rows[better]] = away[better, k], centroid
            vantage = np.sqrt(away[:, 0].astype(float))
            for child, low, high in node.children:
                gap = np.maximum(low - vantage, vantage - high)
                least[rows, child] = np.maximum(0.0, gap - SLACK * (vantage + high))
    return which, best


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)


def _sums(centroids: np.ndarray):
    """For each cluster the number and the sums of its vectors in one task."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes = tree(centroids)
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for batch in batches:
            vectors = _matrix(batch.column("vector"), centroids.shape[1])
            cluster, _ = nearest(vectors, centroids, nodes)
            counts += np.bincount(cluster, minlength=len(centroids))
            np.add.at(sums, cluster, vectors)
        used = np.flatnonzero(counts)
        columns = [pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "count", "sums"])

    return add


def _assign(centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes = tree(centroids)
        for batch in batches:
            cluster, distance = nearest(_matrix(batch.column("vector"), centroids.shape[1]), centroids, nodes)
            columns = [batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return assign


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``, the components of ``embedding`` times ``scale``, rounded down."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    fits = F.forall(scaled, lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    return vectors.where((F.size("embedding") == size) & fits).select(
        "vec_id", F.transform(scaled, lambda x: F.floor(x).cast("int")).alias("vector")
    )


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest checksums, in that order; those without an id come last."""
    checksum = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = vectors.orderBy(checksum.asc_nulls_last(), "vector").select("vector").limit(clusters).collect()
    return np.array([row["vector"] for row in chosen], np.int64)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of its vectors, rounded down; one without vectors stays."""
    parts = vectors.select("vector").mapInArrow(_sums(centroids), "cluster long, count long, sums array<long>")
    totals = [F.sum(F.col("sums")[i]).alias(f"sum{i}") for i in range(centroids.shape[1])]
    out = centroids.copy()
    for cluster, count, *sums in parts.groupBy("cluster").agg(F.sum("count"), *totals).collect():
        out[cluster] = np.array(sums, np.int64) // count
    return out


def clustered(vectors: DataFrame, clusters: int, rounds: int, seed: int) -> tuple[DataFrame, np.ndarray]:
    """Each vector's ``cluster`` and squared ``distance`` after some rounds, and the centroids.

    ``vectors`` has ``vec_id`` and whole-numbered ``vector``, all of one length, and
    is read once a round.
    """
    centroids = first_centroids(vectors, clusters, seed)
    if not len(centroids):
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    for _ in range(rounds):
        centroids = moved(vectors, centroids)
    schema = vectors.select("vec_id").schema.add("cluster", IntegerType()).add("distance", LongType())
    return vectors.mapInArrow(_assign(centroids), schema), centroids


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Forty clusters of the ``embeddings`` table after five rounds, with the inertia of each and of all."""
    vectors = saved(whole_vectors(read(spark, folder, "embeddings"), size=64, scale=256), "whole-vectors")
    found, centroids = clustered(vectors, clusters=40, rounds=5, seed=2)
    found = saved(found, "clusters")
    inertia = {row["cluster"]: row["inertia"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    checksums = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    rows = [(cluster, part, sum(inertia.values()), checksums[cluster]) for cluster, part in inertia.items()]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select("vec_id", *(c for c in found.columns if c != "vec_id"), *about.columns[1:])
