"""Approximate nearest neighbours by NN-descent and greedy graph search.

Every distinct vector is a node with a list of near nodes. Lists start from
runs of vectors in the order of random projections. Then each round joins the
nodes' neighbours with one another, since a neighbour of a neighbour is likely
a neighbour, until few lists change. A query starts at its own vector, or at a
few spread nodes, and moves along the graph to ever nearer nodes.

All steps are joins and groupings over nodes; equal vectors are one node, so
copies do not crowd a list. Distances of the result are exact.

Vectors that are null, zero, of another length than most, or that hold null or
non-finite components take no part. Rows that repeat an id and a vector count
once. With fewer candidates than asked for, all are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.llm.tables import read, saved

NEIGHBOURS = 24
#: Random orders for the first lists, and vectors of an order that are compared with one another.
ORDERS, RUN = 6, 2048
#: Share of changed entries below which the graph is settled.
SETTLED = 0.02
#: Neighbours that are joined at once; longer lists of nodes that many others name are cut into such groups.
GROUP = 64
#: Nodes that a search keeps in view, and from how many it starts without a node of its own.
VIEW, ENTRIES = 100, 50

_LISTS = "node long, near array<struct<distance:float,other:long>>"


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(np.float32) if len(column) else np.zeros((0, 0), np.float32)


def _nearest(nodes: np.ndarray, vectors: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nodes, and for each of them distances and ids of the nearest others of the same block."""
    squares = (vectors**2).sum(1)
    distance = np.maximum(squares[:, None] + squares[None, :] - 2 * vectors @ vectors.T, 0)
    np.fill_diagonal(distance, np.inf)
    k = min(most, len(nodes) - 1)
    best = np.argpartition(distance, k - 1, axis=1)[:, :k] if k else np.zeros((len(nodes), 0), np.int64)
    return nodes, np.take_along_axis(distance, best, 1), nodes[best]


def _lists(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    sizes = np.concatenate([np.zeros(1, int), *(np.full(len(n), d.shape[1]) for n, d, _ in found)])
    joined = [np.concatenate([x[k].ravel() for x in found]) if found else np.empty(0) for k in range(3)]
    entries = pa.StructArray.from_arrays([pa.array(joined[1], pa.float32()), pa.array(joined[2].astype(np.int64))], ["distance", "other"])
    near = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), entries)
    return pa.RecordBatch.from_arrays([pa.array(joined[0].astype(np.int64)), near], ["node", "near"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, batch.num_rows, RUN):
            part = batch.slice(k, RUN)
            yield _lists([_nearest(part.column("node").to_numpy(), _matrix(part.column("vector")), NEIGHBOURS)])


def _codes(size: int, centre: np.ndarray):
    planes = np.random.default_rng(11).normal(size=(size, ORDERS * 32)).astype(np.float32)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = (_matrix(batch.column("vector")) - centre) @ planes > 0 if batch.num_rows else np.zeros((0, ORDERS * 32), bool)
            codes = [(sides[:, k * 32 : (k + 1) * 32] @ (2 ** np.arange(32, dtype=np.int64)[::-1])).astype(np.int64) for k in range(ORDERS)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(c) for c in codes)], [*batch.schema.names, *(f"code{k}" for k in range(ORDERS))]
            )

    return code


def _join_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch.column("members")
        ids, vectors = members.flatten().field("node").to_numpy(), _matrix(members.flatten().field("vector"))
        at = np.concatenate([[0], np.cumsum(members.value_lengths().to_numpy())]).astype(int)
        yield _lists([_nearest(ids[a:b], vectors[a:b], NEIGHBOURS // 2) for a, b in zip(at[:-1], at[1:], strict=True) if b - a > 1])


def _best(found: DataFrame, graph: DataFrame | None = None) -> DataFrame:
    """The nearest distinct entries of each node's lists, and how many of them are ``fresh``, not in the graph before."""

    def entries(lists: DataFrame, held: bool) -> DataFrame:
        return lists.select("node", F.explode("near").alias("n")).select("node", "n.other", "n.distance", F.lit(held).alias("held"))

    rows = entries(found, False)
    if graph is not None:
        rows = rows.unionByName(entries(graph, True))
    rows = rows.groupBy("node", "other").agg(F.min("distance").alias("distance"), F.bool_or("held").alias("held"))
    place = F.row_number().over(Window.partitionBy("node").orderBy("distance", "other"))
    return (
        rows.withColumn("place", place).where(F.col("place") <= NEIGHBOURS)
        .groupBy("node").agg(F.collect_list(F.struct("distance", "other")).alias("near"), F.count_if(~F.col("held")).alias("fresh"))
    )


def neighbour_graph(nodes: DataFrame) -> DataFrame:
    """Near nodes of each node; takes ``node`` and ``vector`` and returns ``node`` and ``near``.

    Rounds go on until the graph is settled. They end, since an entry only ever gives way to a nearer one.
    """
    n = nodes.count()
    mean = nodes.select(F.posexplode("vector").alias("k", "x")).groupBy("k").agg(F.avg("x").alias("x")).orderBy("k").toPandas()["x"]
    codes = ", ".join(f"code{k} long" for k in range(ORDERS))
    coded = saved(nodes.mapInArrow(_codes(len(mean), mean.to_numpy(np.float32)), f"node long, vector array<float>, {codes}"), "vector-codes")
    parts = 1 + n // (8 * RUN)
    lists = None
    for k in range(ORDERS):
        ordered = coded.repartitionByRange(parts, f"code{k}", "node").sortWithinPartitions(f"code{k}", "node")
        found = ordered.select("node", "vector").mapInArrow(_runs, _LISTS)
        lists = found if lists is None else lists.unionByName(found)
    graph = saved(_best(lists), "vector-graph")
    settled = False
    while not settled:
        edges = graph.select("node", F.explode("near.other").alias("other"))
        around = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct()
        groups = (
            around.groupBy("node").agg(F.sort_array(F.collect_list("other")).alias("others"))
            .withColumn("group", F.explode(F.sequence(F.lit(0), F.floor((F.size("others") - 1) / GROUP).cast("int"))))
            .select("node", "group", F.explode(F.slice("others", F.col("group") * GROUP + 1, GROUP)).alias("member"))
        )
        joined = (
            groups.join(nodes.select(F.col("node").alias("member"), "vector"), "member")
            .groupBy("node", "group").agg(F.collect_list(F.struct(F.col("member").alias("node"), "vector")).alias("members"))
        )
        graph = saved(_best(joined.select("members").mapInArrow(_join_group, _LISTS), graph), "vector-graph")
        settled = (graph.agg(F.sum("fresh")).first()[0] or 0) <= SETTLED * n * NEIGHBOURS
    return graph.select("node", "near")


def _distance(a: str, b: str) -> Column:
    """Euclidean distance in double precision."""
    squares = F.zip_with(a, b, lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double")))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda s, x: s + x))


def search(nodes: DataFrame, graph: DataFrame, queries: DataFrame) -> DataFrame:
    """Nearest nodes of each query (``query_id``, ``query``), as ``query_id``, ``node`` and ``distance``."""
    edges = graph.select("node", F.explode("near.other").alias("other"))
    edges = saved(edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct(), "vector-edges")
    own = queries.select("query_id", "query", F.xxhash64("query").alias("node"))
    there = own.join(nodes.select("node"), "node").select("query_id", "node")
    entries = nodes.select("node").orderBy(F.xxhash64("node")).limit(ENTRIES)
    lost = own.join(there, "query_id", "left_anti").select("query_id").withColumn("_k", F.lit(1))
    start = lost.join(F.broadcast(entries.withColumn("_k", F.lit(1))), "_k").select("query_id", "node")

    def measured(found: DataFrame) -> DataFrame:
        return (
            found.join(nodes, "node").join(queries, "query_id")
            .select("query_id", "node", _distance("query", "vector").alias("distance"), F.lit(False).alias("seen"))
        )

    view = saved(measured(there.unionByName(start)), "vector-search")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "node"))
    while not view.where("not seen").isEmpty():
        steps = view.where("not seen").select("query_id", "node").join(edges, "node").select("query_id", F.col("other").alias("node")).distinct()
        fresh = measured(steps.join(view.select("query_id", "node"), ["query_id", "node"], "left_anti"))
        view = saved(
            view.withColumn("seen", F.lit(True)).unionByName(fresh).withColumn("place", place).where(F.col("place") <= VIEW).drop("place"),
            "vector-search",
        )
    return view.select("query_id", "node", "distance")


def usable(vectors: DataFrame) -> DataFrame:
    """Distinct ids and vectors that can be compared."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("vector")).where(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual["n"] if usual else 0)).distinct()


def nearest(vectors: DataFrame, is_query: Column, most: int = 10) -> DataFrame:
    """The ``most`` nearest rows of each row for which ``is_query`` on ``vec_id`` is true.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, the distance.
    """
    rows = saved(usable(vectors).withColumn("node", F.xxhash64("vector")), "vectors")
    nodes = saved(rows.groupBy("node").agg(F.first("vector").alias("vector")), "vector-nodes")
    queries = rows.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query")).dropDuplicates(["query_id"])
    found = search(nodes, neighbour_graph(nodes), queries)
    # Of equal vectors only the first few ids can be in a result; salted, so that no task ranks all copies.
    salt = F.pmod(F.xxhash64("vec_id"), F.lit(64))
    ids = rows.select("node", "vec_id").withColumn("place", F.row_number().over(Window.partitionBy("node", salt).orderBy("vec_id")))
    ids = ids.where(F.col("place") <= most + 1).withColumn("place", F.row_number().over(Window.partitionBy("node").orderBy("vec_id")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "vec_id"))
    return (
        found.join(ids.where(F.col("place") <= most + 1).select("node", "vec_id"), "node").where("vec_id != query_id")
        .withColumn("rank", rank).where(F.col("rank") <= most)
        .select("query_id", "rank", "vec_id", F.col("distance").alias("score"))
    )


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest rows of every hundredth vector of the ``embeddings`` table, among all others."""
    return nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
