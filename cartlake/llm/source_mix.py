"""Mixing overlapping sources to target weights by min-cost flow.

Documents are grouped by the set of sources they belong to. Words flow from
these groups through their sources to the sources' targets. The first pass over
a group costs nothing and each further pass costs more than the one before, so
text is repeated only where a target cannot be met otherwise. What flows out of
a group decides how often its documents are taken: whole passes first, and for
the rest a seeded order, in which the last document is taken in part.

The flow network has one node for each distinct set of sources, never one for
each document. Null sources form a source of their own, after all others. Null
texts have no words and take no part. Reruns give the same mix.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.llm.tables import join_to_large, read, saved, text_key
from cartlake.llm.words import WORD

#: Weights of the sources in code point order, repeated as often as needed.
WEIGHTS = (3, 1, 2)
#: Size of the mix, and most words taken of any document, as multiples of what there is.
MIX_SHARE, MOST_PASSES = 1.5, 2
SEED = 17
#: Slices of the seeded order whose sums are formed before documents are ordered within them.
SLICES = 4096


def word_count(text: str = "text") -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights=WEIGHTS, share=MIX_SHARE, most=MOST_PASSES) -> dict[str | None, float]:
    """Share the mix among the sources by weight; none gets more than ``most`` times its size."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    target: dict[str | None, float] = {}
    left = share * sum(sizes.values())
    while open_ := [s for s in names if s not in target]:
        rate = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if rate * weight[s] > most * sizes[s]]
        for s in full or open_:
            target[s] = float(most * sizes[s]) if full else rate * weight[s]
        left -= sum(target[s] for s in full)
        if not full:
            break
    return target


def route(groups: dict[frozenset, int], targets: dict[str | None, int], most: int = MOST_PASSES) -> dict[frozenset, int]:
    """Words that each group of documents gives, at least total repetition cost.

    Cheapest paths are filled one after another; each fills an edge, so their
    number is bounded by the size of the network.
    """
    start, end = ("start",), ("end",)
    edges: list[list] = []  # to, room, cost; the edge at k ^ 1 leads back
    out: dict[tuple, list[int]] = {}

    def connect(a: tuple, b: tuple, room: int, cost: int) -> None:
        for x, y, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            out.setdefault(x, []).append(len(edges))
            edges.append([y, r, c])

    first = {}
    for group, size in groups.items():
        first[group] = len(edges)
        for k in range(most):
            connect(start, ("group", group), size, k * k)
        for source in group:
            connect(("group", group), ("source", source), most * size, 0)
    for source, target in targets.items():
        connect(("source", source), end, target, 0)

    while True:
        cost, via, queue, queued = {start: 0}, {}, deque([start]), {start}
        while queue:
            node = queue.popleft()
            queued.discard(node)
            for k in out.get(node, ()):
                to, room, c = edges[k]
                if room > 0 and cost[node] + c < cost.get(to, float("inf")):
                    cost[to], via[to] = cost[node] + c, k
                    if to not in queued:
                        queue.append(to)
                        queued.add(to)
        if end not in cost:
            break
        path, node = [], end
        while node != start:
            path.append(via[node])
            node = edges[via[node] ^ 1][0]
        flow = min(edges[k][1] for k in path)
        for k in path:
            edges[k][1] -= flow
            edges[k ^ 1][1] += flow
    return {g: sum(edges[k + 1][1] for k in range(first[g], first[g] + 2 * most, 2)) for g in groups}


def mix(docs: DataFrame, sources: Column) -> DataFrame:
    """How many words the mix takes of each document.

    ``sources`` is an array of the sources that a row of ``docs`` belongs to.
    Returns ``doc_id``, ``text_key``, ``sources``, ``size``, ``source_size``,
    ``target`` (both of the first source) and ``taken``.
    """
    place = F.xxhash64(F.lit(SEED), "doc_id", "text_key")
    sized = saved(
        docs.select("doc_id", text_key().alias("text_key"), F.array_sort(F.array_distinct(sources)).alias("sources"), word_count().alias("size"))
        .withColumn("slice", F.pmod(place, F.lit(SLICES)).cast("int")),
        "source-mix",
    )
    spark = docs.sparkSession
    sums = {frozenset(r["sources"]): r["size"] for r in sized.groupBy("sources").agg(F.sum("size").alias("size")).collect()}
    sizes: dict[str | None, int] = {}
    for group, size in sums.items():
        for s in group:
            sizes[s] = sizes.get(s, 0) + size
    targets = source_targets(sizes)
    taken = route(sums, {s: round(t) for s, t in targets.items()})
    rows = []
    for group, size in sums.items():
        names = sorted(group, key=lambda s: (s is None, s or ""))
        passes, rest = divmod(taken[group], size) if size else (0, 0)
        rows.append((names, sizes[names[0]], targets[names[0]], passes, rest))
    quotas = spark.createDataFrame(rows, "sources array<string>, source_size long, target double, passes long, rest long")
    slices = sized.groupBy("sources", "slice").agg(F.sum("size").alias("words"))
    before = slices.select(
        "sources", "slice",
        (F.sum("words").over(Window.partitionBy("sources").orderBy("slice")) - F.col("words")).alias("slices_before"),
    ).join(F.broadcast(quotas), "sources")
    within = Window.partitionBy("sources", "slice").orderBy(place, "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    ordered = sized.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    room = F.col("rest") - F.col("slices_before") - F.col("before")
    return ordered.join(before, ["sources", "slice"]).select(
        "doc_id", "text_key", "sources", "size", "source_size", "target",
        (F.col("passes") * F.col("size") + F.greatest(F.lit(0), F.least("size", room))).alias("taken"),
    )


def taken_documents(docs: DataFrame, sources: Column) -> DataFrame:
    """The documents of which the mix takes words, with all columns and that number as ``taken``."""
    taken = saved(
        mix(docs, sources).where("taken > 0").groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(F.max("taken").alias("_taken")),
        "source-mix-taken",
    )
    same = docs["doc_id"].eqNullSafe(taken["_id"]) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == taken["_key"])
    return join_to_large(docs, taken, same).select(*(docs[c] for c in docs.columns if c != "taken"), F.col("_taken").alias("taken"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of the whole ``documents`` table by its ``source`` column."""
    return mix(read(spark, folder, "documents"), F.array("source")).select(
        "doc_id", "size", "source_size", "target", "taken"
    )
