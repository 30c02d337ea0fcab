"""Graph algorithms over product pairs, as iterated DataFrame joins.

The driver only runs the loop and reads one number per round (how many
labels changed, or how far scores moved); vertices and edges stay
distributed. Each round's result is written with ``checkpoint()`` into the
session's checkpoint folder, so a lost executor recomputes one round rather
than the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.session import shared_dir


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every edge, self-loops removed."""
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where(
        F.col("src") != F.col("dst")
    )
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Each vertex with ``component``, the smallest vertex id reachable from it.

    Min-label propagation with pointer jumping: each round a vertex takes the
    smallest label among itself and its neighbours, then the label of that
    label. Long chains shrink by doubling, so rounds grow with the log of
    the diameter rather than the diameter.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    adj = undirected(edges).checkpoint()
    labels = adj.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("label")).select(
        F.col("src").alias("node"), "label"
    )
    labels = labels.checkpoint()
    for _ in range(max_rounds):
        nbr = adj.join(labels.withColumnRenamed("node", "dst"), "dst").groupBy("src").agg(
            F.min("label").alias("nbr_label")
        )
        step = labels.join(nbr.withColumnRenamed("src", "node"), "node", "left").select(
            "node", F.least("label", F.coalesce("nbr_label", "label")).alias("label")
        )
        parent = step.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = step.join(parent, "label", "left").select(
            "node", F.least("label", F.coalesce("grand", "label")).alias("label")
        )
        jumped = jumped.checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")
        ).count()
        labels = jumped
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    return labels.select(F.col("node"), F.col("label").alias("component"))


def pagerank(
    weighted_edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-8,
    max_rounds: int = 1000,
    rounds_per_job: int = 10,
) -> DataFrame:
    """Weighted PageRank over undirected weighted edges ``(src, dst, w)``.

    r(a) = (1 - damping) / N + damping * sum_b r(b) * w(a, b) / W(b), where
    W(b) is b's total edge weight; scores sum to 1. Every vertex has an edge,
    so every vertex receives a share each round and no mass is lost.

    ``rounds_per_job`` rounds are chained lazily into one job; its result is
    checkpointed and the run stops once no score moved by more than ``tol``
    relative to itself in the block's last round (the remaining error is then
    below ``tol * damping / (1 - damping)``).
    """
    spark = weighted_edges.sparkSession
    shared_dir(spark)
    e = weighted_edges.select("src", "dst", F.col("w").cast("double").alias("w"))
    both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w"))
    out_w = both.groupBy("src").agg(F.sum("w").alias("total_w"))
    # Each edge carries the share of its source's score it passes on.
    links = both.join(out_w, "src").select(
        "src", "dst", (F.col("w") / F.col("total_w")).alias("share")
    ).repartition("src").checkpoint()
    totals = out_w.agg(F.count(F.lit(1)), F.sum("total_w")).first()
    n, weight = totals[0], totals[1]
    base = (1.0 - damping) / n
    # Start from the weighted degree share: the exact scores of an undirected
    # graph without teleport, so usually close to the answer.
    ranks = out_w.select(
        F.col("src").alias("node"), (F.col("total_w") / F.lit(weight)).alias("r")
    ).checkpoint()

    def step(prev: DataFrame) -> DataFrame:
        scores = prev.withColumnRenamed("node", "src")
        return links.join(scores, "src").groupBy(
            F.col("dst").alias("node")
        ).agg((F.lit(base) + F.lit(damping) * F.sum(F.col("r") * F.col("share"))).alias("r"))

    done = 0
    while done < max_rounds:
        prev = ranks
        for _ in range(rounds_per_job - 1):
            prev = step(prev)
        block = step(prev).join(prev.withColumnRenamed("r", "old"), "node").checkpoint()
        done += rounds_per_job
        moved = block.agg(F.max(F.abs(F.col("r") - F.col("old")) / F.col("r"))).first()[0]
        ranks = block.select("node", "r")
        if moved is not None and moved <= tol:
            break
    else:
        raise RuntimeError(f"scores did not settle in {max_rounds} rounds")
    total = ranks.agg(F.sum("r")).first()[0]
    return ranks.select(F.col("node"), (F.col("r") / F.lit(total)).alias("score"))
