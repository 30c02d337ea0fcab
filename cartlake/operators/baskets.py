"""Baskets of products per session and what is bought or viewed together.

A basket is the set of distinct products a session bought (or viewed). Pairs
are formed inside each basket, an outsized one cut into blocks, and their counts
are combined map-side before the shuffle on the pair. Frequent sets of any size use Spark's distributed
FP-growth.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Items of a basket that are paired in one task.
BLOCK = 1000


def _products(e: DataFrame, event_type: str) -> DataFrame:
    """(user_session, product_id) of rows of exactly ``event_type``, repeats kept."""
    return e.where((F.col("event_type") == event_type) & F.col("product_id").isNotNull()).select("user_session", "product_id")


def session_pairs(e: DataFrame, event_type: str) -> DataFrame:
    """``pair_counts`` of the products that sessions have rows of ``event_type`` for."""
    return pair_counts(_products(e, event_type))


def session_products(e: DataFrame, event_type: str) -> DataFrame:
    """Distinct (user_session, product_id) of rows of exactly ``event_type``."""
    return _products(e, event_type).distinct()


def pair_counts(
    members: DataFrame, key: str = "user_session", item: str = "product_id", block: int = BLOCK
) -> DataFrame:
    """For every unordered pair of items sharing a key: (first larger id, second smaller id, keys).

    ``members`` may repeat rows. They are gathered once, into one sorted list per
    key, at most the catalog. The pairs of a list grow with the square of its
    length, so a list of more than ``block`` items is cut into blocks, and each two
    blocks are paired in a task of their own.
    """
    lists = members.groupBy(F.col(key).alias("_k")).agg(F.array_sort(F.collect_set(item)).alias("_items"))
    whole = lists.where(F.size("_items").between(2, block)).select(
        F.col("_items").alias("_low"), F.col("_items").alias("_high"), F.lit(True).alias("_same")
    )

    def cut(number: str) -> F.Column:
        return F.slice("_items", F.col(number) * block + 1, F.lit(block))

    last = F.ceil(F.size("_items") / block).cast("int") - 1
    large = (
        lists.where(F.size("_items") > block)
        .select("_k", "_items", F.explode(F.sequence(F.lit(0), last)).alias("_i"))
        .select("_k", "_items", "_i", F.explode(F.sequence("_i", last)).alias("_j"))
        .select("_k", "_i", "_j", cut("_i").alias("_low"), cut("_j").alias("_high"))
        .repartition("_k", "_i", "_j")
        .select("_low", "_high", (F.col("_i") == F.col("_j")).alias("_same"))
    )
    smaller = F.when(F.col("_same"), F.slice("_low", F.lit(1), F.col("_place"))).otherwise(F.col("_low"))
    return (
        whole.unionByName(large)
        .select("_low", "_same", F.posexplode("_high").alias("_place", "first_pid"))
        .select("first_pid", F.explode(smaller).alias("second_pid"))
        .groupBy("first_pid", "second_pid")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def top_partners(pairs: DataFrame, k: int) -> DataFrame:
    """Each item's ``k`` partners with the most shared keys, ties by smaller partner id.

    The ranking window runs per item over its partners, at most the catalog.
    """
    both = pairs.select(
        F.col("first_pid").alias("product_id"), F.col("second_pid").alias("other_id"), "cnt"
    ).unionByName(
        pairs.select(
            F.col("second_pid").alias("product_id"), F.col("first_pid").alias("other_id"), "cnt"
        )
    )
    w = Window.partitionBy("product_id").orderBy(F.desc("cnt"), F.asc("other_id"))
    ranked = both.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("product_id", "rank", "other_id", F.col("cnt").alias("sessions"))


def baskets(e: DataFrame) -> DataFrame:
    """One row per session that bought a product: its set of distinct purchased products.

    A basket holds at most the catalog's products.
    """
    return (
        session_products(e, "purchase")
        .groupBy("user_session")
        .agg(F.array_sort(F.collect_set("product_id")).alias("items"))
    )


def default_min_count(n_baskets: int) -> int:
    """The larger of 2 and one in a thousand baskets, rounded up."""
    return max(2, math.ceil(0.001 * n_baskets))


def frequent_itemsets(basket_df: DataFrame, min_count: int | None = None) -> DataFrame:
    """All product sets contained in at least ``min_count`` baskets, of any size.

    FP-growth keeps a set when its count reaches ``ceil(minSupport * B)``;
    asking for ``(min_count - 0.5) / B`` makes that exactly ``min_count``.
    """
    n = basket_df.count()
    if n == 0:
        return basket_df.sparkSession.createDataFrame([], "items array<bigint>, size int, freq bigint")
    need = default_min_count(n) if min_count is None else int(min_count)
    model = FPGrowth(itemsCol="items", minSupport=(need - 0.5) / n, minConfidence=1.0).fit(
        basket_df.select("items")
    )
    sets = model.freqItemsets.where(F.col("freq") >= need)
    return sets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("long").alias("freq"),
    )


def association_rules(
    itemsets: DataFrame, n_baskets: int, min_confidence: float = 0.1
) -> DataFrame:
    """Rules 'antecedent -> consequent' from frequent sets of size two or more.

    Every subset of a frequent set is frequent, so each antecedent's count is
    found by joining the sets with themselves on the item list.
    """
    big = itemsets.where(F.col("size") >= 2)
    split = big.select(
        F.col("items").alias("s_items"), F.col("freq").alias("support_count"),
        F.explode("items").alias("consequent"),
    ).withColumn("antecedent", F.array_sort(F.array_except("s_items", F.array("consequent"))))
    ante = itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("ante_freq"))
    single = itemsets.where(F.col("size") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("freq").alias("cons_freq")
    )
    rules = split.join(ante, "antecedent").join(single, "consequent")
    conf = F.col("support_count").cast("double") / F.col("ante_freq").cast("double")
    out = rules.select(
        "antecedent", "consequent", "support_count",
        conf.alias("confidence"),
        (conf / (F.col("cons_freq").cast("double") / F.lit(float(n_baskets)))).alias("lift"),
    )
    return out.where(F.col("confidence") >= min_confidence)
