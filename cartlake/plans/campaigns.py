"""Whom to write to and what to offer: carts left behind, what is bought after what, and whether discounts sell more.

The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.columns import day_of, is_type, safe_ratio, top_category
from cartlake.plans.metrics import CLEAN_CTE
from cartlake.session import shared_dir

CART_TYPES = ("cart", "remove_from_cart", "purchase")


def abandoned_cart_reminders(e: DataFrame, pause_hours: int = 24) -> DataFrame:
    """Products that users left in the cart when they went quiet, and when to remind them.

    A visit ends where a user pauses for longer than ``pause_hours``, whatever
    their sessions; visits that may still go on are left out. A product is left
    if nothing but 'cart' rows stand at the latest time it was carted, removed or
    bought in the visit.

    Time is cut into spans as long as the pause. No pause fits inside one, so
    visits follow from the first and last event of each user's spans, and a user
    with a large share of all events costs no more than the calendar has spans.
    """
    pause = pause_hours * 3_600_000_000
    at = F.unix_micros("event_time")
    rows = e.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()).withColumn("span", at - F.pmod(at, F.lit(pause)))

    spans = rows.groupBy("user_id", "span").agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("span")
    quiet = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order)) > pause
    spans = spans.withColumn("starts", F.coalesce(quiet, F.lit(False)).cast("int"))
    spans = spans.withColumn("visit", F.sum("starts").over(in_order))
    visits = spans.select("user_id", "span", "visit", F.max("last").over(Window.partitionBy("user_id", "visit")).alias("left_at"))

    # Of rows at the same time, one that is no 'cart' row wins.
    state = F.max(F.struct("event_time", (~is_type("cart")).alias("gone"))).alias("state")
    touched = rows.where(F.col("product_id").isNotNull() & F.col("event_type").isin(*CART_TYPES))
    touched = touched.groupBy("user_id", "span", "product_id").agg(state)
    carts = touched.join(visits, ["user_id", "span"]).groupBy("user_id", "visit", "left_at", "product_id").agg(F.max("state").alias("state"))

    newest = rows.agg(F.max("event_time").alias("newest"))
    over = F.unix_micros("newest") - F.unix_micros("left_at") > pause
    return carts.where("NOT state.gone").join(F.broadcast(newest), over).select(
        "user_id", "product_id", F.col("state.event_time").alias("carted_at"), "left_at",
        F.timestamp_micros(F.unix_micros("left_at") + pause).alias("remind_at"),
    )


ABANDONED_CART_REMINDERS_SQL = f"""
WITH {CLEAN_CTE},
r AS (SELECT user_id, product_id, event_type, event_time FROM e WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
o AS (SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS previous FROM r),
v AS (SELECT *, count(*) FILTER (WHERE event_time > previous + INTERVAL 24 HOUR)
        OVER (PARTITION BY user_id ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS visit FROM o),
w AS (SELECT *, max(event_time) OVER (PARTITION BY user_id, visit) AS left_at FROM v),
c AS (SELECT *, max(event_time) OVER (PARTITION BY user_id, visit, product_id) AS latest FROM w
      WHERE product_id IS NOT NULL AND event_type IN ('cart', 'remove_from_cart', 'purchase'))
SELECT user_id, product_id, latest AS carted_at, left_at, left_at + INTERVAL 24 HOUR AS remind_at
FROM c WHERE event_time = latest AND left_at + INTERVAL 24 HOUR < (SELECT max(event_time) FROM r)
GROUP BY user_id, visit, product_id, latest, left_at HAVING bool_and(event_type = 'cart')
"""


def purchase_sequences(e: DataFrame, min_users: int | None = None) -> DataFrame:
    """Products that at least ``min_users`` users bought one after another, each on a later day; any length.

    By default that is a thousandth of all buyers, and three at least. Returns the
    sequence, its length, its users, and their share of those who got as far as the
    product before the last.

    Sequences grow by one product a round. For each user only the earliest day on
    which a sequence can end is kept: whatever follows a later end follows that one
    too. Sequences with too few users are dropped before they grow further.
    """
    shared_dir(e.sparkSession)
    bought = e.where(is_type("purchase") & F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & F.col("event_time").isNotNull())
    bought = bought.select("user_id", "product_id", day_of().alias("day")).distinct().checkpoint()
    if min_users is None:
        min_users = max(3, -(-bought.select("user_id").distinct().count() // 1000))
    firsts = bought.groupBy("user_id", "product_id").agg(F.min("day").alias("end"))
    common = firsts.groupBy("product_id").agg(F.count("*").alias("users")).where(F.col("users") >= min_users)
    followed = firsts.join(common, "product_id").select("user_id", F.array("product_id").alias("products"), "end", "users")
    later = bought.join(common.select("product_id"), "product_id").select("user_id", F.col("product_id").alias("next"), "day").checkpoint()

    found = []
    while not found or not found[-1].isEmpty():
        longer = (
            followed.join(later, "user_id").where(F.col("day") > F.col("end"))
            .groupBy("user_id", "products", "next", F.col("users").alias("before")).agg(F.min("day").alias("end")).checkpoint()
        )
        kept = longer.groupBy("products", "next", "before").agg(F.count("*").alias("users")).where(F.col("users") >= min_users).checkpoint()
        found.append(kept)
        followed = longer.drop("before").join(kept, ["products", "next"]).select("user_id", F.concat("products", F.array("next")).alias("products"), "end", "users")
    return reduce(DataFrame.unionByName, found).select(
        F.concat("products", F.array("next")).alias("products"), (F.size("products") + 1).alias("length"), "users",
        safe_ratio("users", "before").alias("next_share"),
    )


def discount_sales_effect(e: DataFrame, catalog: DataFrame) -> DataFrame:
    """How many times likelier a product sells at a discount, per category.

    A trial is a session that saw a product; it is discounted if the lowest price
    it saw is below the list price. Each product is compared with itself, and the
    products are pooled by the Mantel-Haenszel ratio, so a category where dear
    products are discounted more often does not look worse for it.
    """
    priced = e.where((F.col("price") > 0) & F.col("product_id").isNotNull())
    trials = priced.groupBy("user_session", "product_id").agg(F.min("price").alias("price"), F.max(is_type("purchase").cast("int")).alias("sale"))
    prices = trials.groupBy("product_id", "price").agg(F.count("*").alias("trials"), F.sum("sale").alias("sales"))
    listed = catalog.where("list_price > 0").select("product_id", "list_price", top_category().alias("category"))
    off = F.col("price") < F.col("list_price")

    def total(column: str, at_discount: bool) -> F.Column:
        return F.sum(F.when(off if at_discount else ~off, F.col(column)).otherwise(0))

    products = prices.join(listed, "product_id").groupBy("category", "product_id").agg(
        total("trials", False).alias("n0"), total("sales", False).alias("s0"), total("trials", True).alias("n1"), total("sales", True).alias("s1")
    )
    all_trials = F.col("n0") + F.col("n1")
    return products.groupBy("category").agg(
        F.sum("n0").alias("full_trials"), F.sum("s0").alias("full_sales"), F.sum("n1").alias("discount_trials"), F.sum("s1").alias("discount_sales"),
        safe_ratio(F.sum(F.col("s1") * F.col("n0") / all_trials), F.sum(F.col("s0") * F.col("n1") / all_trials)).alias("sales_ratio"),
    )


DISCOUNT_SALES_EFFECT_SQL = f"""
WITH {CLEAN_CTE},
t AS (SELECT c.product_id, nullif(split_part(any_value(c.category_code), '.', 1), '') AS category,
        min(e.price) < any_value(c.list_price) AS off, coalesce(bool_or(e.event_type = 'purchase'), false) AS sale
      FROM e JOIN product_catalog c ON e.product_id = c.product_id
      WHERE c.list_price > 0 AND e.price > 0 GROUP BY e.user_session, c.product_id),
p AS (SELECT category, product_id, count(*) FILTER (WHERE NOT off) AS n0, count(*) FILTER (WHERE NOT off AND sale) AS s0,
        count(*) FILTER (WHERE off) AS n1, count(*) FILTER (WHERE off AND sale) AS s1 FROM t GROUP BY 1, 2)
SELECT category, sum(n0)::BIGINT AS full_trials, sum(s0)::BIGINT AS full_sales, sum(n1)::BIGINT AS discount_trials,
  sum(s1)::BIGINT AS discount_sales, sum(s1 * n0 / (n0 + n1)) / nullif(sum(s0 * n1 / (n0 + n1)), 0) AS sales_ratio
FROM p GROUP BY 1
"""
