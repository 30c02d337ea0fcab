"""The ten reporting outputs built from the warehouse event table.

Each function takes the cleaned events (see ``operators.cleaning``) and
returns the report as a DataFrame. They keep the shop's established
definitions, including the odd ones, because dashboards depend on them:

* ``bounce_rate`` counts sessions by the month-day of their last event; it is
  a count, not a rate (``reports.true_bounce_rate`` is the real rate).
* ``revenue_per_visitor`` sums the price of every event, not only purchases
  (``reports.purchase_revenue_per_visitor`` is purchase-only).
* month-day labels fold the same date of different years together.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the raw
``shop_events`` table; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.columns import (
    day_of,
    exact_sum,
    hour_label,
    month_day_label,
    month_label,
    rounded_ratio,
    units_to_amount,
)
from cartlake.operators import baskets
from cartlake.operators.cleaning import CLEAN_EVENTS_SQL
from cartlake.operators.sequences import collapse_copies, hour_bucket, with_next_key

# Cleaned events with the UTC wall-clock time ``t``, the first step of every
# reference query below.
CLEAN_CTE = f"e AS (SELECT *, timezone('UTC', event_time) AS t FROM ({CLEAN_EVENTS_SQL}))"


def monthly_active_users(e: DataFrame) -> DataFrame:
    """Distinct users per 'YYYY-MM' month and event type."""
    return e.groupBy(month_label().alias("month"), "event_type").agg(
        F.count_distinct("user_id").alias("cnt")
    )


MONTHLY_ACTIVE_USERS_SQL = f"""
WITH {CLEAN_CTE}
SELECT strftime(t, '%Y-%m') AS month, event_type, count(DISTINCT user_id) AS cnt
FROM e GROUP BY 1, 2
"""


def daily_customers(e: DataFrame) -> DataFrame:
    """Distinct users per UTC day; null times form the null day."""
    return e.groupBy(day_of().alias("day")).agg(
        F.count_distinct("user_id").alias("daily_visitor")
    )


DAILY_CUSTOMERS_SQL = f"""
WITH {CLEAN_CTE}
SELECT CAST(t AS DATE) AS day, count(DISTINCT user_id) AS daily_visitor
FROM e GROUP BY 1
"""


def unique_customers_by_day(e: DataFrame) -> DataFrame:
    """The shop's second name for ``daily_customers``; same rows."""
    return daily_customers(e)


UNIQUE_CUSTOMERS_BY_DAY_SQL = DAILY_CUSTOMERS_SQL


def daily_traffic(e: DataFrame) -> DataFrame:
    """Distinct sessions per UTC day; a session over midnight counts on both."""
    return e.groupBy(day_of().alias("day")).agg(
        F.count_distinct("user_session").alias("traffic")
    )


DAILY_TRAFFIC_SQL = f"""
WITH {CLEAN_CTE}
SELECT CAST(t AS DATE) AS day, count(DISTINCT user_session) AS traffic
FROM e GROUP BY 1
"""


def daily_new_users(e: DataFrame, label_format: str = "MM-dd") -> DataFrame:
    """Users by the label of their first event time (default month-day).

    Null user_id rows form one group that adds 0 to its label.
    """
    first = e.groupBy("user_id").agg(F.min("event_time").alias("first_seen"))
    return first.groupBy(
        F.date_format("first_seen", label_format).alias("daily")
    ).agg(F.count("user_id").alias("daily_new_user"))


DAILY_NEW_USERS_SQL = f"""
WITH {CLEAN_CTE},
firsts AS (SELECT user_id, min(t) AS first_seen FROM e GROUP BY user_id)
SELECT strftime(first_seen, '%m-%d') AS daily, count(user_id) AS daily_new_user
FROM firsts GROUP BY 1
"""


def bounce_rate(e: DataFrame) -> DataFrame:
    """Sessions counted by the month-day of their last event.

    The established definition keeps the rows with no later row in their
    session (times ascending, nulls first). A session therefore adds 1 to
    the label of its latest time, or to the null label when every time is
    null, and each of its k null-time rows but one adds 1 more to the null
    label. One aggregate per session gives the same counts as that window.
    """
    per_session = e.groupBy("user_session").agg(
        F.max("event_time").alias("last_time"),
        F.count_if(F.col("event_time").isNull()).alias("null_rows"),
    )
    weights = F.array(
        F.struct(month_day_label("last_time").alias("day"), F.lit(1).alias("n")),
        F.struct(
            F.lit(None).cast("string").alias("day"),
            F.greatest(F.col("null_rows") - 1, F.lit(0)).alias("n"),
        ),
    )
    return (
        per_session.select(F.explode(weights).alias("w"))
        .where(F.col("w.n") > 0)
        .groupBy(F.col("w.day").alias("day"))
        .agg(F.sum("w.n").cast("long").alias("cnt"))
    )


def event_types(e: DataFrame) -> DataFrame:
    """How often each event type is a user's event right before a purchase.

    Each user's rows are ordered by time, then type (nulls first), across
    sessions. Sorted by count descending, then type.
    """
    # Dealt out by user and hour once, rows stay where they are until each hour is in order.
    dealt = e.select("user_id", hour_bucket().alias("hour"), "event_time", "event_type").repartition("user_id", "hour")
    keys = collapse_copies(dealt, ["user_id", "hour", "event_time", "event_type"])
    linked = with_next_key(keys, ["user_id"], ["event_time", "event_type"], F.col("hour"))
    is_purchase = F.col("event_type") == "purchase"
    next_is_purchase = F.col("next.event_type") == "purchase"
    steps = F.when(is_purchase, F.col("copies") - 1).otherwise(0) + F.when(
        next_is_purchase, 1
    ).otherwise(0)
    return (
        linked.groupBy(F.col("event_type").alias("before_event"))
        .agg(F.sum(steps).cast("long").alias("cnt"))
        .where(F.col("cnt") > 0)
        .orderBy(F.desc("cnt"), F.asc_nulls_first("before_event"))
    )


def revenue_by_hour(e: DataFrame) -> DataFrame:
    """Exact purchase revenue per UTC hour of day over all dates."""
    return (
        e.where(F.col("event_type") == "purchase")
        .groupBy(hour_label().alias("hour"))
        .agg(units_to_amount(exact_sum()).alias("revenue"))
    )


REVENUE_BY_HOUR_SQL = f"""
WITH {CLEAN_CTE}
SELECT strftime(t, '%H') AS hour, CAST(sum(CAST(price AS DECIMAL(18,4))) AS DOUBLE) AS revenue
FROM e WHERE event_type = 'purchase' GROUP BY 1
"""


def revenue_per_visitor(e: DataFrame) -> DataFrame:
    """Per day: distinct users, price total of all events, and their ratio.

    One aggregate replaces the join of two daily aggregates. The ratio is
    rounded to cents with halves away from zero, exactly. Sorted by day.
    """
    daily = e.where(F.col("event_time").isNotNull()).groupBy(day_of().alias("day")).agg(
        F.count_distinct("user_id").alias("daily_visitor"),
        exact_sum().alias("_units"),
    )
    return daily.select(
        "day",
        "daily_visitor",
        units_to_amount("_units").alias("sum_of_revenue"),
        rounded_ratio("_units", "daily_visitor").alias("rpv"),
    ).orderBy("day")


# Written in its join form, so the single-aggregate rewrite above is tested.
REVENUE_PER_VISITOR_SQL = f"""
WITH {CLEAN_CTE},
v AS (SELECT CAST(t AS DATE) AS day, count(DISTINCT user_id) AS daily_visitor FROM e GROUP BY 1),
r AS (SELECT CAST(t AS DATE) AS day, sum(CAST(price AS DECIMAL(18,4))) AS rev FROM e GROUP BY 1)
SELECT v.day, v.daily_visitor, CAST(r.rev AS DOUBLE) AS sum_of_revenue,
       CASE WHEN v.daily_visitor = 0 OR r.rev IS NULL THEN NULL
            ELSE sign(r.rev) * ((2 * CAST(abs(r.rev) * 10000 AS HUGEINT) + 100 * v.daily_visitor)
                                // (200 * v.daily_visitor)) / 100.0 END::DOUBLE AS rpv
FROM v JOIN r ON v.day = r.day ORDER BY v.day
"""


def product_pairs(e: DataFrame) -> DataFrame:
    """Every pair of products bought in the same session, with session counts.

    Baskets are the distinct purchased products of a session.
    """
    return baskets.session_pairs(e, "purchase")


PRODUCT_PAIR_COUNTS_SQL = f"""
WITH {CLEAN_CTE},
b AS (SELECT DISTINCT user_session, product_id FROM e
      WHERE event_type = 'purchase' AND product_id IS NOT NULL)
SELECT b1.product_id AS first_pid, b2.product_id AS second_pid, count(*) AS cnt
FROM b b1 JOIN b b2 ON b1.user_session = b2.user_session AND b1.product_id > b2.product_id
GROUP BY 1, 2
"""


def top10_products_by_affinity(e: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product pairs bought together in the most sessions.

    Ties go to the smaller ids, so the result is fixed.
    """
    return product_pairs(e).orderBy(
        F.desc("cnt"), F.asc("first_pid"), F.asc("second_pid")
    ).limit(k)


TOP10_PRODUCTS_BY_AFFINITY_SQL = f"""
WITH pairs AS ({PRODUCT_PAIR_COUNTS_SQL})
SELECT * FROM pairs ORDER BY cnt DESC, first_pid, second_pid LIMIT 10
"""

