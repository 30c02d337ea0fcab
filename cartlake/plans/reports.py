"""Engagement, conversion and revenue reports over the cleaned events.

Every function takes the cleaned warehouse events and returns one report.
Patterns used for scale:

* Per-entity flags first, counts second: a report of distinct users per day
  and type groups by (day, user) once and then counts flags, instead of one
  distinct aggregate per type.
* Money is summed exactly as fixed-point integers (``functions.columns``).
* Per-user and per-session ordering goes through ``operators.sequences``,
  which splits one hot user or session across tasks.

The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.columns import (
    brand_key,
    count_type,
    day_of,
    exact_sum,
    is_type,
    month_start,
    price_units,
    rounded_ratio,
    safe_ratio,
    seconds_between,
    units_to_amount,
    week_start,
)
from cartlake.operators.ranking import count_above, count_below
from cartlake.plans.metrics import CLEAN_CTE

PURCHASE = "purchase"


def _timed(e: DataFrame) -> DataFrame:
    return e.where(F.col("event_time").isNotNull())


def _user_timed(e: DataFrame) -> DataFrame:
    return e.where(F.col("event_time").isNotNull() & F.col("user_id").isNotNull())


def _purchases(e: DataFrame) -> DataFrame:
    return e.where(is_type(PURCHASE))


def _amount_or_zero(units: str | F.Column) -> F.Column:
    return units_to_amount(F.coalesce(units, F.lit(0)))


# --- daily conversion ----------------------------------------------------------


def daily_conversion_funnel(e: DataFrame) -> DataFrame:
    """Per day, users who viewed, carted and bought, and the shares of viewers."""
    per_user = _user_timed(e).groupBy(day_of().alias("day"), "user_id").agg(
        F.max(is_type("view").cast("int")).alias("v"),
        F.max(is_type("cart").cast("int")).alias("c"),
        F.max(is_type(PURCHASE).cast("int")).alias("p"),
    )
    daily = per_user.groupBy("day").agg(
        F.sum("v").cast("long").alias("viewers"),
        F.sum("c").cast("long").alias("carters"),
        F.sum("p").cast("long").alias("buyers"),
    )
    return daily.select(
        "day", "viewers", "carters", "buyers",
        safe_ratio("carters", "viewers").alias("cart_rate"),
        safe_ratio("buyers", "viewers").alias("purchase_rate"),
    )


DAILY_CONVERSION_FUNNEL_SQL = f"""
WITH {CLEAN_CTE},
d AS (SELECT CAST(t AS DATE) AS day,
        count(DISTINCT user_id) FILTER (WHERE event_type = 'view') AS viewers,
        count(DISTINCT user_id) FILTER (WHERE event_type = 'cart') AS carters,
        count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers
      FROM e WHERE t IS NOT NULL AND user_id IS NOT NULL GROUP BY 1)
SELECT day, viewers, carters, buyers,
  CASE WHEN viewers = 0 THEN NULL ELSE carters / viewers END::DOUBLE AS cart_rate,
  CASE WHEN viewers = 0 THEN NULL ELSE buyers / viewers END::DOUBLE AS purchase_rate
FROM d
"""


# --- sessions ------------------------------------------------------------------


def _session_flags(e: DataFrame) -> DataFrame:
    return e.groupBy("user_session").agg(
        F.min("event_time").alias("start"),
        F.max(is_type("cart").cast("int")).alias("has_cart"),
        F.max(is_type(PURCHASE).cast("int")).alias("has_purchase"),
    )


def session_conversion_rate_monthly(e: DataFrame) -> DataFrame:
    """Share of sessions with a purchase, by the month the session starts."""
    s = _session_flags(e).where(F.col("start").isNotNull())
    out = s.groupBy(month_start("start").alias("month")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("has_purchase").cast("long").alias("buying_sessions"),
    )
    return out.withColumn("conversion_rate", safe_ratio("buying_sessions", "sessions"))


SESSION_CONVERSION_RATE_MONTHLY_SQL = f"""
WITH {CLEAN_CTE},
s AS (SELECT user_session, min(t) AS start, bool_or(event_type = 'purchase') AS buys
      FROM e GROUP BY 1)
SELECT CAST(date_trunc('month', start) AS DATE) AS month, count(*) AS sessions,
       count(*) FILTER (WHERE buys) AS buying_sessions,
       (count(*) FILTER (WHERE buys) / count(*))::DOUBLE AS conversion_rate
FROM s WHERE start IS NOT NULL GROUP BY 1
"""


def cart_abandonment_daily(e: DataFrame) -> DataFrame:
    """Sessions that carted but bought nothing, by session start day."""
    s = _session_flags(e).where(F.col("start").isNotNull() & (F.col("has_cart") == 1))
    out = s.groupBy(day_of("start").alias("day")).agg(
        F.count(F.lit(1)).alias("carting_sessions"),
        F.count_if(F.col("has_purchase") == 0).alias("abandoned"),
    )
    return out.withColumn("abandonment_rate", safe_ratio("abandoned", "carting_sessions"))


CART_ABANDONMENT_DAILY_SQL = f"""
WITH {CLEAN_CTE},
s AS (SELECT user_session, min(t) AS start, bool_or(event_type = 'cart') AS carts,
             bool_or(event_type = 'purchase') AS buys
      FROM e GROUP BY 1)
SELECT CAST(start AS DATE) AS day, count(*) AS carting_sessions,
       count(*) FILTER (WHERE NOT buys) AS abandoned,
       (count(*) FILTER (WHERE NOT buys) / count(*))::DOUBLE AS abandonment_rate
FROM s WHERE start IS NOT NULL AND carts GROUP BY 1
"""


def true_bounce_rate(e: DataFrame) -> DataFrame:
    """Share of sessions holding one distinct event, by session start day.

    A session bounces when its smallest and largest whole row are equal, so
    repeated copies of one event still bounce. One aggregate per session.
    """
    whole = F.struct(*[F.col(c) for c in e.columns])
    s = _timed(e).groupBy("user_session").agg(
        F.min("event_time").alias("start"),
        F.min(whole).alias("lo"),
        F.max(whole).alias("hi"),
    )
    out = s.groupBy(day_of("start").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("lo") == F.col("hi")).alias("bounces"),
    )
    return out.withColumn("bounce_rate", safe_ratio("bounces", "sessions"))


TRUE_BOUNCE_RATE_SQL = f"""
WITH {CLEAN_CTE},
r AS (SELECT DISTINCT event_time, event_type, product_id, category_id, category_code, brand,
             price, user_id, user_session, source_month, t FROM e WHERE t IS NOT NULL),
s AS (SELECT user_session, min(t) AS start, count(*) AS distinct_events FROM r GROUP BY 1)
SELECT CAST(start AS DATE) AS day, count(*) AS sessions,
       count(*) FILTER (WHERE distinct_events = 1) AS bounces,
       (count(*) FILTER (WHERE distinct_events = 1) / count(*))::DOUBLE AS bounce_rate
FROM s GROUP BY 1
"""


def sessions_by_end_date(e: DataFrame) -> DataFrame:
    """Sessions counted by the UTC date of their latest event."""
    s = _timed(e).groupBy("user_session").agg(F.max("event_time").alias("end"))
    return s.groupBy(day_of("end").alias("end_day")).agg(F.count(F.lit(1)).alias("sessions"))


SESSIONS_BY_END_DATE_SQL = f"""
WITH {CLEAN_CTE},
s AS (SELECT user_session, max(t) AS last_t FROM e WHERE t IS NOT NULL GROUP BY 1)
SELECT CAST(last_t AS DATE) AS end_day, count(*) AS sessions FROM s GROUP BY 1
"""


def session_summary(e: DataFrame) -> DataFrame:
    """One row per session: span, event mix, purchases, revenue, products."""
    s = e.groupBy("user_session").agg(
        F.min("user_id").alias("user_id"),
        F.count_distinct("user_id").alias("users"),
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        count_type("view").alias("views"),
        count_type("cart").alias("carts"),
        count_type("remove_from_cart").alias("removes"),
        count_type(PURCHASE).alias("purchases"),
        F.sum(F.when(is_type(PURCHASE), price_units())).alias("_units"),
        F.count_distinct("product_id").alias("products"),
    )
    return s.select(
        "user_session", "user_id", "users", "session_start", "session_end",
        seconds_between("session_start", "session_end").alias("duration_s"),
        "events", "views", "carts", "removes", "purchases",
        _amount_or_zero("_units").alias("revenue"),
        "products",
    )


SESSION_SUMMARY_SQL = f"""
WITH {CLEAN_CTE}
SELECT user_session, min(user_id) AS user_id, count(DISTINCT user_id) AS users,
  min(event_time) AS session_start, max(event_time) AS session_end,
  CAST(epoch(max(event_time)) - epoch(min(event_time)) AS BIGINT) AS duration_s,
  count(*) AS events,
  count(*) FILTER (WHERE event_type = 'view') AS views,
  count(*) FILTER (WHERE event_type = 'cart') AS carts,
  count(*) FILTER (WHERE event_type = 'remove_from_cart') AS removes,
  count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
  coalesce(sum(CAST(price AS DECIMAL(18,4))) FILTER (WHERE event_type = 'purchase'), 0)::DOUBLE AS revenue,
  count(DISTINCT product_id) AS products
FROM e GROUP BY 1
"""


# --- orders and revenue ----------------------------------------------------------


def average_purchase_value(e: DataFrame) -> DataFrame:
    """Per month: revenue, orders (sessions with purchases), buyers and averages."""
    p = _timed(_purchases(e))
    m = p.groupBy(month_start().alias("month")).agg(
        exact_sum().alias("_units"),
        F.count_distinct("user_session").alias("orders"),
        F.count_distinct("user_id").alias("buyers"),
    )
    return m.select(
        "month",
        units_to_amount("_units").alias("revenue"),
        "orders",
        "buyers",
        rounded_ratio("_units", "orders").alias("avg_order_value"),
        rounded_ratio("_units", "buyers").alias("revenue_per_buyer"),
    )


def _sql_round_ratio(units: str, n: str) -> str:
    return (
        f"CASE WHEN {n} = 0 OR {units} IS NULL THEN NULL ELSE sign({units}) * "
        f"((2 * CAST(abs({units}) * 10000 AS HUGEINT) + 100 * {n}) // (200 * {n})) / 100.0 END::DOUBLE"
    )


AVERAGE_PURCHASE_VALUE_SQL = f"""
WITH {CLEAN_CTE},
m AS (SELECT CAST(date_trunc('month', t) AS DATE) AS month,
        sum(CAST(price AS DECIMAL(18,4))) AS rev, count(DISTINCT user_session) AS orders,
        count(DISTINCT user_id) AS buyers
      FROM e WHERE event_type = 'purchase' AND t IS NOT NULL GROUP BY 1)
SELECT month, rev::DOUBLE AS revenue, orders, buyers,
  {_sql_round_ratio('rev', 'orders')} AS avg_order_value,
  {_sql_round_ratio('rev', 'buyers')} AS revenue_per_buyer
FROM m
"""


def purchase_revenue_per_visitor(e: DataFrame) -> DataFrame:
    """Per day: distinct visitors, purchase revenue (0 if none) and their ratio."""
    d = _timed(e).groupBy(day_of().alias("day")).agg(
        F.count_distinct("user_id").alias("daily_visitor"),
        F.coalesce(F.sum(F.when(is_type(PURCHASE), price_units())), F.lit(0)).alias("_units"),
    )
    return d.select(
        "day", "daily_visitor",
        units_to_amount("_units").alias("sum_of_revenue"),
        rounded_ratio("_units", "daily_visitor").alias("rpv"),
    ).orderBy("day")


PURCHASE_REVENUE_PER_VISITOR_SQL = f"""
WITH {CLEAN_CTE},
d AS (SELECT CAST(t AS DATE) AS day, count(DISTINCT user_id) AS daily_visitor,
        coalesce(sum(CAST(price AS DECIMAL(18,4))) FILTER (WHERE event_type = 'purchase'), 0) AS rev
      FROM e WHERE t IS NOT NULL GROUP BY 1)
SELECT day, daily_visitor, rev::DOUBLE AS sum_of_revenue,
  {_sql_round_ratio('rev', 'daily_visitor')} AS rpv
FROM d ORDER BY day
"""


def cumulative_daily_revenue(e: DataFrame) -> DataFrame:
    """Purchase revenue per day with month-to-date and all-time running totals.

    The running windows run over the daily table, one row per calendar day.
    """
    d = _timed(_purchases(e)).groupBy(day_of().alias("day")).agg(
        F.coalesce(exact_sum(), F.lit(0)).alias("_units")
    )
    upto = Window.unboundedPreceding, Window.currentRow
    mtd = Window.partitionBy(F.trunc("day", "month")).orderBy("day").rowsBetween(*upto)
    alltime = Window.orderBy("day").rowsBetween(*upto)
    return d.select(
        "day",
        units_to_amount("_units").alias("revenue"),
        units_to_amount(F.sum("_units").over(mtd)).alias("month_to_date"),
        units_to_amount(F.sum("_units").over(alltime)).alias("running_total"),
    )


CUMULATIVE_DAILY_REVENUE_SQL = f"""
WITH {CLEAN_CTE},
d AS (SELECT CAST(t AS DATE) AS day, coalesce(sum(CAST(price AS DECIMAL(18,4))), 0) AS rev
      FROM e WHERE event_type = 'purchase' AND t IS NOT NULL GROUP BY 1)
SELECT day, rev::DOUBLE AS revenue,
  (sum(rev) OVER (PARTITION BY date_trunc('month', day) ORDER BY day))::DOUBLE AS month_to_date,
  (sum(rev) OVER (ORDER BY day))::DOUBLE AS running_total
FROM d
"""


# --- products, brands, categories ---------------------------------------------------


def product_funnel(e: DataFrame) -> DataFrame:
    """Per product: counts by type, distinct viewers and buyers, revenue."""
    per_user = e.where(F.col("product_id").isNotNull()).groupBy("product_id", "user_id").agg(
        count_type("view").alias("v"),
        count_type("cart").alias("c"),
        count_type("remove_from_cart").alias("r"),
        count_type(PURCHASE).alias("p"),
        F.sum(F.when(is_type(PURCHASE), price_units())).alias("u"),
    )
    known = F.col("user_id").isNotNull()
    out = per_user.groupBy("product_id").agg(
        F.sum("v").cast("long").alias("views"),
        F.sum("c").cast("long").alias("carts"),
        F.sum("r").cast("long").alias("removes"),
        F.sum("p").cast("long").alias("purchases"),
        F.count_if(known & (F.col("v") > 0)).alias("viewers"),
        F.count_if(known & (F.col("p") > 0)).alias("buyers"),
        F.sum("u").alias("_units"),
    )
    return out.select(
        "product_id", "views", "carts", "removes", "purchases", "viewers", "buyers",
        _amount_or_zero("_units").alias("revenue"),
        safe_ratio("purchases", "views").alias("view_to_purchase"),
    )


PRODUCT_FUNNEL_SQL = f"""
WITH {CLEAN_CTE}
SELECT product_id,
  count(*) FILTER (WHERE event_type = 'view') AS views,
  count(*) FILTER (WHERE event_type = 'cart') AS carts,
  count(*) FILTER (WHERE event_type = 'remove_from_cart') AS removes,
  count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
  count(DISTINCT user_id) FILTER (WHERE event_type = 'view') AS viewers,
  count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers,
  coalesce(sum(CAST(price AS DECIMAL(18,4))) FILTER (WHERE event_type = 'purchase'), 0)::DOUBLE AS revenue,
  CASE WHEN count(*) FILTER (WHERE event_type = 'view') = 0 THEN NULL
       ELSE count(*) FILTER (WHERE event_type = 'purchase') / count(*) FILTER (WHERE event_type = 'view')
  END::DOUBLE AS view_to_purchase
FROM e WHERE product_id IS NOT NULL GROUP BY 1
"""


def brand_monthly_revenue(e: DataFrame) -> DataFrame:
    """Purchases, buyers and revenue per month and brand, spellings merged."""
    p = _timed(_purchases(e))
    m = p.groupBy(month_start().alias("month"), brand_key().alias("brand")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("user_id").alias("buyers"),
        exact_sum().alias("_units"),
    )
    return m.select("month", "brand", "purchases", "buyers",
                    units_to_amount("_units").alias("revenue"))


BRAND_MONTHLY_REVENUE_SQL = f"""
WITH {CLEAN_CTE}
SELECT CAST(date_trunc('month', t) AS DATE) AS month, lower(trim(brand)) AS brand,
  count(*) AS purchases, count(DISTINCT user_id) AS buyers,
  sum(CAST(price AS DECIMAL(18,4)))::DOUBLE AS revenue
FROM e WHERE event_type = 'purchase' AND t IS NOT NULL GROUP BY 1, 2
"""


def top_brands_by_buyers(e: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` brands bought by the most distinct users, with their revenue."""
    key = brand_key()
    p = _purchases(e).where(F.col("user_id").isNotNull()).withColumn("brand", key)
    p = p.where((F.col("brand") != "not defined") & (F.col("brand") != ""))
    b = p.groupBy("brand").agg(
        F.count_distinct("user_id").alias("buyers"), exact_sum().alias("_units")
    )
    top = b.orderBy(F.desc("buyers"), F.asc("brand")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("buyers"), F.asc("brand")))
    return top.select(
        rank.cast("int").alias("rank"), "brand", "buyers",
        units_to_amount("_units").alias("revenue"),
    )


TOP_BRANDS_BY_BUYERS_SQL = f"""
WITH {CLEAN_CTE},
b AS (SELECT lower(trim(brand)) AS brand, count(DISTINCT user_id) AS buyers,
        sum(CAST(price AS DECIMAL(18,4)))::DOUBLE AS revenue
      FROM e WHERE event_type = 'purchase' AND user_id IS NOT NULL
        AND lower(trim(brand)) NOT IN ('not defined', '') GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY buyers DESC, brand) AS INTEGER) AS rank, brand, buyers, revenue
FROM b ORDER BY buyers DESC, brand LIMIT 20
"""


def category_revenue_rollup(e: DataFrame, max_level: int = 3) -> DataFrame:
    """Purchase revenue rolled up the dotted category taxonomy.

    Each purchase counts once per level, from the top level down to its full
    code (at most ``max_level``). Missing or empty codes form level 0.
    """
    p = _purchases(e)
    segs = F.split(F.col("category_code"), r"\.")
    known = F.col("category_code").isNotNull() & (F.col("category_code") != "")
    levels = F.when(
        known, F.sequence(F.lit(1), F.least(F.size(segs), F.lit(max_level)))
    ).otherwise(F.array(F.lit(0)))
    x = p.select(price_units().alias("u"), segs.alias("segs"), F.explode(levels).alias("level"))
    x = x.withColumn(
        "path",
        F.when(F.col("level") > 0,
               F.array_join(F.slice("segs", F.lit(1), F.col("level")), ".")),
    )
    out = x.groupBy(F.col("level").cast("int").alias("level"), "path").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("u").alias("_units")
    )
    return out.select("level", "path", "purchases", units_to_amount("_units").alias("revenue"))


CATEGORY_REVENUE_ROLLUP_SQL = f"""
WITH {CLEAN_CTE},
p AS (SELECT CAST(price AS DECIMAL(18,4)) AS amt, category_code,
             string_split(category_code, '.') AS segs
      FROM e WHERE event_type = 'purchase'),
x AS (SELECT amt, 0 AS level, NULL::VARCHAR AS path FROM p
      WHERE category_code IS NULL OR category_code = ''
      UNION ALL
      SELECT amt, lvl AS level, array_to_string(segs[1:lvl], '.') AS path
      FROM p, range(1, least(len(segs), 3) + 1) r(lvl)
      WHERE category_code IS NOT NULL AND category_code <> '')
SELECT CAST(level AS INTEGER) AS level, path, count(*) AS purchases, sum(amt)::DOUBLE AS revenue
FROM x GROUP BY 1, 2
"""


def top_products_by_revenue_monthly(e: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the most purchase revenue in each month.

    The ranking window runs over the (month, product) aggregate, whose size
    is bounded by the catalog per month.
    """
    p = _timed(_purchases(e)).where(F.col("product_id").isNotNull())
    m = p.groupBy(month_start().alias("month"), "product_id").agg(
        F.coalesce(exact_sum(), F.lit(0)).alias("_units"),
        F.count(F.lit(1)).alias("purchases"),
    )
    w = Window.partitionBy("month").orderBy(F.desc("_units"), F.asc("product_id"))
    ranked = m.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("month", "rank", "product_id",
                         units_to_amount("_units").alias("revenue"), "purchases")


TOP_PRODUCTS_BY_REVENUE_MONTHLY_SQL = f"""
WITH {CLEAN_CTE},
m AS (SELECT CAST(date_trunc('month', t) AS DATE) AS month, product_id,
        coalesce(sum(CAST(price AS DECIMAL(18,4))), 0) AS rev, count(*) AS purchases
      FROM e WHERE event_type = 'purchase' AND t IS NOT NULL AND product_id IS NOT NULL
      GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY rev DESC, product_id) AS rk FROM m)
SELECT month, CAST(rk AS INTEGER) AS rank, product_id, rev::DOUBLE AS revenue, purchases
FROM r WHERE rk <= 10
"""


def remove_from_cart_rate(e: DataFrame) -> DataFrame:
    """Per category: cart and removal rows and the share removed again."""
    c = e.groupBy("category_id").agg(
        F.min("category_code").alias("category_code"),
        count_type("cart").alias("carts"),
        count_type("remove_from_cart").alias("removes"),
    )
    c = c.where((F.col("carts") + F.col("removes")) > 0)
    return c.withColumn("remove_rate", safe_ratio("removes", "carts"))


REMOVE_FROM_CART_RATE_SQL = f"""
WITH {CLEAN_CTE},
c AS (SELECT category_id, min(category_code) AS category_code,
        count(*) FILTER (WHERE event_type = 'cart') AS carts,
        count(*) FILTER (WHERE event_type = 'remove_from_cart') AS removes
      FROM e GROUP BY 1)
SELECT category_id, category_code, carts, removes,
  CASE WHEN carts = 0 THEN NULL ELSE removes / carts END::DOUBLE AS remove_rate
FROM c WHERE carts + removes > 0
"""


# --- users -------------------------------------------------------------------------


def daily_new_users_dated(e: DataFrame) -> DataFrame:
    """New users per calendar date of their first event, years kept apart."""
    first = _user_timed(e).groupBy("user_id").agg(F.min("event_time").alias("first"))
    return first.groupBy(day_of("first").alias("first_day")).agg(
        F.count(F.lit(1)).alias("new_users")
    )


DAILY_NEW_USERS_DATED_SQL = f"""
WITH {CLEAN_CTE},
f AS (SELECT user_id, min(t) AS first_t FROM e
      WHERE user_id IS NOT NULL AND t IS NOT NULL GROUP BY 1)
SELECT CAST(first_t AS DATE) AS first_day, count(*) AS new_users FROM f GROUP BY 1
"""


def user_activity_profile(e: DataFrame) -> DataFrame:
    """Per user: first and last activity, sessions, days, events by type, revenue."""
    u = e.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count_distinct("user_session").alias("sessions"),
        F.count_distinct(day_of()).alias("active_days"),
        F.count(F.lit(1)).alias("events"),
        count_type("view").alias("views"),
        count_type("cart").alias("carts"),
        count_type(PURCHASE).alias("purchases"),
        F.count_distinct(F.when(is_type(PURCHASE), F.col("user_session"))).alias("purchase_sessions"),
        F.sum(F.when(is_type(PURCHASE), price_units())).alias("_units"),
    )
    return u.select(
        "user_id", "first_seen", "last_seen", "sessions", "active_days", "events",
        "views", "carts", "purchases", "purchase_sessions",
        _amount_or_zero("_units").alias("revenue"),
    )


USER_ACTIVITY_PROFILE_SQL = f"""
WITH {CLEAN_CTE}
SELECT user_id, min(event_time) AS first_seen, max(event_time) AS last_seen,
  count(DISTINCT user_session) AS sessions, count(DISTINCT CAST(t AS DATE)) AS active_days,
  count(*) AS events,
  count(*) FILTER (WHERE event_type = 'view') AS views,
  count(*) FILTER (WHERE event_type = 'cart') AS carts,
  count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
  count(DISTINCT user_session) FILTER (WHERE event_type = 'purchase') AS purchase_sessions,
  coalesce(sum(CAST(price AS DECIMAL(18,4))) FILTER (WHERE event_type = 'purchase'), 0)::DOUBLE AS revenue
FROM e WHERE user_id IS NOT NULL GROUP BY 1
"""


def weekly_active_users(e: DataFrame) -> DataFrame:
    """Distinct users, buyers and sessions per ISO week (Monday start)."""
    return _user_timed(e).groupBy(week_start().alias("week_start")).agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct(F.when(is_type(PURCHASE), F.col("user_id"))).alias("buyers"),
        F.count_distinct("user_session").alias("sessions"),
    )


WEEKLY_ACTIVE_USERS_SQL = f"""
WITH {CLEAN_CTE}
SELECT CAST(date_trunc('week', t) AS DATE) AS week_start, count(DISTINCT user_id) AS users,
  count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers,
  count(DISTINCT user_session) AS sessions
FROM e WHERE user_id IS NOT NULL AND t IS NOT NULL GROUP BY 1
"""


def hourly_weekday_traffic(e: DataFrame) -> DataFrame:
    """Events, sessions, users and purchases by ISO weekday and UTC hour."""
    return _timed(e).groupBy(
        (F.weekday("event_time") + 1).cast("int").alias("weekday"),
        F.hour("event_time").cast("int").alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_session").alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        count_type(PURCHASE).alias("purchases"),
    )


HOURLY_WEEKDAY_TRAFFIC_SQL = f"""
WITH {CLEAN_CTE}
SELECT CAST(isodow(t) AS INTEGER) AS weekday, CAST(hour(t) AS INTEGER) AS hour, count(*) AS events,
  count(DISTINCT user_session) AS sessions, count(DISTINCT user_id) AS users,
  count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM e WHERE t IS NOT NULL GROUP BY 1, 2
"""


def repeat_purchase_rate_monthly(e: DataFrame) -> DataFrame:
    """Per month: buyers, those who bought in an earlier month, and their share."""
    um = (
        _user_timed(_purchases(e))
        .select("user_id", month_start().alias("month"))
        .distinct()
    )
    first = F.min("month").over(Window.partitionBy("user_id"))
    um = um.withColumn("first_month", first)
    out = um.groupBy("month").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("month") > F.col("first_month")).alias("repeat_buyers"),
    )
    return out.withColumn("repeat_rate", safe_ratio("repeat_buyers", "buyers"))


REPEAT_PURCHASE_RATE_MONTHLY_SQL = f"""
WITH {CLEAN_CTE},
um AS (SELECT DISTINCT user_id, CAST(date_trunc('month', t) AS DATE) AS month FROM e
       WHERE event_type = 'purchase' AND user_id IS NOT NULL AND t IS NOT NULL),
f AS (SELECT *, min(month) OVER (PARTITION BY user_id) AS first_month FROM um)
SELECT month, count(*) AS buyers, count(*) FILTER (WHERE month > first_month) AS repeat_buyers,
  (count(*) FILTER (WHERE month > first_month) / count(*))::DOUBLE AS repeat_rate
FROM f GROUP BY 1
"""


def monthly_retention_cohorts(e: DataFrame) -> DataFrame:
    """Of the users first seen in a month, how many are active k months later.

    Works on the distinct (user, month) table, at most one row per user and
    calendar month, so the per-user window stays small even for hot users.
    """
    um = _user_timed(e).select("user_id", month_start().alias("month")).distinct()
    um = um.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    um = um.withColumn(
        "month_offset", F.months_between("month", "cohort_month").cast("int")
    )
    c = um.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_users"))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_users"))).over(
        Window.partitionBy("cohort_month")
    )
    c = c.withColumn("cohort_size", size)
    return c.select(
        "cohort_month", "month_offset", "cohort_size", "active_users",
        safe_ratio("active_users", "cohort_size").alias("retention"),
    )


MONTHLY_RETENTION_COHORTS_SQL = f"""
WITH {CLEAN_CTE},
um AS (SELECT DISTINCT user_id, CAST(date_trunc('month', t) AS DATE) AS month FROM e
       WHERE user_id IS NOT NULL AND t IS NOT NULL),
c AS (SELECT *, min(month) OVER (PARTITION BY user_id) AS cohort_month FROM um),
g AS (SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS month_offset,
        count(*) AS active_users FROM c GROUP BY 1, 2)
SELECT cohort_month, month_offset,
  max(active_users) FILTER (WHERE month_offset = 0) OVER (PARTITION BY cohort_month) AS cohort_size,
  active_users,
  (active_users / max(active_users) FILTER (WHERE month_offset = 0) OVER (PARTITION BY cohort_month))::DOUBLE AS retention
FROM g
"""


def time_to_first_purchase(e: DataFrame) -> DataFrame:
    """Per buyer: time and events from first visit to first purchase.

    A per-user aggregate finds the first purchase; joining it back to the
    rows lets a second aggregate count what came before. The join is on the
    user, so adaptive execution splits a hot user's partition.
    """
    rows = _user_timed(e)
    firsts = rows.groupBy("user_id").agg(
        F.min("event_time").alias("first_seen"),
        F.min(F.when(is_type(PURCHASE), F.col("event_time"))).alias("first_purchase"),
    ).where(F.col("first_purchase").isNotNull())
    before = rows.select("user_id", "event_time", "user_session").join(firsts, "user_id")
    early = F.col("event_time") < F.col("first_purchase")
    out = before.groupBy("user_id", "first_seen", "first_purchase").agg(
        F.count_if(early).alias("events_before"),
        F.count_distinct(F.when(early, F.col("user_session"))).alias("sessions_before"),
    )
    return out.select(
        "user_id", "first_seen", "first_purchase",
        seconds_between("first_seen", "first_purchase").alias("seconds_to_first_purchase"),
        "events_before", "sessions_before",
    )


TIME_TO_FIRST_PURCHASE_SQL = f"""
WITH {CLEAN_CTE},
r AS (SELECT * FROM e WHERE user_id IS NOT NULL AND t IS NOT NULL),
f AS (SELECT user_id, min(event_time) AS first_seen,
        min(event_time) FILTER (WHERE event_type = 'purchase') AS first_purchase
      FROM r GROUP BY 1)
SELECT f.user_id, f.first_seen, f.first_purchase,
  CAST(epoch(f.first_purchase) - epoch(f.first_seen) AS BIGINT) AS seconds_to_first_purchase,
  count(*) FILTER (WHERE r.event_time < f.first_purchase) AS events_before,
  count(DISTINCT r.user_session) FILTER (WHERE r.event_time < f.first_purchase) AS sessions_before
FROM f JOIN r ON r.user_id = f.user_id
WHERE f.first_purchase IS NOT NULL
GROUP BY 1, 2, 3
"""


def rolling_active_users(e: DataFrame) -> DataFrame:
    """Daily, 7-day and 28-day distinct users for every day with activity.

    A user's window counts for day D come from their latest active day on or
    before D. So each active day d covers the days from d up to the day
    before the user's next active day, at most 28 of them, and every
    (user, day) pair is produced exactly once: no distinct count over a
    sliding frame and no deduplication. The window that finds the next
    active day runs over distinct (user, day) rows, at most one per calendar
    day per user, however active the user is.
    """
    ud = _user_timed(e).select("user_id", day_of().alias("d")).distinct()
    days = ud.select(F.col("d").alias("day")).distinct()
    ud = ud.withColumn("next_d", F.lead("d").over(Window.partitionBy("user_id").orderBy("d")))
    span = F.least(F.lit(27), F.coalesce(F.datediff("next_d", "d") - 1, F.lit(27)))
    covered = ud.select("d", F.explode(F.sequence(F.lit(0), span)).alias("lag")).select(
        "lag", F.date_add("d", F.col("lag")).alias("day")
    )
    covered = covered.join(days, "day", "left_semi")
    out = covered.groupBy("day").agg(
        F.count_if(F.col("lag") == 0).alias("dau"),
        F.count_if(F.col("lag") < 7).alias("wau"),
        F.count(F.lit(1)).alias("mau"),
    )
    return out.withColumn("stickiness", safe_ratio("dau", "mau"))


ROLLING_ACTIVE_USERS_SQL = f"""
WITH {CLEAN_CTE},
ud AS (SELECT DISTINCT user_id, CAST(t AS DATE) AS d FROM e WHERE user_id IS NOT NULL AND t IS NOT NULL),
days AS (SELECT DISTINCT d AS day FROM ud)
SELECT day,
  (SELECT count(DISTINCT user_id) FROM ud WHERE ud.d = days.day) AS dau,
  (SELECT count(DISTINCT user_id) FROM ud WHERE ud.d BETWEEN days.day - 6 AND days.day) AS wau,
  (SELECT count(DISTINCT user_id) FROM ud WHERE ud.d BETWEEN days.day - 27 AND days.day) AS mau,
  ((SELECT count(DISTINCT user_id) FROM ud WHERE ud.d = days.day) /
   (SELECT count(DISTINCT user_id) FROM ud WHERE ud.d BETWEEN days.day - 27 AND days.day))::DOUBLE AS stickiness
FROM days
"""


def rfm_scores(e: DataFrame, reference_date: str = "2025-01-01") -> DataFrame:
    """Recency, frequency and monetary value of every buyer, scored 1 to 5.

    A score is 1 + floor(5 * share of buyers strictly worse), so ties share a
    score. The counts of buyers above or below each value come from a
    distributed prefix sum (``operators.ranking``), not a global sort.
    """
    p = _user_timed(_purchases(e))
    b = p.groupBy("user_id").agg(
        F.max("event_time").alias("last"),
        F.count_distinct("user_session").alias("frequency"),
        exact_sum().alias("_units"),
    ).select(
        "user_id",
        F.datediff(F.lit(reference_date).cast("date"), day_of("last")).cast("int").alias("recency_days"),
        "frequency",
        "_units",
    )
    b = count_above(b, "recency_days", "_r")
    b = count_below(b, "frequency", "_f")
    b = count_below(b, "_units", "_m")
    # The buyer count is a one-row aggregate, joined on a constant key.
    total = b.groupBy().agg(F.count(F.lit(1)).alias("_n")).withColumn("_k", F.lit(1))
    b = b.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")

    def score(c: str) -> F.Column:
        return (F.lit(1) + F.floor(F.lit(5) * F.col(c) / F.col("_n"))).cast("int")

    return b.select(
        "user_id", "recency_days", "frequency",
        units_to_amount("_units").alias("monetary"),
        score("_r").alias("r_score"), score("_f").alias("f_score"), score("_m").alias("m_score"),
    )


RFM_SCORES_SQL = f"""
WITH {CLEAN_CTE},
b AS (SELECT user_id, CAST(DATE '2025-01-01' - CAST(max(t) AS DATE) AS INTEGER) AS recency_days,
        count(DISTINCT user_session) AS frequency, sum(CAST(price AS DECIMAL(18,4))) AS m
      FROM e WHERE event_type = 'purchase' AND user_id IS NOT NULL AND t IS NOT NULL GROUP BY 1),
n AS (SELECT count(*) AS n FROM b)
SELECT user_id, recency_days, frequency, m::DOUBLE AS monetary,
  CAST(1 + floor(5 * (SELECT count(*) FROM b b2 WHERE b2.recency_days > b.recency_days) / n) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (SELECT count(*) FROM b b2 WHERE b2.frequency < b.frequency) / n) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (SELECT count(*) FROM b b2 WHERE b2.m < b.m) / n) AS INTEGER) AS m_score
FROM b, n
"""


def cart_to_purchase_latency(e: DataFrame) -> DataFrame:
    """Seconds from a product's first cart to its first purchase at or after it, per session."""
    r = _timed(e).where(F.col("product_id").isNotNull())
    carts = r.where(is_type("cart")).groupBy("user_session", "product_id").agg(
        F.min("event_time").alias("cart_time")
    )
    buys = r.where(is_type(PURCHASE)).select(
        "user_session", "product_id", F.col("event_time").alias("t")
    )
    j = carts.join(buys, ["user_session", "product_id"]).where(F.col("t") >= F.col("cart_time"))
    out = j.groupBy("user_session", "product_id", "cart_time").agg(
        F.min("t").alias("purchase_time")
    )
    return out.select(
        "user_session", "product_id", "cart_time", "purchase_time",
        seconds_between("cart_time", "purchase_time").alias("latency_s"),
    )


CART_TO_PURCHASE_LATENCY_SQL = f"""
WITH {CLEAN_CTE},
r AS (SELECT * FROM e WHERE t IS NOT NULL AND product_id IS NOT NULL),
c AS (SELECT user_session, product_id, min(event_time) AS cart_time FROM r
      WHERE event_type = 'cart' GROUP BY 1, 2),
p AS (SELECT c.user_session, c.product_id, c.cart_time, min(r.event_time) AS purchase_time
      FROM c JOIN r ON r.user_session = c.user_session AND r.product_id = c.product_id
      WHERE r.event_type = 'purchase' AND r.event_time >= c.cart_time GROUP BY 1, 2, 3)
SELECT *, CAST(epoch(purchase_time) - epoch(cart_time) AS BIGINT) AS latency_s FROM p
"""


# --- headline metrics over time, and comparisons of groups -------------------------


def sessions_by_start_month_funnel(e: DataFrame) -> DataFrame:
    """Sessions that viewed, carted and bought, by the month the session starts.

    A session counts in each step it has a row of, whenever and in whatever
    order, so a rate can exceed 1.
    """
    s = e.groupBy("user_session").agg(
        F.min("event_time").alias("start"),
        *[F.max(is_type(t).cast("int")).alias(n) for n, t in (("viewed", "view"), ("carted", "cart"), ("bought", PURCHASE))],
    )
    out = s.where(F.col("start").isNotNull()).groupBy(month_start("start").alias("month")).agg(
        F.count(F.lit(1)).alias("sessions"), *[F.sum(c).cast("long").alias(c) for c in ("viewed", "carted", "bought")]
    )
    return out.withColumn("cart_rate", safe_ratio("carted", "viewed")).withColumn("purchase_rate", safe_ratio("bought", "viewed"))


SESSIONS_BY_START_MONTH_FUNNEL_SQL = f"""
WITH {CLEAN_CTE},
s AS (SELECT user_session, min(t) AS start, coalesce(bool_or(event_type = 'view'), false) AS v,
        coalesce(bool_or(event_type = 'cart'), false) AS c, coalesce(bool_or(event_type = 'purchase'), false) AS p
      FROM e GROUP BY 1),
m AS (SELECT CAST(date_trunc('month', start) AS DATE) AS month, count(*) AS sessions,
        count(*) FILTER (WHERE v) AS viewed, count(*) FILTER (WHERE c) AS carted, count(*) FILTER (WHERE p) AS bought
      FROM s WHERE start IS NOT NULL GROUP BY 1)
SELECT *, CASE WHEN viewed > 0 THEN carted::DOUBLE / viewed END AS cart_rate,
  CASE WHEN viewed > 0 THEN bought::DOUBLE / viewed END AS purchase_rate
FROM m
"""


def monthly_retention_rate(e: DataFrame) -> DataFrame:
    """Per month, the share of the preceding month's users who are active again."""
    active = _user_timed(e).select("user_id", month_start().alias("month")).distinct()
    both = (
        active.select("user_id", "month", F.lit(1).alias("now"), F.lit(0).alias("before"))
        .unionByName(active.select("user_id", F.add_months("month", 1).alias("month"), F.lit(0).alias("now"), F.lit(1).alias("before")))
        .groupBy("user_id", "month").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    )
    counts = both.groupBy("month").agg(F.sum(F.col("now") * F.col("before")).alias("kept"), F.sum("before").alias("users"))
    return counts.select("month", safe_ratio("kept", "users").alias("retention_rate"))


def monthly_kpi_changes(e: DataFrame) -> DataFrame:
    """Retention, conversion and average order value per month, each beside the month before.

    Every month from the first to the last event has a row for each metric; where
    a month has no value, its change and the next month's are null.
    """
    ends = _timed(e).agg(F.min(month_start()).alias("first"), F.max(month_start()).alias("last"))
    calendar = ends.where("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    metrics = {
        "retention_rate": monthly_retention_rate(e),
        "conversion_rate": session_conversion_rate_monthly(e),
        "avg_order_value": average_purchase_value(e),
    }
    for name, report in metrics.items():
        calendar = calendar.join(report.select("month", name), "month", "left")
    values = F.explode(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).alias("value")) for n in metrics]))
    before = F.lag("value").over(Window.partitionBy("metric").orderBy("month"))  # one row per month
    out = calendar.select("month", values.alias("m")).select("month", "m.*").withColumn("previous", before)
    out = out.withColumn("change", F.col("value") - F.col("previous"))
    return out.withColumn("change_rate", safe_ratio("change", "previous"))


MONTHLY_KPI_CHANGES_SQL = f"""
WITH {CLEAN_CTE},
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(t)), date_trunc('month', max(t)), INTERVAL 1 MONTH)) AS DATE) AS month FROM e),
active AS (SELECT DISTINCT user_id, CAST(date_trunc('month', t) AS DATE) AS month FROM e WHERE t IS NOT NULL AND user_id IS NOT NULL),
retention AS (
  SELECT m.month, (SELECT count(*) FROM active a WHERE a.month = m.month - INTERVAL 1 MONTH) AS users,
    (SELECT count(*) FROM active a JOIN active b USING (user_id)
     WHERE a.month = m.month - INTERVAL 1 MONTH AND b.month = m.month) AS kept
  FROM months m),
v AS (
  SELECT month, 'retention_rate' AS metric, CASE WHEN users > 0 THEN kept::DOUBLE / users END AS value FROM retention
  UNION ALL
  SELECT month, 'conversion_rate', conversion_rate FROM months LEFT JOIN ({SESSION_CONVERSION_RATE_MONTHLY_SQL}) USING (month)
  UNION ALL
  SELECT month, 'avg_order_value', avg_order_value FROM months LEFT JOIN ({AVERAGE_PURCHASE_VALUE_SQL}) USING (month)),
p AS (SELECT *, lag(value) OVER (PARTITION BY metric ORDER BY month) AS previous FROM v)
SELECT *, value - previous AS change, CASE WHEN previous <> 0 THEN (value - previous) / previous END AS change_rate
FROM p
"""


def feature_effect_test(e: DataFrame, treated: F.Column, launch: str = "2024-10-01") -> DataFrame:
    """What a feature does to conversion, revenue and visits of the users who have it.

    ``treated`` says whether a row's user has the feature. Users with a row from
    ``launch`` (UTC) on count once each. Returns, for each of the three metrics, both
    groups' sizes and means, the difference, its standard error and its 95% interval.
    """
    since = _user_timed(e).where(F.col("event_time") >= F.lit(launch).cast("timestamp"))
    visits = since.withColumn("treated", treated).groupBy("user_id", "treated", "user_session").agg(
        F.max(is_type(PURCHASE).cast("int")).alias("bought"), F.sum(F.when(is_type(PURCHASE), price_units())).alias("units")
    )
    users = visits.groupBy("user_id", "treated").agg(
        F.max("bought").cast("double").alias("conversion"),
        _amount_or_zero(F.sum("units")).alias("revenue"),
        F.count("user_session").cast("double").alias("sessions"),
    )
    rows = []
    for metric in ("conversion", "revenue", "sessions"):
        fields = [F.lit(metric).alias("metric")]
        for group, inside in (("control", ~F.col("treated")), ("treated", F.col("treated"))):
            value = F.when(inside, F.col(metric))
            fields += [F.count(value).alias(f"{group}_users"), F.avg(value).alias(f"{group}_mean"), F.var_samp(value).alias(f"{group}_variance")]
        rows.append(F.struct(*fields))
    m = users.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
    error = F.sqrt(F.col("control_variance") / F.col("control_users") + F.col("treated_variance") / F.col("treated_users"))
    both = (F.col("control_users") > 1) & (F.col("treated_users") > 1)
    m = m.withColumn("effect", F.col("treated_mean") - F.col("control_mean")).withColumn("std_error", F.when(both, error))
    return m.select(
        "metric", "control_users", "treated_users", "control_mean", "treated_mean", "effect", "std_error",
        (F.col("effect") - 1.96 * F.col("std_error")).alias("ci_low"),
        (F.col("effect") + 1.96 * F.col("std_error")).alias("ci_high"),
    )


# For a feature that users with an odd id have.
FEATURE_EFFECT_TEST_SQL = f"""
WITH {CLEAN_CTE},
u AS (SELECT user_id, user_id % 2 <> 0 AS treated, coalesce(max((event_type = 'purchase')::INT), 0)::DOUBLE AS conversion,
        coalesce(sum(CAST(price AS DECIMAL(18,4))) FILTER (WHERE event_type = 'purchase'), 0)::DOUBLE AS revenue,
        count(DISTINCT user_session)::DOUBLE AS sessions
      FROM e WHERE user_id IS NOT NULL AND t >= TIMESTAMP '2024-10-01' GROUP BY 1),
v AS (SELECT treated, unnest(['conversion', 'revenue', 'sessions']) AS metric, unnest([conversion, revenue, sessions]) AS value FROM u),
g AS (SELECT metric, count(*) FILTER (WHERE NOT treated) AS control_users, count(*) FILTER (WHERE treated) AS treated_users,
        avg(value) FILTER (WHERE NOT treated) AS control_mean, avg(value) FILTER (WHERE treated) AS treated_mean,
        var_samp(value) FILTER (WHERE NOT treated) AS cv, var_samp(value) FILTER (WHERE treated) AS tv
      FROM v GROUP BY 1),
s AS (SELECT *, treated_mean - control_mean AS effect, sqrt(cv / control_users + tv / treated_users) AS std_error FROM g)
SELECT metric, control_users, treated_users, control_mean, treated_mean, effect, std_error,
  effect - 1.96 * std_error AS ci_low, effect + 1.96 * std_error AS ci_high
FROM s
"""
