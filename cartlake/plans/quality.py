"""Data-quality reports on the lake as loaded, before any cleaning.

These read every lake row, repeats kept, because their job is to show what
the loads left behind: copies, missing values, rows filed under the wrong
month, rule breaks, brand spellings, catalog disagreements, price history
and crawler accounts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.columns import (
    BLANK,
    brand_key,
    day_of,
    is_type,
    month_start,
    price_units,
    safe_ratio,
    units_to_amount,
)
from cartlake.operators.cleaning import clean_events
from cartlake.operators.sequences import collapse_copies, hour_bucket, with_next_key
from cartlake.plans.metrics import CLEAN_CTE
from cartlake.schema import EVENT_COLUMNS, EVENT_FIELDS, EVENT_TYPES, TEXT_FIELDS


def _unpivot(df: DataFrame, keys: list[str], items: list[tuple[str, list[F.Column]]], names: list[str]) -> DataFrame:
    """Turn one wide row per key into one row per item (a ``stack``)."""
    rows = F.array(*[
        F.struct(F.lit(label).alias(names[0]), *[c.alias(n) for c, n in zip(cols, names[1:])])
        for label, cols in items
    ])
    return df.select(*keys, F.explode(rows).alias("_r")).select(*keys, "_r.*")


# --- repeats -----------------------------------------------------------------


def exact_event_dedup(events: DataFrame) -> DataFrame:
    """Each distinct lake row once; nulls equal nulls, text compared exactly."""
    return events.select(*EVENT_COLUMNS).distinct()


EXACT_EVENT_DEDUP_SQL = "SELECT DISTINCT * FROM shop_events"


def duplicate_event_report(events: DataFrame) -> DataFrame:
    """Per lake month: rows, distinct rows, repeated rows and the most copies of one event."""
    copies = collapse_copies(events, EVENT_COLUMNS)
    out = copies.groupBy("source_month").agg(
        F.sum("copies").cast("long").alias("rows_total"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max("copies").cast("long").alias("max_copies"),
    )
    return out.select(
        "source_month", "rows_total", "distinct_rows",
        (F.col("rows_total") - F.col("distinct_rows")).alias("repeated_rows"),
        "max_copies",
    )


DUPLICATE_EVENT_REPORT_SQL = """
WITH c AS (SELECT source_month, count(*) AS copies FROM shop_events
           GROUP BY event_time, event_type, product_id, category_id, category_code, brand,
                    price, user_id, user_session, source_month)
SELECT source_month, sum(copies)::BIGINT AS rows_total, count(*) AS distinct_rows,
  (sum(copies) - count(*))::BIGINT AS repeated_rows, max(copies) AS max_copies
FROM c GROUP BY 1
"""


# --- missing values and rule checks ------------------------------------------


def column_null_profile(events: DataFrame) -> DataFrame:
    """Per lake month and column: rows, nulls, and blank text values."""
    aggs = [F.count(F.lit(1)).alias("rows_total")]
    for c in EVENT_FIELDS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
        if c in TEXT_FIELDS:
            aggs.append(F.count_if(F.col(c).rlike(BLANK)).alias(f"b_{c}"))
    wide = events.groupBy("source_month").agg(*aggs)
    items = [
        (c, [F.col("rows_total"), F.col(f"n_{c}"),
             F.col(f"b_{c}") if c in TEXT_FIELDS else F.lit(0).cast("long")])
        for c in EVENT_FIELDS
    ]
    return _unpivot(wide, ["source_month"], items, ["column_name", "rows_total", "nulls", "blanks"])


COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT source_month, '{c}' AS column_name, count(*) AS rows_total, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    + (f"count(*) FILTER (WHERE regexp_matches({c}, '^\\s*$'))" if c in TEXT_FIELDS else "CAST(0 AS BIGINT)")
    + " AS blanks FROM shop_events GROUP BY 1"
    for c in EVENT_FIELDS
)


def late_event_report(events: DataFrame) -> DataFrame:
    """Per lake month: rows from earlier or later months, null times, and the latest lateness."""
    ev_month = month_start()
    file_start = F.col("source_month").cast("timestamp")
    late = ev_month < F.col("source_month")
    return events.groupBy("source_month").agg(
        F.count(F.lit(1)).alias("rows_total"),
        F.count_if(late).alias("late_rows"),
        F.count_if(ev_month > F.col("source_month")).alias("early_rows"),
        F.count_if(F.col("event_time").isNull()).alias("null_time_rows"),
        F.max(F.when(late, F.unix_seconds(file_start) - F.unix_seconds("event_time"))).alias("max_late_seconds"),
    )


LATE_EVENT_REPORT_SQL = """
WITH r AS (SELECT *, CAST(date_trunc('month', timezone('UTC', event_time)) AS DATE) AS m FROM shop_events)
SELECT source_month, count(*) AS rows_total,
  count(*) FILTER (WHERE m < source_month) AS late_rows,
  count(*) FILTER (WHERE m > source_month) AS early_rows,
  count(*) FILTER (WHERE event_time IS NULL) AS null_time_rows,
  max(CAST(epoch(CAST(source_month AS TIMESTAMP)) - epoch(timezone('UTC', event_time)) AS BIGINT))
    FILTER (WHERE m < source_month) AS max_late_seconds
FROM r GROUP BY 1
"""

# Rules every lake row should meet, in report order.
VALIDATION_RULES = [
    "null_event_time", "null_event_type", "unknown_event_type", "null_product_id",
    "null_user_id", "null_user_session", "null_price", "negative_price", "zero_price",
    "time_outside_file_month",
]


def _rule_checks() -> dict[str, F.Column]:
    return {
        "null_event_time": F.col("event_time").isNull(),
        "null_event_type": F.col("event_type").isNull(),
        "unknown_event_type": F.col("event_type").isNotNull() & ~F.col("event_type").isin(*EVENT_TYPES),
        "null_product_id": F.col("product_id").isNull(),
        "null_user_id": F.col("user_id").isNull(),
        "null_user_session": F.col("user_session").isNull(),
        "null_price": F.col("price").isNull(),
        "negative_price": F.col("price") < 0,
        "zero_price": F.col("price") == 0,
        "time_outside_file_month": F.col("event_time").isNotNull() & (month_start() != F.col("source_month")),
    }


class ValidationError(RuntimeError):
    """Raised when a blocking rule has violations."""


def event_validation_report(events: DataFrame, blocking: Iterable[str] = ()) -> DataFrame:
    """Rows breaking each event rule; every rule appears, with 0 when clean.

    Rules named in ``blocking`` stop the run: if any of them has violations
    the report is computed once (ten numbers reach the driver) and a
    ``ValidationError`` is raised.
    """
    checks = _rule_checks()
    wide = events.agg(*[F.count_if(checks[r]).alias(r) for r in VALIDATION_RULES])
    report = _unpivot(wide, [], [(r, [F.col(r)]) for r in VALIDATION_RULES], ["rule", "violations"])
    blocking = list(blocking)
    unknown = set(blocking) - set(VALIDATION_RULES)
    if unknown:
        raise ValueError(f"unknown rules: {sorted(unknown)}")
    if blocking:
        counts = wide.first().asDict()
        broken = {r: counts[r] for r in blocking if counts[r]}
        if broken:
            raise ValidationError(f"blocking rules broken: {broken}")
    return report


EVENT_VALIDATION_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{rule}' AS rule, count(*) FILTER (WHERE {cond}) AS violations FROM shop_events"
    for rule, cond in [
        ("null_event_time", "event_time IS NULL"),
        ("null_event_type", "event_type IS NULL"),
        ("unknown_event_type", "event_type IS NOT NULL AND event_type NOT IN ('view', 'cart', 'remove_from_cart', 'purchase')"),
        ("null_product_id", "product_id IS NULL"),
        ("null_user_id", "user_id IS NULL"),
        ("null_user_session", "user_session IS NULL"),
        ("null_price", "price IS NULL"),
        ("negative_price", "price < 0"),
        ("zero_price", "price = 0"),
        ("time_outside_file_month", "event_time IS NOT NULL AND CAST(date_trunc('month', timezone('UTC', event_time)) AS DATE) <> source_month"),
    ]
)


# --- brands and catalog --------------------------------------------------------


def brand_variants(events: DataFrame) -> DataFrame:
    """Brand keys written in two or more ways, with the spellings and their rows."""
    spell = events.where(F.col("brand").isNotNull()).groupBy(
        brand_key().alias("brand_key"), "brand"
    ).agg(F.count(F.lit(1)).alias("n"))
    out = spell.groupBy("brand_key").agg(
        F.sort_array(F.collect_list("brand")).alias("variants"),
        F.sum("n").cast("long").alias("rows_total"),
        F.count(F.lit(1)).alias("_k"),
    )
    return out.where(F.col("_k") >= 2).drop("_k")


BRAND_VARIANTS_SQL = """
WITH s AS (SELECT lower(trim(brand)) AS brand_key, brand, count(*) AS n FROM shop_events
           WHERE brand IS NOT NULL GROUP BY 1, 2)
SELECT brand_key, list_sort(list(brand)) AS variants, sum(n)::BIGINT AS rows_total
FROM s GROUP BY 1 HAVING count(*) >= 2
"""


def catalog_mismatch_report(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per product seen in events: rows, catalog presence, category and brand disagreements.

    Events are first reduced to (product, category, brand key) counts, so the
    join with the catalog sees one row per distinct combination.
    """
    ev = events.where(F.col("product_id").isNotNull()).groupBy(
        "product_id", "category_id", brand_key().alias("bk")
    ).agg(F.count(F.lit(1)).alias("n"))
    cat = catalog.select(
        "product_id",
        F.col("category_id").alias("cat_category"),
        brand_key().alias("cat_bk"),
        F.lit(True).alias("known"),
    )
    j = ev.join(cat, "product_id", "left")
    known = F.col("known").isNotNull()
    cat_diff = F.col("category_id").isNull() | (F.col("category_id") != F.col("cat_category"))
    brand_diff = ~F.col("bk").eqNullSafe(F.col("cat_bk"))
    out = j.groupBy("product_id").agg(
        F.sum("n").cast("long").alias("rows_total"),
        F.max(known).alias("in_catalog"),
        F.sum(F.when(cat_diff, F.col("n")).otherwise(0)).cast("long").alias("_cm"),
        F.sum(F.when(brand_diff, F.col("n")).otherwise(0)).cast("long").alias("_bm"),
    )
    return out.select(
        "product_id", "rows_total", "in_catalog",
        F.when(F.col("in_catalog"), F.col("_cm")).alias("category_mismatches"),
        F.when(F.col("in_catalog"), F.col("_bm")).alias("brand_mismatches"),
    )


CATALOG_MISMATCH_REPORT_SQL = """
SELECT e.product_id, count(*) AS rows_total, bool_or(c.product_id IS NOT NULL) AS in_catalog,
  CASE WHEN bool_or(c.product_id IS NOT NULL) THEN
    count(*) FILTER (WHERE e.category_id IS NULL OR e.category_id <> c.category_id) END AS category_mismatches,
  CASE WHEN bool_or(c.product_id IS NOT NULL) THEN
    count(*) FILTER (WHERE lower(trim(e.brand)) IS DISTINCT FROM lower(trim(c.brand))) END AS brand_mismatches
FROM shop_events e LEFT JOIN product_catalog c ON e.product_id = c.product_id
WHERE e.product_id IS NOT NULL GROUP BY 1
"""


def discount_depth_monthly(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per month: purchases of catalog products, paid and list totals, and the discount share."""
    e = clean_events(events)
    p = e.where(
        is_type("purchase") & F.col("event_time").isNotNull() & F.col("price").isNotNull()
    ).select(month_start().alias("month"), "product_id", price_units().alias("paid_u"))
    cat = catalog.select("product_id", price_units("list_price").alias("list_u"))
    j = p.join(cat, "product_id")
    m = j.groupBy("month").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("paid_u").alias("_paid"),
        F.sum("list_u").alias("_listed"),
    )
    return m.select(
        "month", "purchases",
        units_to_amount("_paid").alias("paid"),
        units_to_amount("_listed").alias("listed"),
        F.when(F.col("_listed") == 0, F.lit(None).cast("double"))
        .otherwise(F.lit(1.0) - units_to_amount("_paid") / units_to_amount("_listed"))
        .alias("discount_share"),
    )


DISCOUNT_DEPTH_MONTHLY_SQL = f"""
WITH {CLEAN_CTE},
j AS (SELECT CAST(date_trunc('month', e.t) AS DATE) AS month, CAST(e.price AS DECIMAL(18,4)) AS paid,
        CAST(c.list_price AS DECIMAL(18,4)) AS listed
      FROM e JOIN product_catalog c ON e.product_id = c.product_id
      WHERE e.event_type = 'purchase' AND e.t IS NOT NULL AND e.price IS NOT NULL)
SELECT month, count(*) AS purchases, sum(paid)::DOUBLE AS paid, sum(listed)::DOUBLE AS listed,
  CASE WHEN sum(listed) = 0 THEN NULL ELSE 1 - sum(paid)::DOUBLE / sum(listed)::DOUBLE END AS discount_share
FROM j GROUP BY 1
"""


# --- prices ----------------------------------------------------------------------


def _priced(events: DataFrame) -> DataFrame:
    return events.where(
        F.col("product_id").isNotNull() & F.col("event_time").isNotNull() & F.col("price").isNotNull()
    )


def product_price_changes(events: DataFrame) -> DataFrame:
    """One row each time a product's price differs from the row before it.

    Rows are ordered by time, then price. Identical (time, price) rows give
    nothing, so they collapse first; the ordering is split by hour so a
    product seen in most events is still spread over many tasks.
    """
    keys = collapse_copies(_priced(events), ["product_id", "event_time", "price"])
    linked = with_next_key(keys, ["product_id"], ["event_time", "price"], hour_bucket())
    changed = linked.where(F.col("next").isNotNull() & (F.col("next.price") != F.col("price")))
    return changed.select(
        "product_id",
        F.col("next.event_time").alias("changed_at"),
        F.col("price").alias("old_price"),
        F.col("next.price").alias("new_price"),
    )


PRODUCT_PRICE_CHANGES_SQL = """
WITH r AS (SELECT product_id, event_time, price,
             lag(price) OVER (PARTITION BY product_id ORDER BY event_time, price) AS prev
           FROM shop_events
           WHERE product_id IS NOT NULL AND event_time IS NOT NULL AND price IS NOT NULL)
SELECT product_id, event_time AS changed_at, prev AS old_price, price AS new_price
FROM r WHERE prev IS NOT NULL AND prev <> price
"""


def product_price_stats_monthly(events: DataFrame) -> DataFrame:
    """Per product and month: observations, min, max, mean and distinct prices."""
    r = _priced(events)
    m = r.groupBy("product_id", month_start().alias("month")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum(price_units()).alias("_units"),
        F.count_distinct("price").alias("distinct_prices"),
    )
    return m.select(
        "product_id", "month", "observations", "min_price", "max_price",
        (F.col("_units").cast("double") / F.col("observations") / 10_000).alias("avg_price"),
        "distinct_prices",
    )


PRODUCT_PRICE_STATS_MONTHLY_SQL = """
SELECT product_id, CAST(date_trunc('month', timezone('UTC', event_time)) AS DATE) AS month,
  count(*) AS observations, min(price) AS min_price, max(price) AS max_price,
  CAST(sum(CAST(price AS DECIMAL(18,4))) * 10000 AS DOUBLE) / count(*) / 10000 AS avg_price,
  count(DISTINCT price) AS distinct_prices
FROM shop_events
WHERE product_id IS NOT NULL AND event_time IS NOT NULL AND price IS NOT NULL
GROUP BY 1, 2
"""


# --- crawler accounts --------------------------------------------------------------


def bot_user_detection(events: DataFrame, max_hourly: int = 100) -> DataFrame:
    """Users with ``max_hourly`` or more rows within one UTC clock hour."""
    r = events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    hourly = r.groupBy("user_id", hour_bucket().alias("h")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_type("view")).alias("v")
    )
    users = hourly.groupBy("user_id").agg(
        F.sum("n").cast("long").alias("events"),
        F.max("n").cast("long").alias("max_hour_events"),
        F.sum("v").cast("long").alias("_views"),
    )
    return users.where(F.col("max_hour_events") >= max_hourly).select(
        "user_id", "events", "max_hour_events", safe_ratio("_views", "events").alias("view_share")
    )


BOT_USER_DETECTION_SQL = """
WITH h AS (SELECT user_id, date_trunc('hour', timezone('UTC', event_time)) AS h, count(*) AS n,
             count(*) FILTER (WHERE event_type = 'view') AS v
           FROM shop_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2)
SELECT user_id, sum(n)::BIGINT AS events, max(n) AS max_hour_events, (sum(v) / sum(n))::DOUBLE AS view_share
FROM h GROUP BY 1 HAVING max(n) >= 100
"""


def human_daily_customers(events: DataFrame, max_hourly: int = 100) -> DataFrame:
    """Per day: visitors, buyers and rows, with crawler accounts left out on every day."""
    bots = bot_user_detection(events, max_hourly).select("user_id")
    e = clean_events(events).where(
        F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
    )
    humans = e.join(bots, "user_id", "left_anti")
    per_user = humans.groupBy(day_of().alias("day"), "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.max(is_type("purchase").cast("int")).alias("b")
    )
    return per_user.groupBy("day").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.sum("b").cast("long").alias("buyers"),
        F.sum("n").cast("long").alias("events"),
    )


HUMAN_DAILY_CUSTOMERS_SQL = f"""
WITH {CLEAN_CTE},
bots AS ({BOT_USER_DETECTION_SQL})
SELECT CAST(t AS DATE) AS day, count(DISTINCT user_id) AS visitors,
  count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers, count(*) AS events
FROM e WHERE user_id IS NOT NULL AND t IS NOT NULL AND user_id NOT IN (SELECT user_id FROM bots)
GROUP BY 1
"""
