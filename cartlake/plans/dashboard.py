"""Figures that a dashboard reads: alerts on unusual days, and totals for every choice of filters.

The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.columns import MONEY_SCALE, brand_key, count_type, day_of, is_type, month_start, price_units, top_category, units_to_amount
from cartlake.plans.metrics import CLEAN_CTE

WEEKS = 8


def daily_metric_alerts(e: DataFrame, limit: int = 8) -> DataFrame:
    """Visitors, sessions, purchases and revenue of each day beside the same weekday of eight weeks before.

    A day is out of line if it lies more than ``limit`` times the usual spread
    from the median of those eight. Days without events count as zero. All values
    are compared as whole price units, so no rounding decides.
    """
    rows = e.where(F.col("event_time").isNotNull()).withColumn("day", day_of())
    revenue = F.when(is_type("purchase"), price_units())
    users = rows.groupBy("day", "user_id").agg(count_type("purchase").alias("purchases"), F.sum(revenue).alias("revenue"))
    users = users.groupBy("day").agg(F.count("user_id").alias("visitors"), F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"))
    sessions = rows.select("day", "user_session").distinct().groupBy("day").agg(F.count("user_session").alias("sessions"))
    days = users.join(sessions, "day")

    ends = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    calendar = ends.select("first", F.explode(F.sequence("first", "last")).alias("day")).join(days, "day", "left")
    metrics = [
        F.struct(F.lit(name).alias("metric"), (F.coalesce(name, F.lit(0)) * scale).alias("value"))
        for name, scale in (("visitors", MONEY_SCALE), ("sessions", MONEY_SCALE), ("purchases", MONEY_SCALE), ("revenue", 1))
    ]
    values = calendar.select("first", "day", F.explode(F.array(*metrics)).alias("m")).select("first", "day", "m.*")

    by_day = Window.partitionBy("metric").orderBy("day")  # one row per day
    before = F.array_sort(F.array(*[F.lag("value", 7 * k).over(by_day) for k in range(1, WEEKS + 1)]))
    values = values.withColumn("before", before).where(F.date_diff("day", "first") >= 7 * WEEKS)

    def middle(a: str) -> F.Column:
        """Twice the median."""
        return F.col(a)[WEEKS // 2 - 1] + F.col(a)[WEEKS // 2]

    values = values.withColumn("twice", middle("before"))
    values = values.withColumn("apart", F.array_sort(F.transform("before", lambda v: F.abs(2 * v - F.col("twice")))))
    return values.select(
        "day", "metric", units_to_amount("value").alias("value"), (units_to_amount("twice") / 2).alias("expected"),
        (units_to_amount(middle("apart")) / 4).alias("spread"),
        (2 * F.abs(2 * F.col("value") - F.col("twice")) > limit * middle("apart")).alias("out_of_line"),
    )


DAILY_METRIC_ALERTS_SQL = f"""
WITH {CLEAN_CTE},
d AS (SELECT CAST(t AS DATE) AS day, count(DISTINCT user_id) AS visitors, count(DISTINCT user_session) AS sessions,
        count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
        sum(CAST(price AS DECIMAL(18,4))) FILTER (WHERE event_type = 'purchase') AS revenue
      FROM e WHERE t IS NOT NULL GROUP BY 1),
c AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
v AS (SELECT c.day, m.metric, CAST(coalesce(CASE m.metric WHEN 'visitors' THEN visitors WHEN 'sessions' THEN sessions
        WHEN 'purchases' THEN purchases ELSE revenue END, 0) AS DECIMAL(24,4)) AS value
      FROM c LEFT JOIN d USING (day), (VALUES ('visitors'), ('sessions'), ('purchases'), ('revenue')) m(metric)),
p AS (SELECT a.day, a.metric, a.value, list_sort(list(b.value)) AS l
      FROM v a JOIN v b ON a.metric = b.metric AND a.day - b.day IN (7, 14, 21, 28, 35, 42, 49, 56)
      WHERE a.day - (SELECT min(day) FROM c) >= 56 GROUP BY 1, 2, 3),
s AS (SELECT *, l[4] + l[5] AS twice, list_sort(list_transform(l, lambda x: abs(2 * x - (l[4] + l[5])))) AS a FROM p)
SELECT day, metric, value::DOUBLE AS value, twice::DOUBLE / 2 AS expected, (a[4] + a[5])::DOUBLE / 4 AS spread,
  2 * abs(2 * value - twice) > 8 * (a[4] + a[5]) AS out_of_line
FROM s
"""

FILTERS = ("month", "category", "brand")
#: Every choice of filters, as their names.
CHOICES = [tuple(f for i, f in enumerate(FILTERS) if k >> i & 1) for k in range(2 ** len(FILTERS))]
#: Orders of the filters in which every choice but the whole is the beginning of one.
ORDERS = (("month", "category", "brand"), ("category", "brand", "month"), ("brand", "month", "category"))


def _by_filters(rows: DataFrame, measures: dict[str, Callable[[tuple[str, ...]], Column]]) -> DataFrame:
    """Each row once for every choice of filters, with its measures for that choice; a filter that is not set has a null value."""
    choices = []
    for chosen in CHOICES:
        flags = [F.lit(f in chosen).alias(f"by_{f}") for f in FILTERS]
        values = [F.when(F.lit(f in chosen), F.col(f)).alias(f) for f in FILTERS]
        choices.append(F.struct(*flags, *values, *[of(chosen).alias(name) for name, of in measures.items()]))
    return rows.select(F.explode(F.array(*choices)).alias("choice")).select("choice.*")


def _distinct_counts(rows: DataFrame, who: str, name: str) -> DataFrame:
    """How many different ``who`` there are for every choice of filters, in parts that add up.

    Each is counted where it comes first among the rows that a choice takes
    together. So its rows are brought together once, not once for each choice,
    and the counts are then sums by month, category and brand.
    """

    def first(chosen: tuple[str, ...]) -> str:
        return "_first_" + "_".join(sorted(chosen))

    firsts = rows.where(F.col(who).isNotNull()).select(who, *FILTERS).distinct().withColumn(first(FILTERS), F.lit(1))
    for order in ORDERS:
        for n in range(len(order)):
            if first(order[:n]) not in firsts.columns:
                place = F.row_number().over(Window.partitionBy(who, *order[:n]).orderBy(*order[n:]))
                firsts = firsts.withColumn(first(order[:n]), (place == 1).cast("int"))
    sums = firsts.groupBy(*FILTERS).agg(*[F.sum(first(c)).alias(first(c)) for c in CHOICES])
    return _by_filters(sums, {name: lambda chosen: F.col(first(chosen))})


def dashboard_cube(e: DataFrame) -> DataFrame:
    """Events, users, sessions, purchases, buyers and revenue for every choice of month, category and brand.

    Everything is first summed by month, category and brand. Only those sums are
    repeated for the eight choices.
    """
    keys = [*(f"by_{f}" for f in FILTERS), *FILTERS]
    rows = e.where(F.col("event_time").isNotNull()).select(
        month_start().alias("month"), top_category().alias("category"), brand_key().alias("brand"), "user_id", "user_session",
        is_type("purchase").cast("int").alias("bought"), F.when(is_type("purchase"), price_units()).alias("units"),
    )
    sums = rows.groupBy(*FILTERS).agg(F.count("*").alias("events"), F.sum("bought").alias("purchases"), F.sum("units").alias("units"))
    parts = [
        _by_filters(sums, {c: lambda _, c=c: F.col(c) for c in ("events", "purchases", "units")}),
        _distinct_counts(rows, "user_id", "users"),
        _distinct_counts(rows, "user_session", "sessions"),
        _distinct_counts(rows.where("bought = 1"), "user_id", "buyers"),
    ]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    measures = ["events", "users", "sessions", "purchases", "buyers", "units"]
    cube = every.groupBy(*keys).agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures])
    return cube.select(*keys, *measures[:-1], units_to_amount("units").alias("revenue"))


DASHBOARD_CUBE_SQL = f"""
WITH {CLEAN_CTE},
r AS (SELECT CAST(date_trunc('month', t) AS DATE) AS month, nullif(split_part(category_code, '.', 1), '') AS category,
        lower(trim(brand)) AS brand, user_id, user_session, event_type, price FROM e WHERE t IS NOT NULL)
SELECT grouping(month) = 0 AS by_month, grouping(category) = 0 AS by_category, grouping(brand) = 0 AS by_brand, month, category, brand,
  count(*) AS events, count(DISTINCT user_id) AS users, count(DISTINCT user_session) AS sessions,
  count(*) FILTER (WHERE event_type = 'purchase') AS purchases, count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers,
  coalesce(sum(CAST(price AS DECIMAL(18,4))) FILTER (WHERE event_type = 'purchase'), 0)::DOUBLE AS revenue
FROM r GROUP BY CUBE (month, category, brand) HAVING count(*) > 0
"""
