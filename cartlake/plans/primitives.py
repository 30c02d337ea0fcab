"""The SQL building blocks of the reports, each as a small query over the shop's tables.

Each function shows one building block on real data: a projection, a
filter, a join, an aggregate, a window, a sort, a label format, a rounded
ratio, a union of months, or a sink written and read back. The reports in
``metrics`` compose these; here each stands alone, with reference SQL.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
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
from cartlake.functions.parsing import field_failed, present, typed_field
from cartlake.operators.cleaning import CLEAN_EVENTS_SQL, MISSING_BRAND
from cartlake.operators.sequences import hour_bucket, successor_rows
from cartlake.plans.metrics import CLEAN_CTE
from cartlake.sources import lake

# --- projections and filters -------------------------------------------------------


def project_columns(e: DataFrame) -> DataFrame:
    """Some columns, one renamed: session, time and event type as ``type``."""
    return e.select("user_session", "event_time", F.col("event_type").alias("type"))


PROJECT_COLUMNS_SQL = f"WITH {CLEAN_CTE} SELECT user_session, event_time, event_type AS type FROM e"


def filter_equals(e: DataFrame) -> DataFrame:
    """Purchase rows only."""
    return e.where(F.col("event_type") == "purchase")


FILTER_EQUALS_SQL = f"{CLEAN_EVENTS_SQL} AND event_type = 'purchase'"


def filter_is_null(e: DataFrame) -> DataFrame:
    """Rows with no later row in their session (the session-end rows), as (session, time).

    Times ascending with nulls first; among tied times one row is last.
    """
    r = successor_rows(e, ["user_session"], ["event_time"], hour_bucket())
    return r.where(F.col("next.event_time").isNull()).select("user_session", "event_time")


FILTER_IS_NULL_SQL = f"""
WITH {CLEAN_CTE},
o AS (SELECT user_session, event_time,
        lead(event_time) OVER (PARTITION BY user_session ORDER BY event_time NULLS FIRST) AS after_t
      FROM e)
SELECT user_session, event_time FROM o WHERE after_t IS NULL
"""


def drop_null_sessions(events: DataFrame) -> DataFrame:
    """Lake rows that have a session."""
    return events.where(F.col("user_session").isNotNull())


DROP_NULL_SESSIONS_SQL = "SELECT * FROM shop_events WHERE user_session IS NOT NULL"


def fill_missing_brand(events: DataFrame) -> DataFrame:
    """Lake rows with a missing brand written as 'Not defined'."""
    return events.withColumn("brand", F.coalesce(F.col("brand"), F.lit(MISSING_BRAND)))


FILL_MISSING_BRAND_SQL = "SELECT * REPLACE (coalesce(brand, 'Not defined') AS brand) FROM shop_events"


def derived_table(e: DataFrame) -> DataFrame:
    """Sessions per user, counted over a derived table of distinct (user, session)."""
    pairs = e.select("user_id", "user_session").distinct()
    return pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions"))


DERIVED_TABLE_SQL = f"""
WITH {CLEAN_CTE}
SELECT user_id, count(*) AS sessions
FROM (SELECT DISTINCT user_id, user_session FROM e) AS t GROUP BY user_id
"""


# --- joins ---------------------------------------------------------------------------------


def join_inner_equi(e: DataFrame) -> DataFrame:
    """Daily visitors joined to daily price totals on the day; a null day never matches."""
    visitors = e.groupBy(day_of().alias("day")).agg(F.count_distinct("user_id").alias("daily_visitor"))
    totals = e.groupBy(day_of().alias("day")).agg(exact_sum().alias("_u"))
    return visitors.join(totals, "day", "inner").select(
        "day", "daily_visitor", units_to_amount("_u").alias("sum_of_revenue")
    )


JOIN_INNER_EQUI_SQL = f"""
WITH {CLEAN_CTE},
v AS (SELECT CAST(t AS DATE) AS day, count(DISTINCT user_id) AS daily_visitor FROM e GROUP BY 1),
r AS (SELECT CAST(t AS DATE) AS day, sum(CAST(price AS DECIMAL(18,4))) AS rev FROM e GROUP BY 1)
SELECT v.day, v.daily_visitor, CAST(r.rev AS DOUBLE) AS sum_of_revenue FROM v JOIN r ON v.day = r.day
"""


# --- aggregates -------------------------------------------------------------------------------


def agg_count_rows(e: DataFrame) -> DataFrame:
    """Rows per event type."""
    return e.groupBy("event_type").agg(F.count(F.lit(1)).alias("cnt"))


AGG_COUNT_ROWS_SQL = f"WITH {CLEAN_CTE} SELECT event_type, count(1) AS cnt FROM e GROUP BY 1"


def agg_count_non_null(e: DataFrame) -> DataFrame:
    """Non-null product ids and prices per event type."""
    return e.groupBy("event_type").agg(
        F.count("product_id").alias("products"), F.count("price").alias("prices")
    )


AGG_COUNT_NON_NULL_SQL = (
    f"WITH {CLEAN_CTE} SELECT event_type, count(product_id) AS products, count(price) AS prices "
    "FROM e GROUP BY 1"
)


def agg_count_distinct(e: DataFrame) -> DataFrame:
    """Exact distinct sessions per month."""
    return e.groupBy(month_label().alias("month")).agg(F.count_distinct("user_session").alias("sessions"))


AGG_COUNT_DISTINCT_SQL = (
    f"WITH {CLEAN_CTE} SELECT strftime(t, '%Y-%m') AS month, count(DISTINCT user_session) AS sessions "
    "FROM e GROUP BY 1"
)


def agg_sum(e: DataFrame) -> DataFrame:
    """Exact price total per event type (null when every price is null)."""
    return e.groupBy("event_type").agg(units_to_amount(exact_sum()).alias("total"))


AGG_SUM_SQL = (
    f"WITH {CLEAN_CTE} SELECT event_type, CAST(sum(CAST(price AS DECIMAL(18,4))) AS DOUBLE) AS total "
    "FROM e GROUP BY 1"
)


def agg_min(e: DataFrame) -> DataFrame:
    """Earliest event time per user."""
    return e.groupBy("user_id").agg(F.min("event_time").alias("first_seen"))


AGG_MIN_SQL = f"WITH {CLEAN_CTE} SELECT user_id, min(event_time) AS first_seen FROM e GROUP BY 1"


def agg_distinct_rows(e: DataFrame) -> DataFrame:
    """Distinct (session, product) pairs of purchases: a grouping with no aggregate."""
    return e.where(F.col("event_type") == "purchase").select("user_session", "product_id").distinct()


AGG_DISTINCT_ROWS_SQL = (
    f"WITH {CLEAN_CTE} SELECT user_session, product_id FROM e WHERE event_type = 'purchase' "
    "GROUP BY user_session, product_id"
)


def agg_multi_key(e: DataFrame) -> DataFrame:
    """Rows per month label and event type."""
    return e.groupBy(month_label().alias("month"), "event_type").agg(F.count(F.lit(1)).alias("cnt"))


AGG_MULTI_KEY_SQL = (
    f"WITH {CLEAN_CTE} SELECT strftime(t, '%Y-%m') AS month, event_type, count(*) AS cnt "
    "FROM e GROUP BY 1, 2"
)


# --- windows and sorts ------------------------------------------------------------------------


def window_next_event_time(e: DataFrame) -> DataFrame:
    """Each row's next event time in its session (times ascending, nulls first)."""
    r = successor_rows(e, ["user_session"], ["event_time"], hour_bucket())
    return r.select("user_session", "event_time", F.col("next.event_time").alias("next_event_time"))


WINDOW_NEXT_EVENT_TIME_SQL = f"""
WITH {CLEAN_CTE}
SELECT user_session, event_time,
  lead(event_time) OVER (PARTITION BY user_session ORDER BY event_time NULLS FIRST) AS next_event_time
FROM e
"""


def sort_rows(e: DataFrame) -> DataFrame:
    """Event types by row count, largest first."""
    return agg_count_rows(e).orderBy(F.desc("cnt"), F.asc_nulls_first("event_type"))


SORT_ROWS_SQL = f"{AGG_COUNT_ROWS_SQL} ORDER BY cnt DESC, event_type NULLS FIRST"


def union_months(spark: SparkSession, lake_path: str) -> DataFrame:
    """All lake months concatenated, repeats kept: one scan over the partitions of every month."""
    return lake.read_lake(spark, lake_path).where(F.col("source_month").isNotNull())


UNION_MONTHS_SQL = "SELECT * FROM shop_events WHERE source_month IS NOT NULL"


# --- scalar functions ---------------------------------------------------------------------------


def parse_event_time(lines: DataFrame) -> DataFrame:
    """The time text of every landed line, typed; ``valid`` is false when text is present but malformed."""
    text = present("event_time")
    return lines.select(
        "source_file", "delivered_at", "line_no",
        typed_field("event_time", text).alias("event_time"),
        (~field_failed("event_time")).alias("valid"),
    )


def cast_to_date(e: DataFrame) -> DataFrame:
    """The UTC calendar date of each event."""
    return e.select("event_time", day_of().alias("day"))


CAST_TO_DATE_SQL = f"WITH {CLEAN_CTE} SELECT event_time, CAST(t AS DATE) AS day FROM e"


def format_month(e: DataFrame) -> DataFrame:
    """The 'YYYY-MM' label of each event."""
    return e.select("event_time", month_label().alias("month"))


FORMAT_MONTH_SQL = f"WITH {CLEAN_CTE} SELECT event_time, strftime(t, '%Y-%m') AS month FROM e"


def format_month_day(e: DataFrame) -> DataFrame:
    """The 'MM-dd' label of each event (years folded)."""
    return e.select("event_time", month_day_label().alias("month_day"))


FORMAT_MONTH_DAY_SQL = f"WITH {CLEAN_CTE} SELECT event_time, strftime(t, '%m-%d') AS month_day FROM e"


def format_hour(e: DataFrame) -> DataFrame:
    """The zero-padded UTC hour of each event."""
    return e.select("event_time", hour_label().alias("hour"))


FORMAT_HOUR_SQL = f"WITH {CLEAN_CTE} SELECT event_time, strftime(t, '%H') AS hour FROM e"


def rounded_ratio_by_day(e: DataFrame) -> DataFrame:
    """Per day, the mean purchase price rounded to cents, halves away from zero."""
    p = e.where(F.col("event_type") == "purchase").groupBy(day_of().alias("day")).agg(
        exact_sum().alias("_u"), F.count("price").alias("priced")
    )
    return p.select("day", rounded_ratio("_u", "priced").alias("mean_price"))


ROUNDED_RATIO_SQL = f"""
WITH {CLEAN_CTE},
p AS (SELECT CAST(t AS DATE) AS day, sum(CAST(price AS DECIMAL(18,4))) AS r, count(price) AS n
      FROM e WHERE event_type = 'purchase' GROUP BY 1)
SELECT day, CASE WHEN n = 0 OR r IS NULL THEN NULL ELSE
  sign(r) * ((2 * CAST(abs(r) * 10000 AS HUGEINT) + 100 * n) // (200 * n)) / 100.0 END::DOUBLE AS mean_price
FROM p
"""


# --- sinks, written and read back -------------------------------------------------------------------


def sink_parquet_append(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write rows twice in append mode; the folder then holds them twice."""
    rows.write.mode("append").parquet(path)
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def sink_table_append(spark: SparkSession, rows: DataFrame, table: str, max_records_per_file: int = 500_000) -> DataFrame:
    """Append rows to a catalog table twice, keeping duplicates."""
    for _ in range(2):
        rows.write.mode("append").option("maxRecordsPerFile", max_records_per_file).saveAsTable(table)
    return spark.table(table)


def sink_table_replace(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Rebuild a catalog table from rows twice; it holds them once."""
    for _ in range(2):
        rows.write.mode("overwrite").saveAsTable(table)
    return spark.table(table)


def sink_view(spark: SparkSession, table: str, view: str) -> DataFrame:
    """A persistent view over a catalog table: monthly distinct users per event type."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS SELECT date_format(event_time, 'yyyy-MM') AS month, "
        f"event_type, count(DISTINCT user_id) AS cnt FROM {table} GROUP BY 1, 2"
    )
    return spark.table(view)


def sink_month_partitioned(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Rows with ``event_month`` written partitioned by it, read back."""
    staged = rows.withColumn("event_month", F.trunc(F.to_date("event_time"), "month"))
    staged.write.mode("overwrite").partitionBy("event_month").parquet(path)
    schema = staged.schema
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema])


def sink_user_clustered(spark: SparkSession, rows: DataFrame, table: str, buckets: int = 16) -> DataFrame:
    """Rows in a table bucketed and sorted by user, read back.

    Rows of a bucket come together, and adaptive execution splits a bucket that a
    heavy user makes too large for one task.
    """
    bucket = F.pmod(F.hash("user_id"), F.lit(buckets))
    (
        rows.withColumn("_bucket", bucket).hint("rebalance", "_bucket").drop("_bucket").write.mode("overwrite")
        .bucketBy(buckets, "user_id").sortBy("user_id", "event_time").saveAsTable(table)
    )
    return spark.table(table).select(*rows.columns)


def sink_lake_month(spark: SparkSession, events: DataFrame, lake_path: str) -> DataFrame:
    """Every lake month published at its own partition, others untouched, read back."""
    tokens = {r[0]: "copy" for r in events.select("source_month").distinct().collect() if r[0]}
    lake.replace_months(spark, events, lake_path, tokens)
    return lake.read_lake(spark, lake_path)


SINK_PARQUET_APPEND_SQL = f"{CLEAN_EVENTS_SQL} UNION ALL {CLEAN_EVENTS_SQL}"
SINK_TABLE_APPEND_SQL = SINK_PARQUET_APPEND_SQL
SINK_TABLE_REPLACE_SQL = CLEAN_EVENTS_SQL
SCAN_TABLE_SQL = CLEAN_EVENTS_SQL
SINK_USER_CLUSTERED_SQL = CLEAN_EVENTS_SQL
SINK_LAKE_MONTH_SQL = "SELECT * FROM shop_events WHERE source_month IS NOT NULL"
SCAN_PARQUET_SQL = "SELECT * FROM shop_events"
SINK_VIEW_SQL = f"""
WITH {CLEAN_CTE}
SELECT strftime(t, '%Y-%m') AS month, event_type, count(DISTINCT user_id) AS cnt FROM e GROUP BY 1, 2
"""
SINK_MONTH_PARTITIONED_SQL = f"""
SELECT *, CAST(date_trunc('month', timezone('UTC', event_time)) AS DATE) AS event_month
FROM ({CLEAN_EVENTS_SQL})
"""
