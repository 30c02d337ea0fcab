"""The reporting marts: a month-partitioned, user-bucketed staging table and the ten outputs.

``build_marts`` writes, in a namespace (for example a development or a
production database):

* ``staging_events``: the warehouse rows plus ``event_month``, partitioned
  by month and bucketed and sorted by user, so per-user work on it can skip
  a shuffle;
* eight report tables and two views (monthly_active_users and
  revenue_per_visitor), all rebuilt from staging on every run.

``incremental_month_refresh`` is the monthly run: new and redelivered
archives into the lake, changed months into the warehouse, then the marts,
with each step recorded so a rerun or a restart does only what is missing.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import re
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from cartlake.functions.columns import MONEY_SCALE, month_start
from cartlake.operators.cleaning import clean_events
from cartlake.plans import ingest, metrics
from cartlake.schema import EVENT_COLUMNS
from cartlake.sources import lake

STAGING = "staging_events"

#: User buckets of the staging table: so many at least, and more once a bucket would hold more rows on average than this.
LEAST_BUCKETS, BUCKET_ROWS = 64, 1_000_000

REPORT_TABLES = {
    "daily_customers": metrics.daily_customers,
    "unique_customers_by_day": metrics.unique_customers_by_day,
    "daily_traffic": metrics.daily_traffic,
    "daily_new_users": metrics.daily_new_users,
    "bounce_rate": metrics.bounce_rate,
    "event_types": metrics.event_types,
    "revenue_by_hour": metrics.revenue_by_hour,
    "top10_products_by_affinity": metrics.top10_products_by_affinity,
}

ORDERING_REPORTS = {"event_types"}

# Spark SQL of the two outputs published as views over staging; each must
# equal its DataFrame function in ``plans.metrics``.
REPORT_VIEWS = {
    "monthly_active_users": """
SELECT date_format(event_time, 'yyyy-MM') AS month, event_type, count(DISTINCT user_id) AS cnt
FROM {staging} GROUP BY 1, 2
""",
    "revenue_per_visitor": f"""
SELECT day, daily_visitor,
  CAST(CAST(u AS DECIMAL(38, 0)) / {MONEY_SCALE} AS DOUBLE) AS sum_of_revenue,
  CASE WHEN u IS NULL OR daily_visitor = 0 THEN NULL ELSE CAST(
    CAST(sign(u) * ((abs(u) * 2 + daily_visitor * 100) div (daily_visitor * 200)) AS DECIMAL(38, 0)) / 100
    AS DOUBLE) END AS rpv
FROM (SELECT to_date(event_time) AS day, count(DISTINCT user_id) AS daily_visitor,
        sum(CAST(CAST(price AS DECIMAL(18, 4)) * {MONEY_SCALE} AS BIGINT)) AS u
      FROM {{staging}} WHERE event_time IS NOT NULL GROUP BY 1)
ORDER BY day
""",
}


def stage(warehouse_rows: DataFrame) -> DataFrame:
    """Warehouse rows with ``event_month``, the first day of the event's UTC month."""
    return warehouse_rows.withColumn("event_month", month_start())


def _drop_with_files(spark: SparkSession, table: str) -> None:
    """Drop a table whose files would outlive it; overwriting it with no rows removes them first."""
    spark.createDataFrame([], spark.table(table).schema).write.insertInto(table, overwrite=True)
    spark.sql(f"DROP TABLE {table}")


def _replace_table(rows: DataFrame, namespace: str, name: str, buckets: int | None = None) -> str:
    """Write rows to a new folder as a new table, then let it take the place of ``name``; returns the folder.

    Readers see the old table until the new one is complete and takes over its
    name. The old one's files are removed, and so are those that a stopped build
    has left; builds of one namespace must not run at the same time.
    """
    spark = rows.sparkSession
    fresh, old = (f"{name}_{uuid.uuid4().hex[:12]}" for _ in range(2))
    folder = spark.catalog.getDatabase(namespace).locationUri.rstrip("/")
    writer = rows.write.option("path", f"{folder}/{fresh}")
    if buckets:
        writer = writer.partitionBy("event_month").bucketBy(buckets, "user_id").sortBy("user_id", "event_time")
    writer.saveAsTable(f"{namespace}.{fresh}")
    if spark.catalog.tableExists(f"{namespace}.{name}"):
        spark.sql(f"ALTER TABLE {namespace}.{name} RENAME TO {namespace}.{old}")
    spark.sql(f"ALTER TABLE {namespace}.{fresh} RENAME TO {namespace}.{name}")
    for row in spark.sql(f"SHOW TABLES IN {namespace}").collect():
        if re.fullmatch(f"{name}_[0-9a-f]{{12}}", row["tableName"]):
            _drop_with_files(spark, f"{namespace}.{row['tableName']}")
    return f"{folder}/{fresh}"


def publish(rows: DataFrame, namespace: str, name: str, location: str | None = None) -> DataFrame:
    """Write a further report as table ``name`` of ``namespace``, in place of the one before; returns the table."""
    spark = rows.sparkSession
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}{where}")
    _replace_table(rows, namespace, name)
    return spark.table(f"{namespace}.{name}")


def by_month_and_bucket(staged: DataFrame, buckets: int) -> DataFrame:
    """Rows of a month and user bucket together, in as many tasks as their size asks for.

    Adaptive execution splits a partition that a heavy user makes too large
    and joins small ones, so a month and bucket hold few files.
    """
    bucket = F.pmod(F.hash("user_id"), F.lit(buckets))
    return staged.withColumn("_bucket", bucket).hint("rebalance", "event_month", "_bucket").drop("_bucket")


def build_marts(
    spark: SparkSession,
    warehouse_rows: DataFrame,
    namespace: str,
    location: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Rebuild staging and the ten outputs in ``namespace``; returns the staging table.

    One task reads one bucket of staging, so by default their number grows with the rows.
    Reports that put events in order read its files without the buckets: those would bring
    the whole history of a very active user into one task.
    """
    if buckets is None:
        buckets = max(LEAST_BUCKETS, math.ceil(warehouse_rows.count() / BUCKET_ROWS))
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}{where}")
    folder = _replace_table(by_month_and_bucket(stage(warehouse_rows), buckets), namespace, STAGING, buckets)
    staging_name = f"{namespace}.{STAGING}"
    staging = spark.table(staging_name)
    files = spark.read.schema(staging.schema).parquet(folder)
    for name, report in REPORT_TABLES.items():
        _replace_table(report(files if name in ORDERING_REPORTS else staging), namespace, name)
    for name, sql in REPORT_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS {sql.format(staging=staging_name)}")
    return staging


BUILD_MARTS_SQL = f"""
SELECT *, CAST(date_trunc('month', timezone('UTC', event_time)) AS DATE) AS event_month
FROM ({ingest.LAKE_TO_WAREHOUSE_SQL})
"""


#: Key columns of reports that have more than their first column as key.
REPORT_KEYS = {"monthly_active_users": 2, "top10_products_by_affinity": 2}


def report_values(spark: SparkSession, namespace: str) -> DataFrame:
    """All ten reports of a namespace in one shape: report, one or two labels, measure and value."""
    parts = []
    for name in [*REPORT_TABLES, *REPORT_VIEWS]:
        report = spark.table(f"{namespace}.{name}")
        keys, measures = report.columns[: REPORT_KEYS.get(name, 1)], report.columns[REPORT_KEYS.get(name, 1) :]
        labels = [F.col(k).cast("string") for k in keys] + [F.lit(None).cast("string")]
        values = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]))
        part = report.select(labels[0].alias("label_1"), labels[1].alias("label_2"), values.alias("m"))
        parts.append(part.select(F.lit(name).alias("report"), "label_1", "label_2", "m.measure", "m.value"))
    return reduce(DataFrame.unionByName, parts)


def archives_to_marts(
    spark: SparkSession,
    folder: str,
    lake_path: str,
    table: str,
    namespace: str,
    months: dict[int, Iterable[int]] | None = None,
    mode: str = "append",
    quarantine_path: str | None = None,
    location: str | None = None,
    state_path: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """From archives to reports in one run: lake, the warehouse table ``table``, then the marts of ``namespace``.

    ``months`` maps years to month numbers, by default every delivered month.
    ``mode`` "append" adds the chosen months to the table, so a second run holds
    them twice; "replace" swaps them out. A run that has a name in ``run`` and keeps
    its steps in ``state_path`` goes on, when started again, after its last finished
    step. Returns ``report_values``.
    """
    if bool(state_path) != bool(run):
        raise ValueError("a run that can go on needs both run and state_path")
    done = steps_done(spark, state_path, run) if run else set()
    lake_rows = ingest.archives_to_lake(spark, folder, lake_path, months, quarantine_path)
    if "warehouse" not in done:
        chosen = None if months is None else lake.month_dates(months)
        ingest.lake_to_table(spark, lake_rows, table, chosen, mode)
        if run:
            mark_done(spark, state_path, run, "warehouse")
    if "marts" not in done:
        build_marts(spark, spark.table(table).select(*EVENT_COLUMNS), namespace, location)
        if run:
            mark_done(spark, state_path, run, "marts")
    return report_values(spark, namespace)


# --- the monthly run ----------------------------------------------------------------

STEPS_SCHEMA = StructType(
    [
        StructField("run_key", StringType()),
        StructField("step", StringType()),
        StructField("done_at", TimestampType()),
    ]
)


def steps_done(spark: SparkSession, state_path: str, run_key: str) -> set[str]:
    try:
        done = spark.read.schema(STEPS_SCHEMA).parquet(state_path)
    except AnalysisException:
        return set()
    return {r["step"] for r in done.where(F.col("run_key") == run_key).select("step").collect()}


def mark_done(spark: SparkSession, state_path: str, run_key: str, step: str) -> None:
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(run_key, step, now)], STEPS_SCHEMA).coalesce(1).write.mode(
        "append"
    ).parquet(state_path)


def _fingerprint(tokens: dict[dt.date, str]) -> str:
    text = ";".join(f"{m.isoformat()}={tokens[m]}" for m in sorted(tokens))
    return hashlib.sha256(text.encode()).hexdigest()[:24]


def incremental_month_refresh(
    spark: SparkSession,
    raw_lines: DataFrame,
    lake_path: str,
    warehouse_path: str,
    namespace: str,
    state_path: str,
    location: str | None = None,
) -> DataFrame:
    """Load new archives, refresh changed warehouse months, rebuild the marts.

    1. Lake: the latest delivery of every landed file replaces its month
       (months already committed from that delivery are skipped).
    2. Warehouse: every lake month whose content differs from what the
       warehouse was loaded from is replaced, in one job.
    3. Marts: rebuilt once per distinct lake state.

    The lake and warehouse ledgers make steps 1 and 2 resumable month by
    month; the steps table makes a finished run a no-op. Returns per month
    the lake rows, warehouse rows and warehouse purchases.
    """
    ingest.raw_to_lake(spark, raw_lines, lake_path)
    lake_tokens = lake.committed(spark, lake_path)
    run_key = _fingerprint(lake_tokens)
    done = steps_done(spark, state_path, run_key)
    lake_rows = lake.read_lake(spark, lake_path)

    if "warehouse" not in done:
        have = lake.committed(spark, warehouse_path)
        stale = {m: t for m, t in lake_tokens.items() if have.get(m) != t}
        lake.replace_months(spark, clean_events(lake_rows), warehouse_path, stale)
        mark_done(spark, state_path, run_key, "warehouse")
    warehouse_rows = lake.read_lake(spark, warehouse_path)

    if "marts" not in done:
        build_marts(spark, warehouse_rows, namespace, location)
        mark_done(spark, state_path, run_key, "marts")

    lake_counts = lake_rows.groupBy("source_month").agg(F.count(F.lit(1)).alias("lake_rows"))
    wh_counts = warehouse_rows.groupBy("source_month").agg(
        F.count(F.lit(1)).alias("warehouse_rows"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
    )
    return wh_counts.join(lake_counts, "source_month", "left").select(
        "source_month", "lake_rows", "warehouse_rows", "purchases"
    )
