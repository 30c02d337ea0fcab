"""Runnable jobs: one function per output, each ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` is the folder holding the shop's tables (``shop_events``,
``raw_event_lines``, ``product_catalog``, ``user_churn_labels``), each as
``<name>.parquet`` or a folder of that name. Jobs that write tables put
them in a fresh folder below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.operators.cleaning import clean_events
from cartlake.plans import (
    affinity,
    approx,
    campaigns,
    dashboard,
    ingest,
    journeys,
    marts,
    metrics,
    models,
    primitives,
    quality,
    reports,
)
from cartlake.session import new_work_dir, shared_dir
from cartlake.sources import lake
from cartlake.sources.tables import (
    EVENTS,
    read_catalog,
    read_churn_labels,
    read_events,
    read_raw_lines,
    table_path,
)


def warehouse_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake's events after warehouse cleaning, all months."""
    return clean_events(read_events(spark, tables_dir))


# --- the ten reporting outputs ---------------------------------------------


def monthly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.monthly_active_users(warehouse_events(spark, tables_dir))


def daily_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.daily_customers(warehouse_events(spark, tables_dir))


def unique_customers_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.unique_customers_by_day(warehouse_events(spark, tables_dir))


def daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.daily_traffic(warehouse_events(spark, tables_dir))


def daily_new_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.daily_new_users(warehouse_events(spark, tables_dir))


def bounce_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.bounce_rate(warehouse_events(spark, tables_dir))


def event_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.event_types(warehouse_events(spark, tables_dir))


def revenue_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.revenue_by_hour(warehouse_events(spark, tables_dir))


def revenue_per_visitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.revenue_per_visitor(warehouse_events(spark, tables_dir))


def top10_products_by_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.top10_products_by_affinity(warehouse_events(spark, tables_dir))


def product_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.product_pairs(warehouse_events(spark, tables_dir))


# --- engagement, conversion and revenue reports -----------------------------


def daily_conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_conversion_funnel(warehouse_events(spark, tables_dir))


def session_conversion_rate_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.session_conversion_rate_monthly(warehouse_events(spark, tables_dir))


def cart_abandonment_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cart_abandonment_daily(warehouse_events(spark, tables_dir))


def true_bounce_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.true_bounce_rate(warehouse_events(spark, tables_dir))


def sessions_by_end_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sessions_by_end_date(warehouse_events(spark, tables_dir))


def sessions_by_start_month_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sessions_by_start_month_funnel(warehouse_events(spark, tables_dir))


def monthly_kpi_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_kpi_changes(warehouse_events(spark, tables_dir))


def feature_effect_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature's users are those with an odd id, which stands in for a real assignment."""
    has_feature = F.pmod("user_id", F.lit(2)) == 1
    return reports.feature_effect_test(warehouse_events(spark, tables_dir), has_feature)


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.session_summary(warehouse_events(spark, tables_dir))


def average_purchase_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.average_purchase_value(warehouse_events(spark, tables_dir))


def purchase_revenue_per_visitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.purchase_revenue_per_visitor(warehouse_events(spark, tables_dir))


def cumulative_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cumulative_daily_revenue(warehouse_events(spark, tables_dir))


def product_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_funnel(warehouse_events(spark, tables_dir))


def brand_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.brand_monthly_revenue(warehouse_events(spark, tables_dir))


def top_brands_by_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_brands_by_buyers(warehouse_events(spark, tables_dir))


def category_revenue_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_revenue_rollup(warehouse_events(spark, tables_dir))


def top_products_by_revenue_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_products_by_revenue_monthly(warehouse_events(spark, tables_dir))


def remove_from_cart_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.remove_from_cart_rate(warehouse_events(spark, tables_dir))


def daily_new_users_dated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_new_users_dated(warehouse_events(spark, tables_dir))


def user_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.user_activity_profile(warehouse_events(spark, tables_dir))


def weekly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekly_active_users(warehouse_events(spark, tables_dir))


def hourly_weekday_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_weekday_traffic(warehouse_events(spark, tables_dir))


def repeat_purchase_rate_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.repeat_purchase_rate_monthly(warehouse_events(spark, tables_dir))


def monthly_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_retention_cohorts(warehouse_events(spark, tables_dir))


def time_to_first_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.time_to_first_purchase(warehouse_events(spark, tables_dir))


def rolling_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rolling_active_users(warehouse_events(spark, tables_dir))


def rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rfm_scores(warehouse_events(spark, tables_dir))


def cart_to_purchase_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cart_to_purchase_latency(warehouse_events(spark, tables_dir))


# --- data-quality reports on the lake as loaded -----------------------------


def exact_event_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.exact_event_dedup(read_events(spark, tables_dir))


def duplicate_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_event_report(read_events(spark, tables_dir))


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.column_null_profile(read_events(spark, tables_dir))


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_event_report(read_events(spark, tables_dir))


def event_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.event_validation_report(read_events(spark, tables_dir))


def brand_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.brand_variants(read_events(spark, tables_dir))


def product_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.product_price_changes(read_events(spark, tables_dir))


def product_price_stats_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.product_price_stats_monthly(read_events(spark, tables_dir))


def bot_user_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.bot_user_detection(read_events(spark, tables_dir))


def human_daily_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.human_daily_customers(read_events(spark, tables_dir))


def catalog_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.catalog_mismatch_report(read_events(spark, tables_dir), read_catalog(spark, tables_dir))


def discount_depth_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.discount_depth_monthly(read_events(spark, tables_dir), read_catalog(spark, tables_dir))


# --- successors, paths and gap sessions -----------------------------------


def next_event_in_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.next_event_in_session(warehouse_events(spark, tables_dir))


def next_event_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.next_event_by_user(warehouse_events(spark, tables_dir))


def session_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.session_paths(warehouse_events(spark, tables_dir))


def inactivity_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.inactivity_sessions(read_events(spark, tables_dir))


# --- ingestion: raw lines, lake and warehouse -------------------------------

# Months reloaded by the reload jobs: a mid-year and a year-end month.
RELOAD_MONTHS = [dt.date(2024, 6, 1), dt.date(2024, 12, 1)]

# Months read by the monthly jobs unless told otherwise.
DEFAULT_MONTHS = {2023: [11, 12], 2024: [1, 2, 3]}


def redelivery_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.redelivery_diff(read_raw_lines(spark, tables_dir))


def parse_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.parse_raw_lines(read_raw_lines(spark, tables_dir))


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the bad fields of every landed line and write them beside the lake."""
    work = new_work_dir(spark, "quarantine")
    path = work + "/quarantine"
    ingest.quarantine_bad_lines(read_raw_lines(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def raw_to_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "lake")
    return ingest.raw_to_lake(
        spark, read_raw_lines(spark, tables_dir), work + "/lake", None, work + "/quarantine"
    )


def raw_lake_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.raw_lake_reconciliation(read_raw_lines(spark, tables_dir))


def redelivered_file_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "upsert")
    return ingest.apply_deliveries(
        spark, read_raw_lines(spark, tables_dir), work + "/lake", work + "/quarantine"
    )


def read_selected_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lake.read_selected_months(spark, table_path(tables_dir, EVENTS), DEFAULT_MONTHS)


def lake_to_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "warehouse")
    return ingest.lake_to_warehouse(spark, read_events(spark, tables_dir), work + "/warehouse")


def month_reload_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "reload")
    return ingest.month_reload(
        spark, read_events(spark, tables_dir), work + "/warehouse", RELOAD_MONTHS, "replace"
    )


def month_reload_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "reload")
    return ingest.month_reload(
        spark, read_events(spark, tables_dir), work + "/warehouse", RELOAD_MONTHS, "append"
    )


def build_marts(spark: SparkSession, tables_dir: str, namespace: str | None = None) -> DataFrame:
    """Build staging and the ten outputs in a fresh development namespace."""
    work = new_work_dir(spark, "marts")
    ns = namespace or f"cartlake_dev_{uuid.uuid4().hex[:8]}"
    return marts.build_marts(spark, warehouse_events(spark, tables_dir), ns, work + f"/{ns}.db")


def dashboard_cube(spark: SparkSession, tables_dir: str, namespace: str | None = None) -> DataFrame:
    """Build the cube as a table, by default in a fresh development namespace."""
    ns = namespace or f"cartlake_dev_{uuid.uuid4().hex[:8]}"
    cube = dashboard.dashboard_cube(warehouse_events(spark, tables_dir))
    return marts.publish(cube, ns, "dashboard_cube", new_work_dir(spark, "marts") + f"/{ns}.db")


def daily_metric_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.daily_metric_alerts(warehouse_events(spark, tables_dir))


# --- whom to write to, what to offer -------------------------------------------


def abandoned_cart_reminders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaigns.abandoned_cart_reminders(warehouse_events(spark, tables_dir))


def purchase_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaigns.purchase_sequences(warehouse_events(spark, tables_dir))


def discount_sales_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaigns.discount_sales_effect(warehouse_events(spark, tables_dir), read_catalog(spark, tables_dir))


# --- products bought or viewed together -------------------------------------


def also_viewed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return affinity.also_viewed_products(warehouse_events(spark, tables_dir))


def product_copurchase_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return affinity.product_copurchase_components(warehouse_events(spark, tables_dir))


def product_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return affinity.product_pagerank(warehouse_events(spark, tables_dir))


def frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return affinity.frequent_itemsets(warehouse_events(spark, tables_dir))


def association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return affinity.association_rules(warehouse_events(spark, tables_dir))


# --- estimates and samples --------------------------------------------------


def approx_daily_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_daily_visitors(warehouse_events(spark, tables_dir))


def approx_monthly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_monthly_active_users(warehouse_events(spark, tables_dir))


def approx_price_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_price_quantiles_by_category(warehouse_events(spark, tables_dir))


def sampled_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.sampled_sessions(warehouse_events(spark, tables_dir))


def approx_heavy_hitter_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_heavy_hitter_products(read_events(spark, tables_dir))


# --- models ---------------------------------------------------------------------


def _keep_quality(spark: SparkSession, model: str, figures: dict[str, float | None]) -> None:
    """Append a model's figures for held-out rows to the table ``model_quality`` in the shared folder."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(model, figure, value, now) for figure, value in figures.items() if value is not None]
    table = spark.createDataFrame(rows, "model string, figure string, value double, measured_at timestamp")
    table.coalesce(1).write.mode("append").parquet(f"{shared_dir(spark)}/model_quality")


def churn_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores, area = models.churn_prediction(
        warehouse_events(spark, tables_dir), read_churn_labels(spark, tables_dir)
    )
    _keep_quality(spark, "churn_prediction", {"test_roc_area": area})
    return scores


def customer_value_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    forecast, quality = models.customer_value_forecast(warehouse_events(spark, tables_dir))
    _keep_quality(spark, "customer_value_forecast", quality or {})
    return forecast


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.customer_segments(warehouse_events(spark, tables_dir))


def purchase_propensity_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores, area = models.purchase_propensity_session(warehouse_events(spark, tables_dir))
    _keep_quality(spark, "purchase_propensity_session", {"test_roc_area": area})
    return scores


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.product_recommendations(warehouse_events(spark, tables_dir))


def daily_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.daily_demand_forecast(warehouse_events(spark, tables_dir))


# --- building blocks -------------------------------------------------------------


def _table_name(purpose: str) -> str:
    return f"cartlake_{purpose}_{uuid.uuid4().hex[:10]}"


def _catalog_location(spark: SparkSession, purpose: str) -> str:
    """A fresh database with its files below the shared folder; returns its name."""
    db = _table_name(purpose)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{new_work_dir(spark, purpose)}/{db}.db'")
    return db


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.project_columns(warehouse_events(spark, tables_dir))


def filter_equals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.filter_equals(warehouse_events(spark, tables_dir))


def filter_is_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.filter_is_null(warehouse_events(spark, tables_dir))


def derived_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.derived_table(warehouse_events(spark, tables_dir))


def join_inner_equi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.join_inner_equi(warehouse_events(spark, tables_dir))


def agg_count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.agg_count_rows(warehouse_events(spark, tables_dir))


def agg_count_non_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.agg_count_non_null(warehouse_events(spark, tables_dir))


def agg_count_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.agg_count_distinct(warehouse_events(spark, tables_dir))


def agg_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.agg_sum(warehouse_events(spark, tables_dir))


def agg_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.agg_min(warehouse_events(spark, tables_dir))


def agg_distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.agg_distinct_rows(warehouse_events(spark, tables_dir))


def agg_multi_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.agg_multi_key(warehouse_events(spark, tables_dir))


def window_next_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.window_next_event_time(warehouse_events(spark, tables_dir))


def sort_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.sort_rows(warehouse_events(spark, tables_dir))


def cast_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.cast_to_date(warehouse_events(spark, tables_dir))


def format_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.format_month(warehouse_events(spark, tables_dir))


def format_month_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.format_month_day(warehouse_events(spark, tables_dir))


def format_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.format_hour(warehouse_events(spark, tables_dir))


def rounded_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.rounded_ratio_by_day(warehouse_events(spark, tables_dir))


def drop_null_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.drop_null_sessions(read_events(spark, tables_dir))


def fill_missing_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.fill_missing_brand(read_events(spark, tables_dir))


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.parse_event_time(read_raw_lines(spark, tables_dir))


def union_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.union_months(spark, table_path(tables_dir, EVENTS))


def scan_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_events(spark, tables_dir)


def sink_parquet_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = new_work_dir(spark, "append") + "/events"
    return primitives.sink_parquet_append(spark, warehouse_events(spark, tables_dir), path)


def sink_lake_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = new_work_dir(spark, "lake-month") + "/lake"
    return primitives.sink_lake_month(spark, read_events(spark, tables_dir), path)


def sink_table_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = _catalog_location(spark, "append")
    return primitives.sink_table_append(spark, warehouse_events(spark, tables_dir), f"{db}.events")


def sink_table_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = _catalog_location(spark, "replace")
    return primitives.sink_table_replace(spark, warehouse_events(spark, tables_dir), f"{db}.events")


def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = _catalog_location(spark, "scan")
    warehouse_events(spark, tables_dir).write.saveAsTable(f"{db}.events")
    return spark.table(f"{db}.events")


def sink_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = _catalog_location(spark, "view")
    warehouse_events(spark, tables_dir).write.saveAsTable(f"{db}.events")
    return primitives.sink_view(spark, f"{db}.events", f"{db}.monthly_active_users")


def sink_month_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = new_work_dir(spark, "by-month") + "/staging"
    return primitives.sink_month_partitioned(spark, warehouse_events(spark, tables_dir), path)


def sink_user_clustered(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = _catalog_location(spark, "clustered")
    return primitives.sink_user_clustered(spark, warehouse_events(spark, tables_dir), f"{db}.events")
