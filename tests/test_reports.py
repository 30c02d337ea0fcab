"""Reports and quality checks against their DuckDB reference SQL."""

from __future__ import annotations

import os

import pytest

from cartlake import jobs
from cartlake.plans import campaigns, dashboard, ingest, journeys, quality, reports
from conftest import assert_same_rows, duck

CASES = {
    "daily_conversion_funnel": (jobs.daily_conversion_funnel, reports.DAILY_CONVERSION_FUNNEL_SQL),
    "session_conversion_rate_monthly": (jobs.session_conversion_rate_monthly, reports.SESSION_CONVERSION_RATE_MONTHLY_SQL),
    "cart_abandonment_daily": (jobs.cart_abandonment_daily, reports.CART_ABANDONMENT_DAILY_SQL),
    "true_bounce_rate": (jobs.true_bounce_rate, reports.TRUE_BOUNCE_RATE_SQL),
    "sessions_by_end_date": (jobs.sessions_by_end_date, reports.SESSIONS_BY_END_DATE_SQL),
    "sessions_by_start_month_funnel": (jobs.sessions_by_start_month_funnel, reports.SESSIONS_BY_START_MONTH_FUNNEL_SQL),
    "monthly_kpi_changes": (jobs.monthly_kpi_changes, reports.MONTHLY_KPI_CHANGES_SQL),
    "feature_effect_test": (jobs.feature_effect_test, reports.FEATURE_EFFECT_TEST_SQL),
    "dashboard_cube": (jobs.dashboard_cube, dashboard.DASHBOARD_CUBE_SQL),
    "daily_metric_alerts": (jobs.daily_metric_alerts, dashboard.DAILY_METRIC_ALERTS_SQL),
    "abandoned_cart_reminders": (jobs.abandoned_cart_reminders, campaigns.ABANDONED_CART_REMINDERS_SQL),
    "discount_sales_effect": (jobs.discount_sales_effect, campaigns.DISCOUNT_SALES_EFFECT_SQL),
    "redelivery_diff": (jobs.redelivery_diff, ingest.REDELIVERY_DIFF_SQL),
    "session_summary": (jobs.session_summary, reports.SESSION_SUMMARY_SQL),
    "average_purchase_value": (jobs.average_purchase_value, reports.AVERAGE_PURCHASE_VALUE_SQL),
    "purchase_revenue_per_visitor": (jobs.purchase_revenue_per_visitor, reports.PURCHASE_REVENUE_PER_VISITOR_SQL),
    "cumulative_daily_revenue": (jobs.cumulative_daily_revenue, reports.CUMULATIVE_DAILY_REVENUE_SQL),
    "product_funnel": (jobs.product_funnel, reports.PRODUCT_FUNNEL_SQL),
    "brand_monthly_revenue": (jobs.brand_monthly_revenue, reports.BRAND_MONTHLY_REVENUE_SQL),
    "top_brands_by_buyers": (jobs.top_brands_by_buyers, reports.TOP_BRANDS_BY_BUYERS_SQL),
    "category_revenue_rollup": (jobs.category_revenue_rollup, reports.CATEGORY_REVENUE_ROLLUP_SQL),
    "top_products_by_revenue_monthly": (jobs.top_products_by_revenue_monthly, reports.TOP_PRODUCTS_BY_REVENUE_MONTHLY_SQL),
    "remove_from_cart_rate": (jobs.remove_from_cart_rate, reports.REMOVE_FROM_CART_RATE_SQL),
    "daily_new_users_dated": (jobs.daily_new_users_dated, reports.DAILY_NEW_USERS_DATED_SQL),
    "user_activity_profile": (jobs.user_activity_profile, reports.USER_ACTIVITY_PROFILE_SQL),
    "weekly_active_users": (jobs.weekly_active_users, reports.WEEKLY_ACTIVE_USERS_SQL),
    "hourly_weekday_traffic": (jobs.hourly_weekday_traffic, reports.HOURLY_WEEKDAY_TRAFFIC_SQL),
    "repeat_purchase_rate_monthly": (jobs.repeat_purchase_rate_monthly, reports.REPEAT_PURCHASE_RATE_MONTHLY_SQL),
    "monthly_retention_cohorts": (jobs.monthly_retention_cohorts, reports.MONTHLY_RETENTION_COHORTS_SQL),
    "time_to_first_purchase": (jobs.time_to_first_purchase, reports.TIME_TO_FIRST_PURCHASE_SQL),
    "rolling_active_users": (jobs.rolling_active_users, reports.ROLLING_ACTIVE_USERS_SQL),
    "rfm_scores": (jobs.rfm_scores, reports.RFM_SCORES_SQL),
    "cart_to_purchase_latency": (jobs.cart_to_purchase_latency, reports.CART_TO_PURCHASE_LATENCY_SQL),
    "exact_event_dedup": (jobs.exact_event_dedup, quality.EXACT_EVENT_DEDUP_SQL),
    "duplicate_event_report": (jobs.duplicate_event_report, quality.DUPLICATE_EVENT_REPORT_SQL),
    "column_null_profile": (jobs.column_null_profile, quality.COLUMN_NULL_PROFILE_SQL),
    "late_event_report": (jobs.late_event_report, quality.LATE_EVENT_REPORT_SQL),
    "event_validation_report": (jobs.event_validation_report, quality.EVENT_VALIDATION_REPORT_SQL),
    "brand_variants": (jobs.brand_variants, quality.BRAND_VARIANTS_SQL),
    "product_price_changes": (jobs.product_price_changes, quality.PRODUCT_PRICE_CHANGES_SQL),
    "product_price_stats_monthly": (jobs.product_price_stats_monthly, quality.PRODUCT_PRICE_STATS_MONTHLY_SQL),
    "bot_user_detection": (jobs.bot_user_detection, quality.BOT_USER_DETECTION_SQL),
    "human_daily_customers": (jobs.human_daily_customers, quality.HUMAN_DAILY_CUSTOMERS_SQL),
    "catalog_mismatch_report": (jobs.catalog_mismatch_report, quality.CATALOG_MISMATCH_REPORT_SQL),
    "discount_depth_monthly": (jobs.discount_depth_monthly, quality.DISCOUNT_DEPTH_MONTHLY_SQL),
    "next_event_in_session": (jobs.next_event_in_session, journeys.NEXT_EVENT_IN_SESSION_SQL),
    "next_event_by_user": (jobs.next_event_by_user, journeys.NEXT_EVENT_BY_USER_SQL),
    "session_paths": (jobs.session_paths, journeys.SESSION_PATHS_SQL),
    "inactivity_sessions": (jobs.inactivity_sessions, journeys.INACTIVITY_SESSIONS_SQL),
}

ORDERED = {"purchase_revenue_per_visitor", "session_paths"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_against_reference_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, tables), duck(tables, sql), ordered=name in ORDERED)


def test_blocking_rule_stops_the_run(spark, sf01):
    from cartlake.sources.tables import read_events

    events = read_events(spark, sf01)
    with pytest.raises(quality.ValidationError):
        quality.event_validation_report(events, blocking=["null_user_session"])
    clean = events.where("user_session IS NOT NULL")
    report = quality.event_validation_report(clean, blocking=["null_user_session"])
    assert report.count() == len(quality.VALIDATION_RULES)
    with pytest.raises(ValueError):
        quality.event_validation_report(events, blocking=["no_such_rule"])
