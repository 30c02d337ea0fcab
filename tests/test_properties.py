"""Laws the reports obey, and checks on the physical plans Spark chooses."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartlake import jobs
from cartlake.plans import metrics
from cartlake.sources import lake
from cartlake.session import new_work_dir
from cartlake.sources.tables import read_events


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _clean_no_nulls(spark, tables):
    e = jobs.warehouse_events(spark, tables)
    return e.where(F.col("event_time").isNotNull() & F.col("user_id").isNotNull())


def test_new_users_sum_to_distinct_users(spark, sf01):
    e = _clean_no_nulls(spark, sf01)
    total = metrics.daily_new_users(e).agg(F.sum("daily_new_user")).first()[0]
    assert total == e.select("user_id").distinct().count()


def test_session_ends_sum_to_distinct_sessions(spark, sf01):
    e = _clean_no_nulls(spark, sf01)
    total = metrics.bounce_rate(e).agg(F.sum("cnt")).first()[0]
    assert total == e.select("user_session").distinct().count()


@pytest.mark.parametrize("report", ["monthly_active_users", "event_types", "bounce_rate",
                                    "revenue_per_visitor", "top10_products_by_affinity"])
def test_results_survive_repartitioning(spark, sf01, report):
    e = jobs.warehouse_events(spark, sf01)
    shuffled = e.repartition(13, F.rand(seed=1)).orderBy(F.rand(seed=2))
    a = getattr(metrics, report)(e)
    b = getattr(metrics, report)(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_month_filter_reaches_the_scan(spark, sf01):
    path = new_work_dir(spark, "test-prune") + "/lake"
    events = read_events(spark, sf01)
    lake.write_months(events, path, "replace")
    picked = lake.read_selected_months(spark, path, {2024: [6]})
    plan = _plan(picked)
    assert "PartitionFilters: [isnotnull(source_month" in plan and "2024-06-01" in plan
    assert picked.select("source_month").distinct().collect()[0][0] == dt.date(2024, 6, 1)


def test_revenue_per_visitor_needs_no_join(spark, sf01):
    plan = _plan(jobs.revenue_per_visitor(spark, sf01))
    assert "Join" not in plan


@pytest.mark.parametrize("report", ["monthly_active_users", "daily_customers", "daily_traffic",
                                    "daily_new_users", "bounce_rate", "event_types", "revenue_by_hour",
                                    "revenue_per_visitor", "top10_products_by_affinity"])
def test_no_python_in_reporting_plans(spark, sf01, report):
    plan = _plan(getattr(jobs, report)(spark, sf01))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_filters_and_columns_reach_parquet(spark, sf01):
    plan = _plan(jobs.revenue_by_hour(spark, sf01))
    assert "EqualTo(event_type,purchase)" in plan
    assert "ReadSchema: struct<event_time:timestamp,event_type:string,price:double,user_session:string>" in plan
