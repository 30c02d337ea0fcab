"""The ten reporting outputs: hand-derived results and DuckDB reference SQL."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartlake import jobs
from cartlake.operators.cleaning import clean_events
from cartlake.plans import metrics, reports
from conftest import assert_same_rows, duck, normalized
from golden import GOLDEN_EXPECTED, golden_events

REPORTS = {
    "monthly_active_users": (metrics.monthly_active_users, metrics.MONTHLY_ACTIVE_USERS_SQL),
    "daily_customers": (metrics.daily_customers, metrics.DAILY_CUSTOMERS_SQL),
    "unique_customers_by_day": (metrics.unique_customers_by_day, metrics.UNIQUE_CUSTOMERS_BY_DAY_SQL),
    "daily_traffic": (metrics.daily_traffic, metrics.DAILY_TRAFFIC_SQL),
    "daily_new_users": (metrics.daily_new_users, metrics.DAILY_NEW_USERS_SQL),
    "revenue_by_hour": (metrics.revenue_by_hour, metrics.REVENUE_BY_HOUR_SQL),
    "revenue_per_visitor": (metrics.revenue_per_visitor, metrics.REVENUE_PER_VISITOR_SQL),
    "top10_products_by_affinity": (metrics.top10_products_by_affinity, metrics.TOP10_PRODUCTS_BY_AFFINITY_SQL),
    "product_pair_counts": (metrics.product_pairs, metrics.PRODUCT_PAIR_COUNTS_SQL),
}

ORDERED = {"event_types", "revenue_per_visitor", "top10_products_by_affinity", "purchase_revenue_per_visitor"}

GOLDEN_ONLY = {
    "bounce_rate": metrics.bounce_rate,
    "event_types": metrics.event_types,
    "true_bounce_rate": reports.true_bounce_rate,
    "purchase_revenue_per_visitor": reports.purchase_revenue_per_visitor,
}


@pytest.mark.parametrize("name", sorted(GOLDEN_EXPECTED))
def test_golden(spark, name):
    fn = REPORTS[name][0] if name in REPORTS else GOLDEN_ONLY[name]
    out = fn(clean_events(golden_events(spark)))
    got = [tuple(r) for r in out.collect()]
    if name in ORDERED:
        assert got == GOLDEN_EXPECTED[name]
    else:
        assert normalized(got) == normalized(GOLDEN_EXPECTED[name])


def test_cleaning_counts(spark):
    e = clean_events(golden_events(spark))
    assert e.count() == 11
    assert e.where(F.col("brand") == "Not defined").count() == 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_against_reference_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    fn, sql = REPORTS[name]
    out = fn(jobs.warehouse_events(spark, tables))
    assert_same_rows(out, duck(tables, sql), ordered=name in ORDERED)


def test_unique_customers_equals_daily_customers(spark, sf01):
    a = jobs.daily_customers(spark, sf01)
    b = jobs.unique_customers_by_day(spark, sf01)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _in_order(rows, group, key):
    """Rows of each group in ascending order of their keys, missing values first."""
    groups = {}
    for row in rows:
        groups.setdefault(row[group], []).append(row)
    return [sorted(g, key=lambda r: [(r[k] is not None, r[k]) for k in key]) for g in groups.values()]


def plain_bounces(rows):
    """Each row without a later time after it, by the label of its own time."""
    found = Counter()
    for group in _in_order(rows, "user_session", ["event_time"]):
        for row, after in zip(group, [*group[1:], None]):
            if after is None or after["event_time"] is None:
                found[row["event_time"] and row["event_time"].strftime("%m-%d")] += 1
    return found


def plain_steps(rows):
    """Types of rows that a purchase of the same user follows."""
    found = Counter()
    for group in _in_order(rows, "user_id", ["event_time", "event_type"]):
        found.update(row["event_type"] for row, after in zip(group, group[1:]) if after["event_type"] == "purchase")
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_last_events_and_steps_match_a_plain_count(spark, data_root, folder):
    e = jobs.warehouse_events(spark, os.path.join(data_root, folder))
    rows = e.select("user_id", "user_session", "event_time", "event_type").collect()
    assert {r["day"]: r["cnt"] for r in metrics.bounce_rate(e).collect()} == plain_bounces(rows)
    steps = [(r["before_event"], r["cnt"]) for r in metrics.event_types(e).collect()]
    assert dict(steps) == plain_steps(rows)
    assert steps == sorted(steps, key=lambda s: (-s[1], s[0] is not None, s[0]))


def test_missing_and_tied_times(spark):
    """Worked out by hand. Rows are made up: (time, type, session), all of one user."""
    rows = [
        (None, "purchase", "a"), (None, "view", "a"), ("2024-03-01 10:00:00", "purchase", "a"),
        (None, "cart", "b"), (None, None, "b"), ("2024-03-01 10:00:00", "cart", "c"), ("2024-03-01 10:00:00", "view", "c"),
    ]
    e = spark.createDataFrame(rows, "at string, event_type string, user_session string").select(
        F.to_timestamp("at").alias("event_time"), "event_type", "user_session", F.lit(1).cast("long").alias("user_id"))
    # Session a: its last row and one of two without a time; b: both of its rows; c: its last row.
    assert {r["day"]: r["cnt"] for r in metrics.bounce_rate(e).collect()} == {"03-01": 2, None: 3}
    # Order: none, cart, purchase, view without a time, then cart, purchase, view at ten.
    assert [tuple(r) for r in metrics.event_types(e).collect()] == [("cart", 2)]
