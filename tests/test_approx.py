"""Estimates against exact answers, and the session sample's laws."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from cartlake import jobs
from cartlake.plans import approx, metrics
from cartlake.plans.metrics import CLEAN_CTE
from conftest import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_daily_visitors_within_bound(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    est = {r["day"]: r["daily_visitor_est"] for r in jobs.approx_daily_visitors(spark, tables).collect()}
    _, exact = duck(tables, f"WITH {CLEAN_CTE} SELECT CAST(t AS DATE), count(DISTINCT user_id) FROM e "
                            "WHERE t IS NOT NULL AND user_id IS NOT NULL GROUP BY 1")
    assert set(est) == {d for d, _ in exact}
    for d, n in exact:
        assert abs(est[d] - n) <= max(0.05 * n, 3), (d, est[d], n)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_monthly_active_users_within_bound(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    est = {(r["month"], r["event_type"]): r["cnt_est"]
           for r in jobs.approx_monthly_active_users(spark, tables).collect()}
    _, exact = duck(tables, f"WITH {CLEAN_CTE} SELECT strftime(t, '%Y-%m'), event_type, count(DISTINCT user_id) "
                            "FROM e WHERE t IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2")
    assert set(est) == {(m, t) for m, t, _ in exact}
    for m, t, n in exact:
        assert abs(est[(m, t)] - n) <= max(0.02 * n, 3)


def test_price_quantiles_rank_error(spark, sf01):
    out = {r["category_id"]: r for r in jobs.approx_price_quantiles_by_category(spark, sf01).collect()}
    e = jobs.warehouse_events(spark, sf01).where(
        (F.col("event_type") == "purchase") & F.col("price").isNotNull())
    prices = {}
    for r in e.select("category_id", "price").collect():
        prices.setdefault(r[0], []).append(r[1])
    assert set(out) == set(prices)
    for cat, ps in prices.items():
        n = len(ps)
        assert out[cat]["n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = out[cat][col]
            assert v in ps
            assert sum(p <= v for p in ps) >= (q - 0.01) * n
            assert sum(p < v for p in ps) <= (q + 0.01) * n


def test_heavy_hitters(spark, sf01):
    got = {r["product_id"]: r["views_est"] for r in jobs.approx_heavy_hitter_products(spark, sf01).collect()}
    _, rows = duck(sf01, "SELECT product_id, count(*) FROM shop_events WHERE event_type = 'view' "
                         "AND product_id IS NOT NULL GROUP BY 1")
    total = sum(c for _, c in rows)
    exact = dict(rows)
    for p, c in exact.items():
        if c >= 0.01 * total:
            assert p in got
    for p, est in got.items():
        assert exact[p] >= 0.009 * total
        assert abs(est - exact[p]) <= 0.001 * total


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_sampled_sessions(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    e = jobs.warehouse_events(spark, tables)
    s1 = approx.sampled_sessions(e, 0.01, 7)
    s2 = approx.sampled_sessions(e, 0.01, 7)
    assert s1.exceptAll(s2).count() == 0 and s2.exceptAll(s1).count() == 0
    kept = s1.select("user_session").distinct()
    whole = e.join(kept, "user_session")
    assert whole.count() == s1.count()
    starts = e.groupBy("user_session").agg(F.to_date(F.min("event_time")).alias("d"))
    per_day = starts.groupBy("d").count().collect()
    chosen = {r["start_day"]: r["n"] for r in
              s1.groupBy("start_day").agg(F.count_distinct("user_session").alias("n")).collect()}
    f = 0.01
    for r in per_day:
        n = r["count"]
        k = chosen.get(r["d"], 0)
        assert abs(k - n * f) <= 3 * math.sqrt(n * f * (1 - f)) + 1


def test_sketches_merge_to_month(spark, sf01):
    from cartlake.operators.sketches import merged_estimate

    daily = approx.daily_visitor_sketches(jobs.warehouse_events(spark, sf01))
    monthly = daily.groupBy(F.date_format("day", "yyyy-MM").alias("month")).agg(
        merged_estimate("visitors_sketch").alias("est"))
    exact = {r["month"]: r["cnt"] for r in metrics.monthly_active_users(
        jobs.warehouse_events(spark, sf01).where(F.col("user_id").isNotNull())
        .withColumn("event_type", F.lit("any"))).collect()}
    for r in monthly.collect():
        if r["month"] is None:
            continue
        assert abs(r["est"] - exact[r["month"]]) <= max(0.05 * exact[r["month"]], 3)
