"""Streaming jobs: land files in two waves with a restart between, compare with batch results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartlake import jobs
from cartlake.plans import ingest, metrics, quality, reports
from cartlake.session import new_work_dir
from cartlake.sources.tables import read_events, read_raw_lines
from cartlake.streaming import incremental as inc


def _same(a, b):
    a = a.select(*sorted(a.columns))
    b = b.select(*sorted(b.columns))
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _land_months(events, landing, months):
    for m in months:
        events.where(F.col("source_month") == m).write.mode("append").parquet(landing)


@pytest.fixture(scope="module")
def landed(spark, sf01):
    events = read_events(spark, sf01)
    months = sorted(r[0] for r in events.select("source_month").distinct().collect())
    return events, months


JOBS = {
    "revenue_by_hour": (inc.revenue_by_hour, lambda s, o: inc.latest_version(s, o), metrics.revenue_by_hour),
    "daily_visitors": (inc.daily_visitors, lambda s, o: inc.latest_version(s, o), metrics.daily_customers),
    "monthly_active_users": (inc.monthly_active_users, lambda s, o: inc.latest_version(s, o), metrics.monthly_active_users),
    "session_summary": (inc.session_summary, inc.read_session_summary, reports.session_summary),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_stream_with_restart_matches_batch(spark, landed, name):
    events, months = landed
    run, read, batch = JOBS[name]
    work = new_work_dir(spark, f"test-stream-{name}")
    landing, out, ckpt = work + "/tables/shop_events", work + "/out", work + "/ckpt"
    half = len(months) // 2
    _land_months(events, landing, months[:half])
    run(inc.event_stream(spark, landing, 8), out, ckpt)
    _land_months(events, landing, months[half:])
    run(inc.event_stream(spark, landing, 8), out, ckpt)
    got = read(spark, out)
    if name == "daily_visitors":
        got = got.select("day", "daily_visitor")
    assert _same(got, batch(jobs.warehouse_events(spark, work + "/tables")))


def test_hourly_counts_with_restart(spark, landed):
    events, months = landed
    work = new_work_dir(spark, "test-stream-hourly")
    landing, out, ckpt = work + "/tables/shop_events", work + "/out", work + "/ckpt"
    _land_months(events, landing, months[:3])
    inc.hourly_event_counts(inc.event_stream(spark, landing, 8), out, ckpt)
    _land_months(events, landing, months[3:])
    inc.hourly_event_counts(inc.event_stream(spark, landing, 8), out, ckpt)
    got = inc.read_hourly_event_counts(spark, out)
    e = jobs.warehouse_events(spark, work + "/tables").where(F.col("event_time").isNotNull())
    want = e.groupBy(F.date_trunc("hour", "event_time").alias("window_start"), "event_type").agg(
        F.count(F.lit(1)).alias("events"))
    assert _same(got, want)


def test_event_dedup_with_restart(spark, landed):
    events, months = landed
    work = new_work_dir(spark, "test-stream-dedup")
    landing, out, ckpt = work + "/tables/shop_events", work + "/out", work + "/ckpt"
    _land_months(events, landing, months[:5])
    inc.event_dedup(inc.event_stream(spark, landing, 8), out, ckpt)
    _land_months(events, landing, months[5:])
    # A copy of an early month arrives again much later and must be dropped.
    _land_months(events, landing, months[:1])
    inc.event_dedup(inc.event_stream(spark, landing, 8), out, ckpt)
    got = inc.read_event_dedup(spark, out)
    assert _same(got, quality.exact_event_dedup(events))


def test_lake_ingest_with_restart(spark, sf01):
    lines = read_raw_lines(spark, sf01)
    work = new_work_dir(spark, "test-stream-ingest")
    landing = work + "/landing"
    deliveries = lines.select("source_file", "delivered_at").distinct().orderBy("delivered_at").collect()
    args = (work + "/lake", work + "/quarantine", work + "/ckpt")
    for i, d in enumerate(deliveries):
        lines.where((F.col("source_file") == d[0]) & (F.col("delivered_at") == d[1])).write.mode(
            "append").parquet(landing)
        if i in (0, len(deliveries) - 1):
            inc.lake_ingest(inc.raw_line_stream(spark, landing, 4), *args)
    got = inc.read_ingested(spark, work + "/lake")
    parsed = ingest.parse_raw_lines(lines).where(F.col("error").isNull()).select(
        *inc.LINE_KEY, *[c for c in got.columns if c not in inc.LINE_KEY and c != "source_month"],
        ingest.source_month_of().alias("source_month"))
    assert _same(got, parsed)
    latest = inc.latest_delivery_view(got).drop(*inc.LINE_KEY)
    assert _same(latest, ingest.raw_lines_to_lake_rows(lines))


def test_late_rows_update_their_session(spark):
    # Events made up for the test: a session, a much later one, then rows of the first that come
    # months late, one of them without a time.
    work = new_work_dir(spark, "test-stream-late")
    landing, out, ckpt = work + "/landing", work + "/out", work + "/ckpt"
    waves = [
        [("2024-01-05 10:00:00", "view", 1, 2.0, 7, "s"), ("2024-01-05 10:05:00", "purchase", 2, 3.5, 7, "s")],
        [("2024-12-05 10:00:00", "view", 1, 2.0, 8, "t")],
        [("2024-01-05 09:59:00", "cart", 2, 3.5, 7, "s"), (None, "view", 3, 1.0, 9, "s")],
    ]
    for wave in waves:
        rows = spark.createDataFrame(
            wave, "at string, event_type string, product_id long, price double, user_id long, user_session string")
        rows.select(
            F.to_timestamp("at").alias("event_time"), "event_type", "product_id", F.lit(None).cast("long").alias("category_id"),
            F.lit(None).cast("string").alias("category_code"), F.lit(None).cast("string").alias("brand"),
            "price", "user_id", "user_session", F.lit(None).cast("date").alias("source_month"),
        ).write.mode("append").parquet(landing)
        inc.session_summary(inc.event_stream(spark, landing, 8), out, ckpt)
    s = inc.read_session_summary(spark, out).where("user_session = 's'").collect()
    assert len(s) == 1
    s = s[0]
    assert (s.user_id, s.users, s.duration_s, s.events, s.products, s.revenue) == (7, 2, 360, 4, 3, 3.5)
    assert (s.views, s.carts, s.removes, s.purchases) == (2, 1, 0, 1)
