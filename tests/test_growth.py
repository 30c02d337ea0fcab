"""Work that must grow no faster than the events."""

from __future__ import annotations

import datetime as dt
import os
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cartlake.plans import dashboard, journeys, marts, metrics
from cartlake.schema import EVENT_SCHEMA
from cartlake.session import prepare
from cartlake.streaming import incremental as inc


def events(spark, n=42):
    """Made-up events: a few users and sessions, some minutes apart."""
    start = dt.datetime(2024, 1, 1)
    rows = [
        (start + dt.timedelta(minutes=17 * i), "purchase" if i % 5 == 0 else "view", i % 7, 1, "a.b", "x", 1.0, i % 3, f"s{i % 6}", dt.date(2024, 1, 1))
        for i in range(n)
    ]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_the_cube_repeats_only_sums(spark):
    """No user or session is repeated for the eight choices of filters."""
    lines = plan(dashboard.dashboard_cube(events(spark))).splitlines()
    repeated = [lines[i + 1] for i, line in enumerate(lines) if "Generate explode" in line]
    assert repeated and not [line for line in repeated if "Aggregate [" in line and "user_" in line.split("]")[0]]


def test_session_summaries_do_not_repeat_rows_for_distinct_counts(spark):
    found = inc.summaries(inc.merged_parts(inc.session_parts(events(spark))))
    assert "Expand" not in plan(found)
    assert {tuple(r) for r in found.select("user_session", "users", "products").collect()} == {(f"s{k}", 1, 7) for k in range(6)}


def test_only_copies_are_spread_anew(spark):
    """Keys without copies are not dealt out again after they have been put in order."""
    text = plan(journeys.next_event_in_session(events(spark)))
    below = text[text.index("RepartitionByExpression"):]
    assert "Window" not in below


def test_staging_has_more_buckets_for_more_rows(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(marts, "LEAST_BUCKETS", 2)
    monkeypatch.setattr(marts, "BUCKET_ROWS", 10)
    marts.build_marts(spark, events(spark), "growth_test", f"{tmp_path}/growth_test.db")
    described = {r["col_name"]: r["data_type"] for r in spark.sql("DESCRIBE EXTENDED growth_test.staging_events").collect()}
    assert described["Num Buckets"] == "5"


@pytest.mark.parametrize("job", [inc.revenue_by_hour, inc.daily_visitors, inc.monthly_active_users, inc.event_dedup])
def test_streams_pay_for_their_rows_and_not_for_state_partitions(spark, tmp_path, job):
    """Two batches of the same events, with no state store beside the progress of the stream."""
    landing, out, progress = (f"{tmp_path}/{name}" for name in ("landing", "out", "progress"))
    for _ in range(2):
        events(spark).coalesce(1).write.mode("append").parquet(landing)
        job(inc.event_stream(spark, landing), out, progress)
    assert not os.path.exists(f"{progress}/state")
    if job is inc.event_dedup:
        assert inc.read_event_dedup(spark, out).count() == 42
    elif job is inc.revenue_by_hour:
        assert inc.latest_version(spark, out).agg(F.sum("revenue")).first()[0] == 18
    else:
        counts = [r[-1] for r in inc.latest_version(spark, out).collect()]
        assert counts and set(counts) == {3}


def test_events_are_dealt_out_once_to_cut_hours_at_pauses(spark):
    text = journeys.inactivity_sessions(events(spark))._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\([^)]*event_time", text)


def test_events_are_dealt_out_once_to_put_hours_in_order(spark):
    text = metrics.event_types(events(spark))._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\([^)]*event_time", text)


def test_tasks_read_small_parts_of_a_shuffle_unless_a_size_was_chosen(spark):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    other = spark.newSession()
    other.conf.set(size, "5m")
    assert [prepare(x).conf.get(size) for x in (other, spark.newSession())] == ["5m", "16m"]


def test_files_are_written_small(spark, tmp_path):
    prepare(spark.newSession()).range(9).coalesce(1).write.parquet(f"{tmp_path}/t")
    column = pq.ParquetFile(next(tmp_path.glob("t/*.parquet"))).metadata.row_group(0).column(0)
    assert column.compression == "ZSTD"


def test_tasks_read_small_splits_unless_a_size_was_chosen(spark):
    for chosen, expected in ((None, "32m"), ("8m", "8m")):
        other = spark.newSession()
        if chosen:
            other.conf.set("spark.sql.files.maxPartitionBytes", chosen)
        assert prepare(other).conf.get("spark.sql.files.maxPartitionBytes") == expected


def test_events_are_put_in_order_without_the_buckets_of_staging(spark, monkeypatch, tmp_path):
    """A bucket holds all events of its users, which one task would have to order."""
    plans = []

    def report(rows):
        plans.append(rows.groupBy("user_id").count()._jdf.queryExecution().executedPlan().toString())
        return metrics.event_types(rows)

    monkeypatch.setattr(marts, "REPORT_TABLES", {"event_types": report})
    marts.build_marts(spark, events(spark), "order_test", f"{tmp_path}/order_test.db", buckets=2)
    assert "Exchange hashpartitioning(user_id" in plans[0]
