"""Comparisons over months, groups and deliveries against results worked out by hand."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cartlake.plans import ingest, reports
from cartlake.schema import EVENT_FIELDS

# Events made up for the test: (time, type, price, user, session).
EVENTS = "at string, event_type string, price double, user_id long, user_session string"


def _events(spark, rows):
    return spark.createDataFrame(rows, EVENTS).withColumn("event_time", F.to_timestamp("at")).withColumn("product_id", F.lit(1))


def test_months_without_events_have_rows(spark):
    e = _events(spark, [
        ("2024-01-05 10:00:00", "view", 1.0, 1, "a"), ("2024-01-06 10:00:00", "purchase", 3.0, 2, "b"),
        ("2024-02-05 10:00:00", "purchase", 4.5, 1, "c"), ("2024-04-05 10:00:00", "view", 1.0, 1, "d"), (None, "view", 1.0, 3, "e"),
    ])
    found = {(str(r["month"]), r["metric"]): tuple(r)[2:] for r in reports.monthly_kpi_changes(e).collect()}
    assert len(found) == 12
    assert found["2024-01-01", "conversion_rate"] == (0.5, None, None, None)
    assert found["2024-02-01", "conversion_rate"] == (1.0, 0.5, 0.5, 1.0)
    assert found["2024-03-01", "conversion_rate"] == (None, 1.0, None, None)
    assert found["2024-04-01", "conversion_rate"] == (0.0, None, None, None)
    assert found["2024-02-01", "avg_order_value"] == (4.5, 3.0, 1.5, 0.5)
    assert [found[f"2024-0{m}-01", "retention_rate"][0] for m in (1, 2, 3, 4)] == [None, 0.5, 0.0, None]


def test_effect_of_groups_of_none_and_one(spark):
    rows = [
        ("2024-10-01 00:00:00", "purchase", 2.0, 1, "a"), ("2024-10-02 00:00:00", "purchase", 4.0, 1, "b"),
        ("2024-10-02 00:00:00", "view", 9.0, 3, "c"), ("2024-09-30 23:59:59", "purchase", 9.0, 5, "d"),
    ]
    odd = F.pmod("user_id", F.lit(2)) == 1
    alone = {r["metric"]: r for r in reports.feature_effect_test(_events(spark, rows), odd).collect()}
    assert tuple(alone["revenue"])[1:] == (0, 2, None, 3.0, None, None, None, None)
    one = _events(spark, [*rows, ("2024-10-05 00:00:00", "view", 1.0, 2, "x")])
    one = {r["metric"]: r for r in reports.feature_effect_test(one, odd).collect()}
    assert tuple(one["revenue"])[1:7] == (1, 2, 0.0, 3.0, 3.0, None)
    two = _events(spark, [*rows, *[("2024-10-05 00:00:00", "view", 1.0, u, "x") for u in (2, 4)]])
    revenue = {r["metric"]: r for r in reports.feature_effect_test(two, odd).collect()}["revenue"]
    # Sample variances are 0 and 18, each over two users.
    assert revenue["std_error"] == 3.0 and math.isclose(revenue["ci_low"], 3 - 1.96 * 3)
    empty = reports.feature_effect_test(_events(spark, []), odd).collect()
    assert sorted((r["metric"], r["control_users"], r["treated_users"]) for r in empty) == [
        ("conversion", 0, 0), ("revenue", 0, 0), ("sessions", 0, 0)]


def test_redelivery_keeps_null_and_empty_text_apart(spark):
    deliveries = [["x", "x", None, "gone"], ["x", "", "", None], ["x", "", None, None]]
    rows = [("f", f"2025-02-0{d + 1}", n, text) for d, texts in enumerate(deliveries) for n, text in enumerate(texts)]
    rows += [("other", "2025-02-01", 1, "x")]  # a first delivery is compared with none
    lines = spark.createDataFrame(rows, "source_file string, at string, line_no long, brand string").select(
        "source_file", F.to_timestamp("at").alias("delivered_at"), "line_no",
        *[F.col("brand") if f == "brand" else F.lit("").alias(f) for f in EVENT_FIELDS])
    found = ingest.redelivery_diff(lines)
    got = [(r["delivered_at"].day, r["previous_delivered_at"].day, r["brand"], r["copies_before"], r["copies_after"]) for r in found.collect()]
    assert sorted(got, key=str) == sorted([
        (2, 1, "x", 2, 1), (2, 1, "", 0, 2), (2, 1, "gone", 1, 0), (3, 2, "", 2, 1), (3, 2, None, 1, 2)], key=str)
