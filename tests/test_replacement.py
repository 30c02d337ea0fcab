"""Months are replaced exactly, and edge cases of parsing, brands, gaps and samples, from results derived by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cartlake.functions.columns import brand_key
from cartlake.functions.parsing import typed_field
from cartlake.operators.sketches import unit_hash
from cartlake.plans import approx, ingest
from cartlake.plans.journeys import inactivity_sessions
from cartlake.schema import EVENT_SCHEMA
from cartlake.sources import lake

RAW = "source_file string, delivered_at timestamp, line_no long, " + ", ".join(
    f"{c} string"
    for c in ("event_time", "event_type", "product_id", "category_id", "category_code", "brand", "price", "user_id", "user_session")
)


def _line(file: str, day: int, number: int, product: str = "7", session: str = "s"):
    """A made-up archive line."""
    return (file, dt.datetime(2025, 3, day), number, "2025-01-05 10:00:00 UTC", "view", product, "1", "", "", "1.5", "9", session)


def test_clean_redelivery_empties_the_quarantine(spark, tmp_path):
    lake_path, bad_path = str(tmp_path / "lake"), str(tmp_path / "bad")
    first = spark.createDataFrame([_line("2025-Jan.csv.zip", 1, 2), _line("2025-Jan.csv.zip", 1, 3, "x")], RAW)
    ingest.raw_to_lake(spark, first, lake_path, quarantine_path=bad_path)
    assert spark.read.parquet(bad_path).count() == 1
    second = first.unionByName(spark.createDataFrame([_line("2025-Jan.csv.zip", 2, 2, "8")], RAW))
    rows = ingest.raw_to_lake(spark, second, lake_path, quarantine_path=bad_path)
    assert [r["product_id"] for r in rows.collect()] == [8]
    assert spark.read.parquet(bad_path).count() == 0


def test_two_files_of_one_month_are_both_kept(spark, tmp_path):
    lines = spark.createDataFrame([_line("2025-Jan.csv.zip", 1, 2, "7"), _line("2025-Jan.csv", 1, 2, "8")], RAW)
    rows = ingest.raw_to_lake(spark, lines, str(tmp_path / "lake"))
    assert sorted(r["product_id"] for r in rows.collect()) == [7, 8]


def test_month_without_usable_rows_is_emptied_in_the_warehouse(spark, tmp_path):
    month, path = dt.date(2025, 1, 1), str(tmp_path / "warehouse")
    names = [f.name for f in EVENT_SCHEMA]
    row = dict.fromkeys(names) | {"event_time": dt.datetime(2025, 1, 5), "event_type": "view", "user_session": "s", "source_month": month}
    good = spark.createDataFrame([tuple(row[n] for n in names)], EVENT_SCHEMA)
    assert ingest.lake_to_warehouse(spark, good, path, [month], "replace").count() == 1
    unusable = good.withColumn("user_session", F.lit(None).cast("string"))
    assert ingest.lake_to_warehouse(spark, unusable, path, [month], "replace").count() == 0
    assert lake.read_lake(spark, path).count() == 0


def test_line_break_after_a_number_does_not_parse(spark):
    df = spark.createDataFrame([("7\n",), ("7",)], "product_id string")
    assert [r[0] for r in df.select(typed_field("product_id", F.col("product_id"))).collect()] == [None, 7]


def test_brand_key_ignores_every_kind_of_outer_space(spark):
    df = spark.createDataFrame([(" Runail\t",), (" runail ",)], "brand string")
    assert {r[0] for r in df.select(brand_key("brand")).collect()} == {"runail"}


def test_pause_of_half_a_second_over_the_gap_starts_a_session(spark):
    start = dt.datetime(2025, 1, 5, 10)
    names = [f.name for f in EVENT_SCHEMA]
    rows = []
    for seconds in (0, 1800, 3600.5):
        row = dict.fromkeys(names) | {"event_time": start + dt.timedelta(seconds=seconds), "user_id": 1, "user_session": "s"}
        rows.append(tuple(row[n] for n in names))
    found = inactivity_sessions(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()
    assert sorted(r["events"] for r in found) == [1, 2]


def test_every_day_is_sampled_near_its_expected_size(spark):
    """Sessions of one day whose first draw is far too large are drawn again."""
    ids = spark.range(4000).select(F.concat(F.lit("s"), "id").alias("user_session"))
    low = ids.where(unit_hash("user_session", 42) < 0.05)
    e = low.withColumn("event_time", F.lit(dt.datetime(2025, 1, 5)))
    n, kept = low.count(), approx.sampled_sessions(e, 0.05).count()
    assert n > 100 and abs(kept - n * 0.05) <= 3 * (n * 0.05 * 0.95) ** 0.5 + 1
