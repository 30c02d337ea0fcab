"""Ingestion: parsing, quarantine, lake loads, warehouse loads and reloads."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from cartlake import jobs
from cartlake.plans import ingest
from cartlake.schema import RAW_LINE_SCHEMA
from cartlake.session import new_work_dir
from cartlake.sources import lake
from cartlake.sources.tables import read_events, read_raw_lines
from conftest import assert_same_rows, duck

CASES = {
    "parse_raw_lines": (jobs.parse_raw_lines, ingest.PARSE_RAW_LINES_SQL),
    "quarantine_bad_lines": (jobs.quarantine_bad_lines, ingest.QUARANTINE_BAD_LINES_SQL),
    "raw_to_lake": (jobs.raw_to_lake, ingest.RAW_TO_LAKE_SQL),
    "raw_lake_reconciliation": (jobs.raw_lake_reconciliation, ingest.RAW_LAKE_RECONCILIATION_SQL),
    "redelivered_file_upsert": (jobs.redelivered_file_upsert, ingest.REDELIVERED_FILE_UPSERT_SQL),
    "read_selected_months": (jobs.read_selected_months, ingest.READ_SELECTED_MONTHS_SQL),
    "lake_to_warehouse": (jobs.lake_to_warehouse, ingest.LAKE_TO_WAREHOUSE_SQL),
    "month_reload_replace": (jobs.month_reload_replace, ingest.MONTH_RELOAD_REPLACE_SQL),
    "month_reload_append": (jobs.month_reload_append, ingest.MONTH_RELOAD_APPEND_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_against_reference_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, tables), duck(tables, sql))


def test_raw_to_lake_rerun_is_idempotent(spark, sf01):
    lines = read_raw_lines(spark, sf01)
    path = new_work_dir(spark, "test-lake") + "/lake"
    first = ingest.raw_to_lake(spark, lines, path)
    n1 = first.count()
    again = ingest.raw_to_lake(spark, lines, path)
    assert again.count() == n1
    assert first.exceptAll(again).count() == 0


def test_replace_twice_equals_one_load(spark, sf01):
    events = read_events(spark, sf01)
    path = new_work_dir(spark, "test-wh") + "/warehouse"
    months = [dt.date(2024, 6, 1)]
    ingest.month_reload(spark, events, path, months, "replace")
    third = ingest.lake_to_warehouse(spark, events, path, months, "replace")
    once = jobs.warehouse_events(spark, sf01)
    assert third.count() == once.count()
    assert third.exceptAll(once).count() == 0 and once.exceptAll(third).count() == 0


def test_read_selected_months_fails_on_missing_month(spark, sf01):
    from cartlake.sources.tables import EVENTS, table_path

    with pytest.raises(FileNotFoundError):
        lake.read_selected_months(spark, table_path(sf01, EVENTS), {1999: [1]})


def test_parse_rules_on_made_up_lines(spark):
    # Made-up raw lines covering each parsing rule.
    rows = [
        ("2025-Jan.csv.zip", dt.datetime(2025, 2, 1), 2, "2025-01-02 10:00:00 UTC", "view", "3012345.0", "1", "", "NA", "1.50", "7", "s"),
        ("2025-Jan.csv.zip", dt.datetime(2025, 2, 1), 3, " 2025-01-02 10:00:00 UTC", "view", "1", "1", "", "", "1", "7", "s"),
        ("2025-Jan.csv.zip", dt.datetime(2025, 2, 1), 4, "2025-02-30 10:00:00 UTC", "VIEW", "1", "1", "", "", "1", "7", "s"),
        ("2025-Jan.csv.zip", dt.datetime(2025, 2, 1), 5, "", "cart", "1.5", "x", "", "", "abc", "7", "NaN"),
        ("2025-Jan.csv.zip", dt.datetime(2025, 2, 1), 6, "null", "purchase", "2", "3", "a.b", "Brand ", "-0.5", "8", "s2"),
        ("2025-Jan.csv.zip", dt.datetime(2025, 2, 1), 7, "2025-01-03 00:00:00 UTC", "view", "5", "1488730138275553389", "", "", "NaN", "9", "s3"),
        ("2025-Jan.csv.zip", dt.datetime(2025, 2, 1), 8, "2025-01-03 00:00:01 UTC", "view", "5", "", "", "", "", "9", "s3"),
    ]
    df = spark.createDataFrame(rows, RAW_LINE_SCHEMA)
    out = {r["line_no"]: r for r in ingest.parse_raw_lines(df).collect()}
    assert out[2]["error"] is None and out[2]["product_id"] == 3012345 and out[2]["brand"] is None
    assert out[2]["event_time"] == dt.datetime(2025, 1, 2, 10, 0, 0)
    assert out[3]["error"] == "event_time" and out[3]["product_id"] is None
    assert out[4]["error"] == "event_time"
    assert out[5]["error"] == "product_id"
    assert out[6]["error"] is None and out[6]["price"] == -0.5 and out[6]["brand"] == "Brand "
    assert out[7]["error"] is None and out[7]["category_id"] == 1488730138275553389 and out[7]["price"] is None
    assert out[8]["error"] is None and out[8]["category_id"] is None
    q = ingest.quarantine_bad_lines(df).collect()
    got = sorted((r["line_no"], r["field"], r["value"]) for r in q)
    assert got == [
        (3, "event_time", " 2025-01-02 10:00:00 UTC"),
        (4, "event_time", "2025-02-30 10:00:00 UTC"),
        (4, "event_type", "VIEW"),
        (5, "category_id", "x"),
        (5, "price", "abc"),
        (5, "product_id", "1.5"),
    ]


def test_redelivery_with_no_good_lines_empties_its_month(spark):
    # Made-up deliveries: a good first delivery, then a redelivery of the same
    # file whose only line has a malformed time.
    good = ("2025-Mar.csv.zip", dt.datetime(2025, 4, 1), 2, "2025-03-02 10:00:00 UTC", "view",
            "1", "1", "", "", "1.00", "7", "s")
    bad = ("2025-Mar.csv.zip", dt.datetime(2025, 4, 2), 2, "garbage", "view",
           "1", "1", "", "", "1.00", "7", "s")
    lines = spark.createDataFrame([good, bad], RAW_LINE_SCHEMA)
    path = new_work_dir(spark, "test-empty-month") + "/lake"
    ledger = ingest.apply_deliveries(spark, lines, path)
    assert lake.read_lake(spark, path).count() == 0
    assert {r["delivered_at"]: r["superseded"] for r in ledger.collect()} == {
        dt.datetime(2025, 4, 1): True, dt.datetime(2025, 4, 2): False}
