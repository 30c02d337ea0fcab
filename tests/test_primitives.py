"""The SQL building blocks, each against its DuckDB reference SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cartlake import jobs
from cartlake.plans import primitives
from cartlake.sources.tables import read_raw_lines
from conftest import assert_same_rows, duck

NAMES = [
    "project_columns", "filter_equals", "filter_is_null", "derived_table", "join_inner_equi",
    "agg_count_rows", "agg_count_non_null", "agg_count_distinct", "agg_sum", "agg_min",
    "agg_distinct_rows", "agg_multi_key", "window_next_event_time", "sort_rows", "cast_to_date",
    "format_month", "format_month_day", "format_hour", "rounded_ratio", "drop_null_sessions",
    "fill_missing_brand", "union_months", "scan_parquet", "sink_parquet_append", "sink_lake_month",
    "sink_table_append", "sink_table_replace", "scan_table", "sink_view", "sink_month_partitioned",
    "sink_user_clustered",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_against_reference_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    out = getattr(jobs, name)(spark, tables)
    sql = getattr(primitives, f"{name.upper()}_SQL")
    assert_same_rows(out, duck(tables, sql), ordered=name == "sort_rows")


def test_parse_event_time_flags_bad_text(spark, sf01):
    out = jobs.parse_event_time(spark, sf01)
    lines = read_raw_lines(spark, sf01)
    assert out.count() == lines.count()
    bad = out.where(~F.col("valid"))
    assert bad.where(F.col("event_time").isNotNull()).count() == 0
    missing = out.where(F.col("valid") & F.col("event_time").isNull()).select(
        "source_file", "delivered_at", "line_no")
    raw = lines.select("source_file", "delivered_at", "line_no", F.col("event_time").alias("text"))
    assert missing.join(raw, ["source_file", "delivered_at", "line_no"]).where(
        ~F.col("text").isin("", "NA", "null", "NaN")).count() == 0
