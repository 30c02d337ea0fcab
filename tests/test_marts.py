"""The marts build: staging layout, the ten outputs, views, and rebuilds."""

from __future__ import annotations

import os
import statistics
import uuid

from pyspark.sql import functions as F

from cartlake import jobs
from cartlake.plans import marts, metrics
from cartlake.session import new_work_dir
from conftest import assert_same_rows, duck


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_build_marts(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    ns = f"test_marts_{uuid.uuid4().hex[:8]}"
    staging = jobs.build_marts(spark, tables, ns)
    assert_same_rows(staging, duck(tables, marts.BUILD_MARTS_SQL))

    detail = spark.sql(f"DESCRIBE TABLE EXTENDED {ns}.staging_events").collect()
    text = " ".join(str(r) for r in detail)
    assert "user_id" in text and "Bucket" in text

    kinds = {r["tableName"]: r for r in spark.sql(f"SHOW TABLES IN {ns}").collect()}
    assert set(kinds) >= set(marts.REPORT_TABLES) | set(marts.REPORT_VIEWS) | {"staging_events"}
    views = {r["viewName"] for r in spark.sql(f"SHOW VIEWS IN {ns}").collect()}
    assert views >= set(marts.REPORT_VIEWS)

    e = jobs.warehouse_events(spark, tables)
    for name, report in marts.REPORT_TABLES.items():
        assert _same(spark.table(f"{ns}.{name}"), report(e)), name
    assert _same(spark.table(f"{ns}.monthly_active_users"), metrics.monthly_active_users(e))
    assert _same(spark.table(f"{ns}.revenue_per_visitor"), metrics.revenue_per_visitor(e))

    # A rebuild replaces every output rather than adding to it.
    again = marts.build_marts(spark, e, ns, None)
    assert again.count() == e.count()
    assert spark.table(f"{ns}.daily_traffic").count() == metrics.daily_traffic(e).count()


def test_build_after_a_stopped_write(spark, data_root):
    e = jobs.warehouse_events(spark, os.path.join(data_root, "sf0.001"))
    ns = f"test_stopped_{uuid.uuid4().hex[:8]}"
    folder = new_work_dir(spark, "test-stopped") + f"/{ns}.db"
    # Half-written files made up for the test, where a table of that name would lie.
    for name in (marts.STAGING, "daily_traffic"):
        os.makedirs(f"{folder}/{name}/_temporary/0")
        with open(f"{folder}/{name}/part-00000.parquet", "wb") as f:
            f.write(b"PAR1")
    assert marts.build_marts(spark, e, ns, folder).count() == e.count()
    assert _same(spark.table(f"{ns}.daily_traffic"), metrics.daily_traffic(e))


def test_staging_tasks_follow_size(spark, data_root):
    e = jobs.warehouse_events(spark, os.path.join(data_root, "sf0.01")).repartition(16)
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "200k")
    try:
        spread = marts.by_month_and_bucket(marts.stage(e), 1)
        whole_row = F.max(F.xxhash64(*spread.columns))  # so that no column is left out of the shuffle
        tasks = spread.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("rows"), whole_row)
        sizes = [r["rows"] for r in tasks.collect()]
    finally:
        spark.conf.set(size, before)
    # One bucket and a few months would fill at most eight tasks if large partitions were not split.
    assert len(sizes) > 8 and max(sizes) < 5 * statistics.median(sizes)


def test_incremental_refresh_is_idempotent(spark, data_root):
    from cartlake.plans import ingest
    from cartlake.sources import lake
    from cartlake.sources.tables import read_events, read_raw_lines

    tables = os.path.join(data_root, "sf0.01")
    work = new_work_dir(spark, "test-refresh")
    events = read_events(spark, tables)
    tokens = {r[0]: "initial" for r in events.select("source_month").distinct().collect()}
    lake.replace_months(spark, events, work + "/lake", tokens)
    ns = f"test_refresh_{uuid.uuid4().hex[:8]}"
    def run():
        return marts.incremental_month_refresh(
            spark, read_raw_lines(spark, tables), work + "/lake", work + "/warehouse",
            ns, work + "/state", work + f"/{ns}.db",
        )

    first = run().collect()
    second = run().collect()
    assert sorted(first) == sorted(second)
    by_month = {r["source_month"]: r for r in first}
    raw_rows = ingest.raw_lines_to_lake_rows(read_raw_lines(spark, tables))
    for r in raw_rows.groupBy("source_month").count().collect():
        assert by_month[r["source_month"]]["lake_rows"] == r["count"]
    assert spark.table(f"{ns}.staging_events").count() == sum(r["warehouse_rows"] for r in first)
