"""Reading the shop's tables by name from a folder.

A table is either one Parquet file ``<dir>/<name>.parquet`` or a folder of
that name (for the lake, partitioned by ``source_month``). Schemas are
declared, so no inference pass runs and Catalyst prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartlake.schema import (
    CATALOG_SCHEMA,
    CHURN_LABEL_SCHEMA,
    EVENT_SCHEMA,
    RAW_LINE_SCHEMA,
)
from cartlake.session import prepare

EVENTS = "shop_events"
RAW_LINES = "raw_event_lines"
CATALOG = "product_catalog"
CHURN_LABELS = "user_churn_labels"

SCHEMAS: dict[str, StructType] = {
    EVENTS: EVENT_SCHEMA,
    RAW_LINES: RAW_LINE_SCHEMA,
    CATALOG: CATALOG_SCHEMA,
    CHURN_LABELS: CHURN_LABEL_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    base = tables_dir.rstrip("/")
    single = f"{base}/{name}.parquet"
    if "://" in base and not base.startswith("file:"):
        return single
    local = single[len("file:"):] if single.startswith("file:") else single
    if os.path.exists(local):
        return single
    return f"{base}/{name}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    prepare(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event lake, all months, repeats kept."""
    return read_table(spark, tables_dir, EVENTS)


def read_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed archive lines, every field as text."""
    return read_table(spark, tables_dir, RAW_LINES)


def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CATALOG)


def read_churn_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CHURN_LABELS)
