"""The event lake and the warehouse table: month-partitioned Parquet folders.

Both are folders of Parquet partitioned by ``source_month``, the month named
by the file a row came from (never the event's own time, so a late row can
never erase another month).

Month writes use Spark's dynamic partition overwrite: tasks write into a
hidden staging folder and the job commit swaps in the whole month, so readers
see a month either complete or not at all. A ledger beside the data (a small
Parquet table in ``_committed``, hidden from readers of the lake) records each
committed month and what it was loaded from, which lets a stopped load resume
without rewriting finished months.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cartlake.schema import EVENT_COLUMNS, EVENT_SCHEMA
from cartlake.session import prepare

LEDGER_DIR = "_committed"

LEDGER_SCHEMA = StructType(
    [
        StructField("source_month", DateType()),
        StructField("loaded_from", StringType()),
        StructField("rows", LongType()),
        StructField("committed_at", TimestampType()),
    ]
)


def _join(base: str, name: str) -> str:
    return base.rstrip("/") + "/" + name


def read_lake(spark: SparkSession, path: str) -> DataFrame:
    """All months of a lake or warehouse folder, repeats kept."""
    prepare(spark)
    return spark.read.schema(EVENT_SCHEMA).parquet(path).select(*EVENT_COLUMNS)


def month_dates(months: dict[int, Iterable[int]]) -> list[dt.date]:
    """A year-to-months map as first-of-month dates, in calendar order."""
    return sorted(dt.date(int(y), int(m), 1) for y, ms in months.items() for m in ms)


def select_months(df: DataFrame, months: Iterable[dt.date] | None) -> DataFrame:
    """Rows whose ``source_month`` is one of ``months`` (all when None).

    On a partitioned folder this prunes whole partitions at planning time.
    """
    if months is None:
        return df
    return df.where(F.col("source_month").isin(list(months)))


def read_selected_months(
    spark: SparkSession, path: str, months: dict[int, Iterable[int]]
) -> DataFrame:
    """The chosen lake months as one table, repeats kept.

    Fails when a chosen month has no rows. The check groups the pruned scan
    by month, so only the month column is read and only a few counts reach
    the driver.
    """
    wanted = month_dates(months)
    rows = select_months(read_lake(spark, path), wanted)
    present = {r[0] for r in rows.groupBy("source_month").count().select("source_month").collect()}
    missing = [m.isoformat() for m in wanted if m not in present]
    if missing:
        raise FileNotFoundError(f"no lake rows for months {missing} under {path}")
    return rows


def write_months(df: DataFrame, path: str, mode: str, months: Iterable[dt.date] | None = None) -> None:
    """Write rows partitioned by ``source_month``.

    ``append`` adds to what the folder holds. ``replace`` leaves each month of
    ``months`` with exactly its rows of ``df``, none included, and does not
    touch other months; without ``months`` it replaces those present in ``df``.
    """
    if mode == "append":
        df.write.mode("append").partitionBy("source_month").parquet(path)
    elif mode == "replace":
        if months is not None:
            months = set(months)
            df = select_months(df, sorted(months))
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("source_month")
            .parquet(path)
        )
        for month in sorted((months or set()) - _months_of(df)):
            empty = df.sparkSession.createDataFrame([], df.schema).drop("source_month")
            empty.write.mode("overwrite").parquet(_join(path, f"source_month={month.isoformat()}"))
    else:
        raise ValueError(f"mode must be 'append' or 'replace', not {mode!r}")


def write_table_months(df: DataFrame, table: str, mode: str, months: Iterable[dt.date] | None = None) -> None:
    """``write_months`` into a catalog table, which is made if missing."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        # As a table option, the overwrite mode holds for this table and leaves the session's alone.
        empty = spark.createDataFrame([], df.schema).write.option("partitionOverwriteMode", "dynamic")
        empty.partitionBy("source_month").saveAsTable(table)
    columns = spark.table(table).columns
    if mode == "append":
        df.select(columns).write.insertInto(table)
    elif mode == "replace":
        if months is not None:
            months = set(months)
            df = select_months(df, sorted(months))
        df.select(columns).write.insertInto(table, overwrite=True)
        for month in sorted((months or set()) - _months_of(df)):
            rest = ", ".join(f"`{c}`" for c in columns if c != "source_month")
            spark.sql(
                f"INSERT OVERWRITE TABLE {table} PARTITION (source_month = DATE'{month.isoformat()}') "
                f"SELECT {rest} FROM {{empty}}", empty=spark.createDataFrame([], df.schema)
            )
    else:
        raise ValueError(f"mode must be 'append' or 'replace', not {mode!r}")


def _months_of(df: DataFrame) -> set[dt.date]:
    return {r[0] for r in df.select("source_month").distinct().collect()}


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(_join(path, LEDGER_DIR))
    except AnalysisException:
        return spark.createDataFrame([], LEDGER_SCHEMA)


def committed(spark: SparkSession, path: str) -> dict[dt.date, str]:
    """Month -> what it was last loaded from, for every committed month."""
    latest = (
        read_ledger(spark, path)
        .groupBy("source_month")
        .agg(F.max_by("loaded_from", "committed_at").alias("loaded_from"))
        .collect()
    )
    return {r["source_month"]: r["loaded_from"] for r in latest}


def record_commit(spark: SparkSession, path: str, month: dt.date, loaded_from: str, rows: int) -> None:
    entry = spark.createDataFrame(
        [(month, loaded_from, int(rows), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
        LEDGER_SCHEMA,
    )
    entry.coalesce(1).write.mode("append").parquet(_join(path, LEDGER_DIR))


def replace_months(spark: SparkSession, rows: DataFrame, path: str, tokens: dict[dt.date, str]) -> None:
    """Replace several months in one job and record each in the ledger.

    ``tokens`` maps every month being replaced to what it is loaded from.
    """
    months = sorted(tokens)
    if not months:
        return
    write_months(rows.select(*EVENT_COLUMNS), path, "replace", months)
    counts = {
        r["source_month"]: r["count"]
        for r in select_months(read_lake(spark, path), months).groupBy("source_month").count().collect()
    }
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    entries = spark.createDataFrame(
        [(m, tokens[m], int(counts.get(m, 0)), now) for m in months], LEDGER_SCHEMA
    )
    entries.coalesce(1).write.mode("append").parquet(_join(path, LEDGER_DIR))
