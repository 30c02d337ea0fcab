"""Erasing customers from lake, warehouse table and reports.

Only months that hold a row to erase are rewritten. What stays of such a month is
first written aside in full, and the month is replaced from there, so a stop at any
point loses nothing: the same run, started again, goes on after its last finished
step. The sessions of erased customers are listed once, before any row goes, since
rows without a user are found through them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.plans.marts import build_marts, mark_done, steps_done
from cartlake.schema import EVENT_COLUMNS
from cartlake.sources import lake


def rows_of(events: DataFrame, users: DataFrame, sessions: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of the given users, and rows without a user in one of their sessions; with "left_anti", all others.

    Rows are joined by user or by session, never by a null, so rows that lack
    either do not gather in one task.
    """
    anonymous = events.where("user_id IS NULL AND user_session IS NOT NULL").join(sessions, "user_session", how)
    found = events.where("user_id IS NOT NULL").join(users, "user_id", how).unionByName(anonymous)
    if how == "left_anti":
        found = found.unionByName(events.where("user_id IS NULL AND user_session IS NULL"))
    return found.select(events.columns)


def erase_customers(
    spark: SparkSession,
    customers: DataFrame,
    lake_path: str,
    table: str,
    namespace: str,
    state_path: str,
    run: str,
    location: str | None = None,
) -> DataFrame:
    """Erase all rows of ``customers`` (``user_id``) from the lake, the warehouse ``table`` and the marts of ``namespace``.

    ``run`` names this erasure in ``state_path``; a finished run does nothing more.
    Lake months keep their ledger entries, so they are not loaded again from their
    archives. Returns the lake afterwards.
    """
    done = steps_done(spark, f"{state_path}/steps", run)
    work = f"{state_path}/{run}"

    def step(name: str, action: Callable[[], None]) -> None:
        if name not in done:
            action()
            mark_done(spark, f"{state_path}/steps", run, name)

    def written(name: str) -> DataFrame:
        return spark.read.parquet(f"{work}/{name}")

    def write(rows: DataFrame, name: str) -> None:
        rows.write.mode("overwrite").parquet(f"{work}/{name}")

    def list_sessions() -> None:
        write(customers.select("user_id").dropna().distinct(), "users")
        own = lake.read_lake(spark, lake_path).join(written("users"), "user_id", "left_semi")
        write(own.select("user_session").dropna().distinct(), "sessions")

    def set_aside(read: Callable[[], DataFrame], name: str) -> None:
        rows, who = read(), (written("users"), written("sessions"))
        write(rows_of(rows, *who).select("source_month").distinct(), f"{name}-months")
        months = [r["source_month"] for r in written(f"{name}-months").collect()]
        write(rows_of(lake.select_months(rows, months), *who, how="left_anti"), f"{name}-rows")

    def replace(into: Callable[[DataFrame, Iterable], None], name: str) -> None:
        months = [r["source_month"] for r in written(f"{name}-months").collect()]
        if months:
            into(written(f"{name}-rows"), months)

    def into_lake(rows: DataFrame, months: Iterable) -> None:
        loaded_from = lake.committed(spark, lake_path)
        lake.replace_months(spark, rows, lake_path, {m: loaded_from.get(m, "erasure") for m in months})

    def into_table(rows: DataFrame, months: Iterable) -> None:
        lake.write_table_months(rows, table, "replace", months)

    def clear() -> None:
        """Empty the tables of this run, which name the erased customers' sessions."""
        for name in ("users", "sessions", "lake-rows", "warehouse-rows"):
            write(spark.createDataFrame([], written(name).schema), name)

    step("sessions listed", list_sessions)
    step("lake set aside", partial(set_aside, lambda: lake.read_lake(spark, lake_path), "lake"))
    step("lake", partial(replace, into_lake, "lake"))
    step("warehouse set aside", partial(set_aside, lambda: spark.table(table).select(*EVENT_COLUMNS), "warehouse"))
    step("warehouse", partial(replace, into_table, "warehouse"))
    step("marts", lambda: build_marts(spark, spark.table(table).select(*EVENT_COLUMNS), namespace, location))
    step("cleared", clear)
    return lake.read_lake(spark, lake_path)
