"""Final session summaries, appended once each, for sinks that cannot take updates.

A session is open until no event of it has come for a set gap on event time. The
stream keeps the open sessions' parts (``incremental.session_parts``) in a state
folder and writes three things for each micro-batch: the summaries of sessions that
it closes, the rows that came after their session was closed, and the new state.

Batch ``n`` reads the state and the closed sessions of the batches before it and
overwrites only its own folders, so a batch that is replayed after a stop gives the
same result. State alternates between two folders, which bounds its size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.operators.cleaning import clean_events
from cartlake.streaming.incremental import CHANGE_BATCH, merged_parts, run_until_caught_up, session_parts, summaries

GAP = dt.timedelta(days=62)


def closed_sessions(
    events: DataFrame, out: str, late: str, state: str, checkpoint: str, gap: dt.timedelta = GAP
) -> None:
    """Append summaries of sessions that have been quiet for more than ``gap`` to ``out``.

    Sessions are closed after each micro-batch, so a batch should hold whole months,
    in ascending order. Rows of sessions that are closed by then go to ``late``.
    Sessions without any event time stay open.
    """

    def is_quiet(newest: int | None) -> Column:
        return F.coalesce(F.unix_micros("session_end") < (newest or 0) - gap // dt.timedelta(microseconds=1), F.lit(False))

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        now, before = f"{state}/{batch_id % 2}", f"{state}/{(batch_id - 1) % 2}"
        rows = clean_events(batch)
        newest = rows.agg(F.max(F.unix_micros("event_time"))).first()[0]
        if batch_id:
            # The few sessions that rows come too late for are found once, by name.
            earlier = spark.read.parquet(out).where(F.col(CHANGE_BATCH) < batch_id).select("user_session")
            earlier.join(rows.select("user_session").distinct(), "user_session", "left_semi").write.mode("overwrite").parquet(f"{now}/late")
            gone = spark.read.parquet(f"{now}/late")
            late_rows, rows = rows.join(gone, "user_session", "left_semi"), rows.join(gone, "user_session", "left_anti")
            newest_before = spark.read.parquet(f"{before}/newest").first()[0]
            carried = spark.read.parquet(f"{before}/parts").where(~is_quiet(newest_before))
            parts = merged_parts(session_parts(rows).unionByName(carried))
            newest = max((t for t in (newest, newest_before) if t is not None), default=None)
        else:
            late_rows, parts = rows.limit(0), session_parts(rows)
        late_rows.select(batch.columns).write.mode("overwrite").parquet(f"{late}/{CHANGE_BATCH}={batch_id}")
        parts.write.mode("overwrite").parquet(f"{now}/parts")
        spark.createDataFrame([(newest,)], "newest long").write.mode("overwrite").parquet(f"{now}/newest")

        closed = summaries(spark.read.parquet(f"{now}/parts").where(is_quiet(newest)))
        closed.write.mode("overwrite").parquet(f"{out}/{CHANGE_BATCH}={batch_id}")

    run_until_caught_up(events, checkpoint, "append", process)


def read_closed_sessions(spark: SparkSession, out: str) -> DataFrame:
    """The summaries appended so far."""
    return spark.read.parquet(out).drop(CHANGE_BATCH)
