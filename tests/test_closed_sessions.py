"""Sessions are appended once, when quiet for the gap, across restarts and a replayed batch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cartlake.operators.cleaning import clean_events
from cartlake.plans import reports
from cartlake.session import new_work_dir
from cartlake.sources.tables import read_events
from cartlake.streaming import closed_sessions as closed
from cartlake.streaming import incremental as inc


def plain_rule(months, gap):
    """Ids of closed sessions, and the number of late rows, from lists of (session, time)."""
    last, done, newest, late = {}, set(), None, 0
    for rows in months:
        for session, time in rows:
            newest = max(filter(None, (newest, time)), default=None)
            if session in done:
                late += 1
            else:
                last[session] = max(filter(None, (last.get(session), time)), default=None)
        quiet = {s for s, t in last.items() if t and newest - t > gap}
        done |= quiet
        for s in quiet:
            del last[s]
    return done, late


def test_closed_sessions_match_the_plain_rule(spark, sf01):
    """A gap of a day makes rows late; every run is a restart, and one batch is done twice."""
    events, gap = read_events(spark, sf01), dt.timedelta(days=1)
    months = sorted(r[0] for r in events.select("source_month").distinct().collect())[:5]
    work = new_work_dir(spark, "test-closed")
    out, late = f"{work}/out", f"{work}/late"
    rows = []
    for month in months:
        part = events.where(F.col("source_month") == month)
        part.write.mode("append").parquet(f"{work}/landing")
        rows.append([tuple(r) for r in clean_events(part).select("user_session", "event_time").collect()])
        stream = inc.event_stream(spark, f"{work}/landing", 1000)
        if month == months[2]:
            # Stop after the batch has written everything, before the stream knows.
            real, inc_run = inc.run_until_caught_up, closed.run_until_caught_up

            def stopped(df, checkpoint, mode, sink):
                def once(batch, n):
                    sink(batch, n)
                    raise RuntimeError("stopped")
                real(df, checkpoint, mode, once)

            closed.run_until_caught_up = stopped
            try:
                closed.closed_sessions(stream, out, late, f"{work}/state", f"{work}/ckpt", gap)
            except Exception as e:
                assert "stopped" in str(e)
            finally:
                closed.run_until_caught_up = inc_run
            stream = inc.event_stream(spark, f"{work}/landing", 1000)
        closed.closed_sessions(stream, out, late, f"{work}/state", f"{work}/ckpt", gap)

    done, late_rows = plain_rule(rows, gap)
    found = closed.read_closed_sessions(spark, out)
    ids = [r["user_session"] for r in found.select("user_session").collect()]
    assert len(ids) == len(set(ids)) and set(ids) == done and late_rows > 0
    late_table = spark.read.parquet(late)
    assert late_table.count() == late_rows
    seen = clean_events(events.where(F.col("source_month").isin(months)))
    whole = reports.session_summary(seen.join(late_table, "user_session", "left_anti"))
    same = found.join(late_table, "user_session", "left_anti").select(*whole.columns)
    assert same.count() > 0 and same.exceptAll(whole).count() == 0
