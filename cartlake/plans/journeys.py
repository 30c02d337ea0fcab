"""What happens next: successors, paths through sessions and gap-based sessions.

All ordering runs through ``operators.sequences``, which collapses repeated
rows and splits each user's or session's history by hour, so a crawler
account or an endless session is spread over many tasks rather than sorted
in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.operators.sequences import (
    collapse_copies,
    hour_bucket,
    successor_rows,
    with_next_key,
)
from cartlake.plans.metrics import CLEAN_CTE


def next_event_in_session(e: DataFrame) -> DataFrame:
    """Each event with the time of the next event of its session.

    Order: time, type, product, ascending with nulls first. Of k identical
    rows, k - 1 are followed by a copy of themselves.
    """
    r = successor_rows(
        e, ["user_session"], ["event_time", "event_type", "product_id"], hour_bucket()
    )
    return r.select(
        "user_session", "event_time", "event_type", "product_id",
        F.col("next.event_time").alias("next_event_time"),
    )


NEXT_EVENT_IN_SESSION_SQL = f"""
WITH {CLEAN_CTE}
SELECT user_session, event_time, event_type, product_id,
  lead(event_time) OVER (PARTITION BY user_session
    ORDER BY event_time NULLS FIRST, event_type NULLS FIRST, product_id NULLS FIRST) AS next_event_time
FROM e
"""


def next_event_by_user(e: DataFrame) -> DataFrame:
    """Each event with the type and time of the same user's next event, across sessions."""
    r = successor_rows(e, ["user_id"], ["event_time", "event_type"], hour_bucket())
    return r.select(
        "user_id", "event_time", "event_type",
        F.col("next.event_time").alias("next_event_time"),
        F.col("next.event_type").alias("next_event_type"),
    )


NEXT_EVENT_BY_USER_SQL = f"""
WITH {CLEAN_CTE},
o AS (SELECT user_id, event_time, event_type,
        lead(struct_pack(event_time, event_type)) OVER (PARTITION BY user_id
          ORDER BY event_time NULLS FIRST, event_type NULLS FIRST) AS nx
      FROM e)
SELECT user_id, event_time, event_type, nx.event_time AS next_event_time,
  nx.event_type AS next_event_type
FROM o
"""


def session_paths(e: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` most common event-type paths through a session.

    A path lists the session's event types in order with consecutive
    repeats collapsed, joined by '>'. Only the points where the type changes
    are gathered per session, so a long session of views is one element.
    """
    keys = collapse_copies(e, ["user_session", "event_time", "event_type"])
    key = F.struct("event_time", "event_type")
    firsts = keys.groupBy("user_session").agg(F.min(key).alias("k"))
    linked = with_next_key(keys, ["user_session"], ["event_time", "event_type"], hour_bucket())
    changes = linked.where(
        F.col("next").isNotNull() & ~F.col("next.event_type").eqNullSafe(F.col("event_type"))
    ).select("user_session", F.col("next").alias("k"))
    starts = firsts.unionByName(changes)
    per_session = starts.groupBy("user_session").agg(F.array_sort(F.collect_list("k")).alias("ks"))
    paths = per_session.select(
        F.array_join(
            F.transform("ks", lambda x: F.coalesce(x["event_type"], F.lit("null"))), ">"
        ).alias("path")
    )
    counts = paths.groupBy("path").agg(F.count(F.lit(1)).alias("sessions"))
    ordering = [F.desc("sessions"), F.asc("path")]
    best = counts.orderBy(*ordering).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*ordering)).cast("int").alias("rank"), "path", "sessions"
    )


SESSION_PATHS_SQL = f"""
WITH {CLEAN_CTE},
o AS (SELECT user_session, event_type,
        lag(event_type) OVER w AS prev, row_number() OVER w AS rn
      FROM e WINDOW w AS (PARTITION BY user_session ORDER BY t NULLS FIRST, event_type NULLS FIRST)),
s AS (SELECT user_session, string_agg(coalesce(event_type, 'null'), '>' ORDER BY rn) AS path
      FROM o WHERE rn = 1 OR prev IS DISTINCT FROM event_type GROUP BY 1),
c AS (SELECT path, count(*) AS sessions FROM s GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY sessions DESC, path) AS INTEGER) AS rank, path, sessions
FROM c ORDER BY sessions DESC, path LIMIT 50
"""


def inactivity_sessions(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions rebuilt from pauses longer than ``gap_seconds`` in each user's activity.

    A pause of exactly the gap continues a session. Each hour of a user is first
    cut at its pauses. Only the pieces, a few for each hour, are then put in order
    for the whole user, and those without a pause between them are one session.
    """

    def starts(start: Column, end_before: Column) -> Column:
        return (end_before.isNull() | (F.unix_micros(start) - F.unix_micros(end_before) > gap_seconds * 1_000_000)).cast("long")

    rows = events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    # Dealt out by user and hour once, rows stay where they are until the hour is cut into pieces.
    dealt = rows.select("user_id", hour_bucket().alias("hour"), "event_time", "user_session").repartition("user_id", "hour")
    keys = collapse_copies(dealt, ["user_id", "hour", "event_time", "user_session"])
    in_hour = Window.partitionBy("user_id", "hour").orderBy("event_time", "user_session")
    cut = keys.withColumn("starts", starts(F.col("event_time"), F.lag("event_time").over(in_hour)))
    pieces = cut.withColumn("piece", F.sum("starts").over(in_hour)).groupBy("user_id", "hour", "piece").agg(
        F.min("event_time").alias("start"), F.max("event_time").alias("end"), F.sum("copies").alias("events"),
        F.collect_set("user_session").alias("ids"),
    )
    of_user = Window.partitionBy("user_id").orderBy("start")
    joined = pieces.withColumn("starts", starts(F.col("start"), F.lag("end").over(of_user)))
    numbered = joined.withColumn("session_no", F.sum("starts").over(of_user))
    # One row for each shop session of a piece; the first one has the piece's events.
    spread = numbered.select("user_id", "session_no", "start", "end", "events", F.posexplode_outer("ids").alias("place", "id"))
    out = spread.groupBy("user_id", "session_no").agg(
        F.min("start").alias("session_start"),
        F.max("end").alias("session_end"),
        F.sum(F.when(F.coalesce("place", F.lit(0)) == 0, F.col("events"))).cast("long").alias("events"),
        F.count_distinct("id").alias("shop_sessions"),
    )
    return out.drop("session_no")


INACTIVITY_SESSIONS_SQL = """
WITH r AS (SELECT user_id, event_time, user_session FROM shop_events
           WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
o AS (SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS prev FROM r),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch(event_time) - epoch(prev) > 1800 THEN 1 ELSE 0 END)
        OVER (PARTITION BY user_id ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS sid FROM o)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
  count(*) AS events, count(DISTINCT user_session) AS shop_sessions
FROM s GROUP BY user_id, sid
"""
