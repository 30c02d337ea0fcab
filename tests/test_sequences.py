"""The split ordering operators against plain one-window versions, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartlake.operators import ranking, sequences


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up events: a hot user, null users, null times, ties and repeats.
    rnd = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    out = []
    for _ in range(3000):
        user = rnd.choice([1, 1, 1, 2, 3, None])
        t = None if rnd.random() < 0.05 else base + dt.timedelta(minutes=rnd.randrange(0, 60 * 30))
        typ = rnd.choice(["view", "cart", "purchase", None])
        out.append((user, t, typ))
    out += [(1, base, "view")] * 40
    return spark.createDataFrame(out, "user_id bigint, event_time timestamp, event_type string")


def _plain_next(df):
    w = Window.partitionBy("user_id").orderBy(F.asc_nulls_first("event_time"), F.asc_nulls_first("event_type"))
    return df.withColumn("next", F.lead(F.struct("event_time", "event_type")).over(w))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_successor_rows_match_one_window(spark, rows, monkeypatch):
    monkeypatch.setattr(sequences, "EXPAND_CHUNK", 7)
    got = sequences.successor_rows(rows, ["user_id"], ["event_time", "event_type"], sequences.hour_bucket())
    assert got.count() == rows.count()
    assert _same(got.select("user_id", "event_time", "event_type", "next"), _plain_next(rows))


def test_expand_copies_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(sequences, "EXPAND_CHUNK", 3)
    df = spark.createDataFrame([(1, 10), (2, 1), (3, 3), (4, 4)], "k int, copies long")
    out = sequences.expand_copies(df).groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.min("copy"), F.max("copy"))
    got = {r[0]: (r[1], r[2], r[3]) for r in out.collect()}
    assert got == {1: (10, 1, 10), 2: (1, 1, 1), 3: (3, 1, 3), 4: (4, 1, 4)}


def test_running_count_before(spark, rows):
    keys = sequences.collapse_copies(rows, ["user_id", "event_time", "event_type"])
    flag = F.col("event_type") == "purchase"
    got = sequences.running_count_before(
        keys, ["user_id"], ["event_time", "event_type"], sequences.hour_bucket(), F.coalesce(flag, F.lit(False)), "n")
    w = Window.partitionBy("user_id").orderBy(F.asc_nulls_first("event_time"), F.asc_nulls_first("event_type")).rowsBetween(
        Window.unboundedPreceding, -1)
    want = keys.withColumn("n", F.coalesce(F.sum(F.coalesce(flag, F.lit(False)).cast("long")).over(w), F.lit(0)).cast("long"))
    assert _same(got.select(*want.columns), want)


def test_count_below_and_above(spark):
    rnd = random.Random(5)
    vals = [rnd.choice([None, *range(40)]) for _ in range(500)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v long")
    below = {r["id"]: r["b"] for r in ranking.count_below(df, "v", "b").collect()}
    above = {r["id"]: r["a"] for r in ranking.count_above(df, "v", "a").collect()}
    for i, v in enumerate(vals):
        want_b = 0 if v is None else sum(1 for x in vals if x is not None and x < v)
        want_a = 0 if v is None else sum(1 for x in vals if x is not None and x > v)
        assert below[i] == want_b and above[i] == want_a
