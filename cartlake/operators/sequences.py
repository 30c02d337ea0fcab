"""Ordered successors within a partition, without one hot partition in one task.

A plain ``lead() over (partition by user order by time)`` sorts each user's
whole history in one task, and one crawler account can hold a large share of
all rows. The functions here keep the same result but split the work:

1. Identical rows collapse into one key with a ``copies`` count (a grouping
   with map-side combine), so a pile of repeated rows costs one row.
2. Each partition is cut into buckets by a column that rises with the order
   (for example the hour of the event time). A window over
   (partition, bucket) finds the next key inside each bucket.
3. The last key of every bucket takes the first key of the next bucket, by a
   small window over one row for each bucket of a partition.

A null user or a null time is a group like any other. Where partitions and buckets
are joined, their keys are wrapped in structs, which compare null-safely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Copies of one key expanded in place by a single task; larger groups are cut
# into chunks of this size and spread across tasks first.
EXPAND_CHUNK = 100_000


def collapse_copies(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """One row per distinct key with the number of rows that carried it."""
    return df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("copies"))


def hour_bucket(ts: str = "event_time") -> Column:
    return F.date_trunc("hour", F.col(ts))


def with_next_key(
    keys: DataFrame,
    part_cols: Sequence[str],
    order_cols: Sequence[str],
    bucket: Column,
    next_col: str = "next",
) -> DataFrame:
    """Add ``next_col``: the struct of ``order_cols`` of the following key.

    ``keys`` must hold distinct (part_cols + order_cols) rows. Order is
    ascending with nulls first on every order column. ``bucket`` must not
    decrease along that order within a partition (nulls first). The column is
    null for the last key of a partition.
    """
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    key = F.struct(*[F.col(c) for c in order_cols])
    k = keys.withColumn("_b", bucket)
    within = Window.partitionBy(*part_cols, "_b").orderBy(*order)
    k = k.withColumn(next_col, F.lead(key).over(within)).withColumn("_head", F.first(key).over(within))

    # Both parts read the same shuffled keys; only the last key of each bucket moves again.
    across = Window.partitionBy(*part_cols).orderBy(F.col("_b").asc_nulls_first())
    inner = k.where(F.col(next_col).isNotNull())
    last = k.where(F.col(next_col).isNull()).withColumn(next_col, F.lead("_head").over(across))
    return inner.unionByName(last).select(*keys.columns, next_col)


def expand_copies(df: DataFrame, copies_col: str = "copies") -> DataFrame:
    """Repeat each row ``copies`` times, adding ``copy`` numbered from 1.

    Rows are first cut into chunks of at most ``EXPAND_CHUNK`` copies and the
    chunks are spread over tasks by a hash of the row and chunk number, so a
    pile of millions of identical rows is rebuilt by many tasks, and no task
    ever holds more than one chunk's numbers at a time.
    """
    c = F.col(copies_col)
    chunk = F.lit(EXPAND_CHUNK).cast("long")
    chunks = df.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.call_function("div", c - 1, chunk)))
    )
    spread = chunks.repartition(F.xxhash64(*[F.col(x) for x in chunks.columns]))
    return spread.withColumn(
        "copy",
        F.explode(F.sequence(F.col("_chunk") * chunk + 1, F.least((F.col("_chunk") + 1) * chunk, c))),
    ).drop("_chunk")


def successor_rows(
    rows: DataFrame,
    part_cols: Sequence[str],
    order_cols: Sequence[str],
    bucket: Column,
) -> DataFrame:
    """Each input row with ``next``, the order key of the row after it.

    Rows equal on part_cols + order_cols are interchangeable: of ``k`` copies,
    ``k - 1`` are followed by another copy (``next`` equals their own key)
    and the last by the next distinct key. Only the ``k - 1`` are spread over
    tasks anew; rows without copies stay where they are.
    """
    cols = list(part_cols) + list(order_cols)
    keys = collapse_copies(rows.select(*cols), cols)
    last = with_next_key(keys, part_cols, order_cols, bucket).drop("copies")
    others = expand_copies(keys.where("copies > 1").withColumn("copies", F.col("copies") - 1))
    own = F.struct(*[F.col(c) for c in order_cols])
    return last.unionByName(others.select(*cols, own.alias("next")))


def running_count_before(
    keys: DataFrame,
    part_cols: Sequence[str],
    order_cols: Sequence[str],
    bucket: Column,
    flag: Column,
    out_col: str,
) -> DataFrame:
    """Add ``out_col``: how many earlier keys of the partition have ``flag`` set.

    A prefix sum in two levels: a running count inside each (partition,
    bucket) window, plus the flagged keys of all earlier buckets, summed over
    the small per-bucket totals table. ``bucket`` must not decrease along
    the order (nulls first).
    """
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    k = keys.withColumn("_p", F.struct(*[F.col(c) for c in part_cols])).withColumn(
        "_b", F.struct(bucket.alias("b"))
    )
    k = k.withColumn("_f", flag.cast("long"))
    before = (Window.unboundedPreceding, -1)
    inner = Window.partitionBy("_p", "_b").orderBy(*order).rowsBetween(*before)
    k = k.withColumn("_run", F.coalesce(F.sum("_f").over(inner), F.lit(0)))
    totals = k.groupBy("_p", "_b").agg(F.sum("_f").alias("_t"))
    outer = Window.partitionBy("_p").orderBy(F.col("_b").asc_nulls_first()).rowsBetween(*before)
    offsets = totals.select(
        "_p", "_b", F.coalesce(F.sum("_t").over(outer), F.lit(0)).alias("_off")
    )
    return (
        k.join(offsets, ["_p", "_b"])
        .withColumn(out_col, (F.col("_run") + F.col("_off")).cast("long"))
        .drop("_p", "_b", "_f", "_run", "_off")
    )


def prefix_sums_before(
    keys: DataFrame,
    part_cols: Sequence[str],
    order_cols: Sequence[str],
    bucket: Column,
    values: dict[str, Column],
) -> DataFrame:
    """Add, for each ``out: value`` pair, the sum of ``value`` over earlier keys of the partition.

    Same two-level split as ``running_count_before``; with one key per
    distinct order value, "earlier" means strictly earlier.
    """
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    k = keys.withColumn("_p", F.struct(*[F.col(c) for c in part_cols])).withColumn(
        "_b", F.struct(bucket.alias("b"))
    )
    before = (Window.unboundedPreceding, -1)
    inner = Window.partitionBy("_p", "_b").orderBy(*order).rowsBetween(*before)
    outer = Window.partitionBy("_p").orderBy(F.col("_b").asc_nulls_first()).rowsBetween(*before)
    names = list(values)
    for n in names:
        k = k.withColumn(f"_v_{n}", values[n]).withColumn(
            f"_r_{n}", F.coalesce(F.sum(f"_v_{n}").over(inner), F.lit(0))
        )
    totals = k.groupBy("_p", "_b").agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in names])
    offsets = totals.select(
        "_p", "_b",
        *[F.coalesce(F.sum(f"_t_{n}").over(outer), F.lit(0)).alias(f"_o_{n}") for n in names],
    )
    out = k.join(offsets, ["_p", "_b"])
    for n in names:
        out = out.withColumn(n, F.col(f"_r_{n}") + F.col(f"_o_{n}"))
    drop = ["_p", "_b"] + [f"_{x}_{n}" for n in names for x in "vro"]
    return out.drop(*drop)
