"""Exact "how many rows lie below this value" for every row, without a global sort.

A window ordered over a whole table runs in one task. Instead the distinct
values are cut into ranges at approximate quantiles (a bounded list of
boundaries on the driver); each range is sorted in its own task for a
running count, and a small table of range totals supplies each range's
offset. The result is exact; only the range cut is approximate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _range_count(df: DataFrame, value_col: str, out_col: str, above: bool) -> DataFrame:
    spark = df.sparkSession
    n_ranges = max(8, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    values = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(value_col)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    probs = [i / n_ranges for i in range(1, n_ranges)]
    cuts = sorted(set(values.approxQuantile(value_col, probs, 0.5 / n_ranges) if probs else []))
    v = F.col(value_col).cast("double")
    if cuts:
        bounds = F.array(*[F.lit(float(c)) for c in cuts])
        rng = F.size(F.filter(bounds, lambda b: b <= v))
    else:
        rng = F.lit(0)
    values = values.withColumn("_rng", rng)

    order = F.desc(value_col) if above else F.asc(value_col)
    rng_order = F.desc("_rng") if above else F.asc("_rng")
    before = (Window.unboundedPreceding, -1)
    totals = values.groupBy("_rng").agg(F.sum("_c").alias("_t"))
    offsets = totals.select(
        "_rng",
        F.coalesce(F.sum("_t").over(Window.orderBy(rng_order).rowsBetween(*before)), F.lit(0)).alias("_off"),
    )
    running = F.coalesce(
        F.sum("_c").over(Window.partitionBy("_rng").orderBy(order).rowsBetween(*before)), F.lit(0)
    )
    counted = (
        values.withColumn("_run", running)
        .join(F.broadcast(offsets), "_rng")
        .select(value_col, (F.col("_off") + F.col("_run")).cast("long").alias(out_col))
    )
    return df.join(counted, value_col, "left").withColumn(
        out_col, F.coalesce(F.col(out_col), F.lit(0).cast("long"))
    )


def count_below(df: DataFrame, value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: rows of ``df`` whose value is strictly smaller (nulls never count)."""
    return _range_count(df, value_col, out_col, above=False)


def count_above(df: DataFrame, value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: rows of ``df`` whose value is strictly larger (nulls never count)."""
    return _range_count(df, value_col, out_col, above=True)
