"""Estimates for dashboards over very large months, and a session sample for exploration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.columns import day_of, month_label
from cartlake.operators.sketches import distinct_sketch, sketch_estimate, unit_hash


def _known(e: DataFrame) -> DataFrame:
    return e.where(F.col("event_time").isNotNull() & F.col("user_id").isNotNull())


def daily_visitor_sketches(e: DataFrame, lg_k: int = 14) -> DataFrame:
    """One HLL sketch of the visiting users per day, to store and merge later."""
    return _known(e).groupBy(day_of().alias("day")).agg(
        distinct_sketch("user_id", lg_k).alias("visitors_sketch")
    )


def approx_daily_visitors(e: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct users per day from the daily sketches."""
    return daily_visitor_sketches(e, lg_k).select(
        "day", sketch_estimate("visitors_sketch").cast("long").alias("daily_visitor_est")
    )


def approx_monthly_active_users(e: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct users per month and event type.

    2**16 buckets give about 0.4% relative standard error.
    """
    s = _known(e).groupBy(month_label().alias("month"), "event_type").agg(
        distinct_sketch("user_id", lg_k).alias("sk")
    )
    return s.select("month", "event_type", sketch_estimate("sk").cast("long").alias("cnt_est"))


def approx_price_quantiles_by_category(e: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile purchase price per category.

    The rank error is at most 1 / ``accuracy`` of the category's rows.
    """
    p = e.where((F.col("event_type") == "purchase") & F.col("price").isNotNull())
    q = p.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select(
        "category_id", "n",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def approx_heavy_hitter_products(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Products drawing at least ``share`` of all views, with their view counts.

    One aggregation pass counts views per product with map-side combining,
    so memory per task is bounded by the products it sees (the catalog), not
    by the rows; the counts are exact. The threshold comes from the small
    per-product table.
    """
    views = events.where((F.col("event_type") == "view") & F.col("product_id").isNotNull())
    per_product = views.groupBy("product_id").agg(F.count(F.lit(1)).alias("views_est"))
    total = per_product.agg(F.sum("views_est").alias("_v")).withColumn("_k", F.lit(1))
    return (
        per_product.withColumn("_k", F.lit(1))
        .join(F.broadcast(total), "_k")
        .where(F.col("views_est") >= F.lit(share) * F.col("_v"))
        .select("product_id", "views_est")
    )


def sampled_sessions(e: DataFrame, fraction: float = 0.01, seed: int = 42, draws: int = 16) -> DataFrame:
    """All rows of a reproducible random sample of whole sessions, with their start day.

    Sessions are kept with probability ``fraction``, by a seeded hash of their
    ids. A start day whose sample is further from its expected size than three
    standard deviations and one session is drawn again with the next seed;
    ``draws`` seeds are tried in the same pass.
    """
    sessions = e.where("user_session is not null").groupBy("user_session").agg(F.to_date(F.min("event_time")).alias("start_day"))
    days = sessions.groupBy(F.col("start_day").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*(F.count_if(unit_hash("user_session", seed + k) < fraction) for k in range(draws))).alias("kept"),
    )
    room = 3 * F.sqrt(F.col("n") * fraction * (1 - fraction)) + 1
    good = F.transform("kept", lambda k: F.abs(k - F.col("n") * fraction) <= room)
    chosen = days.select("day", F.greatest(F.array_position(good, True), F.lit(1)).cast("int").alias("draw"))
    hashes = F.array(*(unit_hash("user_session", seed + k) for k in range(draws)))
    kept = (
        sessions.join(chosen, F.col("start_day").eqNullSafe(F.col("day")))
        .where(F.element_at(hashes, F.col("draw")) < fraction)
        .select("user_session", "start_day")
    )
    return e.join(kept, "user_session").select(*e.columns, "start_day")
