"""Incremental reports and lake ingestion with Structured Streaming.

Every job reads a file stream (new Parquet files landing in a folder), keeps
its progress and state in a checkpoint folder, and runs with
``trigger(availableNow=True)``: it processes what has landed and stops, so a
scheduler can run it as often as files arrive. A stopped or crashed run is
simply started again with the same checkpoint; nothing is lost or counted
twice.

Small complete results (hours of the day, days, months) go to versioned
tables: micro-batch ``n`` writes version ``v=n`` in full (overwriting that
version if the batch is replayed), and readers take the newest version.
What a later batch must know of the ones before it (sums, users, events seen)
is kept in tables of the same kind, so a batch costs what it brings, not a
fixed price for each partition of a state store.
Hourly counts grow with the data and go to a change log: batch ``n`` writes
only the rows it changed, and readers take the newest row of each key.
Session summaries are kept as parts: batch ``n`` writes what its own events
add to each session, and readers merge the parts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from cartlake.functions.columns import (
    day_of,
    hour_label,
    is_type,
    month_label,
    price_units,
    seconds_between,
    units_to_amount,
)
from cartlake.functions.parsing import parse_lines, quarantine_fields, source_month_of
from cartlake.operators.cleaning import clean_events
from cartlake.schema import EVENT_COLUMNS, EVENT_FIELDS, EVENT_SCHEMA, RAW_LINE_SCHEMA
from cartlake.session import prepare

VERSION = "v"

# State of large streams belongs on disk, not on the executors' heap.
DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"

# Events can arrive up to about two months behind the newest event seen;
# hours stay open for three months so none is dropped as late.
ALLOWED_LATENESS = "93 days"


# --- sources ----------------------------------------------------------------------


def prepare_streams(spark: SparkSession) -> None:
    """UTC session settings, and the disk-backed state store unless one was chosen.

    A restarted query keeps the state store recorded in its checkpoint.
    """
    prepare(spark)
    if spark.conf.get(STATE_STORE_KEY, None) in (None, ""):
        spark.conf.set(STATE_STORE_KEY, DISK_STATE_STORE)


def event_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Lake rows landing as Parquet files, oldest file first."""
    prepare_streams(spark)
    return (
        spark.readStream.schema(EVENT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def raw_line_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Delivered archive lines landing as Parquet files, oldest file first."""
    prepare_streams(spark)
    return (
        spark.readStream.schema(RAW_LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


# --- versioned sinks -----------------------------------------------------------------


def latest_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest version of a versioned table."""
    try:
        all_versions = spark.read.parquet(path)
    except AnalysisException:
        return None
    newest = all_versions.agg(F.max(VERSION)).first()[0]
    if newest is None:
        return None
    return all_versions.where(F.col(VERSION) == newest).drop(VERSION)


def _write_version(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/{VERSION}={batch_id}")


# What a versioned table is continued from, beside its versions and hidden from its readers.
SEEN_DIR = "_seen"

CHANGE_BATCH = "batch"


def changelog_sink(path: str) -> Callable[[DataFrame, int], None]:
    """For update-mode results: each batch appends only its changed rows.

    Batch ``n`` writes folder ``batch=n`` (overwritten if the batch is
    replayed), so a batch costs the rows it changed, not the whole table.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{CHANGE_BATCH}={batch_id}")

    return write


def read_changelog(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current table of a change log: the newest row of every key."""
    log = spark.read.parquet(path)
    newest = Window.partitionBy(*keys).orderBy(F.desc(CHANGE_BATCH))
    return (
        log.withColumn("_rank", F.row_number().over(newest))
        .where(F.col("_rank") == 1)
        .drop("_rank", CHANGE_BATCH)
    )


def run_until_caught_up(
    df: DataFrame,
    checkpoint: str,
    output_mode: str,
    sink: Callable[[DataFrame, int], None],
) -> None:
    """Process everything landed so far, then stop."""
    query: StreamingQuery = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --- incremental reports -------------------------------------------------------------


def revenue_by_hour(events: DataFrame, out: str, checkpoint: str) -> None:
    """Purchase revenue per hour of day, kept current: each batch adds its sums to those before it."""
    seen = f"{out}/{SEEN_DIR}"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        sums = (
            clean_events(batch)
            .where(is_type("purchase"))
            .groupBy(hour_label().alias("hour"))
            .agg(F.sum(price_units()).alias("_units"))
        )
        if batch_id:
            sums = spark.read.parquet(f"{seen}/{VERSION}={batch_id - 1}").unionByName(sums)
            sums = sums.groupBy("hour").agg(F.sum("_units").alias("_units"))
        _write_version(sums.coalesce(1), seen, batch_id)
        written = spark.read.parquet(f"{seen}/{VERSION}={batch_id}")
        _write_version(written.select("hour", units_to_amount("_units").alias("revenue")), out, batch_id)

    run_until_caught_up(events, checkpoint, "append", write)


def _distinct_users(
    events: DataFrame, keys: dict[str, Column], count: str, out: str, checkpoint: str
) -> None:
    """Distinct non-null users per key, exactly.

    Each batch keeps its different (key, user) pairs. Only the keys that it
    touches are counted again, over the pairs of all batches so far.
    """
    names, seen = list(keys), f"{out}/{SEEN_DIR}"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pairs = clean_events(batch).select(*[k.alias(n) for n, k in keys.items()], "user_id").distinct()
        pairs.write.mode("overwrite").parquet(f"{seen}/{CHANGE_BATCH}={batch_id}")
        pairs = spark.read.parquet(f"{seen}/{CHANGE_BATCH}={batch_id}")
        # Keys are bounded by the calendar, so they are broadcast.
        touched = F.broadcast(pairs.select(*[F.col(n).alias(f"_{n}") for n in names]).distinct())
        is_touched = reduce(Column.__and__, [F.col(n).eqNullSafe(F.col(f"_{n}")) for n in names])
        if batch_id:
            pairs = spark.read.parquet(seen).where(F.col(CHANGE_BATCH) <= batch_id).join(touched, is_touched, "left_semi")
        counts = pairs.groupBy(*names).agg(F.count_distinct("user_id").alias(count))
        if batch_id:
            before = spark.read.parquet(f"{out}/{VERSION}={batch_id - 1}")
            counts = counts.unionByName(before.join(touched, is_touched, "left_anti"))
        _write_version(counts, out, batch_id)

    run_until_caught_up(events, checkpoint, "append", write)


def daily_visitors(events: DataFrame, out: str, checkpoint: str) -> None:
    """Distinct visitors per day; late rows update their own day, repeats never count twice."""
    _distinct_users(events, {"day": day_of()}, "daily_visitor", out, checkpoint)


def monthly_active_users(events: DataFrame, out: str, checkpoint: str) -> None:
    """Distinct users per month and event type, kept current."""
    _distinct_users(events, {"month": month_label(), "event_type": F.col("event_type")}, "cnt", out, checkpoint)


def hourly_event_counts(events: DataFrame, out: str, checkpoint: str) -> None:
    """Rows per clock hour and event type on event time.

    An hour's count is final once the watermark (newest event time minus the
    allowed lateness) has passed its end; its state is dropped then. Until
    then each change upserts the hour's row.
    """
    agg = (
        clean_events(events)
        .where(F.col("event_time").isNotNull())
        .withWatermark("event_time", ALLOWED_LATENESS)
        .groupBy(F.window("event_time", "1 hour"), "event_type")
        .agg(F.count(F.lit(1)).alias("events"))
        .select(F.col("window.start").alias("window_start"), "event_type", "events")
    )
    run_until_caught_up(agg, checkpoint, "update", changelog_sink(out))


def read_hourly_event_counts(spark: SparkSession, out: str) -> DataFrame:
    return read_changelog(spark, out, ["window_start", "event_type"]).select(
        "window_start", "event_type", "events"
    )


def session_parts(events: DataFrame) -> DataFrame:
    """What some events add to their sessions, one row per session, with its different users and products."""
    return clean_events(events).groupBy("user_session").agg(
        F.collect_set("user_id").alias("user_ids"),
        F.collect_set("product_id").alias("product_ids"),
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_type("view")).alias("views"),
        F.count_if(is_type("cart")).alias("carts"),
        F.count_if(is_type("remove_from_cart")).alias("removes"),
        F.count_if(is_type("purchase")).alias("purchases"),
        F.sum(F.when(is_type("purchase"), price_units())).alias("_units"),
    )


def merged_parts(parts: DataFrame) -> DataFrame:
    """One part per session from several."""
    return parts.groupBy("user_session").agg(
        *[F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("user_ids", "product_ids")],
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *[F.sum(c).alias(c) for c in ("events", "views", "carts", "removes", "purchases", "_units")],
    )


def session_summary(events: DataFrame, out: str, checkpoint: str) -> None:
    """Per-session summaries; a late row updates its session, however late it is.

    The stream holds no state: each batch adds its own part of every session
    it touches, and ``read_session_summary`` merges the parts.
    """
    write = changelog_sink(out)
    run_until_caught_up(
        events, checkpoint, "append", lambda batch, batch_id: write(session_parts(batch), batch_id)
    )


def read_session_summary(spark: SparkSession, out: str) -> DataFrame:
    """One row per session, merged from the parts of all batches."""
    return summaries(merged_parts(spark.read.parquet(out)))


def summaries(parts: DataFrame) -> DataFrame:
    """Session summaries from parts of which each session has one."""
    return parts.select(
        "user_session", F.array_min("user_ids").alias("user_id"), F.size("user_ids").cast("long").alias("users"),
        "session_start", "session_end",
        seconds_between("session_start", "session_end").alias("duration_s"),
        "events", "views", "carts", "removes", "purchases",
        units_to_amount(F.coalesce("_units", F.lit(0))).alias("revenue"),
        F.size("product_ids").cast("long").alias("products"),
    )


def event_dedup(events: DataFrame, out: str, checkpoint: str) -> None:
    """Each distinct event once, however far apart its copies arrive.

    Copies name the same file month, so a batch is compared only with what
    earlier batches have written of its own months.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*EVENT_COLUMNS, F.lit(True).alias("_new"))
        if batch_id:
            months = [r[0] for r in batch.select("source_month").distinct().collect()]
            of_months = F.col("source_month").isin([m for m in months if m])
            if None in months:
                of_months = of_months | F.col("source_month").isNull()
            earlier = batch.sparkSession.read.schema(StructType([*EVENT_SCHEMA, StructField(CHANGE_BATCH, LongType())])).parquet(out)
            earlier = earlier.where((F.col(CHANGE_BATCH) < batch_id) & of_months)
            rows = rows.unionByName(earlier.select(*EVENT_COLUMNS, F.lit(False).alias("_new")))
        new = rows.groupBy(*EVENT_COLUMNS).agg(F.bool_and("_new").alias("_new")).where("_new")
        add(new.drop("_new"), batch_id)

    add = changelog_sink(out)
    run_until_caught_up(events, checkpoint, "append", write)


def read_event_dedup(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(EVENT_SCHEMA).parquet(out).select(*EVENT_COLUMNS)


# --- lake ingestion ----------------------------------------------------------------------

LINE_KEY = ["source_file", "delivered_at", "line_no"]


def lake_ingest(lines: DataFrame, lake: str, quarantine: str, checkpoint: str) -> None:
    """Parse landing archive lines; append parsed lines to the lake, bad ones to quarantine.

    Each micro-batch writes its own folder (``batch=<id>``), overwritten if
    the batch is replayed after a crash, so every line lands exactly once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch)
        good = parsed.where(F.col("error").isNull()).select(
            *LINE_KEY, *EVENT_FIELDS, source_month_of().alias("source_month")
        )
        good.write.mode("overwrite").parquet(f"{lake}/batch={batch_id}")
        quarantine_fields(batch).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")

    run_until_caught_up(lines, checkpoint, "append", write)


def read_ingested(spark: SparkSession, lake: str) -> DataFrame:
    """Every ingested line of every delivery, exactly once."""
    return spark.read.parquet(lake).drop("batch").select(*LINE_KEY, *EVENT_COLUMNS)


def latest_delivery_view(ingested: DataFrame) -> DataFrame:
    """Readers' view: the latest delivery of each file only."""
    latest = ingested.groupBy("source_file").agg(F.max("delivered_at").alias("delivered_at"))
    return ingested.join(latest, ["source_file", "delivered_at"], "left_semi")
