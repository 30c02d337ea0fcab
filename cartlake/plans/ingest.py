"""From landed archive lines to the typed lake and the cleaned warehouse.

Landed lines arrive as text (one row per line of a delivered archive, see
``sources.archives`` for reading the archives themselves). A file may be
delivered more than once; the latest delivery of a file is the one that
counts. Lines that fail the parsing rules (``functions.parsing``) are set
aside in a quarantine with their file, delivery, line number and reason.

Each delivered file is one month of the lake and is written as one Spark
job that replaces that month only (``sources.lake``). The loop over files on
the driver walks a handful of monthly files; the rows themselves never pass
through the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.functions.parsing import parse_lines, quarantine_fields, source_month_of
from cartlake.operators.cleaning import clean_events
from cartlake.schema import EVENT_COLUMNS, EVENT_FIELDS
from cartlake.session import new_work_dir, remove_work_dir
from cartlake.sources import archives, lake

DELIVERY = ["source_file", "delivered_at"]


# --- parsing and quarantine -----------------------------------------------------


def parse_raw_lines(lines: DataFrame) -> DataFrame:
    """Every line of every delivery, typed, with the first failing field in ``error``."""
    return parse_lines(lines)


def _null_token_sql(c: str, alias: str) -> str:
    return f"CASE WHEN {c} IN ('', 'NA', 'null', 'NaN') THEN NULL ELSE {c} END AS {alias}"


# Raw lines with null tokens removed, each checked field typed, and the first
# failing field named; shared by the parse and quarantine reference SQL.
RAW_PARSE_CTE = f"""
p AS (
  SELECT source_file, delivered_at, line_no,
    {_null_token_sql('event_time', 't_txt')}, {_null_token_sql('event_type', 'event_type')},
    {_null_token_sql('product_id', 'pid_txt')}, {_null_token_sql('category_id', 'cid_txt')},
    {_null_token_sql('category_code', 'category_code')}, {_null_token_sql('brand', 'brand')},
    {_null_token_sql('price', 'price_txt')}, {_null_token_sql('user_id', 'uid_txt')},
    {_null_token_sql('user_session', 'user_session')}
  FROM raw_event_lines),
t AS (
  SELECT *,
    CASE WHEN regexp_full_match(t_txt, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}} UTC')
         THEN try_strptime(left(t_txt, 19), '%Y-%m-%d %H:%M:%S') END AS t_val,
    CASE WHEN regexp_full_match(pid_txt, '[+-]?\\d+(\\.0)?')
         THEN TRY_CAST(regexp_replace(pid_txt, '\\.0$', '') AS BIGINT) END AS pid,
    CASE WHEN regexp_full_match(cid_txt, '[+-]?\\d+(\\.0)?')
         THEN TRY_CAST(regexp_replace(cid_txt, '\\.0$', '') AS BIGINT) END AS cid,
    CASE WHEN regexp_full_match(price_txt, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)')
         THEN TRY_CAST(price_txt AS DOUBLE) END AS pr,
    CASE WHEN regexp_full_match(uid_txt, '[+-]?\\d+(\\.0)?')
         THEN TRY_CAST(regexp_replace(uid_txt, '\\.0$', '') AS BIGINT) END AS uid
  FROM p),
parsed AS (
  SELECT *, CASE
    WHEN t_txt IS NOT NULL AND t_val IS NULL THEN 'event_time'
    WHEN pid_txt IS NOT NULL AND pid IS NULL THEN 'product_id'
    WHEN cid_txt IS NOT NULL AND cid IS NULL THEN 'category_id'
    WHEN price_txt IS NOT NULL AND pr IS NULL THEN 'price'
    WHEN uid_txt IS NOT NULL AND uid IS NULL THEN 'user_id' END AS error
  FROM t)
"""

PARSE_RAW_LINES_SQL = f"""
WITH {RAW_PARSE_CTE}
SELECT source_file, delivered_at, line_no,
  CASE WHEN error IS NULL THEN timezone('UTC', t_val) END AS event_time,
  CASE WHEN error IS NULL THEN event_type END AS event_type,
  CASE WHEN error IS NULL THEN pid END AS product_id,
  CASE WHEN error IS NULL THEN cid END AS category_id,
  CASE WHEN error IS NULL THEN category_code END AS category_code,
  CASE WHEN error IS NULL THEN brand END AS brand,
  CASE WHEN error IS NULL THEN pr END AS price,
  CASE WHEN error IS NULL THEN uid END AS user_id,
  CASE WHEN error IS NULL THEN user_session END AS user_session,
  error
FROM parsed
"""


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """One row per (line, failing field) with the raw text, for lines that break the schema."""
    return quarantine_fields(lines)


QUARANTINE_BAD_LINES_SQL = f"""
WITH {RAW_PARSE_CTE}
SELECT r.source_file, r.delivered_at, r.line_no, f.field, f.value
FROM raw_event_lines r JOIN parsed p USING (source_file, delivered_at, line_no),
LATERAL (VALUES
  ('event_time', r.event_time, p.t_txt IS NOT NULL AND p.t_val IS NULL),
  ('product_id', r.product_id, p.pid_txt IS NOT NULL AND p.pid IS NULL),
  ('category_id', r.category_id, p.cid_txt IS NOT NULL AND p.cid IS NULL),
  ('price', r.price, p.price_txt IS NOT NULL AND p.pr IS NULL),
  ('user_id', r.user_id, p.uid_txt IS NOT NULL AND p.uid IS NULL),
  ('event_type', r.event_type, p.event_type IS NOT NULL
     AND p.event_type NOT IN ('view', 'cart', 'remove_from_cart', 'purchase'))
) AS f(field, value, bad)
WHERE f.bad
"""


# --- deliveries ---------------------------------------------------------------------


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of the latest delivery of each file only."""
    latest = lines.groupBy("source_file").agg(F.max("delivered_at").alias("delivered_at"))
    return lines.join(latest, DELIVERY, "left_semi")


def typed_lake_rows(parsed: DataFrame) -> DataFrame:
    """Parsed lines that passed, as lake rows with the file's month."""
    return parsed.where(F.col("error").isNull()).select(
        *EVENT_FIELDS, source_month_of().alias("source_month")
    )


def raw_lines_to_lake_rows(lines: DataFrame, months: Iterable[dt.date] | None = None) -> DataFrame:
    """The lake rows one complete load of ``lines`` produces (no writing).

    Latest delivery per file, only the chosen file months, parsable lines
    only, repeats kept.
    """
    latest = latest_deliveries(lines)
    if months is not None:
        latest = latest.where(source_month_of().isin(list(months)))
    return typed_lake_rows(parse_lines(latest)).select(*EVENT_COLUMNS)


def deliveries(lines: DataFrame) -> DataFrame:
    """One row per delivery: its file month, line counts and whether a later one exists."""
    parsed = parse_lines(lines)
    d = parsed.groupBy(*DELIVERY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("error").isNull()).alias("loaded"),
        F.count_if(F.col("error").isNotNull()).alias("quarantined"),
    )
    later = F.lead("delivered_at").over(Window.partitionBy("source_file").orderBy("delivered_at"))
    return d.withColumn("superseded", later.isNotNull()).withColumn(
        "source_month", source_month_of()
    )


def _file_month(spark: SparkSession, source_file: str) -> dt.date:
    month = spark.range(1).select(F.lit(source_file).alias("source_file")).select(source_month_of()).first()[0]
    if month is None:
        raise ValueError(f"cannot tell the month of file {source_file!r}")
    return month


def _token(files: dict[str, dt.datetime]) -> str:
    """What a month is loaded from: each of its files and when it was delivered."""
    return ";".join(f"{name}@{at.isoformat()}" for name, at in sorted(files.items()))


def load_month(
    spark: SparkSession,
    lines: DataFrame,
    month: dt.date,
    files: dict[str, dt.datetime],
    lake_path: str,
    quarantine_path: str | None,
) -> None:
    """Leave a lake month, and its quarantine, with exactly the lines of the given deliveries.

    ``files`` maps every file of the month to the delivery to load. Lines
    that cannot be typed go to the quarantine; unknown event types are loaded.
    """
    wanted = [(F.col("source_file") == name) & (F.col("delivered_at") == F.lit(at)) for name, at in files.items()]
    chosen = lines.where(reduce(lambda a, b: a | b, wanted))
    if quarantine_path:
        bad = quarantine_bad_lines(chosen).where("field != 'event_type'").withColumn("source_month", F.lit(month))
        lake.write_months(bad, quarantine_path, "replace", [month])
    lake.replace_months(spark, typed_lake_rows(parse_lines(chosen)), lake_path, {month: _token(files)})


def raw_to_lake(
    spark: SparkSession,
    lines: DataFrame,
    lake_path: str,
    months: Iterable[dt.date] | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Load the latest delivery of every file of the chosen months into the lake.

    Each month is replaced as a whole, from all files that name it. A month
    already committed from the same deliveries is skipped, so a rerun or a
    restart after a stop finishes the missing months without rewriting finished
    ones; a month that was being written when the load stopped is redone from
    scratch. Returns the lake rows of the chosen months.
    """
    wanted = None if months is None else set(months)
    latest = lines.groupBy("source_file").agg(F.max("delivered_at").alias("delivered_at"))
    files: dict[dt.date, dict[str, dt.datetime]] = {}
    for row in latest.collect():
        files.setdefault(_file_month(spark, row["source_file"]), {})[row["source_file"]] = row["delivered_at"]
    done = lake.committed(spark, lake_path)
    chosen = sorted(m for m in files if wanted is None or m in wanted)
    for month in chosen:
        if done.get(month) != _token(files[month]):
            load_month(spark, lines, month, files[month], lake_path, quarantine_path)
    return lake.select_months(lake.read_lake(spark, lake_path), chosen)


def archives_to_lake(
    spark: SparkSession,
    folder: str,
    lake_path: str,
    months: dict[int, Iterable[int]] | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Load zipped monthly archives below ``folder`` into the lake, all months or those of a year-to-months map.

    Of archives with one name only the latest counts, and only archives of months
    that the lake does not yet hold from them are opened. Each of them is decoded
    once, into lines divided by file, from which its month is replaced; these
    lines are deleted afterwards. A chosen month without an archive is an error,
    raised before anything is loaded. Returns the lake rows of the chosen months.
    """
    found = archives.archive_files(spark, folder).withColumn("source_file", F.regexp_extract("path", r"([^/]+)$", 1))
    latest = found.groupBy("source_file").agg(F.max(F.struct("modificationTime", "path")).alias("last"))
    latest = latest.select("source_file", source_month_of().alias("source_month"), "last.*")
    files: dict[dt.date, dict[str, dt.datetime]] = {}
    for row in latest.drop("path").collect():
        files.setdefault(row["source_month"], {})[row["source_file"]] = row["modificationTime"]
    chosen = sorted(m for m in files if m) if months is None else lake.month_dates(months)
    missing = [m.isoformat() for m in chosen if m not in files]
    if missing:
        raise FileNotFoundError(f"no archive for months {missing} below {folder}")
    done = lake.committed(spark, lake_path)
    stale = [m for m in chosen if done.get(m) != _token(files[m])]
    if stale:
        work = new_work_dir(spark, "archives")
        text = archives.kept(archives.zipped_lines(latest.where(F.col("source_month").isin(stale))), f"{work}/text")
        lines = archives.kept(archives.records(text), f"{work}/records")
        for month in stale:
            load_month(spark, lines, month, files[month], lake_path, quarantine_path)
        remove_work_dir(spark, work)
    return lake.select_months(lake.read_lake(spark, lake_path), chosen)


def apply_deliveries(
    spark: SparkSession, lines: DataFrame, lake_path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Apply every delivery in landing order; each takes the place of its file's earlier delivery.

    Returns the per-delivery ledger: lines, loaded, quarantined, superseded.
    """
    ledger = deliveries(lines)
    files: dict[dt.date, dict[str, dt.datetime]] = {}
    for row in ledger.select(*DELIVERY).orderBy("delivered_at", "source_file").collect():
        month = _file_month(spark, row["source_file"])
        files.setdefault(month, {})[row["source_file"]] = row["delivered_at"]
        load_month(spark, lines, month, files[month], lake_path, quarantine_path)
    return ledger.select(*DELIVERY, "lines", "loaded", "quarantined", "superseded")


def raw_lake_reconciliation(lines: DataFrame) -> DataFrame:
    """Per file (latest delivery): lines in, loaded, quarantined, and loaded rows by month."""
    parsed = parse_lines(latest_deliveries(lines))
    ok = F.col("error").isNull()
    file_month = source_month_of()
    ev_month = F.trunc(F.to_date("event_time"), "month")
    return parsed.groupBy(*DELIVERY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(ok).alias("loaded"),
        F.count_if(~ok).alias("quarantined"),
        F.count_if(ok & (ev_month == file_month)).alias("in_month"),
        F.count_if(ok & F.col("event_time").isNotNull() & (ev_month != file_month)).alias("other_month"),
        F.count_if(ok & F.col("event_time").isNull()).alias("null_time"),
    )


def redelivery_diff(lines: DataFrame) -> DataFrame:
    """Lines that a delivery holds more or less often than the delivery of its file before it.

    Lines are the same if all nine fields are equal as text; a null is equal to a null
    only. Each delivery's copies are counted once and then stand on both sides: as the
    new state of their own delivery and as the old state of the next one.
    """
    copies = lines.groupBy(*DELIVERY, *EVENT_FIELDS).agg(F.count(F.lit(1)).alias("copies"))
    in_order = Window.partitionBy("source_file").orderBy("delivered_at")
    neighbours = lines.select(*DELIVERY).distinct().select(
        *DELIVERY,
        F.lag("delivered_at").over(in_order).alias("previous_delivered_at"),
        F.lead("delivered_at").over(in_order).alias("next_delivered_at"),
    )
    placed = copies.join(neighbours, DELIVERY)
    after = placed.where("previous_delivered_at IS NOT NULL").select(
        *DELIVERY, "previous_delivered_at", *EVENT_FIELDS, F.lit(0).cast("long").alias("copies_before"), F.col("copies").alias("copies_after")
    )
    before = placed.where("next_delivered_at IS NOT NULL").select(
        "source_file", F.col("next_delivered_at").alias("delivered_at"), F.col("delivered_at").alias("previous_delivered_at"),
        *EVENT_FIELDS, F.col("copies").alias("copies_before"), F.lit(0).cast("long").alias("copies_after"),
    )
    both = after.unionByName(before).groupBy(*DELIVERY, "previous_delivered_at", *EVENT_FIELDS)
    sums = both.agg(F.sum("copies_before").alias("copies_before"), F.sum("copies_after").alias("copies_after"))
    return sums.where("copies_before <> copies_after")


_FIELD_LIST = ", ".join(EVENT_FIELDS)
REDELIVERY_DIFF_SQL = f"""
WITH d AS (SELECT *, lag(delivered_at) OVER (PARTITION BY source_file ORDER BY delivered_at) AS previous_delivered_at
           FROM (SELECT DISTINCT source_file, delivered_at FROM raw_event_lines)),
x AS (
  SELECT d.*, {_FIELD_LIST}, 0 AS b, 1 AS a FROM d JOIN raw_event_lines USING (source_file, delivered_at)
  WHERE previous_delivered_at IS NOT NULL
  UNION ALL
  SELECT d.*, {_FIELD_LIST}, 1, 0 FROM d JOIN raw_event_lines r
  ON r.source_file = d.source_file AND r.delivered_at = d.previous_delivered_at)
SELECT source_file, delivered_at, previous_delivered_at, {_FIELD_LIST}, sum(b)::BIGINT AS copies_before, sum(a)::BIGINT AS copies_after
FROM x GROUP BY ALL HAVING sum(a) <> sum(b)
"""


# --- warehouse -----------------------------------------------------------------------


def lake_to_warehouse(
    spark: SparkSession,
    lake_rows: DataFrame,
    warehouse_path: str,
    months: Iterable[dt.date] | None = None,
    mode: str = "append",
) -> DataFrame:
    """Clean the chosen lake months and load them into the warehouse folder.

    ``append`` adds rows (loading a month twice doubles it); ``replace``
    swaps out exactly the loaded months. Months are matched by
    ``source_month``, never by event time. Returns the warehouse afterwards.
    """
    months = None if months is None else list(months)
    chosen = lake.select_months(lake_rows, months)
    lake.write_months(clean_events(chosen).select(*EVENT_COLUMNS), warehouse_path, mode, months)
    return lake.read_lake(spark, warehouse_path)


def lake_to_table(
    spark: SparkSession,
    lake_rows: DataFrame,
    table: str,
    months: Iterable[dt.date] | None = None,
    mode: str = "append",
) -> DataFrame:
    """``lake_to_warehouse`` into the catalog table ``table``, which is made if missing."""
    months = None if months is None else list(months)
    chosen = lake.select_months(lake_rows, months)
    lake.write_table_months(clean_events(chosen).select(*EVENT_COLUMNS), table, mode, months)
    return spark.table(table).select(*EVENT_COLUMNS)


def month_reload(
    spark: SparkSession,
    lake_rows: DataFrame,
    warehouse_path: str,
    months: Iterable[dt.date],
    mode: str,
) -> DataFrame:
    """Load every month into an empty warehouse, then load ``months`` again in ``mode``."""
    lake_to_warehouse(spark, lake_rows, warehouse_path, None, "append")
    return lake_to_warehouse(spark, lake_rows, warehouse_path, months, mode)


# Reference SQL for the loads, stated over the raw tables.
RAW_TO_LAKE_SQL = f"""
WITH {RAW_PARSE_CTE},
latest AS (SELECT source_file, max(delivered_at) AS delivered_at FROM raw_event_lines GROUP BY 1)
SELECT timezone('UTC', t_val) AS event_time, event_type, pid AS product_id, cid AS category_id,
  category_code, brand, pr AS price, uid AS user_id, user_session,
  CAST(strptime(left(source_file, 8), '%Y-%b') AS DATE) AS source_month
FROM parsed JOIN latest USING (source_file, delivered_at)
WHERE error IS NULL
"""

RAW_LAKE_RECONCILIATION_SQL = f"""
WITH {RAW_PARSE_CTE},
latest AS (SELECT source_file, max(delivered_at) AS delivered_at FROM raw_event_lines GROUP BY 1),
x AS (SELECT *, CAST(strptime(left(source_file, 8), '%Y-%b') AS DATE) AS fm,
        CAST(date_trunc('month', t_val) AS DATE) AS em
      FROM parsed JOIN latest USING (source_file, delivered_at))
SELECT source_file, delivered_at, count(*) AS lines,
  count(*) FILTER (WHERE error IS NULL) AS loaded,
  count(*) FILTER (WHERE error IS NOT NULL) AS quarantined,
  count(*) FILTER (WHERE error IS NULL AND em = fm) AS in_month,
  count(*) FILTER (WHERE error IS NULL AND t_val IS NOT NULL AND em <> fm) AS other_month,
  count(*) FILTER (WHERE error IS NULL AND t_val IS NULL) AS null_time
FROM x GROUP BY 1, 2
"""

REDELIVERED_FILE_UPSERT_SQL = f"""
WITH {RAW_PARSE_CTE},
d AS (SELECT source_file, delivered_at, count(*) AS lines,
        count(*) FILTER (WHERE error IS NULL) AS loaded,
        count(*) FILTER (WHERE error IS NOT NULL) AS quarantined
      FROM parsed GROUP BY 1, 2)
SELECT *, EXISTS (SELECT 1 FROM d d2 WHERE d2.source_file = d.source_file
                  AND d2.delivered_at > d.delivered_at) AS superseded
FROM d
"""

READ_SELECTED_MONTHS_SQL = """
SELECT * FROM shop_events
WHERE source_month IN (DATE '2023-11-01', DATE '2023-12-01', DATE '2024-01-01',
                       DATE '2024-02-01', DATE '2024-03-01')
"""

LAKE_TO_WAREHOUSE_SQL = (
    "SELECT * REPLACE (coalesce(brand, 'Not defined') AS brand) "
    "FROM shop_events WHERE user_session IS NOT NULL"
)

MONTH_RELOAD_REPLACE_SQL = LAKE_TO_WAREHOUSE_SQL

MONTH_RELOAD_APPEND_SQL = f"""
{LAKE_TO_WAREHOUSE_SQL}
UNION ALL
SELECT * FROM ({LAKE_TO_WAREHOUSE_SQL})
WHERE source_month IN (DATE '2024-06-01', DATE '2024-12-01')
"""
