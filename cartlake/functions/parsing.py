"""Typing the text fields of landed archive lines with the lake's rules.

* A field that is empty or exactly ``NA``, ``null`` or ``NaN`` is missing.
* ``event_time`` must read ``YYYY-MM-DD HH:MM:SS UTC`` and be a real instant.
* ``product_id``, ``category_id`` and ``user_id`` are integers; a trailing
  ``.0`` is allowed (``3012345.0`` is 3012345).
* ``price`` is a decimal number; negatives are kept.
* Text fields are copied exactly: no trimming, no case change.

Nothing here raises on bad input: a failed field becomes a named error, so
one bad line never stops a load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.schema import EVENT_FIELDS, EVENT_TYPES

# Field values that mean "missing" in the shop's files.
NULL_TOKENS = ["", "NA", "null", "NaN"]

TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC\z"
INTEGER_PATTERN = r"^[+-]?\d+(\.0)?\z"
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"

# Fields that must parse, in the order errors are reported.
CHECKED_FIELDS = ["event_time", "product_id", "category_id", "price", "user_id"]


def present(field: str) -> Column:
    """The raw text with missing-value tokens turned into null."""
    c = F.col(field)
    return F.when(c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def typed_field(field: str, text: Column) -> Column:
    """The typed value of a present field's text, or null when it does not parse."""
    if field == "event_time":
        body = F.regexp_extract(text, r"^(.{19}) UTC\z", 1)
        return F.when(
            text.rlike(TIME_PATTERN), F.try_to_timestamp(body, F.lit("yyyy-MM-dd HH:mm:ss"))
        )
    if field in ("product_id", "category_id", "user_id"):
        digits = F.regexp_replace(text, r"\.0$", "")
        return F.when(text.rlike(INTEGER_PATTERN), digits.try_cast("long"))
    if field == "price":
        return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return text


def field_failed(field: str) -> Column:
    """True when the field holds a value that does not parse."""
    text = present(field)
    return text.isNotNull() & typed_field(field, text).isNull()


def event_type_failed() -> Column:
    """True when the event type is present but not one the shop logs."""
    text = present("event_type")
    return text.isNotNull() & ~text.isin(*EVENT_TYPES)


def first_error() -> Column:
    """Name of the first failing checked field, or null when the line parses."""
    expr = F.lit(None).cast("string")
    for field in reversed(CHECKED_FIELDS):
        expr = F.when(field_failed(field), F.lit(field)).otherwise(expr)
    return expr


def source_month_of(file_col: str = "source_file") -> Column:
    """First day of the month named by an archive ``{year}-{Mon}.csv.zip``."""
    label = F.regexp_extract(F.col(file_col), r"(\d{4}-[A-Za-z]{3})", 1)
    return F.try_to_timestamp(label, F.lit("yyyy-MMM")).cast("date")


def parse_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Type the event fields and add ``error``; a failed line has all fields null.

    ``keep`` lists raw columns carried through unchanged (default: the
    delivery identifiers ``source_file``, ``delivered_at``, ``line_no``).
    """
    keep = ["source_file", "delivered_at", "line_no"] if keep is None else keep
    with_error = lines.withColumn("error", first_error())
    ok = F.col("error").isNull()
    typed = [F.when(ok, typed_field(f, present(f))).alias(f) for f in EVENT_FIELDS]
    return with_error.select(*keep, *typed, "error")


def quarantine_fields(lines: DataFrame) -> DataFrame:
    """One row per (line, failing field) with the raw text; good lines give none.

    Checks the parsed fields and, in addition, that a present event type is
    one the shop logs exactly (``VIEW`` or `` view`` fail).
    """
    checks = [(f, field_failed(f)) for f in CHECKED_FIELDS] + [("event_type", event_type_failed())]
    failures = F.filter(
        F.array(*[
            F.when(bad, F.struct(F.lit(name).alias("field"), F.col(name).alias("value")))
            for name, bad in checks
        ]),
        lambda x: x.isNotNull(),
    )
    key = ["source_file", "delivered_at", "line_no"]
    return lines.select(*key, F.explode(failures).alias("f")).select(*key, "f.field", "f.value")
