"""Column expressions shared by the reports.

Time labels are UTC calendar values (the session is pinned to UTC).

Money is summed exactly. A price is taken at four decimal places, as a
fixed-point count of 1/10000 units held in a 64-bit integer, so sums stay
exact, stay inside whole-stage code generation and do not depend on the
order rows are added in. ANSI mode makes an overflow an error, never a wrong
total. Results are turned back into doubles only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_SCALE = 10_000  # price units per currency unit: four decimal places


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- time labels -----------------------------------------------------------


def day_of(ts: str | Column = "event_time") -> Column:
    """UTC calendar date."""
    return F.to_date(col(ts))


def month_label(ts: str | Column = "event_time") -> Column:
    """Text label such as ``2024-03``."""
    return F.date_format(col(ts), "yyyy-MM")


def month_day_label(ts: str | Column = "event_time") -> Column:
    """Text label such as ``11-01``; the same date in two years shares it."""
    return F.date_format(col(ts), "MM-dd")


def hour_label(ts: str | Column = "event_time") -> Column:
    """Zero-padded UTC hour of day, ``00`` to ``23``."""
    return F.date_format(col(ts), "HH")


def month_start(ts: str | Column = "event_time") -> Column:
    """First day of the UTC month, as a date."""
    return F.trunc(F.to_date(col(ts)), "month")


def week_start(ts: str | Column = "event_time") -> Column:
    """Monday of the ISO week, as a date."""
    return F.date_trunc("week", col(ts)).cast("date")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``."""
    return F.unix_seconds(col(end)) - F.unix_seconds(col(start))


# --- exact money -------------------------------------------------------------


def price_units(price: str | Column = "price") -> Column:
    """Price as an exact count of 1/10000 units (null stays null)."""
    return (col(price).cast("decimal(18,4)") * F.lit(MONEY_SCALE)).cast("long")


def units_to_amount(units: str | Column) -> Column:
    """A sum of price units back to a double amount."""
    return (col(units).cast("decimal(38,0)") / F.lit(MONEY_SCALE)).cast("double")


def exact_sum(price: str | Column = "price") -> Column:
    """Aggregate: exact sum of non-null prices, in price units (null if none)."""
    return F.sum(price_units(price))


def rounded_ratio(units: str | Column, divisor: str | Column, places: int = 2) -> Column:
    """``units / divisor`` rounded to ``places`` decimals, halves away from zero.

    Computed in integers from the exact unit sum, so no binary rounding can
    move a half-cent tie. Null when either side is null or the divisor is 0.
    """
    u = col(units)
    n = col(divisor)
    step = MONEY_SCALE // (10**places)  # price units per last kept decimal
    whole = F.call_function("div", F.abs(u) * 2 + n * step, n * (2 * step))
    rounded = (F.signum(u) * whole).cast("decimal(38,0)") / F.lit(10**places)
    return F.when(n.isNull() | (n == 0) | u.isNull(), F.lit(None)).otherwise(
        rounded.cast("double")
    )


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as a double, null on a zero denominator."""
    d = col(denominator)
    return F.when(d == 0, F.lit(None).cast("double")).otherwise(
        col(numerator).cast("double") / d.cast("double")
    )


# --- text --------------------------------------------------------------------


# White space of any script, at either end and over a whole text.
OUTER_SPACE = r"(?U)^\s+|\s+\z"
BLANK = r"(?U)^\s*\z"


def brand_key(brand: str | Column = "brand") -> Column:
    """Brand compared without outer white space or case; accents are kept."""
    return F.lower(F.regexp_replace(col(brand), OUTER_SPACE, ""))


def top_category(code: str | Column = "category_code") -> Column:
    """The part of a dotted category code before its first dot; null for an empty code."""
    return F.when(col(code) != "", F.substring_index(col(code), ".", 1))


def is_type(event_type: str) -> Column:
    """Rows whose event_type is exactly the given type (a missing type is no type)."""
    return F.col("event_type").eqNullSafe(F.lit(event_type))


def count_type(event_type: str) -> Column:
    """Aggregate: rows of the given event type."""
    return F.count_if(is_type(event_type))
