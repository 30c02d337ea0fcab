"""Warehouse cleaning: the rules every report's input has been through."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MISSING_BRAND = "Not defined"


def clean_events(events: DataFrame) -> DataFrame:
    """Drop rows without a session and fill a missing brand.

    Nothing else changes: empty or spaced brands stay as they are, other nulls
    stay null, and repeated rows stay repeated (events carry no key).
    """
    return events.where(F.col("user_session").isNotNull()).withColumn(
        "brand", F.coalesce(F.col("brand"), F.lit(MISSING_BRAND))
    )


# DuckDB form of the same cleaning, used as the first step of reference SQL.
CLEAN_EVENTS_SQL = (
    "SELECT * REPLACE (coalesce(brand, 'Not defined') AS brand) "
    "FROM shop_events WHERE user_session IS NOT NULL"
)
