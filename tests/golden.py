"""A small hand-written event log with hand-derived report results.

The rows are made up for the tests. They hold a session crossing midnight and
a month end, tied times, an exact repeat, a one-event session, a purchase
whose predecessor is in another session, a row without a session (dropped by
cleaning), the same month-day a year later, and a half-cent rounding tie.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cartlake.schema import EVENT_SCHEMA


def _t(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


# event_time, event_type, product_id, brand, price, user_id, user_session
GOLDEN_ROWS = [
    ("2019-10-31 23:50:00", "view", 10, "a", 5.00, 1, "s1"),
    ("2019-10-31 23:55:00", "cart", 10, "a", 5.00, 1, "s1"),
    ("2019-11-01 00:05:00", "purchase", 10, "a", 5.00, 1, "s1"),
    ("2019-11-01 00:05:00", "purchase", 20, None, 2.50, 1, "s1"),
    ("2019-11-01 00:05:00", "purchase", 20, None, 2.50, 1, "s1"),
    ("2019-11-01 09:00:00", "view", 30, "b", 1.25, 2, "s2"),
    ("2019-11-01 18:00:00", "purchase", 10, "a", 5.00, 2, "s3"),
    ("2019-11-01 18:00:01", "purchase", 20, None, 2.50, 2, "s3"),
    ("2019-11-01 18:00:02", "purchase", 30, "b", 1.25, 2, "s3"),
    ("2019-11-01 19:00:00", "purchase", 30, "b", 1.25, 3, None),
    ("2020-11-01 09:00:00", "remove_from_cart", 40, "b", 1.00, 4, "s4"),
    ("2020-11-01 09:30:00", "purchase", 50, "b", 1.01, 5, "s5"),
]


def golden_events(spark: SparkSession) -> DataFrame:
    rows = []
    for t, typ, pid, brand, price, uid, sess in GOLDEN_ROWS:
        when = _t(t)
        rows.append(
            (when, typ, pid, pid % 10, None, brand, price, uid, sess,
             dt.date(when.year, when.month, 1))
        )
    return spark.createDataFrame(rows, EVENT_SCHEMA)


D = dt.date

GOLDEN_EXPECTED = {
    "monthly_active_users": [
        ("2019-10", "cart", 1), ("2019-10", "view", 1), ("2019-11", "purchase", 2),
        ("2019-11", "view", 1), ("2020-11", "purchase", 1), ("2020-11", "remove_from_cart", 1),
    ],
    "daily_customers": [(D(2019, 10, 31), 1), (D(2019, 11, 1), 2), (D(2020, 11, 1), 2)],
    "daily_traffic": [(D(2019, 10, 31), 1), (D(2019, 11, 1), 3), (D(2020, 11, 1), 2)],
    "daily_new_users": [("10-31", 1), ("11-01", 3)],
    "bounce_rate": [("11-01", 5)],
    "event_types": [("purchase", 4), ("cart", 1), ("view", 1)],
    "revenue_by_hour": [("00", 10.0), ("09", 1.01), ("18", 8.75)],
    "revenue_per_visitor": [
        (D(2019, 10, 31), 1, 10.0, 10.0),
        (D(2019, 11, 1), 2, 20.0, 10.0),
        (D(2020, 11, 1), 2, 2.01, 1.01),
    ],
    "top10_products_by_affinity": [(20, 10, 2), (30, 10, 1), (30, 20, 1)],
    "true_bounce_rate": [
        (D(2019, 10, 31), 1, 0, 0.0), (D(2019, 11, 1), 2, 1, 0.5), (D(2020, 11, 1), 2, 2, 1.0),
    ],
    "purchase_revenue_per_visitor": [
        (D(2019, 10, 31), 1, 0.0, 0.0),
        (D(2019, 11, 1), 2, 18.75, 9.38),
        (D(2020, 11, 1), 2, 1.01, 0.51),
    ],
}
