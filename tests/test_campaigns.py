"""Abandoned carts, discount effects and daily alerts against results worked out by hand."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from cartlake.plans import campaigns, dashboard

# Events made up for the test: (time, type, product, price, user, session).
EVENTS = "at string, event_type string, product_id long, price double, user_id long, user_session string"


def _events(spark, rows):
    return spark.createDataFrame(rows, EVENTS).withColumn("event_time", F.to_timestamp("at"))


def _at(text):
    return dt.datetime.fromisoformat(text)


def test_carts_left_behind(spark):
    rows = [
        # A pause of exactly a day goes on; one second more ends the visit.
        ("2024-01-01 10:00:00", "cart", 1, 1.0, 1, "a"), ("2024-01-02 10:00:00", "view", 2, 1.0, 1, "b"),
        ("2024-01-03 10:00:01", "cart", 1, 1.0, 1, "c"), ("2024-01-03 10:00:05", "purchase", 1, 1.0, 1, "c"),
        # A removal in the same second wins, a later cart row does too.
        ("2024-01-01 08:00:00", "cart", 5, 1.0, 2, "d"), ("2024-01-01 08:00:00", "remove_from_cart", 5, 1.0, 2, "d"),
        ("2024-01-01 08:00:00", "remove_from_cart", 6, 1.0, 2, "d"), ("2024-01-01 09:00:00", "cart", 6, 1.0, 2, "d"),
        ("2024-01-01 09:00:00", "cart", 6, 1.0, 2, "d"), ("2024-01-01 09:00:00", "cart", None, 1.0, 2, "d"),
        # This visit may still go on.
        ("2024-01-09 09:00:00", "cart", 7, 1.0, 3, "e"), ("2024-01-10 09:00:00", "view", 7, 1.0, 4, "f"),
        (None, "purchase", 6, 1.0, 2, "d"), ("2024-01-01 09:00:00", "cart", 6, 1.0, None, "d"),
    ]
    found = sorted(tuple(r) for r in campaigns.abandoned_cart_reminders(_events(spark, rows)).collect())
    assert found == [
        (1, 1, _at("2024-01-01 10:00:00"), _at("2024-01-02 10:00:00"), _at("2024-01-03 10:00:00")),
        (2, 6, _at("2024-01-01 09:00:00"), _at("2024-01-01 09:00:00"), _at("2024-01-02 09:00:00")),
    ]
    assert campaigns.abandoned_cart_reminders(_events(spark, [])).isEmpty()


def test_sequences_match_all_choices(spark, draw=random.Random(4)):
    rows = [(f"2024-01-{draw.randint(1, 6):02} 1{draw.randint(0, 9)}:00:00", "purchase", draw.randint(1, 4), 1.0, u % 12, "s") for u in range(90)]
    rows += [*rows[:9], ("2024-01-01 10:00:00", "cart", 1, 1.0, 1, "s"), (None, "purchase", 1, 1.0, 1, "s"), ("2024-01-01 10:00:00", "purchase", None, 1.0, 1, "s")]
    days: dict = {}
    for at, kind, product, _, user, _ in rows:
        if at and product and kind == "purchase":
            days.setdefault(user, {}).setdefault(at[:10], set()).add(product)
    followers: dict = {}
    for user, own in days.items():
        chosen = (c for n in range(1, len(own) + 1) for c in itertools.combinations(sorted(own), n))
        for sequence in {s for c in chosen for s in itertools.product(*(own[d] for d in c))}:
            followers.setdefault(sequence, set()).add(user)
    expected = {s: (len(s), len(u), len(u) / len(followers[s[:-1]])) for s, u in followers.items() if len(s) > 1 and len(u) >= 3}
    found = {tuple(r["products"]): tuple(r)[1:] for r in campaigns.purchase_sequences(_events(spark, rows)).collect()}
    assert found == expected and max(map(len, found)) > 2
    assert campaigns.purchase_sequences(_events(spark, [])).isEmpty()


def test_products_are_compared_with_themselves(spark):
    def trials(product, price, sales, seen):
        return [(None, "purchase" if k < sales else "view", product, price, 1, f"{product}-{price}-{k}") for k in range(seen)]

    rows = trials(1, 10.0, 1, 4) + trials(1, 8.0, 2, 4) + trials(2, 99.0, 1, 2) + trials(2, 50.0, 2, 6) + trials(3, 5.0, 1, 1)
    catalog = spark.createDataFrame([(1, 10.0, "a.b"), (2, 99.0, "a"), (3, 5.0, ""), (4, 0.0, "z")], "product_id long, list_price double, category_code string")
    found = {r["category"]: tuple(r)[1:] for r in campaigns.discount_sales_effect(_events(spark, rows), catalog).collect()}
    assert found == {"a": (6, 2, 10, 4, (2 * 4 / 8 + 2 * 2 / 8) / (1 * 4 / 8 + 1 * 6 / 8)), None: (1, 1, 0, 0, None)}


def test_unusual_days(spark):
    start = dt.date(2024, 1, 1)
    rows = []
    for week in range(9):
        # One to four visitors on Mondays in turn, twenty on the last.
        day = start + dt.timedelta(7 * week)
        rows += [(f"{day} 12:00:00", "view", 1, 1.0, u, f"{day}-{u}") for u in range(20 if week == 8 else 1 + week % 4)]
    found = {(r["day"], r["metric"]): tuple(r)[2:] for r in dashboard.daily_metric_alerts(_events(spark, rows)).collect()}
    day = start + dt.timedelta(56)
    # The eight Mondays have 1, 1, 2, 2, 3, 3, 4, 4 visitors; their distances from 2.5 are 0.5 and 1.5, four of each.
    assert found == {
        (day, "visitors"): (20.0, 2.5, 1.0, True), (day, "sessions"): (20.0, 2.5, 1.0, True),
        (day, "purchases"): (0.0, 0.0, 0.0, False), (day, "revenue"): (0.0, 0.0, 0.0, False),
    }
    assert dashboard.daily_metric_alerts(_events(spark, [])).isEmpty()


def test_totals_add_up_over_each_filter(spark):
    rows = [
        ("2024-01-01 10:00:00", "purchase", 1, 2.5, 1, "a"), ("2024-02-01 10:00:00", "view", 1, 2.5, 1, "b"),
        ("2024-02-01 10:00:00", "purchase", 1, 4.0, 2, "c"), ("2024-02-01 10:00:00", "view", 1, None, None, "c"),
    ]
    e = _events(spark, rows).withColumn("category_code", F.when(F.col("user_id") == 1, "x.y")).withColumn("brand", F.lit(" Acme"))
    found = {tuple(r)[:6]: tuple(r)[6:] for r in dashboard.dashboard_cube(e).collect()}
    assert found[False, False, False, None, None, None] == (4, 2, 3, 2, 2, 6.5)
    assert found[False, True, False, None, None, None] == (2, 1, 1, 1, 1, 4.0)  # without a category, unlike not asked for
    assert found[True, False, True, dt.date(2024, 2, 1), None, "acme"] == (3, 2, 2, 1, 1, 4.0)
    for k in range(3):
        alone = [v for f, v in found.items() if f[:3] == tuple(i == k for i in range(3))]
        assert (sum(v[0] for v in alone), sum(v[5] for v in alone)) == (4, 6.5)
