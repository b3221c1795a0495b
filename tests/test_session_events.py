"""Session history against hand-written rows, and chances that follow a planted signal (all events made up)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.plans import session_events

SCHEMA = "userSession string, eventTime timestamp, eventType string, productId int, price float"


def at(minute):
    return dt.datetime(2021, 10, 5, 9, 0) + dt.timedelta(minutes=minute)


def test_history_counts_strictly_earlier_events(spark):
    rows = [("s", at(0), "view", 1, 5.0), ("s", at(2), "view", 2, 6.0), ("s", at(2), "cart", 1, 5.0), ("s", at(5), "purchase", 1, 5.0),
            ("t", at(1), "view", 1, 5.0), (None, at(0), "view", 1, 5.0), ("s", None, "view", 1, 5.0)]
    found = session_events.session_history(spark.createDataFrame(rows, SCHEMA)).orderBy("userSession", "eventTime", "productId").collect()
    columns = ["views", "carts", "purchases", "seen", "carted", "bought", "seconds", "last"]
    assert [tuple(r[c] for c in columns) for r in found] == [
        (0, 0, 0, 0, 0, 0, None, None),
        (1, 0, 0, 1, 0, 0, 120.0, 1),
        (1, 0, 0, 0, 0, 0, 120.0, 1),
        (2, 1, 0, 1, 1, 0, 180.0, 2),
        (0, 0, 0, 0, 0, 0, None, None),
    ]


def test_chances_follow_a_planted_signal(spark):
    def kind(price):
        return "purchase" if price >= 500 else "cart" if price >= 100 else "view"

    rows = [(f"s{i % 400}", at(i), kind(i * 37 % 700), i % 30, float(i * 37 % 700)) for i in range(4000)]
    events = spark.createDataFrame(rows, SCHEMA)
    chances = session_events.predict_session_event(events, rounds=6).persist()
    bucket = session_events.session_test_key("userSession")
    assert chances.count() == events.where(bucket < 30).count() > 800
    best = F.greatest("p_view", "p_cart", "p_purchase")
    likeliest = F.when(F.col("p_view") == best, "view").when(F.col("p_cart") == best, "cart").otherwise("purchase")
    right, total = chances.agg(F.avg((likeliest == F.col("eventType")).cast("double")), F.max(F.abs(F.expr("p_view + p_cart + p_purchase - 1")))).first()
    assert right > 0.95 and total < 1e-9
    report = session_events.prediction_error(events, chances).first()
    assert report.error < 0.1 < report.constant_error


@pytest.mark.parametrize("kinds", [[], ["view"]])
def test_chances_without_choice(spark, kinds):
    rows = [(f"s{i}", at(i), k, 1, 1.0) for i in range(60) for k in kinds]
    found = session_events.predict_session_event(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all((r.p_view, r.p_cart, r.p_purchase) == (1.0, 0.0, 0.0) for r in found) and bool(found) == bool(kinds)
