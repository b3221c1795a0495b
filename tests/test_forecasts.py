"""Demand forecasts and price predictions on small made-up events."""

import datetime as dt
import math

from pyspark.sql import functions as F

from shoplens.plans import demand, product_prices

DAILY = "main_category string, day date, purchases long"
FIRST = dt.date(2021, 10, 1)


def counts(spark, per_day, days=28):
    rows = [(c, FIRST + dt.timedelta(days=d), n(d)) for c, n in per_day.items() for d in range(days)]
    return spark.createDataFrame([r for r in rows if r[2]], DAILY)


def test_purchases_are_counted_per_utc_day_and_main_category(spark):
    at = dt.datetime(2021, 10, 5, 23, 59, 59, tzinfo=dt.timezone.utc)
    rows = [(at, "purchase", "a.b"), (at, "purchase", "a.c"), (at, "view", "a.b"), (None, "purchase", "a.b"), (at, "purchase", "b")]
    events = spark.createDataFrame(rows, "eventTime timestamp, eventType string, categoryCode string")
    assert {tuple(r) for r in demand.daily_purchases(events).collect()} == {("a", at.date(), 2), ("b", at.date(), 1)}


def test_forecasts_follow_weekdays_only_where_they_help(spark):
    weekly = demand.forecast_last_week(counts(spark, {"a": lambda d: 70 if d % 7 == 0 else 7, "b": lambda d: 10 if d % 7 == 0 else 1}))
    assert weekly.count() == 14 and all(abs(r.forecast - r.purchases) < 0.01 for r in weekly.collect())
    # A level that has just changed: only the last seven days count.
    changed = counts(spark, {"a": lambda d: 5 if d < 14 else 50, "late": lambda d: 3 * (d == 22), "rare": lambda d: 7 * (d == 15)})
    rows = {(r.main_category, (r.day - FIRST).days): (r.purchases, r.forecast) for r in demand.forecast_last_week(changed).collect()}
    assert set(rows) == {(c, d) for c in ("a", "rare") for d in range(21, 28)} and rows["rare", 21][0] == 0
    assert all(n == 50 and abs(forecast - 50) < 5 for (c, _), (n, forecast) in rows.items() if c == "a")


def test_a_forecast_knows_nothing_of_its_week(spark):
    start = FIRST + dt.timedelta(days=21)
    daily = counts(spark, {"a": lambda d: 5 + d * d % 11, "b": lambda d: d % 3})
    without = daily.where(F.col("day") < start)
    key = ["main_category", "day"]
    week = demand.forecast_week(daily, start).orderBy(*key).collect()
    assert week == demand.forecast_week(without, start).orderBy(*key).collect() and len(week) == 14
    assert demand.forecast_last_week(daily.limit(0)).count() == 0 and demand.forecast_last_week(counts(spark, {"a": lambda d: 1}, 5)).count() == 0
    errors = demand.forecast_error(daily, demand.forecast_last_week(daily)).first()
    mean = {c: sum(n(d) for d in range(14, 21)) / 7 for c, n in {"a": lambda d: 5 + d * d % 11, "b": lambda d: d % 3}.items()}
    assert math.isclose(errors.simple_error, sum(abs(mean["a"] - 5 - d * d % 11) + abs(mean["b"] - d % 3) for d in range(21, 28)))


EVENTS = "productId int, price float, categoryCode string, categoryId long, brand string"


def test_prices_follow_what_products_have_in_common(spark):
    # Made-up catalogue: a category sets the price, and one brand doubles it.
    rows = []
    for i in range(600):
        price = (10.0, 100.0, 900.0)[i % 3] * (2 if i % 5 == 0 else 1)
        rows += [(i, price, f"c{i % 3}.x", None, "dear" if i % 5 == 0 else f"b{i % 4}")] * (1 + i % 2)
    rows += [(7, float("nan"), "c0.x", None, "b"), (8, None, "c0.x", None, "b"), (9000, float("inf"), "c0.x", None, "b")]
    events = spark.createDataFrame(rows, EVENTS)
    found = product_prices.predict_product_price(events)
    report = product_prices.price_prediction_error(found).first()
    assert 120 < report.products < 240 and report.r_squared > 0.99
    assert product_prices.predict_product_price(events.limit(0)).count() == 0


def test_prices_of_held_out_products_are_not_used(spark):
    events = spark.createDataFrame([(i, 5.0 + i % 17, f"c{i % 3}", i % 7, f"b{i % 4}") for i in range(200)], EVENTS)
    first = product_prices.predict_product_price(events)
    tested = [r.productId for r in first.collect()]
    raised = events.withColumn("price", F.when(F.col("productId").isin(tested), F.col("price") * 50).otherwise(F.col("price")))
    guesses = [{r.productId: round(r.predicted_price, 9) for r in f.collect()} for f in (first, product_prices.predict_product_price(raised))]
    assert guesses[0] == guesses[1] and all(p > 0 for p in guesses[0].values())
    assert set(tested) == {r.productId for r in product_prices.priced_products(events).where("is_test").collect()}
