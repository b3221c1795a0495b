"""Customer and catalogue results against expected rows written by hand, over events made up for the tests."""

import datetime as dt

from shoplens.operators import rankings
from shoplens.plans import catalogue, customers
from shoplens.schema import CLEAN_SCHEMA
from tests.events import raw_frame


def at(day, hour=0):
    return dt.datetime(2021, 10, day, hour)


def clean(spark, rows):
    """Clean events from (time, type, product, price, user, session)."""
    return spark.createDataFrame([(t, k, p, 1, "a.b", "x", price, u, s) for t, k, p, price, u, s in rows], CLEAN_SCHEMA)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_customer_segments(spark):
    events = clean(spark, [
        (at(1), "purchase", 1, 10.0, 1, "s"), (at(5), "purchase", 1, 10.0, 2, "s"), (at(5), "purchase", 2, 5.5, 2, "s"),
        (at(5), "purchase", 1, 10.0, 3, "s"), (at(9), "view", 1, 10.0, 4, "s"), (None, "purchase", 1, 10.0, 5, "s"),
    ])
    # Of three buyers, two bought last on the latest day, and one bought twice.
    assert rows(customers.customer_segments(events)) == [(1, 4, 1, 10.0, 1, 1, 1), (2, 0, 2, 15.5, 2, 4, 4), (3, 0, 1, 10.0, 2, 1, 1)]
    assert customers.customer_segments(events.limit(0)).count() == 0


def test_user_retention(spark):
    events = clean(spark, [
        (at(1), "view", 1, 1.0, 1, "s"), (at(1, 5), "cart", 1, 1.0, 1, "s"), (at(3), "view", 1, 1.0, 1, "t"),
        (at(1), "view", 1, 1.0, 2, "u"), (at(3), "view", 1, 1.0, 3, "v"), (None, "view", 1, 1.0, 4, "w"),
    ])
    first, third = dt.date(2021, 10, 1), dt.date(2021, 10, 3)
    assert rows(customers.user_retention(events)) == [(first, 0, 2, 1.0), (first, 2, 1, 0.5), (third, 0, 1, 1.0)]


def test_purchase_journeys(spark):
    events = clean(spark, [
        (at(1), "view", 1, 1.0, 1, "s"), (at(2), "view", 1, 1.0, 1, "t"), (at(2), "view", 1, 1.0, 1, None),
        (at(2, 1), "purchase", 1, 1.0, 1, "t"), (at(3), "view", 1, 1.0, 1, "u"), (at(4), "purchase", 1, 1.0, 1, "u"),
        (at(5), "purchase", 2, 1.0, 1, "u"), (at(6), "view", 3, 1.0, 1, "u"),
    ])
    assert rows(customers.purchase_journeys(events)) == [
        (1, 1, at(1), at(2, 1), 25 * 3600, 3, 2), (1, 2, None, at(5), None, 0, 0),
    ]


def test_price_changes(spark):
    events = clean(spark, [
        (at(1), "view", 1, 9.0, 1, "s"), (at(1), "view", 1, 7.0, 1, "s"), (at(2), "view", 1, 8.0, 1, "s"),
        (at(2), "view", 1, 8.0, 2, "s"), (None, "view", 1, 1.0, 1, "s"), (at(1), "view", 2, 5.0, 1, "s"), (at(3), "view", 2, 5.0, 1, "s"),
    ])
    assert rows(rankings.price_changes(events)) == [(1, 4, 3, 7.0, 8.0, 7.0, 9.0)]


PRODUCTS = [(101, "Phone", 100.0, "x.y"), (102, "Lamp", 0.0, " home.light "), (103, None, 500.0, ""), (999, "Unsold", 1.0, "z")]


def test_enriched_events_and_discounts(spark):
    products = spark.createDataFrame(PRODUCTS, "product_id long, name string, list_price double, category_path string")
    events = catalogue.enrich_events(raw_frame(spark), products)
    found = {(r.productId, r.eventType, r.price): (r.categoryCode, r.productName, r.listPrice, r.discountPct) for r in events.collect()}
    assert found[101, "cart", 50.0] == ("electronics.smartphone", "Phone", 100.0, 50.0)
    assert found[102, "view", 200.0] == ("home.light", "Lamp", None, None)
    assert found[103, "view", 500.0] == ("appliances.kitchen.oven", None, 500.0, 0.0)
    assert found[104, "view", 2500.0] == ("furniture", None, None, None)
    assert rows(catalogue.discount_effect(events)) == [
        ("appliances", False, 1, 0, 1, 1.0, 1000.0, 500.0),
        ("electronics", False, 0, 0, 1, None, 100.0, 100.0),
        ("electronics", True, 1, 1, 0, 0.0, 0.0, 0.0),
    ]


def test_fill_value_effect(spark):
    found = {(r.field, r.value): tuple(r)[2:] for r in catalogue.fill_value_effect(raw_frame(spark)).collect()}
    # Product 102 was seen once without a brand and once with the one that is filled in, both times without a category.
    assert found["brand", "Realme"] == (2, 1, 2, 3) and found["brand", "unknown"] == (0, 1, None, 3)
    assert found["brand", "acme"] == (3, 3, 1, 1)
    assert found["main_category", "electronics"] == (5, 3, 1, 1) and found["main_category", "unknown"] == (0, 2, None, 2)
    for field in ("brand", "main_category"):
        assert sum(v[0] for k, v in found.items() if k[0] == field) == sum(v[1] for k, v in found.items() if k[0] == field) == 8
