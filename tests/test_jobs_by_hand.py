"""Results of jobs on a few made-up events, worked out by hand."""

import datetime as dt

import pytest

from shoplens.operators import distributions, profile, rankings, sessions
from shoplens.plans import catalogue, customers
from shoplens.schema import CLEAN_SCHEMA


def at(day, hour, minute=0):
    return dt.datetime(2021, 10, day, hour, minute)


EVENTS = [
    (at(1, 9), "view", 1, 10, "toys.cars", "ace", 20.0, 1, "s1"),
    (at(1, 9, 5), "cart", 1, 10, "toys.cars", "ace", 20.0, 1, "s1"),
    (at(1, 9, 9), "purchase", 1, 10, "toys.cars", "ace", 20.0, 1, "s1"),
    (at(1, 9, 5), "view", 2, 10, "toys", "bee", 5.0, 1, "s2"),
    (at(2, 10), "purchase", 2, 10, "toys", "bee", 4.0, 1, "s2"),
    (at(2, 10), "view", 3, 11, "home.lamp", "ace", 30.0, 2, "s3"),
    (at(2, 11), "cart", 3, 11, "home.lamp", "ace", 30.0, 2, "s3"),
    (at(2, 11), "view", 1, 10, "toys.cars", "ace", 20.0, 2, None),
    (None, "view", 1, 10, "toys.cars", "ace", 20.0, 3, "s4"),
]


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame(EVENTS, CLEAN_SCHEMA)


def rows(df, ordered=False):
    found = [tuple(r) for r in df.collect()]
    return found if ordered else sorted(found, key=repr)


def test_rankings(events):
    assert rows(rankings.top_viewed_products(events, 2), True) == [(1, 3), (2, 1)]
    assert rows(rankings.most_expensive_events(events, 3), True) == [(3, "ace", 30.0), (3, "ace", 30.0), (1, "ace", 20.0)]
    assert rows(rankings.top_users(events, 2), True) == [(1, 5), (2, 3)]
    assert rows(rankings.top_categories(events, 1), True) == [("toys", 7)]
    assert rows(distributions.top_category_prices(events, 1)) == sorted([("toys", p) for p in (20.0, 20.0, 20.0, 5.0, 4.0, 20.0, 20.0)], key=repr)
    revenue = {r.brand: r.asDict() for r in rankings.brand_revenue(events).collect()}
    assert {b: (r["revenue"], r["purchases"]) for b, r in revenue.items()} == {"ace": (20.0, 1), "bee": (4.0, 1)}
    summary = {r.brand: (r.events, r.views, r.carts, r.purchases, r.avg_price) for r in rankings.brand_summary(events).collect()}
    assert summary == {"ace": (7, 4, 2, 1, pytest.approx(160 / 7)), "bee": (2, 1, 0, 1, 4.5)}


def test_counts(events):
    assert rows(profile.hourly_type_counts(events).where("hour = 9")) == [(9, "cart", 1), (9, "purchase", 1), (9, "view", 2)]
    days = {(r[0], r[1]): r[2] for r in profile.daily_event_counts(events).collect() if r[0]}
    assert days == {(dt.date(2021, 10, 1), "view"): 2, (dt.date(2021, 10, 1), "cart"): 1, (dt.date(2021, 10, 1), "purchase"): 1,
                    (dt.date(2021, 10, 2), "view"): 2, (dt.date(2021, 10, 2), "cart"): 1, (dt.date(2021, 10, 2), "purchase"): 1}


def test_sessions(events):
    found = {r.userSession: r for r in sessions.session_summary(events).collect()}
    assert set(found) == {"s1", "s2", "s3", "s4"}
    assert (found["s1"].views, found["s1"].carts, found["s1"].purchases, found["s1"].purchase_value) == (1, 1, 1, 20.0)
    assert (found["s1"].duration_s, found["s2"].duration_s, found["s4"].duration_s) == (540, 89_700, None)
    assert [r.sessions for r in sessions.conversion_funnel(events).collect()] == [3, 2, 1]
    per_category = {r.main_category: (r.views, r.carts, r.purchases) for r in sessions.category_conversion(events).collect()}
    assert per_category == {"toys": (4, 1, 2), "home": (1, 1, 0)}


def test_sessions_open_at_once(events):
    # User 1 opens s2 while s1 runs; user 2 has one session with an id.
    assert rows(customers.simultaneous_sessions(events)) == [(1, 2, 2, 2, at(1, 9, 5))]


def test_catalogue_audit(spark, events):
    listed = [(1, "car", 10.0, "toys"), (2, "bee", 4.0, " \t"), (4, None, float("nan"), "home")]
    products = spark.createDataFrame(listed, "product_id long, name string, list_price double, category_path string")
    assert rows(catalogue.catalogue_audit(events, products)) == sorted(
        [(1, "outdated_price", 5), (2, "no_category", 2), (3, "not_listed", 2), (4, "never_traded", 0), (4, "no_price", 0)], key=repr
    )


def test_inferred_attributes(spark):
    known = [(at(1, 1), "view", 1, 10, c, b, 1.0, 1, "s") for c, b in [("a.x", "p"), ("a.x", "q"), ("b", "q"), (None, None)]]
    unknown = [(at(1, 1), "view", 2, None, None, None, 1.0, 1, "s")]
    found = catalogue.infer_missing_attributes(spark.createDataFrame(known + unknown, CLEAN_SCHEMA))
    told = [("a.x", "p", "given", "given"), ("a.x", "q", "given", "given"), ("b", "q", "given", "given"), ("a.x", "q", "inferred", "inferred")]
    assert rows(found.select("categoryCode", "brand", "categorySource", "brandSource")) == sorted(
        [*told, ("electronics.smartphone", "Realme", "default", "default")], key=repr
    )
