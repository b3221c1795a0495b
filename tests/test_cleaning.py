"""Cleaning on hand-written events, in both ANSI modes."""

import math

import pytest
from pyspark.sql import functions as F

from shoplens.operators import cleaning, profile, rankings, sessions
from shoplens.schema import RAW_SCHEMA, TEXT_SCHEMA
from tests.events import raw_frame


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_stage_counts(spark, ansi):
    raw = raw_frame(spark)
    staged = cleaning.stage_events(raw)
    assert staged.count() == 15
    assert cleaning.drop_duplicate_rows(staged).count() == 14
    assert cleaning.clean_raw(raw).count() == 8
    stages = {r.stage: r.rows for r in profile.cleaning_stage_counts(raw).collect()}
    assert stages == {"raw": 19, "staged": 15, "deduplicated": 14, "clean": 8}


def test_profiles(spark, ansi):
    clean = cleaning.clean_raw(raw_frame(spark))
    missing = profile.missing_counts(clean).first().asDict()
    assert missing["categoryId"] == 1 and missing["userSession"] == 1
    assert sum(missing.values()) == 2
    assert list(profile.distinct_counts(clean).first()) == [7, 3, 4, 3, 3, 4, 7, 4, 3]
    assert [tuple(r) for r in profile.event_type_counts(clean).collect()] == [("view", 5), ("purchase", 2), ("cart", 1)]
    s = profile.price_summary(clean).first()
    assert s["count"] == 8 and math.isclose(s["mean"], 574.9375) and s["min"] == 49.5 and s["max"] == 2500
    assert [tuple(r) for r in profile.hourly_activity(clean).collect()] == [(0, 3), (9, 2), (16, 2), (23, 1)]
    assert [r["count"] for r in profile.price_band_counts(clean).collect()] == [1, 1, 1, 2, 1, 2]


def test_rankings_and_funnel(spark, ansi):
    clean = cleaning.clean_raw(raw_frame(spark))
    assert [tuple(r) for r in rankings.top_viewed_brands(clean).collect()] == [
        ("Realme", 2), ("acme", 1), ("bolt", 1), ("cozy", 1)
    ]
    assert [tuple(r) for r in rankings.top_brands_by_avg_price(clean).collect()] == [
        ("cozy", 2500.0), ("bolt", 750.0), ("Realme", 200.0), ("acme", 66.5)
    ]
    assert [tuple(r) for r in rankings.top_brands(clean).collect()] == [
        ("acme", 3), ("Realme", 2), ("bolt", 2), ("cozy", 1)
    ]
    shares = {r.main_category: r.pct for r in rankings.category_share(clean).collect()}
    assert shares == {"electronics": 62.5, "appliances": 25.0, "furniture": 12.5}
    funnel = [r.sessions for r in sessions.conversion_funnel(clean).collect()]
    assert funnel == [3, 1, 1]


def test_bad_text_values(spark, ansi):
    # Made-up text export rows with values that do not parse.
    rows = [
        ("junk", "view", "abc", "1", "a.b", " acme ", "10", "7", "s"),
        ("2021-10-01T00:00:00.000Z", "view", "12.7", "1", "a.b", "acme", "10", "7", "s"),
        ("2021-10-01T00:00:00.000Z", "view", "3000000000", "1", "a.b", "acme", "10", "7", "s"),
        ("2021-10-01T00:00:00.000Z", "view", "5", "1", "a.b", "   ", " 45.10 ", "7", "s"),
        ("2021-10-01T00:00:00.000Z", "view", "6", "1", "a.b", "acme", "NaN", "7", "s"),
        ("2021-10-01T00:00:00.000Z", "view", "7", "1", "a.b", "acme", "1,299.00", "7", "s"),
        ("2021-10-01T00:00:00.000Z", "view", "8", "1", "a.b", "acme", "9", "5.5e8", "s"),
    ]
    out = cleaning.clean_staged_text(spark.createDataFrame(rows, TEXT_SCHEMA)).collect()
    assert [(r.productId, r.brand, r.price) for r in out] == [(5, "Realme", pytest.approx(45.1))]
    timeless = cleaning.clean_staged_text(
        spark.createDataFrame([("junk", "view", "9", "1", "a", "b", "10", "7", "s")], TEXT_SCHEMA)
    ).collect()
    assert len(timeless) == 1 and timeless[0].eventTime is None


def test_raw_overflow_and_impossible_time(spark, ansi):
    # Made-up raw rows: an id beyond 32 bits, an impossible date, a NaN price.
    rows = [
        ("2021-10-32 25:61:00 UTC", "view", 1, 1, "a", "b", 5.0, 7, "s"),
        ("2021-10-01 00:00:00 UTC", "view", 3000000000, 1, "a", "b", 5.0, 7, "s"),
        ("2021-10-01 00:00:00 UTC", "view", 2, 1, "a", "b", float("nan"), 7, "s"),
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    staged = cleaning.stage_events(raw).collect()
    assert staged[0].eventTime is None and staged[1].productId is None and math.isnan(staged[2].price)
    clean = cleaning.clean_raw(raw).collect()
    assert [(r.productId, r.eventTime) for r in clean] == [(1, None)]


def test_quarantine_law(spark):
    raw = raw_frame(spark)
    rejected = cleaning.rejected_events(raw)
    by_reason = {r.reason: r["count"] for r in rejected.groupBy("reason").count().collect()}
    assert by_reason == {"missing_field": 4, "bad_price": 3, "bad_user": 1, "bad_type": 2}
    second = rejected.where(F.col("reason") != "missing_field").count()
    assert second + cleaning.clean_raw(raw).count() == 14


def test_empty_input(spark):
    empty = raw_frame(spark, [])
    clean = cleaning.clean_raw(empty)
    assert profile.record_count(clean).first()["count"] == 0
    assert rankings.top_brands(clean).count() == 0
    assert profile.price_summary(clean).first()["count"] == 0


def test_chosen_columns_keep_a_row_per_clean_event(spark):
    # Made-up events: a repeat, and two that hold the same values with nulls in other places.
    time = "2019-11-01 10:00:00 UTC"
    made = [(time, "view", 1, 5, "a", "b", 9.0, 7, "s"), (time, "view", 1, 5, "a", "b", 9.0, 7, "s"),
            (time, "view", 1, 5, "x", None, 9.0, 7, "s"), (time, "view", 1, 5, None, "x", 9.0, 7, "s")]
    for raw in (raw_frame(spark), raw_frame(spark, made)):
        columns = ["userId", "userSession"]
        found = cleaning.clean_columns(raw, columns)
        assert found.columns == columns
        assert sorted(map(str, found.collect())) == sorted(map(str, cleaning.clean_raw(raw).select(columns).collect()))
    assert cleaning.clean_columns(raw_frame(spark, made), ["userId"]).count() == 3
