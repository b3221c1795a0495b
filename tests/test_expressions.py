"""Column expressions against plain-Python statements of the same rules."""

import datetime as dt
import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplens.functions import event_day, event_hour, main_category, price_band, price_band_index, trim_to_null
from shoplens.plans.classifier import split_key

EDGES = [50, 100, 200, 500, 1000]


def band_of(price):
    if price is None:
        return None
    return sum(1 for e in EDGES if price >= e)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(min_value=-10, max_value=5000, allow_nan=False)), max_size=40))
def test_price_band(spark, prices):
    df = spark.createDataFrame([(p,) for p in prices], "price double")
    got = [(r.i, r.label) for r in df.select(price_band_index("price").alias("i"), price_band("price").alias("label")).collect()]
    labels = ["$0-50", "$50-100", "$100-200", "$200-500", "$500-1000", "$1000-2000"]
    assert got == [(band_of(p), None if band_of(p) is None else labels[band_of(p)]) for p in prices]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" ab.C", max_size=6)), max_size=30))
def test_trim_and_main_category(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(trim_to_null("s").alias("t"), main_category("s").alias("m")).collect()
    for v, r in zip(values, got):
        stripped = None if v is None else v.strip(" ")
        assert r.t == (stripped or None)
        assert r.m == (None if v is None else v.split(".", 1)[0])


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 2**31 - 1)),
                          st.one_of(st.none(), st.integers(0, 2**31 - 1)),
                          st.one_of(st.none(), st.integers(0, 2_000_000_000))), max_size=20))
def test_split_key_and_utc_parts(spark, rows):
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    data = [(u, p, None if s is None else (epoch + dt.timedelta(seconds=s))) for u, p, s in rows]
    df = spark.createDataFrame(data, "userId int, productId int, eventTime timestamp")
    got = df.select(split_key().alias("k"), event_hour("eventTime").alias("h"), event_day("eventTime").alias("d")).collect()
    for (u, p, s), r in zip(rows, got):
        text = "|".join(["42", "" if u is None else str(u), "" if p is None else str(p), "" if s is None else str(s)])
        assert r.k == int(hashlib.md5(text.encode()).hexdigest()[:8], 16) % 100
        if s is None:
            assert r.h is None and r.d is None
        else:
            moment = epoch + dt.timedelta(seconds=s)
            assert r.h == moment.hour and r.d == moment.date()
