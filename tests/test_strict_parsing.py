"""Values that are almost times, numbers or blanks, and exact CSV round trips (all values made up)."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions import parse_timestamp, plain_number, to_number, trim_to_null
from shoplens.operators.distributions import correlation_matrix
from shoplens.operators.rankings import brand_daily_trend
from shoplens.plans import clean_table
from tests.events import raw_frame


def test_parts_of_times_are_null(spark):
    rows = spark.createDataFrame([("12:30",), ("2021",), ("2021-10-06",), ("2021-10-06 15:15:24 UTC",), ("2021-10-06T15:15:24.000Z",)], "t string")
    when = dt.datetime(2021, 10, 6, 15, 15, 24)
    assert [r[0] for r in rows.select(parse_timestamp("t")).collect()] == [None, None, None, when, when]


def test_numbers_and_blanks(spark):
    rows = spark.createDataFrame([("10d",), ("0x1p3",), ("Infinity",), ("1e39",), ("12.5",)], "p string")
    assert [r[0] for r in rows.select(to_number(plain_number("p"), T.FloatType())).collect()] == [None] * 4 + [12.5]
    assert spark.range(1).select(to_number(F.lit(1e39), T.FloatType())).first()[0] is None
    blanks = spark.createDataFrame([("view\t",), ("\t",)], "t string").select(trim_to_null("t"))
    assert [r[0] for r in blanks.collect()] == ["view", None]


def test_correlation_of_wide_ids(spark):
    rows = [(-2_000_000_000, 1.0), (2_000_000_000, 2.0), (0, 1.5)]
    found = correlation_matrix(spark.createDataFrame(rows, "a int, b float"), ["a", "b"]).collect()
    assert len(found) == 4 and all(abs(r.corr - 1) < 1e-12 for r in found)


def test_daily_mean_counts_only_covered_days(spark):
    rows = [("b", dt.datetime(2021, 10, day)) for day in (1, 1, 2, 3)]
    trend = brand_daily_trend(spark.createDataFrame(rows, "brand string, eventTime timestamp")).orderBy("day").collect()
    assert [r.rolling_7d_mean for r in trend] == [2, 1.5, 4 / 3]


def test_table_is_replaced_and_filled_as_asked(spark, scratch):
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        path = f"{scratch}/clean"
        clean_table.write_clean_table(raw_frame(spark), path)
        late = [("2019-12-05 10:00:00 UTC", "view", 7, 7, None, None, 5.0, 7, "s")]
        clean_table.write_clean_table(raw_frame(spark, late), path, defaults={"brand": "unknown", "categoryCode": "unknown"})
        assert [(r.productId, r.brand) for r in clean_table.read_clean_table(spark, path).collect()] == [(7, "unknown")]
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
