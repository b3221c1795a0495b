"""The quick tests for white space and usual times give what the full patterns give."""

import re

from pyspark.sql import functions as F

from shoplens.functions import parse_timestamp, trim_to_null
from shoplens.functions.expressions import FULL_TIME, WHITE_SPACE


def test_trimming_equals_removing_white_space_at_both_ends(spark):
    ends = ["", " ", "\t", "\n", "\r", "\f", "\v", " \t", "\x01", "\xa0"]
    texts = [a + body + b for a in ends for b in ends for body in ("", "a b", "é", "!")] + [None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for row in df.select("t", trim_to_null("t").alias("trimmed")).collect():
        assert row.trimmed == ((row.t or "").strip(WHITE_SPACE) or None)


def test_only_whole_times_parse(spark):
    whole = ["2021-10-06 15:15:24 UTC", "2021-10-06T15:15:24.000Z", " 2021-10-06 15:15:24 UTC ", "2021-10-06 15:15:24"]
    # Made-up texts of the usual length that are not whole times, or impossible ones.
    other = ["2021-1-06 15:15:24. UTC", "12021-1-6 15:15:24  UTC", "2021-10-6 15:15:24  UTC", "2021-10-32 25:61:00 UTC", "2021-1-6  15:15:24  UTC",
             "2021-10-06 15:15: 4 UTC", "2021", "12:30", "n/a", "", "2021-10-06 15:15:2é UTC", "2021-10-06 15:15:24.5UTC"]
    df = spark.createDataFrame([(t,) for t in whole + other + [None]], "t string")
    for row in df.select("t", parse_timestamp("t").cast("string").alias("time"), F.col("t").try_cast("timestamp").cast("string").alias("cast")).collect():
        full = row.t is not None and re.match(FULL_TIME, row.t)
        assert row.time == (row.cast if full else None)
        assert (row.time is not None) == (row.t in whole or row.t == "2021-10-06 15:15:24.5UTC")
