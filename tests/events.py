"""Small hand-written raw events (made up for the tests) and helpers to build frames."""

from shoplens.schema import RAW_SCHEMA

# Made-up raw events: repeats, prices on the band edges, a category id beyond
# double precision, nulls in each required field, invalid prices, users and types.
HAND_ROWS = [
    ("2019-11-01 00:00:00 UTC", "view", 101, 11, "electronics.smartphone", "acme", 49.5, 1, "s1"),
    ("2019-11-01 00:00:00 UTC", "view", 101, 11, "electronics.smartphone", "acme", 49.5, 1, "s1"),
    ("2019-11-01 00:05:00 UTC", "cart", 101, 11, "electronics.smartphone", "acme", 50.0, 1, "s1"),
    ("2019-11-01 00:10:00 UTC", "purchase", 101, 11, "electronics.smartphone", "acme", 100.0, 1, "s1"),
    ("2019-11-01 09:00:00 UTC", "view", 102, 12, None, None, 200.0, 2, "s2"),
    ("2019-11-01 09:00:00 UTC", "view", 102, 12, None, "Realme", 200.0, 2, "s2"),
    ("2019-11-01 16:00:00 UTC", "view", 103, 2000000000000000001, "appliances.kitchen.oven", "bolt", 500.0, 3, "s3"),
    ("2019-11-01 16:30:00 UTC", "purchase", 103, 2000000000000000001, "appliances.kitchen.oven", "bolt", 1000.0, 3, "s3"),
    ("2019-11-01 23:59:59 UTC", "view", 104, None, "furniture", "cozy", 2500.0, 4, None),
    (None, "view", 105, 15, "apparel.shoes", "dash", 10.0, 5, "s5"),
    ("2019-11-01 01:00:00 UTC", None, 105, 15, "apparel.shoes", "dash", 10.0, 5, "s5"),
    ("2019-11-01 01:00:00 UTC", "view", None, 15, "apparel.shoes", "dash", 10.0, 5, "s5"),
    ("2019-11-01 01:00:00 UTC", "view", 105, 15, "apparel.shoes", "dash", 10.0, None, "s5"),
    ("2019-11-01 01:00:00 UTC", "view", 105, 15, "apparel.shoes", "dash", None, 5, "s5"),
    ("2019-11-01 01:00:00 UTC", "view", 105, 15, "apparel.shoes", "dash", 0.0, 5, "s5"),
    ("2019-11-01 01:00:00 UTC", "view", 105, 15, "apparel.shoes", "dash", -1.0, 5, "s5"),
    ("2019-11-01 01:00:00 UTC", "view", 105, 15, "apparel.shoes", "dash", 10.0, 0, "s5"),
    ("2019-11-01 01:00:00 UTC", "refund", 105, 15, "apparel.shoes", "dash", 10.0, 5, "s5"),
    ("2019-11-01 01:00:00 UTC", "View", 105, 15, "apparel.shoes", "dash", 10.0, 5, "s5"),
]


def raw_frame(spark, rows=None):
    return spark.createDataFrame(HAND_ROWS if rows is None else rows, RAW_SCHEMA)
