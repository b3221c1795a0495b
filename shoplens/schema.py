"""Column names, types and defaults of the event table in its states.

* raw:     the shop's export, snake_case, as stored
* staged:  required fields present, typed, renamed to camelCase, strings trimmed
* text:    staged names, every column a string (a text export read back)
* clean:   deduplicated, imputed and filtered staged events
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw snake_case names and the camelCase names used from staging on, in table order.
RAW_TO_STAGED = {
    "event_time": "eventTime",
    "event_type": "eventType",
    "product_id": "productId",
    "category_id": "categoryId",
    "category_code": "categoryCode",
    "brand": "brand",
    "price": "price",
    "user_id": "userId",
    "user_session": "userSession",
}
RAW_COLUMNS = list(RAW_TO_STAGED)
EVENT_COLUMNS = list(RAW_TO_STAGED.values())

# Raw fields an event must carry to be staged at all.
REQUIRED_RAW_COLUMNS = ["event_time", "event_type", "product_id", "user_id"]

# Typed form of each column once staged (and clean).
STAGED_TYPES = {
    "eventTime": T.TimestampType(),
    "eventType": T.StringType(),
    "productId": T.IntegerType(),
    "categoryId": T.LongType(),
    "categoryCode": T.StringType(),
    "brand": T.StringType(),
    "price": T.FloatType(),
    "userId": T.IntegerType(),
    "userSession": T.StringType(),
}
STAGED_SCHEMA = T.StructType([T.StructField(c, t, True) for c, t in STAGED_TYPES.items()])
CLEAN_SCHEMA = STAGED_SCHEMA
TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in EVENT_COLUMNS])

RAW_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.StringType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("product_id", T.LongType(), True),
        T.StructField("category_id", T.LongType(), True),
        T.StructField("category_code", T.StringType(), True),
        T.StructField("brand", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("user_session", T.StringType(), True),
    ]
)

# Values the cleaning job imputes for missing fields. A filled price of 0 or
# user of 0 only marks the row for the validity filter, which then drops it.
FILL_DEFAULTS = {
    "brand": "Realme",
    "categoryCode": "electronics.smartphone",
    "price": 0.0,
    "userId": 0,
}

# Event types the clean table keeps, compared exactly (case-sensitive).
VALID_EVENT_TYPES = ["view", "cart", "purchase"]

# Steps of the conversion funnel, in order.
FUNNEL_STEPS = ["view", "cart", "purchase"]

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("job_name", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("error", T.StringType(), True),
        T.StructField("start_time", T.TimestampType(), True),
        T.StructField("end_time", T.TimestampType(), True),
        T.StructField("duration_s", T.DoubleType(), True),
        T.StructField("row_count", T.LongType(), True),
    ]
)
