"""Profiles of an event table: missing and distinct values, counts per type,
hour, day and price band, price summary, and the rows left by each cleaning stage.

All of these are single-pass aggregations: Spark aggregates partially inside
each task before the shuffle, so a hot key (the most viewed product, the view
event type) costs one partial row per task, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import (
    event_day,
    event_hour,
    is_missing,
    main_category,
    price_band,
    price_band_index,
    price_band_label,
)
from shoplens.operators.cleaning import (
    STRING_COLUMNS,
    filled_columns,
    cast_columns,
    rename_columns,
    row_hash,
    trim_strings,
    valid_event_condition_on,
)
from shoplens.schema import EVENT_COLUMNS, REQUIRED_RAW_COLUMNS

#: Rows that one task compares whole, in some hundred megabytes of memory.
ROWS_PER_TASK = 250_000


def missing_counts(df: DataFrame) -> DataFrame:
    """One row: per column, the rows where it is null (or the empty string, for text)."""
    return df.agg(
        *[F.count_if(is_missing(F.col(f.name), f.dataType)).alias(f.name) for f in df.schema.fields]
    )


def distinct_counts(df: DataFrame) -> DataFrame:
    """One row: per column, its exact number of distinct non-null values."""
    return df.agg(*[F.count_distinct(F.col(c)).alias(c) for c in df.columns])


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: per column, a HyperLogLog++ estimate of its distinct non-null values.

    One pass with fixed-size sketches per task, instead of the nine-fold row
    expansion that exact distinct counts need.
    """
    return df.agg(*[F.approx_count_distinct(F.col(c), rsd).alias(c) for c in df.columns])


def record_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("count"))


def event_type_counts(df: DataFrame) -> DataFrame:
    """Events per type, largest first, ties by type."""
    return df.groupBy("eventType").agg(F.count(F.lit(1)).alias("count")).orderBy(
        F.desc("count"), F.asc_nulls_last("eventType")
    )


def price_summary(df: DataFrame, column: str = "price") -> DataFrame:
    """Count, mean, sample standard deviation, min and max of a price column, as doubles."""
    p = F.col(column).cast("double")
    return df.agg(
        F.count(p).alias("count"),
        F.avg(p).alias("mean"),
        F.stddev_samp(p).alias("stddev"),
        F.min(p).alias("min"),
        F.max(p).alias("max"),
    )


def hourly_activity(df: DataFrame) -> DataFrame:
    """Events per UTC hour of day, all dates pooled, in hour order; null hour last."""
    return (
        df.groupBy(event_hour("eventTime").alias("hour"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.asc_nulls_last("hour"))
    )


def hourly_type_counts(df: DataFrame) -> DataFrame:
    """Events per UTC hour of day and event type."""
    return (
        df.groupBy(event_hour("eventTime").alias("hour"), F.col("eventType"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.asc_nulls_last("hour"), F.asc_nulls_last("eventType"))
    )


def daily_event_counts(df: DataFrame) -> DataFrame:
    """Events per UTC calendar day and event type; events without a time are left out."""
    return (
        df.where(F.col("eventTime").isNotNull())
        .groupBy(event_day("eventTime").alias("day"), F.col("eventType"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("day", F.asc_nulls_last("eventType"))
    )


def approx_hourly_users(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per UTC hour of day (HyperLogLog++ sketches)."""
    return (
        df.where(F.col("eventTime").isNotNull() & F.col("userId").isNotNull())
        .groupBy(event_hour("eventTime").alias("hour"))
        .agg(F.approx_count_distinct("userId", rsd).alias("users"))
        .orderBy("hour")
    )


def price_band_counts(df: DataFrame) -> DataFrame:
    """Events in the six fixed price bands, lowest band first."""
    return (
        df.groupBy(price_band_index("price").alias("band_index"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(price_band_label("band_index").alias("price_range"), "band_index", "count")
        .orderBy(F.asc_nulls_last("band_index"))
    )


def category_price_bands(df: DataFrame) -> DataFrame:
    """Events per main category and price band."""
    return (
        df.groupBy(main_category("categoryCode").alias("main_category"), price_band_index("price").alias("band_index"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select("main_category", price_band_label("band_index").alias("price_range"), "band_index", "count")
        .orderBy(F.asc_nulls_last("main_category"), F.asc_nulls_last("band_index"))
    )


def cleaning_stage_counts(raw: DataFrame) -> DataFrame:
    """Rows left after each cleaning stage: raw, staged, deduplicated, clean.

    One scan and one shuffle: every raw row is typed and flagged for its
    required fields, dealt by a hash of its values to as many tasks as the rows
    need, grouped there, and the four counts are sums over the groups.
    """
    has_keys = None
    for name in REQUIRED_RAW_COLUMNS:
        cond = F.col(name).isNotNull()
        has_keys = cond if has_keys is None else has_keys & cond
    typed = (
        raw.withColumn("_has_keys", has_keys)
        .transform(cast_columns)
        .transform(rename_columns)
        .transform(trim_strings, STRING_COLUMNS)
        .select(*EVENT_COLUMNS, "_has_keys")
    )
    tasks = raw.count() // ROWS_PER_TASK + 1
    dealt = typed.withColumn("_hash", row_hash(typed)).repartition(tasks, "_hash")
    groups = dealt.groupBy(*EVENT_COLUMNS, "_has_keys", "_hash").agg(F.count(F.lit(1)).alias("_copies"))
    valid = valid_event_condition_on(filled_columns(groups))
    totals = groups.agg(
        F.sum("_copies").alias("raw"),
        F.sum(F.when(F.col("_has_keys"), F.col("_copies")).otherwise(0)).alias("staged"),
        F.count_if(F.col("_has_keys")).alias("deduplicated"),
        F.count_if(F.col("_has_keys") & valid).alias("clean"),
    )
    stages = ["raw", "staged", "deduplicated", "clean"]
    rows = F.array(
        *[
            F.struct(F.lit(i).alias("stage_index"), F.lit(n).alias("stage"), F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("rows"))
            for i, n in enumerate(stages)
        ]
    )
    return totals.select(F.inline(rows)).orderBy("stage_index")


__all__ = [
    "approx_distinct_counts",
    "approx_hourly_users",
    "category_price_bands",
    "cleaning_stage_counts",
    "daily_event_counts",
    "distinct_counts",
    "event_type_counts",
    "hourly_activity",
    "hourly_type_counts",
    "missing_counts",
    "price_band",
    "price_band_counts",
    "price_summary",
    "record_count",
]
