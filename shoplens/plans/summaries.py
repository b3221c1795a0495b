"""Small daily summaries kept beside the clean table, so that reports need not read its events.

Two tables, partitioned by the UTC day of the events like the clean table:

* ``prices``: per main category a quantile sketch of the day's prices. Sketches
  of any days merge, so quartiles of a date range come from a few rows.
* ``sessions``: per session what the conversion funnel needs to know of the day.
  A session that runs over several days has a row for each.

A delivery changes the days that it falls in. Only their summaries are made
again, from the stored events of those days, so repeating that does no harm.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions import event_day, main_category
from shoplens.operators.cleaning import stage_events
from shoplens.operators.sessions import funnel_from_steps
from shoplens.plans.clean_table import PARTITION_COLUMN, merge_events, read_stored

#: Size of a price sketch: with it a quartile's rank is off by about 0.2 % of the events.
SKETCH_SIZE = 2_000
#: Events per task that summarises sessions.
EVENTS_PER_TASK = 500_000


def daily_prices(stored: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Per day and main category the number of ``events`` and a ``sketch`` of their prices."""
    price = F.col("price").cast("double")
    return stored.groupBy(PARTITION_COLUMN, main_category("categoryCode").alias("main_category")).agg(
        F.count("*").alias("events"), F.kll_sketch_agg_double(price, F.lit(sketch_size)).alias("sketch")
    )


def daily_sessions(stored: DataFrame, events_per_task: int = EVENTS_PER_TASK) -> DataFrame:
    """Per day and session: ``first_view``, ``first_cart``, ``cart_after_view`` (the first at or after that view)
    and ``last_purchase``. Events without a session or time are left out."""
    kind, time = F.col("eventType"), F.col("eventTime")
    events = stored.where("userSession is not null and eventTime is not null").select(PARTITION_COLUMN, "userSession", "eventType", "eventTime")
    # Ranges of (day, hash) hold about equally many events, however busy a day is, and keep a day in few files.
    tasks = max(1, -(-stored.count() // events_per_task))
    dealt = events.withColumn("_hash", F.xxhash64("userSession")).repartitionByRange(tasks, PARTITION_COLUMN, "_hash")
    keys = [PARTITION_COLUMN, "_hash", "userSession"]
    viewed = dealt.withColumn("_view", F.min(F.when(kind == "view", time)).over(Window.partitionBy(*keys)))
    return viewed.groupBy(*keys).agg(
        F.min("_view").alias("first_view"),
        F.min(F.when(kind == "cart", time)).alias("first_cart"),
        F.min(F.when((kind == "cart") & (time >= F.col("_view")), time)).alias("cart_after_view"),
        F.max(F.when(kind == "purchase", time)).alias("last_purchase"),
    ).drop("_hash")


def refresh_summaries(spark: SparkSession, table_path: str, folder: str, days: Iterable[date | None] | None = None) -> None:
    """Make the summaries in ``folder`` again, for all days of the clean table or only for ``days`` (None: undated events)."""
    stored = read_stored(spark, table_path)
    if days is not None:
        dated, part = [d for d in days if d is not None], F.col(PARTITION_COLUMN)
        stored = stored.where(part.isin(dated) | (part.isNull() if None in days else F.lit(False)))
    for name, summary in {"prices": daily_prices(stored), "sessions": daily_sessions(stored)}.items():
        writer = summary.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION_COLUMN)
        writer.parquet(os.path.join(folder, name))


def merge_delivery(spark: SparkSession, raw: DataFrame, table_path: str, folder: str) -> int:
    """Merge a delivery of raw events into the clean table and refresh the summaries of its days; returns rows appended."""
    days = [r[0] for r in stage_events(raw).select(event_day("eventTime")).distinct().collect()]  # bounded by the calendar
    merged = merge_events(spark, raw, table_path)
    refresh_summaries(spark, table_path, folder, days)
    return merged


def price_quartiles(spark: SparkSession, folder: str, start: date | None = None, end: date | None = None) -> DataFrame:
    """Approximate price quartiles per main category over the days from ``start`` to ``end``, both included.

    Without bounds, undated events count too.
    """
    days, part = spark.read.parquet(os.path.join(folder, "prices")), F.col(PARTITION_COLUMN)
    days = days.where(part >= start) if start else days
    days = days.where(part <= end) if end else days
    merged = days.groupBy("main_category").agg(F.sum("events").alias("events"), F.kll_merge_agg_double("sketch").alias("sketch"))
    quartiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for q, name in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]]
    return merged.select("main_category", "events", *quartiles)


def stored_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """The conversion funnel from the session summaries: what it is over all events of the clean table.

    Days follow each other in time. So the first cart after a session's first
    view is that day's cart after the view, or else the first of a later day.
    """
    days = spark.read.parquet(os.path.join(folder, "sessions"))
    first_view = F.min("first_view").over(Window.partitionBy("userSession"))
    same_day = F.col("_view") == F.col("first_view")
    later_day = F.col(PARTITION_COLUMN) > event_day("_view")
    steps = days.withColumn("_view", first_view).groupBy("userSession").agg(
        F.min("_view").alias("view"),
        F.min(F.when(same_day, F.col("cart_after_view")).when(later_day, F.col("first_cart"))).alias("cart"),
        F.max("last_purchase").alias("purchase"),
    )
    return funnel_from_steps(
        steps.select(
            F.col("view").isNotNull().alias("reached_view"),
            F.col("cart").isNotNull().alias("reached_cart"),
            F.coalesce(F.col("purchase") >= F.col("cart"), F.lit(False)).alias("reached_purchase"),
        )
    )
