"""What the clean events tell about customers: segments of buyers, retention, and the way to a purchase."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import event_day
from shoplens.plans.audit import with_row_index
from shoplens.storage import shared_dir

SCORES = 5


def _score(users: DataFrame, measure: str) -> Column:
    """1 to SCORES by the share of users with a smaller ``measure``; equal values score alike.

    A score begins at a certain value, so the users are compared with at most
    SCORES values instead of being joined with their ranks.
    """
    order = [F.asc("measure"), F.asc("userId")]  # the user splits a value that most users have
    ranked = with_row_index(users.select(F.col(measure).alias("measure"), "userId"), order)
    worse = ranked.groupBy("measure").agg((F.min("row_index") - 1).alias("worse"))
    total = users.agg(F.count(F.lit(1))).scalar()
    scored = worse.select("measure", (1 + F.floor(F.col("worse") * SCORES / total)).cast("int").alias("score"))
    starts = scored.agg(*[F.min(F.when(F.col("score") == s, F.col("measure"))).alias(f"from{s}") for s in range(1, SCORES + 1)])
    return F.greatest(*[F.when(F.col(measure) >= starts.select(f"from{s}").scalar(), s) for s in range(1, SCORES + 1)])


def customer_segments(events: DataFrame) -> DataFrame:
    """Buyers scored from 1 to 5 on how recently, how often and for how much they bought.

    ``recency_days`` counts from a user's last purchase to the last one of all.
    Purchases without a time are left out.
    """
    shared_dir(events.sparkSession)
    bought = events.where((F.col("eventType") == "purchase") & F.col("eventTime").isNotNull())
    users = bought.groupBy("userId").agg(
        F.max(event_day("eventTime")).alias("last_day"),
        F.count(F.lit(1)).alias("purchases"),
        F.round(F.sum(F.col("price").cast("double")), 2).alias("spent"),
    ).checkpoint()
    return users.select(
        "userId",
        F.date_diff(users.agg(F.max("last_day")).scalar(), "last_day").alias("recency_days"),
        "purchases",
        "spent",
        _score(users, "last_day").alias("r_score"),
        _score(users, "purchases").alias("f_score"),
        _score(users, "spent").alias("m_score"),
    )


def user_retention(events: DataFrame) -> DataFrame:
    """Of the users first seen on each UTC day, how many are active each number of days later.

    The windows run over a user's active days and a cohort's offsets, both
    bounded by the calendar.
    """
    active = events.where(F.col("eventTime").isNotNull()).select("userId", event_day("eventTime").alias("day")).distinct()
    cohorts = active.withColumn("cohort_day", F.min("day").over(Window.partitionBy("userId")))
    offset = F.date_diff("day", "cohort_day").alias("day_offset")
    counts = cohorts.groupBy("cohort_day", offset).agg(F.count(F.lit(1)).alias("users"))
    everyone = F.max(F.when(F.col("day_offset") == 0, F.col("users"))).over(Window.partitionBy("cohort_day"))
    return counts.withColumn("retention", F.col("users") / everyone)


def purchase_journeys(events: DataFrame) -> DataFrame:
    """For each user and product they bought: its views up to the first purchase, and the time they took.

    Events without a time are left out. Views are joined with purchases and
    aggregated, so a user with very many events fills no single task.
    """
    timed = events.where(F.col("eventTime").isNotNull())
    pair, time = ["userId", "productId"], F.col("eventTime")
    bought = timed.where("eventType = 'purchase'").groupBy(*pair).agg(F.min(time).alias("first_purchase"))
    views = timed.where("eventType = 'view'").select(*pair, "eventTime", "userSession").join(bought, pair)
    viewed = views.where(time <= F.col("first_purchase")).groupBy(*pair).agg(
        F.min(time).alias("first_view"),
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("userSession").alias("sessions"),
    )
    return bought.join(viewed, pair, "left").select(
        *pair,
        "first_view",
        "first_purchase",
        (F.unix_seconds("first_purchase") - F.unix_seconds("first_view")).alias("wait_s"),
        F.coalesce("views", F.lit(0)).alias("views"),
        F.coalesce("sessions", F.lit(0)).alias("sessions"),
    )


def simultaneous_sessions(events: DataFrame) -> DataFrame:
    """Users with two or more sessions open at one instant: how many, at most, and when first.

    A session is open from its first to its last event, both included. Sessions
    are compared in the order of their starts, never in pairs.
    """
    timed = events.where("userSession is not null and eventTime is not null")
    spans = timed.groupBy("userId", "userSession").agg(F.min("eventTime").alias("start"), F.max("eventTime").alias("end"))
    by_start = Window.partitionBy("userId").orderBy("start", "userSession")
    earlier_end = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    shared = (earlier_end >= F.col("start")) | (F.lead("start").over(by_start) <= F.col("end"))
    flagged = spans.withColumn("shared", F.coalesce(shared, F.lit(False)))
    # One row where a session opens and one where it closes; at one instant all opening ones come first.
    opens = F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), "shared")
    closes = F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(False).alias("shared"))
    moments = flagged.select("userId", F.inline(F.array(opens, closes)))
    so_far = Window.partitionBy("userId").orderBy("at", F.desc("change")).rowsBetween(Window.unboundedPreceding, 0)
    counted = moments.withColumn("open", F.sum("change").over(so_far))
    peak = F.min(F.struct((-F.col("open")).alias("fewer"), "at"))
    return counted.groupBy("userId").agg(
        F.count_if(F.col("change") == 1).alias("sessions"), F.count_if("shared").alias("overlapping_sessions"), peak.alias("_peak")
    ).where("_peak.fewer <= -2").select(
        "userId", "sessions", "overlapping_sessions", (-F.col("_peak.fewer")).alias("peak_sessions"), F.col("_peak.at").alias("peak_time")
    )
