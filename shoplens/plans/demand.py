"""Daily purchases of each main category, forecast for a week, to plan stock and advertising.

A forecast is the category's recent mean of daily purchases, which may follow
the shop's weekdays. How many days the mean covers, and whether weekdays count,
is decided by the week before: the way that would have forecast it best is used.

Events are counted once per day and category. Everything after that works on
these counts, whose number follows the calendar and the catalogue.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import event_day, main_category
from shoplens.storage import shared_dir

DAYS = 7
#: Days that the recent mean can cover, the simplest guess first.
WINDOWS = (7, 14, 28)


def daily_purchases(events: DataFrame) -> DataFrame:
    """``purchases`` per ``main_category`` and UTC ``day``, repeats counted; counted once and kept in the shared folder."""
    shared_dir(events.sparkSession)
    bought = events.where((F.col("eventType") == "purchase") & F.col("eventTime").isNotNull())
    days = bought.groupBy(main_category("categoryCode").alias("main_category"), event_day("eventTime").alias("day"))
    return days.agg(F.count("*").alias("purchases")).checkpoint()


def _ago(day: dt.date, days: int) -> dt.date:
    return day - dt.timedelta(days=days)


def _weekday_factors(daily: DataFrame, start: dt.date, first: dt.date) -> list[float]:
    """For each of the week's days from ``start``, its weekday's share of the shop's purchases over that of a mean day."""
    since = max(first, _ago(start, WINDOWS[-1]))
    recent = daily.where(F.col("day").between(since, _ago(start, 1)))
    totals = {row["day"]: row["n"] for row in recent.groupBy("day").agg(F.sum("purchases").alias("n")).collect()}  # 28 rows at most
    means = []
    for ahead in range(DAYS):
        same = [_ago(start, back) for back in range(DAYS - ahead, WINDOWS[-1] + 1, DAYS)]
        counts = [totals.get(day, 0) for day in same if day >= since]
        means.append(sum(counts) / len(counts) if counts else None)
    if None in means or not sum(means):
        return [1.0] * DAYS  # less than a whole week is known
    return [DAYS * mean / sum(means) for mean in means]


def _ways(daily: DataFrame, start: dt.date) -> DataFrame:
    """Each category and day of the week from ``start`` with the forecasts of all ``ways``, from counts before ``start`` only."""
    first = daily.agg(F.min("day")).first()[0]
    known, day = (start - first).days, F.col("day")

    def level(window: int) -> Column:
        recent = F.sum(F.when(day >= _ago(start, window), F.col("purchases")).otherwise(0))
        return recent / F.lit(float(max(1, window if window == DAYS else min(window, known))))

    levels = daily.where(day < start).groupBy("main_category").agg(F.array(*map(level, WINDOWS)).alias("levels"))
    factors = F.array(*map(F.lit, _weekday_factors(daily, start, first)))
    week = levels.select("*", F.posexplode(F.sequence(F.lit(start), F.lit(_ago(start, 1 - DAYS)))).alias("ahead", "day"))
    by_weekday = F.transform("levels", lambda mean: mean * F.get(factors, F.col("ahead")))
    return week.select("main_category", "day", F.concat("levels", by_weekday).alias("ways"))


def _beside_truth(forecasts: DataFrame, daily: DataFrame) -> DataFrame:
    """The forecasts with the ``purchases`` of their category and day, 0 if none."""
    return forecasts.join(daily, ["main_category", "day"], "left").fillna(0, ["purchases"])


def forecast_week(daily: DataFrame, start: dt.date) -> DataFrame:
    """``forecast`` of each category known before ``start`` for the seven days from then on."""
    before = daily.where(F.col("day") < start)
    rehearsal = _beside_truth(_ways(before, _ago(start, DAYS)), before)
    errors = rehearsal.agg(*[F.sum(F.abs(F.col("ways")[i] - F.col("purchases"))) for i in range(2 * len(WINDOWS))]).first()
    # Of equally good ways the first, as where nothing is known of the week before.
    best = min(range(len(errors)), key=lambda i: errors[i] or 0.0)
    return _ways(before, start).select("main_category", "day", F.col("ways")[best].alias("forecast"))


def last_day(daily: DataFrame) -> dt.date | None:
    """The day of the latest purchase; None without any."""
    return daily.agg(F.max("day")).first()[0]


def forecast_last_week(daily: DataFrame) -> DataFrame:
    """The last seven days' ``purchases`` per category beside the ``forecast`` made from the days before them.

    Categories first bought in that week have no rows, and a table that covers no earlier day gives none.
    """
    last = last_day(daily)
    start = _ago(last, DAYS - 1) if last else None
    if start is None or daily.where(F.col("day") < start).isEmpty():
        return daily.where("false").select("main_category", "day", "purchases", F.lit(0.0).alias("forecast"))
    return _beside_truth(forecast_week(daily, start), daily).select("main_category", "day", "purchases", "forecast")


def forecast_error(daily: DataFrame, forecasts: DataFrame) -> DataFrame:
    """The summed absolute ``error`` of last week's forecasts, beside that of repeating each category's mean of the week before."""
    first = forecasts.agg(F.min("day")).scalar()
    week = daily.where((F.col("day") < first) & (F.col("day") >= F.date_sub(first, DAYS)))
    means = week.groupBy("main_category").agg((F.sum("purchases") / DAYS).alias("mean"))
    guess = F.coalesce("mean", F.lit(0.0))
    return forecasts.join(means, "main_category", "left").agg(
        F.sum("purchases").alias("purchases"),
        F.sum(F.abs(F.col("forecast") - F.col("purchases"))).alias("error"),
        F.sum(F.abs(guess - F.col("purchases"))).alias("simple_error"),
    )
