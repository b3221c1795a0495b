"""Session-level views: the conversion funnel, per-session summaries and
per-category conversion counts.

A session reaches the funnel's steps in event-time order: a view; then a cart
at or after its first view; then a purchase at or after that first cart. The
funnel is computed with two grouped aggregations and one join on the session
id, never by collecting a session's events: partial aggregation absorbs busy
sessions, and adaptive execution splits a skewed session in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import main_category
from shoplens.schema import FUNNEL_STEPS


def session_steps(df: DataFrame) -> DataFrame:
    """Per session: its first view and first cart at or after that view, with
    flags ``reached_view``, ``reached_cart`` and ``reached_purchase``.

    A session reaches the cart step exactly when its latest cart is at or after
    its first view, which the per-session aggregate answers. Only sessions whose
    latest cart and latest purchase both follow the first view can reach the
    purchase step; just those look up their first eligible cart. Both uses of
    the per-session aggregate read the same columns, so its shuffle is shared.
    """
    events = df.where(F.col("userSession").isNotNull() & F.col("eventTime").isNotNull()).select(
        "userSession", "eventType", "eventTime"
    )
    et, t = F.col("eventType"), F.col("eventTime")
    per_session = events.groupBy("userSession").agg(
        F.min(F.when(et == "view", t)).alias("first_view"),
        F.max(F.when(et == "cart", t)).alias("last_cart"),
        F.max(F.when(et == "purchase", t)).alias("last_purchase"),
    )
    fv, lc, lp = F.col("first_view"), F.col("last_cart"), F.col("last_purchase")
    candidates = per_session.where((lc >= fv) & (lp >= fv)).select("userSession", "first_view")
    carts = events.where(et == "cart").select("userSession", t.alias("cart_time"))
    first_cart = (
        carts.join(candidates, "userSession")
        .where(F.col("cart_time") >= F.col("first_view"))
        .groupBy("userSession")
        .agg(F.min("cart_time").alias("first_cart"))
    )
    reached_cart = F.coalesce(lc >= fv, F.lit(False))
    return per_session.join(first_cart, "userSession", "left").select(
        "userSession",
        "first_view",
        F.when(reached_cart, F.col("first_cart")).alias("first_cart"),
        fv.isNotNull().alias("reached_view"),
        reached_cart.alias("reached_cart"),
        F.coalesce(lp >= F.col("first_cart"), F.lit(False)).alias("reached_purchase"),
    )


def funnel_from_steps(steps: DataFrame) -> DataFrame:
    """Three funnel rows from per-session step flags."""
    counts = steps.agg(
        F.count_if("reached_view").alias("s1"),
        F.count_if("reached_cart").alias("s2"),
        F.count_if("reached_purchase").alias("s3"),
    )
    return funnel_from_counts(counts)


def funnel_from_counts(counts: DataFrame) -> DataFrame:
    """Three funnel rows from one row of step counts ``s1``, ``s2``, ``s3``."""
    rows = []
    for i, step in enumerate(FUNNEL_STEPS, start=1):
        sessions = F.coalesce(F.col(f"s{i}"), F.lit(0)).cast("bigint")
        previous = F.lit(None).cast("double") if i == 1 else F.try_divide(sessions.cast("double"), F.col(f"s{i - 1}"))
        rows.append(
            F.struct(
                F.lit(i).alias("step_index"),
                F.lit(step).alias("step"),
                sessions.alias("sessions"),
                F.when(F.col(f"s{i - 1}" if i > 1 else "s1") != 0, previous).alias("rate_from_previous"),
                F.when(F.col("s1") != 0, F.try_divide(sessions.cast("double"), F.col("s1"))).alias("rate_from_first"),
            )
        )
    return counts.select(F.inline(F.array(*rows))).orderBy("step_index")


def conversion_funnel(df: DataFrame) -> DataFrame:
    """Sessions reaching view, then cart, then purchase, with step-to-step and overall rates."""
    return funnel_from_steps(session_steps(df))


def session_summary(df: DataFrame) -> DataFrame:
    """One row per session: user, first and last time, duration, counts by type, purchase value."""
    et = F.col("eventType")
    price = F.col("price").cast("double")
    per_session = df.where(F.col("userSession").isNotNull()).groupBy("userSession").agg(
        F.min("userId").alias("userId"),
        F.min("eventTime").alias("first_time"),
        F.max("eventTime").alias("last_time"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(et == "view").alias("views"),
        F.count_if(et == "cart").alias("carts"),
        F.count_if(et == "purchase").alias("purchases"),
        F.coalesce(F.sum(F.when(et == "purchase", price)), F.lit(0.0)).alias("purchase_value"),
    )
    duration = F.unix_seconds(F.col("last_time")) - F.unix_seconds(F.col("first_time"))
    return per_session.select(
        "userSession",
        "userId",
        "first_time",
        "last_time",
        duration.cast("bigint").alias("duration_s"),
        "events",
        "views",
        "carts",
        "purchases",
        "purchase_value",
    )


def category_conversion(df: DataFrame) -> DataFrame:
    """Per main category: views, carts, purchases and purchases per view."""
    et = F.col("eventType")
    counts = df.groupBy(main_category("categoryCode").alias("main_category")).agg(
        F.count_if(et == "view").alias("views"),
        F.count_if(et == "cart").alias("carts"),
        F.count_if(et == "purchase").alias("purchases"),
    )
    return counts.withColumn(
        "purchase_rate",
        F.when(F.col("views") != 0, F.try_divide(F.col("purchases").cast("double"), F.col("views"))),
    )


def cart_abandonment(df: DataFrame) -> DataFrame:
    """Per main category: sessions that carted there, those that never purchased
    there at or after their first cart, and the abandonment rate.

    Two grouped aggregations (session and category, then category); events
    without a session or a time are left out.
    """
    et, t = F.col("eventType"), F.col("eventTime")
    per_session = (
        df.where(F.col("userSession").isNotNull() & t.isNotNull())
        .groupBy(main_category("categoryCode").alias("main_category"), "userSession")
        .agg(
            F.min(F.when(et == "cart", t)).alias("first_cart"),
            F.max(F.when(et == "purchase", t)).alias("last_purchase"),
        )
        .where(F.col("first_cart").isNotNull())
    )
    abandoned = F.col("last_purchase").isNull() | (F.col("last_purchase") < F.col("first_cart"))
    return (
        per_session.groupBy("main_category")
        .agg(F.count(F.lit(1)).alias("carted_sessions"), F.count_if(abandoned).alias("abandoned_sessions"))
        .withColumn("abandonment_rate", F.col("abandoned_sessions") / F.col("carted_sessions"))
    )


def repeat_buyers(df: DataFrame) -> DataFrame:
    """Users who purchased in more than one session, with sessions, purchases and revenue."""
    buys = df.where((F.col("eventType") == "purchase") & F.col("userSession").isNotNull())
    per_session = buys.groupBy("userId", "userSession").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("price").cast("double")).alias("value")
    )
    return (
        per_session.groupBy("userId")
        .agg(
            F.count(F.lit(1)).alias("purchase_sessions"),
            F.sum("n").alias("purchases"),
            F.sum("value").alias("revenue"),
        )
        .where(F.col("purchase_sessions") > 1)
    )
