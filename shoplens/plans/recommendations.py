"""Products tied by shared sessions, what to recommend from them, and which filled carts end in a purchase."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import event_hour
from shoplens.storage import shared_dir, written_once


def _best(rows: DataFrame, of: str, n: int, *order: Column) -> DataFrame:
    """The first ``n`` rows of each ``of``, with their ``rank``; Spark drops most others before shuffling."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(of).orderBy(*order))).where(F.col("rank") <= n)


def session_hash() -> Column:
    """A 64-bit hash of each event's session under the same name, null without one; it stands for the session's longer text."""
    session = F.col("userSession")
    return F.when(session.isNotNull(), F.xxhash64(session)).alias("userSession")


def related_products(events: DataFrame, k: int = 10) -> DataFrame:
    """For every product, the ``k`` others that share the largest part of their sessions with it.

    Products seen in exactly the same sessions form one group, and only groups
    are paired. A session full of products seen nowhere else so gives one group
    instead of a pair for each two of them. A session still gives a pair for
    each two groups in it, all of which are true relations.
    """
    shared_dir(events.sparkSession)
    seen = events.where(F.col("userSession").isNotNull()).select(session_hash().alias("session"), "productId").distinct()
    same_sessions = ["sessions", "mark", "mark2"]
    products = seen.groupBy("productId").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.bit_xor("session").alias("mark"),
        F.bit_xor(F.xxhash64("session")).alias("mark2"),
    )
    groups = products.groupBy(*same_sessions).agg(F.min("productId").alias("group"))
    members = products.join(groups, same_sessions).select("group", "productId", "sessions").checkpoint()

    present = seen.join(members.where("productId = group"), "productId").select("session", "group", "sessions")
    # Both sides have the same plan, so Spark shuffles them once.
    pairs = present.alias("a").join(present.alias("b"), "session").where("a.group < b.group").groupBy(
        F.col("a.group").alias("group"), F.col("b.group").alias("other")
    ).agg(
        F.count(F.lit(1)).alias("shared_sessions"),
        F.max(F.col("a.sessions") + F.col("b.sessions")).alias("total"),
    ).select("group", "other", "shared_sessions", (F.col("shared_sessions") / (F.col("total") - F.col("shared_sessions"))).alias("similarity"))
    both_ways = pairs.union(pairs.select("other", "group", "shared_sessions", "similarity"))

    # One more than asked for, as a product is not related to itself.
    # A group's smallest product is its name, so the best products are in the best groups.
    closest = _best(both_ways, "group", k + 1, F.desc("similarity"), F.asc("other")).drop("rank")
    first = _best(members, "group", k + 1, F.asc("productId"))
    candidates = closest.join(first.select(F.col("group").alias("other"), F.col("productId").alias("relatedProductId")), "other").select(
        "group", "relatedProductId", "shared_sessions", "similarity"
    )
    own = first.select("group", "productId", "sessions", F.lit(1.0))
    listed = _best(candidates.union(own), "group", k + 1, F.desc("similarity"), F.asc("relatedProductId")).drop("rank")
    related = members.select("group", "productId").join(listed, "group").where("productId != relatedProductId")
    return _best(related, "productId", k, F.desc("similarity"), F.asc("relatedProductId")).select(
        "productId", "rank", "relatedProductId", "shared_sessions", "similarity"
    )


#: So many of a product's closest relations are suggested to all its users; the others only where they can matter.
FIRST_RELATIONS = 2


def user_recommendations(events: DataFrame, n: int = 10, k: int = 10, first: int = FIRST_RELATIONS) -> DataFrame:
    """For every user, up to ``n`` products new to them that are related to products they handled.

    ``becauseOf`` is the handled product that is most similar to the recommended one.

    A user has far more suggestions than recommendations. So the ``first``
    relations of each handled product are ranked before the others. Of those,
    only suggestions that come before a user's ``n``-th so far are looked at.
    """
    own = events.select("userId", "productId").distinct()
    related = written_once(related_products(events, k).select("productId", "rank", "relatedProductId", "similarity"), "related_products")
    handled = own.withColumnRenamed("productId", "candidate")
    order = F.desc("best.similarity"), F.asc("candidate")

    def suggested(to: DataFrame, relations: DataFrame) -> DataFrame:
        best = F.struct("similarity", (-F.col("productId")).alias("reason"))  # the smallest product on a tie
        return to.join(relations.drop("rank").withColumnRenamed("relatedProductId", "candidate"), "productId").withColumn("best", best)

    def ranked(suggestions: DataFrame) -> DataFrame:
        new = suggestions.groupBy("userId", "candidate").agg(F.max("best").alias("best"))
        return _best(new.join(handled, ["userId", "candidate"], "left_anti"), "userId", n, *order)

    closest = written_once(ranked(suggested(own, related.where(F.col("rank") <= first))), "closest_suggestions")
    last = closest.where(F.col("rank") == n).select("userId", F.col("best.similarity").alias("least"), F.col("candidate").alias("last"))
    matters = "least is null or similarity > least or similarity = least and candidate <= last"
    others = suggested(own.join(last, "userId", "left"), related.where(F.col("rank") > first)).where(matters)
    columns = ["userId", "candidate", "best"]
    return ranked(closest.select(columns).union(others.select(columns))).select(
        "userId",
        "rank",
        F.col("candidate").alias("productId"),
        F.col("best.similarity").alias("score"),
        (-F.col("best.reason")).alias("becauseOf"),
    )


CART_FEATURES = ["views", "products", "carts", "cart_value", "dearest", "minutes", "hour"]


def cart_sessions(events: DataFrame, seed: int = 42, test_pct: int = 30) -> DataFrame:
    """Each session with a cart event: what happened until its first cart, and whether a purchase followed.

    The features use events before the first cart time, and cart events at it.
    ``is_test`` depends only on the session's text.
    """
    kind, time, price = F.col("eventType"), F.col("eventTime"), F.col("price").cast("double")
    timed = events.where(F.col("userSession").isNotNull() & time.isNotNull())
    first_carts = timed.where(kind == "cart").groupBy("userSession").agg(F.min("eventTime").alias("carted"))
    before = time < F.col("carted")
    in_cart = (kind == "cart") & (time == F.col("carted"))
    bucket = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}|"), "userSession")), 1, 8), 16, 10).cast("bigint") % 100
    return timed.join(first_carts, "userSession").groupBy("userSession").agg(
        F.coalesce(F.bool_or((kind == "purchase") & ~before), F.lit(False)).alias("purchased"),
        F.count_if(before & (kind == "view")).alias("views"),
        F.approx_count_distinct(F.when(before, F.col("productId"))).alias("products"),
        F.count_if(in_cart).alias("carts"),
        F.sum(F.when(in_cart, price)).alias("cart_value"),
        F.max(F.when(before, price)).alias("dearest"),
        ((F.unix_seconds(F.min("carted")) - F.unix_seconds(F.min("eventTime"))) / 60).alias("minutes"),
        event_hour(F.min("carted")).alias("hour"),
    ).withColumn("is_test", bucket < test_pct)


def predict_cart_purchase(events: DataFrame, seed: int = 42) -> DataFrame:
    """The chance that each held-out session with a filled cart goes on to purchase.

    Fitted on the other sessions only. Without any of those the chance is one half.
    """
    shared_dir(events.sparkSession)
    # Counts, sums and times have long tails, which a logarithm shortens.
    inputs = array_to_vector(F.array(*[F.log1p(F.coalesce(F.col(c).cast("double"), F.lit(0.0))) for c in CART_FEATURES]))
    cases = cart_sessions(events, seed).select(
        "userSession", "purchased", "is_test", F.col("purchased").cast("double").alias("label"), inputs.alias("features")
    ).checkpoint()
    train, test = cases.where("not is_test"), cases.where("is_test")
    if train.isEmpty():
        return test.select("userSession", "purchased", F.lit(0.5).alias("probability"))
    model = LogisticRegression(regParam=0.01).fit(train)
    chance = F.element_at(vector_to_array("probability"), 2) if model.numClasses > 1 else F.lit(0.0)
    return model.transform(test).select("userSession", "purchased", chance.alias("probability"))


def purchase_prediction_error(events: DataFrame, predictions: DataFrame, seed: int = 42) -> DataFrame:
    """Mean squared difference of the predictions, beside that of always guessing the training sessions' share."""
    share = cart_sessions(events, seed).where("not is_test").agg(F.avg(F.col("purchased").cast("double"))).scalar()
    bought = F.col("purchased").cast("double")
    return predictions.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg((F.col("probability") - bought) ** 2).alias("error"),
        F.avg((share - bought) ** 2).alias("constant_error"),
    )
