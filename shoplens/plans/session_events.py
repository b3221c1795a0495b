"""How likely each event of a session is a view, a cart or a purchase, by what the shopper did before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import event_hour
from shoplens.plans import boosting
from shoplens.schema import VALID_EVENT_TYPES
from shoplens.storage import shared_dir

FEATURES = ["price", "hour", *[f"{kind}s" for kind in VALID_EVENT_TYPES], "seen", "carted", "bought", "seconds", "last"]


def session_test_key(session: Column | str, seed: int = 42) -> Column:
    """md5 bucket 0 to 99 of a session, so that all its events lie on one side of the split."""
    text = F.concat(F.lit(f"{seed}|"), session)
    return F.pmod(F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint"), F.lit(100))


def session_history(events: DataFrame) -> DataFrame:
    """Each event of a session with what happened in it strictly before.

    ``views``, ``carts`` and ``purchases`` count all earlier events; ``seen``,
    ``carted`` and ``bought`` those of the same product; ``seconds`` have passed
    since the last one, of type ``last``. Events without a session or time are left out.
    """
    kind, micros = F.col("eventType"), F.unix_micros("eventTime")
    session = Window.partitionBy("userSession").orderBy(micros).rangeBetween(Window.unboundedPreceding, -1)
    product = Window.partitionBy("userSession", "productId").orderBy(micros).rangeBetween(Window.unboundedPreceding, -1)
    number = F.array_position(F.array(*map(F.lit, VALID_EVENT_TYPES)), kind)
    counts = {f"{k}s": F.count_if(kind == k).over(session) for k in VALID_EVENT_TYPES}
    same = {name: F.count_if(kind == k).over(product) for name, k in zip(("seen", "carted", "bought"), VALID_EVENT_TYPES)}
    timed = events.where("userSession is not null and eventTime is not null")
    # Of events at one time the one furthest on the way to a purchase counts as the last.
    before = timed.withColumns({**counts, **same, "_last": F.max(F.struct(micros.alias("at"), number.alias("kind"))).over(session)})
    return before.withColumns(
        {"hour": event_hour("eventTime"), "seconds": (micros - F.col("_last.at")) / 1_000_000, "last": F.col("_last.kind")}
    ).drop("_last")


def predict_session_event(events: DataFrame, seed: int = 42, test_pct: int = 30, rounds: int = 10) -> DataFrame:
    """The chances ``p_view``, ``p_cart`` and ``p_purchase`` of each event of a held-out session, which sum to 1.

    The model is fitted on the other sessions. It knows the event's price and
    hour and its session's earlier events, not its type. A type without training
    events has no chance; without any training events all are equally likely.
    """
    shared_dir(events.sparkSession)
    is_test = session_test_key("userSession", seed) < test_pct
    cases = session_history(events).select("userSession", "eventTime", "productId", "eventType", is_test.alias("is_test"), *FEATURES).checkpoint()
    model, test = boosting.fit(cases.where("not is_test"), FEATURES, "eventType", rounds), cases.where("is_test")
    given = ["userSession", "eventTime", "productId", "eventType"]
    if model is None:
        return test.select(*given, *[F.lit(1 / len(VALID_EVENT_TYPES)).alias(f"p_{k}") for k in VALID_EVENT_TYPES])
    chances = {k: F.col("chances")[model.classes.index(k)] if k in model.classes else F.lit(0.0) for k in VALID_EVENT_TYPES}
    return model.chances(test).select(*given, *[c.alias(f"p_{k}") for k, c in chances.items()])


def prediction_error(events: DataFrame, predictions: DataFrame, seed: int = 42, test_pct: int = 30) -> DataFrame:
    """The mean over events of the summed squared differences between chances and truth, beside that of
    always giving the training events' shares."""
    timed = events.where("userSession is not null and eventTime is not null")
    train = timed.where(session_test_key("userSession", seed) >= test_pct)
    shares = {k: train.agg(F.avg((F.col("eventType") == k).cast("double"))).scalar() for k in VALID_EVENT_TYPES}

    def error(chances: dict[str, Column]) -> Column:
        return F.avg(sum([(c - (F.col("eventType") == k).cast("double")) ** 2 for k, c in chances.items()], F.lit(0.0)))

    return predictions.agg(
        F.count("*").alias("events"),
        error({k: F.col(f"p_{k}") for k in VALID_EVENT_TYPES}).alias("error"),
        error(shares).alias("constant_error"),
    )
