"""What a product costs, judged by what else is known about it, to price new products and spot mispriced ones.

The logarithm of a price is the shop's mean plus one effect per trait: main
category, category, category id, brand, and brand within the category id. Effects are
fitted one after the other, each on what the ones before left unexplained, and
drawn towards zero as far as the trait's products differ among themselves: a
trait value with few products or mixed prices moves the estimate little, one
whose products all cost the same decides it.

Events are summed up per product first. Each effect then takes one aggregation
and one join over the products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import main_category
from shoplens.operators.joins import join_spread
from shoplens.storage import shared_dir

TRAITS = (["main_category"], ["categoryCode"], ["categoryId"], ["brand"], ["categoryId", "brand"])


def priced_products(events: DataFrame, seed: int = 42, test_pct: int = 30) -> DataFrame:
    """Each product's mean event ``price``, its most frequent category and brand, and ``is_test``.

    Events whose price is missing or not finite do not count. ``is_test`` depends only on the product's id.
    """
    price = F.col("price").cast("double")
    traits = ["categoryCode", "categoryId", "brand"]
    finite = events.where(price.isNotNull() & ~F.isnan(price) & (F.abs(price) < float("inf")))
    counted = finite.groupBy("productId", *traits).agg(F.count("*").alias("n"), F.sum(price).alias("total"))
    products = counted.groupBy("productId").agg(
        (F.sum("total") / F.sum("n")).alias("price"), F.max(F.struct("n", *traits)).alias("usual")
    )
    bucket = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}|"), F.col("productId").cast("string"))), 1, 8), 16, 10).cast("bigint") % 100
    return products.select(
        "productId", "price", *[f"usual.{t}" for t in traits], main_category("usual.categoryCode").alias("main_category"), (bucket < test_pct).alias("is_test")
    )


def _effects(rows: DataFrame, key: str) -> DataFrame | None:
    """The ``effect`` of each value of ``key`` on what is ``left`` of the training products; None if values tell nothing.

    How far effects are drawn to zero follows from the variance within values and the one between them.
    """
    values = rows.where("not is_test").groupBy(key).agg(
        F.count("*").alias("n"), F.sum("left").alias("total"), F.var_pop("left").alias("spread")
    )
    n, groups, within, explained = values.agg(
        F.sum("n"), F.count("*"), F.sum(F.col("n") * F.col("spread")), F.sum(F.col("total") ** 2 / F.col("n"))
    ).first()
    if not n or n == groups:
        return None
    noise = within / (n - groups)
    # The mean that is left is nearly zero, so it is not taken off here.
    between = (explained - groups * noise) / n
    if between <= 0:
        return None
    return values.select(key, (F.col("total") / (F.col("n") + noise / between)).alias("effect"))


def predict_product_price(events: DataFrame, seed: int = 42) -> DataFrame:
    """``price`` and ``predicted_price`` of each held-out product, from the prices of the other products only.

    Without any other products the prediction is 1.
    """
    shared_dir(events.sparkSession)
    products = priced_products(events, seed).checkpoint()
    mean = products.where("not is_test").agg(F.avg(F.log("price"))).first()[0] or 0.0
    rows = products.select("*", F.lit(mean).alias("estimate"), (F.log("price") - mean).alias("left"))
    for trait in TRAITS:
        keyed = rows.withColumn("trait", F.struct(*trait))
        effects = _effects(keyed, "trait")
        if effects is not None:
            effect = F.coalesce("effect", F.lit(0.0))
            joined = join_spread(keyed, effects, "trait", "left")
            rows = joined.withColumns({"estimate": F.col("estimate") + effect, "left": F.col("left") - effect}).select(*rows.columns).checkpoint()
    return rows.where("is_test").select("productId", "price", F.exp("estimate").alias("predicted_price"))


def price_prediction_error(predictions: DataFrame) -> DataFrame:
    """Products, mean squared ``error`` of the logarithm of the price, and ``r_squared``, its share of the variance explained."""
    truth = F.log("price")
    error = F.avg((F.log("predicted_price") - truth) ** 2)
    return predictions.agg(F.count("*").alias("products"), error.alias("error"), (1 - F.try_divide(error, F.var_pop(truth))).alias("r_squared"))
