"""Clean events beside the product catalogue, and what filling missing brands and categories does to rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import main_category, trim_to_null
from shoplens.operators import cleaning
from shoplens.operators.joins import join_spread
from shoplens.schema import EVENT_COLUMNS, FILL_DEFAULTS


def unfilled_events(raw: DataFrame) -> DataFrame:
    """The clean events of a raw export, with missing brands and category codes left null."""
    others = {c: v for c, v in FILL_DEFAULTS.items() if c not in ("brand", "categoryCode")}
    filled = cleaning.fill_defaults(cleaning.drop_duplicate_rows(cleaning.stage_events(raw)), others)
    brand = F.coalesce("brand", F.lit(FILL_DEFAULTS["brand"]))
    return filled.where(cleaning.valid_event_condition_on({"brand": brand}))


def enrich_events(raw: DataFrame, products: DataFrame) -> DataFrame:
    """Clean events with their product's name, list price, discount in percent and, where theirs is missing, category.

    ``products`` has one row per ``product_id``. A list price counts if it is
    finite and above 0. Events of unlisted products keep null details.
    """
    listed = F.col("list_price").cast("float")
    details = products.select(
        "product_id",
        F.col("name").alias("productName"),
        F.when((listed > 0) & (listed < float("inf")), listed).alias("listPrice"),
        trim_to_null("category_path").alias("_path"),
    )
    full, price = F.col("listPrice").cast("double"), F.col("price").cast("double")
    filled = {
        "brand": F.coalesce("brand", F.lit(FILL_DEFAULTS["brand"])),
        "categoryCode": F.coalesce("categoryCode", "_path", F.lit(FILL_DEFAULTS["categoryCode"])),
    }
    joined = unfilled_events(raw).join(details, F.col("productId") == F.col("product_id"), "left")
    return joined.withColumns(filled).select(
        *EVENT_COLUMNS, "productName", "listPrice", (F.lit(100.0) * (full - price) / full).alias("discountPct")
    )


def discount_effect(enriched: DataFrame) -> DataFrame:
    """Per main category, events below list price against the others: conversion, revenue, and revenue at list price.

    Events without a list price are left out.
    """
    kind, bought = F.col("eventType"), F.col("eventType") == "purchase"

    def total(price: str):
        return F.coalesce(F.sum(F.when(bought, F.col(price).cast("double"))), F.lit(0.0))

    groups = enriched.where(F.col("listPrice").isNotNull()).groupBy(
        main_category("categoryCode").alias("main_category"), (F.col("price") < F.col("listPrice")).alias("discounted")
    )
    counts = groups.agg(
        F.count_if(kind == "view").alias("views"),
        F.count_if(kind == "cart").alias("carts"),
        F.count_if(bought).alias("purchases"),
        total("price").alias("revenue"),
        total("listPrice").alias("list_revenue"),
    )
    rate = F.try_divide(F.col("purchases"), F.col("views")).alias("purchase_rate")
    return counts.select("main_category", "discounted", "views", "carts", "purchases", rate, "revenue", "list_revenue")


def fill_value_effect(raw: DataFrame, other: str = "unknown") -> DataFrame:
    """Events and rank of each brand and main category with the default fill values, and with ``other`` instead.

    The export is cleaned once; both fillings are applied to its counts. The
    ranks run over the values of a field, whose number follows the catalogue.
    """
    counts = unfilled_events(raw).groupBy("brand", main_category("categoryCode").alias("main_category")).count()

    def value(field: str, default: str):
        return F.struct(
            F.lit(field).alias("field"),
            F.coalesce(field, F.lit(default)).alias("default"),
            F.coalesce(field, F.lit(other)).alias("other"),
        )

    default_category = FILL_DEFAULTS["categoryCode"].split(".")[0]
    fields = counts.select(
        "count", F.inline(F.array(value("brand", FILL_DEFAULTS["brand"]), value("main_category", default_category)))
    )
    runs = F.array(
        F.struct(F.col("default").alias("value"), F.col("count").alias("default_events"), F.lit(0).cast("long").alias("other_events")),
        F.struct(F.col("other").alias("value"), F.lit(0).cast("long").alias("default_events"), F.col("count").alias("other_events")),
    )
    events = fields.select("field", F.inline(runs)).groupBy("field", "value").agg(
        F.sum("default_events").alias("default_events"), F.sum("other_events").alias("unknown_events")
    )

    def rank(count: str):
        order = Window.partitionBy("field").orderBy(F.desc(count))
        return F.when(F.col(count) > 0, F.rank().over(order).cast("long"))

    return events.withColumns({"default_rank": rank("default_events"), "unknown_rank": rank("unknown_events")})


def catalogue_audit(events: DataFrame, products: DataFrame) -> DataFrame:
    """Catalogue entries to correct: one row per product and issue, with the product's clean events.

    Events are first counted per product and price, so a product with very many
    of them weighs no more than its prices.
    """
    prices = events.groupBy("productId", "price").agg(F.count("*").alias("n"))
    details = products.select("product_id", F.col("list_price").cast("float").alias("listed"), trim_to_null("category_path").alias("path"), F.lit(True).alias("is_listed"))
    both = prices.join(details, F.col("productId") == F.col("product_id"), "full")
    per_product = both.groupBy(F.coalesce("product_id", F.col("productId").cast("bigint")).alias("product_id")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("events"),
        F.coalesce(F.sum(F.when(F.col("price") > F.col("listed"), F.col("n"))), F.lit(0)).alias("dearer"),
        F.any_value("is_listed").alias("is_listed"),
        F.any_value("listed").alias("listed"),
        F.any_value("path").alias("path"),
    )
    is_listed, priced = F.col("is_listed").isNotNull(), F.coalesce((F.col("listed") > 0) & (F.col("listed") < float("inf")), F.lit(False))
    issues = {
        "not_listed": ~is_listed,
        "never_traded": is_listed & (F.col("events") == 0),
        "no_category": is_listed & F.col("path").isNull(),
        "no_price": is_listed & ~priced,
        "outdated_price": is_listed & priced & (2 * F.col("dearer") > F.col("events")),
    }
    found = F.array_compact(F.array(*[F.when(condition, F.lit(name)) for name, condition in issues.items()]))
    return per_product.select("product_id", F.explode(found).alias("issue"), "events")


def infer_missing_attributes(unfilled: DataFrame) -> DataFrame:
    """Clean events whose missing categories and brands come from the shop's other events.

    ``unfilled`` are clean events with missing values left null. A category code
    is the most frequent one of the same category id, a brand that of the same
    product; of equally frequent ones the first in text order. Where no event
    tells, the default stays. ``categorySource`` and ``brandSource`` say
    ``given``, ``inferred`` or ``default``.
    """
    done = unfilled
    for column, key, source in (("categoryCode", "categoryId", "categorySource"), ("brand", "productId", "brandSource")):
        counts = unfilled.where(F.col(column).isNotNull() & F.col(key).isNotNull()).groupBy(key, column).agg(F.count("*").alias("n"))
        likeliest = counts.groupBy(key).agg(F.min(F.struct(-F.col("n"), F.col(column).alias("value")))["value"].alias("_inferred"))
        joined = join_spread(done, likeliest, key, "left")
        told = F.when(F.col(column).isNotNull(), "given").when(F.col("_inferred").isNotNull(), "inferred").otherwise("default")
        value = F.coalesce(column, "_inferred", F.lit(FILL_DEFAULTS[column]))
        done = joined.withColumns({source: told, column: value}).drop("_inferred")
    return done.select(*EVENT_COLUMNS, "categorySource", "brandSource")
