"""Rankings, shares and row-level views of the clean event table.

Every ranking is a grouped count or mean followed by a top-n: ``orderBy`` right
before ``limit`` plans as ``TakeOrderedAndProject``, which keeps n rows per
task instead of sorting the whole result. Ties on the measure are broken by the
other output columns ascending, so the cut is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import main_category


def _count() -> Column:
    return F.count(F.lit(1)).alias("count")


def top_n(df: DataFrame, measure: str, n: int, ascending: bool = False) -> DataFrame:
    """The n rows with the largest (or smallest) ``measure``, ties by the other columns ascending."""
    first = F.asc_nulls_last(measure) if ascending else F.desc_nulls_last(measure)
    others = [F.asc_nulls_last(c) for c in df.columns if c != measure]
    return df.orderBy(first, *others).limit(n)


def filter_event_type(df: DataFrame, event_type: str = "view") -> DataFrame:
    """Events of one type, compared exactly (case-sensitive)."""
    return df.where(F.col("eventType") == F.lit(event_type))


def top_viewed_products(df: DataFrame, n: int = 10) -> DataFrame:
    """The n products with the most view events."""
    counts = filter_event_type(df, "view").groupBy("productId").agg(_count())
    return top_n(counts, "count", n)


def most_expensive_events(df: DataFrame, n: int = 10) -> DataFrame:
    """The n highest-priced events as (productId, brand, price); a product may repeat."""
    rows = df.select("productId", "brand", F.col("price").cast("double").alias("price"))
    return top_n(rows, "price", n)


def top_users(df: DataFrame, n: int = 10) -> DataFrame:
    """The n users with the most events of any type."""
    return top_n(df.groupBy("userId").agg(_count()), "count", n)


def top_viewed_brands(df: DataFrame, n: int = 20) -> DataFrame:
    """The n brands with the most view events (brand text compared exactly)."""
    counts = filter_event_type(df, "view").groupBy("brand").agg(_count())
    return top_n(counts, "count", n)


def top_brands_by_avg_price(df: DataFrame, n: int = 10) -> DataFrame:
    """The n brands with the highest mean event price."""
    means = df.groupBy("brand").agg(F.avg(F.col("price").cast("double")).alias("avg_price"))
    return top_n(means, "avg_price", n)


def top_brands(df: DataFrame, n: int = 20) -> DataFrame:
    """The n brands with the most events of any type."""
    return top_n(df.groupBy("brand").agg(_count()), "count", n)


def category_counts(df: DataFrame) -> DataFrame:
    """Events per main category (text before the first dot of the category code)."""
    return df.groupBy(main_category("categoryCode").alias("main_category")).agg(_count())


def top_categories(df: DataFrame, n: int = 5) -> DataFrame:
    """The n main categories with the most events."""
    return top_n(category_counts(df), "count", n)


def _with_share(counts: DataFrame, count_col: str) -> DataFrame:
    """Add pct = 100 * count / total, the total taken from the grouped rows themselves.

    The total is a scalar subquery over the same grouped plan, so Spark reuses
    its shuffle instead of scanning the events again, and no window moves the
    rows into one task.
    """
    total = counts.agg(F.sum(count_col)).scalar()
    return counts.withColumn("pct", F.try_divide(F.col(count_col) * F.lit(100.0), total))


def brand_share(df: DataFrame) -> DataFrame:
    """Each brand's event count and its percentage of all events (unrounded)."""
    return _with_share(df.groupBy("brand").agg(_count()), "count")


def category_share(df: DataFrame, n: int = 5) -> DataFrame:
    """Shares of the n largest main categories, as percentages of those n together."""
    top = top_categories(df, n)
    window = Window.partitionBy()  # at most n rows, already in one task after the limit
    return top.withColumn("pct", F.try_divide(F.col("count") * F.lit(100.0), F.sum("count").over(window)))


def brand_summary(df: DataFrame) -> DataFrame:
    """Per brand: events, views, carts, purchases, mean price and share of all events."""
    et = F.col("eventType")
    per_brand = df.groupBy("brand").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(et == "view").alias("views"),
        F.count_if(et == "cart").alias("carts"),
        F.count_if(et == "purchase").alias("purchases"),
        F.avg(F.col("price").cast("double")).alias("avg_price"),
    )
    return _with_share(per_brand, "events")


def brand_revenue(df: DataFrame, n: int = 20) -> DataFrame:
    """The n brands with the highest purchase revenue, with their number of purchases."""
    per_brand = filter_event_type(df, "purchase").groupBy("brand").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum(F.col("price").cast("double")).alias("revenue"),
    )
    return top_n(per_brand.select("brand", "purchases", "revenue"), "revenue", n)


def top_products_per_category(df: DataFrame, k: int = 3) -> DataFrame:
    """The k most viewed products of each main category, rank 1 to k.

    The filter on ``row_number`` lets Spark insert a per-task group limit before
    the shuffle, so each task forwards at most k products per category.
    """
    views = (
        filter_event_type(df, "view")
        .groupBy(main_category("categoryCode").alias("main_category"), "productId")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    order = Window.partitionBy("main_category").orderBy(F.desc("views"), F.asc_nulls_last("productId"))
    return (
        views.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("main_category", F.col("rank").cast("int").alias("rank"), "productId", "views")
    )


def preview_rows(df: DataFrame, n: int = 20) -> DataFrame:
    """Up to n rows of a table, whichever come first."""
    return df.limit(n)


def sort_rows(df: DataFrame, column: str = "price", ascending: bool = False) -> DataFrame:
    """Every row, ordered by one column (nulls last either way), ties by the other columns ascending."""
    first = F.asc_nulls_last(column) if ascending else F.desc_nulls_last(column)
    others = [F.asc_nulls_last(c) for c in df.columns if c != column]
    return df.orderBy(first, *others)


def project_columns(df: DataFrame, columns: list | None = None, derived: dict | None = None,
                    renamed: dict | None = None) -> DataFrame:
    """Select columns, add derived ones and rename, as the caller asks.

    ``columns`` are names or Column expressions (default: all), ``derived``
    maps new names to Column expressions, ``renamed`` maps old to new names.
    """
    out = df.select(*(columns or df.columns))
    if derived:
        out = out.withColumns(derived)
    if renamed:
        out = out.withColumnsRenamed(renamed)
    return out


__all__ = [
    "brand_revenue",
    "brand_share",
    "brand_summary",
    "category_counts",
    "category_share",
    "filter_event_type",
    "most_expensive_events",
    "preview_rows",
    "project_columns",
    "sort_rows",
    "top_brands",
    "top_brands_by_avg_price",
    "top_categories",
    "top_n",
    "top_products_per_category",
    "top_users",
    "top_viewed_brands",
    "top_viewed_products",
]


def price_changes(df: DataFrame) -> DataFrame:
    """Products whose event price varies: events, distinct prices, first and last
    price by event time (ties: lower price first, higher price last), min and max.

    Events without a time are left out. They are first reduced to a row per
    product and price, from which the product's numbers follow.
    """
    timed = df.where(F.col("eventTime").isNotNull()).select(
        "productId", "eventTime", F.col("price").cast("double").alias("price")
    )
    per_price = timed.groupBy("productId", "price").agg(
        F.count(F.lit(1)).alias("n"), F.min("eventTime").alias("first"), F.max("eventTime").alias("last")
    )
    per_product = per_price.groupBy("productId").agg(
        F.sum("n").alias("events"),
        F.count("price").alias("distinct_prices"),
        F.min_by("price", F.struct("first", "price")).alias("first_price"),
        F.max_by("price", F.struct("last", "price")).alias("last_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return per_product.where(F.col("distinct_prices") > 1)


def brand_daily_trend(df: DataFrame) -> DataFrame:
    """Events per brand and UTC day, with the mean daily events of the 7 days ending that day.

    Days without events count as zero in the mean; days before the first event of all do not count. The window runs over one
    brand's daily counts (at most one row per day), never over raw events.
    """
    from shoplens.functions import event_day

    daily = (
        df.where(F.col("eventTime").isNotNull())
        .groupBy("brand", event_day("eventTime").alias("day"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    week = Window.partitionBy("brand").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    first_day = df.agg(F.min(event_day("eventTime"))).scalar()
    covered = F.least(F.date_diff("day", first_day) + 1, F.lit(7))
    return daily.withColumn("rolling_7d_mean", F.sum("events").over(week) / covered)
