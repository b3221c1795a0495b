"""Price distributions: per-category prices, medians, box-plot numbers,
outliers, the correlation matrix and a kernel density estimate.

These were single-machine statistics over every selected row. Here each one
is an aggregation that Spark computes partially per task:

* exact quantiles use ``percentile``, whose state is a value-to-count map, so
  it grows with the distinct prices of a category, not with its events;
* the density first reduces events to (price, weight) pairs and evaluates the
  kernel per distinct price on the fixed 200-point grid;
* the correlations are one pass of co-moment aggregates for all pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import main_category
from shoplens.operators.joins import join_bounded, join_spread
from shoplens.operators.rankings import top_categories, top_n
from shoplens.storage import shared_dir

QUARTILES = [0.25, 0.5, 0.75]


def _category_prices(df: DataFrame) -> DataFrame:
    return df.select(
        main_category("categoryCode").alias("main_category"),
        F.col("price").cast("double").alias("price"),
    )


def top_category_prices(df: DataFrame, n: int = 5) -> DataFrame:
    """(main_category, price) of every event in the n largest main categories."""
    top = top_categories(df, n).select("main_category")
    return join_bounded(_category_prices(df), top, "main_category", "left_semi")


def price_weights(df: DataFrame) -> DataFrame:
    """(main_category, price, weight): the events reduced to one row per category and price.

    One pass with partial aggregation; the result grows with the catalogue's
    distinct prices, not with events, and is materialised in the shared folder
    because the quartile, fence and whisker steps all read it.
    """
    shared_dir(df.sparkSession)
    weights = _category_prices(df).groupBy("main_category", "price").agg(F.count(F.lit(1)).alias("weight"))
    return weights.checkpoint(eager=True)


def _top_weights(weights: DataFrame, n: int) -> DataFrame:
    sizes = weights.groupBy("main_category").agg(F.sum("weight").alias("count"))
    top = top_n(sizes, "count", n).select("main_category")
    return join_bounded(weights, top, "main_category", "left_semi")


def _weighted_quartiles(weights: DataFrame) -> DataFrame:
    q = F.percentile("price", QUARTILES, F.col("weight"))
    return (
        weights.groupBy("main_category")
        .agg(q.alias("_q"))
        .select(
            "main_category",
            F.col("_q")[0].alias("q1"),
            F.col("_q")[1].alias("median"),
            F.col("_q")[2].alias("q3"),
        )
    )


def category_median_price(df: DataFrame, n: int = 5) -> DataFrame:
    """Exact median event price of each of the n largest main categories."""
    top = _top_weights(price_weights(df), n)
    return top.groupBy("main_category").agg(
        F.percentile("price", 0.5, F.col("weight")).alias("median_price")
    )


def _with_fences(quartiles: DataFrame, k: float = 1.5) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return quartiles.withColumns(
        {
            "iqr": iqr,
            "lower_fence": F.col("q1") - F.lit(k) * iqr,
            "upper_fence": F.col("q3") + F.lit(k) * iqr,
        }
    )


def category_box_stats(df: DataFrame, n: int = 5) -> DataFrame:
    """Quartiles, IQR, 1.5 IQR fences and whiskers of prices per large main category.

    Quartiles interpolate linearly at position p * (count - 1). A whisker is the
    most extreme price inside its fence, but never inside the box. The events
    are read once, into the (category, price, weight) table.
    """
    weights = _top_weights(price_weights(df), n)
    stats = _with_fences(_weighted_quartiles(weights))
    fenced = join_bounded(weights, stats.select("main_category", "lower_fence", "upper_fence"), "main_category")
    reach = fenced.groupBy("main_category").agg(
        F.min(F.when(F.col("price") >= F.col("lower_fence"), F.col("price"))).alias("_lo"),
        F.max(F.when(F.col("price") <= F.col("upper_fence"), F.col("price"))).alias("_hi"),
    )
    return join_bounded(stats, reach, "main_category").select(
        "main_category",
        "q1",
        "median",
        "q3",
        "iqr",
        "lower_fence",
        "upper_fence",
        F.least(F.col("q1"), F.col("_lo")).alias("lower_whisker"),
        F.greatest(F.col("q3"), F.col("_hi")).alias("upper_whisker"),
    )


def approx_category_quartiles(df: DataFrame, n: int = 5, accuracy: int = 10000) -> DataFrame:
    """Approximate price quartiles per large main category (Greenwald-Khanna sketches).

    Each value is an actual price whose rank is within about n / accuracy of
    the exact rank; memory per category is fixed by ``accuracy``.
    """
    q = F.percentile_approx("price", QUARTILES, accuracy)
    # Sketched for every category, so that the events are read once.
    sketched = _category_prices(df).groupBy("main_category").agg(F.count(F.lit(1)).alias("count"), q.alias("_q"))
    return top_n(sketched, "count", n).select(
        "main_category",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )


def price_outliers(df: DataFrame, k: float = 1.5) -> DataFrame:
    """Events priced strictly outside their main category's fences, with the fences.

    Fences are computed for every main category. Their table has one row per
    category; where Spark does not broadcast it, each category's events are
    spread over several tasks.
    """
    fences = _with_fences(_weighted_quartiles(price_weights(df)), k).select(
        "main_category", "lower_fence", "upper_fence"
    )
    events = df.withColumn("main_category", main_category("categoryCode"))
    joined = join_spread(events, fences, "main_category")
    price = F.col("price").cast("double")
    return joined.where((price < F.col("lower_fence")) | (price > F.col("upper_fence"))).select(
        *df.columns, "main_category", "lower_fence", "upper_fence"
    )


CORRELATION_COLUMNS = ["price", "userId", "productId", "categoryId"]


def correlation_matrix(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, as (col_a, col_b, corr).

    Each pair uses the rows where both values are present. A pair with fewer
    than two such rows, or with a constant column, has a null correlation.
    All pairs come from one aggregation.
    """
    columns = columns or CORRELATION_COLUMNS
    # Widened to double first, so that no difference overflows, then shifted by
    # the minimum: sums over ids near 2e18 would lose their low digits otherwise.
    wide = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    least = wide.agg(*[F.min(c).alias(c) for c in columns])
    values = wide.select(*[(F.col(c) - least.select(c).scalar()).alias(c) for c in columns])
    aggs = []
    for i, a in enumerate(columns):
        for b in columns[i:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa = F.when(both, F.col(a))
            xb = F.when(both, F.col(b))
            sa, sb = F.stddev_samp(xa), F.stddev_samp(xb)
            if a == b:
                corr = F.when((F.count(xa) >= 2) & (sa > 0), F.lit(1.0))
            else:
                raw = F.try_divide(F.covar_samp(xa, xb), sa * sb)
                corr = F.when((F.count(xa) >= 2) & (sa > 0) & (sb > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))
            aggs.append(corr.alias(f"{a}|{b}"))
    pairs = values.agg(*aggs)
    cells = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            key = f"{a}|{b}" if i <= j else f"{b}|{a}"
            cells.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"`{key}`").alias("corr")))
    return pairs.select(F.inline(F.array(*cells)))


def price_density(df: DataFrame, points: int = 200, bw_factor: float = 0.2) -> DataFrame:
    """Gaussian kernel density of prices on an evenly spaced grid.

    Bandwidth h = ``bw_factor`` * sample standard deviation; the grid runs from
    min - 3h to max + 3h, both ends included. Events are first reduced to
    (price, weight), so the kernel is evaluated once per distinct price and grid
    point. The summary numbers are scalar subqueries, computed once and used as
    constants. No rows when h is null or zero.
    """
    shared_dir(df.sparkSession)
    weights = (
        df.select(F.col("price").cast("double").alias("p"))
        .where(F.col("p").isNotNull())
        .groupBy("p")
        .agg(F.count(F.lit(1)).alias("w"))
        .checkpoint(eager=True)
    )
    # Count, mean, sample deviation, min and max from the (price, weight) rows.
    w = F.col("w").cast("double")
    stats = weights.agg(
        F.sum("w").alias("n"),
        (F.sum(w * F.col("p")) / F.sum(w)).alias("mean"),
        F.min("p").alias("lo"),
        F.max("p").alias("hi"),
    )
    n = stats.select("n").scalar()
    spread = weights.agg(
        F.try_divide(F.sum(w * F.pow(F.col("p") - stats.select("mean").scalar(), 2)), F.sum(w) - 1).alias("var")
    )
    h = F.lit(bw_factor) * F.sqrt(spread.select("var").scalar())
    lo = stats.select("lo").scalar()
    hi = stats.select("hi").scalar()
    start = lo - F.lit(3.0) * h
    step = (hi - lo + F.lit(6.0) * h) / F.lit(points - 1)
    grid = weights.where(h > 0).select("p", "w", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("grid_index"))
    x = start + F.col("grid_index") * step
    kernel = F.col("w") * F.exp(F.lit(-0.5) * F.pow((x - F.col("p")) / h, 2))
    norm = n * h * F.lit(math.sqrt(2.0 * math.pi))
    return (
        grid.groupBy("grid_index")
        .agg(F.sum(kernel).alias("_k"))
        .select(
            F.col("grid_index").cast("int").alias("grid_index"),
            (start + F.col("grid_index") * step).alias("x"),
            (F.col("_k") / norm).alias("density"),
        )
        .orderBy("grid_index")
    )
