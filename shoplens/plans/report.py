"""The behaviour report: every profile, ranking, distribution and chart-data
result of one run, computed from one stored clean table and kept as tables.

The clean table is written once (its deduplication shuffle runs once) and
every result reads the stored, typed Parquet rows, so the scans get column
pruning and pushed-down filters. Each result is kept under
``<folder>/<result name>``; the returned index lists them with their row counts.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import distributions, profile, rankings, sessions
from shoplens.plans import clean_table

# Results of the report, by name, each computed from the clean table.
REPORT_RESULTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "missing_counts": profile.missing_counts,
    "distinct_counts": profile.distinct_counts,
    "record_count": profile.record_count,
    "event_type_counts": profile.event_type_counts,
    "price_summary": profile.price_summary,
    "hourly_activity": profile.hourly_activity,
    "hourly_type_counts": profile.hourly_type_counts,
    "daily_event_counts": profile.daily_event_counts,
    "price_band_counts": profile.price_band_counts,
    "category_price_bands": profile.category_price_bands,
    "top_viewed_products": rankings.top_viewed_products,
    "most_expensive_events": rankings.most_expensive_events,
    "top_users": rankings.top_users,
    "top_viewed_brands": rankings.top_viewed_brands,
    "top_brands_by_avg_price": rankings.top_brands_by_avg_price,
    "top_brands": rankings.top_brands,
    "top_categories": rankings.top_categories,
    "category_share": rankings.category_share,
    "brand_summary": rankings.brand_summary,
    "brand_revenue": rankings.brand_revenue,
    "top_products_per_category": rankings.top_products_per_category,
    "category_median_price": distributions.category_median_price,
    "category_box_stats": distributions.category_box_stats,
    "correlation_matrix": distributions.correlation_matrix,
    "price_density": distributions.price_density,
    "conversion_funnel": sessions.conversion_funnel,
    "category_conversion": sessions.category_conversion,
    "session_summary": sessions.session_summary,
    "price_outliers": distributions.price_outliers,
}

# Results that describe the raw export itself.
RAW_RESULTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "raw_missing_counts": profile.missing_counts,
    "cleaning_stage_counts": profile.cleaning_stage_counts,
}


def write_behavior_report(spark: SparkSession, raw: DataFrame, folder: str, parallel_jobs: int = 4) -> DataFrame:
    """Clean ``raw`` into ``<folder>/clean_events``, keep every report result beside it,
    and return the index (result, rows, path)."""
    clean_path = os.path.join(folder, "clean_events")
    clean_table.write_clean_table(raw, clean_path)
    clean = clean_table.read_clean_table(spark, clean_path)

    def keep(item):
        name, build = item
        path = os.path.join(folder, name)
        build(raw if name in RAW_RESULTS else clean).write.mode("overwrite").parquet(path)
        return name, spark.read.parquet(path).count(), path

    # The results are independent jobs over the same stored table; submitting
    # a few at once keeps the cluster busy while small jobs finish.
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        index = list(pool.map(keep, [*REPORT_RESULTS.items(), *RAW_RESULTS.items()]))
    clean_rows = clean.count()
    index.insert(0, ("clean_events", clean_rows, clean_path))
    return spark.createDataFrame(index, "result string, rows bigint, path string")
