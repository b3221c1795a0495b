"""Jobs over a folder of event tables, one function per question.

Each function takes the session and the folder holding the Parquet tables
(``shop_events``, ``late_events``, ``event_export``, ``job_runs``) and returns
the answer as a DataFrame. Analyses of the clean table start from the raw
export and clean it on the way (one shuffle for the deduplication); a team
that runs many of them stores the clean table once with
``clean_raw_events`` and points the operators at it.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession

from shoplens.operators import cleaning, distributions, profile, rankings, sessions
from shoplens.sources import read_event_export, read_shop_events


def staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.stage_events(read_shop_events(spark, data_dir))


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_raw(read_shop_events(spark, data_dir))


def clean_events_once(spark: SparkSession, data_dir: str, *columns: str | Column) -> DataFrame:
    """The given columns (default: all) of the clean events, materialised once in the shared folder, for operators that
    read their input more than once: the deduplication shuffle then runs once,
    and the lineage is cut."""
    from shoplens.storage import shared_dir

    shared_dir(spark)
    raw = read_shop_events(spark, data_dir)
    events = cleaning.clean_columns(raw, list(columns)) if columns else cleaning.clean_raw(raw)
    return events.checkpoint(eager=True)


def _filled_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.fill_defaults(staged_events(spark, data_dir))


# Staging and cleaning steps.

def stage_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw shop events to staged events."""
    return staged_events(spark, data_dir)


def drop_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw shop events that carry time, type, product and user."""
    return cleaning.drop_missing_keys(read_shop_events(spark, data_dir))


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw shop events with typed columns, names unchanged."""
    return cleaning.cast_columns(read_shop_events(spark, data_dir))


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw shop events with camelCase names."""
    return cleaning.rename_columns(read_shop_events(spark, data_dir))


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows of the text export."""
    return cleaning.drop_duplicate_rows(read_event_export(spark, data_dir))


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text export with missing brand, category, price and user filled."""
    return cleaning.fill_defaults(read_event_export(spark, data_dir))


def filter_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled staged events that pass the validity test (repeats kept)."""
    return cleaning.filter_valid_events(_filled_staged(spark, data_dir))


def clean_staged_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text export cleaned into typed clean events."""
    return cleaning.clean_staged_text(read_event_export(spark, data_dir))


def filter_event_type(spark: SparkSession, data_dir: str, event_type: str = "view") -> DataFrame:
    """Clean events of one type."""
    return rankings.filter_event_type(clean_events(spark, data_dir), event_type)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """A few clean events."""
    return rankings.preview_rows(clean_events(spark, data_dir), n)


def sort_rows(spark: SparkSession, data_dir: str, column: str = "price", ascending: bool = False) -> DataFrame:
    """All clean events in a full, deterministic order."""
    return rankings.sort_rows(clean_events(spark, data_dir), column, ascending)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """An example projection: product, brand, main category, price in cents and UTC hour."""
    from pyspark.sql import functions as F

    from shoplens.functions import event_hour, main_category

    return rankings.project_columns(
        clean_events(spark, data_dir),
        columns=["eventTime", "productId", "brand", "categoryCode", "price"],
        derived={
            "main_category": main_category("categoryCode"),
            "price_cents": F.round(F.col("price").cast("double") * 100).cast("bigint"),
            "hour": event_hour("eventTime"),
        },
        renamed={"productId": "product", "eventTime": "time"},
    )


# Profiles.

def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_counts(clean_events(spark, data_dir))


def raw_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_counts(read_shop_events(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_counts(clean_events(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_distinct_counts(clean_events(spark, data_dir))


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.record_count(clean_events(spark, data_dir))


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.event_type_counts(clean_events(spark, data_dir))


def price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.price_summary(clean_events(spark, data_dir))


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.hourly_activity(clean_events(spark, data_dir))


def hourly_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.hourly_type_counts(clean_events(spark, data_dir))


def daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.daily_event_counts(clean_events(spark, data_dir))


def approx_hourly_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_hourly_users(clean_events(spark, data_dir))


def price_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.price_band_counts(clean_events(spark, data_dir))


def category_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.category_price_bands(clean_events(spark, data_dir))


def cleaning_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.cleaning_stage_counts(read_shop_events(spark, data_dir))


# Rankings and shares.

def top_viewed_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return rankings.top_viewed_products(clean_events(spark, data_dir), n)


def most_expensive_events(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return rankings.most_expensive_events(clean_events(spark, data_dir), n)


def top_users(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return rankings.top_users(clean_events(spark, data_dir), n)


def top_viewed_brands(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return rankings.top_viewed_brands(clean_events(spark, data_dir), n)


def top_brands_by_avg_price(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return rankings.top_brands_by_avg_price(clean_events(spark, data_dir), n)


def top_brands(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return rankings.top_brands(clean_events(spark, data_dir), n)


def top_categories(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return rankings.top_categories(clean_events(spark, data_dir), n)


def brand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.brand_share(clean_events(spark, data_dir))


def category_share(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return rankings.category_share(clean_events(spark, data_dir), n)


def brand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.brand_summary(clean_events(spark, data_dir))


def brand_revenue(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return rankings.brand_revenue(clean_events(spark, data_dir), n)


def top_products_per_category(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return rankings.top_products_per_category(clean_events(spark, data_dir), k)


# Distributions.

def top_category_prices(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return distributions.top_category_prices(clean_events_once(spark, data_dir, "categoryCode", "price"), n)


def category_median_price(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return distributions.category_median_price(clean_events(spark, data_dir), n)


def category_box_stats(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return distributions.category_box_stats(clean_events(spark, data_dir), n)


def approx_category_quartiles(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return distributions.approx_category_quartiles(clean_events(spark, data_dir), n)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.price_outliers(clean_events_once(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.correlation_matrix(clean_events_once(spark, data_dir, *distributions.CORRELATION_COLUMNS))


def price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.price_density(clean_events(spark, data_dir))


# Sessions.

def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.conversion_funnel(clean_events_once(spark, data_dir, "userSession", "eventType", "eventTime"))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_summary(clean_events(spark, data_dir))


def category_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.category_conversion(clean_events(spark, data_dir))


# Audit log queries.

def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from shoplens.plans import audit
    from shoplens.sources import read_job_runs

    return audit.run_summary(read_job_runs(spark, data_dir))


def resume_unfinished_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    from shoplens.plans import audit
    from shoplens.sources import read_job_runs

    return audit.resume_unfinished_jobs(read_job_runs(spark, data_dir))


def job_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    from shoplens.plans import audit
    from shoplens.sources import read_job_runs

    return audit.job_run_stats(read_job_runs(spark, data_dir))


# Classifier.

def event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    from shoplens.plans import classifier

    return classifier.event_features(staged_events(spark, data_dir))


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    from shoplens.plans import classifier

    return classifier.label_encode(classifier.event_features(staged_events(spark, data_dir)))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    from shoplens.plans import classifier

    features = classifier.event_features(staged_events(spark, data_dir))
    return classifier.assemble_features(classifier.label_encode(features))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    from shoplens.plans import classifier

    return classifier.split_train_test(staged_events(spark, data_dir))


def majority_class_share(spark: SparkSession, data_dir: str) -> DataFrame:
    from shoplens.plans import classifier

    return classifier.majority_class_share(staged_events(spark, data_dir))


def predict_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    from shoplens.plans import classifier

    return classifier.predict_event_type(staged_events(spark, data_dir))


def classification_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    from shoplens.plans import classifier

    return classifier.classification_accuracy(classifier.predict_event_type(staged_events(spark, data_dir)))


def event_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from shoplens.plans import classifier

    return classifier.event_classifier_job(stage_raw_events(spark, data_dir))


def train_event_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted model described per event type: code, trees, training rows of that type."""
    from shoplens.plans import classifier

    return classifier.train_event_classifier(staged_events(spark, data_dir))


# Jobs that write tables under the session's shared folder (see shoplens.storage).

def clean_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw export into a stored clean table and return the stored rows."""
    from shoplens.plans import clean_table
    from shoplens.storage import run_dir

    path = run_dir(spark, "clean_events")
    clean_table.write_clean_table(read_shop_events(spark, data_dir), path)
    return clean_table.read_clean_table(spark, path)


def merge_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean table of the main export, merge the late delivery into it, return the table."""
    from shoplens.plans import clean_table
    from shoplens.sources import read_late_events
    from shoplens.storage import run_dir

    path = run_dir(spark, "clean_events")
    clean_table.write_clean_table(read_shop_events(spark, data_dir), path)
    clean_table.merge_events(spark, read_late_events(spark, data_dir), path)
    return clean_table.read_clean_table(spark, path)


OWN_FILLS = {"brand": "unknown", "categoryCode": "unknown", "price": 0.0, "userId": -1}


def merge_with_own_fills(spark: SparkSession, data_dir: str, fills: dict | None = None) -> DataFrame:
    """Store a clean table with other fill values, merge the late delivery into it, return the table."""
    from shoplens.plans import clean_table
    from shoplens.sources import read_late_events
    from shoplens.storage import run_dir

    path = run_dir(spark, "clean_events")
    clean_table.write_clean_table(read_shop_events(spark, data_dir), path, defaults=fills or OWN_FILLS)
    clean_table.merge_events(spark, read_late_events(spark, data_dir), path)
    return clean_table.read_clean_table(spark, path)


def _merged_summaries(spark: SparkSession, data_dir: str) -> str:
    """Store the clean table with daily summaries, merge the late delivery into both, return the summaries' folder."""
    from shoplens.plans import clean_table, summaries
    from shoplens.sources import read_late_events
    from shoplens.storage import run_dir

    path, folder = run_dir(spark, "clean_events"), run_dir(spark, "summaries")
    clean_table.write_clean_table(read_shop_events(spark, data_dir), path)
    summaries.refresh_summaries(spark, path, folder)
    summaries.merge_delivery(spark, read_late_events(spark, data_dir), path, folder)
    return folder


def stored_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price quartiles per main category after a merge, from daily sketches instead of events."""
    from shoplens.plans import summaries

    return summaries.price_quartiles(spark, _merged_summaries(spark, data_dir))


def stored_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conversion funnel after a merge, from daily session summaries instead of events."""
    from shoplens.plans import summaries

    return summaries.stored_funnel(spark, _merged_summaries(spark, data_dir))


def export_staged_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staged events as one CSV file and return the rows read back from it."""
    from shoplens.plans import exports
    from shoplens.storage import run_dir

    return exports.export_staged_csv(spark, staged_events(spark, data_dir), run_dir(spark, "staged_csv"))


def export_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean events as one CSV file and return the rows read back from it."""
    from shoplens.plans import exports
    from shoplens.storage import run_dir

    return exports.export_clean_csv(spark, clean_events(spark, data_dir), run_dir(spark, "clean_csv"))


def quarantine_rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events cleaning rejects, with their reason, to a quarantine table; return it."""
    from shoplens.schema import EVENT_COLUMNS
    from shoplens.storage import run_dir

    path = run_dir(spark, "quarantine")
    cleaning.rejected_events(read_shop_events(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*EVENT_COLUMNS, "reason")


def audited_job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run top brands, record count and the clean export under audit; return the appended log rows."""
    from shoplens.plans import audit
    from shoplens.sources.csv import read_csv_text, write_csv_file
    from shoplens.storage import run_dir

    audit_path = run_dir(spark, "audit_log")

    def brands() -> int:
        return len(top_brands(spark, data_dir).collect())

    def count() -> int:
        return len(record_count(spark, data_dir).collect())

    def export() -> int:
        path = run_dir(spark, "clean_csv")
        write_csv_file(clean_events(spark, data_dir), path)
        return read_csv_text(spark, path).count()

    for name, job in (("top_brands", brands), ("record_count", count), ("export_clean_csv", export)):
        audit.audited_run(spark, name, job, audit_path)
    return spark.read.parquet(audit_path)


def behavior_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the whole behaviour report from the raw export; returns its index of results."""
    from shoplens.plans import report
    from shoplens.storage import run_dir

    return report.write_behavior_report(spark, read_shop_events(spark, data_dir), run_dir(spark, "behavior_report"))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.cart_abandonment(clean_events(spark, data_dir))


def repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.repeat_buyers(clean_events(spark, data_dir))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.price_changes(clean_events(spark, data_dir))


def brand_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.brand_daily_trend(clean_events(spark, data_dir))


def late_delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day of the late delivery: rows, re-sent rows, new rows, new valid rows."""
    from shoplens.plans import clean_table
    from shoplens.sources import read_late_events

    return clean_table.late_delivery_profile(spark, read_shop_events(spark, data_dir), read_late_events(spark, data_dir))


def late_arrival_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late delivery rows per whole hour before the main export's last event, with the running share."""
    from shoplens.plans import clean_table
    from shoplens.sources import read_late_events

    return clean_table.late_arrival_hours(read_shop_events(spark, data_dir), read_late_events(spark, data_dir))


# Customers and the product catalogue.

def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    from shoplens.plans import customers

    return customers.customer_segments(clean_events(spark, data_dir))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    from shoplens.plans import customers

    return customers.user_retention(clean_events(spark, data_dir))


def purchase_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    from shoplens.plans import customers

    columns = ["userId", "productId", "userSession", "eventType", "eventTime"]
    return customers.purchase_journeys(clean_events_once(spark, data_dir, *columns))


def related_products(spark: SparkSession, data_dir: str) -> DataFrame:
    from shoplens.plans import recommendations

    return recommendations.related_products(clean_events_once(spark, data_dir, recommendations.session_hash(), "productId"))


def user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    from shoplens.plans import recommendations

    columns = ["userId", recommendations.session_hash(), "productId"]
    return recommendations.user_recommendations(clean_events_once(spark, data_dir, *columns))


def predict_cart_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the predictions and, beside them, their error against a constant guess; return the predictions."""
    from shoplens.plans import recommendations
    from shoplens.storage import run_dir

    events = clean_events_once(spark, data_dir, "userSession", "eventTime", "eventType", "productId", "price")
    path = run_dir(spark, "predict_cart_purchase")
    recommendations.predict_cart_purchase(events).write.parquet(f"{path}/predictions")
    predictions = spark.read.parquet(f"{path}/predictions")
    recommendations.purchase_prediction_error(events, predictions).write.parquet(f"{path}/error")
    return predictions


def forecast_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a forecast of each main category's purchases for the seven days after the data, one for the last
    seven days and its error against a simple guess; return the one for the last seven days."""
    from shoplens.plans import demand
    from shoplens.storage import run_dir

    daily = demand.daily_purchases(clean_events(spark, data_dir))
    path = run_dir(spark, "forecast_category_demand")
    demand.forecast_last_week(daily).write.parquet(f"{path}/last_week")
    forecasts = spark.read.parquet(f"{path}/last_week")
    demand.forecast_error(daily, forecasts).write.parquet(f"{path}/error")
    if last := demand.last_day(daily):
        demand.forecast_week(daily, last + timedelta(days=1)).write.parquet(f"{path}/next_week")
    return forecasts


def predict_product_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the predicted prices of held-out products and, beside them, their error; return the predictions."""
    from shoplens.plans import product_prices
    from shoplens.storage import run_dir

    path = run_dir(spark, "predict_product_price")
    product_prices.predict_product_price(clean_events(spark, data_dir)).write.parquet(f"{path}/predictions")
    predictions = spark.read.parquet(f"{path}/predictions")
    product_prices.price_prediction_error(predictions).write.parquet(f"{path}/error")
    return predictions


def predict_session_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the predictions and, beside them, their error against constant shares; return the predictions."""
    from shoplens.plans import session_events
    from shoplens.storage import run_dir

    events = clean_events_once(spark, data_dir, "userSession", "eventTime", "eventType", "productId", "price")
    path = run_dir(spark, "predict_session_event")
    session_events.predict_session_event(events).write.parquet(f"{path}/predictions")
    predictions = spark.read.parquet(f"{path}/predictions")
    session_events.prediction_error(events, predictions).write.parquet(f"{path}/error")
    return predictions


def enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean events enriched from the product catalogue as a table and return it."""
    from shoplens.plans import catalogue
    from shoplens.sources import read_products
    from shoplens.storage import run_dir

    path = run_dir(spark, "enriched_events")
    catalogue.enrich_events(read_shop_events(spark, data_dir), read_products(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def discount_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    from shoplens.plans import catalogue
    from shoplens.sources import read_products

    events = catalogue.enrich_events(read_shop_events(spark, data_dir), read_products(spark, data_dir))
    return catalogue.discount_effect(events)


def fill_value_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    from shoplens.plans import catalogue

    return catalogue.fill_value_effect(read_shop_events(spark, data_dir))


def slow_job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    from shoplens.plans import audit
    from shoplens.sources import read_job_runs

    return audit.slow_job_runs(read_job_runs(spark, data_dir))


def simultaneous_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    from shoplens.plans import customers

    return customers.simultaneous_sessions(clean_events(spark, data_dir))


def catalogue_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    from shoplens.plans import catalogue
    from shoplens.sources import read_products

    return catalogue.catalogue_audit(clean_events(spark, data_dir), read_products(spark, data_dir))


def infer_missing_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean events with inferred categories and brands as a table and return it."""
    from shoplens.plans import catalogue
    from shoplens.storage import run_dir

    path = run_dir(spark, "completed_events")
    unfilled = catalogue.unfilled_events(read_shop_events(spark, data_dir)).checkpoint()
    catalogue.infer_missing_attributes(unfilled).write.parquet(path)
    return spark.read.parquet(path)
