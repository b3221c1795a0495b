"""Event-type classifier: features, codes, a reproducible split, a multiclass
gradient-boosted tree model, predictions and its accuracy report.

* Features: price, brand code, category-code code and UTC hour of staged events.
* Codes: each text column's distinct values sorted by code point, numbered
  from 0; null gets the next code. Codes are fitted on all rows before the split
  and kept as a table, which is joined to the events.
* Split: a row is a test row when the first eight hex digits of
  md5('<seed>|userId|productId|epoch seconds'), as an unsigned number, modulo
  100 are below the test percentage. It depends only on the row's values, so
  it does not change with partitioning, and equal rows land on the same side.
* Model: boosted trees with one tree per round for all event types
  (``shoplens.plans.boosting``), trained on the training rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import as_percent, event_hour
from shoplens.operators.joins import join_spread
from shoplens.plans import boosting
from shoplens.plans.audit import with_row_index
from shoplens.storage import run_dir, shared_dir

ENCODED = {"eventType": "label", "brand": "brand_idx", "categoryCode": "category_idx"}
FEATURES = ["price", "brand_idx", "category_idx", "hour"]


def event_features(staged: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Price (double), brand, category code, UTC hour and event type of each staged row.

    ``keep`` names further input columns to carry along.
    """
    return staged.select(
        F.col("price").cast("double").alias("price"),
        "brand",
        "categoryCode",
        event_hour("eventTime").alias("hour"),
        "eventType",
        *(keep or []),
    )


def fit_codes(features: DataFrame) -> DataFrame:
    """The code table: ``column``, ``value`` and ``code`` of every distinct non-null value, sorted by code point.

    It is written to the shared folder, so that Spark knows its size when it joins it.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in ENCODED])
    values = features.select(F.inline(pairs)).where("value is not null").distinct()
    numbered = with_row_index(values, ["column", "value"])
    first = numbered.groupBy("column").agg(F.min("row_index").alias("first"))  # one row per encoded column
    codes = numbered.join(F.broadcast(first), "column").select("column", "value", (F.col("row_index") - F.col("first")).cast("int").alias("code"))
    path = run_dir(features.sparkSession, "codes")
    codes.write.parquet(path)
    return features.sparkSession.read.schema("column string, value string, code int").parquet(path)


def label_encode(features: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """Add ``label``, ``brand_idx`` and ``category_idx`` integer codes; null gets the code after the last."""
    codes = fit_codes(features) if codes is None else codes
    encoded = features
    for column, name in ENCODED.items():
        own = codes.where(F.col("column") == column)
        named = own.select(F.col("value").alias(column), F.col("code").alias(name))
        unknown = own.agg(F.count("*").cast("int")).scalar()
        encoded = join_spread(encoded, named, column, "left").withColumn(name, F.coalesce(name, unknown))
    return encoded.select(*features.columns, *ENCODED.values())


def feature_array():
    """[price, brand_idx, category_idx, hour] as doubles; a null or NaN price and a null hour become -1."""
    price = F.when(F.col("price").isNull() | F.isnan("price"), F.lit(-1.0)).otherwise(F.col("price"))
    hour = F.coalesce(F.col("hour").cast("double"), F.lit(-1.0))
    return F.array(price, F.col("brand_idx").cast("double"), F.col("category_idx").cast("double"), hour)


def assemble_features(encoded: DataFrame) -> DataFrame:
    """The feature array and label of each encoded row."""
    return encoded.select(feature_array().alias("features"), "label")


def split_key(seed: int = 42):
    """md5 bucket 0 to 99 of a row: '<seed>|userId|productId|epoch seconds', nulls as empty text."""
    def part(c):
        return F.coalesce(c.cast("string"), F.lit(""))

    text = F.concat(
        F.lit(f"{seed}|"),
        part(F.col("userId")),
        F.lit("|"),
        part(F.col("productId")),
        F.lit("|"),
        part(F.unix_seconds(F.col("eventTime"))),
    )
    head = F.substring(F.md5(text), 1, 8)
    return F.pmod(F.conv(head, 16, 10).cast("bigint"), F.lit(100))


def split_train_test(events: DataFrame, seed: int = 42, test_pct: int = 30) -> DataFrame:
    """Add ``is_test``: a reproducible, value-based split of about test_pct percent."""
    return events.withColumn("is_test", split_key(seed) < F.lit(test_pct))


def _model_input(staged: DataFrame, seed: int) -> DataFrame:
    """Staged rows with split flag and coded features, worked out once in the shared folder."""
    shared_dir(staged.sparkSession)
    with_split = split_train_test(staged, seed)
    features = event_features(with_split, keep=["is_test", "userId", "productId", "eventTime"])
    return label_encode(features).drop("brand", "categoryCode").checkpoint()


def _fit(rows: DataFrame, rounds: int) -> boosting.BoostedTrees | None:
    return boosting.fit(rows.where("not is_test"), FEATURES, "eventType", rounds)


def likeliest(model: boosting.BoostedTrees, rows: DataFrame, name: str = "prediction") -> DataFrame:
    """The rows with the class of the highest chance; of equal chances the first in text order."""
    place = F.array_position("_chances", F.array_max("_chances")).cast("int")
    scored = model.chances(rows, "_chances")
    return scored.withColumn(name, F.get(F.array(*map(F.lit, model.classes)), place - 1)).drop("_chances")


def predict_event_type(staged: DataFrame, seed: int = 42, rounds: int = 8) -> DataFrame:
    """Predicted event type of each test row, beside its true type.

    Codes are fitted on all rows; the model sees only training rows with a known
    type. Without any of those the prediction is null.
    """
    rows = _model_input(staged, seed)
    model, test = _fit(rows, rounds), rows.where("is_test")
    scored = likeliest(model, test) if model else test.withColumn("prediction", F.lit(None).cast("string"))
    return scored.select("userId", "productId", "eventTime", "eventType", "prediction")


def classification_accuracy(predictions: DataFrame) -> DataFrame:
    """Test rows, accuracy and majority-class share, as percentages to two decimals (half to even)."""
    per_type = predictions.groupBy("eventType").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("prediction") == F.col("eventType")).alias("hits"),
    )
    totals = per_type.agg(
        F.sum("n").alias("test_rows"),
        F.sum("hits").alias("hits"),
        F.max(F.when(F.col("eventType").isNotNull(), F.col("n"))).alias("majority"),
    )
    return totals.select(
        F.coalesce(F.col("test_rows"), F.lit(0)).cast("bigint").alias("test_rows"),
        as_percent(F.try_divide("hits", "test_rows"), 2, half_even=True).alias("accuracy_pct"),
        as_percent(F.try_divide("majority", "test_rows"), 2, half_even=True).alias("majority_pct"),
    )


def majority_class_share(staged: DataFrame, seed: int = 42, test_pct: int = 30) -> DataFrame:
    """Among test rows: their number, the most frequent event type and its percentage (unrounded)."""
    test = split_train_test(staged, seed, test_pct).where(F.col("is_test"))
    per_type = test.groupBy("eventType").agg(F.count(F.lit(1)).alias("n"))
    # Most rows first, then the smallest type by code point; a null type never wins.
    known = F.col("eventType").isNotNull()
    rank = F.when(known, F.struct(-F.col("n"), F.col("eventType")))
    totals = per_type.agg(
        F.sum("n").alias("test_rows"),
        F.min_by(F.when(known, F.struct("eventType", "n")), rank).alias("_top"),
    )
    return totals.select(
        F.coalesce(F.col("test_rows"), F.lit(0)).cast("bigint").alias("test_rows"),
        F.col("_top.eventType").alias("majority_label"),
        F.try_divide(F.col("_top.n") * F.lit(100.0), F.col("test_rows")).alias("majority_pct"),
    )


def event_classifier_job(staged: DataFrame, seed: int = 42, rounds: int = 8) -> DataFrame:
    """The whole training job: features, codes, split, model, predictions and accuracy report."""
    return classification_accuracy(predict_event_type(staged, seed, rounds))


def train_event_classifier(staged: DataFrame, seed: int = 42, rounds: int = 8) -> DataFrame:
    """Fit the model on the training rows and describe it: one row per event type that it knows,
    with its code, training rows, the model's number of trees and each feature's share of what its splits gained."""
    rows = _model_input(staged, seed)
    model = _fit(rows, rounds)
    known = rows.where("not is_test").groupBy(F.col("eventType").alias("event_type"), "label").agg(F.count("*").alias("train_rows"))
    if model is None:
        return known.where("false").select("*", F.lit(0).alias("trees"), F.create_map().cast("map<string,double>").alias("importance"))
    importance = F.create_map(*[F.lit(x) for pair in model.importance().items() for x in pair])
    return known.where(F.col("event_type").isin(model.classes)).select(
        "*", F.lit(len(model.trees)).alias("trees"), importance.alias("importance")
    )
