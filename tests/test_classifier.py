"""The event-type classifier: codes, split and a planted signal."""

import datetime as dt

from pyspark.sql import functions as F

from shoplens.plans import boosting, classifier
from shoplens.schema import STAGED_SCHEMA


def _staged(spark, n=1500):
    # Made-up staged events whose type follows the price: cheap items are
    # bought, mid-priced ones carted, the rest only viewed.
    rows = []
    base = dt.datetime(2021, 10, 1)
    for i in range(n):
        price = float((i * 37) % 1000 + 1)
        kind = "purchase" if price < 150 else ("cart" if price < 300 else "view")
        p = None if i % 97 == 0 else price
        rows.append((base + dt.timedelta(minutes=i), kind, 1000 + i % 50, 1, f"cat.{i % 7}",
                     f"brand{i % 32:02d}", p, 500 + i, f"s{i % 300}"))
    return spark.createDataFrame(rows, STAGED_SCHEMA)


def test_codes_follow_code_point_order(spark):
    feats = spark.createDataFrame(
        [(1.0, "alpha", "x", 1, "view"), (2.0, "Zeta", None, 2, "cart"), (3.0, None, "a", None, "view")],
        "price double, brand string, categoryCode string, hour int, eventType string",
    )
    out = {r.price: (r.label, r.brand_idx, r.category_idx) for r in classifier.label_encode(feats).collect()}
    assert out == {1.0: (1, 1, 1), 2.0: (0, 0, 2), 3.0: (1, 2, 0)}


def test_split_is_stable_and_partition_free(spark):
    staged = _staged(spark, 600)
    a = {tuple(r) for r in classifier.split_train_test(staged).select("userId", "is_test").collect()}
    b = {tuple(r) for r in classifier.split_train_test(staged.repartition(5)).select("userId", "is_test").collect()}
    assert a == b
    share = sum(1 for _, t in a if t) / len(a)
    assert 0.2 < share < 0.4


def test_model_learns_planted_signal(spark):
    staged = _staged(spark)
    report = classifier.event_classifier_job(staged, rounds=5).first()
    majority = classifier.majority_class_share(staged).first()
    assert report.test_rows == majority.test_rows
    assert report.majority_pct == round(majority.majority_pct, 2)
    assert report.accuracy_pct > report.majority_pct + 10


def test_predictions_are_known_types(spark):
    staged = _staged(spark, 800)
    preds = classifier.predict_event_type(staged, rounds=3)
    seen = {r[0] for r in preds.select("prediction").distinct().collect()}
    assert seen <= {"view", "cart", "purchase"}
    assert preds.count() == classifier.split_train_test(staged).where(F.col("is_test")).count()


def test_codes_of_hot_and_clashing_values(spark):
    # One brand has most rows; types and brands share texts, and a brand is null.
    rows = [(1.0, "b" if i % 9 else None if i % 2 else f"x{i}", "view", i % 24, "view" if i % 3 else "b") for i in range(400)]
    feats = spark.createDataFrame(rows, "price double, brand string, categoryCode string, hour int, eventType string")
    brands = sorted({r[1] for r in rows if r[1]})
    found = classifier.label_encode(feats).collect()
    assert len(found) == 400 and {r.label for r in found if r.eventType == "b"} == {0}
    assert all(r.brand_idx == (brands.index(r.brand) if r.brand else len(brands)) and r.category_idx == 0 for r in found)


def test_description_of_the_model(spark):
    staged = _staged(spark)
    train = classifier.split_train_test(staged).where("not is_test")
    found = {r.event_type: r for r in classifier.train_event_classifier(staged, rounds=4).collect()}
    assert {k: r.train_rows for k, r in found.items()} == {r[0]: r[1] for r in train.groupBy("eventType").count().collect()}
    assert [found[k].label for k in ("cart", "purchase", "view")] == [0, 1, 2]
    assert all(r.trees == 4 and r.importance["price"] > 0.9 and abs(sum(r.importance.values()) - 1) < 1e-9 for r in found.values())
    assert classifier.train_event_classifier(staged.limit(0)).count() == 0


def test_boosting_beats_one_tree_ensemble_per_class(spark):
    from pyspark.ml.classification import GBTClassifier, OneVsRest
    from pyspark.ml.functions import array_to_vector

    # Made-up rows whose class depends on two features together; the third is noise.
    def kind(a, b):
        return "ab"[b > 50] if a > 60 else "c" if (a > 30) == (b > 30) else "a"

    rows = [(float(i * 37 % 101), float(i * 53 % 97), float(i % 7), kind(i * 37 % 101, i * 53 % 97)) for i in range(3000)]
    df = spark.createDataFrame(rows, "a double, b double, c double, kind string").withColumn("code", (F.ascii("kind") - 97).cast("double"))
    train, test = df.where("c < 5"), df.where("c >= 5").persist()
    model = boosting.fit(train, ["a", "b", "c"], "kind", rounds=6)
    own = classifier.likeliest(model, test).agg(F.avg((F.col("prediction") == F.col("kind")).cast("double"))).first()[0]
    vector = array_to_vector(F.array("a", "b", "c"))
    trees = OneVsRest(classifier=GBTClassifier(maxIter=6, maxDepth=3, seed=1), labelCol="code")
    other = trees.fit(train.withColumn("features", vector)).transform(test.withColumn("features", vector))
    assert own > 0.95 and own >= other.agg(F.avg((F.col("prediction") == F.col("code")).cast("double"))).first()[0]
    sums = model.chances(test).select(F.aggregate("chances", F.lit(0.0), lambda t, x: t + x).alias("total"))
    assert sums.where("abs(total - 1) > 1e-9").isEmpty()


def test_missing_features_and_single_classes(spark):
    rows = [(None if i % 2 else float("nan") if i % 3 else 5.0, "low" if i % 2 else "high") for i in range(300)] + [(1.0, None)]
    df = spark.createDataFrame(rows, "x double, kind string")
    assert {r.prediction for r in classifier.likeliest(boosting.fit(df, ["x"], "kind", rounds=3), df.where("x = 5")).collect()} == {"high"}
    one = boosting.fit(df.where("kind = 'low'"), ["x"], "kind")
    assert one.classes == ["low"] and one.chances(df).first().chances == [1.0]
    assert boosting.fit(df.where("kind is null"), ["x"], "kind") is None
