"""Distribution operators against NumPy on small inputs, and their laws."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.operators import distributions
from shoplens.plans import jobs
from shoplens.schema import CLEAN_SCHEMA


def _clean_rows(spark, prices, category="tools.x", ids=None):
    rows = []
    for i, p in enumerate(prices):
        rows.append((None, "view", 100 + i, ids[i] if ids else 7, category, "b", float(p), 1 + i, "s"))
    return spark.createDataFrame(rows, CLEAN_SCHEMA)


def test_box_stats_example(spark):
    df = _clean_rows(spark, [1, 2, 3, 4, 100])
    r = distributions.category_box_stats(df).first()
    assert (r.q1, r.median, r.q3) == (2.0, 3.0, 4.0)
    assert (r.lower_fence, r.upper_fence) == (-1.0, 7.0)
    assert (r.lower_whisker, r.upper_whisker) == (1.0, 4.0)
    out = distributions.price_outliers(df).collect()
    assert [o.price for o in out] == [100.0]


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    prices = np.round(rng.lognormal(5, 1, 501), 2).astype(np.float32).astype(np.float64)
    df = _clean_rows(spark, prices)
    r = distributions.category_box_stats(df).first()
    q1, med, q3 = np.percentile(prices, [25, 50, 75])
    assert r.q1 == pytest.approx(q1) and r.median == pytest.approx(med) and r.q3 == pytest.approx(q3)
    approx = distributions.approx_category_quartiles(df).first()
    ranks = np.sort(prices)
    for value, p in ((approx.q1, 0.25), (approx.median, 0.5), (approx.q3, 0.75)):
        rank = np.searchsorted(ranks, value)
        assert abs(rank - p * len(prices)) <= 0.01 * len(prices) + 1


def test_density_matches_numpy_and_integrates(spark):
    prices = np.array([10.0, 12.0, 12.0, 30.0, 55.5, 80.0], dtype=np.float32).astype(np.float64)
    df = _clean_rows(spark, prices)
    rows = distributions.price_density(df).collect()
    assert len(rows) == 200
    h = 0.2 * prices.std(ddof=1)
    xs = np.linspace(prices.min() - 3 * h, prices.max() + 3 * h, 200)
    expected = np.exp(-0.5 * ((xs[:, None] - prices[None, :]) / h) ** 2).mean(axis=1) / (h * math.sqrt(2 * math.pi))
    assert np.allclose([r.x for r in rows], xs)
    assert np.allclose([r.density for r in rows], expected, rtol=1e-9)
    assert sum(r.density for r in rows) * (xs[1] - xs[0]) == pytest.approx(1.0, abs=0.02)


def test_constant_price_has_no_density_and_null_correlation(spark):
    df = _clean_rows(spark, [5, 5, 5])
    assert distributions.price_density(df).count() == 0
    corr = {(r.col_a, r.col_b): r.corr for r in distributions.correlation_matrix(df).collect()}
    assert corr[("price", "price")] is None and corr[("price", "userId")] is None
    assert corr[("userId", "productId")] == pytest.approx(1.0)


def test_correlation_of_large_ids_is_that_of_their_doubles(spark):
    ids = [2053013635643049178 + k * 1_000_003_000_007 for k in (0, 5, 2, 9, 4, 4)]
    prices = [5, 9, 6, 20, 7, 8]
    df = _clean_rows(spark, prices, ids=ids)
    corr = {(r.col_a, r.col_b): r.corr for r in distributions.correlation_matrix(df).collect()}
    offsets = np.array([float(i) - float(ids[0]) for i in ids])
    expected = np.corrcoef(np.array(prices, dtype=np.float64), offsets)[0, 1]
    assert corr[("price", "categoryId")] == pytest.approx(expected, rel=1e-9)
    assert corr[("price", "categoryId")] == corr[("categoryId", "price")]


def test_laws_on_real_tables(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    total = jobs.record_count(spark, data_dir).first()["count"]
    for counts in (jobs.hourly_activity, jobs.price_band_counts, jobs.event_type_counts, jobs.category_price_bands):
        assert counts(spark, data_dir).agg(F.sum("count")).first()[0] == total
    shares = jobs.brand_share(spark, data_dir).agg(F.sum("pct")).first()[0]
    assert shares == pytest.approx(100.0)
    for r in jobs.category_box_stats(spark, data_dir).collect():
        assert r.lower_whisker <= r.q1 <= r.median <= r.q3 <= r.upper_whisker
    corr = {(r.col_a, r.col_b): r.corr for r in jobs.correlation_matrix(spark, data_dir).collect()}
    for (a, b), v in corr.items():
        assert v == corr[(b, a)]
        assert v is None or -1.0 <= v <= 1.0


def test_outliers_of_a_category_are_found_in_several_tasks(spark):
    # One category has nearly all events; its fences reach all of them without being broadcast.
    prices = [10.0 + i % 5 for i in range(900)] + [500.0 + i for i in range(20)]
    df = _clean_rows(spark, prices).unionByName(_clean_rows(spark, [1, 2, 3, 4, 100], category=None))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = distributions.price_outliers(df.withColumn("categoryCode", F.coalesce("categoryCode", F.lit("toys.y"))))
        rows = found.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted((r.main_category, r.price) for r in rows) == [("tools", 500.0 + i) for i in range(20)] + [("toys", 100.0)]
    assert {(r.lower_fence, r.upper_fence) for r in rows if r.main_category == "toys"} == {(-1.0, 7.0)}
