"""Known answers on small inputs for the feature, window and split operators."""

import math

import numpy as np
from pyspark.sql import functions as F

from clientele import settings
from clientele.operators import centers, features, naming, quality, regression, scaling
from clientele.operators import transactions as tx
from tests.fixtures import F1_FEATURES, F1_TRAINING, f1_transactions
from tests.helpers import assert_same_rows


def test_customer_features_fixture(spark):
    got = features.customer_features(f1_transactions(spark), settings.AS_OF)
    assert_same_rows(got.collect(), F1_FEATURES, label="features")


def test_ltv_training_set_fixture(spark):
    got = features.ltv_training_set(
        f1_transactions(spark), settings.CUTOFF, settings.TARGET_END
    )
    assert_same_rows(got.collect(), F1_TRAINING, label="training set")


def test_history_features_ignore_target_window_changes(spark):
    lines = f1_transactions(spark)
    before = features.history_features(lines, settings.CUTOFF).collect()
    changed = lines.withColumn(
        "price",
        F.when(F.col("date") > F.lit(settings.CUTOFF), F.col("price") * 7).otherwise(
            F.col("price")
        ),
    )
    after = features.history_features(changed, settings.CUTOFF).collect()
    assert_same_rows(after, before, label="history")


def test_rfm_for_all_customers_marks_inactive(spark):
    rfm = features.rfm(f1_transactions(spark), settings.AS_OF)
    customers = spark.createDataFrame([(str(i),) for i in range(1, 7)], "customer_id string")
    got = features.rfm_for_customers(customers, rfm)
    rows = {r["customer_id"]: tuple(r) for r in got.collect()}
    assert rows["6"] == ("6", -1, 0, 0.0)
    assert rows["1"] == ("1", 0, 4, 100.0)


def test_window_split_edges(spark):
    got = tx.window_split(f1_transactions(spark), settings.CUTOFF, settings.TARGET_END)
    labels = {(r["customer_id"], str(r["date"])): r["window_label"] for r in got.collect()}
    assert labels[("1", "2020-06-30")] == "history"
    assert labels[("1", "2020-09-22")] == "target"
    assert labels[("3", "2020-07-01")] == "target"
    assert ("5", "2020-09-25") not in labels


def test_standardize_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    scaler = scaling.fit_scaler(df, ["a", "b"])
    got = sorted(r["z_a"] for r in scaler.transform(df).collect())
    assert np.allclose(got, [-1.224745, 0.0, 1.224745], atol=1e-6)
    assert all(r["z_b"] == 0.0 for r in scaler.transform(df).collect())


def test_nearest_center_ties_and_nan(spark):
    pts = spark.createDataFrame(
        [(0, 0.0, 0.0), (1, 1.0, 0.0), (2, 3.0, 0.0), (3, float("nan"), 0.0)],
        "id int, x double, y double",
    )
    got = centers.assign_nearest(pts, ["x", "y"], [(0, [0.0, 0.0]), (1, [2.0, 0.0])])
    labels = {r["id"]: r["center_id"] for r in got.collect()}
    assert labels == {0: 0, 1: 0, 2: 1, 3: 0}


def test_center_shape_is_checked(spark):
    bad = spark.createDataFrame([(0, [1.0, 2.0])], "center_id int, center array<double>")
    try:
        centers.load_centers(bad, 5)
    except ValueError as e:
        assert "coordinates" in str(e)
    else:
        raise AssertionError("a centre of the wrong length must be refused")


def test_segment_names_by_mean_monetary(spark):
    df = spark.createDataFrame(
        [(0, 10.0), (1, 500.0), (2, 5.0), (3, 90.0), (4, 40.0)], "cluster int, monetary double"
    )
    got = {r["cluster"]: r["segment_name"] for r in naming.name_segments(df).collect()}
    assert got == {
        0: "One-Time Buyers",
        1: "Loyal High-Spenders",
        2: "Segment 2",
        3: "Category Loyalists",
        4: "Seasonal Bargain Hunters",
    }


def test_regression_metrics_fixture(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "y double, p double")
    row = regression.regression_metrics(df, "y", "p").first()
    assert math.isclose(row["rmse"], 1.154701, rel_tol=1e-6)
    assert math.isclose(row["r2"], -1.0, rel_tol=1e-9)


def test_r2_with_constant_labels(spark):
    perfect = spark.createDataFrame([(2.0, 2.0), (2.0, 2.0)], "y double, p double")
    off = spark.createDataFrame([(2.0, 2.0), (2.0, 3.0)], "y double, p double")
    assert regression.regression_metrics(perfect, "y", "p").first()["r2"] == 1.0
    assert regression.regression_metrics(off, "y", "p").first()["r2"] == 0.0


def test_holdout_hash_fixture(spark):
    df = spark.createDataFrame([("17",)], "customer_id string")
    from clientele.functions.columns import md5_prefix32

    row = df.select(
        md5_prefix32(42, F.col("customer_id")).alias("h"),
        regression.is_test_customer(F.col("customer_id")).alias("t"),
    ).first()
    assert row["h"] == 2470515424
    assert row["t"] is False


def test_reconcile_tolerance_and_sides(spark):
    left = spark.createDataFrame(
        [("a", 1, 100.0), ("b", 1, 100.0), ("c", 1, 1.0)], "k string, f int, m double"
    )
    right = spark.createDataFrame(
        [("a", 1, 100.0005), ("b", 1, 100.01), ("d", 1, 1.0)], "k string, f int, m double"
    )
    got = {r["k"]: r["status"] for r in quality.reconcile(left, right, "k", ["f"], ["m"]).collect()}
    assert got == {"a": "match", "b": "mismatch", "c": "left_only", "d": "right_only"}
    summary = quality.reconciliation_summary(
        quality.reconcile(left, right, "k", ["f"], ["m"])
    ).first()
    assert (summary["left_rows"], summary["right_rows"], summary["mismatch"]) == (3, 3, 1)
