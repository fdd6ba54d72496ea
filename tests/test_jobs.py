"""Jobs whose result plain SQL cannot state: laws, ties and edge cases."""

import pytest
from pyspark.sql import functions as F

from clientele.catalog import ltv_models, quality, reports, segments
from clientele.catalog.common import load_transactions
from clientele.operators import regression, silhouette
from clientele.operators.reports import customer_lookup
from clientele.plans import ltv
from clientele.session import result_path
from tests.helpers import assert_matches_sql, assert_same_rows


def test_rare_cluster_missing_from_the_sample_still_counts(spark):
    rows = [(f"k{i}", 0, float(i % 7), 0.0) for i in range(3000)] + [("far", 1, 900.0, 0.0), ("off", 1, 901.0, 0.0)]
    points = spark.createDataFrame(rows, "k string, label int, x double, y double")
    row = silhouette.estimate(points, ["x", "y"], "label", "k", 20, 42).first()
    assert (row["customers"], row["clusters"]) == (3002, 2) and row["silhouette"] > 0.95
    with pytest.raises(ValueError):
        silhouette.estimate(points.where("label = 0"), ["x", "y"], "label", "k", 20, 42)


def test_best_model_ties_go_to_the_linear_one():
    pair = [{"model": m, "rmse": 2.0, "r2": 0.5} for m in (regression.BOOSTING, regression.LINEAR)]
    assert regression.select_best(pair) == regression.LINEAR


def test_segmentation_replaces_its_table_and_profiles_all_customers(spark, sf001):
    first = segments.customer_segmentation(spark, sf001).count()
    profile = segments.kmeans_segment_profile(spark, sf001).orderBy("monetary", ascending=False).collect()
    stored = spark.read.parquet(result_path(spark, "customer_segments"))
    assert stored.count() == first == sum(r["n_customers"] for r in profile)
    assert profile[0]["segment_name"] == "Loyal High-Spenders"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_wide_customer_rows_agree_with_segments_and_scores(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    named = segments.fixed_center_segments(spark, data_dir)
    scores = ltv_models.ltv_linear_scores(spark, data_dir)
    wide = reports.customer_360(spark, data_dir).dropDuplicates(["customer_id"])
    shared = ["customer_id", "recency", "frequency", "monetary", "category_diversity", "top_category", "segment_name"]
    assert_same_rows(wide.select(shared).collect(), named.select(shared).collect(), rel=1e-6, label="segments")
    forecast = ["customer_id", "future_spend", "predicted_ltv"]
    found = wide.where("predicted_ltv is not null").select(forecast)
    assert_same_rows(found.collect(), scores.select(forecast).collect(), rel=1e-6, abs_=1e-6, label="scores")
    summary = reports.segment_ltv_summary(spark, data_dir).collect()
    assert sum(r["customers"] for r in summary) == scores.count()


def test_lookup_gives_one_row_per_known_id(spark, sf001):
    known = ltv_models.ltv_linear_scores(spark, sf001).orderBy("customer_id").first()
    asked = spark.createDataFrame([(known["customer_id"],), (known["customer_id"],), ("no such id",)], "customer_id string")
    (row,) = reports.lookup(spark, sf001, asked).collect()
    assert (row["customer_id"], row["recency"], row["frequency"]) == known[:3]
    assert row["segment_name"] != "N/A"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reconciliation_matches_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    for job, sql in (
        (quality.reconcile_feature_tables, quality.RECONCILE_FEATURE_TABLES_SQL),
        (quality.reconcile_summary, quality.RECONCILE_SUMMARY_SQL),
    ):
        assert_matches_sql(job(spark, data_dir), data_dir, sql, rel=1e-6, abs_=1e-6, label=job.__name__)


def test_runs_save_their_reports(spark, sf001):
    """Each job leaves its report beside its table, for the same run."""
    stored = segments.customer_segmentation(spark, sf001)
    folder = result_path(spark, "customer_segments")
    profile = spark.read.parquet(f"{folder}_profile").collect()
    assert {r["segment_name"]: r["n_customers"] for r in profile} == dict(map(tuple, stored.groupBy("segment_name").count().collect()))
    assert -1 <= spark.read.parquet(f"{folder}_silhouette").first()["silhouette"] <= 1
    lines = quality.ingest_retail_exports(spark, sf001).count()
    assert spark.read.parquet(f"{result_path(spark, 'retail')}/summary").first()["transactions"] == lines
    rows = quality.reconcile_feature_tables(spark, sf001).count()
    counts = spark.read.parquet(result_path(spark, "reconcile_counts")).first()
    assert counts["match"] + counts["mismatch"] + counts["left_only"] + counts["right_only"] == rows


def test_kept_model_scores_later_features(spark, sf001, scratch_dir):
    lines = load_transactions(spark, sf001)
    found = ltv.next_quarter(lines, f"{scratch_dir}/forecast", trees=2)
    model = regression.load_fit(spark, f"{scratch_dir}/forecast_model")
    again = model.predict(found.drop("predicted_ltv"), "predicted_ltv").select(found.columns)
    assert_same_rows(again.collect(), found.collect(), label="reloaded model")
    boosted = regression.fit_boosted(ltv.training_data(lines), "future_spend", trees=3)
    regression.save_fit(spark, boosted, f"{scratch_dir}/boosted")
    loaded = regression.load_fit(spark, f"{scratch_dir}/boosted")
    assert_same_rows(loaded.predict(found).collect(), boosted.predict(found).collect(), label="boosted model")


def test_forecast_needs_history_and_a_holdout(spark, sf001):
    data = ltv.training_data(load_transactions(spark, sf001))
    with pytest.raises(ValueError, match="on or before the cutoff"):
        ltv.split_or_fail(data.where("false"))
    with pytest.raises(ValueError, match="no test customer"):
        ltv.split_or_fail(data.where(~regression.is_test_customer(F.col("customer_id"))))


def test_boosted_scores_cover_all_customers(spark, sf001):
    found = ltv_models.boosted_scores(ltv.training_data(load_transactions(spark, sf001)), trees=3)
    known = ltv_models.ltv_linear_scores(spark, sf001)
    assert_same_rows(found.drop("predicted_ltv").collect(), known.drop("predicted_ltv").collect(), label="features")
    spread = found.agg(F.avg("predicted_ltv"), F.avg("future_spend"), F.stddev("predicted_ltv")).first()
    assert spread[0] == pytest.approx(spread[1], rel=1e-6) and spread[2] > 0


def test_scatter_places_customers_by_their_components(spark, sf001):
    found = segments.segment_scatter(spark, sf001)
    known = segments.fixed_center_segments(spark, sf001).select(found.columns)
    assert_same_rows(found.collect(), known.collect(), rel=1e-6, abs_=1e-6, label="scatter")
    place = segments.pca_projection(spark, sf001)
    assert_same_rows(found.select(place.columns).collect(), place.collect(), rel=1e-6, abs_=1e-6, label="places")


def test_lookup_of_a_customer_without_a_segment(spark):
    scores = spark.createDataFrame([("a", 3, 2, 9.5), ("b", 1, 1, 2.0)], "customer_id string, recency int, frequency bigint, predicted_ltv double")
    named = spark.createDataFrame([("a", "One-Time Buyers")], "customer_id string, segment_name string")
    asked = spark.createDataFrame([("a",), ("b",), ("c",)], "customer_id string")
    found = {r["customer_id"]: r["segment_name"] for r in customer_lookup(asked, scores, named).collect()}
    assert found == {"a": "One-Time Buyers", "b": "N/A"}
