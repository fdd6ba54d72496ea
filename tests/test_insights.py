"""Jobs built on segments and forecasts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clientele import settings
from clientele.catalog import insights, segments
from clientele.catalog.common import load_transactions
from clientele.operators import features as feat
from clientele.operators.churn import fit_churn
from clientele.operators.experiments import compare_groups
from clientele.plans import erasure, ltv, refresh
from clientele.plans.segment_insights import segment_count_search
from clientele.sources import tables
from clientele.streaming.segments import COLUMNS, start_customer_segments
from tests.helpers import assert_matches_sql, assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_migration_and_recommendations_match_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    for job, sql in (
        (insights.segment_migration, insights.SEGMENT_MIGRATION_SQL),
        (insights.segment_recommendations, insights.SEGMENT_RECOMMENDATIONS_SQL),
        (insights.campaign_test_simulation, insights.CAMPAIGN_TEST_SIMULATION_SQL),
    ):
        assert_matches_sql(job(spark, data_dir), data_dir, sql, label=job.__name__)


def test_churn_forecast_beats_a_constant_on_held_out_customers(spark, data_root):
    found = insights.churn_forecast(spark, f"{data_root}/sf0.01")
    churned = F.col("churned").cast("double")
    share = found.where("not is_test").agg(F.avg(churned)).first()[0]
    error, constant = found.where("is_test").agg(
        F.avg((F.col("churn_probability") - churned) ** 2), F.avg((churned - F.lit(share)) ** 2)
    ).first()
    assert error < constant / 2


def test_churn_with_one_label_or_no_customer(spark):
    schema = "recency int, frequency bigint, monetary double, category_diversity bigint, churned boolean"
    rows = spark.createDataFrame([(5, 1, 2.0, 1, True), (9, 4, 0.0, 0, True)], schema)
    assert [r[0] for r in rows.select(fit_churn(rows)).collect()] == [1.0, 1.0]
    with pytest.raises(ValueError):
        fit_churn(rows.where("false"))


def test_tiers_split_ranked_customers_evenly(spark):
    rows = [("d", 1.0), ("a", 9.0), ("c", 3.0), ("b", 3.0), ("e", -2.0)]
    found = ltv.spending_tiers(spark.createDataFrame(rows, "customer_id string, predicted_ltv double"))
    assert {r["customer_id"]: r["tier"] for r in found.collect()} == {"a": 1, "b": 1, "c": 2, "d": 3, "e": 4}


def test_search_selects_the_number_of_separate_groups(spark):
    rows = [(f"{g}-{i}", g * 300, g * 50 + i % 3, g * 900.0, g, g * 20.0, None) for g in range(3) for i in range(40)]
    schema = (
        "customer_id string, recency int, frequency int, monetary double, category_diversity int, "
        "avg_transaction_value double, top_category string"
    )
    found = segment_count_search(spark.createDataFrame(rows, schema), range(2, 5)).collect()
    assert [r["k"] for r in found if r["selected"]] == [3]


def test_refresh_replaces_every_table_with_those_of_a_smaller_export(spark, sf001, scratch_dir):
    smaller, out = f"{scratch_dir}/export", f"{scratch_dir}/out"
    for name, table in (("purchase_lines", tables.purchase_lines), ("shoppers", tables.shoppers), ("articles", tables.articles)):
        rows = table(spark, sf001)
        if "customer_id" in rows.columns:
            rows = rows.where(F.pmod(F.xxhash64("customer_id"), F.lit(2)) == 0)
        rows.write.parquet(f"{smaller}/{name}.parquet")
    counts = []
    for export in (sf001, smaller):
        refresh.refresh(spark, export, out, trees=2)
        counts.append({r["table_name"]: r for r in refresh.stored_sizes(spark, out).collect()})
    before, after = counts
    assert all(after[name]["row_count"] < before[name]["row_count"] for name in refresh.TABLES)
    assert after["customer_segments"]["row_count"] == after["transactions"]["customers"]
    assert after["ltv_predictions"]["customers"] <= after["customer_segments"]["customers"]


def test_erased_customers_leave_no_row(spark, scratch_dir):
    rows = [("a", 1), ("a", 1), ("b", 2), ("b", 2), (None, 3), ("A", 4)]
    spark.createDataFrame(rows, "customer_id string, n int").write.parquet(f"{scratch_dir}/lines")
    spark.createDataFrame([(5, "c")], "n int, customer_id string").write.parquet(f"{scratch_dir}/others")
    listed = spark.createDataFrame([("a",), ("a",), ("unknown",), (None,)], "customer_id string")
    first = erasure.erase_customers(listed, scratch_dir, ("lines", "others")).collect()
    assert [tuple(r) for r in first] == [("lines", 6, 2, 4), ("others", 1, 0, 1)]
    left = [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/lines").collect()]
    assert sorted(left, key=str) == sorted(rows[2:], key=str)
    again = erasure.erase_customers(listed, scratch_dir, ("lines", "others")).collect()
    assert [tuple(r)[1:] for r in again] == [(4, 0, 4), (1, 0, 1)]


def test_short_lists_are_erased_without_shuffling_tables(spark, scratch_dir, monkeypatch):
    """The list comes from a plan whose size is not known beforehand."""
    spark.range(100).selectExpr("cast(id as string) customer_id").write.parquet(f"{scratch_dir}/lines")
    listed = spark.createDataFrame(spark.sparkContext.parallelize([("7",)]), "customer_id string")
    plans, write = [], erasure.sinks.write_table

    def noted(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, path)

    monkeypatch.setattr(erasure.sinks, "write_table", noted)
    assert [tuple(r) for r in erasure.erase_customers(listed, scratch_dir, ["lines"]).collect()] == [("lines", 100, 1, 99)]
    joins = [p for p in plans if "LeftAnti" in p]
    assert joins and all("BroadcastHashJoin" in p for p in joins)


def test_groups_with_one_customer_have_no_error(spark):
    rows = [("x", True, 1.0), ("x", False, 2.0), ("x", False, 4.0), ("y", True, 5.0), *[("z", i < 9, float(i)) for i in range(18)]]
    customers = spark.createDataFrame(rows, "segment string, chosen boolean, spend double")
    found = {r[0]: tuple(r)[1:] for r in compare_groups(customers, "segment", F.col("chosen"), F.col("spend")).collect()}
    assert found["x"] == (1, 2, 1.0, 3.0, -2.0, None, None)
    assert found["y"] == (1, 0, 5.0, None, None, None, None)
    assert found["z"][4] == -9.0 and found["z"][5] == pytest.approx((2 * 7.5 / 9) ** 0.5) and found["z"][6]


def test_features_and_training_sets_of_one_pass_equal_those_of_their_own(spark, data_root):
    lines = load_transactions(spark, f"{data_root}/odd")
    windows = [(dt.date(2019, 10, 22), dt.date(2020, 1, 14)), (settings.CUTOFF, settings.TARGET_END)]
    features, training = feat.features_and_training_set(lines)
    assert_same_rows(features.collect(), feat.customer_features(lines).collect())
    for found, window in zip([*feat.ltv_training_sets(lines, windows), training], [*windows, windows[1]]):
        expected = feat.ltv_training_set(lines, *window)
        assert found.columns == expected.columns
        assert_same_rows(found.collect(), expected.collect())


def test_backtest_learns_only_from_days_before_each_cutoff(spark, sf001):
    lines = load_transactions(spark, sf001)
    found = ltv.backtest(lines, settings.BACKTEST_CUTOFFS[:2], trees=2).collect()
    for row in found:
        window = dt.timedelta(days=settings.TARGET_DAYS)
        train, test = (feat.ltv_training_set(lines, day, day + window) for day in (row["cutoff"] - window, row["cutoff"]))
        assert (row["train_customers"], row["test_customers"]) == (train.count(), test.count())
        expected = ltv.holdout_metrics(ltv.fit("Linear Regression", train), test)
        assert (row["linear_rmse"], row["linear_r2"]) == pytest.approx((expected["rmse"], expected["r2"]))
        assert row["best_model"] == min(
            ("Linear Regression", "Gradient Boosting"), key=lambda m: row["linear_rmse" if m[0] == "L" else "boosted_rmse"]
        )
    with pytest.raises(ValueError):
        ltv.backtest(lines, (dt.date(1999, 1, 1),), trees=2)


def test_streamed_segments_survive_a_stop(spark, sf001, scratch_dir):
    lines = tables.purchase_lines(spark, sf001)
    late = F.pmod(F.xxhash64("article_id"), F.lit(3)) == 0
    for part in (~late, late):
        lines.where(part).write.mode("append").parquet(f"{scratch_dir}/landing")
        start_customer_segments(
            spark, f"{scratch_dir}/landing", tables.articles(spark, sf001), tables.segment_centers(spark, sf001),
            f"{scratch_dir}/store", f"{scratch_dir}/checkpoint",
        ).awaitTermination()
    found = spark.read.parquet(f"{scratch_dir}/store/segments")
    assert_same_rows(found.collect(), segments.fixed_center_segments(spark, sf001).select(*COLUMNS).collect(), 1e-6, 1e-6)
