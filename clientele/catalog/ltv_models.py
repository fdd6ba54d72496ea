"""Lifetime-value model jobs: coefficients, holdout scores, comparison, forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientele import settings
from clientele.catalog.common import load_transactions
from clientele.operators import regression as reg
from clientele.plans import ltv
from clientele.session import result_path
from clientele.sources import sinks

SCORE_COLUMNS = (
    "customer_id",
    "recency",
    "frequency",
    "monetary",
    "category_diversity",
    "future_spend",
    "predicted_ltv",
)


def _data(spark: SparkSession, data_dir: str) -> DataFrame:
    return ltv.training_data(load_transactions(spark, data_dir))


def ltv_linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients of next-quarter spend, fitted on training customers."""
    train, _ = reg.holdout_split(_data(spark, data_dir))
    model = reg.fit_linear(train, "future_spend")
    rows = [("intercept", model.intercept)] + list(
        zip(model.features, model.coefficients)
    )
    schema = T.StructType(
        [T.StructField("term", T.StringType()), T.StructField("coefficient", T.DoubleType())]
    )
    return spark.createDataFrame(rows, schema)


def ltv_linear_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE and R-squared of the least-squares model."""
    train, test = ltv.split_or_fail(_data(spark, data_dir))
    scored = reg.fit_linear(train, "future_spend").predict(test)
    return reg.regression_metrics(scored, "future_spend").select(
        F.lit(reg.LINEAR).alias("model"), "test_customers", "rmse", "r2"
    )


def ltv_gbt_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree predictions of next-quarter spend for the holdout customers."""
    train, test = reg.holdout_split(_data(spark, data_dir))
    model = reg.fit_boosted(train, "future_spend")
    return model.predict(test).select("customer_id", "future_spend", "prediction")


def _save_metrics(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Compare both models and save their metrics; returns where, and the better model."""
    metrics, best = ltv.compare_models(_data(spark, data_dir))
    path = result_path(spark, "ltv_metrics")
    sinks.write_metrics(ltv.comparison_table(spark, metrics, best), path)
    return path, best


def ltv_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout metrics of both models with 3 decimals, read from the saved file."""
    path, _ = _save_metrics(spark, data_dir)
    return sinks.read_metrics(spark, path, decimals=3)


def ltv_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout rmse and r2 of both models, the better one marked; saved and reloaded."""
    path, best = _save_metrics(spark, data_dir)
    return sinks.read_metrics(spark, path).select(
        "model", "rmse", "r2", (F.col("model") == F.lit(best)).alias("selected")
    )


def linear_scores(data: DataFrame) -> DataFrame:
    """Least-squares model fitted on all customers of a saved training table and applied to each."""
    return reg.fit_linear(data, "future_spend").predict(data, "predicted_ltv").select(
        *SCORE_COLUMNS
    )


def ltv_linear_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares model refitted on all training customers and applied to each."""
    return linear_scores(_data(spark, data_dir))


def boosted_scores(data: DataFrame, trees: int = settings.GBT_TREES) -> DataFrame:
    """Boosted model fitted on all customers of a saved training table and applied to each."""
    return reg.fit_boosted(data, "future_spend", trees=trees).predict(data, "predicted_ltv").select(
        *SCORE_COLUMNS
    )


def ltv_gbt_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted model refitted on all training customers and applied to each."""
    return boosted_scores(_data(spark, data_dir))


def ltv_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole forecast; predictions and metrics are saved as the current tables."""
    result = ltv.forecast(
        load_transactions(spark, data_dir),
        predictions_path=result_path(spark, "ltv_predictions"),
        metrics_path=result_path(spark, "ltv_metrics"),
        cutoff=settings.CUTOFF,
        target_end=settings.TARGET_END,
    )
    return result.predictions.select(*SCORE_COLUMNS)
