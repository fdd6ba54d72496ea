"""Next-quarter spend forecast: time-split data, two models, keep the better.

Features are measured on the history window up to the cutoff and the label
is the spend of the following window. A hash split of customers holds out
about a fifth for evaluation; the model with the lower holdout RMSE is
refitted on all customers and scores each of them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientele import settings
from clientele.operators import features as feat
from clientele.operators import keys
from clientele.operators import regression as reg
from clientele.session import materialize
from clientele.sources import sinks

#: Cutoffs of a backtest whose models are fitted at the same time.
FITS_AT_ONCE = 4

COMPARISON_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("r2", T.DoubleType()),
        T.StructField("selected", T.BooleanType()),
    ]
)


def training_data(
    lines: DataFrame,
    cutoff: dt.date = settings.CUTOFF,
    target_end: dt.date = settings.TARGET_END,
) -> DataFrame:
    """The training table, checkpointed: every fit and metric reads it again."""
    return materialize(feat.ltv_training_set(lines, cutoff, target_end))


def split_or_fail(data: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hash holdout split that refuses an empty history, train or test set."""
    if data.limit(1).count() == 0:
        raise ValueError("no customer has a purchase on or before the cutoff")
    train, test = reg.holdout_split(data)
    if test.limit(1).count() == 0:
        raise ValueError("the holdout has no test customer; the data set is too small")
    if train.limit(1).count() == 0:
        raise ValueError("every customer fell into the holdout; nothing to train on")
    return train, test


def fit(model: str, train: DataFrame, trees: int = settings.GBT_TREES):
    if model == reg.LINEAR:
        return reg.fit_linear(train, "future_spend")
    return reg.fit_boosted(train, "future_spend", trees=trees)


def holdout_metrics(model_fit, test: DataFrame) -> dict:
    row = reg.regression_metrics(model_fit.predict(test), "future_spend").first()
    return {"test_customers": row["test_customers"], "rmse": row["rmse"], "r2": row["r2"]}


@dataclass
class Winner:
    """The better model, fitted on all customers; ``model.predict`` scores features of any day."""

    name: str
    model: reg.LinearFit | reg.BoostedFit
    metrics: list[dict]


@dataclass
class Forecast:
    predictions: DataFrame
    comparison: DataFrame
    winner: Winner


def compare_models(
    data: DataFrame, trees: int = settings.GBT_TREES
) -> tuple[list[dict], str]:
    """Holdout rmse and r2 of both candidates and the name of the better one."""
    train, test = split_or_fail(data)
    metrics = []
    for name in reg.MODEL_ORDER:
        m = holdout_metrics(fit(name, train, trees), test)
        metrics.append({"model": name, "rmse": m["rmse"], "r2": m["r2"]})
    return metrics, reg.select_best(metrics)


def fit_winner(data: DataFrame, trees: int = settings.GBT_TREES) -> Winner:
    """Compare both models on the holdout and refit the better one on all rows of ``data``."""
    metrics, best = compare_models(data, trees)
    return Winner(best, fit(best, data, trees), metrics)


def backtest(
    lines: DataFrame,
    cutoffs: Sequence[dt.date] = settings.BACKTEST_CUTOFFS,
    days: int = settings.TARGET_DAYS,
    trees: int = settings.GBT_TREES,
) -> DataFrame:
    """How well both models, fitted as of each cutoff, foretold the ``days`` after it.

    Models learn from the ``days`` before the cutoff, so no later line shapes
    them. ``mean_rmse`` is the error of expecting the training mean of everybody.
    A cutoff without customers in either table is an error.
    """
    window = dt.timedelta(days=days)
    starts = sorted({*cutoffs, *(c - window for c in cutoffs)})
    data = dict(zip(starts, feat.ltv_training_sets(lines, [(day, day + window) for day in starts])))

    def test_models(cutoff: dt.date) -> tuple:
        train, test = data[cutoff - window], data[cutoff]
        size, mean = train.agg(F.count(F.lit(1)), F.avg("future_spend")).first()
        if not size or test.isEmpty():
            raise ValueError(f"no customer has a purchase on or before {cutoff - window if not size else cutoff}")
        constant = reg.regression_metrics(test.withColumn("prediction", F.lit(mean)), "future_spend").first()
        found = [{"model": name, **holdout_metrics(fit(name, train, trees), test)} for name in reg.MODEL_ORDER]
        scores = [m[score] for m in found for score in ("rmse", "r2")]
        return cutoff, size, constant["test_customers"], constant["rmse"], *scores, reg.select_best(found)

    # A fit is a long row of short jobs, which leave executors idle; those of several cutoffs fill them.
    with ThreadPool(min(len(cutoffs), FITS_AT_ONCE)) as pool:
        rows = pool.map(inheritable_thread_target(lines.sparkSession)(test_models), cutoffs)
    return lines.sparkSession.createDataFrame(
        rows,
        "cutoff date, train_customers bigint, test_customers bigint, mean_rmse double, linear_rmse double, "
        "linear_r2 double, boosted_rmse double, boosted_r2 double, best_model string",
    )


def spending_tiers(scored: DataFrame, tiers: int = settings.SPENDING_TIERS) -> DataFrame:
    """Add ``tier``: 1 for the share of customers with the highest ``predicted_ltv``, and so on."""
    order = [F.desc("predicted_ltv"), F.asc("customer_id")]
    ranked = materialize(keys.number_rows(scored, order, "__rank"))
    tier = F.expr(f"cast(1 + {tiers} * __rank div {max(1, ranked.count())} as int)")
    return ranked.withColumn("tier", tier).drop("__rank")


def next_quarter(lines: DataFrame, path: str, as_of: dt.date = settings.AS_OF, trees: int = settings.GBT_TREES) -> DataFrame:
    """Forecast spend after ``as_of`` with the model learned on the quarter before it; saved at ``path``.

    Training data and current features come from one pass over the lines.
    Every customer with a line up to ``as_of`` is scored. The model is kept at
    ``<path>_model``, where ``regression.load_fit`` finds it for later features.
    """
    cutoff = as_of - dt.timedelta(days=settings.TARGET_DAYS)
    measures = materialize(feat.period_measures(feat.line_measures(lines), cutoff, as_of))
    winner = fit_winner(materialize(feat.ltv_training_set_from_measures(measures, cutoff, as_of)), trees)
    reg.save_fit(lines.sparkSession, winner.model, f"{path}_model")
    known = feat.category_rollup(measures.where(F.col("date") <= F.lit(as_of)))
    current = feat.features_from_rollup(known, as_of).select("customer_id", *settings.LTV_FEATURES)
    scored = winner.model.predict(current.withColumn("model", F.lit(winner.name)), "predicted_ltv")
    sinks.write_table(spending_tiers(scored), path)
    return sinks.read_table(lines.sparkSession, path)


def comparison_table(spark, metrics: list[dict], best: str) -> DataFrame:
    rows = [(m["model"], m["rmse"], m["r2"], m["model"] == best) for m in metrics]
    return spark.createDataFrame(rows, COMPARISON_SCHEMA)


def forecast(
    lines: DataFrame,
    predictions_path: str,
    metrics_path: str,
    cutoff: dt.date = settings.CUTOFF,
    target_end: dt.date = settings.TARGET_END,
    trees: int = settings.GBT_TREES,
) -> Forecast:
    """Run the forecast and save ``ltv_predictions`` and the model metrics."""
    return forecast_from(training_data(lines, cutoff, target_end), predictions_path, metrics_path, trees)


def forecast_from(
    data: DataFrame, predictions_path: str, metrics_path: str, trees: int = settings.GBT_TREES
) -> Forecast:
    """``forecast`` over a training table that is stored already."""
    winner = fit_winner(data, trees)
    spark = data.sparkSession
    comparison = comparison_table(spark, winner.metrics, winner.name)
    sinks.write_metrics(comparison, metrics_path)
    scored = winner.model.predict(data, "predicted_ltv")
    sinks.write_table(scored, predictions_path)
    return Forecast(sinks.read_table(spark, predictions_path), comparison, winner)
