"""Lifetime-value models: holdout split, least squares, boosted trees, metrics.

Fits run in MLlib, which aggregates sufficient statistics (normal
equations, split histograms) across executors; only the fitted
parameters reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele import settings
from clientele.functions.columns import md5_prefix32
from clientele.session import materialize

LINEAR = "Linear Regression"
BOOSTING = "Gradient Boosting"
# Candidate order; a tie in holdout error goes to the earlier candidate.
MODEL_ORDER = (LINEAR, BOOSTING)


def is_test_customer(
    key: Column, seed: int = settings.SEED, fraction: float = settings.HOLDOUT_FRACTION
) -> Column:
    """True for a test customer: md5 prefix of ``'<seed>:<id>'`` below ``fraction * 2^32``.

    The split depends only on the id, never on partitioning or run, and the
    test share is close to, not exactly, ``fraction``.
    """
    return md5_prefix32(seed, key).cast("double") < F.lit(fraction * 2.0**32)


def holdout_split(
    data: DataFrame, seed: int = settings.SEED, fraction: float = settings.HOLDOUT_FRACTION
) -> tuple[DataFrame, DataFrame]:
    """(train, test) by the hash rule of ``is_test_customer``."""
    flag = is_test_customer(F.col("customer_id"), seed, fraction)
    return data.where(~flag), data.where(flag)


def _assemble(df: DataFrame, features: Sequence[str]) -> DataFrame:
    cast = df.select(
        "*", *[F.col(c).cast("double").alias(f"__x_{c}") for c in features]
    )
    return VectorAssembler(
        inputCols=[f"__x_{c}" for c in features], outputCol="__features"
    ).transform(cast)


def _strip(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("__")])


@dataclass
class LinearFit:
    """Least-squares model with an intercept."""

    features: tuple[str, ...]
    intercept: float
    coefficients: tuple[float, ...]

    def predict(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """Add ``output`` = intercept + coefficients . features, as a JVM expression."""
        total = F.lit(self.intercept)
        for c, w in zip(self.features, self.coefficients):
            total = total + F.col(c).cast("double") * F.lit(w)
        return df.withColumn(output, total)


def fit_linear(
    train: DataFrame, label: str, features: Sequence[str] = settings.LTV_FEATURES
) -> LinearFit:
    """Ordinary least squares (no regularization) via MLlib's normal-equation solver.

    One distributed pass builds the normal equations; the small system is
    solved on the driver.
    """
    lr = LinearRegression(
        featuresCol="__features",
        labelCol=label,
        solver="normal",
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=False,
    )
    model = lr.fit(_assemble(train, features).select("__features", label))
    return LinearFit(
        tuple(features), float(model.intercept), tuple(float(w) for w in model.coefficients)
    )


@dataclass
class BoostedFit:
    """Boosted regression trees started from the training mean; ``model`` bins the features first."""

    features: tuple[str, ...]
    base: float
    model: PipelineModel

    def predict(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        scored = self.model.transform(df)
        scored = scored.withColumn(output, F.col("__tree_sum") + F.lit(self.base))
        return _strip(scored.drop("__tree_sum"))


def _feature_bins(data: DataFrame, features: Sequence[str], max_bins: int) -> Bucketizer:
    """Up to ``max_bins`` bins of each feature: one for each value if these are few, else quantiles.

    The largest value always has a bin of its own, so one huge account can be told apart.
    """
    shares = [i / (max_bins - 1) for i in range(1, max_bins)]
    edges = dict(zip(features, data.approxQuantile(list(features), shares, 0.1 / max_bins)))
    counts = data.agg(*[F.approx_count_distinct(c).alias(c) for c in features]).first().asDict()
    few = [F.collect_set(F.col(c).cast("double")).alias(c) for c in features if counts[c] < max_bins]
    if few:
        edges |= data.agg(*few).first().asDict()
    return Bucketizer(
        inputCols=list(features),
        outputCols=[f"__bin_{c}" for c in features],
        splitsArray=[[-math.inf, *sorted(set(edges[c])), math.inf] for c in features],
    )


def fit_boosted(
    train: DataFrame,
    label: str,
    features: Sequence[str] = settings.LTV_FEATURES,
    trees: int = settings.GBT_TREES,
    depth: int = settings.GBT_DEPTH,
    learning_rate: float = settings.GBT_LEARNING_RATE,
    seed: int = settings.SEED,
    max_bins: int = 128,
) -> BoostedFit:
    """Gradient-boosted regression trees with squared loss.

    The model starts from the training mean: trees are fitted to the label
    minus that mean. MLlib fits each later tree to the loss gradient, which
    for squared error is twice the residual, so its step size is half the
    usual learning rate to give the same shrinkage per tree.

    Trees split between at most ``max_bins`` bins of a feature, so
    they cannot tell rows with equal bins apart. Such rows are merged before
    the fit into one with their mean label, weighted by their number: the sums
    that decide splits and leaves stay the same, and the cost of a tree follows
    the occupied combinations of bins, not the number of rows.
    """
    base = train.agg(F.avg(label)).first()[0]
    if base is None:
        raise ValueError("cannot fit a boosted model on an empty training set")
    bins = [f"__bin_{c}" for c in features]
    binning = _feature_bins(train, features, max_bins)
    merged = materialize(
        # The cast drops the mark of a category: bins are ordered.
        binning.transform(train).groupBy(*[F.col(b).cast("double").alias(b) for b in bins]).agg(
            F.avg(F.col(label) - F.lit(base)).alias("__residual"), F.count(F.lit(1)).alias("__rows")
        )
    )
    assembler = VectorAssembler(inputCols=bins, outputCol="__features")
    gbt = GBTRegressor(
        featuresCol="__features",
        labelCol="__residual",
        weightCol="__rows",
        predictionCol="__tree_sum",
        maxIter=trees,
        maxDepth=depth,
        stepSize=learning_rate / 2.0,
        lossType="squared",
        seed=seed,
        maxBins=max_bins,
        subsamplingRate=1.0,
        featureSubsetStrategy="all",
    )
    trees_fit = gbt.fit(assembler.transform(merged))
    return BoostedFit(tuple(features), float(base), PipelineModel([binning, assembler, trees_fit]))


def save_fit(spark: SparkSession, fit: LinearFit | BoostedFit, path: str) -> None:
    """Store a fitted model below ``path``, replacing an earlier one."""
    boosted = isinstance(fit, BoostedFit)
    row = (list(fit.features), fit.base, None) if boosted else (list(fit.features), fit.intercept, list(fit.coefficients))
    figures = spark.createDataFrame([row], "features array<string>, base double, coefficients array<double>")
    figures.write.mode("overwrite").parquet(f"{path}/figures")
    if boosted:
        fit.model.write().overwrite().save(f"{path}/trees")


def load_fit(spark: SparkSession, path: str) -> LinearFit | BoostedFit:
    """The model stored by :func:`save_fit`."""
    features, base, coefficients = spark.read.parquet(f"{path}/figures").first()
    if coefficients is None:
        return BoostedFit(tuple(features), base, PipelineModel.load(f"{path}/trees"))
    return LinearFit(tuple(features), base, tuple(coefficients))


def regression_metrics(
    scored: DataFrame, label: str, prediction: str = "prediction"
) -> DataFrame:
    """One row: ``test_customers``, ``rmse`` and ``r2`` of the predictions.

    r2 = 1 - SSE/SST; when every label is equal (SST = 0) it is 1 for a
    perfect fit and 0 otherwise, instead of a division by zero.
    """
    err = F.col(prediction) - F.col(label)
    agg = scored.agg(
        F.count(F.lit(1)).alias("test_customers"),
        F.sum(err * err).alias("sse"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("sst"),
    )
    r2 = (
        F.when(F.col("sst") > 0, F.lit(1.0) - F.col("sse") / F.col("sst"))
        .when(F.col("sse") == 0, F.lit(1.0))
        .otherwise(F.lit(0.0))
    )
    return agg.select(
        "test_customers",
        F.sqrt(F.col("sse") / F.col("test_customers")).alias("rmse"),
        r2.alias("r2"),
    )


def select_best(metrics: Sequence[dict]) -> str:
    """Name of the model with the lowest rmse; ties go to the earlier candidate."""
    ranked = sorted(metrics, key=lambda m: (m["rmse"], MODEL_ORDER.index(m["model"])))
    return ranked[0]["model"]
