"""Probability that a customer buys nothing in the next quarter."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Counts and amounts are heavy-tailed, so the model sees their logarithms.
INPUTS = (
    "ln(1 + greatest(recency, 0))",
    "ln(1 + frequency)",
    "ln(1 + greatest(monetary, 0))",
    "ln(1 + category_diversity)",
)


def fit_churn(train: DataFrame) -> Column:
    """Logistic model of ``churned`` as an expression over the history features.

    If all training customers have one label, the expression is that label's
    probability, 0 or 1. An empty training table is an error.
    """
    share = train.agg(F.avg(F.col("churned").cast("double"))).first()[0]
    if share is None:
        raise ValueError("no customer to learn from")
    if share in (0.0, 1.0):
        return F.lit(share)
    names = [f"x{i}" for i in range(len(INPUTS))]
    columns = [F.expr(x).alias(name) for x, name in zip(INPUTS, names)]
    rows = train.select(*columns, F.col("churned").cast("double").alias("label"))
    model = LogisticRegression(regParam=1e-4).fit(
        VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    )
    total = F.lit(float(model.intercept))
    for x, weight in zip(INPUTS, model.coefficients):
        total = total + F.expr(x) * F.lit(float(weight))
    return 1 / (1 + F.exp(-total))
