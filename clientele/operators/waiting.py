"""Days until a customer buys again, learned also from those who have not."""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.operators.churn import INPUTS


def fit_waiting_time(train: DataFrame, days: str, horizon: int) -> Column:
    """Expected waiting time as an expression over the history features.

    ``days`` is null for customers who did not return within ``horizon`` days.
    They enter the fit (a Weibull model of censored times) as waiting longer
    than that. If nobody returned, nothing is known but that waiting takes
    longer than the horizon, and the expression is the day after it. An empty
    table is an error.
    """
    customers, returned = train.agg(F.count(F.lit(1)), F.count(days)).first()
    if not customers:
        raise ValueError("no customer to learn from")
    if not returned:
        return F.lit(float(horizon + 1))
    names = [f"x{i}" for i in range(len(INPUTS))]
    rows = train.select(
        *(F.expr(x).alias(name) for x, name in zip(INPUTS, names)),
        F.coalesce(days, F.lit(horizon)).cast("double").alias("label"), F.col(days).isNotNull().cast("double").alias("censor"),
    )
    model = AFTSurvivalRegression().fit(VectorAssembler(inputCols=names, outputCol="features").transform(rows))
    total = F.lit(float(model.intercept))
    for x, weight in zip(INPUTS, model.coefficients):
        total = total + F.expr(x) * F.lit(float(weight))
    return F.exp(total) * math.gamma(1 + model.scale)
