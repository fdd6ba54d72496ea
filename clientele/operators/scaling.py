"""Z-score standardization with the population standard deviation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Scaler:
    """Fitted means and population deviations of named columns."""

    columns: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]

    def transform(self, df: DataFrame, prefix: str = "z_") -> DataFrame:
        """Add ``<prefix><column>`` = (x - mean) / sd; a constant column gives 0."""
        out = []
        for c, m, s in zip(self.columns, self.means, self.stds):
            if s is None or s == 0:
                z = F.lit(0.0)
            else:
                z = (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
            out.append(z.alias(f"{prefix}{c}"))
        return df.select("*", *out)


def fit_scaler(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Means and population standard deviations in one aggregation pass."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    if row is None or row[f"m_{columns[0]}"] is None:
        raise ValueError("cannot standardize an empty table")
    return Scaler(
        tuple(columns),
        tuple(float(row[f"m_{c}"]) for c in columns),
        tuple(float(row[f"s_{c}"]) for c in columns),
    )


def model_ready(features: DataFrame) -> DataFrame:
    """Segmentation features with a missing mean line value taken as 0."""
    return features.withColumn(
        "avg_transaction_value", F.coalesce("avg_transaction_value", F.lit(0.0))
    )
