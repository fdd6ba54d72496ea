"""Principal components of a few numeric columns.

The covariance matrix is one distributed aggregation (a co-moment per
column pair); the small eigenproblem is solved on the driver and the
projection is a plain column expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class PCAFit:
    columns: tuple[str, ...]
    components: np.ndarray  # k x d, rows are unit loadings
    explained_variance_ratio: np.ndarray  # k

    def project(self, df: DataFrame, names: Sequence[str] = ("pca_x", "pca_y")) -> DataFrame:
        """Add the dot product of each row with each component (no centring)."""
        out = []
        for comp, name in zip(self.components, names):
            total = None
            for c, w in zip(self.columns, comp):
                term = F.col(c) * F.lit(float(w))
                total = term if total is None else total + term
            out.append(total.alias(name))
        return df.select("*", *out)


def covariance_matrix(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    d = len(columns)
    aggs = []
    for i in range(d):
        for j in range(i, d):
            aggs.append(F.covar_pop(columns[i], columns[j]).alias(f"c{i}_{j}"))
    row = df.agg(*aggs).first()
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            v = row[f"c{i}_{j}"]
            if v is None:
                raise ValueError("cannot fit components on an empty table")
            cov[i, j] = cov[j, i] = float(v)
    return cov


def components_from_covariance(cov: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Top-k unit eigenvectors, each signed so its largest-magnitude loading is positive."""
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    comps = vectors[:, :k].T.copy()
    for row in comps:
        if row[int(np.argmax(np.abs(row)))] < 0:
            row *= -1.0
    total = values.sum()
    ratios = values[:k] / total if total > 0 else np.zeros(k)
    return comps, ratios


def fit_pca(df: DataFrame, columns: Sequence[str], k: int = 2) -> PCAFit:
    comps, ratios = components_from_covariance(covariance_matrix(df, columns), k)
    return PCAFit(tuple(columns), comps, ratios)
