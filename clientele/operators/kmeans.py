"""K-means segmentation with MLlib (k-means|| seeding, Lloyd iterations)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from clientele.operators.centers import assign_nearest


def fit_centers(
    points: DataFrame, point_cols: Sequence[str], k: int, seed: int, max_iter: int = 50
) -> list[tuple[int, list[float]]]:
    """Fitted centres as ``(label, coordinates)``; fewer than k on degenerate input."""
    assembled = VectorAssembler(inputCols=list(point_cols), outputCol="__v").transform(
        points.select(*point_cols)
    )
    model = KMeans(
        k=k, seed=seed, featuresCol="__v", maxIter=max_iter, initMode="k-means||"
    ).fit(assembled)
    return [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]


def kmeans_labels(
    points: DataFrame, point_cols: Sequence[str], k: int, seed: int, label: str = "cluster"
) -> DataFrame:
    """Label each point with its nearest fitted centre and the squared distance."""
    centers = fit_centers(points, point_cols, k, seed)
    return assign_nearest(points, point_cols, centers, label=label)
