"""Silhouette of a clustering, exact over a bounded sample of points.

For a point, a is its mean Euclidean distance to the other members of its
cluster and b the smallest mean distance to another cluster's members;
s = (b - a) / max(a, b), and a point alone in its cluster scores 0.

The sample is chosen by the smallest seeded hash of the key, which is a
uniform random sample that does not depend on partitioning. It is bounded
by ``sample_size``, broadcast once, and every task scores a slice of it
against the whole sample with vectorised NumPy, emitting one row per point,
never the pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientele.functions.columns import seeded_digest
from clientele.session import materialize

BLOCK = 512
LEAST_MEMBERS = 50


def hash_sample(
    df: DataFrame, key: str, sample_size: int, seed: int
) -> DataFrame:
    """The ``sample_size`` rows with the smallest ``md5('<seed>:<key>')`` text, saved once.

    Every task keeps its own smallest rows only, so a bounded number moves.
    """
    keyed = df.withColumn("__digest", seeded_digest(seed, key))
    return materialize(keyed.orderBy("__digest").limit(sample_size).drop("__digest"))


def _scores(points: np.ndarray, labels: np.ndarray, block_pts, block_lab) -> np.ndarray:
    clusters = np.unique(labels)
    onehot = (labels[:, None] == clusters[None, :]).astype(np.float64)
    sizes = onehot.sum(axis=0)
    out = np.empty(len(block_pts))
    for start in range(0, len(block_pts), BLOCK):
        bp = block_pts[start : start + BLOCK]
        bl = block_lab[start : start + BLOCK]
        diff = bp[:, None, :] - points[None, :, :]
        dist = np.sqrt(np.einsum("ijk,ijk->ij", diff, diff))
        sums = dist @ onehot  # per point, summed distance to each cluster
        own = np.searchsorted(clusters, bl)
        own_size = sizes[own]
        rows = np.arange(len(bp))
        a = np.where(own_size > 1, sums[rows, own] / np.maximum(own_size - 1, 1), 0.0)
        means = sums / sizes[None, :]
        means[rows, own] = np.inf
        b = means.min(axis=1)
        denom = np.maximum(a, b)
        s = np.where((own_size > 1) & (denom > 0), (b - a) / np.where(denom > 0, denom, 1.0), 0.0)
        out[start : start + len(bp)] = s
    return out


def silhouette_scores(
    sample: DataFrame, point_cols: Sequence[str], label: str, key: str, others: DataFrame | None = None
) -> DataFrame:
    """Per sampled point: ``key`` and its silhouette ``s``.

    Points are compared with the sample and with ``others``, more points from
    clusters of which the sample holds few.
    """
    spark = sample.sparkSession
    rows = sample.select(key, label, *point_cols).collect()
    if rows and others is not None:
        rows += others.select(key, label, *point_cols).collect()
    if not rows:
        raise ValueError("silhouette of an empty sample")
    labels = np.array([r[label] for r in rows], dtype=np.int64)
    if len(np.unique(labels)) < 2:
        raise ValueError("silhouette needs at least two non-empty clusters")
    pts = np.array([[float(r[c]) for c in point_cols] for r in rows], dtype=np.float64)
    shared = spark.sparkContext.broadcast((pts, labels))
    cols = list(point_cols)

    def score(batches):
        all_pts, all_lab = shared.value
        for pdf in batches:
            bp = pdf[cols].to_numpy(dtype=np.float64)
            bl = pdf[label].to_numpy(dtype=np.int64)
            yield pd.DataFrame({key: pdf[key], "s": _scores(all_pts, all_lab, bp, bl)})

    schema = T.StructType(
        [sample.schema[key], T.StructField("s", T.DoubleType())]
    )
    slices = max(1, min(len(rows) // 1000 + 1, spark.sparkContext.defaultParallelism))
    spread = sample.select(key, label, *cols).repartition(slices, key)
    return spread.mapInPandas(score, schema)


def silhouette(
    sample: DataFrame, point_cols: Sequence[str], label: str, key: str
) -> DataFrame:
    """One row: ``sampled`` points, mean ``silhouette`` and non-empty ``clusters``."""
    scores = silhouette_scores(sample, point_cols, label, key)
    clusters = sample.select(F.count_distinct(label).alias("clusters"))
    agg = scores.agg(F.count(F.lit(1)).alias("sampled"), F.avg("s").alias("silhouette"))
    row = agg.first()
    n_clusters = clusters.first()["clusters"]
    schema = T.StructType(
        [
            T.StructField("sampled", T.LongType()),
            T.StructField("silhouette", T.DoubleType()),
            T.StructField("clusters", T.LongType()),
        ]
    )
    return sample.sparkSession.createDataFrame(
        [(int(row["sampled"]), float(row["silhouette"]), int(n_clusters))], schema
    )


def estimate(
    points: DataFrame, point_cols: Sequence[str], label: str, key: str, sample_size: int, seed: int
) -> DataFrame:
    """One row: ``customers``, non-empty ``clusters`` and the estimated mean ``silhouette``.

    Clusters are counted over all points. Those that the sample holds fewer
    than ``LEAST_MEMBERS`` points of lend up to as many more to compare with.
    """
    sizes = {r[label]: r["count"] for r in points.groupBy(label).count().collect()}  # a row per cluster
    if len(sizes) < 2:
        raise ValueError("silhouette needs at least two non-empty clusters")
    sample = hash_sample(points, key, sample_size, seed)
    sampled = {r[label]: r["count"] for r in sample.groupBy(label).count().collect()}
    rare = [c for c, n in sizes.items() if sampled.get(c, 0) < min(n, LEAST_MEMBERS)]
    others = None
    for cluster in rare:
        members = points.where(F.col(label) == cluster).join(sample.select(key), key, "left_anti")
        more = hash_sample(members, key, LEAST_MEMBERS, seed)
        others = more if others is None else others.unionByName(more)
    scores = silhouette_scores(sample, point_cols, label, key, others)
    return scores.agg(
        F.lit(sum(sizes.values())).cast("long").alias("customers"),
        F.lit(len(sizes)).cast("long").alias("clusters"),
        F.avg("s").alias("silhouette"),
    )
