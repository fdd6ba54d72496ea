"""Customer segmentation: features, z-scores, clusters, display coordinates, names.

The per-customer feature table is checkpointed once; scaling statistics,
clustering, components and names are then fitted from it, and the final
table is a narrow projection of it plus a broadcast of the k segment names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele import settings
from clientele.operators import centers as ctr
from clientele.operators import kmeans as km
from clientele.operators import naming, pca, scaling, silhouette
from clientele.session import materialize
from clientele.sources import sinks

Z_COLUMNS = tuple(f"z_{c}" for c in settings.SEGMENT_FEATURES)
FEATURE_COLUMNS = (
    "customer_id",
    "recency",
    "frequency",
    "monetary",
    "category_diversity",
    "avg_transaction_value",
    "top_category",
)
SEGMENT_COLUMNS = FEATURE_COLUMNS + ("cluster", "pca_x", "pca_y", "segment_name")


def standardized_table(features: DataFrame) -> DataFrame:
    """Features plus ``z_`` columns, where a null mean line value stays null in the
    feature column but is scored as 0."""
    feats = materialize(features)
    ready = scaling.model_ready(feats.withColumn("__avg", F.col("avg_transaction_value")))
    scaler = scaling.fit_scaler(ready, settings.SEGMENT_FEATURES)
    z = scaler.transform(ready)
    return z.withColumn("avg_transaction_value", F.col("__avg")).drop("__avg")


def label_with_centers(z: DataFrame, centers: DataFrame) -> DataFrame:
    """Nearest stored centre (``center_id``) and squared ``distance`` per customer."""
    fixed = ctr.load_centers(centers, len(Z_COLUMNS))
    return ctr.assign_nearest(z, Z_COLUMNS, fixed, label="center_id")


def add_display_and_names(labelled: DataFrame, label: str) -> DataFrame:
    """Add the two principal-component coordinates and the segment names."""
    components = pca.fit_pca(labelled, Z_COLUMNS, 2)
    projected = components.project(labelled)
    names = naming.name_segments(labelled, label=label)
    # One row per non-empty cluster, so the broadcast is bounded by k.
    out = projected.join(
        F.broadcast(names.select(F.col("cluster").alias(label), "segment_name")),
        label,
        "left",
    )
    return out.withColumn("cluster", F.col(label).cast("int"))


def fixed_center_segments(features: DataFrame, centers: DataFrame) -> DataFrame:
    """Segment table with customers assigned to the stored centres."""
    z = standardized_table(features)
    labelled = label_with_centers(z, centers)
    return add_display_and_names(labelled, "center_id").select(*SEGMENT_COLUMNS)


@dataclass
class Segmentation:
    segments: DataFrame
    silhouette: DataFrame
    profile: DataFrame


def segment_profile(segments: DataFrame) -> DataFrame:
    """Mean features per segment (one decimal, halves to even) and customer counts."""
    means = [
        F.bround(F.avg(c), 1).alias(c) for c in settings.SEGMENT_FEATURES
    ]
    return segments.groupBy("segment_name").agg(
        *means, F.count(F.lit(1)).alias("n_customers")
    )


def kmeans_segmentation(
    features: DataFrame,
    output_path: str,
    k: int = settings.K_SEGMENTS,
    seed: int = settings.SEED,
    sample_size: int = settings.SILHOUETTE_SAMPLE,
) -> Segmentation:
    """Cluster customers with k-means, name the clusters and save the segment table.

    The silhouette and the profile of the same fit are saved beside it, at
    ``<output_path>_silhouette`` and ``<output_path>_profile``.
    """
    z = standardized_table(features)
    labelled = km.kmeans_labels(z, Z_COLUMNS, k, seed, label="cluster")
    segments = add_display_and_names(labelled, "cluster").select(*SEGMENT_COLUMNS)
    sinks.write_table(segments, output_path)
    spark = features.sparkSession
    saved = sinks.read_table(spark, output_path)
    score = silhouette.estimate(labelled, Z_COLUMNS, "cluster", "customer_id", sample_size, seed)
    reports = {"silhouette": score, "profile": segment_profile(saved)}
    for name, report in reports.items():
        sinks.write_table(report, f"{output_path}_{name}")
    return Segmentation(saved, *(sinks.read_table(spark, f"{output_path}_{name}") for name in reports))
