"""Rebuild of all stored results from one export."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele import settings
from clientele.operators import features as feat
from clientele.plans import ingest, ltv, segmentation
from clientele.sources import sinks

TABLES = ("transactions", "customers", "customer_segments", "ltv_predictions")


def refresh(spark: SparkSession, export_dir: str, out_dir: str, trees: int = settings.GBT_TREES) -> DataFrame:
    """Write ``TABLES`` and ``ltv_metrics`` below ``out_dir`` and count what is stored.

    Segments and forecast are built from the transactions just written, so all
    tables describe the same lines. Each replaces its predecessor; after a
    failure, run the refresh again. Returns ``table_name, row_count, customers``.
    """
    base = out_dir.rstrip("/")
    lines = ingest.ingest(spark, export_dir, base).transactions
    features, training = feat.features_and_training_set(lines)
    segmentation.kmeans_segmentation(features, f"{base}/customer_segments")
    ltv.forecast_from(training, f"{base}/ltv_predictions", f"{base}/ltv_metrics", trees=trees)
    return stored_sizes(spark, base)


def stored_sizes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows and distinct customers of each table below ``out_dir``."""
    counts = [
        sinks.read_table(spark, f"{out_dir}/{name}").agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("customer_id").alias("customers"),
        )
        for name in TABLES
    ]
    return reduce(DataFrame.unionByName, counts)
