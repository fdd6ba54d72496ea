"""Segments of all customers, kept current while purchase lines stream in.

Every micro-batch is merged into the stored customer features, numbered by the
batch, so a batch repeated after a failure counts once. Then all customers are
scored anew from the stored features: the means that scale them, and the ranks
that name the segments, move with every batch. History is never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clientele.plans import feature_store
from clientele.plans.segmentation import fixed_center_segments
from clientele.sources import sinks
from clientele.streaming.ingest import enriched_stream

COLUMNS = (
    "customer_id", "recency", "frequency", "monetary", "category_diversity",
    "avg_transaction_value", "cluster", "segment_name",
)


def start_customer_segments(
    spark: SparkSession,
    landing_dir: str,
    articles: DataFrame,
    centers: DataFrame,
    store_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Process what has landed and stop; the segment table is ``<store_dir>/segments``."""

    def update(lines: DataFrame, batch: int) -> None:
        feature_store.apply_batch(lines, store_dir, batch)
        features = feature_store.current_features(lines.sparkSession, store_dir)
        if not features.isEmpty():
            segments = fixed_center_segments(features, centers).select(*COLUMNS)
            sinks.write_table(segments, f"{store_dir.rstrip('/')}/segments")

    return (
        enriched_stream(spark, landing_dir, articles, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(update)
        .trigger(availableNow=True)
        .start()
    )
