"""Streaming per-customer RFM kept current as an upserted customer table.

The running aggregate per customer (last day, line count, price sum) is
Spark's streaming state, saved in the checkpoint with the source offsets.
In update mode each micro-batch emits the full current values of the
customers it changed, which replace their rows in the customer table. A batch
repeated after a failure writes the same rows.

No watermark is set: a late line changes its customer like any other, so
the state holds one small row per customer ever seen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clientele import settings
from clientele.functions.columns import days_between
from clientele.sources import versions
from clientele.streaming.ingest import enriched_stream

TOTALS = "customer_id string, last_date date, frequency bigint, spend double"


def running_rfm_state(lines: DataFrame) -> DataFrame:
    """Streaming aggregate of the RFM measures per customer."""
    return (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("date").alias("last_date"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum("price").alias("spend"),
        )
    )


def upsert_batch(table_dir: str):
    """foreachBatch writer: the rows of changed customers replace their earlier ones."""

    def write(changed: DataFrame, batch_id: int) -> None:
        versions.add_changes(changed, table_dir, TOTALS, batch_id, versions.latest_totals)

    return write


def start_customer_rfm(
    spark: SparkSession,
    landing_dir: str,
    articles: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    lines = enriched_stream(spark, landing_dir, articles, max_files_per_trigger)
    writer = (
        running_rfm_state(lines)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(upsert_batch(table_dir))
    )
    writer = (
        writer.trigger(availableNow=True)
        if available_now
        else writer.trigger(processingTime=processing_time)
    )
    return writer.start()


def read_customer_rfm(
    spark: SparkSession, table_dir: str, as_of: dt.date = settings.AS_OF
) -> DataFrame:
    """The current customer table: recency, frequency and monetary value."""
    return versions.merged(spark, table_dir, TOTALS, versions.latest_totals).select(
        "customer_id",
        days_between(as_of, F.col("last_date")).alias("recency"),
        "frequency",
        F.coalesce(F.col("spend"), F.lit(0.0)).alias("monetary"),
    )
