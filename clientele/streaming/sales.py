"""Sales per day and channel, kept current while purchase lines stream in.

Each micro-batch is summed and added to the stored table as the version numbered
by the batch, so a batch repeated after a failure counts once. Lines may be late
by any number of days: they correct the row of their day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clientele.operators.transactions import normalize_purchase_lines
from clientele.sources import versions
from clientele.streaming.ingest import read_lines_stream

DAILY = "date date, sales_channel_id int, lines bigint, revenue double"
#: Days after which hardly any line of a day is still missing.
LATE_DAYS = 30


def _add(rows: DataFrame) -> DataFrame:
    return rows.groupBy("date", "sales_channel_id").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")
    )


def start_daily_sales(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Process what has landed and stop; read the table with :func:`read_daily_sales`."""

    def update(lines: DataFrame, batch: int) -> None:
        rows = lines.select("date", "sales_channel_id", F.lit(1).alias("lines"), F.col("price").alias("revenue"))
        versions.merge_version(_add(rows), table_dir, DAILY, batch, _add)

    return (
        normalize_purchase_lines(read_lines_stream(spark, landing_dir, max_files_per_trigger))
        .writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(update).trigger(availableNow=True).start()
    )


def read_daily_sales(spark: SparkSession, table_dir: str, late_days: int = LATE_DAYS) -> DataFrame:
    """The current table. A day is ``closed`` when lines more than ``late_days`` newer have arrived."""
    rows = versions.current(spark, table_dir, DAILY)
    latest = rows.agg(F.max("date").alias("latest"))  # one row
    return rows.crossJoin(latest).select(*rows.columns, (F.date_diff("latest", "date") > late_days).alias("closed"))


# DuckDB: the table once all purchase lines have arrived.
DAILY_SALES_SQL = """
SELECT CAST(t_dat AS DATE) AS date, sales_channel_id, COUNT(*) AS lines,
       COALESCE(SUM(CASE WHEN isnan(price) THEN NULL ELSE price END), 0.0) AS revenue,
       (SELECT MAX(CAST(t_dat AS DATE)) FROM purchase_lines) - CAST(t_dat AS DATE) > 30 AS closed
FROM purchase_lines GROUP BY t_dat, sales_channel_id
"""
