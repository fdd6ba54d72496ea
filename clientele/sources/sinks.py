"""Writing result tables and model metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("r2", T.DoubleType()),
    ]
)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing an earlier table.

    Ids are random hex digits, which zstd stores in about half the bytes of snappy.
    """
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_metrics(metrics: DataFrame, path: str) -> None:
    """Save one JSON record per model with its holdout rmse and r2."""
    metrics.select("model", "rmse", "r2").coalesce(1).write.mode("overwrite").json(path)


def read_metrics(spark: SparkSession, path: str, decimals: int | None = None) -> DataFrame:
    """Reload saved metrics; ``decimals`` rounds them half-to-even for a report."""
    df = spark.read.schema(METRICS_SCHEMA).json(path)
    if decimals is not None:
        df = df.select(
            "model",
            F.bround("rmse", decimals).alias("rmse"),
            F.bround("r2", decimals).alias("r2"),
        )
    return df
