"""Reading the corpus tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clientele.sources.tables import table_path


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``documents``, ``benchmark``, ``labels`` or ``pages``, as stored."""
    return spark.read.parquet(table_path(folder, name))
