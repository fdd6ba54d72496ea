"""Readers for the tables of one data folder.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Readers select columns by name, so extra columns in an export are ignored
and Catalyst prunes every column a query does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.sources import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def purchase_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw purchase lines: one row per purchased piece, no key."""
    return _read(spark, folder, "purchase_lines", schemas.PURCHASE_LINES)


def shoppers(spark: SparkSession, folder: str) -> DataFrame:
    """The shopper register, one row per registered customer."""
    return _read(spark, folder, "shoppers", schemas.SHOPPERS)


def articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article catalogue; an article id may appear more than once."""
    return _read(spark, folder, "articles", schemas.ARTICLES)


def segment_centers(spark: SparkSession, folder: str) -> DataFrame:
    """A stored segmentation model: centres in z-score space."""
    return _read(spark, folder, "segment_centers", schemas.SEGMENT_CENTERS)


def order_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The order-line star schema: lineitem, orders and part."""
    return {
        "lineitem": spark.read.parquet(table_path(folder, "lineitem")).select(
            "l_orderkey", "l_partkey", "l_extendedprice", "l_linestatus"
        ),
        "orders": spark.read.parquet(table_path(folder, "orders")).select(
            "o_orderkey", "o_custkey", "o_orderdate"
        ),
        "part": spark.read.parquet(table_path(folder, "part")).select(
            "p_partkey", "p_brand"
        ),
    }
