"""Ingest: raw retailer exports to the canonical transactions and customers tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.functions.columns import valid_day
from clientele.operators import reports
from clientele.operators import transactions as tx
from clientele.sources import csv_exports, sinks, tables

CUSTOMER_COLUMNS = ("customer_id", "age", "club_member_status")


@dataclass
class IngestResult:
    transactions: DataFrame
    customers: DataFrame
    summary: dict


def read_exports(spark: SparkSession, export_dir: str, fmt: str = "parquet"):
    """The three exports, columns chosen by name, ids as text."""
    if fmt == "parquet":
        return (
            tables.purchase_lines(spark, export_dir),
            tables.shoppers(spark, export_dir).select(*CUSTOMER_COLUMNS),
            tables.articles(spark, export_dir).select("article_id", "product_group_name"),
        )
    if fmt == "csv":
        base = export_dir.rstrip("/")
        arts = csv_exports.read_article_export(spark, f"{base}/articles.csv")
        return (
            csv_exports.read_purchase_export(spark, f"{base}/transactions_train.csv"),
            csv_exports.read_shopper_export(spark, f"{base}/customers.csv"),
            arts.withColumnRenamed("category", "product_group_name"),
        )
    raise ValueError(f"unknown export format {fmt!r}")


def check_days(purchase_lines: DataFrame) -> None:
    """Fail before anything is written if a purchase day is missing or not a real day."""
    bad = purchase_lines.where(~valid_day("t_dat")).select("t_dat").limit(1).collect()
    if bad:
        raise ValueError(f"purchase day {bad[0]['t_dat']!r} is missing or not YYYY-MM-DD")


def ingest(
    spark: SparkSession, export_dir: str, out_dir: str, fmt: str = "parquet"
) -> IngestResult:
    """Write ``transactions``, ``customers`` and ``summary`` below ``out_dir``, replacing earlier ones.

    The summary holds line count, shopper count, first and last purchase day.
    It is returned with the written tables.
    """
    lines, shoppers, articles = read_exports(spark, export_dir, fmt)
    check_days(lines)
    transactions = tx.transactions(lines, articles)
    base = out_dir.rstrip("/")
    sinks.write_table(transactions, f"{base}/transactions")
    sinks.write_table(shoppers.select(*CUSTOMER_COLUMNS), f"{base}/customers")
    written_tx = sinks.read_table(spark, f"{base}/transactions")
    written_cu = sinks.read_table(spark, f"{base}/customers")
    sinks.write_table(reports.dataset_summary(written_tx, written_cu), f"{base}/summary")
    summary = sinks.read_table(spark, f"{base}/summary").first()
    return IngestResult(written_tx, written_cu, summary.asDict())
