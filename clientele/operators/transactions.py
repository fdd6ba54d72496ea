"""The canonical transactions table and its time windows.

A transaction is one purchase line with its article's product group. The
article catalogue is small and capped in size, so it is broadcast to the
lines and the large purchase table is never shuffled for this join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele import settings
from clientele.functions.columns import nan_to_null, parse_day

TRANSACTION_COLUMNS = (
    "customer_id",
    "article_id",
    "price",
    "date",
    "category",
    "sales_channel_id",
)


def article_categories(articles: DataFrame) -> DataFrame:
    """``(article_id, category)`` of the catalogue; duplicate ids are kept."""
    return articles.select(
        "article_id", F.col("product_group_name").alias("category")
    )


def normalize_purchase_lines(purchase_lines: DataFrame) -> DataFrame:
    """Raw lines to canonical columns: NaN prices become NULL, ``t_dat`` a date."""
    return purchase_lines.select(
        "customer_id",
        "article_id",
        nan_to_null("price").alias("price"),
        parse_day("t_dat").alias("date"),
        "sales_channel_id",
    )


def enrich_category(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Left-join lines to ``(article_id, category)``.

    A line whose article appears n times in the catalogue yields n rows; a
    line with an unknown article keeps a NULL category. Spark broadcasts the
    two columns while their bytes are below its own threshold.
    """
    return lines.join(categories, "article_id", "left").select(*TRANSACTION_COLUMNS)


def transactions(purchase_lines: DataFrame, articles: DataFrame) -> DataFrame:
    """The canonical transactions table built from the raw exports."""
    return enrich_category(normalize_purchase_lines(purchase_lines), article_categories(articles))


def window_split(
    lines: DataFrame,
    cutoff: dt.date = settings.CUTOFF,
    target_end: dt.date = settings.TARGET_END,
) -> DataFrame:
    """Label lines ``history`` (date <= cutoff) or ``target`` (cutoff < date <= target_end).

    Later lines are dropped; the cutoff day is history and the end day target.
    """
    label = F.when(F.col("date") <= F.lit(cutoff), F.lit("history")).when(
        F.col("date") <= F.lit(target_end), F.lit("target")
    )
    return (
        lines.where(F.col("date") <= F.lit(target_end))
        .select("customer_id", "date", "price", "category", label.alias("window_label"))
    )
