"""Shared loading steps of the catalog jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.operators import transactions as tx
from clientele.sources import tables

# DuckDB form of the canonical transactions: purchase lines left-joined to
# the catalogue, NaN prices as NULL, t_dat as a date.
TRANSACTIONS_SQL = """
SELECT p.customer_id,
       p.article_id,
       CASE WHEN isnan(p.price) THEN NULL ELSE p.price END AS price,
       CAST(p.t_dat AS DATE) AS date,
       a.product_group_name AS category,
       p.sales_channel_id
FROM purchase_lines p
LEFT JOIN articles a ON p.article_id = a.article_id
"""


def load_transactions(
    spark: SparkSession, data_dir: str, after: dt.date | None = None, until: dt.date | None = None
) -> DataFrame:
    """Canonical transactions of a data folder (lines joined to categories).

    ``after`` (exclusive) and ``until`` (inclusive) limit the days. The stored
    days are ISO text, which sorts like days, so the scan skips other files.
    """
    lines = tables.purchase_lines(spark, data_dir)
    if after is not None:
        lines = lines.where(F.col("t_dat") > after.isoformat())
    if until is not None:
        lines = lines.where(F.col("t_dat") <= until.isoformat())
    return tx.transactions(lines, tables.articles(spark, data_dir))
