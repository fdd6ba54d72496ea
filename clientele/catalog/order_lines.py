"""Customer analytics over the shared order tables (lineitem, orders, part)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clientele.operators import order_lines as ol
from clientele.sources import tables

# Snapshot and windows for the order tables, whose days run to 2001-08-01.
ORDER_AS_OF = dt.date(2001, 8, 1)
ORDER_CUTOFF = dt.date(2001, 5, 9)
ORDER_TARGET_END = dt.date(2001, 8, 1)


def order_lines_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM per order customer at 2001-08-01."""
    t = tables.order_tables(spark, data_dir)
    return ol.order_rfm(t["lineitem"], t["orders"], ORDER_AS_OF)


ORDER_LINES_RFM_SQL = """
SELECT o_custkey AS customer_id,
       CAST(DATE '2001-08-01' - MAX(CAST(o_orderdate AS DATE)) AS INTEGER) AS recency,
       COUNT(*) AS frequency,
       COALESCE(CAST(SUM(CAST(l_extendedprice AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS monetary
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
WHERE o_custkey IS NOT NULL
GROUP BY o_custkey
"""


def order_lines_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segmentation features per order customer with part brand as the category."""
    t = tables.order_tables(spark, data_dir)
    return ol.order_customer_features(t["lineitem"], t["orders"], t["part"], ORDER_AS_OF)


ORDER_LINES_CUSTOMER_FEATURES_SQL = """
WITH lines AS (
  SELECT o_custkey AS customer_id, CAST(o_orderdate AS DATE) AS date,
         CAST(l_extendedprice AS DECIMAL(18,2)) AS price, p_brand AS category
  FROM lineitem JOIN orders ON l_orderkey = o_orderkey
  LEFT JOIN part ON p_partkey = l_partkey
  WHERE o_custkey IS NOT NULL),
per_cat AS (
  SELECT customer_id, category, COUNT(*) AS n FROM lines
  WHERE category IS NOT NULL GROUP BY customer_id, category),
top AS (
  SELECT customer_id, category AS top_category FROM (
    SELECT customer_id, category,
           ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY n DESC, category) AS rk
    FROM per_cat) WHERE rk = 1)
SELECT l.customer_id,
       CAST(DATE '2001-08-01' - MAX(l.date) AS INTEGER) AS recency,
       COUNT(*) AS frequency,
       COALESCE(CAST(SUM(l.price) AS DOUBLE), 0.0) AS monetary,
       COUNT(DISTINCT l.category) AS category_diversity,
       CAST(SUM(l.price) AS DOUBLE) / NULLIF(COUNT(l.price), 0) AS avg_transaction_value,
       ANY_VALUE(t.top_category) AS top_category
FROM lines l LEFT JOIN top t ON l.customer_id = t.customer_id
GROUP BY l.customer_id
"""


def order_lines_ltv_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """LTV training table over order lines: cutoff 2001-05-09, target to 2001-08-01."""
    t = tables.order_tables(spark, data_dir)
    return ol.order_ltv_training_set(
        t["lineitem"], t["orders"], t["part"], ORDER_CUTOFF, ORDER_TARGET_END
    )


ORDER_LINES_LTV_TRAINING_SET_SQL = """
WITH lines AS (
  SELECT o_custkey AS customer_id, CAST(o_orderdate AS DATE) AS date,
         CAST(l_extendedprice AS DECIMAL(18,2)) AS price, p_brand AS category
  FROM lineitem JOIN orders ON l_orderkey = o_orderkey
  LEFT JOIN part ON p_partkey = l_partkey
  WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
hist AS (
  SELECT customer_id,
         CAST(DATE '2001-05-09' - MAX(date) AS INTEGER) AS recency,
         COUNT(*) AS frequency,
         COALESCE(CAST(SUM(price) AS DOUBLE), 0.0) AS monetary,
         COUNT(DISTINCT category) AS category_diversity
  FROM lines WHERE date <= DATE '2001-05-09' GROUP BY customer_id),
fut AS (
  SELECT customer_id, CAST(SUM(price) AS DOUBLE) AS future_spend
  FROM lines WHERE date > DATE '2001-05-09' AND date <= DATE '2001-08-01'
  GROUP BY customer_id)
SELECT h.*, COALESCE(f.future_spend, 0.0) AS future_spend
FROM hist h LEFT JOIN fut f ON h.customer_id = f.customer_id
"""
