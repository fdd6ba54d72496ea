"""Per-customer feature jobs over the purchase lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele import settings
from clientele.catalog.common import TRANSACTIONS_SQL, load_transactions
from clientele.operators import features as feat
from clientele.plans import feature_store
from clientele.session import scratch_path
from clientele.sources import tables


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer at the as-of day."""
    return feat.rfm(load_transactions(spark, data_dir), settings.AS_OF)


CUSTOMER_RFM_SQL = f"""
WITH lines AS ({TRANSACTIONS_SQL})
SELECT customer_id,
       CAST(DATE '2020-09-22' - MAX(date) AS INTEGER) AS recency,
       COUNT(*) AS frequency,
       COALESCE(SUM(price), 0.0) AS monetary
FROM lines WHERE customer_id IS NOT NULL
GROUP BY customer_id
"""


def point_in_time_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM from lines dated on or before the as-of day only."""
    lines = load_transactions(spark, data_dir, until=settings.AS_OF)
    return feat.point_in_time_rfm(lines, settings.AS_OF)


POINT_IN_TIME_RFM_SQL = f"""
WITH lines AS ({TRANSACTIONS_SQL})
SELECT customer_id,
       CAST(DATE '2020-09-22' - MAX(date) AS INTEGER) AS recency,
       COUNT(*) AS frequency,
       COALESCE(SUM(price), 0.0) AS monetary
FROM lines WHERE customer_id IS NOT NULL AND date <= DATE '2020-09-22'
GROUP BY customer_id
"""


def rfm_all_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM for every registered shopper, with -1/0/0.0 for those who never bought."""
    rfm_table = feat.rfm(load_transactions(spark, data_dir), settings.AS_OF)
    return feat.rfm_for_customers(tables.shoppers(spark, data_dir), rfm_table)


RFM_ALL_SHOPPERS_SQL = f"""
WITH lines AS ({TRANSACTIONS_SQL}),
rfm AS (
  SELECT customer_id,
         CAST(DATE '2020-09-22' - MAX(date) AS INTEGER) AS recency,
         COUNT(*) AS frequency,
         COALESCE(SUM(price), 0.0) AS monetary
  FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT s.customer_id,
       COALESCE(r.recency, -1) AS recency,
       COALESCE(r.frequency, 0) AS frequency,
       COALESCE(r.monetary, 0.0) AS monetary
FROM shoppers s LEFT JOIN rfm r ON s.customer_id = r.customer_id
"""


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segmentation features per customer: RFM, diversity, mean line value, top group."""
    return feat.customer_features(load_transactions(spark, data_dir), settings.AS_OF)


CUSTOMER_FEATURES_SQL = f"""
WITH lines AS ({TRANSACTIONS_SQL}),
per_cat AS (
  SELECT customer_id, category, COUNT(*) AS n
  FROM lines WHERE customer_id IS NOT NULL AND category IS NOT NULL
  GROUP BY customer_id, category),
top AS (
  SELECT customer_id, category AS top_category FROM (
    SELECT customer_id, category,
           ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY n DESC, category) AS rk
    FROM per_cat) WHERE rk = 1)
SELECT f.customer_id,
       CAST(DATE '2020-09-22' - MAX(f.date) AS INTEGER) AS recency,
       COUNT(*) AS frequency,
       COALESCE(SUM(f.price), 0.0) AS monetary,
       COUNT(DISTINCT f.category) AS category_diversity,
       AVG(f.price) AS avg_transaction_value,
       ANY_VALUE(t.top_category) AS top_category
FROM lines f LEFT JOIN top t ON f.customer_id = t.customer_id
WHERE f.customer_id IS NOT NULL
GROUP BY f.customer_id
"""


def category_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct product groups bought per customer."""
    return customer_features(spark, data_dir).select("customer_id", "category_diversity")


CATEGORY_DIVERSITY_SQL = f"""
WITH lines AS ({TRANSACTIONS_SQL})
SELECT customer_id, COUNT(DISTINCT category) AS category_diversity
FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def avg_transaction_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean known price per purchase line, per customer."""
    return feat.mean_line_value(load_transactions(spark, data_dir))


AVG_TRANSACTION_VALUE_SQL = f"""
WITH lines AS ({TRANSACTIONS_SQL})
SELECT customer_id, AVG(price) AS avg_transaction_value
FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most-bought product group per customer, ties to the smallest name."""
    return customer_features(spark, data_dir).select("customer_id", "top_category")


TOP_CATEGORY_SQL = f"""
WITH lines AS ({TRANSACTIONS_SQL}),
customers AS (SELECT DISTINCT customer_id FROM lines WHERE customer_id IS NOT NULL),
per_cat AS (
  SELECT customer_id, category, COUNT(*) AS n
  FROM lines WHERE customer_id IS NOT NULL AND category IS NOT NULL
  GROUP BY customer_id, category),
ranked AS (
  SELECT customer_id, category,
         ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY n DESC, category) AS rk
  FROM per_cat)
SELECT c.customer_id, r.category AS top_category
FROM customers c LEFT JOIN ranked r ON c.customer_id = r.customer_id AND r.rk = 1
"""


def customer_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines per customer and product group."""
    return feat.category_counts(load_transactions(spark, data_dir))


CUSTOMER_CATEGORY_COUNTS_SQL = f"""
WITH lines AS ({TRANSACTIONS_SQL})
SELECT customer_id, category, COUNT(*) AS lines
FROM lines WHERE customer_id IS NOT NULL AND category IS NOT NULL
GROUP BY customer_id, category
"""


def purchase_day_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: customer, days since the epoch and price; the compact RFM input."""
    return feat.day_offsets(load_transactions(spark, data_dir), settings.EPOCH)


PURCHASE_DAY_OFFSETS_SQL = f"""
WITH lines AS ({TRANSACTIONS_SQL})
SELECT customer_id, CAST(date - DATE '2018-01-01' AS INTEGER) AS day_offset, price
FROM lines
"""


# Day up to which the stored feature table is first built; later lines are
# merged in as one batch.
UPSERT_SPLIT_DAY = "2020-08-31"


def customer_features_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features built up to the split day, then refreshed by merging the later lines."""
    split = dt.date.fromisoformat(UPSERT_SPLIT_DAY)
    lines = load_transactions(spark, data_dir)
    store = scratch_path(spark, "feature-store")
    feature_store.apply_batch(lines.where(F.col("date") <= F.lit(split)), store, 1)
    feature_store.apply_batch(lines.where(F.col("date") > F.lit(split)), store, 2)
    return feature_store.current_features(spark, store)


CUSTOMER_FEATURES_UPSERT_SQL = CUSTOMER_FEATURES_SQL


def customer_basket_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean spend and mean number of lines per basket, for each customer."""
    return feat.basket_value(spark.read.parquet(tables.table_path(data_dir, "basket_lines")))


CUSTOMER_BASKET_VALUE_SQL = """
WITH baskets AS (
  SELECT customer_id, basket_id, COUNT(*) AS n,
         SUM(CASE WHEN isnan(price) THEN NULL ELSE price END) AS value
  FROM basket_lines WHERE customer_id IS NOT NULL
  GROUP BY customer_id, basket_id)
SELECT customer_id, COUNT(*) AS baskets, AVG(value) AS avg_basket_value,
       SUM(n) / COUNT(*) AS avg_basket_size
FROM baskets GROUP BY customer_id
"""
