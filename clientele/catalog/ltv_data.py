"""Time-split training data for the lifetime-value forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele import settings
from clientele.catalog.common import TRANSACTIONS_SQL, load_transactions
from clientele.operators import features as feat
from clientele.operators import regression
from clientele.operators import transactions as tx


def ltv_window_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line labelled history (to the cutoff) or target (the next 84 days)."""
    return tx.window_split(
        load_transactions(spark, data_dir), settings.CUTOFF, settings.TARGET_END
    )


LTV_WINDOW_SPLIT_SQL = f"""
WITH lines AS ({TRANSACTIONS_SQL})
SELECT customer_id, date, price, category,
       CASE WHEN date <= DATE '2020-06-30' THEN 'history' ELSE 'target' END AS window_label
FROM lines WHERE date <= DATE '2020-09-22'
"""


def future_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per customer in the target window after the cutoff."""
    lines = load_transactions(spark, data_dir, after=settings.CUTOFF, until=settings.TARGET_END)
    return feat.future_spend(lines, settings.CUTOFF, settings.TARGET_END)


FUTURE_SPEND_SQL = f"""
WITH lines AS ({TRANSACTIONS_SQL})
SELECT customer_id, COALESCE(SUM(price), 0.0) AS future_spend
FROM lines
WHERE customer_id IS NOT NULL AND date > DATE '2020-06-30' AND date <= DATE '2020-09-22'
GROUP BY customer_id
"""


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM and category diversity over the history window, recency at the cutoff."""
    lines = load_transactions(spark, data_dir, until=settings.CUTOFF)
    return feat.history_features(lines, settings.CUTOFF)


HISTORY_FEATURES_SQL = f"""
WITH lines AS ({TRANSACTIONS_SQL})
SELECT customer_id,
       CAST(DATE '2020-06-30' - MAX(date) AS INTEGER) AS recency,
       COUNT(*) AS frequency,
       COALESCE(SUM(price), 0.0) AS monetary,
       COUNT(DISTINCT category) AS category_diversity
FROM lines WHERE customer_id IS NOT NULL AND date <= DATE '2020-06-30'
GROUP BY customer_id
"""


def ltv_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """History features at the cutoff with next-quarter spend as the label."""
    return feat.ltv_training_set(
        load_transactions(spark, data_dir), settings.CUTOFF, settings.TARGET_END
    )


LTV_TRAINING_SET_SQL = f"""
WITH lines AS ({TRANSACTIONS_SQL}),
hist AS ({HISTORY_FEATURES_SQL.replace(f"WITH lines AS ({TRANSACTIONS_SQL})", "")}),
fut AS (
  SELECT customer_id, SUM(price) AS future_spend FROM lines
  WHERE customer_id IS NOT NULL AND date > DATE '2020-06-30' AND date <= DATE '2020-09-22'
  GROUP BY customer_id)
SELECT h.*, COALESCE(f.future_spend, 0.0) AS future_spend
FROM hist h LEFT JOIN fut f ON h.customer_id = f.customer_id
"""


def holdout_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 80/20 split of the training customers by a hash of the id."""
    data = ltv_training_set(spark, data_dir)
    return data.select(
        "customer_id",
        regression.is_test_customer(F.col("customer_id")).alias("is_test"),
    )


HOLDOUT_ASSIGNMENT_SQL = f"""
WITH t AS ({LTV_TRAINING_SET_SQL})
SELECT customer_id,
       ('0x' || substr(md5('42:' || customer_id), 1, 8))::UBIGINT < 858993459.2 AS is_test
FROM t
"""
