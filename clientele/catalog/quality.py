"""Ingest, audit, reconciliation and key jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele import settings
from clientele.catalog.common import TRANSACTIONS_SQL, load_transactions
from clientele.catalog.features import CUSTOMER_RFM_SQL, POINT_IN_TIME_RFM_SQL
from clientele.operators import features as feat
from clientele.operators import keys, quality, reports
from clientele.plans import ingest
from clientele.session import materialize, result_path
from clientele.sources import sinks, tables

MISMATCH_SAMPLE = 5


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shopper register narrowed to id, age and club status."""
    return tables.shoppers(spark, data_dir).select(*ingest.CUSTOMER_COLUMNS)


CUSTOMER_DIMENSION_SQL = "SELECT customer_id, age, club_member_status FROM shoppers"


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, registered shoppers, first and last purchase day."""
    return reports.dataset_summary(
        load_transactions(spark, data_dir), tables.shoppers(spark, data_dir)
    )


DATASET_SUMMARY_SQL = f"""
WITH lines AS ({TRANSACTIONS_SQL})
SELECT (SELECT COUNT(*) FROM lines) AS transactions,
       (SELECT COUNT(*) FROM shoppers) AS customers,
       (SELECT MIN(date) FROM lines) AS first_date,
       (SELECT MAX(date) FROM lines) AS last_date
"""


def dense_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers numbered 0..n-1 in sorted id order."""
    lines = tables.purchase_lines(spark, data_dir)
    return keys.dense_keys(lines, "customer_id", "customer_idx")


DENSE_CUSTOMER_KEYS_SQL = """
SELECT customer_id, ROW_NUMBER() OVER (ORDER BY customer_id) - 1 AS customer_idx
FROM (SELECT DISTINCT customer_id FROM purchase_lines WHERE customer_id IS NOT NULL)
"""


def purchase_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the kinds of dirt in the purchase lines."""
    return quality.purchase_line_audit(
        tables.purchase_lines(spark, data_dir), tables.articles(spark, data_dir)
    )


PURCHASE_LINE_AUDIT_SQL = """
SELECT COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
       COUNT(*) FILTER (WHERE price IS NULL) AS null_price,
       COUNT(*) FILTER (WHERE isnan(price)) AS nan_price,
       COUNT(*) FILTER (WHERE article_id NOT IN (SELECT article_id FROM articles)) AS unknown_article,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT t_dat, customer_id, article_id, price,
                                                 sales_channel_id FROM purchase_lines)) AS repeated_lines,
       COUNT(*) FILTER (WHERE CAST(t_dat AS DATE) < DATE '2018-01-01') AS before_epoch,
       COUNT(*) FILTER (WHERE CAST(t_dat AS DATE) > DATE '2020-09-22') AS after_as_of,
       COUNT(DISTINCT customer_id) AS customers
FROM purchase_lines
"""


def reconcile_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-in-time RFM (left) against all-line RFM (right), per customer.

    The sizes of both sides and the customers per status are saved as the
    current ``reconcile_counts``.
    """
    lines = load_transactions(spark, data_dir)
    left, right = feat.rfm_with_and_without_later_lines(lines, settings.AS_OF)
    compared = materialize(
        quality.reconcile(left, right, "customer_id", ["recency", "frequency"], ["monetary"])
    )
    sinks.write_table(quality.reconciliation_summary(compared), result_path(spark, "reconcile_counts"))
    return compared


RECONCILE_FEATURE_TABLES_SQL = f"""
WITH l AS ({POINT_IN_TIME_RFM_SQL}),
r AS ({CUSTOMER_RFM_SQL})
SELECT COALESCE(l.customer_id, r.customer_id) AS customer_id,
       CASE WHEN r.customer_id IS NULL THEN 'left_only'
            WHEN l.customer_id IS NULL THEN 'right_only'
            WHEN l.recency <> r.recency OR l.frequency <> r.frequency
                 OR ABS(r.monetary - l.monetary) > 1e-6 + 1e-5 * ABS(r.monetary) THEN 'mismatch'
            ELSE 'match' END AS status,
       r.recency - l.recency AS recency_diff,
       r.frequency - l.frequency AS frequency_diff,
       r.monetary - l.monetary AS monetary_diff
FROM l FULL OUTER JOIN r ON l.customer_id = r.customer_id
"""


def reconcile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of both feature tables and customers per status.

    The first mismatching customers, with the values of both sides, are saved
    as the current ``mismatch_sample`` table.
    """
    lines = load_transactions(spark, data_dir)
    left, right = feat.rfm_with_and_without_later_lines(lines, settings.AS_OF)
    compared = materialize(
        quality.reconcile(left, right, "customer_id", ["recency", "frequency"], ["monetary"])
    )
    first = compared.where("status = 'mismatch'").orderBy("customer_id").limit(MISMATCH_SAMPLE).select("customer_id")
    for side, table in (("left", left), ("right", right)):
        values = [F.col(c).alias(f"{side}_{c}") for c in table.columns if c != "customer_id"]
        first = first.join(table.select("customer_id", *values), "customer_id")
    sinks.write_table(first, result_path(spark, "mismatch_sample"))
    return quality.reconciliation_summary(compared).withColumnsRenamed(
        {"match": "matches", "mismatch": "mismatches"}
    ).select("left_rows", "right_rows", "matches", "mismatches", "left_only", "right_only")


RECONCILE_SUMMARY_SQL = f"""
WITH c AS ({RECONCILE_FEATURE_TABLES_SQL})
SELECT COUNT(*) FILTER (WHERE status <> 'right_only') AS left_rows,
       COUNT(*) FILTER (WHERE status <> 'left_only') AS right_rows,
       COUNT(*) FILTER (WHERE status = 'match') AS matches,
       COUNT(*) FILTER (WHERE status = 'mismatch') AS mismatches,
       COUNT(*) FILTER (WHERE status = 'left_only') AS left_only,
       COUNT(*) FILTER (WHERE status = 'right_only') AS right_only
FROM c
"""


def ingest_retail_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw exports to canonical tables, saved as the current ``transactions`` and ``customers``."""
    result = ingest.ingest(spark, data_dir, result_path(spark, "retail"))
    return result.transactions


INGEST_RETAIL_EXPORTS_SQL = TRANSACTIONS_SQL
