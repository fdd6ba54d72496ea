"""Jobs that act on segments and forecasts: migration, recommendations, churn, campaigns, refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele import settings
from clientele.catalog.common import TRANSACTIONS_SQL, load_transactions
from clientele.catalog.features import CUSTOMER_CATEGORY_COUNTS_SQL
from clientele.catalog.segments import NEAREST_CENTER_LABELS_SQL, SEGMENT_NAMES_SQL
from clientele.operators import churn, experiments, regression
from clientele.operators import features as feat
from clientele.plans import erasure, ltv, refresh, segment_insights, segmentation
from clientele.session import materialize, result_path
from clientele.sources import tables


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per pair of segments before and after the last quarter."""
    lines = load_transactions(spark, data_dir, until=settings.AS_OF)
    return segment_insights.segment_migration(lines, tables.segment_centers(spark, data_dir))


def _snapshot_sql(day: str) -> str:
    return f"""
  SELECT customer_id, CAST(DATE '{day}' - MAX(date) AS INTEGER) AS recency, COUNT(*) AS frequency,
         COALESCE(SUM(price), 0.0) AS monetary, COUNT(DISTINCT category) AS diversity,
         COALESCE(AVG(price), 0.0) AS atv
  FROM lines WHERE customer_id IS NOT NULL AND date <= DATE '{day}' GROUP BY customer_id"""


def _scales_sql(snapshot: str) -> str:
    return f"""
s AS (SELECT AVG(recency) AS m1, STDDEV_POP(recency) AS s1, AVG(frequency) AS m2, STDDEV_POP(frequency) AS s2,
             AVG(monetary) AS m3, STDDEV_POP(monetary) AS s3, AVG(diversity) AS m4, STDDEV_POP(diversity) AS s4,
             AVG(atv) AS m5, STDDEV_POP(atv) AS s5 FROM {snapshot})"""


_DISTANCE_SQL = """
           COALESCE((recency - m1) / NULLIF(s1, 0) - center[1], -center[1]) ** 2
           + COALESCE((frequency - m2) / NULLIF(s2, 0) - center[2], -center[2]) ** 2
           + COALESCE((monetary - m3) / NULLIF(s3, 0) - center[3], -center[3]) ** 2
           + COALESCE((diversity - m4) / NULLIF(s4, 0) - center[4], -center[4]) ** 2
           + COALESCE((atv - m5) / NULLIF(s5, 0) - center[5], -center[5]) ** 2"""
_NAME_SQL = """
             CASE rank WHEN 1 THEN 'Loyal High-Spenders' WHEN 2 THEN 'Category Loyalists'
                       WHEN 3 THEN 'Seasonal Bargain Hunters' WHEN 4 THEN 'One-Time Buyers'
                       ELSE 'Segment ' || CAST(c.center_id AS VARCHAR) END"""


# DuckDB: both snapshots scaled by the later one, labelled, and named by the later one.
SEGMENT_MIGRATION_SQL = f"""
WITH lines AS ({TRANSACTIONS_SQL}),
later AS ({_snapshot_sql("2020-09-22")}),
earlier AS ({_snapshot_sql("2020-06-30")}),
{_scales_sql("later")},
both_days AS (SELECT 1 AS now, * FROM later UNION ALL SELECT 0, * FROM earlier),
d AS (
  SELECT now, customer_id, monetary, center_id,
         ROW_NUMBER() OVER (PARTITION BY now, customer_id ORDER BY
           {_DISTANCE_SQL}, center_id) AS rk
  FROM both_days, s, segment_centers),
l AS (SELECT * FROM d WHERE rk = 1),
r AS (SELECT center_id, ROW_NUMBER() OVER (ORDER BY AVG(monetary) DESC, center_id) AS rank
      FROM l WHERE now = 1 GROUP BY center_id),
n AS (SELECT c.center_id,
             {_NAME_SQL} AS name
      FROM segment_centers c LEFT JOIN r ON c.center_id = r.center_id)
SELECT COALESCE(nf.name, 'New Customer') AS from_segment, nt.name AS to_segment, COUNT(*) AS customers
FROM l t JOIN n nt ON nt.center_id = t.center_id
LEFT JOIN l f ON f.now = 0 AND f.customer_id = t.customer_id
LEFT JOIN n nf ON nf.center_id = f.center_id
WHERE t.now = 1 GROUP BY ALL
"""


def segment_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three product groups per customer, popular in its segment and new to it."""
    return segment_insights.segment_recommendations(
        load_transactions(spark, data_dir), tables.segment_centers(spark, data_dir)
    )


# DuckDB: every category of the customer's segment that it lacks, ranked by its buyers.
SEGMENT_RECOMMENDATIONS_SQL = f"""
WITH l AS ({NEAREST_CENTER_LABELS_SQL}),
n AS ({SEGMENT_NAMES_SQL}),
c AS ({CUSTOMER_CATEGORY_COUNTS_SQL}),
sizes AS (SELECT center_id, COUNT(*) AS size FROM l GROUP BY center_id),
shares AS (SELECT l.center_id, c.category, COUNT(*) AS buyers FROM c JOIN l ON c.customer_id = l.customer_id
           GROUP BY l.center_id, c.category),
ranked AS (
  SELECT l.customer_id, l.center_id, s.category, s.buyers,
         ROW_NUMBER() OVER (PARTITION BY l.customer_id ORDER BY s.buyers DESC, s.category) AS position
  FROM l JOIN shares s ON s.center_id = l.center_id
  ANTI JOIN c ON c.customer_id = l.customer_id AND c.category = s.category)
SELECT r.customer_id, CAST(r.position AS INTEGER) AS position, n.segment_name, r.category, r.buyers / z.size AS buyer_share
FROM ranked r JOIN n ON n.cluster = r.center_id JOIN sizes z ON z.center_id = r.center_id
WHERE r.position <= 3
"""


def segment_count_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two to eight k-means segments compared by silhouette."""
    return segment_insights.segment_count_search(feat.customer_features(load_transactions(spark, data_dir)))


def churn_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of buying nothing in the quarter after the cutoff, learned on training customers."""
    lines = load_transactions(spark, data_dir, until=settings.TARGET_END)
    data = materialize(feat.churn_training_set(lines))
    is_test = regression.is_test_customer(F.col("customer_id"))
    probability = churn.fit_churn(data.where(~is_test))
    return data.select(
        "customer_id", *settings.LTV_FEATURES, "churned", is_test.alias("is_test"),
        probability.alias("churn_probability"),
    )


def next_quarter_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected spend after the export day and spending tier; saved as the current table."""
    lines = load_transactions(spark, data_dir, until=settings.AS_OF)
    found = ltv.next_quarter(lines, result_path(spark, "next_quarter_forecast"))
    return found.select("customer_id", *settings.LTV_FEATURES, "model", "predicted_ltv", "tier")


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored tables rebuilt from one export, with their sizes."""
    return refresh.refresh(spark, data_dir, result_path(spark, "nightly"))


def erase_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all stored tables and erase the customers who left the club from them."""
    folder = result_path(spark, "nightly")
    refresh.refresh(spark, data_dir, folder)
    left = tables.shoppers(spark, data_dir).where(F.col("club_member_status") == "LEFT CLUB")
    return erasure.erase_customers(left, folder, refresh.TABLES)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the spend forecast on four past quarters its models had not seen."""
    return ltv.backtest(load_transactions(spark, data_dir, until=settings.TARGET_END))


def campaign_test_simulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where a campaign that lifts spending by a tenth would show, per segment at the cutoff."""
    data = feat.ltv_training_set(load_transactions(spark, data_dir, until=settings.TARGET_END))
    history = load_transactions(spark, data_dir, until=settings.CUTOFF)
    segments = segmentation.fixed_center_segments(
        feat.customer_features(history, settings.CUTOFF), tables.segment_centers(spark, data_dir)
    )
    treated = experiments.gets_campaign(F.col("customer_id"))
    spend = F.col("future_spend") * F.when(treated, 1 + settings.CAMPAIGN_UPLIFT).otherwise(1.0)
    customers = data.join(segments.select("customer_id", "segment_name"), "customer_id")
    return experiments.compare_groups(customers, "segment_name", treated, spend)


# DuckDB: segments of the snapshot at the cutoff, spend raised by a tenth for the treated half.
CAMPAIGN_TEST_SIMULATION_SQL = f"""
WITH lines AS ({TRANSACTIONS_SQL}),
snapshot AS ({_snapshot_sql("2020-06-30")}),
{_scales_sql("snapshot")},
d AS (
  SELECT customer_id, monetary, center_id,
         ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY {_DISTANCE_SQL}, center_id) AS rk
  FROM snapshot, s, segment_centers),
r AS (SELECT center_id, ROW_NUMBER() OVER (ORDER BY AVG(monetary) DESC, center_id) AS rank
      FROM d WHERE rk = 1 GROUP BY center_id),
n AS (SELECT c.center_id, {_NAME_SQL} AS segment_name FROM r c),
spent AS (SELECT customer_id, SUM(price) AS spend FROM lines
          WHERE date > DATE '2020-06-30' AND date <= DATE '2020-09-22' GROUP BY customer_id),
t AS (SELECT segment_name, ('0x' || substr(md5('campaign:' || d.customer_id), 1, 8))::UBIGINT < 2147483648 AS treated,
             COALESCE(spend, 0.0) AS spend
      FROM d JOIN n ON n.center_id = d.center_id LEFT JOIN spent ON spent.customer_id = d.customer_id WHERE rk = 1),
g AS (SELECT segment_name, COUNT(*) FILTER (treated) AS treated, COUNT(*) FILTER (NOT treated) AS control,
             AVG(spend * 1.1) FILTER (treated) AS treated_mean, AVG(spend) FILTER (NOT treated) AS control_mean,
             SQRT(VAR_SAMP(spend * 1.1) FILTER (treated) / COUNT(*) FILTER (treated)
                  + VAR_SAMP(spend) FILTER (NOT treated) / COUNT(*) FILTER (NOT treated)) AS standard_error
      FROM t GROUP BY segment_name)
SELECT segment_name, treated, control, treated_mean, control_mean, treated_mean - control_mean AS difference,
       standard_error, ABS(treated_mean - control_mean) > 1.96 * standard_error AS significant
FROM g
"""
