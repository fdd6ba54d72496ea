"""Reports joining segments, forecasts and the shopper register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clientele import settings
from clientele.catalog import ltv_models, segments
from clientele.catalog.common import load_transactions
from clientele.catalog.ltv_data import LTV_TRAINING_SET_SQL, ltv_training_set
from clientele.catalog.segments import NEAREST_CENTER_LABELS_SQL, SEGMENT_NAMES_SQL
from clientele.operators import features as feat
from clientele.operators import keys, reports
from clientele.plans import segmentation
from clientele.session import materialize
from clientele.sources import tables


def ltv_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted next-quarter spend in exactly 40 equal-width bins."""
    scores = ltv_models.ltv_linear_scores(spark, data_dir)
    return reports.equal_width_histogram(scores, "predicted_ltv", settings.HISTOGRAM_BINS)


def customer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored customer ids in ascending order with their 1-based position."""
    return keys.dense_keys(ltv_training_set(spark, data_dir), "customer_id", "position", start=1)


CUSTOMER_DIRECTORY_SQL = f"""
WITH t AS ({LTV_TRAINING_SET_SQL})
SELECT customer_id, ROW_NUMBER() OVER (ORDER BY customer_id) AS position FROM t
"""


def _segments_and_scores(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Named segments and forecast of all customers, from one pass over the purchase lines."""
    measures = materialize(feat.period_measures(feat.line_measures(load_transactions(spark, data_dir))))
    features = feat.features_from_rollup(feat.category_rollup(measures), settings.AS_OF)
    scores = ltv_models.linear_scores(materialize(feat.ltv_training_set_from_measures(measures)))
    return segmentation.fixed_center_segments(features, tables.segment_centers(spark, data_dir)), scores


def lookup(spark: SparkSession, data_dir: str, requested: DataFrame) -> DataFrame:
    """Segment, cutoff recency and frequency, and predicted spend of requested ids."""
    named, scores = _segments_and_scores(spark, data_dir)
    return reports.customer_lookup(requested, scores, named)


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features, segment, forecast and register attributes in one row per customer."""
    named, scores = _segments_and_scores(spark, data_dir)
    return reports.customer_360(named, scores, tables.shoppers(spark, data_dir))


def segment_ltv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment: scored customers, share who returned, mean actual and predicted spend."""
    named, scores = _segments_and_scores(spark, data_dir)
    return reports.segment_ltv_summary(scores, named)


def segment_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Club status mix and mean age per named segment."""
    return reports.segment_demographics(
        segments.fixed_center_segments(spark, data_dir), tables.shoppers(spark, data_dir)
    )


SEGMENT_DEMOGRAPHICS_SQL = f"""
WITH l AS ({NEAREST_CENTER_LABELS_SQL}),
n AS ({SEGMENT_NAMES_SQL})
SELECT n.segment_name, s.club_member_status, COUNT(*) AS customers, AVG(s.age) AS mean_age
FROM l JOIN n ON n.cluster = l.center_id
LEFT JOIN shoppers s ON s.customer_id = l.customer_id
GROUP BY n.segment_name, s.club_member_status
"""
