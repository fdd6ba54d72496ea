"""Segmentation jobs: z-scores, stored-centre labels, components, names, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientele import settings
from clientele.catalog.common import load_transactions
from clientele.catalog.features import CUSTOMER_FEATURES_SQL
from clientele.operators import centers as ctr
from clientele.operators import features as feat
from clientele.operators import kmeans as km
from clientele.operators import naming, pca, silhouette
from clientele.plans import segmentation as seg
from clientele.session import materialize, result_path
from clientele.sources import tables


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.customer_features(load_transactions(spark, data_dir), settings.AS_OF)


def _standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.standardized_table(_features(spark, data_dir))


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    z = _standardized(spark, data_dir)
    return seg.label_with_centers(z, tables.segment_centers(spark, data_dir))


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population z-scores of the five segmentation features per customer."""
    return _standardized(spark, data_dir).select("customer_id", *seg.Z_COLUMNS)


# DuckDB: z-scores of the five features, a missing mean line value as 0.
STANDARDIZED_FEATURES_SQL = f"""
WITH f AS ({CUSTOMER_FEATURES_SQL}),
m AS (SELECT customer_id, recency, frequency, monetary, category_diversity,
             COALESCE(avg_transaction_value, 0.0) AS atv FROM f),
s AS (SELECT AVG(recency) AS m1, STDDEV_POP(recency) AS s1,
             AVG(frequency) AS m2, STDDEV_POP(frequency) AS s2,
             AVG(monetary) AS m3, STDDEV_POP(monetary) AS s3,
             AVG(category_diversity) AS m4, STDDEV_POP(category_diversity) AS s4,
             AVG(atv) AS m5, STDDEV_POP(atv) AS s5 FROM m)
SELECT customer_id,
       CASE WHEN s1 = 0 THEN 0.0 ELSE (recency - m1) / s1 END AS z_recency,
       CASE WHEN s2 = 0 THEN 0.0 ELSE (frequency - m2) / s2 END AS z_frequency,
       CASE WHEN s3 = 0 THEN 0.0 ELSE (monetary - m3) / s3 END AS z_monetary,
       CASE WHEN s4 = 0 THEN 0.0 ELSE (category_diversity - m4) / s4 END AS z_category_diversity,
       CASE WHEN s5 = 0 THEN 0.0 ELSE (atv - m5) / s5 END AS z_avg_transaction_value
FROM m, s
"""


def nearest_center_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest stored centre and squared distance per customer."""
    return _labelled(spark, data_dir).select("customer_id", "center_id", "distance")


NEAREST_CENTER_LABELS_SQL = f"""
WITH z AS ({STANDARDIZED_FEATURES_SQL}),
d AS (
  SELECT z.customer_id, c.center_id,
         (z_recency - c.center[1]) ** 2 + (z_frequency - c.center[2]) ** 2
         + (z_monetary - c.center[3]) ** 2 + (z_category_diversity - c.center[4]) ** 2
         + (z_avg_transaction_value - c.center[5]) ** 2 AS distance
  FROM z CROSS JOIN segment_centers c),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY distance, center_id) AS rk FROM d)
SELECT customer_id, center_id, distance FROM r WHERE rk = 1
"""


def segment_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and within-cluster squared distance per stored centre."""
    labelled = _labelled(spark, data_dir)
    return ctr.inertia(labelled, tables.segment_centers(spark, data_dir))


SEGMENT_INERTIA_SQL = f"""
WITH l AS ({NEAREST_CENTER_LABELS_SQL})
SELECT c.center_id, COUNT(l.customer_id) AS customers, COALESCE(SUM(l.distance), 0.0) AS sse
FROM segment_centers c LEFT JOIN l ON c.center_id = l.center_id
GROUP BY c.center_id
"""


def segment_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-empty stored-centre cluster named by its rank in mean monetary."""
    return naming.name_segments(_labelled(spark, data_dir), label="center_id")


SEGMENT_NAMES_SQL = f"""
WITH l AS ({NEAREST_CENTER_LABELS_SQL}),
f AS ({CUSTOMER_FEATURES_SQL}),
m AS (SELECT l.center_id AS cluster, AVG(f.monetary) AS mean_monetary
      FROM l JOIN f ON l.customer_id = f.customer_id GROUP BY l.center_id),
r AS (SELECT cluster, CAST(ROW_NUMBER() OVER (ORDER BY mean_monetary DESC, cluster) AS INTEGER) AS rank,
             mean_monetary FROM m)
SELECT cluster, rank, mean_monetary,
       CASE rank WHEN 1 THEN 'Loyal High-Spenders' WHEN 2 THEN 'Category Loyalists'
                 WHEN 3 THEN 'Seasonal Bargain Hunters' WHEN 4 THEN 'One-Time Buyers'
                 ELSE 'Segment ' || CAST(cluster AS VARCHAR) END AS segment_name
FROM r
"""


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers projected on the first two principal components of their z-scores."""
    z = materialize(_standardized(spark, data_dir))
    fit = pca.fit_pca(z, seg.Z_COLUMNS, 2)
    return fit.project(z).select("customer_id", "pca_x", "pca_y")


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loadings and explained variance shares of the two principal components."""
    z = _standardized(spark, data_dir)
    fit = pca.fit_pca(z, seg.Z_COLUMNS, 2)
    rows = [
        (i + 1, *[float(v) for v in comp], float(ratio))
        for i, (comp, ratio) in enumerate(zip(fit.components, fit.explained_variance_ratio))
    ]
    schema = T.StructType(
        [T.StructField("component", T.IntegerType())]
        + [T.StructField(c, T.DoubleType()) for c in settings.SEGMENT_FEATURES]
        + [T.StructField("explained_variance_ratio", T.DoubleType())]
    )
    return spark.createDataFrame(rows, schema)


def fixed_center_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible segment table: stored-centre clusters, display coordinates, names."""
    return seg.fixed_center_segments(
        _features(spark, data_dir), tables.segment_centers(spark, data_dir)
    )


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean unscaled features and size of each stored-centre cluster."""
    segments = fixed_center_segments(spark, data_dir)
    return segments.groupBy("cluster").agg(
        *[F.avg(c).alias(c) for c in settings.SEGMENT_FEATURES],
        F.count(F.lit(1)).alias("customers"),
    )


CLUSTER_PROFILE_SQL = f"""
WITH l AS ({NEAREST_CENTER_LABELS_SQL}),
f AS ({CUSTOMER_FEATURES_SQL})
SELECT l.center_id AS cluster, AVG(recency) AS recency, AVG(frequency) AS frequency,
       AVG(monetary) AS monetary, AVG(category_diversity) AS category_diversity,
       AVG(avg_transaction_value) AS avg_transaction_value, COUNT(*) AS customers
FROM l JOIN f ON l.customer_id = f.customer_id
GROUP BY l.center_id
"""


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean features per named segment, one decimal with halves to even, and sizes."""
    return seg.segment_profile(fixed_center_segments(spark, data_dir))


SEGMENT_PROFILE_SQL = f"""
WITH l AS ({NEAREST_CENTER_LABELS_SQL}),
f AS ({CUSTOMER_FEATURES_SQL}),
n AS ({SEGMENT_NAMES_SQL})
SELECT n.segment_name,
       ROUND_EVEN(AVG(recency), 1) AS recency, ROUND_EVEN(AVG(frequency), 1) AS frequency,
       ROUND_EVEN(AVG(monetary), 1) AS monetary,
       ROUND_EVEN(AVG(category_diversity), 1) AS category_diversity,
       ROUND_EVEN(AVG(avg_transaction_value), 1) AS avg_transaction_value,
       COUNT(*) AS n_customers
FROM l JOIN f ON l.customer_id = f.customer_id JOIN n ON n.cluster = l.center_id
GROUP BY n.segment_name
"""


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per named segment, largest first."""
    segments = fixed_center_segments(spark, data_dir)
    sizes = segments.groupBy("segment_name").agg(F.count(F.lit(1)).alias("customers"))
    return sizes.orderBy(F.desc("customers"), F.asc("segment_name"))


SEGMENT_SIZES_SQL = f"""
WITH l AS ({NEAREST_CENTER_LABELS_SQL}),
n AS ({SEGMENT_NAMES_SQL})
SELECT n.segment_name, COUNT(*) AS customers
FROM l JOIN n ON n.cluster = l.center_id
GROUP BY n.segment_name ORDER BY customers DESC, segment_name
"""


def segment_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: display coordinates, segment, RFM and diversity for a chart."""
    return fixed_center_segments(spark, data_dir).select(
        "customer_id", "pca_x", "pca_y", "segment_name",
        "recency", "frequency", "monetary", "category_diversity",
    )


def _silhouette_input(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = _labelled(spark, data_dir)
    return materialize(labelled.select("customer_id", "center_id", *seg.Z_COLUMNS))


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of the stored-centre labels, estimated on a uniform sample."""
    found = silhouette.estimate(
        _silhouette_input(spark, data_dir), seg.Z_COLUMNS, "center_id", "customer_id",
        settings.SILHOUETTE_SAMPLE, settings.SEED,
    )
    return found.select("silhouette", "clusters")


def segment_silhouette_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact silhouette over the 10,000 customers with the smallest seeded hash."""
    points = _silhouette_input(spark, data_dir)
    sample = silhouette.hash_sample(
        points, "customer_id", settings.SILHOUETTE_SAMPLE, settings.SEED
    )
    result = silhouette.silhouette(sample, seg.Z_COLUMNS, "center_id", "customer_id")
    return result.select("sampled", "silhouette")


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means (k = 4, seed 42) on the z-scores: cluster and squared distance per customer."""
    z = materialize(_standardized(spark, data_dir).select("customer_id", *seg.Z_COLUMNS))
    labelled = km.kmeans_labels(z, seg.Z_COLUMNS, settings.K_SEGMENTS, settings.SEED)
    return labelled.select("customer_id", F.col("cluster").cast("int"), "distance")


def _segmentation(spark: SparkSession, data_dir: str) -> seg.Segmentation:
    return seg.kmeans_segmentation(_features(spark, data_dir), result_path(spark, "customer_segments"))


def customer_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full k-means segmentation, saved as the current ``customer_segments`` table."""
    return _segmentation(spark, data_dir).segments


def kmeans_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette of the fitted k-means segmentation, estimated on a uniform sample."""
    return _segmentation(spark, data_dir).silhouette


def kmeans_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean features and customers per segment of the fitted k-means segmentation."""
    return _segmentation(spark, data_dir).profile
