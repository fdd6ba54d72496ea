"""What segments are used for: movements between them, recommendations, their best number."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele import settings
from clientele.operators import centers as ctr
from clientele.operators import features as feat
from clientele.operators import kmeans as km
from clientele.operators import naming, scaling, silhouette
from clientele.plans.segmentation import Z_COLUMNS, label_with_centers, standardized_table
from clientele.session import materialize

NEW_CUSTOMER = "New Customer"


def segment_migration(
    lines: DataFrame, centers: DataFrame, earlier: dt.date = settings.CUTOFF, later: dt.date = settings.AS_OF
) -> DataFrame:
    """Customers per pair of ``from_segment`` at ``earlier`` and ``to_segment`` at ``later``.

    Both snapshots come from one pass over the lines. They share the scaling
    and the segment names of the later one, so a customer only changes segment
    by its own purchases.
    """
    measures = materialize(feat.period_measures(feat.line_measures(lines), earlier, later))

    def snapshot(day: dt.date) -> DataFrame:
        known = feat.category_rollup(measures.where(F.col("date") <= F.lit(day)))
        return scaling.model_ready(feat.features_from_rollup(known, day))

    now = materialize(snapshot(later))
    scaler = scaling.fit_scaler(now, settings.SEGMENT_FEATURES)
    fixed = ctr.load_centers(centers, len(Z_COLUMNS))
    current = ctr.assign_nearest(scaler.transform(now), Z_COLUMNS, fixed)
    before = ctr.assign_nearest(scaler.transform(snapshot(earlier)), Z_COLUMNS, fixed)
    moves = (
        current.select("customer_id", F.col("center_id").alias("to_center"))
        .join(before.select("customer_id", F.col("center_id").alias("from_center")), "customer_id", "left")
        .groupBy("from_center", "to_center")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    names = materialize(naming.name_segments(current, "center_id").select("cluster", "segment_name"))
    for side in ("from", "to"):  # both tables have a few rows per centre
        name = F.coalesce("segment_name", F.concat(F.lit("Segment "), F.col(f"{side}_center").cast("string")))
        moves = moves.join(F.broadcast(names), F.col(f"{side}_center") == F.col("cluster"), "left").select(
            *moves.columns, F.coalesce(name, F.lit(NEW_CUSTOMER)).alias(f"{side}_segment")
        )
    return moves.select("from_segment", "to_segment", "customers")


def segment_recommendations(lines: DataFrame, centers: DataFrame, top: int = settings.RECOMMENDATIONS) -> DataFrame:
    """The ``top`` categories most bought in a customer's segment that it never bought itself.

    Each segment's categories are ranked once; a customer's row then skips
    those it knows, so customers are never paired with categories.
    """
    rollup = materialize(feat.category_rollup(feat.line_measures(lines)))
    labelled = label_with_centers(standardized_table(feat.features_from_rollup(rollup)), centers)
    names = naming.name_segments(labelled, "center_id").select(F.col("cluster").alias("center_id"), "segment_name")
    bought = rollup.groupBy("customer_id").agg(F.collect_set("category").alias("bought"))
    customers = materialize(labelled.select("customer_id", "center_id").join(bought, "customer_id"))
    sizes = customers.groupBy("center_id").agg(F.count(F.lit(1)).alias("size"))
    buyers = (
        customers.select("center_id", F.explode("bought").alias("category"))
        .groupBy("center_id", "category").agg(F.count(F.lit(1)).alias("buyers"))
    )
    # A row per segment, with the catalogue's product groups.
    ranked = materialize(
        buyers.groupBy("center_id")
        .agg(F.array_sort(F.collect_list(F.struct((-F.col("buyers")).alias("rank"), "category"))).alias("ranked"))
        .join(sizes, "center_id").join(names, "center_id")
    )
    unknown = F.slice(F.filter("ranked", lambda x: ~F.array_contains("bought", x["category"])), 1, top)
    return (
        customers.join(F.broadcast(ranked), "center_id")
        .select("customer_id", "segment_name", "size", F.posexplode(unknown).alias("place", "found"))
        .select(
            "customer_id", (F.col("place") + 1).alias("position"), "segment_name", F.col("found.category").alias("category"),
            (-F.col("found.rank") / F.col("size")).alias("buyer_share"),
        )
    )


def segment_count_search(
    features: DataFrame, counts: Iterable[int] = settings.SEGMENT_COUNTS,
    seed: int = settings.SEED, sample_size: int = settings.SILHOUETTE_SAMPLE,
) -> DataFrame:
    """Cost and silhouette of k-means for each number of segments, the best silhouette selected.

    The silhouette is estimated on a uniform sample and null with fewer than
    two non-empty clusters. Ties go to the smaller number.
    """
    points = materialize(standardized_table(features).select("customer_id", *Z_COLUMNS))
    found = []
    for k in counts:
        labelled = km.kmeans_labels(points, Z_COLUMNS, k, seed)
        clusters, sse = labelled.agg(F.count_distinct("cluster"), F.sum("distance")).first()
        score = None
        if clusters > 1:
            score = silhouette.estimate(labelled, Z_COLUMNS, "cluster", "customer_id", sample_size, seed).first()["silhouette"]
        found.append((k, clusters, sse, score))
    best = min((r for r in found if r[3] is not None), key=lambda r: (-r[3], r[0]), default=None)
    return features.sparkSession.createDataFrame(
        [(*r, r is best) for r in found], "k int, clusters bigint, sse double, silhouette double, selected boolean"
    )
