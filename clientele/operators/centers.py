"""Assigning points to fixed centres and measuring the assignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.functions.vectors import nearest_center


def load_centers(centers: DataFrame, dims: int) -> list[tuple[int, list[float]]]:
    """Read ``(center_id, center)`` rows of a stored model, checking their shape."""
    rows = centers.select("center_id", "center").collect()
    if not rows:
        raise ValueError("the centre table is empty")
    out = []
    for r in rows:
        if r["center"] is None or len(r["center"]) != dims:
            got = None if r["center"] is None else len(r["center"])
            raise ValueError(
                f"centre {r['center_id']} has {got} coordinates, expected {dims}"
            )
        out.append((int(r["center_id"]), [float(v) for v in r["center"]]))
    ids = [c[0] for c in out]
    if len(set(ids)) != len(ids):
        raise ValueError("centre ids repeat")
    return out


def assign_nearest(
    df: DataFrame,
    point_cols: Sequence[str],
    centers: Sequence[tuple[int, Sequence[float]]],
    label: str = "center_id",
) -> DataFrame:
    """Add ``label`` (nearest centre, ties to the lowest id) and squared ``distance``.

    A narrow projection: no shuffle, no join; the centres are literals.
    """
    best = nearest_center([F.col(c) for c in point_cols], centers)
    return df.withColumn("__best", best).select(
        *df.columns,
        F.col("__best.center_id").alias(label),
        F.col("__best.distance").alias("distance"),
    )


def inertia(labelled: DataFrame, centers: DataFrame, label: str = "center_id") -> DataFrame:
    """Per centre: customers assigned and their summed squared distance, empty ones 0."""
    per = labelled.groupBy(F.col(label).alias("center_id")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("distance").alias("sse")
    )
    # Both sides hold one row per centre.
    ids = centers.select("center_id")
    return ids.join(F.broadcast(per), "center_id", "left").select(
        "center_id",
        F.coalesce("customers", F.lit(0).cast("long")).alias("customers"),
        F.coalesce("sse", F.lit(0.0)).alias("sse"),
    )
