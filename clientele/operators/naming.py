"""Naming clusters by their rank in mean monetary value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientele import settings


def name_segments(
    labelled: DataFrame,
    label: str = "cluster",
    names: Sequence[str] = settings.SEGMENT_NAMES,
) -> DataFrame:
    """One row per non-empty cluster: rank by mean monetary and its segment name.

    Rank 1 is the highest mean (ties to the lower label); ranks past the
    list of names become ``Segment <label>``. The ranking window runs over
    one row per cluster only.
    """
    means = labelled.groupBy(F.col(label).alias("cluster")).agg(
        F.avg("monetary").alias("mean_monetary")
    )
    order = Window.orderBy(F.desc("mean_monetary"), F.asc("cluster"))
    ranked = means.withColumn("rank", F.row_number().over(order).cast("int"))
    named = F.coalesce(
        F.try_element_at(F.array(*[F.lit(n) for n in names]), F.col("rank")),
        F.concat(F.lit("Segment "), F.col("cluster").cast("string")),
    )
    return ranked.select(
        F.col("cluster").cast("int").alias("cluster"),
        "rank",
        "mean_monetary",
        named.alias("segment_name"),
    )
