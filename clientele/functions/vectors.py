"""Distance expressions between feature columns and fixed centres."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_distance(point: Sequence[Column], center: Sequence[float]) -> Column:
    """Squared Euclidean distance of a point (columns) to a literal centre."""
    terms = [(p - F.lit(float(c))) * (p - F.lit(float(c))) for p, c in zip(point, center)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def nearest_center(
    point: Sequence[Column], centers: Sequence[tuple[int, Sequence[float]]]
) -> Column:
    """Struct ``(distance, center_id)`` of the nearest centre.

    The smallest squared distance wins and equal distances go to the lowest
    id, because structs order field by field. NaN sorts above every number,
    so a point containing NaN gets the lowest id with a NaN distance. A NULL
    coordinate is treated like NaN rather than allowed to win.
    """
    candidates = []
    for center_id, center in sorted(centers, key=lambda c: c[0]):
        d = squared_distance(point, center)
        d = F.coalesce(d, F.lit(float("nan")))
        candidates.append(
            F.struct(d.alias("distance"), F.lit(int(center_id)).alias("center_id"))
        )
    return F.array_min(F.array(*candidates))
