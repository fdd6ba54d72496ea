"""Numbering rows in sorted order, without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientele.session import materialize


def dense_keys(values: DataFrame, key: str, index: str, start: int = 0) -> DataFrame:
    """Number the distinct non-null ``key`` values ``start``, ``start + 1``, ... in sorted order."""
    distinct = values.select(key).where(F.col(key).isNotNull()).distinct()
    return number_rows(distinct, [F.asc(key)], index, start)


def number_rows(rows: DataFrame, order: Sequence[Column], index: str, start: int = 0) -> DataFrame:
    """Add ``index``: the place of each row in ``order``, counted from ``start``.

    A global sort range-partitions the rows; each is tagged
    with its partition and position, and the tagged table is checkpointed so
    sampled range bounds cannot change between the two reads. Partition
    sizes (one row per partition) give each partition's offset, which is
    broadcast back. The numbering has no gaps and does not depend on the
    partitioning.
    """
    tagged = materialize(
        rows.orderBy(*order).select(
            "*",
            F.spark_partition_id().alias("__part"),
            F.monotonically_increasing_id().alias("__pos"),
        )
    )
    sizes = tagged.groupBy("__part").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__pos").alias("__first")
    )
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "__part",
        "__first",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"),
    )
    # One row per partition: a bounded broadcast.
    joined = tagged.join(F.broadcast(offsets), "__part")
    idx = F.lit(start) + F.col("__offset") + F.col("__pos") - F.col("__first")
    return joined.select(*rows.columns, idx.cast("long").alias(index))
