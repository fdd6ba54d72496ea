"""Small daily summaries that answer questions about any period.

A summary is a sketch: of fixed size, and mergeable with those of other days. So a
period is answered from one row per day instead of all its lines.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Size of quantile sketches; ranks are off by about 0.2%.
QUANTILE_SIZE = 1600
#: Distinct-count sketches have 2 to this power counters; counts are off by about 0.8%.
DISTINCT_LOG_SIZE = 14


def daily_spend(lines: DataFrame, segments: DataFrame, size: int = QUANTILE_SIZE) -> DataFrame:
    """One summary per segment and day of what each customer spent on that day.

    ``segments`` names each customer's ``segment_name``. Lines without a
    customer or a price are ignored.
    """
    spent = lines.where("customer_id is not null and price is not null").groupBy("customer_id", "date").agg(
        F.sum("price").alias("value")
    )
    return spent.join(segments.select("customer_id", "segment_name"), "customer_id").groupBy("segment_name", "date").agg(
        F.count(F.lit(1)).alias("shopping_days"), F.kll_sketch_agg_double("value", size).alias("spend")
    )


def spend_percentiles(summaries: DataFrame, period=None, percentiles: Iterable[int] = (50, 90, 99)) -> DataFrame:
    """Percentiles of daily spend per segment and period, by default the calendar month.

    ``period`` is an expression over ``date``; it can group the days in any way.
    """
    month = F.trunc("date", "month").alias("month")
    merged = summaries.groupBy("segment_name", month if period is None else period).agg(
        F.sum("shopping_days").alias("shopping_days"), F.kll_merge_agg_double("spend").alias("spend")
    )
    found = [F.kll_sketch_get_quantile_double("spend", F.lit(p / 100)).alias(f"p{p}") for p in percentiles]
    return merged.select(*merged.columns[:-1], *found)


def daily_customers(lines: DataFrame, log_size: int = DISTINCT_LOG_SIZE) -> DataFrame:
    """One summary per day of which customers bought; lines without a customer are ignored."""
    return lines.where("customer_id is not null").groupBy("date").agg(
        F.hll_sketch_agg("customer_id", log_size).alias("customers")
    )


def active_customers(summaries: DataFrame, windows: Iterable[int] = (7, 28, 84)) -> DataFrame:
    """Estimated number of different customers in the ``window_days`` days up to each stored day."""
    days = summaries.withColumn("day", F.unix_date("date"))
    found = None
    for n in windows:
        reach = Window.partitionBy("window_days").orderBy("day").rangeBetween(1 - n, 0)  # a row per day
        rows = days.withColumn("window_days", F.lit(n)).select(
            "date", "window_days", F.hll_sketch_estimate(F.hll_union_agg("customers").over(reach)).cast("double").alias("customers")
        )
        found = rows if found is None else found.unionByName(rows)
    return found
