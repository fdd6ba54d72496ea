"""Customer features over an order-line star schema.

Lines come from ``lineitem`` joined to ``orders`` on the order key; the
customer is the order's customer, the day its order date and the price the
line's extended price, summed exactly as a two-decimal amount. The part's
brand serves as the category.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele import settings
from clientele.functions.columns import days_between
from clientele.operators import features as feat

AMOUNT = "decimal(18,2)"


def _orders(orders: DataFrame) -> DataFrame:
    return orders.select(
        F.col("o_orderkey"),
        F.col("o_custkey").alias("customer_id"),
        F.col("o_orderdate").cast("date").alias("date"),
    )


def order_rfm(
    lineitem: DataFrame, orders: DataFrame, as_of: dt.date
) -> DataFrame:
    """RFM per order customer.

    Lines are first summed per order, which shrinks the join input by the
    number of lines per order; the order aggregate is hash-partitioned on the
    order key, which is what the join needs, so it adds no exchange.
    """
    per_order = lineitem.groupBy("l_orderkey").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("l_extendedprice").cast(AMOUNT)).alias("spend"),
    )
    joined = per_order.join(
        _orders(orders), F.col("l_orderkey") == F.col("o_orderkey"), "inner"
    ).where(F.col("customer_id").isNotNull())
    agg = joined.groupBy("customer_id").agg(
        F.max("date").alias("last_date"),
        F.sum("lines").alias("frequency"),
        F.sum("spend").alias("spend"),
    )
    return agg.select(
        "customer_id",
        days_between(as_of, F.col("last_date")).alias("recency"),
        "frequency",
        F.coalesce(F.col("spend").cast("double"), F.lit(0.0)).alias("monetary"),
    )


def order_line_measures(
    lineitem: DataFrame,
    orders: DataFrame,
    part: DataFrame,
) -> DataFrame:
    """One measure row per order line with its customer, day and brand."""
    brands = part.select("p_partkey", F.col("p_brand").alias("category"))
    lines = lineitem.join(brands, F.col("l_partkey") == F.col("p_partkey"), "left")
    joined = lines.join(
        _orders(orders), F.col("l_orderkey") == F.col("o_orderkey"), "inner"
    ).where(F.col("customer_id").isNotNull())
    price = F.col("l_extendedprice").cast(AMOUNT)
    return joined.select(
        "customer_id",
        "category",
        "date",
        F.lit(1).cast("long").alias("lines"),
        price.isNotNull().cast("long").alias("priced_lines"),
        price.alias("spend"),
    )


def order_customer_features(
    lineitem: DataFrame, orders: DataFrame, part: DataFrame, as_of: dt.date
) -> DataFrame:
    """Segmentation features per order customer, brand as the category."""
    measures = order_line_measures(lineitem, orders, part)
    return feat.features_from_rollup(feat.category_rollup(measures), as_of)


def order_ltv_training_set(
    lineitem: DataFrame,
    orders: DataFrame,
    part: DataFrame,
    cutoff: dt.date,
    target_end: dt.date,
) -> DataFrame:
    """Lifetime-value training table over order lines; undated lines are ignored."""
    measures = order_line_measures(lineitem, orders, part)
    return feat.ltv_training_set_from_measures(measures, cutoff, target_end)
