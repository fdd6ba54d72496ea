"""Comparing treated customers with controls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.functions.columns import md5_prefix32, safe_ratio


def gets_campaign(customer_id: Column) -> Column:
    """True for about half of all customers, chosen by a hash of the id."""
    return md5_prefix32("campaign", customer_id) < 2**31


def compare_groups(customers: DataFrame, by: str, treated: Column, value: Column) -> DataFrame:
    """Mean ``value`` of treated customers and controls per group of ``by``, and whether they differ.

    ``significant`` is true if the difference exceeds 1.96 standard errors, and
    null like ``standard_error`` if either side has fewer than two customers.
    """
    rows = customers.select(by, treated.alias("treated"), value.alias("value"))
    inside, outside = F.when(F.col("treated"), F.col("value")), F.when(~F.col("treated"), F.col("value"))
    groups = rows.groupBy(by).agg(
        F.count_if("treated").alias("treated"), F.count_if(~F.col("treated")).alias("control"),
        F.avg(inside).alias("treated_mean"), F.avg(outside).alias("control_mean"),
        F.var_samp(inside).alias("v1"), F.var_samp(outside).alias("v2"),
    )
    error = F.sqrt(safe_ratio(F.col("v1"), F.col("treated")) + safe_ratio(F.col("v2"), F.col("control")))
    return (
        groups.withColumn("difference", F.col("treated_mean") - F.col("control_mean"))
        .withColumn("standard_error", error)
        .withColumn("significant", F.abs("difference") > 1.96 * F.col("standard_error"))
        .drop("v1", "v2")
    )
