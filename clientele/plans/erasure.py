"""Erasing customers from stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.session import scratch_path
from clientele.sources import sinks


def erase_customers(customers: DataFrame, out_dir: str, names: Sequence[str]) -> DataFrame:
    """Erase all rows of ``customers (customer_id)`` from the tables ``names`` below ``out_dir``.

    Ids match as exact text; ids without rows are no error. All other rows stay
    as they are, repeated ones and those without a customer included. A table
    that holds a listed id is replaced, so no file keeps the id; others are not
    written. The rows that stay are saved aside before a table is replaced. The
    list is saved first: Spark then knows its size, and a short one is sent to
    the rows instead of shuffling whole tables.
    Returns ``table_name, rows_before, rows_erased, rows_after``.
    """
    spark = customers.sparkSession
    ids = scratch_path(spark, "erased-customers")
    sinks.write_table(customers.select(F.col("customer_id").cast("string")).distinct(), ids)
    listed = sinks.read_table(spark, ids)
    found = []
    for name in names:
        path = f"{out_dir.rstrip('/')}/{name}"
        rows = sinks.read_table(spark, path)
        before, erased = rows.count(), rows.join(listed, "customer_id", "left_semi").count()
        if erased:
            aside = scratch_path(spark, name)
            sinks.write_table(rows.join(listed, "customer_id", "left_anti").select(rows.columns), aside)
            sinks.write_table(sinks.read_table(spark, aside), path)
        found.append((name, before, erased, sinks.read_table(spark, path).count()))
    return spark.createDataFrame(found, "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint")
