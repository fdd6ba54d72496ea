"""Checks a run should pass before its numbers are trusted."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele import settings
from clientele.functions.columns import parse_day

AUDIT_COLUMNS = ("t_dat", "customer_id", "article_id", "price", "sales_channel_id")


def purchase_line_audit(
    purchase_lines: DataFrame,
    articles: DataFrame,
    epoch: dt.date = settings.EPOCH,
    as_of: dt.date = settings.AS_OF,
) -> DataFrame:
    """One row counting the kinds of dirt that change feature values.

    Identical lines are first counted per distinct row (one shuffle keyed by
    all five columns, so a busy account spreads over many keys); the counts
    then fold per customer and finally into one row, so no step holds more
    than one partial row per key and task.
    """
    known = articles.select("article_id").distinct().withColumn("__known", F.lit(True))
    lines = purchase_lines.select(*AUDIT_COLUMNS).join(known, "article_id", "left")
    date = parse_day("t_dat")
    distinct_rows = lines.groupBy(*AUDIT_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.col("__known").isNull().cast("int")).alias("unknown"),
    )
    price = F.col("price")
    per_customer = distinct_rows.groupBy("customer_id").agg(
        F.sum("n").alias("lines"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(price.isNull(), F.col("n"))).alias("null_price"),
        F.sum(F.when(F.isnan(price), F.col("n"))).alias("nan_price"),
        F.sum(F.when(F.col("unknown") == 1, F.col("n"))).alias("unknown_article"),
        F.sum(F.when(date < F.lit(epoch), F.col("n"))).alias("before_epoch"),
        F.sum(F.when(date > F.lit(as_of), F.col("n"))).alias("after_as_of"),
    )

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)

    return per_customer.agg(
        total("lines"),
        F.coalesce(
            F.sum(F.when(F.col("customer_id").isNull(), F.col("lines"))), F.lit(0)
        ).cast("long").alias("null_customer"),
        total("null_price"),
        total("nan_price"),
        total("unknown_article"),
        (F.coalesce(F.sum("lines"), F.lit(0)) - F.coalesce(F.sum("distinct_rows"), F.lit(0)))
        .cast("long").alias("repeated_lines"),
        total("before_epoch"),
        total("after_as_of"),
        F.count("customer_id").alias("customers"),
    )


def reconcile(
    left: DataFrame,
    right: DataFrame,
    key: str,
    exact: Sequence[str],
    approx: Sequence[str],
    rtol: float = settings.MONETARY_RTOL,
    atol: float = settings.MONETARY_ATOL,
) -> DataFrame:
    """Compare two keyed tables row by row.

    One row per key on either side. ``status`` is ``left_only``,
    ``right_only``, ``mismatch`` (an ``exact`` column differs, or an
    ``approx`` column differs by more than ``atol + rtol * |right|``) or
    ``match``. ``<col>_diff`` = right minus left, NULL unless on both sides.
    Both inputs are keyed, so the full outer join sees one row per side.
    """
    cols = list(exact) + list(approx)
    lsel = left.select(key, *[F.col(c).alias(f"l_{c}") for c in cols], F.lit(True).alias("__l"))
    rsel = right.select(key, *[F.col(c).alias(f"r_{c}") for c in cols], F.lit(True).alias("__r"))
    joined = lsel.join(rsel, key, "full_outer")
    differs = F.lit(False)
    for c in exact:
        differs = differs | ~F.col(f"l_{c}").eqNullSafe(F.col(f"r_{c}"))
    for c in approx:
        lc, rc = F.col(f"l_{c}"), F.col(f"r_{c}")
        far = F.abs(rc - lc) > F.lit(atol) + F.lit(rtol) * F.abs(rc)
        differs = differs | F.coalesce(far, ~lc.eqNullSafe(rc))
    both = F.col("__l").isNotNull() & F.col("__r").isNotNull()
    status = (
        F.when(F.col("__r").isNull(), F.lit("left_only"))
        .when(F.col("__l").isNull(), F.lit("right_only"))
        .when(differs, F.lit("mismatch"))
        .otherwise(F.lit("match"))
    )
    diffs = [F.when(both, F.col(f"r_{c}") - F.col(f"l_{c}")).alias(f"{c}_diff") for c in cols]
    return joined.select(key, status.alias("status"), *diffs)


def reconciliation_summary(reconciled: DataFrame) -> DataFrame:
    """One row: both row counts and the number of keys with each status."""
    s = F.col("status")

    def n(cond):
        return F.count(F.when(cond, 1))

    return reconciled.agg(
        n(s != "right_only").alias("left_rows"),
        n(s != "left_only").alias("right_rows"),
        n(s == "match").alias("match"),
        n(s == "mismatch").alias("mismatch"),
        n(s == "left_only").alias("left_only"),
        n(s == "right_only").alias("right_only"),
    )
