"""Reports over segment and forecast tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientele import settings


def equal_width_histogram(
    values: DataFrame, column: str, bins: int = settings.HISTOGRAM_BINS
) -> DataFrame:
    """Exactly ``bins`` equal-width bins from the minimum to the maximum.

    A value v counts in the bin with lo <= v < hi, the maximum in the last
    bin; empty bins show 0, and when all values are equal the first bin
    holds them all. Only the minimum and maximum reach the driver.
    """
    spark = values.sparkSession
    stats = values.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    lo0, hi0 = stats["lo"], stats["hi"]
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo0 is None:
        return grid.select(
            "bin",
            F.lit(None).cast("double").alias("lo"),
            F.lit(None).cast("double").alias("hi"),
            F.lit(0).cast("long").alias("customers"),
        )
    lo0, hi0 = float(lo0), float(hi0)
    w = (hi0 - lo0) / bins

    def lo_of(b):
        return F.lit(lo0) + (b - F.lit(1)).cast("double") * F.lit(w)

    def hi_of(b):
        return F.lit(lo0) + b.cast("double") * F.lit(w)

    v = F.col(column)
    if w == 0:
        binned = values.select(F.lit(1).alias("bin"))
    else:
        guess = F.least(
            F.greatest(F.floor((v - F.lit(lo0)) / F.lit(w)).cast("int") + 1, F.lit(1)),
            F.lit(bins),
        )
        # Correct float rounding so the bin agrees with the lo <= v < hi test.
        fixed = (
            F.when((guess > 1) & (v < lo_of(guess)), guess - 1)
            .when((guess < bins) & (v >= hi_of(guess)), guess + 1)
            .otherwise(guess)
        )
        binned = values.where(v.isNotNull()).select(fixed.alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("customers"))
    b = F.col("bin")
    # The grid and the counts hold one row per bin.
    return grid.join(F.broadcast(counts), "bin", "left").select(
        "bin",
        lo_of(b).alias("lo"),
        hi_of(b).alias("hi"),
        F.coalesce("customers", F.lit(0).cast("long")).alias("customers"),
    ).orderBy("bin")


def customer_lookup(
    requested: DataFrame, scores: DataFrame, segments: DataFrame
) -> DataFrame:
    """Segment, recency and frequency at the cutoff, and predicted spend of requested ids.

    Ids are matched as exact text, a repeated request gives one row, and a
    requested id without a score gives none; a scored customer without a
    segment shows ``N/A``.
    """
    ids = requested.select("customer_id").distinct()
    found = ids.join(
        scores.select("customer_id", "recency", "frequency", "predicted_ltv"),
        "customer_id",
    )
    named = found.join(segments.select("customer_id", "segment_name"), "customer_id", "left")
    return named.select(
        "customer_id",
        F.coalesce("segment_name", F.lit("N/A")).alias("segment_name"),
        "recency",
        "frequency",
        "predicted_ltv",
    )


def customer_360(
    segments: DataFrame, scores: DataFrame, shoppers: DataFrame
) -> DataFrame:
    """One wide row per segmented customer with forecast and register attributes."""
    out = segments.join(
        scores.select("customer_id", "future_spend", "predicted_ltv"), "customer_id", "left"
    ).join(
        shoppers.select("customer_id", "age", "club_member_status"), "customer_id", "left"
    )
    return out.select(
        "customer_id", "recency", "frequency", "monetary", "category_diversity",
        "avg_transaction_value", "top_category", "segment_name",
        "future_spend", "predicted_ltv", "age", "club_member_status",
    )


def segment_ltv_summary(scores: DataFrame, segments: DataFrame) -> DataFrame:
    """Per segment: scored customers, share who returned, mean actual and predicted spend."""
    joined = scores.join(segments.select("customer_id", "segment_name"), "customer_id")
    return joined.groupBy("segment_name").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("future_spend").alias("mean_future_spend"),
        F.avg("predicted_ltv").alias("mean_predicted_ltv"),
        F.avg(F.when(F.col("future_spend") > 0, 1.0).otherwise(0.0)).alias("returned_share"),
    )


def segment_demographics(segments: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Club status mix and mean age per segment; unregistered customers have NULL status."""
    joined = segments.select("customer_id", "segment_name").join(
        shoppers.select("customer_id", "age", "club_member_status"), "customer_id", "left"
    )
    return joined.groupBy("segment_name", "club_member_status").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("age").alias("mean_age")
    )


def dataset_summary(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """One row: transactions, registered customers, first and last purchase day.

    Both inputs are folded by one global aggregation over their union, so
    no join of single-row results is needed.
    """
    schema_date = T.DateType()
    tx = transactions.select(
        F.lit(1).cast("long").alias("t"), F.lit(0).cast("long").alias("c"), F.col("date")
    )
    cu = customers.select(
        F.lit(0).cast("long").alias("t"),
        F.lit(1).cast("long").alias("c"),
        F.lit(None).cast(schema_date).alias("date"),
    )
    both = tx.unionByName(cu)
    return both.agg(
        F.coalesce(F.sum("t"), F.lit(0)).cast("long").alias("transactions"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("customers"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
