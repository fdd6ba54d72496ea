"""Per-customer features: recency, frequency, monetary and categories.

Plans are built for a fact table where one account may hold a large share
of all lines:

* Every aggregate is decomposable (count, sum, max), so Spark combines rows
  map-side before the shuffle and a hot customer sends one partial row per
  task, not its lines.
* Category features go through a ``(customer, category)`` roll-up first.
  The roll-up is small (categories per customer are few), makes distinct
  counts and the most-bought category plain aggregates over it, and is
  itself mergeable, which is what incremental refreshes build on.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele import settings
from clientele.functions.columns import days_between
from clientele.session import materialize


def _known_customer(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("customer_id").isNotNull())


def rfm(lines: DataFrame, as_of: dt.date = settings.AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per customer.

    recency is ``as_of`` minus the last purchase day (negative for later
    lines; ``as_of`` does not filter), frequency counts every line including
    repeats and lines without a price, monetary sums the known prices (0 when
    there are none). Lines without a customer are ignored.
    """
    agg = _known_customer(lines).groupBy("customer_id").agg(
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("price").alias("spend"),
    )
    return agg.select(
        "customer_id",
        days_between(as_of, F.col("last_date")).alias("recency"),
        "frequency",
        _money(F.col("spend")).alias("monetary"),
    )


def point_in_time_rfm(lines: DataFrame, as_of: dt.date = settings.AS_OF) -> DataFrame:
    """RFM over the lines dated on or before ``as_of`` only."""
    return rfm(lines.where(F.col("date") <= F.lit(as_of)), as_of)


def rfm_with_and_without_later_lines(
    lines: DataFrame, as_of: dt.date = settings.AS_OF
) -> tuple[DataFrame, DataFrame]:
    """``point_in_time_rfm`` and ``rfm`` of the same lines, from one aggregation."""
    later = F.coalesce(F.col("date") > F.lit(as_of), F.lit(True))
    sums = materialize(
        _known_customer(lines).groupBy("customer_id", later.alias("later")).agg(
            F.max("date").alias("date"), F.count(F.lit(1)).alias("lines"), F.sum("price").alias("spend")
        )
    )

    def table(rows: DataFrame) -> DataFrame:
        return rows.groupBy("customer_id").agg(
            days_between(as_of, F.max("date")).alias("recency"),
            F.sum("lines").alias("frequency"),
            _money(F.sum("spend")).alias("monetary"),
        )

    return table(sums.where("not later")), table(sums)


def rfm_for_customers(customers: DataFrame, rfm_table: DataFrame) -> DataFrame:
    """RFM for every row of a customer list.

    Customers without lines get recency -1, frequency 0 and monetary 0.0;
    frequency 0 is the inactivity marker, since -1 is also a real recency.
    Customers of ``rfm_table`` missing from the list are not reported.
    """
    joined = customers.select("customer_id").join(rfm_table, "customer_id", "left")
    return joined.select(
        "customer_id",
        F.coalesce("recency", F.lit(-1)).alias("recency"),
        F.coalesce("frequency", F.lit(0).cast("long")).alias("frequency"),
        F.coalesce("monetary", F.lit(0.0)).alias("monetary"),
    )


def _money(c: Column) -> Column:
    """A price sum as DOUBLE, 0 when no price was known."""
    return F.coalesce(c.cast("double"), F.lit(0.0))


def line_measures(lines: DataFrame) -> DataFrame:
    """Lines reduced to the measures the roll-up sums: one row per line."""
    return _known_customer(lines).select(
        "customer_id",
        "category",
        "date",
        F.lit(1).cast("long").alias("lines"),
        F.col("price").isNotNull().cast("long").alias("priced_lines"),
        F.col("price").alias("spend"),
    )


def category_rollup(measures: DataFrame) -> DataFrame:
    """Sum line measures to one row per ``(customer_id, category)``.

    ``category`` may be NULL and then forms its own row. Input rows carry
    ``lines``, ``priced_lines``, ``spend`` and ``date`` (or ``last_date``), so
    raw lines and earlier roll-ups merge the same way.
    """
    date_col = "last_date" if "last_date" in measures.columns else "date"
    return measures.groupBy("customer_id", "category").agg(*_line_sums(date_col))


def _line_sums(date_col: str = "date") -> list[Column]:
    return [
        F.sum("lines").alias("lines"),
        F.sum("priced_lines").alias("priced_lines"),
        F.sum("spend").alias("spend"),
        F.max(date_col).alias("last_date"),
    ]


def top_category_expr(category: Column, lines: Column) -> Column:
    """Aggregate: the non-null category with most lines, ties to the smallest text.

    Minimising ``(-lines, category)`` picks the largest count first and then
    the smallest category in binary (code-point) order.
    """
    key = F.struct((-lines).alias("neg_lines"), category.alias("category"))
    return F.min(F.when(category.isNotNull(), key)).getField("category")


def features_from_rollup(rollup: DataFrame, as_of: dt.date = settings.AS_OF) -> DataFrame:
    """Segmentation features per customer from a category roll-up."""
    return _features_from_totals(rollup.groupBy("customer_id").agg(*_customer_totals()), as_of)


def _customer_totals() -> list[Column]:
    cat = F.col("category")
    return [
        F.max("last_date").alias("last_date"),
        F.sum("lines").alias("frequency"),
        F.sum("spend").alias("spend"),
        F.sum("priced_lines").alias("priced_lines"),
        F.count(cat).alias("category_diversity"),
        top_category_expr(cat, F.col("lines")).alias("top_category"),
    ]


def _features_from_totals(totals: DataFrame, as_of: dt.date) -> DataFrame:
    return totals.select(
        "customer_id",
        days_between(as_of, F.col("last_date")).alias("recency"),
        "frequency",
        _money(F.col("spend")).alias("monetary"),
        "category_diversity",
        F.when(
            F.col("priced_lines") > 0,
            F.col("spend").cast("double") / F.col("priced_lines"),
        ).alias("avg_transaction_value"),
        "top_category",
    )


def customer_features(lines: DataFrame, as_of: dt.date = settings.AS_OF) -> DataFrame:
    """One row of segmentation features per customer with a line."""
    return features_from_rollup(category_rollup(line_measures(lines)), as_of)


def mean_line_value(lines: DataFrame) -> DataFrame:
    """Mean known price per customer with a line, from one aggregation."""
    known = _known_customer(lines)
    return known.groupBy("customer_id").agg(F.avg("price").cast("double").alias("avg_transaction_value"))


def category_counts(lines: DataFrame) -> DataFrame:
    """Lines per customer and non-null category, repeats counted."""
    rollup = category_rollup(line_measures(lines))
    return rollup.where(F.col("category").isNotNull()).select(
        "customer_id", "category", "lines"
    )


def day_offsets(lines: DataFrame, epoch: dt.date = settings.EPOCH) -> DataFrame:
    """Per line: customer, whole days since ``epoch`` (no clamp) and price."""
    return lines.select(
        "customer_id",
        days_between(F.col("date"), epoch).alias("day_offset"),
        "price",
    )


# Lifetime-value features ------------------------------------------------


def period_measures(
    measures: DataFrame,
    cutoff: dt.date = settings.CUTOFF,
    target_end: dt.date = settings.TARGET_END,
) -> DataFrame:
    """Line measures summed per customer, category and period.

    The periods are history, target window and later. None crosses the end of
    a window, so its last day stands for all its lines, and features of all
    lines and the forecast's training set can both be taken from the result.
    """
    date = F.col("date")
    period = F.when(date <= F.lit(cutoff), 0).when(date <= F.lit(target_end), 1).otherwise(2)
    return measures.groupBy("customer_id", "category", period.alias("period")).agg(
        F.sum("lines").alias("lines"),
        F.sum("priced_lines").alias("priced_lines"),
        F.sum("spend").alias("spend"),
        F.max("date").alias("date"),
    ).drop("period")


def window_rollup(
    measures: DataFrame,
    cutoff: dt.date = settings.CUTOFF,
    target_end: dt.date = settings.TARGET_END,
) -> DataFrame:
    """Roll-up per ``(customer, category)`` split into history and target sums.

    One scan and one aggregation produce both windows, so features and labels
    never need a join of two separately aggregated tables.
    """
    known = measures.where(F.col("date") <= F.lit(target_end))
    return known.groupBy("customer_id", "category").agg(*_window_sums(cutoff, target_end))


def _window_sums(cutoff: dt.date, target_end: dt.date, prefix: str = "") -> list[Column]:
    date = F.col("date")
    hist = date <= F.lit(cutoff)
    target = (date > F.lit(cutoff)) & (date <= F.lit(target_end))
    return [
        F.sum(F.when(hist, F.col("lines"))).alias(f"{prefix}hist_lines"),
        F.sum(F.when(hist, F.col("spend"))).alias(f"{prefix}hist_spend"),
        F.max(F.when(hist, date)).alias(f"{prefix}hist_last_date"),
        F.sum(F.when(target, F.col("spend"))).alias(f"{prefix}target_spend"),
        F.sum(F.when(target, F.col("lines"))).alias(f"{prefix}target_lines"),
    ]


def ltv_training_set(
    lines: DataFrame,
    cutoff: dt.date = settings.CUTOFF,
    target_end: dt.date = settings.TARGET_END,
) -> DataFrame:
    """History features at ``cutoff`` plus the next window's spend as label.

    One row per customer with a line on or before the cutoff; customers
    first seen later are absent and customers who did not return get 0.
    """
    return ltv_training_set_from_measures(line_measures(lines), cutoff, target_end)


def ltv_training_set_from_measures(
    measures: DataFrame,
    cutoff: dt.date = settings.CUTOFF,
    target_end: dt.date = settings.TARGET_END,
) -> DataFrame:
    """``ltv_training_set`` over pre-aggregated line measures."""
    return _history_and_target(measures, cutoff, target_end).drop("returned")


def churn_training_set(
    lines: DataFrame,
    cutoff: dt.date = settings.CUTOFF,
    target_end: dt.date = settings.TARGET_END,
) -> DataFrame:
    """History features at ``cutoff`` and whether the customer ``churned``: bought nothing in the next window."""
    rows = _history_and_target(line_measures(lines), cutoff, target_end)
    return rows.withColumn("churned", ~F.col("returned")).drop("future_spend", "returned")


def _history_and_target(measures: DataFrame, cutoff: dt.date, target_end: dt.date) -> DataFrame:
    totals = window_rollup(measures, cutoff, target_end).groupBy("customer_id").agg(*_window_totals())
    return _window_rows(totals, cutoff)


def _window_totals(prefix: str = "") -> list[Column]:
    lines = F.col(f"{prefix}hist_lines")
    return [
        F.max(f"{prefix}hist_last_date").alias(f"{prefix}hist_last_date"),
        F.sum(lines).alias(f"{prefix}hist_lines"),
        F.sum(f"{prefix}hist_spend").alias(f"{prefix}hist_spend"),
        F.count(F.when(lines > 0, F.col("category"))).alias(f"{prefix}hist_categories"),
        F.sum(f"{prefix}target_spend").alias(f"{prefix}target_spend"),
        F.sum(f"{prefix}target_lines").alias(f"{prefix}target_lines"),
    ]


def _window_rows(totals: DataFrame, cutoff: dt.date, prefix: str = "") -> DataFrame:
    return totals.where(F.col(f"{prefix}hist_lines") > 0).select(
        "customer_id",
        days_between(cutoff, F.col(f"{prefix}hist_last_date")).alias("recency"),
        F.col(f"{prefix}hist_lines").alias("frequency"),
        _money(F.col(f"{prefix}hist_spend")).alias("monetary"),
        F.col(f"{prefix}hist_categories").alias("category_diversity"),
        _money(F.col(f"{prefix}target_spend")).alias("future_spend"),
        (F.coalesce(f"{prefix}target_lines", F.lit(0)) > 0).alias("returned"),
    )


def ltv_training_sets(lines: DataFrame, windows: Sequence[tuple[dt.date, dt.date]]) -> list[DataFrame]:
    """``ltv_training_set`` for each ``(cutoff, target_end)``, all from one pass over the lines."""
    known = line_measures(lines).where(F.col("date") <= F.lit(max(end for _, end in windows)))
    named = [(f"w{i}_", *window) for i, window in enumerate(windows)]
    sums = [c for prefix, cutoff, end in named for c in _window_sums(cutoff, end, prefix)]
    totals = [c for prefix, *_ in named for c in _window_totals(prefix)]
    customers = materialize(known.groupBy("customer_id", "category").agg(*sums).groupBy("customer_id").agg(*totals))
    return [_window_rows(customers, cutoff, prefix).drop("returned") for prefix, cutoff, _ in named]


def features_and_training_set(
    lines: DataFrame,
    as_of: dt.date = settings.AS_OF,
    cutoff: dt.date = settings.CUTOFF,
    target_end: dt.date = settings.TARGET_END,
) -> tuple[DataFrame, DataFrame]:
    """``customer_features`` and ``ltv_training_set`` of the same lines, which are shuffled once for both."""
    rollup = line_measures(lines).groupBy("customer_id", "category").agg(
        *_line_sums(), *_window_sums(cutoff, target_end, "w_")
    )
    customers = materialize(rollup.groupBy("customer_id").agg(*_customer_totals(), *_window_totals("w_")))
    return _features_from_totals(customers, as_of), _window_rows(customers, cutoff, "w_").drop("returned")


def history_features(
    lines: DataFrame, cutoff: dt.date = settings.CUTOFF
) -> DataFrame:
    """RFM and category diversity over lines dated on or before ``cutoff``."""
    history = lines.where(F.col("date") <= F.lit(cutoff))
    feats = features_from_rollup(category_rollup(line_measures(history)), cutoff)
    return feats.select(
        "customer_id", "recency", "frequency", "monetary", "category_diversity"
    )


def future_spend(
    lines: DataFrame,
    cutoff: dt.date = settings.CUTOFF,
    target_end: dt.date = settings.TARGET_END,
) -> DataFrame:
    """Spend per customer with a line in ``(cutoff, target_end]``."""
    window = _known_customer(lines).where(
        (F.col("date") > F.lit(cutoff)) & (F.col("date") <= F.lit(target_end))
    )
    return window.groupBy("customer_id").agg(
        _money(F.sum("price")).alias("future_spend")
    )


def basket_value(basket_lines: DataFrame) -> DataFrame:
    """Baskets per customer, their mean value and mean number of lines.

    Unpriced lines count in size, not in value. A basket has few lines, so
    summing them where they are read would only fill the memory of these tasks;
    they are brought together first. The baskets of a busy account are spread.
    """
    price = F.when(~F.isnan("price"), F.col("price"))
    baskets = (
        basket_lines.where(F.col("customer_id").isNotNull())
        .select("customer_id", "basket_id", "price")
        .repartition("customer_id", "basket_id")
        .groupBy("customer_id", "basket_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(price).alias("value"))
    )
    return baskets.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("baskets"),
        F.avg("value").alias("avg_basket_value"),
        F.avg("lines").alias("avg_basket_size"),
    )
