"""Sales seen over time: last known prices, active spells, cohorts and all subtotals.

Everything that walks through time does so over one row per day and key, never
over lines, so a busy account or a best-seller has no more rows than the calendar
has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Days without a purchase that still belong to one spell.
SPELL_GAP = 30


def price_at_last_sale(lines: DataFrame) -> DataFrame:
    """Every line of ``lines``, unpriced ones with the price of the article's last earlier sale.

    ``price_date`` is the day a price comes from: the line's own, or the latest
    day before it on which the article was sold with a price. Of several prices
    of that day the highest counts. Without such a day both are null. Only
    unpriced lines are joined; filled prices are not lent on.
    """
    days = lines.groupBy("article_id", "date").agg(F.max("price").alias("price"))
    earlier = Window.partitionBy("article_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    sale = F.when(F.col("price").isNotNull(), F.struct("price", F.col("date").alias("price_date")))
    last = days.withColumn("last", F.last(sale, ignorenulls=True).over(earlier)).drop("price")
    columns = ["customer_id", "article_id", "date", "price", "price_date", "sales_channel_id"]
    priced = lines.where("price is not null").withColumn("price_date", F.col("date"))
    filled = (
        lines.where("price is null").drop("price").join(last, ["article_id", "date"], "left")
        .select("*", "last.price", "last.price_date")
    )
    return priced.select(*columns).unionByName(filled.select(*columns))


def purchase_sessions(lines: DataFrame, gap: int = SPELL_GAP) -> DataFrame:
    """Active spells of each customer, numbered in order of time.

    A spell ends when the next purchase is more than ``gap`` days away.
    ``pause_days`` is the time since the spell before. Lines without a customer
    are ignored; those without a price count as lines only.
    """
    days = lines.where("customer_id is not null").groupBy("customer_id", "date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").alias("spend")
    )
    in_order = Window.partitionBy("customer_id").orderBy("date")
    pause = F.date_diff("date", F.lag("date").over(in_order))
    starts = F.coalesce(F.col("pause") > gap, F.lit(True))
    return (
        days.withColumn("pause", pause)
        .withColumn("spell", F.sum(starts.cast("int")).over(in_order).cast("int"))
        .groupBy("customer_id", "spell")
        .agg(
            F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("purchase_days"),
            F.sum("lines").alias("lines"), F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend"),
            F.max(F.when(starts, F.col("pause"))).alias("pause_days"),
        )
    )


def _month(date: str):
    return F.trunc(date, "month")


def cohort_retention(lines: DataFrame) -> DataFrame:
    """How many customers that started in a month bought again, for each later month of the data.

    A customer starts in the month of its first line. Months without a purchase
    of a cohort have 0 ``active`` customers.
    """
    months = lines.where("customer_id is not null").select("customer_id", _month("date").alias("month")).distinct()
    first = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    later = F.months_between("month", "cohort_month").cast("int")
    active = first.groupBy("cohort_month", later.alias("months_later")).agg(F.count(F.lit(1)).alias("active"))
    sizes = active.where("months_later = 0").select("cohort_month", F.col("active").alias("customers"))
    latest = active.agg(F.max(F.add_months("cohort_month", F.col("months_later"))).alias("latest"))
    every = sizes.crossJoin(latest).select(  # the latest month is one row
        "cohort_month", "customers",
        F.explode(F.sequence(F.lit(0), F.months_between("latest", "cohort_month").cast("int"))).alias("months_later"),
    )
    found = every.join(active, ["cohort_month", "months_later"], "left").fillna(0, ["active"])
    return found.select("cohort_month", "months_later", "customers", "active", (F.col("active") / F.col("customers")).alias("retention"))


def sales_cube(lines: DataFrame) -> DataFrame:
    """Lines, revenue and customers by channel, category and month, with all subtotals.

    A column that is summed over is null and its ``all_`` flag is true; lines
    without a category keep a null category and a false flag. Lines are first
    summed per customer, so customers are counted without a distinct count. The
    sums of a customer then meet in one task, which makes its share of all eight
    levels; only totals of many customers are shuffled again.
    """
    axes = {"sales_channel_id": "all_channels", "category": "all_categories", "month": "all_months"}
    bought = lines.groupBy("sales_channel_id", "category", _month("date").alias("month"), "customer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue")
    )
    summed_over = F.array(*(
        F.struct(*(F.lit(bool(mask >> i & 1)).alias(flag) for i, flag in enumerate(axes.values()))) for mask in range(8)
    ))
    levels = bought.repartition("customer_id").select("*", F.inline(summed_over)).select(
        "customer_id", "lines", "revenue", *axes.values(), *(F.when(~F.col(flag), F.col(name)).alias(name) for name, flag in axes.items())
    )
    per_customer = levels.groupBy("customer_id", *axes, *axes.values()).agg(
        F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")
    )
    return per_customer.groupBy(*axes, *axes.values()).agg(
        F.sum("lines").alias("lines"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        F.count("customer_id").alias("customers"),
    )
