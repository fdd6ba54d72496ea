"""Jobs over sales: prices, spells, cohorts, subtotals, baskets, daily summaries and what comes next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele import settings
from clientele.catalog.common import TRANSACTIONS_SQL, load_transactions
from clientele.catalog.segments import fixed_center_segments
from clientele.operators import affinity, baskets, regression, sales, summaries, waiting
from clientele.operators import features as feat
from clientele.operators.transactions import normalize_purchase_lines
from clientele.session import materialize, result_path
from clientele.sources import sinks, tables


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_purchase_lines(tables.purchase_lines(spark, data_dir))


# DuckDB: purchase lines with parsed days, a price that is no number as NULL.
LINES_SQL = """
SELECT customer_id, article_id, CAST(t_dat AS DATE) AS date, sales_channel_id,
       CASE WHEN isnan(price) THEN NULL ELSE price END AS price
FROM purchase_lines
"""


def price_at_last_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines, unpriced ones with the price of the article's last earlier sale."""
    return sales.price_at_last_sale(_lines(spark, data_dir))


PRICE_AT_LAST_SALE_SQL = f"""
WITH l AS ({LINES_SQL}),
p AS (SELECT article_id, date, MAX(price) AS price FROM l WHERE price IS NOT NULL GROUP BY article_id, date)
SELECT l.customer_id, l.article_id, l.date, COALESCE(l.price, p.price) AS price,
       CASE WHEN l.price IS NOT NULL THEN l.date ELSE p.date END AS price_date, l.sales_channel_id
FROM l ASOF LEFT JOIN p ON l.article_id = p.article_id AND l.date > p.date
"""


def purchase_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's active spells, with pauses of more than 30 days between them."""
    return sales.purchase_sessions(_lines(spark, data_dir))


PURCHASE_SESSIONS_SQL = f"""
WITH l AS ({LINES_SQL}),
g AS (SELECT *, date - LAG(date) OVER (PARTITION BY customer_id ORDER BY date) AS pause FROM l WHERE customer_id IS NOT NULL),
s AS (SELECT *, SUM(CASE WHEN pause <= 30 THEN 0 ELSE 1 END)
             OVER (PARTITION BY customer_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS n FROM g),
t AS (SELECT customer_id, date, price, MAX(pause) OVER (PARTITION BY customer_id, date) AS pause,
             MAX(n) OVER (PARTITION BY customer_id, date) AS spell FROM s)
SELECT customer_id, CAST(spell AS INTEGER) AS spell, MIN(date) AS first_date, MAX(date) AS last_date,
       COUNT(DISTINCT date) AS purchase_days, COUNT(*) AS lines, COALESCE(SUM(price), 0.0) AS spend,
       CAST(MAX(CASE WHEN pause > 30 THEN pause END) AS INTEGER) AS pause_days
FROM t GROUP BY customer_id, spell
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new customers that buy in each later month."""
    return sales.cohort_retention(_lines(spark, data_dir))


COHORT_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT customer_id, DATE_TRUNC('month', date) AS month FROM ({LINES_SQL}) WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, MIN(month) AS cohort FROM m GROUP BY customer_id),
c AS (SELECT cohort, COUNT(*) AS customers FROM f GROUP BY cohort),
a AS (SELECT cohort, month, COUNT(*) AS active FROM m JOIN f ON m.customer_id = f.customer_id GROUP BY cohort, month),
d AS (SELECT UNNEST(GENERATE_SERIES((SELECT MIN(month) FROM m), (SELECT MAX(month) FROM m), INTERVAL 1 MONTH)) AS month)
SELECT CAST(c.cohort AS DATE) AS cohort_month, CAST(DATE_DIFF('month', c.cohort, d.month) AS INTEGER) AS months_later,
       c.customers, COALESCE(a.active, 0) AS active, COALESCE(a.active, 0) / c.customers AS retention
FROM c JOIN d ON d.month >= c.cohort LEFT JOIN a ON a.cohort = c.cohort AND a.month = d.month
"""


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by channel, product group and month, with subtotals over any of them."""
    return sales.sales_cube(load_transactions(spark, data_dir))


SALES_CUBE_SQL = f"""
SELECT sales_channel_id, category, CAST(month AS DATE) AS month, GROUPING(sales_channel_id) = 1 AS all_channels,
       GROUPING(category) = 1 AS all_categories, GROUPING(month) = 1 AS all_months,
       COUNT(*) AS lines, COALESCE(SUM(price), 0.0) AS revenue, COUNT(DISTINCT customer_id) AS customers
FROM (SELECT *, DATE_TRUNC('month', date) AS month FROM ({TRANSACTIONS_SQL}))
GROUP BY CUBE (sales_channel_id, category, month)
"""


def groups_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part brands that share orders more often than by chance."""
    order = tables.order_tables(spark, data_dir)
    found = order["lineitem"].join(order["part"], F.col("l_partkey") == F.col("p_partkey"))
    return baskets.groups_bought_together(found.select(F.col("l_orderkey").alias("basket"), F.col("p_brand").alias("category")))


# DuckDB: all subsets of each basket's brands, then the frequent ones.
GROUPS_BOUGHT_TOGETHER_SQL = """
WITH RECURSIVE b AS (
  SELECT DISTINCT l_orderkey AS basket, p_brand AS brand FROM lineitem JOIN part ON l_partkey = p_partkey WHERE p_brand IS NOT NULL),
s AS (SELECT basket, [brand] AS items, brand AS last FROM b
      UNION ALL SELECT s.basket, list_append(s.items, b.brand), b.brand FROM s JOIN b ON b.basket = s.basket AND b.brand > s.last),
n AS (SELECT COUNT(DISTINCT basket) AS n FROM b),
f AS (SELECT items, COUNT(*) AS baskets FROM s GROUP BY items HAVING COUNT(*) * 1000 >= (SELECT n FROM n)),
r AS (SELECT items, baskets, UNNEST(items) AS also_bought FROM f WHERE len(items) > 1),
x AS (SELECT list_filter(items, lambda i: i <> also_bought) AS bought, also_bought, baskets FROM r)
SELECT x.bought, x.also_bought, x.baskets, x.baskets / w.baskets AS confidence,
       x.baskets / w.baskets / (g.baskets / n.n) AS lift
FROM x JOIN f w ON w.items = x.bought JOIN f g ON g.items = [x.also_bought], n
"""


def spend_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and high daily spend per segment and month, from the saved ``daily_spend`` summaries."""
    path = result_path(spark, "daily_spend")
    segments = fixed_center_segments(spark, data_dir)
    sinks.write_table(summaries.daily_spend(_lines(spark, data_dir), segments), path)
    return summaries.spend_percentiles(sinks.read_table(spark, path))


def active_customers_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of the last 7, 28 and 84 days for each day, from the saved ``daily_customers`` summaries."""
    path = result_path(spark, "daily_customers")
    sinks.write_table(summaries.daily_customers(_lines(spark, data_dir)), path)
    return summaries.active_customers(sinks.read_table(spark, path))


def group_affinity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of product groups new to a customer, and whether it bought them in the next quarter."""
    history = feat.category_counts(load_transactions(spark, data_dir, until=settings.CUTOFF))
    later = feat.category_counts(load_transactions(spark, data_dir, after=settings.CUTOFF, until=settings.TARGET_END))
    return affinity.category_affinity(materialize(history), later)


def time_to_next_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected days from the cutoff to each customer's next purchase, learned on training customers."""
    lines = load_transactions(spark, data_dir, until=settings.TARGET_END)
    window = load_transactions(spark, data_dir, after=settings.CUTOFF, until=settings.TARGET_END)
    following = window.groupBy("customer_id").agg(
        F.date_diff(F.min("date"), F.lit(settings.CUTOFF)).alias("next_purchase_days")
    )
    data = materialize(feat.ltv_training_set(lines).join(following, "customer_id", "left"))
    is_test = regression.is_test_customer(F.col("customer_id"))
    expected = waiting.fit_waiting_time(data.where(~is_test), "next_purchase_days", settings.TARGET_DAYS)
    return data.select(
        "customer_id", *settings.LTV_FEATURES, "next_purchase_days", is_test.alias("is_test"), expected.alias("expected_days")
    )
