"""Jobs over sales: SQL where it can state the result, laws and error bounds elsewhere."""

import bisect
import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clientele.catalog import sales as jobs
from clientele.catalog.common import load_transactions
from clientele.catalog.segments import fixed_center_segments
from clientele.operators import sales
from clientele.operators.affinity import category_affinity
from clientele.operators.waiting import fit_waiting_time
from clientele.sources import tables
from tests.helpers import assert_matches_sql, assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.price_at_last_sale, jobs.PRICE_AT_LAST_SALE_SQL),
        (jobs.purchase_sessions, jobs.PURCHASE_SESSIONS_SQL),
        (jobs.cohort_retention, jobs.COHORT_RETENTION_SQL),
        (jobs.sales_cube, jobs.SALES_CUBE_SQL),
        (jobs.groups_bought_together, jobs.GROUPS_BOUGHT_TOGETHER_SQL),
    ],
)
def test_jobs_match_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, data_dir), data_dir, sql, label=job.__name__)


def test_prices_are_lent_by_earlier_days_only(spark):
    day = dt.date(2020, 1, 10)
    rows = [(day, None), (day, 5.0), (dt.date(2020, 1, 8), 2.0), (dt.date(2020, 1, 8), 3.0), (dt.date(2020, 1, 9), None), (dt.date(2020, 1, 7), None)]
    lines = spark.createDataFrame([("c", "a", d, p, 1) for d, p in rows], "customer_id string, article_id string, date date, price double, sales_channel_id int")
    found = sales.price_at_last_sale(lines).orderBy("date", "price").select("date", "price", "price_date").collect()
    last = dt.date(2020, 1, 8)
    assert [tuple(r) for r in found] == [
        (dt.date(2020, 1, 7), None, None), (last, 2.0, last), (last, 3.0, last), (dt.date(2020, 1, 9), 3.0, last), (day, 3.0, last), (day, 5.0, day)
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_percentiles_are_within_one_per_cent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    found = jobs.spend_percentiles(spark, data_dir).collect()
    lines = tables.purchase_lines(spark, data_dir).where("customer_id is not null and price is not null and not isnan(price)")
    spent = lines.groupBy("customer_id", "t_dat").agg(F.sum("price").alias("v"))
    names = fixed_center_segments(spark, data_dir).select("customer_id", "segment_name")
    values = defaultdict(list)
    for r in spent.join(names, "customer_id").collect():
        values[r["segment_name"], r["t_dat"][:7]].append(r["v"])
    assert len(found) == len(values)
    for r in found:
        exact = sorted(values[r["segment_name"], r["month"].isoformat()[:7]])
        assert r["shopping_days"] == len(exact) and r["p50"] <= r["p90"] <= r["p99"]
        for p in (50, 90, 99):
            x = r[f"p{p}"]
            assert bisect.bisect_left(exact, x) / len(exact) <= p / 100 + 0.01
            assert bisect.bisect_right(exact, x) / len(exact) >= p / 100 - 0.01


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_customers_of_any_window_are_close(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    found = jobs.active_customers_any_period(spark, data_dir).collect()
    days = defaultdict(set)
    for r in tables.purchase_lines(spark, data_dir).where("customer_id is not null").select("t_dat", "customer_id").distinct().collect():
        days[dt.date.fromisoformat(r["t_dat"])].add(r["customer_id"])
    assert {(r["date"], r["window_days"]) for r in found} == {(d, n) for d in days for n in (7, 28, 84)}
    for r in found:
        exact = len(set().union(*(days.get(r["date"] - dt.timedelta(i), ()) for i in range(r["window_days"]))))
        assert abs(r["customers"] - exact) <= 0.05 * exact


def test_cube_levels_are_not_shuffled_per_customer(spark, sf001):
    """Each line belongs to eight levels, so customers are counted where their lines already are."""
    plan = sales.sales_cube(load_transactions(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    levels = plan[: plan.index("Generate inline")]
    assert levels.count("Exchange hashpartitioning") == 1


def test_affinity_scores_tell_what_is_bought_later(spark, data_root):
    found = jobs.group_affinity_scores(spark, f"{data_root}/sf0.01").cache()
    assert found.where("score is null or isnan(score)").isEmpty()
    means = {r["bought_later"]: r["m"] for r in found.groupBy("bought_later").agg(F.avg("score").alias("m")).collect()}
    assert means[True] > 1.5 * means[False]
    own = found.groupBy("category").agg(F.stddev("score").alias("s")).agg(F.min("s")).first()[0]
    assert own > 0


def test_affinity_scores_are_not_shuffled(spark):
    """A customer's scores outnumber its purchases, so they are complete before they are spread to rows."""
    schema = "customer_id string, category string, lines bigint"
    counts = spark.createDataFrame([(f"c{i}", f"g{i * j % 7}", j + 1) for i in range(20) for j in range(2)], schema).distinct()
    later = spark.createDataFrame([("c1", "g3"), ("c1", "g0"), ("c2", "g5"), ("new", "g1")], "customer_id string, category string")
    found = category_affinity(counts, later)
    bought = {(r["customer_id"], r["category"]) for r in counts.collect()}
    rows = found.collect()
    assert len(rows) == 20 * len({g for _, g in bought}) - len(bought)
    assert {(r["customer_id"], r["category"]) for r in rows if r["bought_later"]} == {("c1", "g3"), ("c2", "g5")}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan[: plan.index("Generate explode")]


def test_earlier_returns_are_expected_earlier(spark, data_root):
    rows = jobs.time_to_next_purchase(spark, f"{data_root}/sf0.01").where("is_test").collect()
    right = wrong = 0
    for a in rows:
        for b in rows:
            if a["next_purchase_days"] is not None and a["next_purchase_days"] < (b["next_purchase_days"] or 85):
                right += a["expected_days"] < b["expected_days"]
                wrong += a["expected_days"] > b["expected_days"]
    assert right > 1.5 * wrong and all(r["expected_days"] > 0 for r in rows)


def test_waiting_time_without_returns(spark):
    schema = "recency int, frequency bigint, monetary double, category_diversity bigint, days int"
    rows = spark.createDataFrame([(5, 1, 2.0, 1, None)], schema)
    assert rows.select(fit_waiting_time(rows, "days", 84)).first()[0] == 85
    with pytest.raises(ValueError):
        fit_waiting_time(rows.where("false"), "days", 84)


def test_spells_do_not_depend_on_order(spark, sf001):
    assert_same_rows(
        jobs.purchase_sessions(spark, sf001).collect(),
        sales.purchase_sessions(jobs._lines(spark, sf001).repartition(7).orderBy(F.rand(1))).collect(), label="spells",
    )
