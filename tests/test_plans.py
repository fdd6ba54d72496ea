"""Physical plans: pruned scans, broadcast catalogue, map-side aggregation, no Python."""

import contextlib
import io

from clientele import settings
from clientele.catalog import features as jobs
from clientele.catalog import ltv_data, order_lines
from clientele.operators import features
from clientele.operators import transactions as tx
from clientele.sources import tables
from tests.helpers import assert_same_rows


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_feature_plan_is_jvm_only_and_broadcasts_catalogue(spark, sf001):
    plan = plan_of(jobs.customer_features(spark, sf001))
    assert "BroadcastHashJoin" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    assert "partial_sum" in plan  # combined before the shuffle


def test_rfm_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(jobs.customer_rfm(spark, sf001))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert any("purchase_lines" not in s for s in scan)
    assert all("sales_channel_id" not in s for s in scan)
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan


def test_order_rfm_reads_two_lineitem_columns(spark, sf001):
    plan = plan_of(order_lines.order_lines_rfm(spark, sf001))
    assert "ReadSchema: struct<l_orderkey:bigint,l_extendedprice:double>" in plan


def test_features_do_not_depend_on_partitioning(spark, sf001):
    lines = tx.transactions(tables.purchase_lines(spark, sf001), tables.articles(spark, sf001))
    a = features.customer_features(lines, settings.AS_OF).collect()
    b = features.customer_features(lines.repartition(17), settings.AS_OF).collect()
    assert_same_rows(a, b, rel=1e-12, abs_=1e-9, label="repartitioned")


def test_day_window_reaches_the_scan(spark, sf001):
    assert "GreaterThan(t_dat,2020-06-30), LessThanOrEqual(t_dat,2020-09-22)" in plan_of(ltv_data.future_spend(spark, sf001))
