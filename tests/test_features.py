import pytest

from clientele.catalog import features as jobs
from clientele.operators import features
from tests.helpers import assert_matches_sql

CASES = [
    ("customer_rfm", jobs.customer_rfm, jobs.CUSTOMER_RFM_SQL),
    ("point_in_time_rfm", jobs.point_in_time_rfm, jobs.POINT_IN_TIME_RFM_SQL),
    ("rfm_all_shoppers", jobs.rfm_all_shoppers, jobs.RFM_ALL_SHOPPERS_SQL),
    ("customer_features", jobs.customer_features, jobs.CUSTOMER_FEATURES_SQL),
    ("category_diversity", jobs.category_diversity, jobs.CATEGORY_DIVERSITY_SQL),
    ("avg_transaction_value", jobs.avg_transaction_value, jobs.AVG_TRANSACTION_VALUE_SQL),
    ("top_category", jobs.top_category, jobs.TOP_CATEGORY_SQL),
    ("customer_category_counts", jobs.customer_category_counts, jobs.CUSTOMER_CATEGORY_COUNTS_SQL),
    ("purchase_day_offsets", jobs.purchase_day_offsets, jobs.PURCHASE_DAY_OFFSETS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_feature_jobs_match_sql(spark, data_root, name, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, data_dir), data_dir, sql, label=name)


def test_baskets_are_brought_together_before_they_are_summed(spark, sf001):
    """Sums made where lines are read take memory with every basket there."""
    lines = spark.read.parquet(f"{sf001}/basket_lines.parquet")
    plan = features.basket_value(lines)._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.rindex("Exchange") :]
    assert "hashpartitioning(customer_id" in below and "basket_id" in below and "Aggregate" not in below
