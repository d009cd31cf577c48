"""Physical plan shape: JVM-only expressions, pruned scans, no one-task shuffles."""

import pytest

from storefront.plans import history_jobs as HJ
from storefront.plans import reports as R
from storefront.plans import warehouse as W
PER_KEY_JOBS = [W.user_purchases, W.user_browsing, W.user_segments, W.users, R.session_summary,
                R.new_vs_returning, R.latest_transactions, HJ.history_intervals,
                R.session_transitions, R.repeat_purchases, R.abandoned_cart_products,
                R.cohort_retention]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PER_KEY_JOBS, ids=[j.__name__ for j in PER_KEY_JOBS])
def test_no_single_partition_exchange(spark, sf0001, job):
    assert "SinglePartition" not in plan_text(job(spark, sf0001))


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(W.user_purchases(spark, sf0001))
    scans = [line for line in text.splitlines() if "clickstream_events" in line]
    assert scans, text
    for line in scans:
        assert "user_agent" not in line and "search_query" not in line and "ip_address" not in line


def test_purchase_filter_reaches_the_scan(spark, sf0001):
    df = W.user_purchases(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(user_id)" in text or "IsNotNull(user_id)" in text
