"""Report, data-test and history jobs against independent DuckDB SQL."""

import pytest

from storefront.plans import history_jobs as HJ
from storefront.plans import history_sql as HS
from storefront.plans import reports as R
from storefront.plans import reports_sql as RS
from tests.compare import diff, duck, rows_of_spark, rows_of_sql

CASES = [
    (R.latest_transactions, RS.LATEST_TRANSACTION_PER_ID_SQL),
    (R.latest_products, RS.LATEST_PRODUCT_PER_ID_SQL),
    (R.items, RS.TRANSACTION_ITEMS_SQL),
    (R.category_conversion, RS.CATEGORY_CONVERSION_SQL),
    (R.weekend_vs_weekday, RS.WEEKEND_VS_WEEKDAY_SQL),
    (R.rfm_segments, RS.RFM_SEGMENT_SUMMARY_SQL),
    (R.quarantine_report, RS.QUARANTINE_REPORT_SQL),
    (R.product_performance, RS.PRODUCT_PERFORMANCE_SQL),
    (R.revenue_by_currency, RS.REVENUE_BY_CURRENCY_SQL),
    (R.payment_method_outcomes, RS.PAYMENT_METHOD_OUTCOMES_SQL),
    (R.support_ticket_summary, RS.SUPPORT_TICKET_SUMMARY_SQL),
    (R.tickets_by_segment, RS.TICKETS_BY_SEGMENT_SQL),
    (R.session_summary, RS.SESSION_SUMMARY_SQL),
    (R.cart_abandonment, RS.CART_ABANDONMENT_DAILY_SQL),
    (R.rolling_revenue, RS.ROLLING_REVENUE_7D_SQL),
    (R.search_terms, RS.SEARCH_TERMS_SUMMARY_SQL),
    (R.new_vs_returning, RS.NEW_VS_RETURNING_DAILY_SQL),
    (R.null_fact_rows, RS.CHECK_NOT_NULL_FCT_EVENTS_SQL),
    (R.duplicate_event_ids, RS.CHECK_UNIQUE_EVENT_ID_SQL),
    (R.duplicate_transaction_ids, RS.CHECK_UNIQUE_TRANSACTION_ID_SQL),
    (R.revenue_logic, RS.CHECK_REVENUE_LOGIC_SQL),
    (R.negative_revenue, RS.CHECK_REVENUE_NON_NEGATIVE_SQL),
    (R.exclusive_flags, RS.CHECK_EXCLUSIVE_FLAGS_SQL),
    (R.orphan_item_products, RS.CHECK_ITEM_PRODUCT_RELATIONSHIPS_SQL),
    (R.orphan_click_products, RS.CHECK_CLICK_PRODUCT_RELATIONSHIPS_SQL),
    (R.arrival_delays, RS.ARRIVAL_DELAYS_SQL),
    (R.device_funnel, RS.DEVICE_FUNNEL_DAILY_SQL),
    (R.cohort_retention, RS.MONTHLY_COHORT_RETENTION_SQL),
    (R.refunds_by_product, RS.REFUND_RATE_BY_PRODUCT_SQL),
    (R.session_transitions, RS.SESSION_TRANSITIONS_SQL),
    (R.abandoned_cart_products, RS.ABANDONED_CART_PRODUCTS_SQL),
    (R.hourly_traffic, RS.HOURLY_TRAFFIC_PROFILE_SQL),
    (R.repeat_purchases, RS.REPEAT_PURCHASE_INTERVALS_SQL),
    (HJ.customer_history, HS.DIM_CUSTOMERS_SCD2_SQL),
    (HJ.history_on_day, HS.HISTORY_AS_OF_SQL),
    (HJ.profile_snapshot, HS.CUSTOMER_PROFILES_SNAPSHOT_SQL),
    (HJ.history_intervals, HS.PROFILE_HISTORY_INTERVALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf0001, job, sql):
    got = rows_of_spark(job(spark, sf0001))
    want = rows_of_sql(duck(sf0001), sql)
    assert diff(got, want) == []


def test_odd_tables_match_sql(spark, data_root):
    """The small copy with NULLs, repeated rows and repeated keys."""
    import os
    base = os.path.join(data_root, "odd")
    for job, sql in CASES[:33]:
        got = rows_of_spark(job(spark, base))
        want = rows_of_sql(duck(base), sql)
        assert diff(got, want) == [], job.__name__
