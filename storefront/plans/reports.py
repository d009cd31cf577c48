"""Report and data-test jobs over the raw layer under one base folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from storefront.operators import accounts
from storefront.operators import analytics as A
from storefront.operators import orders as O
from storefront.operators import quality as Q
from storefront.operators.forecast import demand_forecast
from storefront.operators.marts import DEFAULT_AS_OF
from storefront.operators.propensity import purchase_propensity
from storefront.operators.recommend import product_recommendations
from storefront.plans import warehouse as W
from storefront.sources.tables import RawLayer


def latest_transactions(spark: SparkSession, base: str) -> DataFrame:
    return A.latest_transaction_per_id(W.staged_transactions(spark, base))


def _latest(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """The newest delivery of each transaction, with ``columns`` only: the others, among
    them long addresses, are neither read nor shuffled."""
    return A.latest_transaction_per_id(W.staged_transactions(spark, base).select(
        "transaction_id", "timestamp", "publish_time", "message_id", *columns))


def latest_products(spark: SparkSession, base: str) -> DataFrame:
    return A.latest_product_per_id(RawLayer(spark, base).catalog)


def items(spark: SparkSession, base: str) -> DataFrame:
    return A.transaction_items(RawLayer(spark, base).transactions)


def category_conversion(spark: SparkSession, base: str) -> DataFrame:
    return A.category_conversion(W.event_fact(spark, base))


def weekend_vs_weekday(spark: SparkSession, base: str) -> DataFrame:
    return A.weekend_vs_weekday(W.event_fact(spark, base))


def rfm_segments(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return A.rfm_segment_summary(W.user_purchases(spark, base, as_of))


def quarantine_report(spark: SparkSession, base: str) -> DataFrame:
    raw = RawLayer(spark, base)
    return A.quarantine_report(raw.clickstream, raw.bad_events, raw.bad_sessions)


def product_performance(spark: SparkSession, base: str) -> DataFrame:
    return A.product_performance(latest_products(spark, base), W.staged_clicks(spark, base),
                                 _latest(spark, base, "status", "items"))


def revenue_by_currency(spark: SparkSession, base: str) -> DataFrame:
    return A.revenue_by_currency(_latest(spark, base, "status", "currency", "amount", "user_id"))


def payment_method_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return A.payment_method_outcomes(_latest(spark, base, "payment_method", "status"))


def order_value_percentiles(spark: SparkSession, base: str) -> DataFrame:
    return A.order_value_percentiles(_latest(spark, base, "status", "amount"))


def support_ticket_summary(spark: SparkSession, base: str) -> DataFrame:
    return A.support_ticket_summary(RawLayer(spark, base).tickets)


def tickets_by_segment(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return A.tickets_by_segment(RawLayer(spark, base).tickets, W.user_segments(spark, base, as_of))


def session_summary(spark: SparkSession, base: str) -> DataFrame:
    return A.session_summary(W.staged_clicks(spark, base))


def cart_abandonment(spark: SparkSession, base: str) -> DataFrame:
    return A.cart_abandonment_daily(session_summary(spark, base))


def rolling_revenue(spark: SparkSession, base: str) -> DataFrame:
    return A.rolling_revenue_7d(W.daily_summary(spark, base))


def search_terms(spark: SparkSession, base: str) -> DataFrame:
    return A.search_terms_summary(W.staged_clicks(spark, base))


def new_vs_returning(spark: SparkSession, base: str) -> DataFrame:
    return A.new_vs_returning_daily(W.event_fact(spark, base))


def daily_active_users_estimate(spark: SparkSession, base: str) -> DataFrame:
    return A.daily_active_users_approx(W.event_fact(spark, base))


def primary_country_estimate(spark: SparkSession, base: str) -> DataFrame:
    return A.primary_country_top1(W.event_fact(spark, base))


def top_viewed_products(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    return A.top_products(W.staged_clicks(spark, base), k)


# ---------------------------------------------------------------- data tests

FCT_REQUIRED = ["source_system", "event_id", "user_id", "event_timestamp", "event_date",
                "event_type", "revenue"]


def null_fact_rows(spark: SparkSession, base: str) -> DataFrame:
    return Q.check_not_null(W.event_fact(spark, base), FCT_REQUIRED)


def duplicate_event_ids(spark: SparkSession, base: str) -> DataFrame:
    return Q.check_unique(W.staged_clicks(spark, base), "event_id")


def duplicate_transaction_ids(spark: SparkSession, base: str) -> DataFrame:
    return Q.check_unique(W.staged_transactions(spark, base), "transaction_id")


def revenue_logic(spark: SparkSession, base: str) -> DataFrame:
    return Q.check_revenue_logic(W.event_fact(spark, base))


def negative_revenue(spark: SparkSession, base: str) -> DataFrame:
    return Q.check_revenue_non_negative(W.event_fact(spark, base))


def exclusive_flags(spark: SparkSession, base: str) -> DataFrame:
    return Q.check_exclusive_flags(W.event_fact(spark, base))


def orphan_item_products(spark: SparkSession, base: str) -> DataFrame:
    return Q.check_relationships(items(spark, base), "product_id",
                                 RawLayer(spark, base).catalog, "product_id")


def orphan_click_products(spark: SparkSession, base: str) -> DataFrame:
    return Q.check_relationships(W.staged_clicks(spark, base), "product_id",
                                 RawLayer(spark, base).catalog, "product_id")


def arrival_delays(spark: SparkSession, base: str) -> DataFrame:
    """Publish delay profile per event date of each landed stream."""
    raw = RawLayer(spark, base)
    return A.arrival_delays(raw.clickstream, "clickstream_events", "timestamp") \
        .unionByName(A.arrival_delays(raw.transactions, "transaction_events", "timestamp")) \
        .unionByName(A.arrival_delays(raw.tickets, "support_tickets", "created_at"))


def device_funnel(spark: SparkSession, base: str) -> DataFrame:
    return A.device_funnel_daily(W.staged_clicks(spark, base))


def cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    return A.monthly_cohort_retention(W.event_fact(spark, base))


def refunds_by_product(spark: SparkSession, base: str) -> DataFrame:
    return A.refund_rate_by_product(_latest(spark, base, "status", "items"))


def session_transitions(spark: SparkSession, base: str) -> DataFrame:
    return A.session_transitions(W.staged_clicks(spark, base))


def abandoned_cart_products(spark: SparkSession, base: str) -> DataFrame:
    return A.abandoned_cart_products(W.staged_clicks(spark, base))


def hourly_traffic(spark: SparkSession, base: str) -> DataFrame:
    return A.hourly_traffic_profile(W.event_fact(spark, base))


def repeat_purchases(spark: SparkSession, base: str) -> DataFrame:
    return A.repeat_purchase_intervals(W.event_fact(spark, base))


def daily_revenue_usd(spark: SparkSession, base: str) -> DataFrame:
    return O.daily_revenue_usd(_latest(spark, base, "status", "currency", "amount", "billing_country"),
                               RawLayer(spark, base).fx_rates)


def revenue_by_referrer(spark: SparkSession, base: str) -> DataFrame:
    return O.revenue_by_referrer(_latest(spark, base, "status", "currency", "amount", "user_id"),
                                 W.staged_clicks(spark, base), RawLayer(spark, base).fx_rates)


def products_bought_together(spark: SparkSession, base: str) -> DataFrame:
    return O.products_bought_together(_latest(spark, base, "status", "items"))


def stock_cover(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF, days: int = 28) -> DataFrame:
    return O.stock_cover(latest_products(spark, base), _latest(spark, base, "status", "items"), as_of, days)


def purchase_gaps(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return O.purchase_gap_distribution(W.event_fact(spark, base), W.user_purchases(spark, base, as_of))


def propensity(spark: SparkSession, base: str, cutoff: dt.date = dt.date(2024, 12, 1)) -> DataFrame:
    return purchase_propensity(W.event_fact(spark, base), cutoff)


def linked_accounts(spark: SparkSession, base: str) -> DataFrame:
    return accounts.linked_accounts(RawLayer(spark, base).transactions)


def demand(spark: SparkSession, base: str, cutoff: dt.date = dt.date(2024, 12, 1), days: int = 28) -> DataFrame:
    columns = ("transaction_id", "timestamp", "publish_time", "message_id", "status", "items")
    return demand_forecast(W.staged_transactions(spark, base).select(*columns), RawLayer(spark, base).catalog, cutoff, days)


def recommendations(spark: SparkSession, base: str, cutoff: dt.datetime = dt.datetime(2024, 12, 1), k: int = 10) -> DataFrame:
    columns = ("transaction_id", "timestamp", "publish_time", "message_id", "status", "items", "user_id")
    return product_recommendations(W.event_fact(spark, base), W.staged_clicks(spark, base),
                                   W.staged_transactions(spark, base).select(*columns), RawLayer(spark, base).catalog, cutoff, k)
