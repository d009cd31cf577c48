"""Marts: aggregates and dimensions built from the event fact.

Every mart is a grouped aggregation over the fact.  Aggregations run with
map-side partial aggregation, so a user that owns a tenth of all rows is reduced
inside each input task before the shuffle; the shuffle then moves one partial row
per (task, key), not the user's raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.functions.money import exact_sum, percent, round_half_up

DEFAULT_AS_OF = dt.date(2025, 1, 1)


# ---------------------------------------------------------------- segment rules
# Each rule takes the measured values and returns the label; a comparison with
# NULL does not match, so NULL inputs fall through to the last label.

def purchase_segment_rule(days: Column, purchases: Column, revenue: Column) -> Column:
    """RFM label: recent frequent big spenders, recent repeat buyers, lapsed, others."""
    return (F.when((days <= 30) & (purchases >= 3) & (revenue >= 200), "High Value")
            .when((days <= 60) & (purchases >= 2), "Active")
            .when(days > 90, "At Risk")
            .otherwise("Regular"))


def browsing_segment_rule(rows: Column) -> Column:
    return (F.when(rows >= 50, "Heavy Browser").when(rows >= 10, "Regular Browser")
            .otherwise("Light Browser"))


def user_segment_rule(purchase_segment: Column, buys: Column, views: Column,
                      carts: Column) -> Column:
    """Combined customer-360 segment, read before missing counts default to 0."""
    return (F.when(purchase_segment == "High Value", "VIP Customer")
            .when((buys > 0) & (views >= 20), "Engaged Buyer")
            .when(buys > 0, "Buyer")
            .when(carts > 0, "Intent Browser")
            .when(views >= 10, "Active Browser")
            .when(views > 0, "Casual Browser")
            .otherwise("New Visitor"))


def conversion_rate_rule(buys: Column, views: Column) -> Column:
    """Purchases per 100 views at 2 places when there are views (NULL without
    purchase facts), else 0."""
    return F.when(views > 0, round_half_up(buys.cast("double") / views.cast("double")
                                           * F.lit(100.0), 2)).otherwise(F.lit(0.0))


def value_tier_rule(revenue: Column) -> Column:
    return F.when(revenue >= 1000, "High").when(revenue >= 200, "Medium").otherwise("Low")


def activity_status_rule(days: Column) -> Column:
    return F.when(days <= 30, "Active").when(days <= 90, "Lapsed").otherwise("Inactive")


def conversion_profile_rule(rate: Column) -> Column:
    return (F.when(rate >= 5, "High Converter").when(rate >= 1, "Medium Converter")
            .otherwise("Low Converter"))


def _date_lit(day: dt.date | str) -> Column:
    return F.lit(str(day)).cast("date")


def user_days(events: DataFrame) -> DataFrame:
    """What each user did on a day in a country, added up: the rows that both the daily summary and
    the user dimension are built from."""
    return events.groupBy("event_date", "country", "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("is_page_view").alias("pv"),
        F.sum("is_cart_add").alias("ca"),
        F.sum("is_purchase").alias("pu"),
        F.sum(F.col("revenue").cast("decimal(18,6)")).alias("rev"),
        F.max(F.col("revenue") > 0).alias("bought"))


def fct_daily_summary(events: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Activity, funnel counts, revenue and conversion rates per (event_date, country).

    Rows without a date are skipped; a NULL country is its own group and country
    values are not normalised.  Rates are NULL on a zero divisor and may exceed 100.

    Active users and buyers are both distinct user ids, so the fact is first reduced
    to one row per (date, country, user) carrying that user's sums and a "bought"
    flag; counting those rows gives both figures without a second distinct pass.
    Sessions are counted in a separate reduction to (date, country, session), and
    the two per-day results are joined NULL-safely on (date, country).

    ``days`` are the ``user_days`` of these events, where they have been written already.
    """
    dated = events.where(F.col("event_date").isNotNull())
    per_user = user_days(dated) if days is None else days.where(F.col("event_date").isNotNull())
    days = per_user.groupBy("event_date", "country").agg(
        F.sum("n").cast("bigint").alias("total_events"),
        F.count("user_id").alias("daily_active_users"),
        F.sum("pv").cast("bigint").alias("page_views"),
        F.sum("ca").cast("bigint").alias("cart_adds"),
        F.sum("pu").cast("bigint").alias("purchases"),
        F.sum("rev").cast("double").alias("daily_revenue"),
        F.count(F.when(F.col("bought") & F.col("user_id").isNotNull(), 1)).alias("daily_buyers"))
    sessions = dated.groupBy(F.col("event_date").alias("s_date"), F.col("country").alias("s_country")) \
        .agg(F.countDistinct("session_id").alias("daily_sessions"))
    summary = days.join(sessions, (F.col("event_date") == F.col("s_date"))
                        & F.col("country").eqNullSafe(F.col("s_country")), "inner")
    return summary.select(
        "event_date", "country", "total_events", "daily_active_users", "daily_sessions",
        "page_views", "cart_adds", "purchases", "daily_revenue", "daily_buyers",
        percent(F.col("cart_adds"), F.col("page_views")).alias("view_to_cart_rate"),
        percent(F.col("purchases"), F.col("cart_adds")).alias("cart_to_purchase_rate"),
        round_half_up(F.try_divide(F.col("daily_revenue"),
                                   F.col("purchases").cast("double")), 2)
        .alias("avg_order_value"),
    )


def fct_user_purchases(events: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Per buyer recency, frequency and spend, with a rule-based RFM segment.

    Over purchase rows with positive revenue and a user; duplicate deliveries count.
    ``as_of`` dates the analysis and never filters events.
    """
    buys = events.where((F.col("is_purchase") == 1) & (F.col("revenue") > 0)
                        & F.col("user_id").isNotNull())
    per_user = buys.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_purchases"),
        exact_sum("revenue").alias("total_revenue"),
        F.max("event_date").alias("last_date"),
    )
    days = F.datediff(_date_lit(as_of), F.col("last_date")).cast("bigint")
    out = per_user.select(
        "user_id",
        _date_lit(as_of).alias("analysis_date"),
        "total_purchases", "total_revenue",
        round_half_up(F.col("total_revenue") / F.col("total_purchases").cast("double"), 2)
        .alias("avg_order_value"),
        days.alias("days_since_last_purchase"),
    )
    segment = purchase_segment_rule(F.col("days_since_last_purchase"), F.col("total_purchases"),
                                    F.col("total_revenue"))
    return out.withColumn("customer_segment", segment)


def fct_user_browsing(events: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Per browsing user: sessions, views, days, categories, cart adds and recency.

    Over page views and cart adds that have a user.  total_page_views counts cart
    adds too, and top_category is the smallest category in code-point order, not
    the most frequent one.

    Three reductions replace three distinct passes over every row: to one row per
    (user, day) for the counts and days, per (user, session) for sessions, and per
    (user, category) for categories (whose string minimum then only sorts those few
    rows).  The per-user results are hash-partitioned on user_id and joined there.
    """
    browse = events.where(((F.col("is_page_view") == 1) | (F.col("is_cart_add") == 1))
                          & F.col("user_id").isNotNull())
    per_day = browse.groupBy("user_id", "event_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("event_type").contains("cart"), 1)).alias("carts"),
        F.count("session_id").alias("with_session"))
    per_user = per_day.groupBy("user_id").agg(
        F.sum("n").cast("bigint").alias("total_page_views"),
        F.count("event_date").alias("browsing_days"),
        F.sum("carts").cast("bigint").alias("cart_adds"),
        F.sum("with_session").alias("with_session"),
        F.max("event_date").alias("last_date"))
    sessions = browse.groupBy("user_id").agg(F.countDistinct("session_id").alias("total_sessions"))
    categories = browse.where(F.col("category").isNotNull()).groupBy("user_id", "category") \
        .agg(F.count(F.lit(1)).alias("_k")).groupBy("user_id").agg(
            F.count(F.lit(1)).alias("categories_browsed"), F.min("category").alias("top_category"))
    j = per_user.join(sessions, "user_id").join(categories, "user_id", "left")
    rows = F.col("total_page_views")
    return j.select(
        "user_id",
        _date_lit(as_of).alias("analysis_date"),
        "total_sessions", "total_page_views", "browsing_days",
        F.coalesce(F.col("categories_browsed"), F.lit(0)).cast("bigint").alias("categories_browsed"),
        "top_category", "cart_adds",
        percent(F.col("with_session"), rows, 1).alias("session_rate_pct"),
        F.datediff(_date_lit(as_of), F.col("last_date")).cast("bigint")
        .alias("days_since_last_browse"),
        browsing_segment_rule(rows).alias("browsing_segment"),
    )


def fct_user_journey(events: DataFrame, views_only: bool = True) -> DataFrame:
    """Per (user, category) funnel counts and journey stage.

    With ``views_only`` (the warehouse's historical definition) only page views
    qualify, so cart adds, purchases and revenue are always 0 and every stage is
    'Browser'.  ``views_only=False`` gives the real funnel over all categorised events.
    """
    rows = events.where(F.col("user_id").isNotNull() & F.col("category").isNotNull())
    if views_only:
        rows = rows.where(F.col("is_page_view") == 1)
    agg = rows.groupBy("user_id", "category").agg(
        F.sum("is_page_view").cast("bigint").alias("page_views"),
        F.sum("is_cart_add").cast("bigint").alias("cart_adds"),
        F.sum("is_purchase").cast("bigint").alias("purchases"),
        exact_sum("revenue").alias("revenue"),
    )
    return agg.withColumn(
        "journey_stage",
        F.when(F.col("purchases") > 0, "Converter").when(F.col("cart_adds") > 0, "Cart User")
        .otherwise("Browser"))


def user_country_mode(rows: DataFrame) -> DataFrame:
    """Each user's most frequent country (NULL counts as a value), ties going to a
    non-NULL value and then the smallest.  A row stands for ``n`` events.

    Two aggregations: rows per (user, country), then the best count per user.
    Both use partial aggregation, so a hot user never lands in one task as raw rows.
    """
    counts = rows.groupBy("user_id", "country").agg(F.sum("n").alias("n"))
    best = counts.groupBy("user_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"),
                       F.col("country").isNull().alias("is_null"),
                       F.col("country").alias("country"))).alias("best"))
    return best.select("user_id", F.col("best.country").alias("primary_country"))


def dim_users(events: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, days: DataFrame | None = None) -> DataFrame:
    """User dimension: activity span, main country, counts, lifetime value and class.

    Rows are ordered by lifetime value, largest first.  ``days`` are the ``user_days`` of these
    events, where they have been written already.
    """
    if days is None:
        days = events.select("event_date", "country", "user_id", F.lit(1).alias("n"), F.col("is_page_view").alias("pv"),
                             F.col("is_cart_add").alias("ca"), F.col("is_purchase").alias("pu"),
                             F.col("revenue").cast("decimal(18,6)").alias("rev"))
    users = days.where(F.col("user_id").isNotNull())
    per_user = users.groupBy("user_id").agg(
        F.min("event_date").alias("first_activity_date"),
        F.max("event_date").alias("last_activity_date"),
        F.countDistinct("event_date").alias("active_days"),
        F.sum("n").alias("total_events"),
        F.sum("pv").cast("bigint").alias("page_views"),
        F.sum("ca").cast("bigint").alias("cart_adds"),
        F.sum("pu").cast("bigint").alias("purchases"),
        F.sum("rev").alias("ltv_raw"),
    )
    joined = per_user.join(user_country_mode(users), on="user_id", how="left")
    p, c = F.col("purchases"), F.col("cart_adds")
    return joined.select(
        "user_id", "first_activity_date", "last_activity_date", "active_days",
        "primary_country", "total_events", "page_views", "cart_adds", "purchases",
        F.round(F.col("ltv_raw"), 2).cast("decimal(38,9)").alias("lifetime_value"),
        F.when(p >= 3, "High Value Customer").when(p >= 1, "Customer")
        .when(c >= 1, "Engaged Prospect").otherwise("Browser").alias("customer_segment"),
        F.datediff(_date_lit(as_of), F.col("last_activity_date")).cast("bigint")
        .alias("days_since_last_activity"),
    ).orderBy(F.col("lifetime_value").desc_nulls_last(), F.col("user_id"))


def dim_date(events: DataFrame) -> DataFrame:
    """Calendar attributes for each date that has events; gaps are not filled."""
    days = events.select(F.col("event_date").alias("date_day")) \
        .where(F.col("date_day").isNotNull()).distinct()
    dow = F.dayofweek("date_day")
    return days.select(
        "date_day",
        F.year("date_day").cast("bigint").alias("year_number"),
        F.month("date_day").cast("bigint").alias("month_number"),
        F.dayofmonth("date_day").cast("bigint").alias("day_of_month"),
        dow.cast("bigint").alias("day_of_week_number"),
        F.date_format("date_day", "MMMM").alias("month_name"),
        F.date_format("date_day", "EEEE").alias("day_name"),
        F.date_format("date_day", "yyyy-MM").alias("year_month"),
        dow.isin(1, 7).alias("is_weekend"),
    ).orderBy("date_day")


def dim_user_segments(purchases: DataFrame, browsing: DataFrame,
                      as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Customer 360: purchase and browsing facts merged per user.

    A full outer join on user_id.  Both inputs are already aggregated per user and
    hash-partitioned on it, so the join reuses their shuffles.  The segment and the
    conversion rate read values before missing counts default to 0.
    """
    p = purchases.select(
        "user_id", "total_purchases", "total_revenue", "avg_order_value",
        "days_since_last_purchase", F.col("customer_segment").alias("purchase_segment"))
    b = browsing.select(
        "user_id", "total_page_views", "total_sessions", "top_category", "cart_adds",
        "days_since_last_browse", "browsing_segment")
    j = p.join(b, on="user_id", how="full")
    buys, views, carts = F.col("total_purchases"), F.col("total_page_views"), F.col("cart_adds")
    segment = user_segment_rule(F.col("purchase_segment"), buys, views, carts)
    rate = conversion_rate_rule(buys, views)
    return j.select(
        "user_id",
        _date_lit(as_of).alias("analysis_date"),
        F.coalesce(buys, F.lit(0)).cast("bigint").alias("total_purchases"),
        F.coalesce(F.col("total_revenue"), F.lit(0.0)).alias("total_revenue"),
        "avg_order_value", "days_since_last_purchase", "purchase_segment",
        F.coalesce(views, F.lit(0)).cast("bigint").alias("total_page_views"),
        F.coalesce(F.col("total_sessions"), F.lit(0)).cast("bigint").alias("total_sessions"),
        "top_category",
        F.coalesce(carts, F.lit(0)).cast("bigint").alias("cart_adds"),
        "days_since_last_browse", "browsing_segment",
        segment.alias("user_segment"),
        rate.alias("conversion_rate_pct"),
    )


def stg_customer_profiles(segments: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Current customer profile per user: segment, value tier, activity status and
    conversion band, dated ``as_of``."""
    revenue, days = F.col("total_revenue"), F.col("days_since_last_purchase")
    rate = F.col("conversion_rate_pct")
    return segments.where(F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("customer_id"),
        _date_lit(as_of).alias("profile_date"),
        F.col("user_segment").alias("current_segment"),
        "purchase_segment", "browsing_segment",
        value_tier_rule(revenue).alias("value_tier"),
        activity_status_rule(days).alias("activity_status"),
        conversion_profile_rule(rate).alias("conversion_profile"),
        "total_purchases", "total_revenue", "total_page_views", "conversion_rate_pct",
    )
