"""Customer profiles at a series of period ends, computed in one pass.

A profile at day d is a function of cumulative per-user measures over the fact
rows dated on or before d: purchase count, revenue, last purchase date, browse
rows and cart rows.  Those are sums and maxima, so the fact is reduced once to
one row per (user, period) and the value at every period end is a running total
over the user's periods.  The running window holds at most one row per user and
period, so even the busiest account is a handful of rows there.  This replaces one
full profile computation (several shuffles over the whole fact) per period.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefront.operators.marts import (
    activity_status_rule, browsing_segment_rule, conversion_profile_rule, conversion_rate_rule,
    purchase_segment_rule, user_segment_rule, value_tier_rule,
)


def _period_index(day: Column, days: Sequence[dt.date]) -> Column:
    """Index of the first period end on or after ``day`` (NULL after the last)."""
    expr = None
    for i, d in enumerate(days):
        cond = day <= F.lit(d)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def period_end_profiles(events: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """``stg_customer_profiles`` as of each day in ``days``, stacked, dated
    profile_date = that day, each computed from the rows dated on or before it."""
    days = sorted(days)
    buy = (F.col("is_purchase") == 1) & (F.col("revenue") > 0)
    browse = (F.col("is_page_view") == 1) | (F.col("is_cart_add") == 1)
    rows = events.where(F.col("user_id").isNotNull() & F.col("event_date").isNotNull()
                        & (buy | browse) & (F.col("event_date") <= F.lit(days[-1])))
    partial = rows.groupBy("user_id", _period_index(F.col("event_date"), days).alias("period")).agg(
        F.count(F.when(buy, 1)).alias("n_buy"),
        F.sum(F.when(buy, F.col("revenue").cast("decimal(18,6)"))).alias("rev"),
        F.max(F.when(buy, F.col("event_date"))).alias("last_buy"),
        F.count(F.when(browse, 1)).alias("n_browse"),
        F.count(F.when(browse & F.col("event_type").contains("cart"), 1)).alias("n_cart"))
    # Every period from the user's first one onwards, so recency keeps ageing in
    # periods without activity.
    first = partial.groupBy("user_id").agg(F.min("period").alias("first"))
    grid = first.select("user_id", F.explode(F.sequence(F.col("first"), F.lit(len(days) - 1)))
                        .alias("period"))
    w = Window.partitionBy("user_id").orderBy("period") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = grid.join(partial, ["user_id", "period"], "left")
    cum = filled.select(
        "user_id", "period",
        F.sum(F.coalesce(F.col("n_buy"), F.lit(0))).over(w).alias("buys"),
        F.sum(F.col("rev")).over(w).alias("rev"),
        F.max(F.col("last_buy")).over(w).alias("last_buy"),
        F.sum(F.coalesce(F.col("n_browse"), F.lit(0))).over(w).alias("views"),
        F.sum(F.coalesce(F.col("n_cart"), F.lit(0))).over(w).alias("carts"))
    day_of = F.element_at(F.array(*[F.lit(d) for d in days]), F.col("period") + 1)
    has_p, has_b = F.col("buys") > 0, F.col("views") > 0
    p_buys = F.when(has_p, F.col("buys")).cast("bigint")
    p_rev = F.when(has_p, F.col("rev").cast("double"))
    p_days = F.when(has_p, F.datediff(F.col("profile_date"), F.col("last_buy"))).cast("bigint")
    b_views = F.when(has_b, F.col("views")).cast("bigint")
    b_carts = F.when(has_b, F.col("carts")).cast("bigint")
    staged = cum.withColumn("profile_date", day_of).select(
        "user_id", "profile_date", p_buys.alias("p_buys"), p_rev.alias("p_rev"),
        p_days.alias("p_days"), b_views.alias("b_views"), b_carts.alias("b_carts"))
    pseg = F.when(F.col("p_buys").isNotNull(),
                  purchase_segment_rule(F.col("p_days"), F.col("p_buys"), F.col("p_rev")))
    bseg = F.when(F.col("b_views").isNotNull(), browsing_segment_rule(F.col("b_views")))
    seg = staged.select(
        "*", pseg.alias("purchase_segment"), bseg.alias("browsing_segment"),
        conversion_rate_rule(F.col("p_buys"), F.col("b_views")).alias("conversion_rate_pct"))
    revenue = F.coalesce(F.col("p_rev"), F.lit(0.0))
    return seg.select(
        F.col("user_id").alias("customer_id"), "profile_date",
        user_segment_rule(F.col("purchase_segment"), F.col("p_buys"), F.col("b_views"),
                          F.col("b_carts")).alias("current_segment"),
        "purchase_segment", "browsing_segment",
        value_tier_rule(revenue).alias("value_tier"),
        activity_status_rule(F.col("p_days")).alias("activity_status"),
        conversion_profile_rule(F.col("conversion_rate_pct")).alias("conversion_profile"),
        F.coalesce(F.col("p_buys"), F.lit(0)).cast("bigint").alias("total_purchases"),
        revenue.alias("total_revenue"),
        F.coalesce(F.col("b_views"), F.lit(0)).cast("bigint").alias("total_page_views"),
        "conversion_rate_pct")
