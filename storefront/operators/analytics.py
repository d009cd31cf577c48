"""Reports over the staged tables, the event fact and the marts.

All of them are grouped aggregations with map-side partial aggregation, or narrow
transformations; none collects a group or a table into one task.
"""

from __future__ import annotations


from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefront.functions import json_kinds as J
from storefront.functions.money import SUM_TYPE, TOTAL_TYPE, exact_avg, exact_sum, percent
from storefront.functions.text import normalise_term
from storefront.operators.history import newest_by_struct
from storefront.session import shared_dir


def is_weekend(day: Column) -> Column:
    """Saturday or Sunday (Spark's dayofweek: 1 = Sunday ... 7 = Saturday)."""
    return F.dayofweek(day).isin(1, 7)


def year_month(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM")


# ---------------------------------------------------------------- transactions

def transaction_items(transactions: DataFrame, keep: tuple[str, ...] = (),
                      one_row_per_delivery: bool = False) -> DataFrame:
    """One row per element of each delivery's ``items`` JSON array.

    Parsing is strict: NULL, '[]', invalid JSON (single-quoted pseudo-JSON
    included) and non-arrays give no rows.  A field of the wrong JSON kind, or an
    element that is not an object, gives NULL fields.  ``keep`` names extra columns
    of the transaction carried onto each item.

    A delivery is a message_id; rows sharing one are copies, so each delivery's
    items are produced once (a partial-aggregated de-duplication on message_id).
    Pass ``one_row_per_delivery`` when the input already holds one row per
    delivery (the newest row per transaction) to skip that shuffle.
    """
    if not one_row_per_delivery:
        transactions = transactions.dropDuplicates(["message_id"])
    v = J.parse(F.col("items"))
    arr = F.when(J.is_array(J.kind(v)), F.try_variant_get(v, "$", "array<variant>"))
    exploded = transactions.select("transaction_id", "message_id", *keep,
                                   F.posexplode(arr).alias("_pos", "_e"))
    pid, qty, price = (J.field(F.col("_e"), "$.product_id"), J.field(F.col("_e"), "$.quantity"),
                       J.field(F.col("_e"), "$.price"))
    return exploded.select(
        "transaction_id", "message_id",
        (F.col("_pos") + 1).cast("bigint").alias("position"),
        F.when(J.is_string(J.kind(pid)), F.try_variant_get(pid, "$", "string")).alias("product_id"),
        F.when(J.is_integer(J.kind(qty)), F.try_variant_get(qty, "$", "bigint")).alias("quantity"),
        F.when(J.is_number(J.kind(price)), F.try_variant_get(price, "$", "double")).alias("price"),
        *keep,
    )


def latest_transaction_per_id(stg_txns: DataFrame) -> DataFrame:
    """Newest delivery per transaction_id: latest timestamp, then latest publish
    time, then greatest message_id.  An aggregation of max(struct), reduced map-side."""
    return newest_by_struct(stg_txns, ["transaction_id"],
                            [F.col("timestamp"), F.col("publish_time"), F.col("message_id")])


def latest_product_per_id(catalog: DataFrame) -> DataFrame:
    """Most recent record per product_id (rows equal in id and time are identical)."""
    return newest_by_struct(catalog, ["product_id"], [F.col("last_updated")])


def revenue_by_currency(latest_txns: DataFrame) -> DataFrame:
    """Completed amounts per month and currency, never converted."""
    done = latest_txns.where(F.col("status") == "completed")
    return done.groupBy(year_month(F.col("timestamp")).alias("year_month"), "currency").agg(
        F.count(F.lit(1)).alias("transactions"),
        exact_sum("amount").alias("amount_total"),
        F.countDistinct("user_id").alias("buyers"))


def payment_method_outcomes(latest_txns: DataFrame) -> DataFrame:
    """Outcome counts per payment method, and the failure rate."""
    def count_status(word: str) -> Column:
        return F.sum(F.when(F.col("status") == word, 1).otherwise(0)).cast("bigint").alias(word)

    agg = latest_txns.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("transactions"),
        *[count_status(w) for w in ("completed", "pending", "failed", "flagged", "refunded")])
    return agg.withColumn("failure_rate_pct", percent(F.col("failed"), F.col("transactions")))


def order_value_percentiles(latest_txns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of completed amounts per month.

    ``percentile_approx`` keeps a bounded-size quantile sketch per group and merges
    partial sketches, so a month with billions of orders never sits in one buffer.
    Rank error is at most n / accuracy.
    """
    done = latest_txns.where((F.col("status") == "completed") & F.col("amount").isNotNull())
    agg = done.groupBy(year_month(F.col("timestamp")).alias("year_month")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return agg.select("year_month", "transactions", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


# ---------------------------------------------------------------- products

def product_performance(products: DataFrame, stg_clicks: DataFrame,
                        latest_txns: DataFrame) -> DataFrame:
    """Per catalog product: views, cart adds, units sold, item revenue and margin.

    Sales are the items of each transaction's newest delivery when it is
    completed.  Clicks and sold items are aggregated per product first (partial
    aggregation absorbs a very hot product), then left-joined to the catalog
    dimension, one row per product.
    """
    clicks = stg_clicks.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum(F.when(F.col("event_type") == "page_view", 1).otherwise(0)).cast("bigint")
        .alias("views"),
        F.sum(F.when(F.col("event_type") == "add_to_cart", 1).otherwise(0)).cast("bigint")
        .alias("cart_adds"))
    items = transaction_items(latest_txns.where(F.col("status") == "completed"),
                              one_row_per_delivery=True)
    sold = items.where(F.col("product_id").isNotNull()) \
        .groupBy("product_id").agg(
            F.sum("quantity").cast("bigint").alias("units_sold"),
            exact_sum(F.col("quantity") * F.col("price")).alias("item_revenue"))
    base = products.select("product_id", "category", "subcategory",
                           F.col("cost").cast("double").alias("cost"))
    j = base.join(clicks, "product_id", "left").join(sold, "product_id", "left")
    units = F.coalesce(F.col("units_sold"), F.lit(0)).cast("bigint")
    revenue = F.coalesce(F.col("item_revenue"), F.lit(0.0))
    margin = (revenue.cast(TOTAL_TYPE) - (units * F.col("cost")).cast(TOTAL_TYPE)).cast("double")
    return j.select(
        "product_id", "category", "subcategory", "cost",
        F.coalesce(F.col("views"), F.lit(0)).cast("bigint").alias("views"),
        F.coalesce(F.col("cart_adds"), F.lit(0)).cast("bigint").alias("cart_adds"),
        units.alias("units_sold"), revenue.alias("item_revenue"),
        F.when(F.col("cost").isNotNull(), margin).alias("gross_margin"))


def top_products(stg_clicks: DataFrame, k: int = 100, max_tracked: int = 10000) -> DataFrame:
    """Most viewed products via the frequent-items sketch of ``approx_top_k``.

    Each task builds a bounded sketch of its page views; sketches are merged, so
    memory is fixed by ``max_tracked`` whatever the data volume.
    """
    views = stg_clicks.where((F.col("event_type") == "page_view") & F.col("product_id").isNotNull())
    top = views.agg(F.expr(f"approx_top_k(product_id, {int(k)}, {int(max_tracked)})")
                    .alias("_top"))
    items = top.select(F.posexplode("_top").alias("_i", "_t")).select(
        F.col("_t.item").alias("product_id"), F.col("_t.count").cast("double")
        .alias("views_estimate"))
    w = Window.orderBy(F.col("views_estimate").desc(), F.col("product_id"))
    return items.withColumn("rank", F.row_number().over(w).cast("bigint"))


# ---------------------------------------------------------------- events

def category_conversion(events: DataFrame) -> DataFrame:
    """Views, cart adds, purchases and purchases per 100 views by category."""
    agg = events.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.sum("is_page_view").cast("bigint").alias("views"),
        F.sum("is_cart_add").cast("bigint").alias("cart_adds"),
        F.sum("is_purchase").cast("bigint").alias("purchases"),
        exact_sum("revenue").alias("revenue"))
    return agg.withColumn("purchases_per_100_views", percent(F.col("purchases"), F.col("views")))


def weekend_vs_weekday(events: DataFrame) -> DataFrame:
    """Days, events, users, purchases and revenue for weekends against weekdays.

    The weekend flag is the calendar dimension's rule applied to the date in place,
    which avoids a join to the date dimension altogether.
    """
    dated = events.where(F.col("event_date").isNotNull())
    agg = dated.groupBy(is_weekend(F.col("event_date")).alias("is_weekend")).agg(
        F.countDistinct("event_date").alias("days"),
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("user_id").alias("users"),
        F.sum("is_purchase").cast("bigint").alias("purchases"),
        exact_sum("revenue").alias("revenue"))
    return agg.withColumn("revenue_per_day", F.col("revenue") / F.col("days").cast("double"))


def rfm_segment_summary(purchases: DataFrame) -> DataFrame:
    """Customers, purchases, revenue, mean recency and revenue share per RFM segment.

    The share divides by a total over the handful of segment rows (at most four).
    """
    agg = purchases.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_purchases").cast("bigint").alias("purchases"),
        exact_sum("total_revenue", TOTAL_TYPE).alias("revenue"),
        F.avg("days_since_last_purchase").alias("avg_recency_days"))
    total = F.sum(F.col("revenue").cast(TOTAL_TYPE)).over(Window.partitionBy()).cast("double")
    return agg.withColumn("revenue_share_pct",
                          F.col("revenue") * F.lit(100.0) / total)


def new_vs_returning_daily(events: DataFrame) -> DataFrame:
    """Daily active users split into first-time and returning users.

    Rows are first reduced to one per (user, date) with that day's revenue; the
    first-date window then runs over at most one row per user and day, so a user
    owning a tenth of all events never puts those events in one task.
    """
    days = events.where(F.col("user_id").isNotNull() & F.col("event_date").isNotNull()) \
        .groupBy("user_id", "event_date").agg(exact_sum("revenue").alias("rev"))
    first = F.min("event_date").over(Window.partitionBy("user_id"))
    flagged = days.withColumn("is_new", F.col("event_date") == first)
    agg = flagged.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.sum(F.when(F.col("is_new"), 1).otherwise(0)).cast("bigint").alias("new_users"),
        F.sum(F.when(F.col("is_new"), F.col("rev").cast(TOTAL_TYPE))).alias("_nr"))
    return agg.select(
        "event_date", "active_users", "new_users",
        (F.col("active_users") - F.col("new_users")).alias("returning_users"),
        F.coalesce(F.col("_nr").cast("double"), F.lit(0.0)).alias("new_user_revenue"))


def daily_active_users_approx(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact daily rows with sketch estimates of distinct users and sessions.

    Uses the HLL sketch of ``hll_sketch_agg``: it keeps an exact list of hashed
    values while a group is small and switches to a fixed-size HLL array
    (2^lg_config_k buckets, about 0.8% relative error at 14) beyond that, so small
    days are counted exactly and large ones within a bounded buffer.  Partial
    sketches merge across tasks.
    """
    dated = events.where(F.col("event_date").isNotNull())
    agg = dated.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.hll_sketch_agg("user_id", lg_config_k).alias("_u"),
        F.hll_sketch_agg("session_id", lg_config_k).alias("_s"))
    return agg.select(
        "event_date", "events",
        F.hll_sketch_estimate("_u").cast("double").alias("users_estimate"),
        F.hll_sketch_estimate("_s").cast("double").alias("sessions_estimate"))


def primary_country_top1(events: DataFrame, max_tracked: int = 1000) -> DataFrame:
    """Each user's most frequent country with a frequent-items sketch (approx_top_k).

    NULL counts as a value.  With fewer distinct countries per user than
    ``max_tracked`` the sketch is exact; ties go to a non-NULL value, then the
    smallest, as in the user dimension.
    """
    users = events.where(F.col("user_id").isNotNull())
    agg = users.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.expr(f"approx_top_k(country, {int(max_tracked)}, {int(max_tracked)})").alias("_top"))
    best = F.array_min(F.transform(
        "_top", lambda t: F.struct((-t["count"]).alias("n"), t["item"].isNull().alias("z"),
                                   t["item"].alias("item"))))
    return agg.select("user_id", "events", best["item"].alias("primary_country"))


def rolling_revenue_7d(daily: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day revenue per country (NULL country is one series).

    A range frame over the day number, partitioned by country: a series holds one
    row per day, so partitions stay small however many events a day has.
    """
    day_no = F.datediff(F.col("event_date"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("country").orderBy(day_no).rangeBetween(-6, 0)
    return daily.select(
        "event_date", "country", "daily_revenue",
        F.sum(F.col("daily_revenue").cast(TOTAL_TYPE)).over(w).cast("double")
        .alias("revenue_7d"),
        F.count(F.lit(1)).over(w).cast("bigint").alias("active_days_7d"))


# ---------------------------------------------------------------- clickstream

def session_summary(stg_clicks: DataFrame) -> DataFrame:
    """One row per session: owner, span, event mix and whether it converted."""
    def count_type(word: str, name: str) -> Column:
        return F.sum(F.when(F.col("event_type") == word, 1).otherwise(0)).cast("bigint").alias(name)

    # Reduce to one row per (session, user) with hash aggregation first; the string
    # minimum over users then sorts only those few rows instead of every click.
    pairs = stg_clicks.where(F.col("session_id").isNotNull()).groupBy("session_id", "user_id").agg(
        F.count(F.lit(1)).alias("events"),
        count_type("page_view", "page_views"), count_type("add_to_cart", "cart_adds"),
        count_type("search", "searches"), count_type("purchase", "purchases"),
        F.min("event_timestamp").alias("session_start"),
        F.max("event_timestamp").alias("session_end"))
    counts = ["events", "page_views", "cart_adds", "searches", "purchases"]
    agg = pairs.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        *[F.sum(c).cast("bigint").alias(c) for c in counts],
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"))
    micros = F.unix_micros(F.col("session_end")) - F.unix_micros(F.col("session_start"))
    return agg.select(
        "session_id", "user_id", "events", "page_views", "cart_adds", "searches", "purchases",
        "session_start", "session_end",
        F.when(micros >= 0, F.floor(micros / F.lit(1000000))).otherwise(
            F.ceil(micros / F.lit(1000000))).cast("bigint").alias("duration_seconds"),
        (F.col("purchases") > 0).alias("converted"))


def cart_abandonment_daily(sessions: DataFrame) -> DataFrame:
    """Sessions per day that added to cart but never purchased, and the rate."""
    dated = sessions.where(F.col("session_start").isNotNull()) \
        .withColumn("session_date", F.to_date("session_start"))
    cart = F.col("cart_adds") > 0
    agg = dated.groupBy("session_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.when(cart, 1).otherwise(0)).cast("bigint").alias("cart_sessions"),
        F.sum(F.when(cart & (F.col("purchases") == 0), 1).otherwise(0)).cast("bigint")
        .alias("abandoned_sessions"))
    return agg.withColumn("abandonment_rate_pct",
                          percent(F.col("abandoned_sessions"), F.col("cart_sessions")))


def search_terms_summary(stg_clicks: DataFrame) -> DataFrame:
    """Search terms normalised for case and spacing, with zero-result counts."""
    searches = stg_clicks.where(F.col("event_type") == "search") \
        .withColumn("term", normalise_term(F.col("search_query"))) \
        .where(F.col("term").isNotNull() & (F.col("term") != ""))
    return searches.groupBy("term").agg(
        F.count(F.lit(1)).alias("searches"),
        F.sum(F.when(F.col("results_count") == 0, 1).otherwise(0)).cast("bigint")
        .alias("zero_result_searches"),
        F.countDistinct("user_id").alias("users"),
        F.avg("results_count").alias("avg_results"))


def quarantine_report(raw_clicks: DataFrame, bad_events: DataFrame,
                      bad_sessions: DataFrame) -> DataFrame:
    """Clickstream rows the block lists remove: one row per (row, matching entry).

    Each list meets the clicks in an inner join on its key; NULL keys never match.
    """
    clicks = raw_clicks.select("event_id", "session_id", "user_id",
                               F.to_date("timestamp").alias("event_date"))
    ev = clicks.where(F.col("event_id").isNotNull()).join(
        bad_events.where(F.col("event_id").isNotNull()), on="event_id", how="inner") \
        .withColumn("list_name", F.lit("event"))
    se = clicks.where(F.col("session_id").isNotNull()).join(
        bad_sessions.where(F.col("session_id").isNotNull()), on="session_id", how="inner") \
        .withColumn("list_name", F.lit("session"))
    cols = ["list_name", "event_id", "session_id", "user_id", "event_date", "reason",
            "quarantined_date"]
    return ev.select(*cols).unionByName(se.select(*cols))


# ---------------------------------------------------------------- tickets

def latest_ticket_per_id(tickets: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the newest delivery per ticket_id, by publish time, then greatest
    message_id.  Only they are read and shuffled."""
    return newest_by_struct(tickets.select("ticket_id", "publish_time", "message_id", *columns),
                            ["ticket_id"], [F.col("publish_time"), F.col("message_id")])


def support_ticket_summary(tickets: DataFrame) -> DataFrame:
    """Daily ticket load and quality per category and priority, values as stored."""
    latest = latest_ticket_per_id(tickets, "created_at", "category", "priority", "status", "sentiment_score",
                                  "resolution_time_hours", "satisfaction_score")
    return latest.groupBy(F.to_date("created_at").alias("created_date"), "category",
                          "priority").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sum(F.when(F.col("status").isin("open", "in_progress"), 1).otherwise(0)).cast("bigint")
        .alias("open_tickets"),
        F.sum(F.when(F.col("status").isin("resolved", "closed"), 1).otherwise(0)).cast("bigint")
        .alias("resolved_tickets"),
        exact_avg("sentiment_score").alias("avg_sentiment"),
        exact_avg("resolution_time_hours").alias("avg_resolution_hours"),
        exact_avg("satisfaction_score").alias("avg_satisfaction"))


def tickets_by_segment(tickets: DataFrame, segments: DataFrame) -> DataFrame:
    """Contact rate and sentiment per customer-360 segment ('Unsegmented' for
    tickets of users without a segment)."""
    score = F.col("sentiment_score").cast(SUM_TYPE)
    contacts = latest_ticket_per_id(tickets, "user_id", "sentiment_score").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("tickets"), F.sum(score).alias("_sum"), F.count(score).alias("_scored"))
    # The segments are derived from the whole fact, so they are used in one place only.
    users = segments.select("user_id", "user_segment", F.lit(1).alias("_known"))
    segment = F.when(F.col("_known").isNull(), "Unsegmented").otherwise(F.col("user_segment"))
    return users.join(contacts, "user_id", "full").groupBy(segment.alias("user_segment")).agg(
        F.count("_known").alias("users"),
        F.coalesce(F.sum("tickets"), F.lit(0)).cast("bigint").alias("tickets"),
        F.count(F.when(F.col("user_id").isNotNull(), F.col("tickets"))).alias("users_with_tickets"),
        F.try_divide(F.sum("_sum").cast("double"), F.sum("_scored").cast("double")).alias("avg_sentiment"))


# ---------------------------------------------------------------- operations

def arrival_delays(raw: DataFrame, source_table: str, event_time: str) -> DataFrame:
    """Per event date of one landed stream: deliveries and how many were published
    more than an hour, a day and a week after the event, plus the largest delay.

    Late rows are always kept by the warehouse, so a day's figures keep moving
    while its rows arrive; this says how long that is in practice.
    """
    delay = (F.unix_micros(F.col("publish_time")) - F.unix_micros(F.col(event_time))) / F.lit(1e6)
    dated = raw.where(F.col(event_time).isNotNull()).select(
        F.to_date(F.col(event_time)).alias("event_date"), delay.alias("delay"))
    return dated.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count(F.when(F.col("delay") > 3600, 1)).alias("late_1h"),
        F.count(F.when(F.col("delay") > 86400, 1)).alias("late_1d"),
        F.count(F.when(F.col("delay") > 7 * 86400, 1)).alias("late_7d"),
        F.max("delay").alias("max_delay_seconds"),
    ).select(F.lit(source_table).alias("source_table"), "*")


def device_funnel_daily(stg_clicks: DataFrame) -> DataFrame:
    """Daily funnel per device type (case and surrounding spaces folded): sessions,
    views, cart adds, purchases and the two step rates."""
    def count_type(word: str, name: str) -> Column:
        return F.count(F.when(F.col("event_type") == word, 1)).alias(name)

    dated = stg_clicks.where(F.col("event_timestamp").isNotNull()).select(
        F.to_date("event_timestamp").alias("event_date"),
        F.lower(F.trim(F.col("device_type"))).alias("device"), "session_id", "event_type")
    agg = dated.groupBy("event_date", "device").agg(
        F.countDistinct("session_id").alias("sessions"),
        count_type("page_view", "page_views"), count_type("add_to_cart", "cart_adds"),
        count_type("purchase", "purchases"))
    return agg.select(
        "*", percent(F.col("cart_adds"), F.col("page_views")).alias("view_to_cart_rate"),
        percent(F.col("purchases"), F.col("cart_adds")).alias("cart_to_purchase_rate"))


def monthly_cohort_retention(events: DataFrame) -> DataFrame:
    """Users grouped by the month of their first event, and how many of each cohort
    are active in each later month.

    The fact is reduced to one row per (user, month) first; the first-month window
    then runs over at most one row per user and month.
    """
    months = events.where(F.col("user_id").isNotNull() & F.col("event_date").isNotNull()) \
        .select("user_id", F.trunc("event_date", "month").alias("month")).distinct()
    w = Window.partitionBy("user_id")
    tagged = months.withColumn("cohort", F.min("month").over(w))
    active = tagged.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active_users"))
    size = active.where(F.col("cohort") == F.col("month")) \
        .select("cohort", F.col("active_users").alias("cohort_size"))
    j = active.join(size, "cohort")
    return j.select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
        F.date_format("month", "yyyy-MM").alias("activity_month"),
        (F.months_between("month", "cohort")).cast("bigint").alias("months_since_first"),
        "cohort_size", "active_users",
        percent(F.col("active_users"), F.col("cohort_size")).alias("retention_pct"))


def refund_rate_by_product(latest_txns: DataFrame) -> DataFrame:
    """Per product: item quantities in completed and in refunded transactions (newest
    delivery of each transaction, exact status spelling) and the refunded share."""
    settled = latest_txns.where(F.col("status").isin("completed", "refunded"))
    items = transaction_items(settled, keep=("status",), one_row_per_delivery=True)
    agg = items.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum(F.when(F.col("status") == "completed", F.col("quantity"))).alias("_sold"),
        F.sum(F.when(F.col("status") == "refunded", F.col("quantity"))).alias("_refunded"))
    sold = F.coalesce(F.col("_sold"), F.lit(0)).cast("bigint")
    refunded = F.coalesce(F.col("_refunded"), F.lit(0)).cast("bigint")
    return agg.select("product_id", sold.alias("units_completed"), refunded.alias("units_refunded"),
                      percent(refunded, sold + refunded).alias("refund_rate_pct"))


def consecutive_pairs(df: DataFrame, key: str, order: Sequence[str], carry: Sequence[str],
                      partitions: int | None = None) -> DataFrame:
    """Each row paired with the previous row of the same key, in ``order``.

    Returns ``key``, ``prev_<c>`` and ``<c>`` for every column in ``carry``, one row
    per consecutive pair (a key's first row has no pair).  ``order`` must be a total
    order within a key.  No key is ever gathered into one task: rows are
    range-partitioned on (key, order), so a key holding a third of all rows is cut
    into contiguous chunks across partitions.  Pairs inside a chunk come from a
    window over (partition, key); the pair across each chunk boundary comes from a
    second window over the chunks of a key, of which there are at most as many as
    partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Every branch below must see the same chunks, so they are written once.
    shared_dir(spark)
    ranged = df.repartitionByRange(n, key, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    w = Window.partitionBy("_pid", key).orderBy(*order)
    win = ranged.select(
        "_pid", key, *carry,
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in carry],
        F.row_number().over(w).alias("_rn"),
        F.lead(F.lit(1)).over(w).isNull().alias("_last"))
    inner = win.where(F.col("_rn") > 1).select(key, *[f"prev_{c}" for c in carry], *carry)
    firsts = win.where(F.col("_rn") == 1).select(
        "_pid", key, *[F.col(c).alias(f"_first_{c}") for c in carry])
    lasts = win.where(F.col("_last")).select(
        "_pid", key, *[F.col(c).alias(f"_end_{c}") for c in carry])
    chunks = firsts.join(lasts, ["_pid", key])
    cw = Window.partitionBy(key).orderBy("_pid")
    boundary = chunks.select(
        key, *[F.lag(f"_end_{c}").over(cw).alias(f"prev_{c}") for c in carry],
        *[F.col(f"_first_{c}").alias(c) for c in carry],
        F.lag("_pid").over(cw).alias("_before")).where(F.col("_before").isNotNull()).drop("_before")
    return inner.unionByName(boundary)


def session_transitions(stg_clicks: DataFrame, partitions: int | None = None) -> DataFrame:
    """Counts of consecutive event-type pairs within sessions, in event-time order.

    Each event counts once (its first delivery).  Events are ordered by
    (event_timestamp, event_id, message_id), a NULL event_id first; pairs come from
    ``consecutive_pairs``, so no session is ever gathered into one task.  A NULL
    event type is its own value.
    """
    ev = stg_clicks.where(F.col("session_id").isNotNull() & F.col("event_timestamp").isNotNull()) \
        .select("session_id", "event_timestamp", "event_id", "message_id", "event_type")
    first_delivery = newest_by_struct(ev.where(F.col("event_id").isNotNull()), ["event_id"],
                                      [F.col("message_id")], newest=False)
    events = first_delivery.unionByName(ev.where(F.col("event_id").isNull()))
    pairs = consecutive_pairs(events, "session_id", ["event_timestamp", "event_id", "message_id"],
                              ["event_type"], partitions)
    return pairs.groupBy(F.col("prev_event_type").alias("from_event_type"),
                         F.col("event_type").alias("to_event_type")).agg(
        F.count(F.lit(1)).alias("transitions"),
        F.countDistinct("session_id").alias("sessions"))


def repeat_purchase_intervals(events: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per buyer: purchases, the gaps between consecutive purchases in days, their
    mean and the longest gap.  Each purchase counts once, at the time it was first
    sent with; purchases are ordered by time, then source and event id."""
    buys = events.where((F.col("is_purchase") == 1) & F.col("user_id").isNotNull()
                        & F.col("event_timestamp").isNotNull() & F.col("event_id").isNotNull()) \
        .groupBy("user_id", "source_system", "event_id").agg(F.min("event_timestamp").alias("event_timestamp"))
    pairs = consecutive_pairs(buys, "user_id", ["event_timestamp", "source_system", "event_id"],
                              ["event_timestamp"], partitions)
    gap_micros = F.unix_micros("event_timestamp") - F.unix_micros("prev_event_timestamp")
    gaps = pairs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("gaps"),
        (F.avg(gap_micros) / F.lit(86400e6)).alias("avg_gap_days"),
        (F.max(gap_micros) / F.lit(86400e6)).alias("longest_gap_days"))
    counts = buys.groupBy("user_id").agg(F.count(F.lit(1)).alias("purchases"))
    j = counts.join(gaps, "user_id", "left")
    return j.select("user_id", "purchases",
                    F.coalesce(F.col("gaps"), F.lit(0)).cast("bigint").alias("gaps"),
                    "avg_gap_days", "longest_gap_days")


def abandoned_cart_products(stg_clicks: DataFrame) -> DataFrame:
    """Per product: sessions that added it to the cart, how many of those sessions
    never purchased anything, the quantity left behind in them, and the rate.

    Clicks are reduced to one row per (session, product) first; whether the session
    purchased is then a window over a session's products (bounded by the catalog),
    so no click is joined back to a session table.
    """
    rows = stg_clicks.where(F.col("session_id").isNotNull())
    per_pair = rows.groupBy("session_id", "product_id").agg(
        F.count(F.when(F.col("event_type") == "add_to_cart", 1)).alias("adds"),
        F.sum(F.when(F.col("event_type") == "add_to_cart", F.col("quantity"))).alias("qty"),
        F.count(F.when(F.col("event_type") == "purchase", 1)).alias("buys"))
    bought = F.max(F.col("buys") > 0).over(Window.partitionBy("session_id"))
    carts = per_pair.withColumn("session_bought", bought) \
        .where((F.col("adds") > 0) & F.col("product_id").isNotNull())
    agg = carts.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("cart_sessions"),
        F.count(F.when(~F.col("session_bought"), 1)).alias("abandoned_sessions"),
        F.coalesce(F.sum(F.when(~F.col("session_bought"), F.col("qty"))), F.lit(0))
        .cast("bigint").alias("abandoned_units"))
    return agg.withColumn("abandonment_rate_pct",
                          percent(F.col("abandoned_sessions"), F.col("cart_sessions")))


def hourly_traffic_profile(events: DataFrame) -> DataFrame:
    """Events, distinct users and sessions, and purchases per UTC hour of day and
    device type (case and surrounding spaces folded; NULL is its own device)."""
    timed = events.where(F.col("event_timestamp").isNotNull()).select(
        F.hour("event_timestamp").cast("bigint").alias("hour_of_day"),
        F.lower(F.trim(F.col("device_type"))).alias("device"), "user_id", "session_id",
        "is_purchase")
    return timed.groupBy("hour_of_day", "device").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("session_id").alias("sessions"),
        F.sum("is_purchase").cast("bigint").alias("purchases"))
