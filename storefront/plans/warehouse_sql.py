"""Independent check SQL (DuckDB dialect) for the warehouse jobs.

Each constant is one statement over views named after the raw tables
(``clickstream_events``, ``transaction_events``, ...).  Money is summed as
``DECIMAL(18,6)`` and rounded through ``DECIMAL(38,9)``, exactly as the Spark jobs
do, so both engines agree to the last digit.
"""

from __future__ import annotations


def _round(expr: str, places: int = 2) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38,9)), {places}) AS DOUBLE)"


def _sum(expr: str) -> str:
    return f"CAST(SUM(CAST({expr} AS DECIMAL(18,6))) AS DOUBLE)"


def _pct(num: str, den: str, places: int = 2) -> str:
    return (f"CASE WHEN ({den}) = 0 THEN NULL ELSE "
            f"{_round(f'CAST({num} AS DOUBLE) * CAST(100.0 AS DOUBLE) / CAST({den} AS DOUBLE)', places)} END")


STAGED_CLICKSTREAM_CTE = """
stg_clickstream AS (
  SELECT c.subscription_name, c.message_id, c.publish_time, c.attributes AS pubsub_attributes,
         c.event_id, c.user_id, c.session_id, c.event_type, c."timestamp" AS event_timestamp,
         lower(c.page_url) AS page_url, c.user_agent, c.ip_address, c.referrer, c.device_type, c.country,
         c.properties.product_id AS product_id, c.properties.category AS category,
         c.properties.price AS price, c.properties.quantity AS quantity,
         c.properties.cart_value AS cart_value, c.properties.items_count AS items_count,
         c.properties.results_count AS results_count, c.properties.search_query AS search_query
  FROM clickstream_events c
  WHERE NOT EXISTS (SELECT 1 FROM quarantined_events q WHERE q.event_id = c.event_id)
    AND NOT EXISTS (SELECT 1 FROM quarantined_sessions s WHERE s.session_id = c.session_id)
)"""

STAGED_TRANSACTIONS_CTE = """
stg_transactions AS (
  SELECT subscription_name, message_id, publish_time, attributes AS pubsub_attributes,
         transaction_id, user_id, "timestamp", CAST(amount AS DOUBLE) AS amount, currency,
         payment_method, status, items, shipping_address, billing_country
  FROM transaction_events
)"""

EVENT_FACT_CTE = STAGED_CLICKSTREAM_CTE + "," + STAGED_TRANSACTIONS_CTE + """,
fct_events AS (
  SELECT 'clickstream' AS source_system, event_id, user_id, session_id, event_type, event_timestamp,
         CAST(timezone('UTC', event_timestamp) AS DATE) AS event_date, device_type, country,
         product_id, category, CAST(price AS DOUBLE) AS price, CAST(quantity AS BIGINT) AS quantity,
         CAST(CASE WHEN event_type = 'purchase' THEN price * quantity ELSE 0 END AS DOUBLE) AS revenue,
         CAST(CASE WHEN event_type = 'purchase' THEN quantity ELSE 0 END AS BIGINT) AS quantity_sold,
         CAST(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END AS BIGINT) AS is_purchase,
         CAST(CASE WHEN event_type = 'page_view' THEN 1 ELSE 0 END AS BIGINT) AS is_page_view,
         CAST(CASE WHEN event_type = 'add_to_cart' THEN 1 ELSE 0 END AS BIGINT) AS is_cart_add
  FROM stg_clickstream
  UNION ALL
  SELECT 'transactions', transaction_id, user_id, CAST(NULL AS VARCHAR), 'transaction_' || status,
         "timestamp", CAST(timezone('UTC', "timestamp") AS DATE), CAST(NULL AS VARCHAR),
         billing_country, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS DOUBLE),
         CAST(NULL AS BIGINT),
         CAST(CASE WHEN status = 'completed' THEN amount ELSE 0 END AS DOUBLE), CAST(0 AS BIGINT),
         CAST(CASE WHEN status = 'completed' THEN 1 ELSE 0 END AS BIGINT), CAST(0 AS BIGINT),
         CAST(0 AS BIGINT)
  FROM stg_transactions
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


STG_CLICKSTREAM_SQL = _with(STAGED_CLICKSTREAM_CTE) + "SELECT * FROM stg_clickstream"
STG_TRANSACTIONS_SQL = _with(STAGED_TRANSACTIONS_CTE) + "SELECT * FROM stg_transactions"
STG_CUSTOMER_SUPPORT_SQL = """
SELECT subscription_name, message_id, publish_time, attributes AS pubsub_attributes, ticket_id,
       user_id, created_at, category, priority, status, subject, description
FROM support_tickets"""
STG_PRODUCT_CATALOG_SQL = """
SELECT product_id, name AS product_name, category, subcategory, CAST(price AS DOUBLE) AS price,
       CAST(cost AS DOUBLE) AS cost, CAST(stock_quantity AS BIGINT) AS stock_quantity, supplier_id
FROM product_catalog"""

FCT_EVENTS_SQL = _with(EVENT_FACT_CTE) + "SELECT * FROM fct_events"

DAILY_SUMMARY_CTE = f"""
daily AS (
  SELECT event_date, country, COUNT(*) AS total_events,
         COUNT(DISTINCT user_id) AS daily_active_users, COUNT(DISTINCT session_id) AS daily_sessions,
         CAST(SUM(is_page_view) AS BIGINT) AS page_views, CAST(SUM(is_cart_add) AS BIGINT) AS cart_adds,
         CAST(SUM(is_purchase) AS BIGINT) AS purchases, {_sum('revenue')} AS daily_revenue,
         COUNT(DISTINCT CASE WHEN revenue > 0 THEN user_id END) AS daily_buyers
  FROM fct_events WHERE event_date IS NOT NULL GROUP BY event_date, country
),
fct_daily_summary AS (
  SELECT event_date, country, total_events, daily_active_users, daily_sessions, page_views,
         cart_adds, purchases, daily_revenue, daily_buyers,
         {_pct('cart_adds', 'page_views')} AS view_to_cart_rate,
         {_pct('purchases', 'cart_adds')} AS cart_to_purchase_rate,
         CASE WHEN purchases = 0 THEN NULL
              ELSE {_round('daily_revenue / CAST(purchases AS DOUBLE)')} END AS avg_order_value
  FROM daily
)"""
FCT_DAILY_SUMMARY_SQL = _with(EVENT_FACT_CTE, DAILY_SUMMARY_CTE) + "SELECT * FROM fct_daily_summary"


def purchases_cte(as_of: str = "2025-01-01", src: str = "fct_events", px: str = "") -> str:
    return f"""
{px}p_agg AS (
  SELECT user_id, COUNT(*) AS total_purchases, {_sum('revenue')} AS total_revenue,
         MAX(event_date) AS last_date
  FROM {src} WHERE is_purchase = 1 AND revenue > 0 AND user_id IS NOT NULL GROUP BY user_id
),
{px}fct_user_purchases AS (
  SELECT user_id, DATE '{as_of}' AS analysis_date, total_purchases, total_revenue,
         {_round('total_revenue / CAST(total_purchases AS DOUBLE)')} AS avg_order_value,
         CAST(DATE '{as_of}' - last_date AS BIGINT) AS days_since_last_purchase,
         CASE WHEN DATE '{as_of}' - last_date <= 30 AND total_purchases >= 3 AND total_revenue >= 200
                THEN 'High Value'
              WHEN DATE '{as_of}' - last_date <= 60 AND total_purchases >= 2 THEN 'Active'
              WHEN DATE '{as_of}' - last_date > 90 THEN 'At Risk'
              ELSE 'Regular' END AS customer_segment
  FROM {px}p_agg
)"""


def browsing_cte(as_of: str = "2025-01-01", src: str = "fct_events", px: str = "") -> str:
    return f"""
{px}b_agg AS (
  SELECT user_id, COUNT(DISTINCT session_id) AS total_sessions, COUNT(*) AS total_page_views,
         COUNT(DISTINCT event_date) AS browsing_days, COUNT(DISTINCT category) AS categories_browsed,
         MIN(category) AS top_category,
         CAST(SUM(CASE WHEN contains(event_type, 'cart') THEN 1 ELSE 0 END) AS BIGINT) AS cart_adds,
         COUNT(session_id) AS with_session, MAX(event_date) AS last_date
  FROM {src} WHERE (is_page_view = 1 OR is_cart_add = 1) AND user_id IS NOT NULL GROUP BY user_id
),
{px}fct_user_browsing AS (
  SELECT user_id, DATE '{as_of}' AS analysis_date, total_sessions, total_page_views, browsing_days,
         categories_browsed, top_category, cart_adds,
         {_pct('with_session', 'total_page_views', 1)} AS session_rate_pct,
         CAST(DATE '{as_of}' - last_date AS BIGINT) AS days_since_last_browse,
         CASE WHEN total_page_views >= 50 THEN 'Heavy Browser'
              WHEN total_page_views >= 10 THEN 'Regular Browser' ELSE 'Light Browser' END
           AS browsing_segment
  FROM {px}b_agg
)"""


def segments_cte(as_of: str = "2025-01-01", src: str = "fct_events", px: str = "") -> str:
    return purchases_cte(as_of, src, px) + "," + browsing_cte(as_of, src, px) + f""",
{px}dim_user_segments AS (
  SELECT COALESCE(p.user_id, b.user_id) AS user_id, DATE '{as_of}' AS analysis_date,
         CAST(COALESCE(p.total_purchases, 0) AS BIGINT) AS total_purchases,
         COALESCE(p.total_revenue, 0.0) AS total_revenue, p.avg_order_value,
         p.days_since_last_purchase, p.customer_segment AS purchase_segment,
         CAST(COALESCE(b.total_page_views, 0) AS BIGINT) AS total_page_views,
         CAST(COALESCE(b.total_sessions, 0) AS BIGINT) AS total_sessions, b.top_category,
         CAST(COALESCE(b.cart_adds, 0) AS BIGINT) AS cart_adds, b.days_since_last_browse,
         b.browsing_segment,
         CASE WHEN p.customer_segment = 'High Value' THEN 'VIP Customer'
              WHEN p.total_purchases > 0 AND b.total_page_views >= 20 THEN 'Engaged Buyer'
              WHEN p.total_purchases > 0 THEN 'Buyer'
              WHEN b.cart_adds > 0 THEN 'Intent Browser'
              WHEN b.total_page_views >= 10 THEN 'Active Browser'
              WHEN b.total_page_views > 0 THEN 'Casual Browser'
              ELSE 'New Visitor' END AS user_segment,
         CASE WHEN b.total_page_views > 0
                THEN {_round('CAST(p.total_purchases AS DOUBLE) / CAST(b.total_page_views AS DOUBLE) * CAST(100.0 AS DOUBLE)')}
              ELSE 0.0 END AS conversion_rate_pct
  FROM {px}fct_user_purchases p FULL OUTER JOIN {px}fct_user_browsing b ON p.user_id = b.user_id
)"""


def profiles_cte(as_of: str = "2025-01-01", src: str = "fct_events", px: str = "") -> str:
    return segments_cte(as_of, src, px) + f""",
{px}stg_customer_profiles AS (
  SELECT user_id AS customer_id, DATE '{as_of}' AS profile_date, user_segment AS current_segment,
         purchase_segment, browsing_segment,
         CASE WHEN total_revenue >= 1000 THEN 'High' WHEN total_revenue >= 200 THEN 'Medium'
              ELSE 'Low' END AS value_tier,
         CASE WHEN days_since_last_purchase <= 30 THEN 'Active'
              WHEN days_since_last_purchase <= 90 THEN 'Lapsed' ELSE 'Inactive' END AS activity_status,
         CASE WHEN conversion_rate_pct >= 5 THEN 'High Converter'
              WHEN conversion_rate_pct >= 1 THEN 'Medium Converter' ELSE 'Low Converter' END
           AS conversion_profile,
         total_purchases, total_revenue, total_page_views, conversion_rate_pct
  FROM {px}dim_user_segments WHERE user_id IS NOT NULL
)"""


FCT_USER_PURCHASES_SQL = _with(EVENT_FACT_CTE, purchases_cte()) + "SELECT * FROM fct_user_purchases"
FCT_USER_BROWSING_SQL = _with(EVENT_FACT_CTE, browsing_cte()) + "SELECT * FROM fct_user_browsing"
DIM_USER_SEGMENTS_SQL = _with(EVENT_FACT_CTE, segments_cte()) + "SELECT * FROM dim_user_segments"
STG_CUSTOMER_PROFILES_SQL = (_with(EVENT_FACT_CTE, profiles_cte())
                             + "SELECT * FROM stg_customer_profiles")


def _journey(where: str) -> str:
    return _with(EVENT_FACT_CTE) + f"""
SELECT user_id, category, CAST(SUM(is_page_view) AS BIGINT) AS page_views,
       CAST(SUM(is_cart_add) AS BIGINT) AS cart_adds, CAST(SUM(is_purchase) AS BIGINT) AS purchases,
       {_sum('revenue')} AS revenue,
       CASE WHEN SUM(is_purchase) > 0 THEN 'Converter' WHEN SUM(is_cart_add) > 0 THEN 'Cart User'
            ELSE 'Browser' END AS journey_stage
FROM fct_events WHERE user_id IS NOT NULL AND category IS NOT NULL {where}
GROUP BY user_id, category"""


FCT_USER_JOURNEY_SQL = _journey("AND is_page_view = 1")
FCT_USER_JOURNEY_FULL_FUNNEL_SQL = _journey("")

DIM_USERS_SQL = _with(EVENT_FACT_CTE) + """,
u AS (SELECT * FROM fct_events WHERE user_id IS NOT NULL),
cc AS (SELECT user_id, country, COUNT(*) AS n FROM u GROUP BY user_id, country),
pc AS (SELECT user_id, country AS primary_country FROM (
         SELECT *, row_number() OVER (PARTITION BY user_id
                    ORDER BY n DESC, (country IS NULL), country) AS rn FROM cc) WHERE rn = 1),
agg AS (
  SELECT user_id, MIN(event_date) AS first_activity_date, MAX(event_date) AS last_activity_date,
         COUNT(DISTINCT event_date) AS active_days, COUNT(*) AS total_events,
         CAST(SUM(is_page_view) AS BIGINT) AS page_views, CAST(SUM(is_cart_add) AS BIGINT) AS cart_adds,
         CAST(SUM(is_purchase) AS BIGINT) AS purchases,
         SUM(CAST(revenue AS DECIMAL(18,6))) AS ltv
  FROM u GROUP BY user_id
)
SELECT a.user_id, first_activity_date, last_activity_date, active_days, primary_country, total_events,
       page_views, cart_adds, purchases, CAST(round(ltv, 2) AS DECIMAL(38,9)) AS lifetime_value,
       CASE WHEN purchases >= 3 THEN 'High Value Customer' WHEN purchases >= 1 THEN 'Customer'
            WHEN cart_adds >= 1 THEN 'Engaged Prospect' ELSE 'Browser' END AS customer_segment,
       CAST(DATE '2025-01-01' - last_activity_date AS BIGINT) AS days_since_last_activity
FROM agg a LEFT JOIN pc ON a.user_id = pc.user_id
ORDER BY lifetime_value DESC NULLS LAST, a.user_id"""

DIM_DATE_CTE = """
dim_date AS (
  SELECT date_day, CAST(year(date_day) AS BIGINT) AS year_number,
         CAST(month(date_day) AS BIGINT) AS month_number,
         CAST(day(date_day) AS BIGINT) AS day_of_month,
         CAST(dayofweek(date_day) + 1 AS BIGINT) AS day_of_week_number,
         strftime(date_day, '%B') AS month_name, strftime(date_day, '%A') AS day_name,
         strftime(date_day, '%Y-%m') AS year_month, dayofweek(date_day) IN (0, 6) AS is_weekend
  FROM (SELECT DISTINCT event_date AS date_day FROM fct_events WHERE event_date IS NOT NULL)
)"""
DIM_DATE_SQL = _with(EVENT_FACT_CTE, DIM_DATE_CTE) + "SELECT * FROM dim_date ORDER BY date_day"
