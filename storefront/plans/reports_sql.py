"""Independent check SQL (DuckDB dialect) for the report and data-test jobs."""

from __future__ import annotations

from storefront.plans.warehouse_sql import (
    DAILY_SUMMARY_CTE, EVENT_FACT_CTE, STAGED_CLICKSTREAM_CTE, STAGED_TRANSACTIONS_CTE, _pct,
    _sum, _with, purchases_cte, segments_cte,
)

LATEST_TRANSACTIONS_CTE = STAGED_TRANSACTIONS_CTE + """,
latest_txn AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id
                                 ORDER BY "timestamp" DESC, publish_time DESC, message_id DESC) AS rn
    FROM stg_transactions) WHERE rn = 1
)"""
LATEST_TRANSACTION_PER_ID_SQL = _with(LATEST_TRANSACTIONS_CTE) + "SELECT * FROM latest_txn"

LATEST_PRODUCTS_CTE = """
latest_product AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY last_updated DESC) AS rn
    FROM product_catalog) WHERE rn = 1
)"""
LATEST_PRODUCT_PER_ID_SQL = _with(LATEST_PRODUCTS_CTE) + "SELECT * FROM latest_product"


def items_cte(src: str, name: str = "items") -> str:
    return f"""
{name}_arr AS (
  SELECT transaction_id, message_id, CAST(items AS JSON) AS j
  FROM (SELECT DISTINCT transaction_id, message_id, items FROM {src})
  WHERE items IS NOT NULL AND json_valid(items) AND json_type(CAST(items AS JSON)) = 'ARRAY'
),
{name}_el AS (
  SELECT transaction_id, message_id, unnest(range(CAST(json_array_length(j) AS BIGINT))) AS i, j FROM {name}_arr
),
{name} AS (
  SELECT transaction_id, message_id, CAST(i + 1 AS BIGINT) AS position,
         CASE WHEN json_type(j, '$[' || i || '].product_id') = 'VARCHAR'
              THEN json_extract_string(j, '$[' || i || '].product_id') END AS product_id,
         CASE WHEN json_type(j, '$[' || i || '].quantity') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(j, '$[' || i || '].quantity') AS BIGINT) END AS quantity,
         CASE WHEN json_type(j, '$[' || i || '].price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract(j, '$[' || i || '].price') AS DOUBLE) END AS price
  FROM {name}_el
)"""


TRANSACTION_ITEMS_SQL = _with(items_cte("transaction_events")) + "SELECT * FROM items"

CATEGORY_CONVERSION_SQL = _with(EVENT_FACT_CTE) + f"""
SELECT category, CAST(SUM(is_page_view) AS BIGINT) AS views, CAST(SUM(is_cart_add) AS BIGINT) AS cart_adds,
       CAST(SUM(is_purchase) AS BIGINT) AS purchases, {_sum('revenue')} AS revenue,
       {_pct('SUM(is_purchase)', 'SUM(is_page_view)')} AS purchases_per_100_views
FROM fct_events WHERE category IS NOT NULL GROUP BY category"""

WEEKEND_VS_WEEKDAY_SQL = _with(EVENT_FACT_CTE) + f"""
SELECT dayofweek(event_date) IN (0, 6) AS is_weekend, COUNT(DISTINCT event_date) AS days,
       COUNT(*) AS events, COUNT(DISTINCT user_id) AS users,
       CAST(SUM(is_purchase) AS BIGINT) AS purchases, {_sum('revenue')} AS revenue,
       {_sum('revenue')} / CAST(COUNT(DISTINCT event_date) AS DOUBLE) AS revenue_per_day
FROM fct_events WHERE event_date IS NOT NULL GROUP BY 1"""

RFM_SEGMENT_SUMMARY_SQL = _with(EVENT_FACT_CTE, purchases_cte()) + f"""
, seg AS (
  SELECT customer_segment, COUNT(*) AS customers, CAST(SUM(total_purchases) AS BIGINT) AS purchases,
         {_sum('total_revenue')} AS revenue, AVG(days_since_last_purchase) AS avg_recency_days
  FROM fct_user_purchases GROUP BY customer_segment
)
SELECT *, revenue * CAST(100.0 AS DOUBLE)
       / CAST(SUM(CAST(revenue AS DECIMAL(18,6))) OVER () AS DOUBLE) AS revenue_share_pct FROM seg"""

QUARANTINE_REPORT_SQL = """
SELECT 'event' AS list_name, c.event_id, c.session_id, c.user_id,
       CAST(timezone('UTC', c."timestamp") AS DATE) AS event_date, q.reason, q.quarantined_date
FROM clickstream_events c JOIN quarantined_events q ON c.event_id = q.event_id
UNION ALL
SELECT 'session', c.event_id, c.session_id, c.user_id,
       CAST(timezone('UTC', c."timestamp") AS DATE), q.reason, q.quarantined_date
FROM clickstream_events c JOIN quarantined_sessions q ON c.session_id = q.session_id"""

PRODUCT_PERFORMANCE_SQL = _with(STAGED_CLICKSTREAM_CTE, LATEST_TRANSACTIONS_CTE,
                                LATEST_PRODUCTS_CTE) + """,
done AS (SELECT * FROM latest_txn WHERE status = 'completed'),""" + items_cte("done", "sold_items") + f""",
clicks AS (
  SELECT product_id,
         CAST(SUM(CASE WHEN event_type = 'page_view' THEN 1 ELSE 0 END) AS BIGINT) AS views,
         CAST(SUM(CASE WHEN event_type = 'add_to_cart' THEN 1 ELSE 0 END) AS BIGINT) AS cart_adds
  FROM stg_clickstream WHERE product_id IS NOT NULL GROUP BY product_id
),
sold AS (
  SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS units_sold,
         {_sum('quantity * price')} AS item_revenue
  FROM sold_items WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT p.product_id, p.category, p.subcategory, CAST(p.cost AS DOUBLE) AS cost,
       CAST(COALESCE(c.views, 0) AS BIGINT) AS views, CAST(COALESCE(c.cart_adds, 0) AS BIGINT) AS cart_adds,
       CAST(COALESCE(s.units_sold, 0) AS BIGINT) AS units_sold,
       COALESCE(s.item_revenue, 0.0) AS item_revenue,
       CASE WHEN p.cost IS NOT NULL THEN CAST(
         CAST(COALESCE(s.item_revenue, 0.0) AS DECIMAL(18,6))
         - CAST(COALESCE(s.units_sold, 0) * p.cost AS DECIMAL(18,6)) AS DOUBLE) END AS gross_margin
FROM latest_product p LEFT JOIN clicks c ON p.product_id = c.product_id
LEFT JOIN sold s ON p.product_id = s.product_id"""

REVENUE_BY_CURRENCY_SQL = _with(LATEST_TRANSACTIONS_CTE) + f"""
SELECT strftime(timezone('UTC', "timestamp"), '%Y-%m') AS year_month, currency, COUNT(*) AS transactions,
       {_sum('amount')} AS amount_total, COUNT(DISTINCT user_id) AS buyers
FROM latest_txn WHERE status = 'completed' GROUP BY 1, 2"""

PAYMENT_METHOD_OUTCOMES_SQL = _with(LATEST_TRANSACTIONS_CTE) + f"""
SELECT payment_method, COUNT(*) AS transactions,
       CAST(SUM(CASE WHEN status = 'completed' THEN 1 ELSE 0 END) AS BIGINT) AS completed,
       CAST(SUM(CASE WHEN status = 'pending' THEN 1 ELSE 0 END) AS BIGINT) AS pending,
       CAST(SUM(CASE WHEN status = 'failed' THEN 1 ELSE 0 END) AS BIGINT) AS failed,
       CAST(SUM(CASE WHEN status = 'flagged' THEN 1 ELSE 0 END) AS BIGINT) AS flagged,
       CAST(SUM(CASE WHEN status = 'refunded' THEN 1 ELSE 0 END) AS BIGINT) AS refunded,
       {_pct("SUM(CASE WHEN status = 'failed' THEN 1 ELSE 0 END)", 'COUNT(*)')} AS failure_rate_pct
FROM latest_txn GROUP BY payment_method"""

LATEST_TICKETS_CTE = """
latest_ticket AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY publish_time DESC, message_id DESC) AS rn
    FROM support_tickets) WHERE rn = 1
)"""

SUPPORT_TICKET_SUMMARY_SQL = _with(LATEST_TICKETS_CTE) + f"""
SELECT CAST(timezone('UTC', created_at) AS DATE) AS created_date, category, priority, COUNT(*) AS tickets,
       CAST(SUM(CASE WHEN status IN ('open', 'in_progress') THEN 1 ELSE 0 END) AS BIGINT) AS open_tickets,
       CAST(SUM(CASE WHEN status IN ('resolved', 'closed') THEN 1 ELSE 0 END) AS BIGINT) AS resolved_tickets,
       {_sum('sentiment_score')} / COUNT(sentiment_score) AS avg_sentiment,
       {_sum('resolution_time_hours')} / COUNT(resolution_time_hours) AS avg_resolution_hours,
       {_sum('satisfaction_score')} / COUNT(satisfaction_score) AS avg_satisfaction
FROM latest_ticket GROUP BY 1, 2, 3"""

TICKETS_BY_SEGMENT_SQL = _with(EVENT_FACT_CTE, segments_cte(), LATEST_TICKETS_CTE) + f""",
seg_users AS (SELECT user_segment, COUNT(*) AS users FROM dim_user_segments GROUP BY 1),
t AS (
  SELECT COALESCE(s.user_segment, 'Unsegmented') AS user_segment, COUNT(*) AS tickets,
         COUNT(DISTINCT lt.user_id) AS users_with_tickets,
         {_sum('lt.sentiment_score')} / COUNT(lt.sentiment_score) AS avg_sentiment
  FROM latest_ticket lt LEFT JOIN dim_user_segments s ON lt.user_id = s.user_id GROUP BY 1
)
SELECT COALESCE(u.user_segment, t.user_segment) AS user_segment, CAST(COALESCE(u.users, 0) AS BIGINT) AS users,
       CAST(COALESCE(t.tickets, 0) AS BIGINT) AS tickets,
       CAST(COALESCE(t.users_with_tickets, 0) AS BIGINT) AS users_with_tickets, t.avg_sentiment
FROM seg_users u FULL OUTER JOIN t ON u.user_segment = t.user_segment"""

SESSIONS_CTE = STAGED_CLICKSTREAM_CTE + """,
sessions AS (
  SELECT session_id, MIN(user_id) AS user_id, COUNT(*) AS events,
         CAST(SUM(CASE WHEN event_type = 'page_view' THEN 1 ELSE 0 END) AS BIGINT) AS page_views,
         CAST(SUM(CASE WHEN event_type = 'add_to_cart' THEN 1 ELSE 0 END) AS BIGINT) AS cart_adds,
         CAST(SUM(CASE WHEN event_type = 'search' THEN 1 ELSE 0 END) AS BIGINT) AS searches,
         CAST(SUM(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS BIGINT) AS purchases,
         MIN(event_timestamp) AS session_start, MAX(event_timestamp) AS session_end
  FROM stg_clickstream WHERE session_id IS NOT NULL GROUP BY session_id
),
session_summary AS (
  SELECT *, CAST((epoch_us(session_end) - epoch_us(session_start)) // 1000000 AS BIGINT) AS duration_seconds,
         purchases > 0 AS converted
  FROM sessions
)"""
SESSION_SUMMARY_SQL = _with(SESSIONS_CTE) + "SELECT * FROM session_summary"

CART_ABANDONMENT_DAILY_SQL = _with(SESSIONS_CTE) + f"""
, d AS (
  SELECT CAST(timezone('UTC', session_start) AS DATE) AS session_date, COUNT(*) AS sessions,
         CAST(SUM(CASE WHEN cart_adds > 0 THEN 1 ELSE 0 END) AS BIGINT) AS cart_sessions,
         CAST(SUM(CASE WHEN cart_adds > 0 AND purchases = 0 THEN 1 ELSE 0 END) AS BIGINT) AS abandoned_sessions
  FROM session_summary WHERE session_start IS NOT NULL GROUP BY 1
)
SELECT *, {_pct('abandoned_sessions', 'cart_sessions')} AS abandonment_rate_pct FROM d"""

ROLLING_REVENUE_7D_SQL = _with(EVENT_FACT_CTE, DAILY_SUMMARY_CTE) + """
SELECT a.event_date, a.country, a.daily_revenue,
       CAST(SUM(CAST(b.daily_revenue AS DECIMAL(18,6))) AS DOUBLE) AS revenue_7d,
       COUNT(*) AS active_days_7d
FROM fct_daily_summary a JOIN fct_daily_summary b
  ON a.country IS NOT DISTINCT FROM b.country
 AND b.event_date BETWEEN a.event_date - 6 AND a.event_date
GROUP BY a.event_date, a.country, a.daily_revenue"""

SEARCH_TERMS_SUMMARY_SQL = _with(STAGED_CLICKSTREAM_CTE) + r"""
, s AS (
  SELECT lower(regexp_replace(regexp_replace(search_query, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS term,
         results_count, user_id
  FROM stg_clickstream WHERE event_type = 'search' AND search_query IS NOT NULL
)
SELECT term, COUNT(*) AS searches,
       CAST(SUM(CASE WHEN results_count = 0 THEN 1 ELSE 0 END) AS BIGINT) AS zero_result_searches,
       COUNT(DISTINCT user_id) AS users, AVG(results_count) AS avg_results
FROM s WHERE term <> '' GROUP BY term"""

NEW_VS_RETURNING_DAILY_SQL = _with(EVENT_FACT_CTE) + """
, ud AS (
  SELECT user_id, event_date, SUM(CAST(revenue AS DECIMAL(18,6))) AS rev
  FROM fct_events WHERE user_id IS NOT NULL AND event_date IS NOT NULL GROUP BY 1, 2
), f AS (SELECT *, event_date = MIN(event_date) OVER (PARTITION BY user_id) AS is_new FROM ud)
SELECT event_date, COUNT(*) AS active_users,
       CAST(SUM(CASE WHEN is_new THEN 1 ELSE 0 END) AS BIGINT) AS new_users,
       COUNT(*) - CAST(SUM(CASE WHEN is_new THEN 1 ELSE 0 END) AS BIGINT) AS returning_users,
       COALESCE(CAST(SUM(CASE WHEN is_new THEN rev END) AS DOUBLE), 0.0) AS new_user_revenue
FROM f GROUP BY event_date"""

CHECK_NOT_NULL_FCT_EVENTS_SQL = _with(EVENT_FACT_CTE) + """
SELECT *, concat_ws(',',
    CASE WHEN source_system IS NULL THEN 'source_system' END, CASE WHEN event_id IS NULL THEN 'event_id' END,
    CASE WHEN user_id IS NULL THEN 'user_id' END, CASE WHEN event_timestamp IS NULL THEN 'event_timestamp' END,
    CASE WHEN event_date IS NULL THEN 'event_date' END, CASE WHEN event_type IS NULL THEN 'event_type' END,
    CASE WHEN revenue IS NULL THEN 'revenue' END) AS null_columns
FROM fct_events
WHERE source_system IS NULL OR event_id IS NULL OR user_id IS NULL OR event_timestamp IS NULL
   OR event_date IS NULL OR event_type IS NULL OR revenue IS NULL"""

CHECK_UNIQUE_EVENT_ID_SQL = _with(STAGED_CLICKSTREAM_CTE) + """
SELECT event_id, COUNT(*) AS occurrences FROM stg_clickstream WHERE event_id IS NOT NULL
GROUP BY event_id HAVING COUNT(*) > 1"""

CHECK_UNIQUE_TRANSACTION_ID_SQL = """
SELECT transaction_id, COUNT(*) AS occurrences FROM transaction_events WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING COUNT(*) > 1"""

CHECK_REVENUE_LOGIC_SQL = _with(EVENT_FACT_CTE) + """
SELECT source_system, event_type, COUNT(*) AS invalid_records FROM fct_events
WHERE revenue > 0 AND is_purchase = 0 GROUP BY 1, 2"""

CHECK_REVENUE_NON_NEGATIVE_SQL = _with(EVENT_FACT_CTE) + "SELECT * FROM fct_events WHERE revenue < 0"

CHECK_EXCLUSIVE_FLAGS_SQL = _with(EVENT_FACT_CTE) + """
SELECT source_system, event_id, user_id, CAST(is_purchase + is_page_view + is_cart_add AS BIGINT) AS total_flags
FROM fct_events WHERE is_purchase + is_page_view + is_cart_add <> 1"""

CHECK_ITEM_PRODUCT_RELATIONSHIPS_SQL = _with(items_cte("transaction_events")) + """
SELECT product_id, COUNT(*) AS referencing_rows FROM items
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL)
GROUP BY product_id"""

CHECK_CLICK_PRODUCT_RELATIONSHIPS_SQL = _with(STAGED_CLICKSTREAM_CTE) + """
SELECT product_id, COUNT(*) AS referencing_rows FROM stg_clickstream
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL)
GROUP BY product_id"""



def _delays(table: str, ts: str) -> str:
    d = f"(epoch_us(publish_time) - epoch_us({ts})) / 1e6"
    return f"""
SELECT '{table}' AS source_table, CAST(timezone('UTC', {ts}) AS DATE) AS event_date, COUNT(*) AS deliveries,
       COUNT(CASE WHEN {d} > 3600 THEN 1 END) AS late_1h,
       COUNT(CASE WHEN {d} > 86400 THEN 1 END) AS late_1d,
       COUNT(CASE WHEN {d} > 7 * 86400 THEN 1 END) AS late_7d,
       MAX({d}) AS max_delay_seconds
FROM {table} WHERE {ts} IS NOT NULL GROUP BY 2"""


ARRIVAL_DELAYS_SQL = (_delays("clickstream_events", '"timestamp"') + "\nUNION ALL" +
                      _delays("transaction_events", '"timestamp"') + "\nUNION ALL" +
                      _delays("support_tickets", "created_at"))

DEVICE_FUNNEL_DAILY_SQL = _with(STAGED_CLICKSTREAM_CTE) + f"""
, d AS (
  SELECT CAST(timezone('UTC', event_timestamp) AS DATE) AS event_date, lower(trim(device_type)) AS device,
         COUNT(DISTINCT session_id) AS sessions,
         COUNT(CASE WHEN event_type = 'page_view' THEN 1 END) AS page_views,
         COUNT(CASE WHEN event_type = 'add_to_cart' THEN 1 END) AS cart_adds,
         COUNT(CASE WHEN event_type = 'purchase' THEN 1 END) AS purchases
  FROM stg_clickstream WHERE event_timestamp IS NOT NULL GROUP BY 1, 2
)
SELECT *, {_pct('cart_adds', 'page_views')} AS view_to_cart_rate,
       {_pct('purchases', 'cart_adds')} AS cart_to_purchase_rate FROM d"""

MONTHLY_COHORT_RETENTION_SQL = _with(EVENT_FACT_CTE) + f"""
, m AS (SELECT DISTINCT user_id, date_trunc('month', event_date) AS month FROM fct_events
        WHERE user_id IS NOT NULL AND event_date IS NOT NULL),
t AS (SELECT *, MIN(month) OVER (PARTITION BY user_id) AS cohort FROM m),
a AS (SELECT cohort, month, COUNT(*) AS active_users FROM t GROUP BY 1, 2),
s AS (SELECT cohort, active_users AS cohort_size FROM a WHERE cohort = month)
SELECT strftime(a.cohort, '%Y-%m') AS cohort_month, strftime(a.month, '%Y-%m') AS activity_month,
       CAST(date_diff('month', a.cohort, a.month) AS BIGINT) AS months_since_first, s.cohort_size,
       a.active_users, {_pct('a.active_users', 's.cohort_size')} AS retention_pct
FROM a JOIN s ON a.cohort = s.cohort"""

REFUND_RATE_BY_PRODUCT_SQL = _with(LATEST_TRANSACTIONS_CTE) + """,
settled AS (SELECT * FROM latest_txn WHERE status IN ('completed', 'refunded')),""" + items_cte(
    "settled", "settled_items") + f""",
agg AS (
  SELECT i.product_id,
         CAST(COALESCE(SUM(CASE WHEN s.status = 'completed' THEN i.quantity END), 0) AS BIGINT) AS units_completed,
         CAST(COALESCE(SUM(CASE WHEN s.status = 'refunded' THEN i.quantity END), 0) AS BIGINT) AS units_refunded
  FROM settled_items i JOIN settled s ON i.message_id = s.message_id
  WHERE i.product_id IS NOT NULL GROUP BY i.product_id
)
SELECT *, {_pct('units_refunded', 'units_completed + units_refunded')} AS refund_rate_pct FROM agg"""

SESSION_TRANSITIONS_SQL = _with(STAGED_CLICKSTREAM_CTE) + """,
ev AS (SELECT session_id, event_timestamp, event_id, message_id, event_type FROM stg_clickstream
       WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL),
events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY message_id) AS rn
    FROM ev WHERE event_id IS NOT NULL) WHERE rn = 1
  UNION ALL SELECT * FROM ev WHERE event_id IS NULL
),
p AS (
  SELECT session_id,
         lag(event_type) OVER w AS from_event_type, event_type AS to_event_type,
         row_number() OVER w AS rn
  FROM events WINDOW w AS (PARTITION BY session_id
                           ORDER BY event_timestamp, event_id NULLS FIRST, message_id)
)
SELECT from_event_type, to_event_type, COUNT(*) AS transitions, COUNT(DISTINCT session_id) AS sessions
FROM p WHERE rn > 1 GROUP BY 1, 2"""

ABANDONED_CART_PRODUCTS_SQL = _with(STAGED_CLICKSTREAM_CTE) + f""",
pairs AS (
  SELECT session_id, product_id,
         COUNT(CASE WHEN event_type = 'add_to_cart' THEN 1 END) AS adds,
         SUM(CASE WHEN event_type = 'add_to_cart' THEN quantity END) AS qty,
         COUNT(CASE WHEN event_type = 'purchase' THEN 1 END) AS buys
  FROM stg_clickstream WHERE session_id IS NOT NULL GROUP BY 1, 2
),
flagged AS (SELECT *, MAX(buys > 0) OVER (PARTITION BY session_id) AS session_bought FROM pairs),
agg AS (
  SELECT product_id, COUNT(*) AS cart_sessions,
         COUNT(CASE WHEN NOT session_bought THEN 1 END) AS abandoned_sessions,
         CAST(COALESCE(SUM(CASE WHEN NOT session_bought THEN qty END), 0) AS BIGINT) AS abandoned_units
  FROM flagged WHERE adds > 0 AND product_id IS NOT NULL GROUP BY product_id
)
SELECT *, {_pct('abandoned_sessions', 'cart_sessions')} AS abandonment_rate_pct FROM agg"""

HOURLY_TRAFFIC_PROFILE_SQL = _with(EVENT_FACT_CTE) + """
SELECT CAST(hour(timezone('UTC', event_timestamp)) AS BIGINT) AS hour_of_day,
       lower(trim(device_type)) AS device, COUNT(*) AS events, COUNT(DISTINCT user_id) AS users,
       COUNT(DISTINCT session_id) AS sessions, CAST(SUM(is_purchase) AS BIGINT) AS purchases
FROM fct_events WHERE event_timestamp IS NOT NULL GROUP BY 1, 2"""

REPEAT_PURCHASE_INTERVALS_SQL = _with(EVENT_FACT_CTE) + """,
buys AS (SELECT user_id, MIN(event_timestamp) AS event_timestamp, source_system, event_id FROM fct_events
         WHERE is_purchase = 1 AND user_id IS NOT NULL AND event_timestamp IS NOT NULL
           AND event_id IS NOT NULL GROUP BY user_id, source_system, event_id),
p AS (SELECT user_id, epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER (
        PARTITION BY user_id ORDER BY event_timestamp, source_system, event_id)) AS gap FROM buys),
g AS (SELECT user_id, COUNT(*) AS gaps, AVG(gap) / 86400e6 AS avg_gap_days,
             MAX(gap) / 86400e6 AS longest_gap_days FROM p WHERE gap IS NOT NULL GROUP BY 1),
c AS (SELECT user_id, COUNT(*) AS purchases FROM buys GROUP BY 1)
SELECT c.user_id, c.purchases, CAST(COALESCE(g.gaps, 0) AS BIGINT) AS gaps, g.avg_gap_days,
       g.longest_gap_days
FROM c LEFT JOIN g ON c.user_id = g.user_id"""
