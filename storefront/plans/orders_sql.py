"""Independent check SQL (DuckDB dialect) for the order reports."""

from __future__ import annotations

from storefront.plans.reports_sql import LATEST_PRODUCTS_CTE, LATEST_TRANSACTIONS_CTE, items_cte
from storefront.plans.warehouse_sql import (
    EVENT_FACT_CTE, STAGED_CLICKSTREAM_CTE, _with, purchases_cte,
)

ORDERS_CTE = """
orders AS (
  SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS day FROM latest_txn WHERE status = 'completed'
)"""

PRICED_CTE = """
priced AS (
  SELECT o.*, o.amount * (SELECT arg_max(r.rate_to_usd, r.rate_date) FROM fx_rates r
                          WHERE r.currency = upper(trim(o.currency)) AND r.rate_date <= o.day) AS usd
  FROM orders o
)"""

DAILY_REVENUE_USD_SQL = _with(LATEST_TRANSACTIONS_CTE, ORDERS_CTE, PRICED_CTE) + """
SELECT day AS revenue_date, billing_country, COUNT(*) AS orders, SUM(usd) AS revenue_usd,
       COUNT(*) - COUNT(usd) AS unconverted_orders
FROM priced GROUP BY 1, 2"""

REVENUE_BY_REFERRER_SQL = _with(STAGED_CLICKSTREAM_CTE, LATEST_TRANSACTIONS_CTE, ORDERS_CTE, PRICED_CTE) + """,
visits AS (
  SELECT user_id, event_timestamp, MIN(referrer) AS referrer FROM stg_clickstream
  WHERE referrer IS NOT NULL AND user_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY 1, 2
)
SELECT v.referrer, COUNT(*) AS orders, COUNT(DISTINCT p.user_id) AS buyers, SUM(p.usd) AS revenue_usd
FROM priced p ASOF LEFT JOIN visits v ON p.user_id = v.user_id AND p."timestamp" >= v.event_timestamp
GROUP BY 1"""

PRODUCTS_BOUGHT_TOGETHER_SQL = _with(LATEST_TRANSACTIONS_CTE, ORDERS_CTE, items_cte("orders")) + """,
bought AS (SELECT DISTINCT transaction_id, product_id FROM items WHERE product_id IS NOT NULL),
single AS (SELECT product_id, COUNT(*) AS n FROM bought GROUP BY 1),
pair AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together
  FROM bought a JOIN bought b ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT COUNT(DISTINCT transaction_id) FROM bought) / (a.n * b.n) AS lift
FROM pair JOIN single a ON a.product_id = product_a JOIN single b ON b.product_id = product_b"""

STOCK_COVER_SQL = _with(LATEST_TRANSACTIONS_CTE, ORDERS_CTE, items_cte("orders"), LATEST_PRODUCTS_CTE) + """,
sold AS (
  SELECT i.product_id, SUM(i.quantity) AS n FROM items i JOIN orders o USING (transaction_id)
  WHERE o.day >= DATE '2024-12-04' AND o.day < DATE '2025-01-01' GROUP BY 1
)
SELECT product_id, supplier_id, stock_quantity, CAST(COALESCE(n, 0) AS BIGINT) AS units_sold,
       CASE WHEN stock_quantity <= 0 THEN 0.0 WHEN n > 0 THEN CAST(stock_quantity AS DOUBLE) * 28 / n END AS days_left
FROM latest_product LEFT JOIN sold USING (product_id)"""

PURCHASE_GAP_DISTRIBUTION_SQL = _with(EVENT_FACT_CTE, purchases_cte()) + """,
bought AS (
  SELECT user_id, MIN(event_date) AS day FROM (
    SELECT *, COALESCE('id ' || event_id, 'row ' || row_number() OVER ()) AS purchase FROM fct_events
    WHERE is_purchase = 1 AND revenue > 0 AND user_id IS NOT NULL AND event_date IS NOT NULL)
  GROUP BY user_id, source_system, purchase
),
gap AS (SELECT user_id, day - LAG(day) OVER (PARTITION BY user_id ORDER BY day) AS days FROM bought)
SELECT customer_segment, COUNT(DISTINCT user_id) AS buyers, COUNT(days) AS gaps,
       quantile_cont(days, 0.5) AS median_gap_days, quantile_cont(days, 0.9) AS p90_gap_days
FROM fct_user_purchases LEFT JOIN gap USING (user_id) GROUP BY 1"""
