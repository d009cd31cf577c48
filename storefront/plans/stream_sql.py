"""Independent check SQL (DuckDB dialect) for the streaming and file round-trip jobs.

A streaming job, once all input is consumed, must equal its batch counterpart, so
the live fact and summary share the batch SQL.
"""

from __future__ import annotations

from storefront.plans.warehouse_sql import FCT_DAILY_SUMMARY_SQL, FCT_EVENTS_SQL

STREAM_FCT_EVENTS_SQL = FCT_EVENTS_SQL
STREAM_DAILY_SUMMARY_SQL = FCT_DAILY_SUMMARY_SQL

STREAM_DEDUPE_CLICKSTREAM_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY publish_time, message_id) AS rn
  FROM clickstream_events WHERE event_id IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT * FROM clickstream_events WHERE event_id IS NULL"""

EXPORT_TRANSACTIONS_CSV_SQL = """
SELECT NULLIF(transaction_id, '') AS transaction_id, NULLIF(user_id, '') AS user_id, "timestamp",
       amount, NULLIF(currency, '') AS currency, NULLIF(payment_method, '') AS payment_method,
       NULLIF(status, '') AS status, NULLIF(items, '') AS items,
       NULLIF(shipping_address, '') AS shipping_address, NULLIF(billing_country, '') AS billing_country
FROM transaction_events"""

FLATTEN_PRODUCT_CATALOG_SQL = """
SELECT NULLIF(product_id, '') AS product_id, NULLIF(name, '') AS name, NULLIF(category, '') AS category,
       NULLIF(subcategory, '') AS subcategory, price, cost, stock_quantity,
       NULLIF(supplier_id, '') AS supplier_id, last_updated, CAST(to_json(tags) AS VARCHAR) AS tags,
       NULLIF(attributes.brand, '') AS attributes_brand, NULLIF(attributes.color, '') AS attributes_color,
       NULLIF(attributes.ram, '') AS attributes_ram, NULLIF(attributes.storage, '') AS attributes_storage,
       NULLIF(attributes.screen_size, '') AS attributes_screen_size,
       NULLIF(attributes.weight, '') AS attributes_weight,
       NULLIF(attributes.connectivity, '') AS attributes_connectivity,
       NULLIF(attributes.battery_life, '') AS attributes_battery_life,
       attributes.wireless AS attributes_wireless, attributes."5g" AS attributes_5g,
       NULLIF(attributes.size, '') AS attributes_size
FROM product_catalog"""
