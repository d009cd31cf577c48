"""Independent check SQL (DuckDB dialect) for the customer-history jobs.

With increasing run dates and cumulative profiles a customer never disappears
from a run, so the snapshot after a series of runs equals the change points of
the customer's profiles over those runs: this SQL states the result directly,
without replaying the merge.
"""

from __future__ import annotations

import calendar
import datetime as dt

from storefront.plans.warehouse_sql import EVENT_FACT_CTE, _with, profiles_cte

PROFILE_COLS = ("current_segment, purchase_segment, browsing_segment, value_tier, activity_status, "
                "conversion_profile, total_purchases, total_revenue, total_page_views, conversion_rate_pct")
TRACKED = ("current_segment", "value_tier", "activity_status", "conversion_profile")


def _floor(col: str, by: str) -> str:
    return f"CASE WHEN {col} IS NULL THEN NULL ELSE greatest({col} - {by}, 0) END"


SCD2_CTE = profiles_cte() + f""",
versions AS (
  SELECT customer_id, profile_date AS effective_date, {PROFILE_COLS} FROM stg_customer_profiles
  UNION ALL
  SELECT customer_id, profile_date - 30,
         CASE WHEN current_segment = 'VIP Customer' THEN 'Engaged Buyer'
              WHEN current_segment = 'Engaged Buyer' THEN 'Buyer' ELSE 'Active Browser' END,
         purchase_segment, browsing_segment,
         CASE WHEN value_tier = 'High' THEN 'Medium' ELSE 'Low' END, 'Active', 'Low Converter',
         CAST({_floor('total_purchases', '2')} AS BIGINT), CAST({_floor('total_revenue', '100.0')} AS DOUBLE),
         CAST({_floor('total_page_views', '10')} AS BIGINT),
         CAST({_floor('conversion_rate_pct', '1.0')} AS DOUBLE)
  FROM stg_customer_profiles WHERE total_purchases > 1
),
dim_customers_scd2 AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id, effective_date) AS BIGINT) AS customer_key,
         customer_id, effective_date,
         lead(effective_date) OVER (PARTITION BY customer_id ORDER BY effective_date) AS expiration_date,
         lead(effective_date) OVER (PARTITION BY customer_id ORDER BY effective_date) IS NULL AS is_current,
         {PROFILE_COLS}, TIMESTAMP '2025-01-01 00:00:00' AS created_at, 'dbt_model' AS source_system
  FROM versions
)"""

DIM_CUSTOMERS_SCD2_SQL = _with(EVENT_FACT_CTE, SCD2_CTE) + "SELECT * FROM dim_customers_scd2"

HISTORY_AS_OF_SQL = _with(EVENT_FACT_CTE, SCD2_CTE) + """
SELECT * FROM dim_customers_scd2
WHERE effective_date <= DATE '2024-12-15'
  AND (expiration_date IS NULL OR DATE '2024-12-15' < expiration_date)"""


def month_ends(year: int = 2024) -> list[dt.date]:
    return [dt.date(year, m, calendar.monthrange(year, m)[1]) for m in range(1, 13)]


def dated_profiles_cte(days: list[dt.date]) -> str:
    """Profiles at each day (computed from fact rows on or before it), stacked."""
    parts, unions = [], []
    for i, d in enumerate(days):
        px = f"r{i:02d}_"
        parts.append(f"{px}fct AS (SELECT * FROM fct_events WHERE event_date <= DATE '{d}')")
        parts.append(profiles_cte(str(d), f"{px}fct", px))
        unions.append(f"SELECT * FROM {px}stg_customer_profiles")
    return ",\n".join(parts) + ",\ndated_profiles AS (" + "\nUNION ALL\n".join(unions) + ")"


CHANGE_POINTS_CTE = """
lagged AS (
  SELECT *, lag(profile_date) OVER w AS prev_date,
         """ + ",\n         ".join(f"lag({c}) OVER w AS prev_{c}" for c in TRACKED) + """
  FROM dated_profiles WINDOW w AS (PARTITION BY customer_id ORDER BY profile_date)
),
change_points AS (
  SELECT * FROM lagged WHERE prev_date IS NULL OR """ + " OR ".join(
    f"{c} IS DISTINCT FROM prev_{c}" for c in TRACKED) + """
)"""


def intervals_sql(year: int = 2024) -> str:
    return _with(EVENT_FACT_CTE, dated_profiles_cte(month_ends(year)), CHANGE_POINTS_CTE) + f"""
SELECT customer_id, profile_date AS effective_date,
       lead(profile_date) OVER (PARTITION BY customer_id ORDER BY profile_date) AS expiration_date,
       lead(profile_date) OVER (PARTITION BY customer_id ORDER BY profile_date) IS NULL AS is_current,
       {PROFILE_COLS}
FROM change_points"""


def snapshot_cte(days: list[dt.date]) -> str:
    return dated_profiles_cte(days) + "," + CHANGE_POINTS_CTE + f""",
snapshot AS (
  SELECT customer_id, profile_date, {PROFILE_COLS},
         md5(customer_id || '|' || CAST(CAST(profile_date AS TIMESTAMP) AS VARCHAR)) AS scd_id,
         CAST(profile_date AS TIMESTAMP) AS updated_at, CAST(profile_date AS TIMESTAMP) AS valid_from,
         CAST(lead(profile_date) OVER (PARTITION BY customer_id ORDER BY profile_date) AS TIMESTAMP)
           AS valid_to
  FROM change_points
)"""


PROFILE_HISTORY_INTERVALS_SQL = intervals_sql()
CUSTOMER_PROFILES_SNAPSHOT_SQL = (_with(EVENT_FACT_CTE, snapshot_cte(
    [dt.date(2024, 6, 30), dt.date(2024, 12, 31)])) + "SELECT * FROM snapshot")
MONTHLY_PROFILE_SNAPSHOTS_SQL = _with(EVENT_FACT_CTE, snapshot_cte(month_ends())) + \
    "SELECT * FROM snapshot"
SEGMENT_TRANSITIONS_SQL = _with(EVENT_FACT_CTE, snapshot_cte(month_ends())) + """,
pairs AS (
  SELECT customer_id, lag(current_segment) OVER w AS from_segment, current_segment AS to_segment,
         lag(valid_from) OVER w AS prev
  FROM snapshot WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT from_segment, to_segment, COUNT(*) AS transitions, COUNT(DISTINCT customer_id) AS customers
FROM pairs WHERE prev IS NOT NULL GROUP BY 1, 2"""
