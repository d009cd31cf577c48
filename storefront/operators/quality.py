"""Data tests.  Each check returns its violations; an empty result is a pass.

The report runs every test of a table in one conditional aggregation over that
table (one scan), and the uniqueness tests as one grouped count each.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with a NULL in any of ``columns``, with ``null_columns`` naming them in order."""
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    names = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return df.where(any_null).withColumn("null_columns", names)


def check_unique(df: DataFrame, column: str, count_name: str = "occurrences") -> DataFrame:
    """Non-NULL values that occur more than once, with their counts."""
    return df.where(F.col(column).isNotNull()).groupBy(column) \
        .agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def check_revenue_logic(events: DataFrame) -> DataFrame:
    """Revenue on non-purchase rows, counted per (source_system, event_type)."""
    bad = events.where((F.col("revenue") > 0) & (F.col("is_purchase") == 0))
    return bad.groupBy("source_system", "event_type").agg(
        F.count(F.lit(1)).alias("invalid_records"))


def check_revenue_non_negative(events: DataFrame) -> DataFrame:
    """Whole rows with negative revenue; zero and NULL pass."""
    return events.where(F.col("revenue") < 0)


def check_exclusive_flags(events: DataFrame) -> DataFrame:
    """Rows that are not exactly one of purchase, page view or cart add."""
    total = (F.col("is_purchase") + F.col("is_page_view") + F.col("is_cart_add")).cast("bigint")
    return events.select("source_system", "event_id", "user_id", total.alias("total_flags")) \
        .where(F.col("total_flags") != 1)


def check_relationships(child: DataFrame, column: str, parent: DataFrame, key: str,
                        count_name: str = "referencing_rows") -> DataFrame:
    """Non-NULL foreign keys with no parent row, with how many child rows use each.

    Child rows are reduced per key before the anti join, so the join moves one row
    per distinct key, not one per child row.
    """
    per_key = child.where(F.col(column).isNotNull()).groupBy(column) \
        .agg(F.count(F.lit(1)).alias(count_name))
    parents = parent.select(F.col(key).alias(column)).where(F.col(column).isNotNull())
    return per_key.join(parents, on=column, how="left_anti")


def failing_events(stg_clicks: DataFrame, run_date: dt.date) -> DataFrame:
    """Entries for the list of quarantined events: each event with a delivery that lacks its user,
    session or time.  The reason is the first of these that any delivery lacks."""
    lacking = [("missing_user_id", "user_id"), ("missing_session_id", "session_id"),
               ("missing_event_timestamp", "event_timestamp")]
    reason = F.coalesce(*(F.when(F.max(F.col(c).isNull()), F.lit(name)) for name, c in lacking))
    # Deliveries that lack nothing don't bear on the reason, so only the others are grouped.
    return stg_clicks.where("event_id IS NOT NULL AND (user_id IS NULL OR session_id IS NULL OR event_timestamp IS NULL)") \
        .groupBy("event_id").agg(reason.alias("reason")) \
        .withColumn("quarantined_date", F.lit(str(run_date)).cast("date"))


def row_condition_counts(table_name: str, df: DataFrame,
                         checks: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """One report row per (check, column, failing-row condition), all counted in a
    single aggregation over the table."""
    agg = df.agg(*[F.count(F.when(cond, 1)).alias(f"_n{i}")
                   for i, (_, _, cond) in enumerate(checks)])
    stack = ", ".join(f"'{check}', '{col}', _n{i}" for i, (check, col, _) in enumerate(checks))
    return agg.selectExpr(
        f"stack({len(checks)}, {stack}) as (check_name, column_name, failures)"
    ).select(F.lit(table_name).alias("table_name"), "check_name", "column_name",
             F.col("failures").cast("bigint").alias("failures"))


def not_null_checks(columns: Sequence[str]) -> list[tuple[str, str, Column]]:
    return [("not_null", c, F.col(c).isNull()) for c in columns]


def not_null_counts(table_name: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One report row per column: NULL count from a single aggregation over the table."""
    return row_condition_counts(table_name, df, not_null_checks(columns))


def unique_count(table_name: str, df: DataFrame, column: str) -> DataFrame:
    """One report row: how many distinct non-NULL values occur twice or more."""
    dups = check_unique(df, column)
    return dups.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(table_name).alias("table_name"), F.lit("unique").alias("check_name"),
        F.lit(column).alias("column_name"), "failures")


def rows_count(table_name: str, check_name: str, column: str, violations: DataFrame) -> DataFrame:
    """One report row whose failures are the number of violation rows."""
    return violations.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(table_name).alias("table_name"), F.lit(check_name).alias("check_name"),
        F.lit(column).alias("column_name"), "failures")


def quality_report(parts: Sequence[DataFrame]) -> DataFrame:
    """Union of report rows with ``passed = failures == 0``."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def check_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Per column: non-NULL values, and how many of them do not convert to the
    declared type (``try_cast`` gives NULL).  One aggregation over the table."""
    names = list(types)
    aggs = []
    for i, c in enumerate(names):
        present = F.col(c).isNotNull()
        bad = present & F.col(c).try_cast(types[c]).isNull()
        aggs += [F.count(F.when(present, 1)).alias(f"p{i}"), F.count(F.when(bad, 1)).alias(f"f{i}")]
    stack = ", ".join(f"'{c}', '{types[c]}', p{i}, f{i}" for i, c in enumerate(names))
    return df.agg(*aggs).selectExpr(
        f"stack({len(names)}, {stack}) as (column_name, declared_type, present_values, failures)")
