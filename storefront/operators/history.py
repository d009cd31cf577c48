"""History: newest row per key, type-2 intervals, surrogate keys and snapshots.

Windows here are always partitioned by a business key whose groups are small
(a customer's versions), never global.  The one global numbering, surrogate keys,
is done with range partitions and per-partition offsets instead of a
single-partition ``row_number``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefront.operators.marts import DEFAULT_AS_OF
from storefront.session import shared_dir

PROFILE_COLUMNS = [
    "current_segment", "purchase_segment", "browsing_segment", "value_tier",
    "activity_status", "conversion_profile", "total_purchases", "total_revenue",
    "total_page_views", "conversion_rate_pct",
]
TRACKED_COLUMNS = ["current_segment", "value_tier", "activity_status", "conversion_profile"]
SNAPSHOT_COLUMNS = ["customer_id", "profile_date"] + PROFILE_COLUMNS + [
    "scd_id", "updated_at", "valid_from", "valid_to"]


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def latest_per_key(df: DataFrame, key: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order_by`` (put the newest first).

    Expressed as ``row_number() == 1`` so Spark plans a WindowGroupLimit that
    drops losing rows inside each task before the shuffle.
    """
    w = Window.partitionBy(*_cols(key)).orderBy(*order_by)
    return (df.withColumn("_rank", F.row_number().over(w))
              .where(F.col("_rank") == 1).drop("_rank"))


def newest_by_struct(df: DataFrame, key: Sequence[str], order_cols: Sequence[Column],
                     newest: bool = True) -> DataFrame:
    """Newest (or oldest) row per key as an aggregation of ``max(struct(order, row))``.

    Unlike a window, the aggregation is reduced map-side, so a key with a third of
    all rows is collapsed inside every task before anything is shuffled.
    ``order_cols`` must make the order total for an exact result.
    """
    payload = [c for c in df.columns if c not in key]
    order = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)])
    packed = F.struct(order.alias("_order"), F.struct(*payload).alias("_row"))
    pick = F.max(packed) if newest else F.min(packed)
    out = df.groupBy(*key).agg(pick.alias("_best"))
    return out.select(*key, *[F.col(f"_best._row.{c}").alias(c) for c in payload]) \
        .select(*df.columns)


def _prior_version_values(days: int) -> list[Column]:
    """Column values of the derived prior version of a profile row."""
    def floored(c: str, by: float) -> Column:
        v = F.col(c) - F.lit(by)
        return F.when(F.col(c).isNull(), F.lit(None)).otherwise(F.greatest(v, F.lit(0)))

    seg = F.col("current_segment")
    return [
        F.col("customer_id"),
        F.date_sub(F.col("profile_date"), days).alias("profile_date"),
        F.when(seg == "VIP Customer", "Engaged Buyer").when(seg == "Engaged Buyer", "Buyer")
        .otherwise("Active Browser").alias("current_segment"),
        F.col("purchase_segment"), F.col("browsing_segment"),
        F.when(F.col("value_tier") == "High", "Medium").otherwise("Low").alias("value_tier"),
        F.lit("Active").alias("activity_status"),
        F.lit("Low Converter").alias("conversion_profile"),
        floored("total_purchases", 2).cast("bigint").alias("total_purchases"),
        floored("total_revenue", 100.0).cast("double").alias("total_revenue"),
        floored("total_page_views", 10).cast("bigint").alias("total_page_views"),
        floored("conversion_rate_pct", 1.0).cast("double").alias("conversion_rate_pct"),
    ]


def backfill_prior_version(profiles: DataFrame, days: int = 30) -> DataFrame:
    """Invented prior version for customers with more than one purchase.

    The history table has no real past of its own, so it adds one earlier version
    per repeat buyer dated ``days`` before the profile, with downgraded labels and
    metrics reduced and floored at 0 (NULL stays NULL).
    """
    return profiles.where(F.col("total_purchases") > 1).select(*_prior_version_values(days))


def scd2_intervals(versions: DataFrame, key: str = "customer_id",
                   date_col: str = "effective_date") -> DataFrame:
    """Dated versions to half-open validity intervals [effective, expiration)."""
    w = Window.partitionBy(key).orderBy(date_col)
    nxt = F.lead(F.col(date_col)).over(w)
    return versions.withColumn("expiration_date", nxt) \
        .withColumn("is_current", F.col("expiration_date").isNull())


def assign_surrogate_keys(df: DataFrame, order_by: Sequence[str], key_col: str = "surrogate_key",
                          partitions: int | None = None) -> DataFrame:
    """Number rows 1..N in the global order ``order_by`` without a one-task window.

    Rows are range-partitioned on the order and sorted inside each partition; a
    monotonically increasing id then encodes (partition, position).  The result is
    checkpointed to the shared folder so the sampled range bounds cannot change on
    recomputation.  Per-partition counts (one row per partition) give the offsets,
    joined back by broadcast: their size is bounded by the partition count.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(spark)
    # The range partitioner samples its input in a separate job; keep the input so
    # that sampling and partitioning do not each recompute it.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = (source.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("_pid", F.shiftright(F.col("_mid"), 33)) \
                   .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    # Persist first: writing a reliable checkpoint re-runs the plan otherwise.
    staged = ranged.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = staged.checkpoint(eager=True)
    staged.unpersist()
    source.unpersist()
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    keyed = ranged.join(F.broadcast(offsets), on="_pid", how="inner")
    return keyed.withColumn(key_col, (F.col("_offset") + F.col("_pos") + 1).cast("bigint")) \
        .drop("_mid", "_pid", "_pos", "_offset")


def dim_customers_scd2(profiles: DataFrame, run_ts: dt.datetime | None = None,
                       source: str = "dbt_model", as_of: dt.date | str = DEFAULT_AS_OF,
                       backfill_days: int = 30) -> DataFrame:
    """Type-2 customer history from current profiles plus one derived prior version.

    The prior version is invented (see ``backfill_prior_version``); customer keys
    follow (customer_id, effective_date) and shift when customers are added.  Real
    history comes from ``snapshot_merge`` or ``profile_history_intervals``.
    """
    if run_ts is None:
        run_ts = dt.datetime.combine(dt.date.fromisoformat(str(as_of)), dt.time())
    # A customer has at most two versions with known dates, so both versions and
    # their validity intervals come from one narrow explode of each profile row:
    # no second pass over the profiles and no window shuffle.  The result equals
    # ``scd2_intervals`` over the union of profiles and ``backfill_prior_version``.
    current = profiles.select("customer_id", "profile_date", *PROFILE_COLUMNS)
    names = ["customer_id", "profile_date", *PROFILE_COLUMNS]
    now = F.struct(*[F.col(c) for c in names],
                   F.lit(None).cast("date").alias("expiration_date"))
    prior = F.struct(*_prior_version_values(backfill_days),
                     F.col("profile_date").alias("expiration_date"))
    both = F.when(F.col("total_purchases") > 1, F.array(prior, now)).otherwise(F.array(now))
    intervals = current.select(F.explode(both).alias("v")).select(
        F.col("v.customer_id").alias("customer_id"),
        F.col("v.profile_date").alias("effective_date"),
        F.col("v.expiration_date").alias("expiration_date"),
        F.col("v.expiration_date").isNull().alias("is_current"),
        *[F.col(f"v.{c}").alias(c) for c in PROFILE_COLUMNS])
    keyed = assign_surrogate_keys(intervals, ["customer_id", "effective_date"], "customer_key")
    return keyed.select(
        "customer_key", "customer_id", "effective_date", "expiration_date", "is_current",
        *PROFILE_COLUMNS,
        F.lit(run_ts.isoformat(sep=" ")).cast("timestamp").alias("created_at"),
        F.lit(source).alias("source_system"),
    )


def history_as_of(history: DataFrame, day: dt.date | str) -> DataFrame:
    """Each key's version valid on ``day``: effective_date <= day < expiration_date."""
    d = F.lit(str(day)).cast("date")
    return history.where((F.col("effective_date") <= d)
                         & (F.col("expiration_date").isNull() | (d < F.col("expiration_date"))))


def _changed(tracked: Sequence[str], left: str, right: str) -> Column:
    """True when any tracked column differs NULL-safely between two prefixes."""
    cond = F.lit(False)
    for c in tracked:
        cond = cond | ~F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
    return cond


def snapshot_merge(previous: DataFrame | None, current: DataFrame, run_ts: dt.datetime,
                   key: str = "customer_id",
                   tracked: Sequence[str] = tuple(TRACKED_COLUMNS)) -> DataFrame:
    """Merge current profiles into a type-2 snapshot (check strategy on ``tracked``).

    * new key: insert with valid_from = updated_at = run_ts and open valid_to;
    * a tracked column differs NULL-safely: close the open version at run_ts and
      insert a new one;
    * only untracked columns differ, or the key is absent: nothing changes.
    Closed versions pass through untouched; only open versions meet the current
    profiles, in one shuffle join on the key.
    """
    ts = F.lit(run_ts.isoformat(sep=" ")).cast("timestamp")
    value_cols = [c for c in SNAPSHOT_COLUMNS if c not in ("scd_id", "updated_at", "valid_from",
                                                            "valid_to")]
    cur = current.select(*value_cols)

    def new_rows_of(df: DataFrame) -> DataFrame:
        return df.select(
            *value_cols,
            F.md5(F.concat_ws("|", F.col(key), ts.cast("string"))).alias("scd_id"),
            ts.alias("updated_at"), ts.alias("valid_from"),
            F.lit(None).cast("timestamp").alias("valid_to"))

    if previous is None:
        return new_rows_of(cur)
    prev = previous.select(*SNAPSHOT_COLUMNS)
    closed = prev.where(F.col("valid_to").isNotNull())
    open_ = prev.where(F.col("valid_to").isNull())
    o = open_.select(*[F.col(c).alias(f"o_{c}") for c in SNAPSHOT_COLUMNS])
    c = cur.select(*[F.col(x).alias(f"c_{x}") for x in value_cols])
    j = o.join(c, o[f"o_{key}"] == c[f"c_{key}"], "full")
    has_open, has_cur = F.col(f"o_{key}").isNotNull(), F.col(f"c_{key}").isNotNull()
    change = has_open & has_cur & _changed(tracked, "o_", "c_")
    # Open versions: kept as they are, or closed at run_ts on a tracked change.
    kept_open = j.where(has_open).select(
        *[F.col(f"o_{x}").alias(x) for x in SNAPSHOT_COLUMNS if x != "valid_to"],
        F.when(change, ts).otherwise(F.col("o_valid_to")).alias("valid_to"))
    # New versions: keys without an open version, and keys whose tracked columns changed.
    inserted = new_rows_of(j.where(has_cur & (~has_open | change))
                           .select(*[F.col(f"c_{x}").alias(x) for x in value_cols]))
    return closed.unionByName(kept_open.select(*SNAPSHOT_COLUMNS)) \
        .unionByName(inserted.select(*SNAPSHOT_COLUMNS))


def change_points(dated_profiles: DataFrame, key: str = "customer_id",
                  date_col: str = "profile_date",
                  tracked: Sequence[str] = tuple(TRACKED_COLUMNS)) -> DataFrame:
    """Keep the dated profiles that start a version: a key's first profile, or one
    whose tracked columns differ NULL-safely from the key's previous profile."""
    w = Window.partitionBy(key).orderBy(date_col)
    df = dated_profiles
    for c in tracked:
        df = df.withColumn(f"_prev_{c}", F.lag(F.col(c)).over(w))
    first = F.lag(F.col(date_col)).over(w).isNull()
    df = df.withColumn("_first", first)
    changed = F.lit(False)
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
    return df.where(F.col("_first") | changed) \
        .drop("_first", *[f"_prev_{c}" for c in tracked])


def profile_history_intervals(dated_profiles: DataFrame) -> DataFrame:
    """Validity intervals from periodic profiles, one per change of tracked columns."""
    starts = change_points(dated_profiles).withColumnRenamed("profile_date", "effective_date")
    out = scd2_intervals(starts)
    return out.select("customer_id", "effective_date", "expiration_date", "is_current",
                      *PROFILE_COLUMNS)


def segment_transitions(history: DataFrame, key: str = "customer_id",
                        order_col: str = "valid_from",
                        segment_col: str = "current_segment") -> DataFrame:
    """Customers moving between segments: counts per (previous, next) segment over
    consecutive versions of each customer; a NULL segment is its own value."""
    w = Window.partitionBy(key).orderBy(order_col)
    pairs = history.select(
        key,
        F.lag(F.col(segment_col)).over(w).alias("from_segment"),
        F.col(segment_col).alias("to_segment"),
        F.lag(F.col(order_col)).over(w).alias("_prev"),
    ).where(F.col("_prev").isNotNull())
    return pairs.groupBy("from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.countDistinct(key).alias("customers"))
