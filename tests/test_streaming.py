"""Streaming jobs: restarts neither repeat nor lose rows; results equal batch results."""

import datetime as dt
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from storefront.operators import conform, marts, staging
from storefront.schemas import CLICKSTREAM_PAYLOAD, ENVELOPE, TOPICS, raw_schema
from storefront.streaming import facts
from tests.compare import diff, rows_of_spark


def _split(spark, src, folder, n_parts, order_col):
    """Copy a table into ``n_parts`` files landing one after another, in ``order_col``
    order, so a stream can be stopped and restarted between them."""
    df = spark.read.parquet(src)
    ranked = df.withColumn("_part", F.ntile(n_parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, n_parts + 1):
        path = f"{folder}/part{i}"
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _land(spark, part_paths, source):
    """Move staged parts into the streamed folder one at a time (a new file arrives)."""
    for p in part_paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(source, f"{os.path.basename(p)}-{f}"))


def _best_by_brute_force(rows):
    best, unkeyed = {}, []
    for r in rows:
        if r.event_id is None:
            unkeyed.append(r)
        elif r.event_id not in best or (r.publish_time, r.message_id) < \
                (best[r.event_id].publish_time, best[r.event_id].message_id):
            best[r.event_id] = r
    return list(best.values()) + unkeyed


def test_live_summary_equals_batch_after_restart(spark, sf0001):
    work = tempfile.mkdtemp(prefix="live-")
    src_clicks, src_txns = f"{work}/clicks", f"{work}/txns"
    os.makedirs(src_clicks)
    os.makedirs(src_txns)
    cparts = _split(spark, f"{sf0001}/clickstream_events.parquet", f"{work}/c", 2, "publish_time")
    tparts = _split(spark, f"{sf0001}/transaction_events.parquet", f"{work}/t", 2, "publish_time")
    bad_e = spark.read.parquet(f"{sf0001}/quarantined_events.parquet")
    bad_s = spark.read.parquet(f"{sf0001}/quarantined_sessions.parquet")

    def run():
        stream = facts.streaming_fact(spark, src_clicks, src_txns, bad_e, bad_s)
        facts.run_summary_stream(stream, f"{work}/store", f"{work}/summary", f"{work}/ck")
        stream = facts.streaming_fact(spark, src_clicks, src_txns, bad_e, bad_s)
        facts.run_fact_stream(stream, f"{work}/fact", f"{work}/fact_ck")

    _land(spark, cparts[:1], src_clicks)
    _land(spark, tparts[:1], src_txns)
    run()
    _land(spark, cparts[1:], src_clicks)
    _land(spark, tparts[1:], src_txns)
    run()
    run()
    clicks = spark.read.parquet(f"{sf0001}/clickstream_events.parquet")
    txns = spark.read.parquet(f"{sf0001}/transaction_events.parquet")
    batch_fact = conform.fct_events(staging.stg_clickstream(clicks, bad_e, bad_s),
                                    staging.stg_transactions(txns))
    assert diff(rows_of_spark(facts.read_fact(spark, f"{work}/fact")),
                rows_of_spark(batch_fact)) == []
    assert diff(rows_of_spark(facts.read_summary(spark, f"{work}/summary")),
                rows_of_spark(marts.fct_daily_summary(batch_fact))) == []


def test_envelope_schema_matches_topics():
    assert set(TOPICS) == {"clickstream", "transactions", "customer-support"}
    assert ENVELOPE.names == ["message_id", "publish_time", "topic", "attributes", "data"]
