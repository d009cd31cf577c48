"""Repair dead letters whose meaning is certain, and land them late instead of losing them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from storefront.functions import json_kinds as J
from storefront.operators import messages as M
from storefront.schemas import TOPICS, TopicSpec
from storefront.sources.topic_store import State
from storefront.streaming.ingest import DEAD_LETTER, IngestTargets, topic_store

# A whole text that is a number in JSON.
NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _declared(value: Column, schema: StructType) -> Column:
    """The fields of a parsed object that ``schema`` declares, with numbers that were sent as
    strings turned into numbers.  Absent fields are NULL, JSON nulls stay."""
    fields = []
    for f in schema.fields:
        own = J.field(value, f"$['{f.name}']")
        kind = J.kind(own)
        if isinstance(f.dataType, (LongType, DoubleType)):
            text = F.try_variant_get(own, "$", "string")
            own = F.when(J.is_string(kind) & text.rlike(NUMBER), F.try_parse_json(text)).otherwise(own)
        elif isinstance(f.dataType, StructType):
            own = F.when(J.is_object(kind), F.try_parse_json(F.to_json(_declared(own, f.dataType)))).otherwise(own)
        fields.append(own.alias(f.name))
    return F.struct(*fields)


def repaired_data(spec: TopicSpec) -> Column:
    """The payload without a leading byte-order mark, without undeclared fields, and with numbers
    where numbers are declared.  What isn't one JSON object only loses the mark."""
    text = F.regexp_replace("data", r"\A\uFEFF", "")
    value = J.parse(text)
    return F.when(J.is_object(J.kind(value)), F.to_json(_declared(value, spec.payload))).otherwise(text)


def repair(dead: DataFrame, spec: TopicSpec) -> DataFrame:
    """Dead letters with ``repaired``, the payload after repair, and ``remaining_reason``, why it
    is still rejected (NULL: it isn't)."""
    mended = dead.withColumnsRenamed({"data": "original", "reject_reason": "first_reason"}) \
        .withColumn("data", F.col("original")).withColumn("data", repaired_data(spec))
    checked = M.validate_messages(mended, {spec.topic: spec})
    return checked.withColumnsRenamed({"data": "repaired", "reject_reason": "remaining_reason"}) \
        .withColumnsRenamed({"original": "data", "first_reason": "reject_reason"})


def replay_dead_letters(spark: SparkSession, topic: str, targets: IngestTargets) -> DataFrame:
    """Move the dead letters of ``topic`` that repair makes valid to its raw table; the others stay
    as they are.  Returns every dead letter there was, with the outcome of ``repair``.

    The new raw rows and the shorter list of dead letters become valid in one step, so a replay
    that is stopped has done nothing, and one that is repeated finds nothing left to move.
    """
    spec, store = TOPICS[topic], topic_store(spark, topic, targets)
    state, staged = store.current(), store.new_folder()
    # Written once, so that both lists below come from the same outcome.
    repair(store.dead_letters(), spec).write.parquet(f"{staged}/outcome")
    outcome = spark.read.parquet(f"{staged}/outcome")
    landed = outcome.where("remaining_reason IS NULL")
    if landed.isEmpty():
        return outcome
    number = state.number + 1
    M.attach_lineage(landed.withColumn("data", F.col("repaired")), spec, F.col("subscription_name")) \
        .write.parquet(f"{staged}/raw")
    outcome.where("remaining_reason IS NOT NULL").select(*DEAD_LETTER.names).write.parquet(f"{staged}/remaining")
    name = f"state-{number:012d}"
    store.publish_state(staged, State(number, state.through, [*state.raw, f"{name}/raw"], [f"{name}/remaining"]))
    return spark.read.schema(outcome.schema).parquet(f"{store.root}/{name}/outcome")
