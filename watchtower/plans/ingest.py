"""Ingest jobs: event bodies posted to the gateway, rule messages, rule publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtower.session import scratch_path, written
from watchtower.sources import sinks
from watchtower.sources.avro import decode_payload, encode_events
from watchtower.sources.ingest import (
    EVENT_BODY_FIELDS,
    decode_event_bodies,
    decode_rule_messages,
    drop_retries,
    replay_stable_id,
    rule_changes,
    rule_log_messages,
)
from watchtower.sources.tables import read_table

BODY_COLUMNS = [n for n, _ in EVENT_BODY_FIELDS]


def json_event_ingest(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Decode raw JSON event bodies; append valid events to the events table and the rest,
    with their reason, to a rejects table.  Returns the accepted events as stored."""
    decoded = decode_event_bodies(read_table(spark, tables, "event_messages")).persist()
    root = out or scratch_path(spark, "event-ingest")
    sinks.append(decoded.where(F.col("reason").isNotNull()).select("msg_offset", "body", "reason"), f"{root}/rejects")
    sinks.append(decoded.where(F.col("reason").isNull()).select("msg_offset", *BODY_COLUMNS), f"{root}/events")
    decoded.unpersist()
    return sinks.read_back(spark, f"{root}/events").select("msg_offset", *BODY_COLUMNS)


def stamp_events(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted event bodies stamped with a replay-stable 64-bit id and their ingest time."""
    decoded = decode_event_bodies(read_table(spark, tables, "event_messages")).where(F.col("reason").isNull())
    return decoded.select(
        "msg_offset", replay_stable_id(F.col("msg_offset")).alias("event_id"), F.col("received_ts").alias("ingest_ts")
    )


def rule_source_ingest(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Decode raw rule and control messages into ordered rule changes.

    Producer retries are dropped, malformed messages go to a rejects table with their
    reason, and decoded changes are appended to the rule change log.
    """
    msgs = drop_retries(read_table(spark, tables, "rule_messages"))
    decoded = decode_rule_messages(msgs)
    root = out or scratch_path(spark, "rule-ingest")
    sinks.append(decoded.where(F.col("reason").isNotNull()).select("msg_offset", "value", "reason"), f"{root}/rejects")
    sinks.append(rule_changes(decoded), f"{root}/changes")
    return sinks.read_back(spark, f"{root}/changes").select(
        "msg_offset", "ord", "op", "rule_id", "query", "partition_hint"
    )


def rule_publish(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Rule changes published as JSON messages keyed by rule id, appended to the rule log store."""
    messages = rule_log_messages(read_table(spark, tables, "rule_log"))
    path = out or scratch_path(spark, "rule-topic")
    sinks.append(messages, path)
    return sinks.read_back(spark, path).select("msg_key", "value")


def avro_event_publish(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Events encoded as bare Avro records keyed by event id, appended to the events topic store.

    With a broker, ``watchtower.sources.kafka.write_topic`` sends the same key and value
    columns to the topic; here the topic is a parquet folder of (ingest_offset, key, value).
    """
    ev = read_table(spark, tables, "security_events")
    messages = ev.select(
        "ingest_offset", F.col("event_id").cast("string").alias("msg_key"), encode_events(ev).alias("value")
    )
    path = out or scratch_path(spark, "event-topic")
    sinks.append(messages, path)
    return sinks.read_back(spark, path).select("ingest_offset", "msg_key", "value")


def decode_avro_events(payloads: DataFrame, rejects: str | None = None) -> DataFrame:
    """Typed event rows from (ingest_offset, value) Avro payloads.

    Payloads that do not decode as exactly one event record are written, with the
    error, to ``rejects`` (when given) and left out of the result.
    """
    decoded = payloads.select("ingest_offset", "value", decode_payload(F.col("value")).alias("e"))
    if rejects:
        error = F.col("e.decode_error")
        # Both results read the decoded payloads, which are costly to decode; only rejected ones are kept as they came.
        decoded = written(decoded.withColumn("value", F.when(error.isNotNull(), F.col("value"))), "decoded-payloads")
        sinks.append(decoded.where(error.isNotNull()).select("ingest_offset", "value", error.alias("reason")), rejects)
    good = decoded.where(F.col("e.decode_error").isNull())
    return good.select("ingest_offset", *[F.col(f"e.{n}").alias(n) for n, _ in EVENT_BODY_FIELDS])
