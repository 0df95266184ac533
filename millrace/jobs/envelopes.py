"""Jobs that decode, unpack, pack and route envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions import records
from millrace.functions.records import key_hex, payload_sha256
from millrace.model import (
    ARCHIVER_CLIENT_ID,
    BATCH_SECONDS,
    BROKER_COLUMNS,
    EVENT_TOPICS,
    MESSAGE_ID_COLUMNS,
    PARTITION_KEY,
    Names,
)
from millrace.operators import envelopes, routing
from millrace.operators.log import to_client_records
from millrace.session import resolve_output_location
from millrace.sinks.tables import write_split, write_table
from millrace.sources.tables import read_table


def decode_envelope(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Decode each message and summarize its envelope. Use ``operators.envelopes.decode`` for the full envelope."""
    decoded = envelopes.decode(
        read_table(spark, data_dir, "message_log"), strict=strict
    )
    return decoded.selectExpr(
        *MESSAGE_ID_COLUMNS,
        "status",
        "route",
        "n_events",
        "array_join(events.event_type, ',') AS event_types",
        "bigint(char_length(array_join(events.msg, ''))) AS msg_chars",
    ).distinct()


def key_by_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key each successfully decoded message by its outer event type."""
    decoded = envelopes.decode(
        read_table(spark, data_dir, "message_log"), with_events=False
    )
    return (
        decoded.filter("status = 'ok'").select("route", *MESSAGE_ID_COLUMNS).distinct()
    )


def flatten_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode envelopes and write one row per event, with its message's topic, partition and offset."""
    messages = (
        read_table(spark, data_dir, "message_log")
        .select(*MESSAGE_ID_COLUMNS, "ts", "payload")
        .distinct()
    )
    events = envelopes.inner_events(
        envelopes.decode(messages), *MESSAGE_ID_COLUMNS, "route", "ts"
    )
    table = events.select(
        *MESSAGE_ID_COLUMNS, "event_no", "route", "event_type", "msg", "ts"
    )
    return write_table(table, f"{resolve_output_location(spark, output_dir)}/events")


def filter_event_type(
    spark: SparkSession, data_dir: str, *, event_type: str = "purchase-event"
) -> DataFrame:
    """Filter messages by event type across all topics."""
    matches = envelopes.filter_by_event_type(
        read_table(spark, data_dir, "message_log"), event_type
    )
    return matches.select(
        *MESSAGE_ID_COLUMNS, "n_events", key_hex(), payload_sha256(), "ts"
    ).distinct()


def payload_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover intact events from corrupt payloads."""
    return envelopes.salvage_events(read_table(spark, data_dir, "message_log"))


def event_field_profile(
    spark: SparkSession, data_dir: str, *, topics: Names = EVENT_TOPICS
) -> DataFrame:
    """Profile the JSON fields of each route's events, including their types and when they were first seen."""
    return envelopes.profile_json_fields(
        routing.get_routed_envelopes(read_table(spark, data_dir, "message_log"), topics)
    )


def pack_envelopes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    partition_count: int = 2,
    events_per_message: int = 4,
) -> DataFrame:
    """Pack the ``events`` table into envelopes and write a ``message_log`` that other jobs can read."""
    packed = envelopes.pack_events(
        read_table(spark, data_dir, "events"), partition_count, events_per_message
    )
    log = write_table(
        packed, f"{resolve_output_location(spark, output_dir)}/message_log.parquet"
    )
    return log.selectExpr(
        *MESSAGE_ID_COLUMNS, "n_events", "hex(payload) AS payload_hex"
    )


def route_fanout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topics: Names = EVENT_TOPICS,
) -> DataFrame:
    """Write full records partitioned by route, and report how each topic's messages were routed.

    Messages of other event types are listed in ``dropped``, without key or payload. The log is scanned and decoded
    once. Records include ``n_events`` and ``payload_bytes``, so the report does not need to reread payloads.
    """
    messages = routing.assign_message_routes(
        read_table(spark, data_dir, "message_log"), topics
    )
    written = write_split(
        messages,
        resolve_output_location(spark, output_dir),
        "route",
        table="routes",
        rest="dropped",
    )
    return routing.summarize_route_flows(
        written.withColumnRenamed("event_type", "route"), topics
    )


def route_totals(
    spark: SparkSession, data_dir: str, *, topics: Names = EVENT_TOPICS
) -> DataFrame:
    """Preview the archive job's totals per route and partition without writing output."""
    messages = routing.get_routed_messages(
        read_table(spark, data_dir, "message_log"), topics
    )
    return messages.groupBy("route", *PARTITION_KEY).agg(
        F.expr("count(*) AS n_messages"),
        F.expr("sum(n_events) AS n_events"),
        F.expr("max(msg_offset) AS max_offset"),
    )


def batch_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    topics: Names = EVENT_TOPICS,
    batch_seconds: int = BATCH_SECONDS,
) -> DataFrame:
    """Count messages per route and batch interval."""
    messages = routing.get_routed_messages(
        read_table(spark, data_dir, "message_log"), topics
    )
    return routing.count_by_route_and_batch(messages, batch_seconds)


def source_key(
    spark: SparkSession,
    data_dir: str,
    *,
    topics: Names = EVENT_TOPICS,
    client_id: str = ARCHIVER_CLIENT_ID,
) -> DataFrame:
    """Build a source key for each routed message from its route, client, topic and partition."""
    routed = routing.filter_routed_rows(
        to_client_records(read_table(spark, data_dir, "message_log"), client_id), topics
    )
    return routed.select(records.source_key(), *MESSAGE_ID_COLUMNS).distinct()


def latest_per_key(
    spark: SparkSession,
    data_dir: str,
    *,
    topics: Names = EVENT_TOPICS,
    client_id: str = ARCHIVER_CLIENT_ID,
) -> DataFrame:
    """Return the latest record for each route and partition."""
    routed = routing.filter_routed_rows(
        to_client_records(read_table(spark, data_dir, "message_log"), client_id), topics
    )
    return routing.get_latest_records(
        routed.select("*", payload_sha256()).drop("payload")
    ).select(
        "route",
        *PARTITION_KEY,
        "client_id",
        "source_key",
        "msg_offset",
        key_hex(),
        "payload_sha256",
        "ts",
        *BROKER_COLUMNS,
    )
