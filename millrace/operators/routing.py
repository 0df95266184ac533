"""Route envelopes by their outer event type, regardless of the source topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.records import ascii_lower, payload_bytes, source_key
from millrace.functions.times import interval_start
from millrace.model import (
    BATCH_SECONDS,
    EVENT_TOPICS,
    MESSAGE_ID_COLUMNS,
    PARTITION_KEY,
    READER_KEY,
    Names,
    topic_names,
)
from millrace.operators.envelopes import decode
from millrace.operators.subscriptions import select_partitions

WHITESPACE_CHARS = " \t\r\n"


def classify_messages(
    log: DataFrame, routes: Names, *, with_events: bool = True, strict: bool = False
) -> DataFrame:
    """Decode messages and add a rejection ``reason``.

    The reason is ``null_payload``, ``corrupt`` or ``unrouted``, or null if the row can be archived.
    """
    is_known_route = F.col("route").isin(topic_names(routes))
    reason = F.when(F.expr("status <> 'ok'"), F.col("status")).when(
        ~is_known_route, "unrouted"
    )
    return (
        decode(log, with_events=with_events, strict=strict)
        .withColumn("reason", reason)
        .drop("status")
    )


def filter_routed_rows(
    log: DataFrame, topics: Names = EVENT_TOPICS, *, with_events: bool = False
) -> DataFrame:
    """Decode rows from ``topics`` and keep those whose route is also in ``topics``. Duplicates are preserved."""
    decoded = decode(select_partitions(log, topics), with_events=with_events)
    return decoded.filter(F.col("route").isin(topic_names(topics))).drop("status")


def get_routed_messages(log: DataFrame, topics: Names = EVENT_TOPICS) -> DataFrame:
    """Return distinct routed messages (ID columns, ``ts``, ``route``, ``n_events``) without shuffling payloads."""
    return (
        filter_routed_rows(log, topics)
        .select(*MESSAGE_ID_COLUMNS, "ts", "route", "n_events")
        .distinct()
    )


def get_routed_envelopes(log: DataFrame, topics: Names = EVENT_TOPICS) -> DataFrame:
    """Return distinct routed messages with their ``events``.

    Deduplication runs before decoding, while the envelopes are still compact bytes.
    """
    return filter_routed_rows(
        log.select(*MESSAGE_ID_COLUMNS, "ts", "payload").distinct(),
        topics,
        with_events=True,
    ).drop("payload")


def get_rejected_rows(log: DataFrame, topics: Names = EVENT_TOPICS) -> DataFrame:
    """Return the full rows from ``topics`` that cannot be archived, with their rejection ``reason``."""
    return classify_messages(
        select_partitions(log, topics), topics, with_events=False
    ).filter("reason IS NOT NULL")


def assign_message_routes(log: DataFrame, topics: Names = EVENT_TOPICS) -> DataFrame:
    """Return distinct decodable messages from ``topics`` with ``event_type``, ``n_events`` and ``payload_bytes``.

    ``route`` is the event type if that is in ``topics``. Otherwise the route, key and payload are null.
    """
    decoded = decode(
        select_partitions(log, topics).distinct(), with_events=False
    ).filter("status = 'ok'")
    enriched = decoded.drop("status").select(
        "*", F.col("route").alias("event_type"), payload_bytes()
    )
    is_known_route = F.col("event_type").isin(topic_names(topics))
    return enriched.withColumns(
        {
            name: F.when(is_known_route, F.col(name))
            for name in ("route", "msg_key", "payload")
        }
    )


def summarize_route_flows(
    messages: DataFrame, routes: Names = EVENT_TOPICS
) -> DataFrame:
    """Aggregate volume by topic and route, with a ``disposition`` of ``home``, ``moved`` or ``dropped``."""
    is_known_route = F.col("route").isin(topic_names(routes))
    disposition = (
        F.when(F.expr("route = topic"), "home")
        .when(is_known_route, "moved")
        .otherwise("dropped")
    )
    return messages.groupBy("topic", "route").agg(
        disposition.alias("disposition"),
        F.expr("count(*) AS n_messages"),
        F.expr("sum(n_events) AS n_events"),
        F.expr("sum(payload_bytes) AS payload_bytes"),
    )


def count_by_route_and_batch(
    messages: DataFrame, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Count envelopes, events and source partitions per route and batch interval of ``ts``."""
    return (
        messages.filter("ts IS NOT NULL")
        .groupBy("route", interval_start("ts", batch_seconds).alias("batch_start"))
        .agg(
            F.expr("count(*) AS n_envelopes"),
            F.expr("sum(n_events) AS n_events"),
            F.count_distinct(*PARTITION_KEY).alias("n_partitions"),
        )
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the record with the highest offset per route, client and partition, with its ``source_key``."""
    latest = records.groupBy("route", *READER_KEY).agg(
        F.max_by(F.struct(*records.columns), "msg_offset").alias("record")
    )
    return latest.select("record.*").withColumn("source_key", source_key())


def with_repaired_route(rejects: DataFrame, routes: Names = EVENT_TOPICS) -> DataFrame:
    """Add ``new_route``: the trimmed, ASCII-lowercased ``route`` if that is in ``routes``, otherwise null."""
    normalized_route = ascii_lower(F.btrim("route", F.lit(WHITESPACE_CHARS)))
    return rejects.withColumn(
        "new_route",
        F.when(normalized_route.isin(topic_names(routes)), normalized_route),
    )
