"""Decoding, unpacking and packing envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.envelopes import decode_payload, encode_payload
from millrace.functions.json_objects import json_type, with_json_fields
from millrace.model import MESSAGE_ID_COLUMNS, PARTITION_KEY
from millrace.plans.ordered import make_range_block_assigner, with_preceding_aggregates

MESSAGES_PER_CHUNK = 4_096


def decode(
    log: DataFrame,
    *,
    with_events: bool = True,
    strict: bool = False,
    salvage: bool = False,
) -> DataFrame:
    """Decode each payload, adding ``status``, ``route``, ``n_events`` and the nested ``events``. Supports streaming.

    With ``strict``, the first corrupt payload fails the job with an error identifying the message. For the
    other options see ``decode_payload``.
    """
    envelope = F.array(
        decode_payload("payload", with_events=with_events, salvage=salvage)
    )
    if strict:
        decode_error = F.raise_error(
            F.format_string(
                "corrupt payload in %s, partition %d, at offset %d", *MESSAGE_ID_COLUMNS
            )
        )
        envelope = F.transform(
            envelope,
            lambda e: F.when(e["status"] == "corrupt", decode_error).otherwise(e),
        )
    # Unlike a projection, a generator is not inlined into downstream filters, so each payload is decoded once.
    return log.select("*", F.inline(envelope))


def inner_events(
    envelopes: DataFrame, *columns: str, keep_empty: bool = False
) -> DataFrame:
    """Explode ``events`` into one row per event with the given columns, ``event_no``, ``event_type`` and ``msg``."""
    explode_fn = "posexplode_outer" if keep_empty else "posexplode"
    return envelopes.selectExpr(
        *columns, f"{explode_fn}(events) AS (event_no, event)"
    ).selectExpr(*columns, "event_no", "event.event_type", "event.msg")


def filter_by_event_type(log: DataFrame, event_type: str) -> DataFrame:
    """Return rows whose decoded outer event type exactly matches ``event_type``."""
    # Prefilter on the raw bytes to avoid decoding every payload. This is unsafe if the event type contains
    # U+FFFD, since the replacement character may have been decoded from other bytes.
    if "\ufffd" not in event_type:
        log = log.filter(F.contains("payload", F.lit(event_type.encode())))
    return decode(log, with_events=False).filter(F.col("route") == event_type)


def salvage_events(log: DataFrame) -> DataFrame:
    """Recover the complete events preceding the decode error in each corrupt payload.

    A payload with no recoverable events produces one row with ``event_no`` -1.
    """
    corrupt = decode(log.select(*MESSAGE_ID_COLUMNS, "payload"), salvage=True).filter(
        "status = 'corrupt'"
    )
    events = inner_events(
        corrupt.select(*MESSAGE_ID_COLUMNS, "route", "events").distinct(),
        *MESSAGE_ID_COLUMNS,
        "route",
        keep_empty=True,
    )
    return events.selectExpr(
        *MESSAGE_ID_COLUMNS,
        "coalesce(event_no, -1) AS event_no",
        "route",
        "event_type",
        "msg",
    )


def profile_json_fields(envelopes: DataFrame) -> DataFrame:
    """Return the event count and first and last timestamps per route, top-level JSON field and JSON type."""
    events = envelopes.selectExpr("route", "ts", "explode(events.msg) AS msg")
    return (
        with_json_fields(events, "msg")
        .selectExpr("route", "ts", "fields", "fields IS NOT NULL AS is_object")
        .selectExpr(
            "route", "ts", "is_object", "explode_outer(fields) AS (name, value)"
        )
        .filter("name IS NOT NULL OR NOT is_object")
        .groupBy(
            "route",
            F.expr("coalesce(name, '') AS field_name"),
            F.when(F.col("is_object"), json_type("value"))
            .otherwise("not_object")
            .alias("json_type"),
        )
        .agg(
            F.expr("count(*) AS n_events"),
            F.expr("min(ts) AS first_ts"),
            F.expr("max(ts) AS last_ts"),
        )
    )


def to_log_schema(messages: DataFrame) -> DataFrame:
    """Convert new messages to the log schema with a null key, timestamp and broker. Extra columns are appended."""
    return messages.selectExpr(
        *MESSAGE_ID_COLUMNS,
        "binary(NULL) AS msg_key",
        "payload",
        "timestamp(NULL) AS ts",
        "string(NULL) AS broker_host",
        "int(NULL) AS broker_port",
        "* EXCEPT (topic, partition_id, msg_offset, payload)",
    )


def pack_events(
    events: DataFrame, partition_count: int = 2, events_per_message: int = 4
) -> DataFrame:
    """Pack raw events into log messages, with one topic per event type, partitioned by user and ordered by event ID.

    Duplicate rows are run-length encoded for numbering, then repartitioned by chunk. This avoids skew, as no
    single task has to sort or explode a large run of duplicates.
    """
    order_cols = ["event_id", "msg"]
    events_per_chunk = events_per_message * MESSAGES_PER_CHUNK
    keyed_events = events.filter(
        "event_type IS NOT NULL AND user_id IS NOT NULL"
    ).selectExpr(
        "event_type || '-event' AS topic",
        f"pmod(user_id, {partition_count:d}) AS partition_id",
        "event_id",
        "event_type",
        "coalesce(props, '') AS msg",
        # Use a prefix of the text to keep the block boundary values small. Rows are still sorted by the full text.
        "left(coalesce(props, ''), 64) AS msg_head",
    )
    runs = with_preceding_aggregates(
        keyed_events.groupBy(keyed_events.columns).count(),
        PARTITION_KEY,
        order_cols,
        make_range_block_assigner(
            keyed_events, [*PARTITION_KEY, *order_cols[:-1], "msg_head"]
        ),
        {"run_start": ("sum", "count")},
    ).selectExpr(
        *PARTITION_KEY,
        "struct(event_type, msg) AS event",
        "run_start",
        "run_start + count - 1 AS run_end",
    )
    chunk_positions = f"sequence(greatest(run_start, chunk * {events_per_chunk}), least(run_end, (chunk + 1) * {events_per_chunk} - 1))"
    messages = (
        runs.selectExpr(
            "*",
            f"explode(sequence(run_start div {events_per_chunk}, run_end div {events_per_chunk})) AS chunk",
        )
        .repartition(*PARTITION_KEY, "chunk")
        .selectExpr(
            *PARTITION_KEY, "chunk", "event", f"explode({chunk_positions}) AS place"
        )
        .groupBy(
            *PARTITION_KEY,
            "chunk",
            F.expr(f"place div {events_per_message:d} AS msg_offset"),
        )
        .agg(F.expr("sort_array(collect_list(struct(place, event))).event AS events"))
    )
    payload = encode_payload("topic", "events").alias("payload")
    return to_log_schema(
        messages.select(
            *MESSAGE_ID_COLUMNS, payload, F.expr("size(events) AS n_events")
        )
    )
