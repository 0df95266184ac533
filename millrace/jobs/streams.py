"""Streaming jobs that incrementally update a table. A rerun with the same ``output_dir`` resumes the job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.archive_paths import Layout
from millrace.functions.records import key_hex, payload_sha256
from millrace.functions.times import hour_label
from millrace.jobs.outputs import output_store
from millrace.model import (
    EVENT_TOPICS,
    MESSAGE_ID_COLUMNS,
    PARTITION_KEY,
    READER_KEY,
    Names,
)
from millrace.operators.subscriptions import (
    create_names_df,
    explode_partition_ids,
    select_partitions,
)
from millrace.sources.tables import CATCH_UP, Pace, read_table, stream_table
from millrace.streaming import monitors, offsets, tables, tail


def multi_topic_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topics: Names = EVENT_TOPICS,
    partition_count: int = 2,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Stream the first ``partition_count`` partitions of each topic and report totals for each, even if empty."""
    log = select_partitions(
        stream_table(spark, data_dir, "message_log", pace), topics, partition_count
    )
    store = output_store(spark, output_dir)
    monitors.track_partition_totals(log, store, pace).awaitTermination()
    topics_df = create_names_df(spark, topics, "topic").withColumn(
        "partition_count", F.lit(partition_count)
    )
    assigned_partitions = explode_partition_ids(topics_df).select(PARTITION_KEY)
    totals = assigned_partitions.join(
        store.read(monitors.PARTITION_TOTALS), PARTITION_KEY, "left"
    )
    return totals.fillna(0, ["n_messages", "n_keyed", "payload_bytes"])


def union_streams(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Count the messages each client receives, treating each entry in its topic list as a separate stream."""
    log = stream_table(spark, data_dir, "message_log", pace)
    store = output_store(spark, output_dir)
    monitors.track_arrivals(
        log, read_table(spark, data_dir, "subscriptions"), store, pace
    ).awaitTermination()
    return store.read(monitors.ARRIVALS)


def stream_preview(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topics: Names = EVENT_TOPICS,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Print the first messages of each micro-batch and return those of each 20-second event-time window."""
    log = stream_table(spark, data_dir, "message_log", pace)
    store = output_store(spark, output_dir)
    monitors.track_previews(
        select_partitions(log, topics), store, pace
    ).awaitTermination()
    return monitors.read_preview_lines(store)


def stream_micro_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Count the messages each client receives in each non-empty 20-second window."""
    fetches = stream_table(spark, data_dir, "fetch_responses", pace)
    store = output_store(spark, output_dir)
    monitors.track_fetch_batches(fetches, store, pace).awaitTermination()
    return monitors.summarize_client_batches(store)


def stream_hourly_event_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topics: Names = EVENT_TOPICS,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Track counts per route, hour and inner event type. Late messages update their event-time hour."""
    log = stream_table(spark, data_dir, "message_log", pace)
    store = output_store(spark, output_dir)
    monitors.track_event_counts(log, store, pace, topics).awaitTermination()
    return store.read(monitors.EVENT_COUNTS)


def stream_sliding_throughput(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window_minutes: int = 5,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Track each topic's throughput and corrupt payload rate over a sliding window with a one-minute slide."""
    log = stream_table(spark, data_dir, "message_log", pace)
    store = output_store(spark, output_dir)
    monitors.track_throughput(log, store, pace).awaitTermination()
    return monitors.compute_sliding_throughput(store, window_minutes)


def stream_partition_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Sessionize each partition's activity. Gaps between sessions are idle periods."""
    log = stream_table(spark, data_dir, "message_log", pace)
    store = output_store(spark, output_dir)
    monitors.track_activity(log, store, pace).awaitTermination()
    return monitors.sessionize_activity(store)


def stream_raw_landing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Ingest every message into a landing table exactly once."""
    log = stream_table(spark, data_dir, "message_log", pace)
    store = output_store(spark, output_dir)
    tables.ingest_messages(log, store, pace).awaitTermination()
    return store.read(tables.MESSAGES).select(
        *MESSAGE_ID_COLUMNS, key_hex(), payload_sha256(), hour_label()
    )


def stream_drop_producer_retries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Deduplicate producer retries, keeping one message per send."""
    log = stream_table(spark, data_dir, "message_log", pace)
    store = output_store(spark, output_dir)
    tables.track_unique_sends(log, store, pace).awaitTermination()
    return store.read(tables.SENDS).selectExpr(
        *MESSAGE_ID_COLUMNS, "last_offset", "n_messages - 1 AS n_retries", "ts"
    )


def stream_key_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Upsert the latest message per key, dropping keys whose latest message is a tombstone (no payload)."""
    log = stream_table(spark, data_dir, "message_log", pace)
    store = output_store(spark, output_dir)
    tables.track_latest_per_key(log, store, pace).awaitTermination()
    return tables.read_live_keys(store).select(
        *PARTITION_KEY, key_hex(), "msg_offset", "ts", payload_sha256()
    )


def stream_commit_timeouts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    timeout_seconds: int = offsets.TIMEOUT_SECONDS,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Flag received offsets that no processed offset reached within ``timeout_seconds``."""
    ledger = stream_table(spark, data_dir, "offset_ledger", pace)
    store = output_store(spark, output_dir)
    offsets.track_confirmations(ledger, store, pace, timeout_seconds).awaitTermination()
    timing_exprs = [
        "committed_at AS received_at",
        "confirmed_at",
        "confirmed_at IS NULL AS timed_out",
    ]
    return store.read(offsets.CONFIRMATIONS).selectExpr(
        "entry_id", *READER_KEY, "msg_offset", *timing_exprs
    )


def stream_lag_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Track consumer lag per client and topic, streaming both the message log and the offset ledger."""
    log = stream_table(spark, data_dir, "message_log", pace)
    store = output_store(spark, output_dir)
    offsets.track_lag(
        log, stream_table(spark, data_dir, "offset_ledger", pace), store, pace
    ).awaitTermination()
    return store.read(offsets.LAG)


def stream_archive_tail(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    layout: Layout = Layout(),
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Load each archive folder into an event table once it is complete, and count the loaded events and folders."""
    files = stream_table(spark, data_dir, "archive_files", pace)
    store = output_store(spark, output_dir)
    query = tail.tail_archive(
        files, lambda: read_table(spark, data_dir, "archive_rows"), store, pace, layout
    )
    query.awaitTermination()
    return (
        store.read(tail.EVENTS)
        .groupBy("route", "folder_hour", "event_type")
        .agg(
            F.expr("count(*) AS n_events"),
            F.expr("count(DISTINCT folder_path) AS n_folders"),
        )
    )
