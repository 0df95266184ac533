"""Jobs that query the message log by topic, partition and offset."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.records import key_hex, payload_bytes, payload_sha256
from millrace.functions.times import hour_label
from millrace.model import ARCHIVER_CLIENT_ID, BROKER_COLUMNS, MESSAGE_ID_COLUMNS
from millrace.operators import log as logs
from millrace.operators.ledger import filter_by_client, get_stored_offsets
from millrace.operators.slices import split_into_slices, get_next_slices
from millrace.operators.subscriptions import get_assignment_status
from millrace.sources.tables import read_table, read_tables


def log_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = "view-event",
    partition_id: int = 0,
    client_id: str = ARCHIVER_CLIENT_ID,
) -> DataFrame:
    """Read one partition in offset order, starting from the client's last received offset."""
    log, ledger = read_tables(spark, data_dir, "message_log", "offset_ledger")
    partition_filter = (F.col("topic") == topic) & (
        F.col("partition_id") == partition_id
    )
    offsets = filter_by_client(
        get_stored_offsets(ledger.filter(partition_filter)), client_id
    ).first()
    projected = log.select(*MESSAGE_ID_COLUMNS, key_hex(), payload_sha256(), "ts")
    messages = logs.read_partition(
        projected, topic, partition_id, offsets.received_offset if offsets else None
    )
    return messages.select("msg_offset", "read_no", "key_hex", "payload_sha256", "ts")


def record_projection(
    spark: SparkSession, data_dir: str, *, client_id: str = ARCHIVER_CLIENT_ID
) -> DataFrame:
    """Project each message to the record that the client would receive."""
    records = logs.to_client_records(
        read_table(spark, data_dir, "message_log"), client_id
    )
    return records.select(
        "client_id",
        *MESSAGE_ID_COLUMNS,
        key_hex(),
        payload_sha256(),
        "ts",
        *BROKER_COLUMNS,
    ).distinct()


def partition_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each client's assigned partitions with the partitions in the log."""
    return get_assignment_status(
        *read_tables(spark, data_dir, "subscriptions", "message_log")
    )


def offset_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset range and size of each partition."""
    return logs.summarize_partitions(read_table(spark, data_dir, "message_log"))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offset gaps in each partition caused by compaction or data loss."""
    return logs.find_offset_gaps(read_table(spark, data_dir, "message_log"))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List late messages that arrived after their partition had advanced to a later hour."""
    return logs.find_late_messages(read_table(spark, data_dir, "message_log"))


def hour_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate message counts and payload bytes by topic and archive hour label."""
    messages = (
        read_table(spark, data_dir, "message_log")
        .select(*MESSAGE_ID_COLUMNS, "ts", payload_bytes())
        .distinct()
    )
    return messages.groupBy("topic", hour_label()).agg(
        F.expr("count(*) AS n_messages"), F.expr("sum(payload_bytes) AS payload_bytes")
    )


def offsets_for_times(
    spark: SparkSession,
    data_dir: str,
    *,
    first_hour: str | datetime = "2025-02-28 00:00",
    n_hours: int = 48,
) -> DataFrame:
    """Find the offsets a consumer must seek to in order to read all messages from each hour boundary onward."""
    return logs.get_hourly_start_offsets(
        read_table(spark, data_dir, "message_log"), first_hour, n_hours
    )


def byte_bounded_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the unprocessed messages that fit in the next fetch for each client and partition."""
    return get_next_slices(
        *read_tables(spark, data_dir, "subscriptions", "offset_ledger", "message_log")
    )


def fetch_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a backfill by splitting every partition into slices for each configured client fetch size."""
    return split_into_slices(
        *read_tables(spark, data_dir, "message_log", "subscriptions")
    )
