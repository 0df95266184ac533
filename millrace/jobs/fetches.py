"""Jobs that analyze broker fetch responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.model import READER_KEY
from millrace.operators import fetches
from millrace.sources.tables import read_table, read_tables


def stale_offset_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each fetch response to the messages that advance the consumer's position."""
    delivered = fetches.explode_deliveries(
        read_table(spark, data_dir, "fetch_responses")
    )
    return delivered.select(
        "fetch_id", "element_no", *READER_KEY, "msg_offset", "max_received_offset"
    )


def max_received_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset the consumer can commit as received for each fetch that delivered messages."""
    return fetches.get_max_fetch_offsets(
        read_table(spark, data_dir, "fetch_responses")
    ).distinct()


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit at-least-once delivery and count redelivered messages."""
    return fetches.audit_deliveries(
        *read_tables(spark, data_dir, "fetch_responses", "message_log")
    )


def delivery_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail delivery latency per topic and client."""
    return fetches.compute_delivery_latencies(
        *read_tables(spark, data_dir, "fetch_responses", "message_log")
    )


def fetch_error_streaks(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerated: int = fetches.MAX_CONSECUTIVE_ERRORS,
) -> DataFrame:
    """List streaks of failed fetches, whether each would stop a consumer, and whether broker failover resolved it."""
    return fetches.find_error_streaks(
        read_table(spark, data_dir, "fetch_responses"), tolerated
    )
