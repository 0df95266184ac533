"""Jobs that monitor consumer lag and load distribution."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from millrace.model import ARCHIVER_CLIENT_ID, EVENT_TOPICS, FETCH_SIZE_BYTES, Names
from millrace.operators import capacity, classifier, lag, traffic
from millrace.operators.routing import get_routed_messages
from millrace.session import resolve_output_location
from millrace.sinks.tables import write_table
from millrace.sources.tables import read_table, read_tables


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer lag per client and partition."""
    return lag.compute_reader_lag(
        *read_tables(spark, data_dir, "subscriptions", "offset_ledger", "message_log")
    )


def lag_history(
    spark: SparkSession,
    data_dir: str,
    *,
    first_mark: str | datetime = "2025-02-28 01:00",
    n_marks: int = 48,
) -> DataFrame:
    """Report the backlog per client and topic as of each hour boundary."""
    return lag.compute_hourly_backlog(
        *read_tables(spark, data_dir, "offset_ledger", "message_log"),
        first_mark,
        n_marks,
    )


def processing_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly message processing latency for each client."""
    return lag.compute_processing_latency(
        *read_tables(spark, data_dir, "message_log", "offset_ledger")
    )


def hour_completeness(
    spark: SparkSession,
    data_dir: str,
    *,
    topics: Names = EVENT_TOPICS,
    client_id: str = ARCHIVER_CLIENT_ID,
) -> DataFrame:
    """Report which hours of each route are fully archived and ready for downstream jobs."""
    log, ledger = read_tables(spark, data_dir, "message_log", "offset_ledger")
    return lag.compute_hourly_readiness(
        get_routed_messages(log, topics), ledger, client_id
    )


def log_trim(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a ``message_log`` excluding messages that all clients have processed, and report the slowest client."""
    log, ledger = read_tables(spark, data_dir, "message_log", "offset_ledger")
    decisions = lag.with_trim_decision(log, ledger)
    retained = decisions.filter("NOT is_removed").select(log.columns).distinct()
    write_table(
        retained, f"{resolve_output_location(spark, output_dir)}/message_log.parquet"
    )
    return lag.summarize_trim_decisions(decisions)


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition skew and the hot key in each partition."""
    return capacity.partition_loads(read_table(spark, data_dir, "message_log"))


def hot_keys(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.015
) -> DataFrame:
    """List keys that account for a large share of a topic's traffic."""
    return capacity.dominant_keys(read_table(spark, data_dir, "message_log"), min_share)


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall key cardinality for each topic."""
    return capacity.distinct_key_estimates(read_table(spark, data_dir, "message_log"))


def payload_size_quantiles(
    spark: SparkSession, data_dir: str, *, fetch_size_bytes: int = FETCH_SIZE_BYTES
) -> DataFrame:
    """Estimate payload size quantiles per topic and count payloads too large for a single fetch."""
    return capacity.payload_sizes(
        read_table(spark, data_dir, "message_log"), fetch_size_bytes
    )


def traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    topics: Names = EVENT_TOPICS,
    train_from: str | datetime = "2025-02-28 00:00",
    train_hours: int = 36,
    horizon_hours: int = 12,
) -> DataFrame:
    """Forecast hourly message counts per topic from daily seasonality, and return them alongside the actuals."""
    return traffic.forecast_traffic(
        read_table(spark, data_dir, "message_log"),
        topics,
        train_from,
        train_hours,
        horizon_hours,
    )


def traffic_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 4.0,
    first_hour: str | datetime | None = None,
    last_hour: str | datetime | None = None,
) -> DataFrame:
    """Score each partition's hourly volume, payload size and error rate against its baseline, and flag outliers."""
    log, fetches = read_tables(spark, data_dir, "message_log", "fetch_responses")
    return traffic.compute_anomaly_scores(
        log, fetches, threshold, first_hour, last_hour
    )


def route_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    topics: Names = EVENT_TOPICS,
    test_from: str | datetime = "2025-03-01 12:00",
) -> DataFrame:
    """Predict routes for unrouted envelopes, and for a holdout set of routed envelopes for validation."""
    return classifier.predict_routes(
        read_table(spark, data_dir, "message_log"), topics, test_from
    )
