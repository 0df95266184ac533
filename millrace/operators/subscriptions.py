"""Resolve client subscriptions to partition assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.model import (
    PARTITION_KEY,
    READER_KEY,
    Names,
    check_partition_count,
    topic_names,
)
from millrace.plans.lookup import lookup_join
from millrace.plans.offset_sets import build_offset_bitmap
from millrace.plans.ordered import offset_block_id

_IS_ASSIGNED = "(partition_count IS NULL OR (partition_id >= 0 AND partition_id < partition_count))"

# Validation rules as (setting, validity condition, error message).
_SETTING_RULES = (
    ("topics", "topics RLIKE '[^,]'", "names no topic"),
    (
        "partition_count",
        "partition_count IS NULL OR partition_count > 0",
        "assigns no partition",
    ),
    ("base_path", "base_path IS NOT NULL", "is missing, so no offsets can be kept"),
    ("state_hosts", "state_hosts RLIKE '[^, ]'", "names no host"),
    ("brokers", "brokers RLIKE '[^, ]'", "names no host"),
    ("broker_port", "broker_port BETWEEN 1 AND 65535", "is not a port"),
    ("fetch_size_bytes", "fetch_size_bytes > 0", "leaves no room for a message"),
)


def select_partitions(
    df: DataFrame, topics: Names, partition_count: int | None = None
) -> DataFrame:
    """Filter to the first ``partition_count`` partitions of each topic in ``topics``, or all of them by default."""
    check_partition_count(partition_count)
    selected = df.filter(F.col("topic").isin(topic_names(topics)))
    if partition_count is None:
        return selected
    return selected.filter(f"partition_id >= 0 AND partition_id < {partition_count:d}")


def create_names_df(spark: SparkSession, names: Names, column: str) -> DataFrame:
    """Create a DataFrame with one row per name, so reports can include names that have no data."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(topic_names(names))).alias(column)
    )


def explode_topics(subscriptions: DataFrame) -> DataFrame:
    """Return one row per client and distinct non-empty topic, with ``times_listed``. Whitespace is not trimmed."""
    return (
        subscriptions.selectExpr("*", "split(topics, ',') AS entries")
        .selectExpr("*", "explode(array_remove(array_distinct(entries), '')) AS topic")
        .selectExpr(
            "client_id",
            "topic",
            "partition_count",
            "base_path",
            "fetch_size_bytes",
            "size(entries) - size(array_remove(entries, topic)) AS times_listed",
        )
    )


def join_listed_readers(df: DataFrame, client_topics: DataFrame) -> DataFrame:
    """Join each row to the settings of every client assigned to its partition.

    ``client_topics`` is the output of ``explode_topics``.
    """
    return df.join(client_topics, "topic").filter(_IS_ASSIGNED)


def join_readers(partitions: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Join rows to their assigned clients. Intended for inputs with only a few rows per partition."""
    return join_listed_readers(partitions, explode_topics(subscriptions))


def fan_out_to_readers(log: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Join messages to their assigned clients, avoiding a skewed shuffle on topic alone."""
    return lookup_join(
        log, explode_topics(subscriptions), ["topic"], offset_block_id()
    ).filter(_IS_ASSIGNED)


def explode_partition_ids(client_topics: DataFrame) -> DataFrame:
    """Explode each row into one row per ``partition_id`` below its ``partition_count``."""
    partition_ids_sql = "explode(sequence(0L, partition_count - 1L)) AS partition_id"
    return client_topics.filter("partition_count > 0").selectExpr(
        "*", partition_ids_sql
    )


def get_assignment_status(subscriptions: DataFrame, log: DataFrame) -> DataFrame:
    """Classify each assigned or existing partition of a subscribed topic as ``assigned``, ``missing`` or ``unread``."""
    client_topics = explode_topics(subscriptions)
    keys = [*READER_KEY, "times_listed"]
    message_counts = (
        build_offset_bitmap(log)
        .groupBy(PARTITION_KEY)
        .agg(F.expr("sum(bit_count(bits)) AS n_messages"))
    )
    existing = message_counts.join(client_topics, "topic").selectExpr(
        *keys, f"{_IS_ASSIGNED} AS is_assigned", "n_messages"
    )
    expected = explode_partition_ids(client_topics).selectExpr(
        *keys, "true AS is_assigned", "0L AS n_messages"
    )
    return (
        existing.unionByName(expected)
        .groupBy(*keys, "is_assigned")
        .agg(F.expr("sum(n_messages) AS n_messages"))
        .selectExpr(
            *READER_KEY,
            "CASE WHEN NOT is_assigned THEN 'unread' WHEN n_messages = 0 THEN 'missing' ELSE 'assigned' END AS status",
            "times_listed",
            "n_messages",
        )
    )


def find_invalid_settings(subscriptions: DataFrame) -> DataFrame:
    """Return ``client_id``, ``subject`` and ``problem`` for each setting that is invalid for a live reader."""
    checks = ", ".join(
        f"struct('{setting}' AS subject, coalesce({condition}, false) AS is_usable, '{error_message}' AS problem)"
        for setting, condition, error_message in _SETTING_RULES
    )
    return (
        subscriptions.selectExpr("client_id", f"inline(array({checks}))")
        .filter("NOT is_usable")
        .drop("is_usable")
    )
