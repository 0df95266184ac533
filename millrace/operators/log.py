"""Read a partitioned log by topic, partition and offset.

A log may contain duplicates: rows with the same topic, partition and offset are identical. The operators
therefore select only the columns they need before calling ``distinct``, which keeps payloads out of the shuffle.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.records import payload_bytes
from millrace.functions.times import (
    HOUR,
    explode_hours,
    hour_number,
    hour_start,
    interval_no,
)
from millrace.model import BROKER_COLUMNS, MESSAGE_ID_COLUMNS, PARTITION_KEY
from millrace.plans.offset_sets import with_message_counts_below
from millrace.plans.ordered import (
    make_offset_block_assigner,
    with_position,
    with_preceding_aggregates,
)
from millrace.session import checkpoint

RECORD_COLUMNS = [
    "client_id",
    *MESSAGE_ID_COLUMNS,
    "msg_key",
    "payload",
    "ts",
    *BROKER_COLUMNS,
]


def to_client_records(log: DataFrame, client_id: str) -> DataFrame:
    """Convert messages to records for one client, with the message ID, key, payload, timestamp and broker."""
    return log.withColumn("client_id", F.lit(client_id)).select(RECORD_COLUMNS)


def union_streams(*streams: DataFrame) -> DataFrame:
    """Union streams or tables by column name, keeping duplicates and filling missing columns with null."""
    if not streams:
        raise ValueError("there is no stream to merge")
    return reduce(
        lambda merged, stream: merged.unionByName(stream, allowMissingColumns=True),
        streams,
    )


def read_partition(
    log: DataFrame, topic: str, partition_id: int, start_offset: int | None = None
) -> DataFrame:
    """Read one partition's messages from ``start_offset`` (inclusive), adding a 1-based row number, ``read_no``."""
    messages = log.filter(
        (F.col("topic") == topic) & (F.col("partition_id") == partition_id)
    )
    if start_offset is not None:
        messages = messages.filter(F.col("msg_offset") >= start_offset)
    numbered_messages = with_position(
        messages.distinct(), PARTITION_KEY, ["msg_offset"], make_offset_block_assigner()
    )
    return numbered_messages.selectExpr(*log.columns, "position + 1 AS read_no")


def get_partition_ranges(log: DataFrame) -> DataFrame:
    """Return each partition's ``earliest_offset`` and ``log_end``, reading only the message ID columns."""
    return log.groupBy(PARTITION_KEY).agg(
        F.expr("min(msg_offset) AS earliest_offset"),
        F.expr("max(msg_offset) + 1 AS log_end"),
    )


def summarize_partitions(log: DataFrame) -> DataFrame:
    """Summarize each partition's offset range, message and duplicate counts, payload bytes and timestamp range."""
    messages = (
        log.select(*MESSAGE_ID_COLUMNS, "ts", payload_bytes())
        .groupBy(*MESSAGE_ID_COLUMNS, "ts", "payload_bytes")
        .count()
    )
    return messages.groupBy(PARTITION_KEY).agg(
        F.expr("min(msg_offset) AS earliest_offset"),
        F.expr("max(msg_offset) + 1 AS log_end"),
        F.expr("count(*) AS n_messages"),
        F.expr("sum(count - 1) AS n_repeats"),
        F.expr("sum(payload_bytes) AS payload_bytes"),
        F.expr("min(ts) AS min_ts"),
        F.expr("max(ts) AS max_ts"),
    )


def find_offset_gaps(log: DataFrame) -> DataFrame:
    """Find ranges of missing offsets within each partition, with the timestamps of the messages on either side."""
    messages_with_previous = with_preceding_aggregates(
        log.select(*MESSAGE_ID_COLUMNS, "ts").distinct(),
        PARTITION_KEY,
        ["msg_offset"],
        make_offset_block_assigner(),
        {"previous": ("max", "struct(msg_offset, ts)")},
    )
    return messages_with_previous.filter(
        "msg_offset > previous.msg_offset + 1"
    ).selectExpr(
        *PARTITION_KEY,
        "previous.msg_offset + 1 AS gap_start",
        "msg_offset - 1 AS gap_end",
        "msg_offset - previous.msg_offset - 1 AS n_missing",
        "previous.ts AS ts_before",
        "ts AS ts_after",
    )


def find_late_messages(log: DataFrame) -> DataFrame:
    """Find messages from an earlier hour than ``high_ts``, the maximum timestamp at any lower offset in their partition."""
    timestamped_messages = (
        log.filter("ts IS NOT NULL").select(*MESSAGE_ID_COLUMNS, "ts").distinct()
    )
    return (
        with_preceding_aggregates(
            timestamped_messages,
            PARTITION_KEY,
            ["msg_offset"],
            make_offset_block_assigner(),
            {"high_ts": ("max", "ts")},
        )
        .withColumn(
            "hours_late", interval_no("high_ts", HOUR) - interval_no("ts", HOUR)
        )
        .filter("hours_late > 0")
    )


def get_hourly_start_offsets(
    log: DataFrame, first_hour: str | datetime, n_hours: int
) -> DataFrame:
    """Return each partition's earliest offset with a timestamp at or after each hour boundary, or the log end if none."""
    first_hour_no = hour_number(first_hour)
    # Clamp out-of-range timestamps to one bucket at each end, so a partition has at most n_hours + 1 buckets.
    hour_bucket = F.least(
        F.greatest(interval_no("ts", HOUR), F.lit(first_hour_no - 1)),
        F.lit(first_hour_no + n_hours - 1),
    )
    start_offsets = (
        log.groupBy(*PARTITION_KEY, hour_bucket.alias("slot"))
        .agg(
            F.expr("min(msg_offset) AS first_offset"),
            F.expr("min_by(ts, msg_offset) AS first_ts"),
            F.expr("max(msg_offset) AS last_offset"),
        )
        .groupBy(PARTITION_KEY)
        .agg(
            F.expr("collect_list(struct(first_offset, first_ts, slot)) AS slots"),
            F.expr("max(last_offset) + 1 AS log_end"),
        )
        .withColumn("target", explode_hours(first_hour_no, n_hours))
        .withColumn("found", F.expr("array_min(filter(slots, s -> s.slot >= target))"))
        .select(
            *PARTITION_KEY,
            hour_start("target").alias("target_ts"),
            F.expr("coalesce(found.first_offset, log_end) AS start_offset"),
            F.expr("found.first_ts AS found_ts"),
            "log_end",
        )
    )
    offsets_with_counts = with_message_counts_below(
        checkpoint(start_offsets), log, n_before="start_offset", n_messages="log_end"
    )
    return offsets_with_counts.selectExpr(
        "* EXCEPT (log_end, n_before, n_messages)",
        "n_messages - n_before AS n_to_replay",
    )
