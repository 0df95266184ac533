"""Compute consumer lag, processing latency and safe log trim offsets from the clients' processed offsets."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.records import payload_bytes
from millrace.functions.times import (
    HOUR,
    explode_hours,
    hour_label,
    hour_number,
    hour_start,
    interval_no,
    interval_start,
)
from millrace.model import MESSAGE_ID_COLUMNS, PARTITION_KEY, READER_KEY
from millrace.operators.ledger import (
    filter_by_client,
    get_processed_offsets,
    get_stored_offsets,
)
from millrace.operators.subscriptions import fan_out_to_readers
from millrace.plans.lookup import lookup_join
from millrace.plans.ordered import (
    offset_block_id,
    make_offset_block_assigner,
    with_preceding_aggregates,
)

_IS_PENDING = "(processed_offset IS NULL OR msg_offset > processed_offset)"


def compute_reader_lag(
    subscriptions: DataFrame, ledger: DataFrame, log: DataFrame
) -> DataFrame:
    """Compute each reader's lag in offsets, messages and bytes, and the timestamp of its oldest pending message."""
    reader_messages = fan_out_to_readers(
        log.select(*MESSAGE_ID_COLUMNS, "ts", payload_bytes()), subscriptions
    )
    messages_with_offsets = lookup_join(
        reader_messages,
        get_processed_offsets(ledger),
        READER_KEY,
        offset_block_id(),
        "left",
    )
    # Null out these columns for processed messages so partial aggregation collapses them before the shuffle.
    message_cols = ["msg_offset", "payload_bytes", "ts"]
    pending_cols = [
        F.expr(f"if({_IS_PENDING}, {name}, NULL) AS pending_{name}")
        for name in message_cols
    ]
    return (
        messages_with_offsets.groupBy(*READER_KEY, "processed_offset", *pending_cols)
        .agg(F.expr("max(msg_offset) AS last_offset"))
        .groupBy(*READER_KEY, "processed_offset")
        .agg(
            F.expr("max(last_offset) + 1 AS log_end"),
            F.expr(
                "greatest(max(last_offset), processed_offset) - processed_offset AS offset_lag"
            ),
            F.expr("count(pending_msg_offset) AS n_pending"),
            F.expr("coalesce(sum(pending_payload_bytes), 0) AS pending_bytes"),
            F.expr("min(pending_ts) AS oldest_pending_ts"),
        )
    )


def compute_hourly_backlog(
    ledger: DataFrame, log: DataFrame, first_hour: str | datetime, n_hours: int
) -> DataFrame:
    """Compute ``n_hours`` consecutive backlog snapshots per client and topic, taken on the hour.

    A message is pending for a contiguous range of snapshots: from the first after its timestamp until the first
    at which the client's processed offset reaches it. Messages are aggregated per range, and only the totals
    are exploded into snapshots.
    """
    first_hour_no = hour_number(first_hour)

    def next_snapshot_index(ts_col: str):
        return F.least(
            F.greatest(interval_no(ts_col, HOUR) + (1 - first_hour_no), F.lit(0)),
            F.lit(n_hours),
        ).alias("since")

    processed_entries = ledger.filter("kind = 'processed'")
    offset_at_snapshot = "array_max(filter(writes, w -> w.since <= mark).position)"
    snapshot_offsets = (
        processed_entries.groupBy(*READER_KEY, next_snapshot_index("committed_at"))
        .agg(F.expr("max(msg_offset) AS position"))
        .groupBy(READER_KEY)
        .agg(F.expr("collect_list(struct(since, position)) AS writes"))
        .selectExpr(
            *READER_KEY,
            f"transform(sequence(0, {n_hours - 1:d}), mark -> {offset_at_snapshot}) AS positions",
        )
        .withColumn("positions", F.array_compact("positions"))
    )
    # Processed offsets never decrease, so binary search can count the snapshots before a message is processed.
    search_steps = ", ".join(
        str(2**power) for power in reversed(range(n_hours.bit_length()))
    )
    n_below = f"aggregate(array({search_steps}), 0, (n, step) -> if(get(positions, n + step - 1) < msg_offset, n + step, n))"
    n_unprocessed_snapshots = F.expr(f"{n_hours:d} - size(positions) + {n_below}")
    pending = (
        log.filter("ts IS NOT NULL")
        .select(*MESSAGE_ID_COLUMNS, payload_bytes(), next_snapshot_index("ts"))
        .distinct()
        .transform(lookup_join, snapshot_offsets, PARTITION_KEY, offset_block_id())
        .groupBy(*READER_KEY, "since", n_unprocessed_snapshots.alias("until"))
        .agg(
            F.expr("count(*) AS n_pending"),
            F.expr("sum(payload_bytes) AS pending_bytes"),
        )
        .selectExpr(
            "* EXCEPT (since, until)",
            "explode(if(since < until, sequence(since, until - 1), NULL)) AS mark",
        )
    )
    snapshots = (
        processed_entries.select("client_id", "topic")
        .distinct()
        .withColumn("mark", explode_hours(0, n_hours))
    )
    return (
        pending.unionByName(snapshots, allowMissingColumns=True)
        .groupBy(
            "client_id",
            "topic",
            hour_start(f"(mark + {first_hour_no})").alias("mark_ts"),
        )
        .agg(
            F.expr("coalesce(sum(n_pending), 0) AS n_pending"),
            F.expr("coalesce(sum(pending_bytes), 0) AS pending_bytes"),
            F.expr("count(DISTINCT partition_id) AS n_lagging"),
        )
    )


def compute_processing_latency(log: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute the latency from message creation to processing, per client, topic and hour.

    A message is processed by the earliest ``processed`` commit at or above its offset. Messages and commits are
    sorted together by descending offset, so that commit time is a running minimum.
    """
    processed_entries = ledger.filter("kind = 'processed'")
    commits = processed_entries.groupBy(*READER_KEY, "msg_offset").agg(
        F.expr("min(committed_at) AS committed_at"), F.expr("true AS is_write")
    )
    messages = (
        log.filter("ts IS NOT NULL")
        .selectExpr(*MESSAGE_ID_COLUMNS, "ts", "false AS is_write")
        .distinct()
        .transform(
            lookup_join,
            processed_entries.select(READER_KEY).distinct(),
            PARTITION_KEY,
            offset_block_id(),
        )
    )
    rows_with_commit_time = with_preceding_aggregates(
        messages.unionByName(commits, allowMissingColumns=True),
        READER_KEY,
        ["msg_offset", "is_write"],
        make_offset_block_assigner(),
        {"covered_at": ("min", "committed_at")},
        descending=True,
    )
    return (
        rows_with_commit_time.filter("NOT is_write")
        .withColumn(
            "seconds", F.expr("(unix_micros(covered_at) - unix_micros(ts)) / 1e6")
        )
        .groupBy("client_id", "topic", interval_start("ts", HOUR).alias("hour_start"))
        .agg(
            F.expr("count(*) AS n_messages"),
            F.expr("count(seconds) AS n_covered"),
            F.expr("avg(seconds) AS mean_seconds"),
            F.expr("max(seconds) AS max_seconds"),
        )
    )


def compute_hourly_readiness(
    messages: DataFrame, ledger: DataFrame, client_id: str
) -> DataFrame:
    """Report whether the client has processed all messages per route and hour, counting pending messages and blocking partitions."""
    return (
        lookup_join(
            messages,
            filter_by_client(get_processed_offsets(ledger), client_id),
            PARTITION_KEY,
            offset_block_id(),
            "left",
        )
        .groupBy("route", hour_label(), *PARTITION_KEY)
        .agg(
            F.expr("count(*) AS n_messages"),
            F.expr(f"count_if({_IS_PENDING}) AS pending"),
        )
        .groupBy("route", "hour_label")
        .agg(
            F.expr("sum(n_messages) AS n_messages"),
            F.expr("sum(pending) AS n_pending"),
            F.expr("count_if(pending > 0) AS n_blocking"),
            F.expr("sum(pending) = 0 AS is_ready"),
        )
    )


def with_trim_decision(log: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add the partition's ``slowest_client`` and ``safe_offset``, and flag rows below that offset as ``is_removed``.

    A client with no processed offset blocks trimming for the whole partition. The message at the safe offset is
    retained because a rewinding reader starts there.
    """
    slowest_clients = (
        get_stored_offsets(ledger)
        .groupBy(PARTITION_KEY)
        .agg(F.expr("min(struct(processed_offset, client_id)) AS slowest"))
        .selectExpr(
            *PARTITION_KEY,
            "slowest.client_id AS slowest_client",
            "slowest.processed_offset AS safe_offset",
        )
    )
    return lookup_join(
        log, slowest_clients, PARTITION_KEY, offset_block_id(), "left"
    ).selectExpr("*", "coalesce(msg_offset < safe_offset, false) AS is_removed")


def summarize_trim_decisions(trim_decisions: DataFrame) -> DataFrame:
    """Summarize removed and retained messages per partition from the output of ``with_trim_decision``."""
    return (
        trim_decisions.select(
            *MESSAGE_ID_COLUMNS,
            "slowest_client",
            "safe_offset",
            "is_removed",
            payload_bytes(),
        )
        .distinct()
        .groupBy(*PARTITION_KEY, "slowest_client", "safe_offset")
        .agg(
            F.expr("count_if(is_removed) AS n_removed"),
            F.expr("sum(if(is_removed, payload_bytes, 0)) AS bytes_removed"),
            F.expr("count_if(NOT is_removed) AS n_kept"),
        )
    )
