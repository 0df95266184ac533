"""The offset ledger: the history of every client's ``received`` and ``processed`` offsets.

Offsets are inclusive. Received offsets are last-write-wins, so a reader can be rewound. Processed offsets
resolve to the maximum, so processing progress is never lost.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import to_utc
from millrace.model import PARTITION_KEY, READER_KEY
from millrace.plans.catch_up import forward_threshold_join
from millrace.plans.offset_sets import with_message_counts_below
from millrace.plans.ordered import make_range_block_assigner, with_preceding_aggregates
from millrace.session import checkpoint

SEQUENCE_KEYS = ["client_id", "kind", *PARTITION_KEY]
IS_OFFSET_KIND = "kind IN ('received', 'processed')"

_RECEIVED_ORDER = "if(kind = 'received', entry_id, NULL)"
_RECEIVED_OFFSET_SQL = f"max_by(msg_offset, {_RECEIVED_ORDER}) AS received_offset"
_PROCESSED_OFFSET_SQL = (
    "max(if(kind = 'processed', msg_offset, NULL)) AS processed_offset"
)


def get_stored_offsets(ledger: DataFrame) -> DataFrame:
    """Return ``received_offset`` and ``processed_offset`` per client and partition; each is null if never committed."""
    return ledger.groupBy(READER_KEY).agg(
        F.expr(_RECEIVED_OFFSET_SQL), F.expr(_PROCESSED_OFFSET_SQL)
    )


def get_processed_offsets(ledger: DataFrame) -> DataFrame:
    """Return ``processed_offset`` for each client and partition that has one."""
    return get_stored_offsets(ledger.filter("kind = 'processed'")).drop(
        "received_offset"
    )


def filter_by_client(df: DataFrame, client_id: str) -> DataFrame:
    """Filter to one client's rows and drop the ``client_id`` column."""
    return df.filter(F.col("client_id") == client_id).drop("client_id")


def current_entries(ledger: DataFrame) -> DataFrame:
    """Return the entry with the current offset for each client, kind and partition."""
    sort_key = F.expr("struct(if(kind = 'processed', msg_offset, 0L), entry_id)")
    return (
        ledger.groupBy(SEQUENCE_KEYS)
        .agg(F.max_by(F.struct(*ledger.columns), sort_key).alias("entry"))
        .select("entry.*")
    )


def summarize_offsets(ledger: DataFrame) -> DataFrame:
    """Summarize received and processed offsets, their commit times and their difference, per client and partition."""
    entries = (
        ledger.filter(IS_OFFSET_KIND)
        .select("entry_id", *SEQUENCE_KEYS, "msg_offset", "committed_at")
        .distinct()
    )
    processed_order = (
        "if(kind = 'processed', struct(msg_offset, -unix_micros(committed_at)), NULL)"
    )
    return (
        entries.groupBy(READER_KEY)
        .agg(
            F.expr(_RECEIVED_OFFSET_SQL),
            F.expr(f"max_by(committed_at, {_RECEIVED_ORDER}) AS received_at"),
            F.expr(_PROCESSED_OFFSET_SQL),
            F.expr(f"max_by(committed_at, {processed_order}) AS processed_at"),
            F.expr("count(*) AS n_entries"),
        )
        .selectExpr(
            "* EXCEPT (n_entries)",
            "received_offset - processed_offset AS in_flight",
            "n_entries",
        )
    )


def compact_entries(ledger: DataFrame, cutoff: str | datetime) -> DataFrame:
    """Keep all entries committed at or after ``cutoff``, plus the older entries that were current at that time."""
    is_recent = F.col("committed_at") >= to_utc(cutoff)
    return (
        ledger.filter(is_recent)
        .distinct()
        .unionByName(current_entries(ledger.filter(~is_recent)))
    )


def find_rewinds(ledger: DataFrame, log: DataFrame) -> DataFrame:
    """Find entries with a lower offset than the previous entry.

    Each row includes the number of messages subject to replay and the first later entry to reach the previous offset.
    """
    entries = ledger.select(
        "entry_id", *SEQUENCE_KEYS, "msg_offset", "committed_at"
    ).distinct()
    assign_blocks = make_range_block_assigner(ledger, [*SEQUENCE_KEYS, "entry_id"])
    rewinds = checkpoint(
        with_preceding_aggregates(
            entries,
            SEQUENCE_KEYS,
            ["entry_id"],
            assign_blocks,
            {"previous": ("max", "struct(entry_id, msg_offset)")},
        )
        .filter("msg_offset < previous.msg_offset")
        .selectExpr(
            "entry_id",
            *SEQUENCE_KEYS,
            "msg_offset",
            "previous.msg_offset AS previous_offset",
        )
    )
    recoveries = forward_threshold_join(
        rewinds,
        entries,
        SEQUENCE_KEYS,
        ["entry_id"],
        assign_blocks,
        wanted="previous_offset",
        reached="msg_offset",
        answer=F.struct("entry_id", "committed_at"),
    ).selectExpr(
        "entry_id",
        "answer.entry_id AS recovered_entry_id",
        "answer.committed_at AS recovered_at",
    )
    rewinds_with_counts = with_message_counts_below(
        rewinds, log, n_kept="msg_offset + 1", n_passed="previous_offset + 1"
    )
    return rewinds_with_counts.selectExpr(
        *rewinds.columns, "n_passed - n_kept AS n_exposed"
    ).join(recoveries, "entry_id")


def match_confirmations(entries: DataFrame, timeout_seconds: int) -> DataFrame:
    """Match each received entry to the first subsequent processed entry at or above its offset.

    ``confirmed_at`` is the commit time of the match, or null if there is none within the timeout.
    ``entries`` must be deduplicated and cheap to scan multiple times.
    """
    order_cols = ["committed_at", "is_processed", "entry_id"]
    entries = entries.selectExpr("*", "kind = 'processed' AS is_processed")
    matched = forward_threshold_join(
        entries.filter("kind = 'received'"),
        entries.filter("is_processed"),
        READER_KEY,
        order_cols,
        make_range_block_assigner(entries, [*READER_KEY, *order_cols]),
        wanted="msg_offset",
        reached="msg_offset",
        answer=F.col("committed_at"),
    )
    within_timeout = f"unix_micros(answer) - unix_micros(committed_at) <= {timeout_seconds * 1_000_000:d}L"
    confirmed_at = f"if({within_timeout}, answer, NULL) AS confirmed_at"
    return matched.selectExpr(
        "entry_id", *READER_KEY, "msg_offset", "committed_at", confirmed_at
    )
