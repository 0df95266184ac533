"""Compute the offsets that readers resume from and handle out-of-range offsets.

There are two resume rules. ``next`` starts just after the processed offset, so no message is replayed or skipped.
``rewind`` starts *at* the lower of the two stored offsets, or at the earliest offset if nothing was received;
it replays at least one message per partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.model import PARTITION_KEY, READER_KEY, check_choice
from millrace.operators.ledger import get_stored_offsets
from millrace.operators.log import get_partition_ranges
from millrace.operators.subscriptions import join_readers
from millrace.plans.lookup import broadcast_if_small
from millrace.plans.offset_sets import bit_mask_sql, word_of

START_SALT_BUCKETS = 128

RESUME_RULES = {
    "next": "coalesce(processed_offset + 1, earliest_offset)",
    "rewind": "if(received_offset IS NULL, earliest_offset, least(received_offset, processed_offset))",
}
OUT_OF_RANGE_RULES = {
    "fail": "raise_error(format_string('offset %d is outside %s, partition %d', wanted_offset, topic, partition_id))",
    "earliest": "earliest_offset",
    "latest": "log_end",
}

_RANGE_STATUS_SQL = """CASE WHEN log_end IS NULL THEN 'no_log' WHEN wanted_offset < earliest_offset THEN 'below'
    WHEN wanted_offset > log_end THEN 'above' ELSE 'in_range' END"""


def with_start_offset(
    readers: DataFrame, resume: str = "next", on_out_of_range: str = "fail"
) -> DataFrame:
    """Add ``wanted_offset``, its ``status`` and ``start_offset`` to rows with stored offsets and a log range."""
    check_choice("resume", resume, list(RESUME_RULES))
    check_choice("on_out_of_range", on_out_of_range, list(OUT_OF_RANGE_RULES))
    start_offset_sql = f"if(status IN ('below', 'above'), {OUT_OF_RANGE_RULES[on_out_of_range]}, wanted_offset)"
    return (
        readers.selectExpr("*", f"{RESUME_RULES[resume]} AS wanted_offset")
        .selectExpr("*", f"{_RANGE_STATUS_SQL} AS status")
        .selectExpr("*", f"{start_offset_sql} AS start_offset")
    )


def compute_resume_points(
    subscriptions: DataFrame, ledger: DataFrame, log: DataFrame
) -> DataFrame:
    """Compute each reader's resume offset under both rules, without validating it against the log range."""
    readers = join_readers(get_partition_ranges(log), subscriptions).join(
        get_stored_offsets(ledger), READER_KEY, "left"
    )
    return readers.selectExpr(
        *READER_KEY,
        "earliest_offset",
        "received_offset",
        "processed_offset",
        """CASE WHEN received_offset IS NULL THEN 'earliest' WHEN processed_offset < received_offset THEN 'processed'
            ELSE 'received' END AS basis""",
        f"{RESUME_RULES['rewind']} AS start_offset",
        f"{RESUME_RULES['next']} AS next_offset",
    )


def compute_log_end_resets(ledger: DataFrame, log: DataFrame) -> DataFrame:
    """Apply ``rewind`` with a ``latest`` reset to each stored position and count the retained messages skipped."""
    ranges = (
        log.groupBy(*PARTITION_KEY, F.expr(word_of()))
        .agg(
            F.expr("min(msg_offset) AS low"),
            F.expr("max(msg_offset) AS high"),
            F.expr(f"bit_or({bit_mask_sql()}) AS bits"),
        )
        .groupBy(PARTITION_KEY)
        .agg(
            F.expr("min(low) AS earliest_offset"),
            F.expr("max(high) + 1 AS log_end"),
            F.expr("sum(bit_count(bits)) AS n_messages"),
        )
    )
    readers = (
        get_stored_offsets(ledger)
        .filter("received_offset IS NOT NULL")
        .join(ranges, PARTITION_KEY, "left")
    )
    return with_start_offset(readers, "rewind", "latest").selectExpr(
        *READER_KEY,
        "wanted_offset",
        "earliest_offset",
        "log_end",
        "status",
        "start_offset",
        "if(status = 'below', n_messages, 0L) AS n_skipped",
    )


def build_start_offset_filter(
    start_offsets: DataFrame, keys: list[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a batch or streaming transform that joins ``start_offsets`` and keeps rows at or above ``start_offset``.

    A partition without a start offset is new and is read in full. If ``start_offsets`` is too large to broadcast,
    a salted join is used.
    """
    broadcast_offsets = broadcast_if_small(start_offsets)

    def filter_by_start_offset(df: DataFrame) -> DataFrame:
        if broadcast_offsets is start_offsets:
            salted = df.withColumn(
                "_salt", F.expr(f"pmod({word_of()}, {START_SALT_BUCKETS})")
            )
            replicated = start_offsets.selectExpr(
                "*", f"explode(sequence(0L, {START_SALT_BUCKETS - 1}L)) AS _salt"
            )
            joined = salted.join(replicated, [*keys, "_salt"], "left").drop("_salt")
        else:
            joined = df.join(broadcast_offsets, keys, "left")
        return joined.filter("start_offset IS NULL OR msg_offset >= start_offset")

    return filter_by_start_offset
