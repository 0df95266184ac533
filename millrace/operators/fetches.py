"""Analyze broker fetch responses: deliveries, errors and latencies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.records import ascii_lower
from millrace.model import BROKER_COLUMNS, MESSAGE_ID_COLUMNS, PARTITION_KEY, READER_KEY
from millrace.plans.lookup import lookup_join
from millrace.plans.offset_sets import (
    bit_mask_sql,
    mask_below_sql,
    min_bitmap_offset,
    build_offset_bitmap,
    word_of,
)
from millrace.plans.ordered import (
    offset_block_id,
    make_range_block_assigner,
    with_preceding_aggregates,
)
from millrace.session import checkpoint

OFFSET_OUT_OF_RANGE = 1
MAX_CONSECUTIVE_ERRORS = 5


def filter_fetches_with_deliveries(fetches: DataFrame) -> DataFrame:
    """Return successful fetches with at least one message at or above the requested offset."""
    return fetches.filter("error_code = 0 AND array_max(msg_offsets) >= read_offset")


def get_max_fetch_offsets(fetches: DataFrame) -> DataFrame:
    """Return the highest offset, as ``msg_offset``, and the broker of each fetch with deliveries. Supports streaming."""
    return filter_fetches_with_deliveries(fetches).selectExpr(
        "fetch_id", *READER_KEY, "array_max(msg_offsets) AS msg_offset", *BROKER_COLUMNS
    )


def explode_deliveries(fetches: DataFrame) -> DataFrame:
    """Explode fetch responses into one row per delivered message, dropping stale offsets.

    An offset is kept if it is at or above the read offset and above all preceding offsets in the response.
    Brokers send whole compressed message sets, which can start before the requested offset. The window
    covers one response and reuses the deduplication shuffle.
    """
    fetched_offsets = (
        filter_fetches_with_deliveries(fetches)
        .dropDuplicates(["fetch_id"])
        .selectExpr("*", "array_max(msg_offsets) AS max_received_offset")
        .selectExpr(
            "* EXCEPT (msg_offsets)",
            "posexplode(msg_offsets) AS (element_no, msg_offset)",
        )
        .filter("msg_offset >= read_offset")
    )
    max_preceding_offset = """max(msg_offset) OVER (
        PARTITION BY fetch_id ORDER BY element_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return (
        fetched_offsets.withColumn("passed", F.expr(max_preceding_offset))
        .filter("passed IS NULL OR msg_offset > passed")
        .drop("passed")
    )


def count_deliveries() -> Column:
    """Count the rows that ``explode_deliveries`` would return for a fetch, without exploding it."""
    return F.expr("""aggregate(
            msg_offsets,
            struct(bigint(NULL) AS passed, 0L AS n),
            (seen, x) -> CASE WHEN x >= read_offset AND (seen.n = 0 OR x > seen.passed)
                THEN struct(x AS passed, seen.n + 1 AS n) ELSE seen END,
            seen -> seen.n)""")


def audit_deliveries(fetches: DataFrame, log: DataFrame) -> DataFrame:
    """Summarize each reader's deliveries, redeliveries and skipped messages that are still retained in the log."""
    delivery_bitmaps = checkpoint(
        explode_deliveries(fetches)
        .groupBy(*READER_KEY, "msg_offset")
        .count()
        .groupBy(*READER_KEY, F.expr(f"{word_of()} AS word"))
        .agg(
            F.expr(f"bit_or({bit_mask_sql()}) AS got"),
            F.expr("sum(count) AS n_deliveries"),
            F.expr("count_if(count > 1) AS n_redelivered"),
            F.expr("min(msg_offset) AS first_offset"),
            F.expr("max(msg_offset) AS last_offset"),
        )
    )
    totals = delivery_bitmaps.groupBy(READER_KEY).agg(
        F.expr("sum(n_deliveries) AS n_deliveries"),
        F.expr("sum(bit_count(got)) AS n_offsets"),
        F.expr("sum(n_redelivered) AS n_redelivered"),
        F.expr("min(first_offset) AS first_offset"),
        F.expr("max(last_offset) AS last_offset"),
    )
    range_mask = (
        f"({mask_below_sql('last_offset')}) & ~({mask_below_sql('first_offset')})"
    )
    skipped = (
        build_offset_bitmap(log)
        .transform(
            lookup_join,
            totals.select(*READER_KEY, "first_offset", "last_offset"),
            PARTITION_KEY,
            offset_block_id("word"),
        )
        .selectExpr(*READER_KEY, "word", f"bits & {range_mask} AS due")
        .filter("due <> 0")
        .join(
            delivery_bitmaps.select(*READER_KEY, "word", "got"),
            [*READER_KEY, "word"],
            "left",
        )
        .selectExpr(*READER_KEY, "word", "due & ~coalesce(got, 0L) AS missed")
        .groupBy(READER_KEY)
        .agg(
            F.expr("sum(bit_count(missed)) AS n_skipped"),
            F.min(min_bitmap_offset("missed")).alias("first_skipped"),
        )
    )
    return totals.join(skipped, READER_KEY, "left").fillna({"n_skipped": 0})


def compute_delivery_latencies(fetches: DataFrame, log: DataFrame) -> DataFrame:
    """Compute approximate percentiles of the latency from message creation to first delivery, per client and topic."""
    first_deliveries = (
        explode_deliveries(fetches)
        .groupBy("client_id", *MESSAGE_ID_COLUMNS)
        .agg(F.expr("min(fetched_at) AS fetched_at"))
    )
    creation_times = (
        log.filter("ts IS NOT NULL")
        .groupBy(MESSAGE_ID_COLUMNS)
        .agg(F.expr("min(ts) AS ts"))
    )
    return (
        first_deliveries.join(creation_times, MESSAGE_ID_COLUMNS)
        .groupBy("client_id", "topic")
        .agg(
            F.expr("count(*) AS n_messages"),
            F.expr(
                "percentile_approx(unix_micros(fetched_at) - unix_micros(ts), array(0.5, 0.95, 0.99), 2000) AS us"
            ),
        )
        .selectExpr(
            "client_id",
            "topic",
            "n_messages",
            "us[0] AS p50_us",
            "us[1] AS p95_us",
            "us[2] AS p99_us",
        )
    )


def find_error_streaks(
    fetches: DataFrame, max_errors: int = MAX_CONSECUTIVE_ERRORS
) -> DataFrame:
    """Return one row per reader and run of consecutive failed fetches, grouping errors by the next successful fetch."""
    responses = fetches.select(
        "fetch_id", *READER_KEY, "error_code", "broker_host", "fetched_at"
    )
    fetch_struct = "struct(fetch_id, fetched_at, broker_host)"
    responses_with_recovery = with_preceding_aggregates(
        responses.distinct(),
        READER_KEY,
        ["fetch_id"],
        make_range_block_assigner(responses, [*READER_KEY, "fetch_id"]),
        {"recovery": ("min", f"if(error_code = 0, {fetch_struct}, NULL)")},
        descending=True,
    )
    return (
        responses_with_recovery.filter("error_code <> 0")
        .groupBy(*READER_KEY, "recovery")
        .agg(
            F.expr(f"min({fetch_struct}) AS opening"),
            F.expr("count(*) AS n_errors"),
            F.expr(f"count_if(error_code = {OFFSET_OUT_OF_RANGE}) AS n_out_of_range"),
        )
        .withColumn(
            "failed_over",
            ascii_lower("recovery.broker_host") != ascii_lower("opening.broker_host"),
        )
        .selectExpr(
            "opening.fetch_id AS first_fetch_id",
            *READER_KEY,
            "opening.fetched_at AS started_at",
            "n_errors",
            "n_out_of_range",
            f"n_errors > {max_errors:d} AS is_fatal",
            "recovery.fetched_at AS recovered_at",
            "failed_over",
        )
    )
