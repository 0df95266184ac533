"""Streaming metrics. Each batch is reduced to partial aggregates, which are merged into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.records import key_hex, payload_bytes
from millrace.functions.times import MINUTE, hour_label, interval_no, interval_start
from millrace.model import (
    BATCH_SECONDS,
    EVENT_TOPICS,
    MESSAGE_ID_COLUMNS,
    PARTITION_KEY,
    READER_KEY,
    Names,
)
from millrace.operators.envelopes import decode
from millrace.operators.fetches import filter_fetches_with_deliveries, count_deliveries
from millrace.operators.routing import filter_routed_rows
from millrace.operators.subscriptions import select_partitions, join_readers
from millrace.plans.ordered import make_offset_block_assigner, with_preceding_aggregates
from millrace.sinks.seen import SEEN_FETCHES, SEEN_MESSAGES
from millrace.sinks.store import Store, Table, merge_by
from millrace.sources.tables import LIVE, Pace
from millrace.streaming.runner import maintain_tables

PREVIEW_LINES = 10
SESSION_GAP_SECONDS = 5 * MINUTE

_LINE_NO_SQL = f"row_number() OVER (PARTITION BY batch_start ORDER BY {', '.join(MESSAGE_ID_COLUMNS)}) AS line_no"
_VOLUME_AGGREGATES = {
    "n_messages": "sum",
    "payload_bytes": "sum",
    "n_null": "sum",
    "n_corrupt": "sum",
}
_SPAN_AGGREGATES = {
    "span_start": "min",
    "span_end": "max",
    "n_messages": "sum",
    "min_offset": "min",
    "max_offset": "max",
}


def _limit_preview_lines(lines: DataFrame) -> DataFrame:
    """Keep the first ``PREVIEW_LINES`` distinct lines per batch, plus one to detect truncation."""
    return (
        lines.distinct()
        .selectExpr("*", _LINE_NO_SQL)
        .filter(f"line_no <= {PREVIEW_LINES + 1}")
        .drop("line_no")
    )


PARTITION_TOTALS = Table(
    "partition_totals",
    "topic string, partition_id bigint, n_messages bigint, n_keyed bigint, payload_bytes bigint, "
    "first_offset bigint, last_offset bigint",
    merge_by(
        PARTITION_KEY,
        n_messages="sum",
        n_keyed="sum",
        payload_bytes="sum",
        first_offset="min",
        last_offset="max",
    ),
)
ARRIVALS = Table(
    "arrivals",
    "client_id string, topic string, partition_id bigint, n_records bigint, payload_bytes bigint, max_offset bigint",
    merge_by(READER_KEY, n_records="sum", payload_bytes="sum", max_offset="max"),
)
PREVIEWS = Table(
    "previews",
    "batch_start timestamp, topic string, partition_id bigint, msg_offset bigint, key_hex string, payload_bytes bigint",
    _limit_preview_lines,
)
FETCH_BATCHES = Table(
    "fetch_batches",
    "batch_start timestamp, client_id string, topic string, partition_id bigint, n_fetches bigint, n_records bigint",
    merge_by(["batch_start", *READER_KEY], n_fetches="sum", n_records="sum"),
)
EVENT_COUNTS = Table(
    "event_counts",
    "route string, hour_label string, event_type string, n_events bigint, n_envelopes bigint",
    merge_by(["route", "hour_label", "event_type"], n_events="sum", n_envelopes="sum"),
)
MINUTES = Table(
    "minutes",
    "topic string, minute timestamp, n_messages bigint, payload_bytes bigint, n_null bigint, n_corrupt bigint",
    merge_by(["topic", "minute"], **_VOLUME_AGGREGATES),
)
ACTIVE_SLOTS = Table(
    "active_slots",
    "topic string, partition_id bigint, slot bigint, span_start timestamp, span_end timestamp, n_messages bigint, "
    "min_offset bigint, max_offset bigint",
    merge_by([*PARTITION_KEY, "slot"], **_SPAN_AGGREGATES),
)


def track_partition_totals(
    log: DataFrame, store: Store, trigger: Pace = LIVE
) -> StreamingQuery:
    """Track message counts, bytes and offset range per partition in ``PARTITION_TOTALS``."""

    def compute_updates(messages: DataFrame) -> dict[Table, DataFrame]:
        totals = messages.selectExpr(
            "*",
            "1L AS n_messages",
            "msg_offset AS first_offset",
            "msg_offset AS last_offset",
        )
        return {PARTITION_TOTALS: totals}

    projected_df = log.select(
        *MESSAGE_ID_COLUMNS,
        F.expr("int(msg_key IS NOT NULL) AS n_keyed"),
        payload_bytes(),
    )
    return maintain_tables(
        projected_df, store, trigger, compute_updates, once=SEEN_MESSAGES
    )


def get_client_arrivals(log: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Fan out each message to every matching entry in each client's topic list, keeping duplicates. Reads the log once."""
    explode_listings = "explode(sequence(1, times_listed)) AS listing_no"
    return join_readers(log, subscriptions).selectExpr(
        "client_id", *log.columns, explode_listings
    )


def track_arrivals(
    log: DataFrame, subscriptions: DataFrame, store: Store, trigger: Pace = LIVE
) -> StreamingQuery:
    """Track the volume received per client and partition in ``ARRIVALS``, including duplicates."""

    def compute_updates(batch_df: DataFrame) -> dict[Table, DataFrame]:
        aggregate_by_partition = merge_by(
            PARTITION_KEY, n_records="sum", payload_bytes="sum", max_offset="max"
        )
        return {
            ARRIVALS: get_client_arrivals(
                aggregate_by_partition(batch_df), subscriptions
            )
        }

    projected_df = log.select(
        *PARTITION_KEY,
        F.expr("1L AS n_records"),
        payload_bytes(),
        F.expr("msg_offset AS max_offset"),
    )
    return maintain_tables(projected_df, store, trigger, compute_updates)


def track_previews(
    log: DataFrame, store: Store, trigger: Pace = LIVE
) -> StreamingQuery:
    """Print the first rows of each batch, and store the first rows of each ``ts`` interval in ``PREVIEWS``."""

    def preview_batch(batch_df: DataFrame) -> dict[Table, DataFrame]:
        batch_df.drop("batch_start").distinct().orderBy(MESSAGE_ID_COLUMNS).show(
            PREVIEW_LINES, truncate=False
        )
        return {PREVIEWS: batch_df.filter("batch_start IS NOT NULL")}

    lines = log.select(
        interval_start("ts", BATCH_SECONDS).alias("batch_start"),
        *MESSAGE_ID_COLUMNS,
        key_hex(),
        payload_bytes(),
    )
    return maintain_tables(lines, store, trigger, preview_batch)


def read_preview_lines(store: Store) -> DataFrame:
    """Return the numbered lines of each interval in ``PREVIEWS``, with ``has_more`` set if the preview is truncated."""
    has_more = f"count(*) OVER (PARTITION BY batch_start) > {PREVIEW_LINES} AS has_more"
    lines = store.read(PREVIEWS).selectExpr(
        "batch_start", _LINE_NO_SQL, "* EXCEPT (batch_start)", has_more
    )
    return lines.filter(f"line_no <= {PREVIEW_LINES}")


def track_fetch_batches(
    fetches: DataFrame, store: Store, trigger: Pace = LIVE
) -> StreamingQuery:
    """Track fetch and record counts per reader and arrival interval in ``FETCH_BATCHES``. Idle batches write nothing."""
    arrivals = filter_fetches_with_deliveries(fetches).select(
        "fetch_id",
        interval_start("fetched_at", BATCH_SECONDS).alias("batch_start"),
        *READER_KEY,
        F.expr("1L AS n_fetches"),
        count_deliveries().alias("n_records"),
    )
    return maintain_tables(
        arrivals, store, trigger, lambda df: {FETCH_BATCHES: df}, once=SEEN_FETCHES
    )


def summarize_client_batches(store: Store) -> DataFrame:
    """Sum ``FETCH_BATCHES`` across partitions for each client and interval."""
    aggregate_by_client = merge_by(
        ["client_id", "batch_start"],
        n_fetches="sum",
        n_partitions="sum",
        n_records="sum",
    )
    return aggregate_by_client(
        store.read(FETCH_BATCHES).withColumn("n_partitions", F.lit(1))
    )


def track_event_counts(
    log: DataFrame, store: Store, trigger: Pace = LIVE, topics: Names = EVENT_TOPICS
) -> StreamingQuery:
    """Track event and envelope counts per route, hour and inner event type in ``EVENT_COUNTS``."""

    def compute_updates(messages: DataFrame) -> dict[Table, DataFrame]:
        counts = (
            filter_routed_rows(messages, topics, with_events=True)
            .select(
                "route", hour_label(), F.expr("sort_array(events.event_type) AS types")
            )
            .selectExpr("*", "posexplode(types) AS (place, event_type)")
            .selectExpr(
                "*",
                "1L AS n_events",
                "int(NOT event_type <=> get(types, place - 1)) AS n_envelopes",
            )
        )
        return {EVENT_COUNTS: counts}

    subscribed_df = select_partitions(log, topics).select(
        *MESSAGE_ID_COLUMNS, "ts", "payload"
    )
    return maintain_tables(
        subscribed_df, store, trigger, compute_updates, once=SEEN_MESSAGES
    )


def track_throughput(
    log: DataFrame, store: Store, trigger: Pace = LIVE
) -> StreamingQuery:
    """Track message volume and null and corrupt payload counts per topic and minute in ``MINUTES``."""
    volumes = decode(log.filter("ts IS NOT NULL"), with_events=False).select(
        *MESSAGE_ID_COLUMNS,
        interval_start("ts", MINUTE).alias("minute"),
        F.expr("1L AS n_messages"),
        payload_bytes(),
        F.expr("int(status = 'null_payload') AS n_null"),
        F.expr("int(status = 'corrupt') AS n_corrupt"),
    )
    return maintain_tables(
        volumes, store, trigger, lambda df: {MINUTES: df}, once=SEEN_MESSAGES
    )


def compute_sliding_throughput(store: Store, window_minutes: int = 5) -> DataFrame:
    """Sum ``MINUTES`` over a window with a one-minute slide. Pre-aggregation avoids replicating each message per window."""
    windows = store.read(MINUTES).withColumn(
        "window", F.window("minute", f"{window_minutes:d} minutes", "1 minute")
    )
    totals = merge_by(["topic", "window_start"], **_VOLUME_AGGREGATES)(
        windows.withColumn("window_start", F.col("window.start"))
    )
    return totals.selectExpr("*", "n_corrupt / n_messages AS corrupt_share")


def track_activity(
    log: DataFrame, store: Store, trigger: Pace = LIVE
) -> StreamingQuery:
    """Track traffic per partition and time slot in ``ACTIVE_SLOTS``. Slots are too short to contain a session gap."""

    def compute_updates(messages: DataFrame) -> dict[Table, DataFrame]:
        bound_exprs = [
            "ts AS span_start",
            "ts AS span_end",
            "msg_offset AS min_offset",
            "msg_offset AS max_offset",
        ]
        slots = messages.withColumn("slot", interval_no("ts", SESSION_GAP_SECONDS))
        return {ACTIVE_SLOTS: slots.selectExpr("*", "1L AS n_messages", *bound_exprs)}

    return maintain_tables(
        log.filter("ts IS NOT NULL").select(*MESSAGE_ID_COLUMNS, "ts"),
        store,
        trigger,
        compute_updates,
        once=SEEN_MESSAGES,
    )


def sessionize_activity(store: Store) -> DataFrame:
    """Merge ``ACTIVE_SLOTS`` into sessions, starting a new one after any gap longer than ``SESSION_GAP_SECONDS``."""

    def with_preceding_max(slots: DataFrame, name: str, expr: str) -> DataFrame:
        return with_preceding_aggregates(
            slots,
            PARTITION_KEY,
            ["slot"],
            make_offset_block_assigner("slot"),
            {name: ("max", expr)},
        )

    is_new_session = f"coalesce(unix_micros(span_start) - unix_micros(last_end) > {SESSION_GAP_SECONDS * 1_000_000}, true)"
    slots = with_preceding_max(store.read(ACTIVE_SLOTS), "last_end", "span_end")
    slots = with_preceding_max(slots, "opened", f"if({is_new_session}, slot, NULL)")
    return ACTIVE_SLOTS.merge(
        slots.withColumn("slot", F.expr(f"if({is_new_session}, slot, opened)"))
    ).drop("slot")
