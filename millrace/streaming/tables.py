"""Streaming tables of raw log messages: append-only, deduplicated by send, or latest per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.model import PARTITION_KEY, SCHEMAS
from millrace.sinks.seen import SEEN_MESSAGES
from millrace.sinks.store import StepListener, Store, Table, ignore_step
from millrace.sources.tables import LIVE, Pace
from millrace.streaming.runner import maintain_tables


def _deduplicate_sends(sends: DataFrame) -> DataFrame:
    message_columns = [
        name for name in sends.columns if name not in ("last_offset", "n_messages")
    ]
    content_key = F.expr(
        "coalesce(unhex(sha2(payload, 256)), binary(string(msg_offset)))"
    )
    return (
        sends.groupBy(content_key, *PARTITION_KEY, "msg_key", "ts")
        .agg(
            F.min_by(F.struct(*message_columns), "msg_offset").alias("first"),
            F.expr("max(last_offset) AS last_offset"),
            F.expr("sum(n_messages) AS n_messages"),
        )
        .select("first.*", "last_offset", "n_messages")
    )


def _get_latest_per_key(messages: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct(*messages.columns), "msg_offset").alias("latest")
    return messages.groupBy("msg_key", *PARTITION_KEY).agg(latest).select("latest.*")


MESSAGES = Table("messages", SCHEMAS["message_log"])
SENDS = Table(
    "sends",
    f"{SCHEMAS['message_log']}, last_offset bigint, n_messages bigint",
    _deduplicate_sends,
)
LATEST = Table("latest", SCHEMAS["message_log"], _get_latest_per_key)


def ingest_messages(
    log: DataFrame,
    store: Store,
    trigger: Pace = LIVE,
    on_step: StepListener = ignore_step,
) -> StreamingQuery:
    """Append each message to ``MESSAGES`` exactly once, without decoding its payload."""
    return maintain_tables(
        log,
        store,
        trigger,
        lambda messages: {MESSAGES: messages},
        once=SEEN_MESSAGES,
        on_step=on_step,
    )


def track_unique_sends(
    log: DataFrame, store: Store, trigger: Pace = LIVE
) -> StreamingQuery:
    """Deduplicate messages into ``SENDS`` by partition, key, timestamp and payload, keeping the lowest offset.

    Tombstones have no payload to compare, so each counts as a separate send.
    """

    def build_updates(messages: DataFrame) -> dict[Table, DataFrame]:
        return {
            SENDS: messages.selectExpr(
                "*", "msg_offset AS last_offset", "1L AS n_messages"
            )
        }

    return maintain_tables(log, store, trigger, build_updates, once=SEEN_MESSAGES)


def track_latest_per_key(
    log: DataFrame, store: Store, trigger: Pace = LIVE
) -> StreamingQuery:
    """Upsert the highest-offset message for each key and partition into ``LATEST``."""
    return maintain_tables(
        log.filter("msg_key IS NOT NULL"),
        store,
        trigger,
        lambda messages: {LATEST: messages},
    )


def read_live_keys(store: Store) -> DataFrame:
    """Read ``LATEST``, excluding deleted keys. Tombstones stay in storage so older messages cannot restore those keys."""
    return store.read(LATEST).filter("payload IS NOT NULL")
