"""Input table schemas, key columns and default settings."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

# Topic or route names, as a sequence or a comma-separated string.
Names = str | Sequence[str]

PARTITION_KEY = ["topic", "partition_id"]
MESSAGE_ID_COLUMNS = [*PARTITION_KEY, "msg_offset"]
READER_KEY = ["client_id", *PARTITION_KEY]
BROKER_COLUMNS = ["broker_host", "broker_port"]

# Topics archived by default. These are also the route names for envelopes.
EVENT_TOPICS = (
    "view-event",
    "banner-event",
    "search-event",
    "basket-event",
    "purchase-event",
)
ARCHIVER_CLIENT_ID = "archiver"
ARCHIVE_ROOT = "/archive"
BATCH_SECONDS = 20
FETCH_SIZE_BYTES = 800_000

EVENTS_TYPE = "array<struct<event_type: string, msg: string>>"

SCHEMAS = {
    "message_log": (
        "topic string, partition_id bigint, msg_offset bigint, msg_key binary, payload binary, "
        "ts timestamp, broker_host string, broker_port int"
    ),
    "subscriptions": (
        "client_id string, topics string, partition_count int, base_path string, state_hosts string, "
        "brokers string, broker_port int, fetch_size_bytes int"
    ),
    "fetch_responses": (
        "fetch_id bigint, client_id string, topic string, partition_id bigint, read_offset bigint, "
        "msg_offsets array<bigint>, error_code int, broker_host string, broker_port int, fetched_at timestamp"
    ),
    "offset_ledger": (
        "entry_id bigint, client_id string, kind string, topic string, partition_id bigint, "
        "msg_offset bigint, broker_host string, broker_port int, committed_at timestamp"
    ),
    "offset_docs": "write_id bigint, node_path string, doc string, written_at timestamp",
    "batch_records": (
        "folder_path string, client_id string, topic string, partition_id bigint, msg_offset bigint, "
        "broker_host string, broker_port int, batch_time timestamp"
    ),
    "archive_files": "file_path string, is_dir boolean, size_bytes bigint, modified_at timestamp",
    "archive_rows": f"file_path string, row_no bigint, event_type string, event_list {EVENTS_TYPE}",
    "events": "event_id bigint, user_id bigint, event_type string, props string",
}


class Subscription(NamedTuple):
    """A consumer's settings, matching a row of ``subscriptions``. List values are comma-separated strings."""

    client_id: str
    topics: str | None
    partition_count: int | None = None
    base_path: str | None = None
    state_hosts: str | None = None
    brokers: str | None = None
    broker_port: int | None = 9092
    fetch_size_bytes: int | None = FETCH_SIZE_BYTES


def topic_names(topics: Names | None) -> list[str]:
    """Parse ``topics`` into distinct, non-empty names without trimming them. Raise ValueError if there are none."""
    entries = topics.split(",") if isinstance(topics, str) else topics or ()
    names = list(dict.fromkeys(filter(None, entries)))
    if not names:
        raise ValueError(f"the topic list names no topic: {topics!r}")
    return names


def check_partition_count(partition_count: int | None) -> None:
    if partition_count is not None and partition_count < 1:
        raise ValueError(f"partition_count must be at least 1, got {partition_count}")


def check_choice(setting: str, value: str, choices: Sequence[str]) -> None:
    if value not in choices:
        raise ValueError(
            f"{setting} must be one of {', '.join(choices)}, got {value!r}"
        )
