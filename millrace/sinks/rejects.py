"""Quarantine unarchivable messages with their raw payloads in the archive's dead-letter table, and redrive them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.envelopes import encode_payload
from millrace.functions.records import payload_bytes, total_bytes
from millrace.functions.times import hour_label
from millrace.model import MESSAGE_ID_COLUMNS, SCHEMAS, Names
from millrace.operators.envelopes import decode
from millrace.operators.routing import get_rejected_rows, with_repaired_route
from millrace.session import cached
from millrace.sinks.archive import Archive
from millrace.sinks.seen import ARCHIVED, REJECTED, SEEN_MESSAGES
from millrace.sinks.store import Table, generate_commit_label

REJECTS = Table(
    "rejects", f"{SCHEMAS['message_log']}, reason string, route string, n_events int"
)
REDRIVEN = Table(
    "redriven",
    "topic string, partition_id bigint, msg_offset bigint, old_route string, new_route string, n_events int, "
    "new_payload_sha256 string",
)


def quarantine(archive: Archive, log: DataFrame, topics: Names) -> None:
    """Append the log's unarchivable messages to the rejects table, skipping those already archived or rejected."""
    with cached(get_rejected_rows(log, topics).distinct()) as candidates:
        flagged = SEEN_MESSAGES.with_flags(
            archive.store, candidates, is_archived=ARCHIVED, is_rejected=REJECTED
        )
        rejects = flagged.filter("NOT is_archived AND NOT is_rejected")
        if not rejects.isEmpty():
            changes = {
                REJECTS: rejects,
                SEEN_MESSAGES.table: SEEN_MESSAGES.marks(rejects, REJECTED),
            }
            archive.store.commit(generate_commit_label("quarantine"), add=changes)


def redrive(archive: Archive, routes: Names) -> None:
    """Atomically move rejects into the archive if their route is valid after normalizing case and whitespace."""
    rejects = with_repaired_route(archive.store.read(REJECTS), routes)
    repairable = rejects.filter("new_route IS NOT NULL").select(
        *MESSAGE_ID_COLUMNS, "ts", "payload", payload_bytes(), "new_route"
    )
    with cached(decode(repairable).withColumnRenamed("route", "old_route")) as decoded:
        size_bytes = total_bytes(decoded)
        if size_bytes is None:
            return
        # A client with different routes may have archived a message after it was rejected.
        repaired = SEEN_MESSAGES.unseen(archive.store, decoded, ARCHIVED)
        digest = F.sha2(encode_payload("new_route", "events"), 256)
        with archive.batch("redrive") as batch:
            batch.tables.replace(REJECTS, rejects.filter("new_route IS NULL"))
            batch.tables.add(
                SEEN_MESSAGES.table, SEEN_MESSAGES.marks(repaired, ARCHIVED)
            )
            batch.tables.add(
                REDRIVEN, repaired.withColumn("new_payload_sha256", digest)
            )
            batch.write(
                repaired.select(F.expr("new_route AS route"), hour_label(), "events"),
                size_bytes=size_bytes,
            )
