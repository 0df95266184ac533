"""Batch archive writes that are safe to rerun: backfills from the log and rewrites of another archive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.archive_paths import encode_route_folder
from millrace.functions.records import payload_bytes, total_bytes
from millrace.functions.times import hour_label
from millrace.model import MESSAGE_ID_COLUMNS, Names
from millrace.operators.routing import get_routed_messages, filter_routed_rows
from millrace.operators.subscriptions import select_partitions
from millrace.session import cached, checkpoint, get_shuffle_partitions
from millrace.sinks.archive import Archive, deduplicate_and_repartition
from millrace.sinks.seen import ARCHIVED, SEEN_MESSAGES
from millrace.sinks.store import Table

TARGET_FILE_BYTES = 256 << 20

RECOVERED = Table(
    "recovered",
    "topic string, partition_id bigint, msg_offset bigint, cause string, route string, hour_label string, n_events int",
)
# Maps each source folder to the folder that holds its envelopes in the new archive.
REPLACED = Table("replaced", "folder_path string, new_path string")

# Takes a DataFrame with ``folder_path`` and returns those folders' envelopes, joined with the input columns.
FolderReader = Callable[[DataFrame], DataFrame]


def backfill(archive: Archive, log: DataFrame, topics: Names) -> DataFrame:
    """Archive the log's routed messages that are not yet archived. Return all routed messages, without their events."""
    messages = checkpoint(get_routed_messages(log, topics))
    if not SEEN_MESSAGES.unseen(archive.store, messages, ARCHIVED).isEmpty():
        rows = select_partitions(log, topics).select(
            *MESSAGE_ID_COLUMNS, "ts", "payload"
        )
        new_rows = deduplicate_and_repartition(
            SEEN_MESSAGES.unseen(archive.store, rows, ARCHIVED)
        )
        with archive.batch("backfill") as batch:
            batch.tables.add(
                SEEN_MESSAGES.table, SEEN_MESSAGES.marks(messages, ARCHIVED)
            )
            batch.write(
                filter_routed_rows(new_rows, topics, with_events=True), gather=False
            )
    return messages


def recover_messages(archive: Archive, lost_messages: DataFrame, topics: Names) -> None:
    """Archive the routed rows of ``lost_messages`` (log rows with a ``cause``), skipping those already archived."""
    envelopes = filter_routed_rows(lost_messages.distinct(), topics, with_events=True)
    with cached(
        envelopes.select("*", hour_label(), payload_bytes()).drop("payload")
    ) as candidates:
        messages = SEEN_MESSAGES.unseen(archive.store, candidates, ARCHIVED)
        size_bytes = total_bytes(messages)
        if size_bytes is None:
            return
        with archive.batch("recovery") as batch:
            batch.tables.add(RECOVERED, messages)
            batch.tables.add(
                SEEN_MESSAGES.table, SEEN_MESSAGES.marks(messages, ARCHIVED)
            )
            batch.write(messages, size_bytes=size_bytes)


def _reserve_and_get_pending_folders(
    archive: Archive, folders: DataFrame, job: str
) -> DataFrame:
    """Reserve ``archive`` for ``job``, and return the ``folders`` that an earlier run has not rewritten into it."""
    archive.reserve(job)
    if not archive.store.parts(REPLACED):
        return folders
    folders = folders.join(archive.store.read(REPLACED), "folder_path", "left_anti")
    if not folders.join(archive.folders(), "folder_path", "left_semi").isEmpty():
        raise FileExistsError(
            f"{job} writes a whole new archive, and cannot rewrite {archive.folder.root} into itself"
        )
    return folders


def compact(
    archive: Archive,
    folders: DataFrame,
    read_folders: FolderReader,
    target_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact complete folders from ``summarize_batch_folders`` into a new archive, and record the path mapping.

    Writes one folder per route and hour, with files of about ``target_bytes``, never increasing an hour's file count.
    A rerun processes only new folders.
    """
    hour_keys = ["route", "hour_label"]
    folders = _reserve_and_get_pending_folders(archive, folders, "compaction")
    n_folders, n_files, n_bytes = folders.selectExpr(
        "count(*)", "sum(n_data_files)", "sum(data_bytes)"
    ).first()
    if not n_folders:
        return
    n_buckets = F.expr(
        f"greatest(least(ceil(sum(data_bytes) / {target_bytes:d}), sum(n_data_files)), 1) AS n_slots"
    )
    plan = folders.join(folders.groupBy(hour_keys).agg(n_buckets), hour_keys).select(
        "folder_path", *hour_keys, "n_slots"
    )
    n_tasks = max(
        get_shuffle_partitions(archive.spark), min(n_bytes // target_bytes, n_files)
    )
    with archive.batch("compaction") as batch:
        new_path = archive.layout.path(
            encode_route_folder(), "hour_label", F.lit(batch.tables.name)
        )
        batch.tables.add(REPLACED, folders.withColumn("new_path", new_path))
        bucket = F.expr("pmod(xxhash64(file_path, row_no), n_slots)")
        batch.write(
            read_folders(plan).repartition(n_tasks, *hour_keys, bucket), gather=False
        )


def relocate_folders(
    archive: Archive, moves: DataFrame, read_folders: FolderReader
) -> None:
    """Write each folder from ``plan_hour_moves`` to its ``new_path`` in a new archive, and record the path mapping.

    Target paths are fixed, so they could collide with output left by an earlier run. Rerunning a completed job
    is a no-op; any other run needs a new location.
    """
    moves = _reserve_and_get_pending_folders(archive, moves, "refiling")
    if moves.isEmpty():
        return
    if archive.folder.glob("*/hourly"):
        raise FileExistsError(
            f"refiling writes a whole new archive, but {archive.folder.root} has folders already"
        )
    targets = moves.select("folder_path", archive.name_of("new_path"))
    with archive.batch("refiling") as batch:
        batch.tables.add(REPLACED, moves)
        batch.write_folders(read_folders(targets), targets)


def write_new_archive(archive: Archive, job: str, envelopes: DataFrame) -> None:
    """Write ``envelopes`` as the full contents of a new archive. Fail if the archive has already been written."""
    archive.reserve(job)
    with archive.batch(job, label=job) as batch:
        batch.write(envelopes)
