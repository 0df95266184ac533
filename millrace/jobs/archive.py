"""Jobs that inspect and maintain an existing archive using its file listing and rows.

These jobs never delete files. Cleanup jobs write ``purge_list`` for the storage management tool, and write the
remaining file listing to ``archive_files.parquet``. Rewrite jobs produce a full new archive for readers to switch
to, and reject in-place rewrites.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.archive_paths import Layout
from millrace.functions.records import payload_bytes, payload_sha256
from millrace.functions.times import HOUR, UNKNOWN
from millrace.jobs.outputs import output_archive
from millrace.model import EVENT_TOPICS, MESSAGE_ID_COLUMNS, Names
from millrace.operators import archive, listing
from millrace.operators.commits import group_overlapping_folders
from millrace.operators.envelopes import inner_events
from millrace.session import checkpoint, resolve_output_location
from millrace.sinks import rewrites
from millrace.sinks.tables import write_table
from millrace.sources.tables import read_table

logger = logging.getLogger(__name__)


def _read_listing(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    files = read_table(spark, data_dir, "archive_files")
    if (
        not layout.undated
        and not files.filter(
            F.col("file_path").contains(f"/hourly/{UNKNOWN}/")
        ).isEmpty()
    ):
        logger.warning(
            "The listing in %s has folders without a date, which are left out without --undated",
            data_dir,
        )
    return files


def _read_files_and_rows(
    spark: SparkSession, data_dir: str, layout: Layout
) -> tuple[DataFrame, DataFrame]:
    return _read_listing(spark, data_dir, layout), read_table(
        spark, data_dir, "archive_rows"
    )


def _write_purge_plan(
    files: DataFrame, folders: DataFrame, output_dir: str | None, layout: Layout
) -> None:
    location = resolve_output_location(files.sparkSession, output_dir)
    purge_list = write_table(
        folders.select("folder_path", "n_files", "total_bytes"),
        f"{location}/purge_list",
    )
    write_table(
        listing.exclude_folders(files, purge_list, layout),
        f"{location}/archive_files.parquet",
    )


def _read_committed_envelopes(
    spark: SparkSession, data_dir: str, layout: Layout
) -> DataFrame:
    return archive.committed_envelopes(
        *_read_files_and_rows(spark, data_dir, layout), layout
    )


def archive_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    layout: Layout = Layout(),
) -> DataFrame:
    """Write a manifest with the completion status and content totals of each batch folder."""
    folders = archive.manifest(*_read_files_and_rows(spark, data_dir, layout), layout)
    metric_columns = ["n_data_files", "data_bytes", "n_envelopes", "n_events"]
    manifest = folders.select(
        "folder_path",
        "route",
        "folder_hour",
        "is_complete",
        "completed_at",
        *metric_columns,
    )
    return write_table(
        manifest, f"{resolve_output_location(spark, output_dir)}/manifest"
    )


def committed_archive_scan(
    spark: SparkSession, data_dir: str, *, layout: Layout = Layout()
) -> DataFrame:
    """Read committed folders and return one row per event."""
    events = inner_events(
        _read_committed_envelopes(spark, data_dir, layout),
        *archive.ROW_KEY,
        "route",
        "folder_hour",
    )
    return events.select(
        *archive.ROW_KEY, "event_no", "route", "folder_hour", "event_type", "msg"
    )


def folder_count_check(
    spark: SparkSession, data_dir: str, *, layout: Layout = Layout()
) -> DataFrame:
    """Check each folder's envelope count against the expected count from ``batch_records``."""
    folders = archive.manifest(*_read_files_and_rows(spark, data_dir, layout), layout)
    return archive.check_folder_counts(
        read_table(spark, data_dir, "batch_records"), folders
    )


def archive_log_reconcile(
    spark: SparkSession,
    data_dir: str,
    *,
    topics: Names = EVENT_TOPICS,
    layout: Layout = Layout(),
) -> DataFrame:
    """Reconcile the log and archive by content, counting the records missing from each side per route."""
    log = read_table(spark, data_dir, "message_log")
    return archive.reconcile_with_log(
        log, _read_committed_envelopes(spark, data_dir, layout), topics
    )


def replay_folder_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group folders that share messages so that each group can be repaired independently."""
    return group_overlapping_folders(read_table(spark, data_dir, "batch_records"))


def startup_cleanup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    routes: Names = EVENT_TOPICS,
    hour: str | datetime | None = None,
    layout: Layout = Layout(),
) -> DataFrame:
    """Write a purge plan for uncommitted folders in the archive job's start hour (default: the latest hour)."""
    files = _read_listing(spark, data_dir, layout)
    decisions = checkpoint(
        listing.plan_startup_cleanup(
            listing.summarize_batch_folders(files, layout), routes, hour
        )
    )
    _write_purge_plan(
        files, decisions.filter("decision = 'delete'"), output_dir, layout
    )
    return decisions


def orphan_outputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_age_seconds: int = HOUR,
    remove: bool = False,
    layout: Layout = Layout(),
) -> DataFrame:
    """Report uncommitted folders across all hours.

    With ``remove``, also write a purge plan for those that no job can still be writing to.
    """
    files = _read_listing(spark, data_dir, layout)
    orphans = listing.find_orphan_folders(files, min_age_seconds, layout)
    if remove:
        _write_purge_plan(files, orphans.filter("deletable"), output_dir, layout)
    return orphans


def archive_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: str | datetime = "2025-02-28 00:00",
    layout: Layout = Layout(),
) -> DataFrame:
    """Write a purge plan for folders whose contents all predate the cutoff, and report the reclaimable storage."""
    files = _read_listing(spark, data_dir, layout)
    folders = listing.with_expiry(
        listing.summarize_batch_folders(files, layout), cutoff
    )
    _write_purge_plan(files, folders.filter("is_expired"), output_dir, layout)
    return listing.summarize_retention(folders)


def archive_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target_bytes: int = rewrites.TARGET_FILE_BYTES,
    layout: Layout = Layout(),
) -> DataFrame:
    """Compact files into a new archive with one folder per route and hour, then read it back to report counts."""
    files, rows = _read_files_and_rows(spark, data_dir, layout)
    folders = checkpoint(
        listing.summarize_batch_folders(files, layout).filter("is_complete")
    )
    target = output_archive(spark, output_dir, layout.root)
    rewrites.compact(
        target,
        folders,
        lambda selected: archive.envelopes_in_folders(selected, files, rows, layout),
        target_bytes,
    )
    group_keys = ["route", "hour_label"]
    stats_before = folders.groupBy(*group_keys, "folder_hour").agg(
        F.expr("count(*) AS n_folders"),
        F.expr("sum(n_data_files) AS n_files_before"),
        F.expr("sum(data_bytes) AS bytes_before"),
    )
    compacted = target.read()
    stats_after = compacted.groupBy(group_keys).agg(
        *archive.content_totals(), F.expr("count(DISTINCT uri) AS n_files_after")
    )
    return (
        stats_before.join(stats_after, group_keys, "left").drop("hour_label").fillna(0)
    )


def archive_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    layout: Layout = Layout(),
) -> DataFrame:
    """Deduplicate envelopes into a new archive, keeping the first occurrence, and list the retained rows."""
    envelopes = _read_committed_envelopes(spark, data_dir, layout)
    first_occurrences = checkpoint(archive.deduplicate_envelopes(envelopes))
    deduplicated = envelopes.join(first_occurrences, archive.ROW_KEY, "left_semi")
    rewrites.write_new_archive(output_archive(spark, output_dir), "dedup", deduplicated)
    return first_occurrences


def archive_rehour(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    layout: Layout = Layout(),
) -> DataFrame:
    """Write a new archive with folders partitioned by batch hour instead of the run's start hour."""
    files, rows = _read_files_and_rows(spark, data_dir, layout)
    records = read_table(spark, data_dir, "batch_records")
    moves = checkpoint(
        archive.plan_hour_moves(archive.manifest(files, rows, layout), records, layout)
    )
    target = output_archive(spark, output_dir, layout.root)
    rewrites.relocate_folders(
        target,
        moves,
        lambda selected: archive.envelopes_in_folders(selected, files, rows, layout),
    )
    hour_columns = ["folder_hour AS old_hour", "new_hour"]
    return moves.selectExpr(
        "folder_path", *hour_columns, "new_path", "hours_moved", "n_envelopes"
    )


def archive_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    partition_count: int = 2,
    layout: Layout = Layout(),
) -> DataFrame:
    """Rebuild a ``message_log`` from committed folders for consumers that need expired data."""
    messages = archive.replay_as_log(
        _read_committed_envelopes(spark, data_dir, layout), partition_count
    )
    log = write_table(
        messages, f"{resolve_output_location(spark, output_dir)}/message_log.parquet"
    )
    return log.select(
        *MESSAGE_ID_COLUMNS, *archive.ROW_KEY, payload_bytes(), payload_sha256()
    )
