"""Operators for archived envelopes, which have no topic, partition or offset and can only be identified by content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.archive_paths import Layout
from millrace.functions.envelopes import (
    content_digest,
    encode_payload,
    fill_event_nulls,
)
from millrace.functions.times import HOUR, hour_label, interval_start
from millrace.model import EVENT_TOPICS, MESSAGE_ID_COLUMNS, PARTITION_KEY, Names
from millrace.operators.envelopes import to_log_schema
from millrace.operators.listing import summarize_batch_folders, get_data_files
from millrace.operators.routing import filter_routed_rows
from millrace.plans.lookup import lookup_join
from millrace.plans.offset_sets import build_offset_bitmap
from millrace.plans.ordered import (
    offset_block_id,
    make_range_block_assigner,
    with_position,
)

ROW_KEY = ["file_path", "row_no"]
FOLDER_COLUMNS = ["folder_path", "route", "hour_label", "folder_hour"]


def as_envelopes(archive_rows: DataFrame) -> DataFrame:
    """Convert archive rows to envelopes, replacing ``event_list`` with ``events`` and filling its nulls."""
    return archive_rows.withColumn("events", fill_event_nulls("event_list")).drop(
        "event_list"
    )


def envelopes_in_folders(
    folders: DataFrame,
    files: DataFrame,
    archive_rows: DataFrame,
    layout: Layout = Layout(),
) -> DataFrame:
    """Return the envelopes in the data files of ``folders``, each joined with its folder's columns."""
    data_files = get_data_files(files, layout).join(folders, "folder_path")
    return as_envelopes(
        lookup_join(archive_rows, data_files, ["file_path"], offset_block_id("row_no"))
    )


def committed_envelopes(
    files: DataFrame, archive_rows: DataFrame, layout: Layout = Layout()
) -> DataFrame:
    """Return the envelopes visible to readers: those in the data files of complete batch folders."""
    return envelopes_in_folders(
        summarize_batch_folders(files, layout)
        .filter("is_complete")
        .select(FOLDER_COLUMNS),
        files,
        archive_rows,
        layout,
    )


def content_totals() -> list[Column]:
    """Return aggregate expressions over envelopes for validating a copy against its source."""
    return [
        F.expr("count(*) AS n_envelopes"),
        F.expr("sum(size(events)) AS n_events"),
        F.expr("sum(char_length(array_join(events.msg, ''))) AS msg_chars"),
    ]


def manifest(
    files: DataFrame, archive_rows: DataFrame, layout: Layout = Layout()
) -> DataFrame:
    """Return ``summarize_batch_folders`` with the envelope and event counts of each folder's data files."""
    folder_counts = (
        archive_rows.groupBy("file_path")
        .agg(
            F.expr("count(*) AS n_envelopes"),
            F.expr("sum(size(event_list.event_type)) AS n_events"),
        )
        .join(get_data_files(files, layout), "file_path")
        .groupBy("folder_path")
        .agg(
            F.expr("sum(n_envelopes) AS n_envelopes"),
            F.expr("sum(n_events) AS n_events"),
        )
    )
    return (
        summarize_batch_folders(files, layout)
        .join(folder_counts, "folder_path", "left")
        .fillna({"n_envelopes": 0, "n_events": 0})
    )


def check_folder_counts(batch_records: DataFrame, folders: DataFrame) -> DataFrame:
    """Compare the distinct message count of each folder in ``batch_records`` with its ``manifest`` envelope count."""
    expected_counts = (
        build_offset_bitmap(batch_records, ["folder_path", *PARTITION_KEY])
        .groupBy("folder_path")
        .agg(F.expr("sum(bit_count(bits)) AS n_messages"))
    )
    return expected_counts.join(folders, "folder_path", "left").selectExpr(
        "folder_path",
        "n_messages",
        "coalesce(n_envelopes, 0) AS n_written",
        """CASE WHEN is_complete IS NULL THEN 'absent' WHEN NOT is_complete THEN 'incomplete'
            WHEN n_envelopes < n_messages THEN 'short' WHEN n_envelopes > n_messages THEN 'surplus'
            ELSE 'ok' END AS verdict""",
    )


def plan_hour_moves(
    folders: DataFrame, batch_records: DataFrame, layout: Layout = Layout()
) -> DataFrame:
    """Return each complete folder with the hour of its batch time and its target path under that hour."""
    batch_times = batch_records.groupBy("folder_path").agg(
        F.expr("min(batch_time) AS batch_time")
    )
    return (
        folders.filter("is_complete")
        .join(batch_times, "folder_path", "left")
        .withColumn(
            "new_hour", F.coalesce(interval_start("batch_time", HOUR), "folder_hour")
        )
        .withColumns(
            {
                "new_path": layout.path(
                    "route",
                    hour_label("new_hour"),
                    F.substring_index("folder_path", "/", -1),
                ),
                "hours_moved": F.expr(
                    f"(unix_seconds(new_hour) - unix_seconds(folder_hour)) div {HOUR}"
                ),
            }
        )
    )


def deduplicate_envelopes(envelopes: DataFrame) -> DataFrame:
    """Deduplicate envelopes by content, returning each first occurrence with its copy and folder counts."""
    content_key = ["digest", "event_type", "n_events"]
    return (
        envelopes.withColumns(
            {
                "digest": content_digest("event_type", "events"),
                "n_events": F.size("events"),
            }
        )
        .groupBy(*content_key, "folder_path")
        .agg(F.min(F.struct(*ROW_KEY)).alias("first"), F.expr("count(*) AS n_copies"))
        .groupBy(content_key)
        .agg(
            F.expr("min(first) AS first"),
            F.expr("sum(n_copies) AS n_copies"),
            F.expr("count(*) AS n_folders"),
        )
        .select("first.*", "event_type", "n_events", "n_copies", "n_folders")
    )


def replay_as_log(envelopes: DataFrame, partition_count: int = 2) -> DataFrame:
    """Convert archived envelopes to log messages: one topic per event type, partitioned round-robin in archive order."""
    payload = encode_payload("event_type", "events").alias("payload")
    messages = envelopes.select(F.expr("event_type AS topic"), *ROW_KEY, payload)
    numbered = with_position(
        messages,
        ["topic"],
        ROW_KEY,
        make_range_block_assigner(messages, ["topic", *ROW_KEY]),
    )
    return to_log_schema(
        numbered.selectExpr(
            "topic",
            f"position % {partition_count:d} AS partition_id",
            f"position div {partition_count:d} AS msg_offset",
            "payload",
            *ROW_KEY,
        )
    )


def reconcile_with_log(
    log: DataFrame, envelopes: DataFrame, topics: Names = EVENT_TOPICS
) -> DataFrame:
    """Reconcile routed log messages with archived envelopes per route, comparing multisets of content digests."""
    log_digests = (
        filter_routed_rows(log, topics, with_events=True)
        .select(
            *MESSAGE_ID_COLUMNS,
            "route",
            content_digest("route", "events").alias("digest"),
        )
        .distinct()
        .selectExpr("route", "digest", "true AS is_logged")
    )
    archive_digests = envelopes.select(
        F.expr("event_type AS route"),
        content_digest("event_type", "events").alias("digest"),
        F.expr("false AS is_logged"),
    )
    return (
        log_digests.unionByName(archive_digests)
        .groupBy("route", "digest")
        .agg(
            F.expr("count_if(is_logged) AS logged"),
            F.expr("count_if(NOT is_logged) AS archived"),
        )
        .groupBy("route")
        .agg(
            F.expr("sum(logged) AS n_log"),
            F.expr("sum(archived) AS n_archive"),
            F.expr("sum(least(logged, archived)) AS n_matched"),
            F.expr("sum(greatest(logged - archived, 0)) AS n_log_only"),
            F.expr("sum(if(logged = 0, archived, 0)) AS n_archive_only"),
            F.expr(
                "sum(if(logged > 0, greatest(archived - logged, 0), 0)) AS n_surplus"
            ),
        )
    )
