"""Inventory job that scans an archive on a file system and builds the input tables for the archive jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.archive_paths import Layout
from millrace.operators.archive import manifest
from millrace.operators.listing import summarize_batch_folders, get_data_files
from millrace.session import resolve_output_location, write_scratch_table
from millrace.sinks.tables import write_table
from millrace.sources.archive import list_files, read_files


def archive_inventory(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Export an archive to ``archive_files`` and ``archive_rows``, and report totals per route and hour.

    Supports archives from any writer that uses this layout. Data files that are corrupt or contain another record
    type yield no rows and are listed in ``unreadable_files``. These are expected in uncommitted folders. In committed
    folders they indicate data loss: they are counted in ``n_lost_files`` and fail the job if ``strict`` is set.
    """
    location = resolve_output_location(spark, output_dir)
    layout = Layout(undated=True)
    files = write_scratch_table(list_files(spark, archive_dir))
    rows, read_errors = read_files(files, archive_dir)
    data_files = get_data_files(files, layout).join(
        summarize_batch_folders(files, layout), "folder_path"
    )
    unreadable = read_errors.join(
        data_files.select("file_path", "folder_path", "is_complete"), "file_path"
    )
    unreadable = write_table(unreadable, f"{location}/unreadable_files.parquet")
    if strict and (lost_file := unreadable.filter("is_complete").first()):
        raise ValueError(
            f"{lost_file.file_path} is {lost_file.state}, though its folder is marked complete"
        )

    # Write the rows before the listing so that readers can find the rows for every listed file.
    rows = write_table(rows, f"{location}/archive_rows.parquet")
    write_table(files, f"{location}/archive_files.parquet")
    return (
        manifest(files, rows, layout)
        .join(
            unreadable.groupBy("folder_path").agg(F.expr("count(*) AS n_unreadable")),
            "folder_path",
            "left",
        )
        .fillna({"n_unreadable": 0})
        .groupBy("route", "hour_label")
        .agg(
            F.expr("count(*) AS n_folders"),
            F.expr("count_if(NOT is_complete) AS n_incomplete"),
            F.expr("sum(if(is_complete, n_envelopes, 0)) AS n_envelopes"),
            F.expr("sum(if(is_complete, n_events, 0)) AS n_events"),
            F.expr("sum(n_unreadable) AS n_unreadable_files"),
            F.expr("sum(if(is_complete, n_unreadable, 0)) AS n_lost_files"),
        )
    )
