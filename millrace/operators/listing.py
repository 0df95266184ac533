"""Derive batch folder metadata from an archive's file listing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.archive_paths import SUCCESS_MARKER, Layout, parse_hour_label
from millrace.functions.times import HOUR, UNKNOWN, to_utc
from millrace.model import Names, topic_names

_ROLE_SQL = f"""CASE WHEN name = '' THEN if(is_dir, 'folder', NULL)
    WHEN is_dir OR contains(name, '/') THEN NULL
    WHEN endswith(name, '{SUCCESS_MARKER}') THEN 'marker'
    WHEN endswith(name, '.avro') AND NOT startswith(name, '.') AND NOT startswith(name, '_') THEN 'data' END"""


def with_folder_and_role(files: DataFrame, layout: Layout = Layout()) -> DataFrame:
    """Add each entry's candidate ``folder_path`` and its ``role`` in that folder.

    The role is ``folder`` for the directory itself, ``marker`` or ``data`` for success markers and data files
    directly inside it, and null otherwise. ``with_route_and_hour`` validates that the path is a batch folder.
    """
    return (
        files.withColumn("folder_path", layout.folder("file_path"))
        .selectExpr("*", "substr(file_path, length(folder_path) + 2) AS name")
        .selectExpr("* EXCEPT (name)", f"{_ROLE_SQL} AS role")
    )


def with_route_and_hour(folders: DataFrame, layout: Layout = Layout()) -> DataFrame:
    """Parse ``route``, ``hour_label`` and ``folder_hour`` from ``folder_path``, dropping layout mismatches and invalid hours."""
    return (
        folders.withColumns(
            {
                "route": layout.route("folder_path"),
                "hour_label": layout.hour_label("folder_path"),
            }
        )
        .withColumn("folder_hour", parse_hour_label())
        .filter(f"folder_hour IS NOT NULL OR hour_label = '{UNKNOWN}'")
    )


def summarize_batch_folders(files: DataFrame, layout: Layout = Layout()) -> DataFrame:
    """Summarize each batch folder's route, hour, completion status, file counts, sizes and modification times."""
    folders = (
        with_folder_and_role(files, layout)
        .groupBy("folder_path")
        .agg(
            F.expr("count_if(role = 'folder') > 0 AS is_listed"),
            F.expr("count_if(role = 'marker') > 0 AS is_complete"),
            F.expr("min(if(role = 'marker', modified_at, NULL)) AS completed_at"),
            F.expr("count_if(role = 'data') AS n_data_files"),
            F.expr("sum(if(role = 'data', size_bytes, 0)) AS data_bytes"),
            F.expr("count_if(NOT is_dir) AS n_files"),
            F.expr("sum(if(is_dir, 0, size_bytes)) AS total_bytes"),
            F.expr("max(modified_at) AS last_modified"),
        )
    )
    return with_route_and_hour(folders.filter("is_listed").drop("is_listed"), layout)


def get_data_files(files: DataFrame, layout: Layout = Layout()) -> DataFrame:
    """Return ``file_path`` and ``folder_path`` for each data file, for joining with ``summarize_batch_folders``."""
    return (
        with_folder_and_role(files, layout)
        .filter("role = 'data'")
        .select("file_path", "folder_path")
    )


def exclude_folders(
    files: DataFrame, folders: DataFrame, layout: Layout = Layout()
) -> DataFrame:
    """Return the file listing without ``folders`` and all of their contents."""
    files_with_folder = files.withColumn("folder_path", layout.folder("file_path"))
    return files_with_folder.join(
        folders.select("folder_path"), "folder_path", "left_anti"
    ).select(files.columns)


def plan_startup_cleanup(
    folders: DataFrame, routes: Names, hour: str | datetime | None = None
) -> DataFrame:
    """Mark the routes' folders for one hour as ``keep`` if complete and ``delete`` otherwise.

    ``hour`` defaults to the latest folder hour across those routes.
    """
    folders = folders.filter(F.col("route").isin(topic_names(routes)))
    startup_hour = (
        folders.agg(F.max("folder_hour")).scalar()
        if hour is None
        else F.lit(to_utc(hour))
    )
    return folders.filter(F.col("folder_hour") == startup_hour).selectExpr(
        "folder_path",
        "route",
        "if(is_complete, 'keep', 'delete') AS decision",
        "n_files",
        "total_bytes",
    )


def find_orphan_folders(
    files: DataFrame, min_age_seconds: int = HOUR, layout: Layout = Layout()
) -> DataFrame:
    """Find incomplete batch folders, flagging those unmodified for at least ``min_age_seconds`` as ``deletable``."""
    listed_at = files.agg(F.max("modified_at")).scalar()
    is_stale = f"unix_micros(listed_at) - unix_micros(last_modified) >= {min_age_seconds * 1_000_000:d}L"
    incomplete_folders = (
        summarize_batch_folders(files, layout)
        .filter("NOT is_complete")
        .withColumn("listed_at", listed_at)
    )
    return incomplete_folders.selectExpr(
        "folder_path",
        "route",
        "folder_hour",
        "n_files",
        "total_bytes",
        "last_modified",
        f"coalesce({is_stale}, false) AS deletable",
    )


def with_expiry(folders: DataFrame, cutoff: str | datetime) -> DataFrame:
    """Add ``is_expired``, which is true when the folder's hour and last modification time are both before the cutoff.

    The hour alone is not enough, because a long-running job can write new data under the hour in which it started.
    """
    is_before_cutoff = F.greatest("folder_hour", "last_modified") < to_utc(cutoff)
    return folders.withColumn("is_expired", F.coalesce(is_before_cutoff, F.lit(False)))


def summarize_retention(folders: DataFrame) -> DataFrame:
    """Summarize expired and retained folders and bytes per route and hour from the output of ``with_expiry``."""
    return folders.groupBy("route", "folder_hour").agg(
        F.expr("count_if(is_expired) AS n_expired"),
        F.expr("count_if(NOT is_expired) AS n_kept"),
        F.expr("sum(if(is_expired, total_bytes, 0)) AS bytes_freed"),
        F.expr("sum(if(is_expired, 0, total_bytes)) AS bytes_kept"),
    )
