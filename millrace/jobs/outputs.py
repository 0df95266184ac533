"""Helpers for opening a job's outputs under its ``output_dir``."""

from __future__ import annotations

from pyspark.sql import SparkSession

from millrace.model import ARCHIVE_ROOT
from millrace.session import resolve_output_location
from millrace.sinks.archive import Archive
from millrace.sinks.store import Store
from millrace.streaming.archiver import ArchiveSettings


def output_store(spark: SparkSession, output_dir: str | None) -> Store:
    return Store(spark, resolve_output_location(spark, output_dir))


def output_archive(
    spark: SparkSession, output_dir: str | None, root: str = ARCHIVE_ROOT
) -> Archive:
    """Open the archive in ``<output_dir>/archive`` and recover any interrupted batch."""
    archive = Archive(
        spark, f"{resolve_output_location(spark, output_dir)}/archive", root
    )
    archive.recover()
    return archive


def archive_settings(
    spark: SparkSession, output_dir: str | None, overrides: dict
) -> ArchiveSettings:
    """Build the archive job's settings, defaulting to ``archive`` and ``state`` directories under ``output_dir``."""
    location = resolve_output_location(spark, output_dir)
    return ArchiveSettings(
        **{
            "archive_dir": f"{location}/archive",
            "state_dir": f"{location}/state",
            **overrides,
        }
    )
