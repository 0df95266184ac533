"""Reliability drills that exercise other jobs through fault injection, reruns and dry runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs import backfills, ingest, streams
from millrace.jobs.outputs import archive_settings, output_store
from millrace.model import ARCHIVER_CLIENT_ID, EVENT_TOPICS, Names
from millrace.operators.archive import content_totals
from millrace.session import resolve_output_location
from millrace.sinks.archive import Archive
from millrace.sources.logs import TableLog
from millrace.sources.tables import CATCH_UP, Pace, stream_table
from millrace.streaming.archiver import ArchiveJob
from millrace.streaming.drills import run_until_crash
from millrace.streaming.tables import ingest_messages


def stream_crash_recovery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
    **choices,
) -> DataFrame:
    """Exercise the archive job's crash recovery and return archive counts per route and hour.

    Inject a crash before a commit and another after one, then run to completion and rerun with no new input.
    """
    settings = archive_settings(spark, output_dir, {"progress": "archived", **choices})
    log = TableLog(spark, data_dir)
    for step in ("written", "marked"):
        run_until_crash(
            step, lambda on_step: ArchiveJob(spark, settings, on_step).start(log, pace)
        )
    for _ in ("catch up", "stay idle"):
        ArchiveJob(spark, settings).start(log, pace).awaitTermination()
    return (
        Archive(spark, settings.archive_dir)
        .read()
        .groupBy("route", "hour_label")
        .agg(*content_totals())
    )


def repeated_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topics: Names = EVENT_TOPICS,
) -> DataFrame:
    """Run ``hourly_layout_write`` twice on the same archive and return its counts to demonstrate idempotency."""
    location = resolve_output_location(spark, output_dir)
    backfills.hourly_layout_write(spark, data_dir, location, topics=topics)
    return backfills.hourly_layout_write(spark, data_dir, location, topics=topics)


def interrupted_landing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Crash ``stream_raw_landing`` between a commit and its checkpoint, then restart it to replay the committed batch."""
    log = stream_table(spark, data_dir, "message_log", pace)
    location = resolve_output_location(spark, output_dir)
    run_until_crash(
        "committed",
        lambda on_step: ingest_messages(
            log, output_store(spark, location), pace, on_step
        ),
    )
    return streams.stream_raw_landing(spark, data_dir, location, pace=pace)


def ingest_rehearsal(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    client_id: str = ARCHIVER_CLIENT_ID,
) -> DataFrame:
    """Run ``live_broker_ingest`` offline with a client's settings, using ``message_log`` and ``offset_docs``."""
    return ingest.live_broker_ingest(
        spark, data_dir, output_dir, client_id=client_id, live=False
    )
