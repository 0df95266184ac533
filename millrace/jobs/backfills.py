"""Batch jobs that archive log messages without modifying stored offsets. All are safe to rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.archive_paths import hour_path
from millrace.functions.records import key_hex
from millrace.functions.times import hour_label
from millrace.jobs.outputs import output_archive
from millrace.model import (
    ARCHIVER_CLIENT_ID,
    EVENT_TOPICS,
    MESSAGE_ID_COLUMNS,
    PARTITION_KEY,
    Names,
)
from millrace.operators.archive import content_totals
from millrace.operators.commits import find_unconfirmed_messages
from millrace.operators.envelopes import inner_events
from millrace.operators.listing import summarize_batch_folders
from millrace.operators.routing import get_routed_envelopes
from millrace.session import resolve_output_location
from millrace.sinks import rejects, rewrites
from millrace.sources.avro import create_envelope_writer, read_avro
from millrace.sources.tables import read_table, read_tables


def avro_archive_write(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topics: Names = EVENT_TOPICS,
) -> DataFrame:
    """Write all routed envelopes to a new folder of Snappy Avro files, and return the events read back from it."""
    folder = f"{resolve_output_location(spark, output_dir)}/envelopes"
    routed = get_routed_envelopes(read_table(spark, data_dir, "message_log"), topics)
    create_envelope_writer(routed.withColumnRenamed("route", "event_type")).save(folder)
    written = read_avro(spark, [folder]).selectExpr(
        "event_type AS route", "size(events) AS n_events", "events"
    )
    return inner_events(written, "route", "n_events", keep_empty=True)


def hourly_layout_write(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topics: Names = EVENT_TOPICS,
) -> DataFrame:
    """Backfill the hourly archive from the full log, then read it back to report counts for the log's hours.

    The job is idempotent: it writes only messages that are missing from the archive.
    """
    archive = output_archive(spark, output_dir)
    messages = rewrites.backfill(
        archive, read_table(spark, data_dir, "message_log"), topics
    )
    group_keys = ["route", "hour_label"]
    agg_exprs = [
        f"count(DISTINCT {', '.join(PARTITION_KEY)}) AS n_partitions",
        "min(ts) AS min_ts",
        "max(ts) AS max_ts",
    ]
    source_stats = messages.groupBy("route", hour_label()).agg(*map(F.expr, agg_exprs))
    archive_stats = (
        archive.read("job IN ('archive', 'backfill', 'recovery')")
        .groupBy(group_keys)
        .agg(*content_totals())
    )
    return archive_stats.join(source_stats, group_keys).select(
        hour_path().alias("hour_path"),
        "route",
        "n_envelopes",
        "n_events",
        "n_partitions",
        "min_ts",
        "max_ts",
    )


def reject_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topics: Names = EVENT_TOPICS,
) -> DataFrame:
    """Quarantine messages that cannot be archived, storing each once with its raw bytes and rejection reason."""
    archive = output_archive(spark, output_dir)
    rejects.quarantine(archive, read_table(spark, data_dir, "message_log"), topics)
    quarantined = archive.store.read(rejects.REJECTS)
    return quarantined.select(
        *MESSAGE_ID_COLUMNS,
        "reason",
        "route",
        key_hex(),
        F.expr("hex(payload) AS payload_hex"),
        "ts",
    )


def reject_redrive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topics: Names = EVENT_TOPICS,
) -> DataFrame:
    """Archive rejects whose event type differs from a route only by case or padding, and list all unrouted envelopes."""
    archive = output_archive(spark, output_dir)
    rejects.quarantine(archive, read_table(spark, data_dir, "message_log"), topics)
    rejects.redrive(archive, topics)
    unrouted = archive.store.read(rejects.REJECTS).filter("reason = 'unrouted'")
    remaining_rejects = unrouted.selectExpr(
        *MESSAGE_ID_COLUMNS, "route AS old_route", "n_events"
    )
    return archive.store.read(rejects.REDRIVEN).unionByName(
        remaining_rejects, allowMissingColumns=True
    )


def lost_message_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topics: Names = EVENT_TOPICS,
    client_id: str = ARCHIVER_CLIENT_ID,
) -> DataFrame:
    """Backfill messages marked as processed but missing from committed folders, if the log still retains them."""
    log = read_table(spark, data_dir, "message_log").select(
        *MESSAGE_ID_COLUMNS, "ts", "payload"
    )
    entries, records, files = read_tables(
        spark, data_dir, "offset_ledger", "batch_records", "archive_files"
    )
    lost_messages = find_unconfirmed_messages(
        log, entries, records, summarize_batch_folders(files), client_id, topics
    )
    archive = output_archive(spark, output_dir)
    rewrites.recover_messages(archive, lost_messages, topics)
    return archive.store.read(rewrites.RECOVERED)
