"""Jobs that read, commit, migrate and compact stored offsets."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from millrace.model import BROKER_COLUMNS, MESSAGE_ID_COLUMNS, READER_KEY
from millrace.operators import commits, ledger, offset_docs, resume
from millrace.operators.listing import summarize_batch_folders
from millrace.session import checkpoint, resolve_output_location
from millrace.sinks.ledger import Ledger
from millrace.sinks.tables import write_table
from millrace.sources.tables import (
    CATCH_UP,
    Pace,
    read_table,
    read_tables,
    stream_table,
)
from millrace.streaming.offsets import commit_received


def _init_output_ledger(entries: DataFrame, output_dir: str | None) -> Ledger:
    """Open the current-offsets table in ``output_dir``, seeding it from ``entries`` on first use."""
    output_ledger = Ledger(
        entries.sparkSession,
        resolve_output_location(entries.sparkSession, output_dir),
        keep_history=False,
    )
    output_ledger.adopt(entries)
    return output_ledger


def ledger_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each client's current offsets."""
    return ledger.summarize_offsets(read_table(spark, data_dir, "offset_ledger"))


def resume_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the resume offset for each client and partition, with and without replay."""
    return resume.compute_resume_points(
        *read_tables(spark, data_dir, "subscriptions", "offset_ledger", "message_log")
    )


def offset_range_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-range stored offsets and what a reset to the log end would skip."""
    return resume.compute_log_end_resets(
        *read_tables(spark, data_dir, "offset_ledger", "message_log")
    )


def ledger_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List offset rewinds, the messages they exposed to replay, and when each offset caught up again."""
    return ledger.find_rewinds(
        *read_tables(spark, data_dir, "offset_ledger", "message_log")
    )


def ledger_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: str | datetime = "2025-03-01 00:00",
) -> DataFrame:
    """Write a compacted ledger without the history before ``cutoff``. Current offsets are unchanged."""
    output_ledger = Ledger(spark, resolve_output_location(spark, output_dir))
    output_ledger.replace(
        ledger.compact_entries(read_table(spark, data_dir, "offset_ledger"), cutoff)
    )
    return output_ledger.entries()


def received_offsets_commit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Commit received offsets from the fetch stream to a copy of the ledger and report how each changed."""
    initial_entries = read_table(spark, data_dir, "offset_ledger")
    output_ledger = _init_output_ledger(initial_entries, output_dir)
    commit_received(
        stream_table(spark, data_dir, "fetch_responses", pace), output_ledger, pace
    ).awaitTermination()
    old_offsets = ledger.get_stored_offsets(initial_entries).selectExpr(
        *READER_KEY, "received_offset AS old_offset"
    )
    joined = (
        output_ledger.entries()
        .filter("kind = 'received'")
        .join(old_offsets, READER_KEY, "left")
    )
    return joined.selectExpr(
        *READER_KEY,
        "old_offset",
        "msg_offset AS received_offset",
        *BROKER_COLUMNS,
        """CASE WHEN old_offset IS NULL THEN 'inserted' WHEN msg_offset > old_offset THEN 'raised'
            WHEN msg_offset < old_offset THEN 'lowered' ELSE 'same' END AS outcome""",
    )


def processed_offsets_commit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Advance the processed offsets in a copy of the ledger to the highest offsets in complete folders."""
    records, files, entries = read_tables(
        spark, data_dir, "batch_records", "archive_files", "offset_ledger"
    )
    output_ledger = _init_output_ledger(entries, output_dir)
    decisions = checkpoint(
        commits.get_commit_decisions(
            records, summarize_batch_folders(files), output_ledger.entries()
        )
    )
    advanced = decisions.filter("advanced").selectExpr(
        "*", "'processed' AS kind", "new_offset AS msg_offset"
    )
    output_ledger.record_changes(advanced)
    return decisions.drop(*BROKER_COLUMNS)


def advance_offsets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild a ledger of processed offsets from the archive's complete folders, and report each decision."""
    records, files = read_tables(spark, data_dir, "batch_records", "archive_files")
    history = checkpoint(
        commits.build_commit_history(records, summarize_batch_folders(files))
    )
    Ledger(spark, resolve_output_location(spark, output_dir)).replace(
        commits.to_accepted_ledger_entries(history)
    )
    return history.drop(*BROKER_COLUMNS)


def success_gated_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset up to which each partition is archived without gaps."""
    records, files = read_tables(spark, data_dir, "batch_records", "archive_files")
    return commits.compute_safe_offsets(records, summarize_batch_folders(files))


def offsets_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the current offsets as a table of state-store paths and documents."""
    docs = offset_docs.build_current_documents(
        *read_tables(spark, data_dir, "offset_ledger", "subscriptions")
    )
    return write_table(docs, f"{resolve_output_location(spark, output_dir)}/nodes")


def offsets_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import a state-store dump as an ``offset_ledger`` table and quarantine invalid documents."""
    docs = read_table(spark, data_dir, "offset_docs")
    location = resolve_output_location(spark, output_dir)
    parsed = write_table(offset_docs.parse_history(docs), f"{location}/parsed_docs")
    write_table(
        offset_docs.to_ledger_entries(parsed), f"{location}/offset_ledger.parquet"
    )
    write_table(
        parsed.filter("status = 'invalid'").select(docs.columns),
        f"{location}/invalid_docs",
    )
    node_columns = ["base_path", "client_id", "kind"]
    return parsed.select(
        "write_id",
        "status",
        *node_columns,
        *MESSAGE_ID_COLUMNS,
        *BROKER_COLUMNS,
        "agrees",
        "is_current",
    )


def ledger_import_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert state-store offsets into a copy of the ledger where they are ahead of the stored offsets."""
    docs, entries, subscriptions = read_tables(
        spark, data_dir, "offset_docs", "offset_ledger", "subscriptions"
    )
    output_ledger = _init_output_ledger(entries, output_dir)
    imported = offset_docs.to_ledger_entries(
        offset_docs.get_subscribed_nodes(docs, subscriptions)
    )
    decisions = checkpoint(
        offset_docs.get_merge_decisions(imported, output_ledger.entries())
    )
    output_ledger.record_changes(decisions.filter("outcome <> 'kept'").select("doc.*"))
    return decisions.drop("doc")
