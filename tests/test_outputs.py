"""Tests for the output tables of batch jobs, covering what their reports do not show."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from millrace.jobs import envelopes, health, offsets
from millrace.model import BROKER_COLUMNS, READER_KEY
from millrace.operators.ledger import (
    IS_OFFSET_KIND,
    compact_entries,
    current_entries,
    get_processed_offsets,
    get_stored_offsets,
)
from millrace.operators.offset_docs import parse_documents
from millrace.sinks.ledger import Ledger
from millrace.sources.tables import read_table
from tests.awkward import write_edge_case_tables
from tests.building import add_file, list_files_under, message, collect_sorted_rows


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=2)


@pytest.fixture
def ledger(spark, tables):
    return read_table(spark, tables, "offset_ledger")


def test_exported_documents_round_trip_to_current_offsets(spark, tables, ledger):
    parsed_df = parse_documents(
        offsets.offsets_export(spark, tables).select("node_path", "doc")
    )
    columns = [*READER_KEY, "kind", "msg_offset", *BROKER_COLUMNS]
    current_df = current_entries(
        ledger.filter(f"{IS_OFFSET_KIND} AND partition_id >= 0")
    )
    assert collect_sorted_rows(
        parsed_df.filter("agrees"), *columns
    ) == collect_sorted_rows(current_df, *columns)


def test_import_writes_ledger_and_quarantines_invalid_documents_unchanged(
    spark, tables, tmp_path
):
    report_df = offsets.offsets_import(spark, tables, str(tmp_path))
    imported_df = read_table(spark, str(tmp_path), "offset_ledger")
    valid_df = report_df.filter("status = 'ok'")
    assert collect_sorted_rows(
        imported_df, "entry_id", "msg_offset"
    ) == collect_sorted_rows(valid_df, "write_id", "msg_offset")
    invalid_df = read_table(spark, tables, "offset_docs").join(
        report_df.filter("status = 'invalid'"), "write_id", "left_semi"
    )
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "invalid_docs")))
        == collect_sorted_rows(invalid_df.distinct())
        != []
    )


def test_import_merge_stores_merged_offsets_and_is_idempotent(spark, tables, tmp_path):
    report_df = offsets.ledger_import_merge(spark, tables, str(tmp_path))
    stored_df = (
        Ledger(spark, str(tmp_path), keep_history=False)
        .entries()
        .filter(IS_OFFSET_KIND)
    )
    assert collect_sorted_rows(
        stored_df, *READER_KEY, "kind", "msg_offset"
    ) == collect_sorted_rows(report_df, *READER_KEY, "kind", "merged_offset")
    files_before = list_files_under(tmp_path)
    rerun_df = offsets.ledger_import_merge(spark, tables, str(tmp_path))
    assert collect_sorted_rows(rerun_df.select("outcome").distinct()) == [("kept",)]
    assert list_files_under(tmp_path) == files_before


def test_commit_updates_only_processed_offsets_and_is_idempotent(
    spark, tables, ledger, tmp_path
):
    report_df = offsets.processed_offsets_commit(spark, tables, str(tmp_path))
    assert not report_df.filter("advanced").isEmpty()
    stored_df = Ledger(spark, str(tmp_path), keep_history=False).entries()
    assert collect_sorted_rows(get_processed_offsets(stored_df)) == collect_sorted_rows(
        report_df.filter("new_offset IS NOT NULL"), *READER_KEY, "new_offset"
    )
    assert collect_sorted_rows(
        stored_df.filter("kind = 'received'")
    ) == collect_sorted_rows(current_entries(ledger.filter("kind = 'received'")))
    assert (
        offsets.processed_offsets_commit(spark, tables, str(tmp_path))
        .filter("advanced")
        .isEmpty()
    )


def test_rebuilt_ledger_contains_accepted_offsets_in_order(spark, tables, tmp_path):
    report_df = offsets.advance_offsets(spark, tables, str(tmp_path))
    entries = collect_sorted_rows(
        Ledger(spark, str(tmp_path)).entries(), *READER_KEY, "entry_id", "msg_offset"
    )
    accepted = collect_sorted_rows(
        report_df.filter("accepted"), *READER_KEY, "candidate_offset"
    )
    assert (
        [(*reader_key, offset) for *reader_key, _, offset in entries] == accepted != []
    )
    assert len({entry_id for *_, entry_id, _ in entries}) == len(entries)


def test_compaction_preserves_stored_offsets_and_is_idempotent(spark, tables, ledger):
    compacted_df = offsets.ledger_compaction(spark, tables)
    assert compacted_df.count() < ledger.distinct().count()
    assert collect_sorted_rows(get_stored_offsets(compacted_df)) == collect_sorted_rows(
        get_stored_offsets(ledger)
    )
    assert collect_sorted_rows(
        compact_entries(compacted_df, "2025-03-01")
    ) == collect_sorted_rows(compacted_df)


def test_log_trim_deduplicates_retained_messages_and_never_overwrites(spark, tmp_path):
    add_file(tmp_path, "message_log", [message(offset) for offset in (1, 2, 3, 3)])
    add_file(tmp_path, "offset_ledger", [(1, "c", "processed", "view-event", 0, 2)])
    health.log_trim(spark, str(tmp_path), str(tmp_path / "out"))
    log_df = read_table(spark, str(tmp_path), "message_log")
    assert (
        collect_sorted_rows(read_table(spark, str(tmp_path / "out"), "message_log"))
        == collect_sorted_rows(log_df)[1:3]
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        health.log_trim(spark, str(tmp_path), str(tmp_path))


def test_fanout_writes_partitions_only_for_listed_routes_with_records(spark, tmp_path):
    add_file(
        tmp_path,
        "message_log",
        [message(1), message(2, "search-event"), message(3, "unlisted")],
    )
    envelopes.route_fanout(spark, str(tmp_path), str(tmp_path))
    assert sorted(path.name for path in tmp_path.glob("routes/*/")) == [
        "route=search-event",
        "route=view-event",
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/routes"), "msg_offset", "payload"
    ) == [
        (1, message(1)[4]),
        (2, message(2, "search-event")[4]),
    ]


def test_fanout_records_dropped_messages_without_content_and_never_overwrites(
    spark, tmp_path
):
    add_file(
        tmp_path,
        "message_log",
        [message(1, "unlisted", msg_key=b"key"), message(2, ""), message(2, "")],
    )
    report_df = envelopes.route_fanout(spark, str(tmp_path), str(tmp_path))
    assert collect_sorted_rows(report_df, "route", "disposition", "n_messages") == [
        ("", "dropped", 1),
        ("unlisted", "dropped", 1),
    ]
    with pytest.raises(FileExistsError):
        envelopes.route_fanout(spark, str(tmp_path), str(tmp_path))
    dropped_df = spark.read.parquet(f"{tmp_path}/dropped")
    assert collect_sorted_rows(dropped_df, "msg_offset", "msg_key", "payload") == [
        (1, None, None),
        (2, None, None),
    ]
    assert not list(tmp_path.glob("routes/*/"))
