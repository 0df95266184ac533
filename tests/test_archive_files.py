"""Tests for the on-disk archive layout, and the effects of rerunning or combining its batch jobs."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from millrace.filesystem import Folder
from millrace.functions.archive_paths import Layout
from millrace.functions.envelopes import AVRO_SCHEMA
from millrace.jobs import archive as maintenance
from millrace.jobs import backfills
from millrace.jobs.inventory import archive_inventory
from millrace.model import EVENTS_TYPE
from millrace.operators.envelopes import decode
from millrace.sinks import rewrites
from millrace.sinks.archive import MAX_DRIVER_FOLDERS, Archive
from millrace.sinks.rejects import REJECTS
from millrace.sources.archive import read_rows
from millrace.sources.avro import create_envelope_writer
from millrace.sources.tables import read_table
from tests.building import (
    add_file,
    at,
    read_offsets_by_markers,
    list_files_under,
    create_df,
    message,
    collect_sorted_rows,
)

HOUR_PATH = "/archive/view-event/hourly/2025/02/28/00"


def open_archive(spark, base_dir: Path) -> Archive:
    return Archive(spark, str(base_dir / "archive"))


def write_batch(
    archive: Archive,
    event_messages: list[str],
    job: str = "other",
    route: str = "view-event",
) -> None:
    rows = [(route, "2025/02/28/00", [("open", msg)]) for msg in event_messages]
    with archive.batch(job) as batch:
        batch.write(
            create_df(
                archive.spark,
                f"route string, hour_label string, events {EVENTS_TYPE}",
                rows,
            )
        )


def get_event_messages(envelopes_df) -> list[str]:
    return [msg for (msg,) in collect_sorted_rows(envelopes_df, "events[0].msg")]


@pytest.fixture
def listed(tmp_path) -> str:
    """Write inventory tables for an archive with two committed folders sharing an envelope, and one failed folder."""
    files = [(f"{HOUR_PATH}/{name}", True, 0, at(hours=0)) for name in "abc"]
    files += [
        (f"{HOUR_PATH}/{name}/part.avro", False, 100, at(hours=0)) for name in "abc"
    ]
    files += [(f"{HOUR_PATH}/{name}/_SUCCESS", False, 0, at(hours=2)) for name in "ab"]
    messages_by_folder = {"a": ["x", "y"], "b": ["y", "z"], "c": ["lost"]}
    rows = [
        (f"{HOUR_PATH}/{name}/part.avro", row_no, "view-event", [("open", msg)])
        for name, event_messages in messages_by_folder.items()
        for row_no, msg in enumerate(event_messages)
    ]
    add_file(tmp_path / "in", "archive_files", files)
    add_file(tmp_path / "in", "archive_rows", rows)
    batch_record = (
        f"{HOUR_PATH}/b",
        "archiver",
        "view-event",
        0,
        1,
        None,
        None,
        at(hours=2.5),
    )
    add_file(tmp_path / "in", "batch_records", [batch_record])
    return str(tmp_path / "in")


def test_writes_snappy_avro_with_payload_schema_and_success_marker(spark, tmp_path):
    write_batch(open_archive(spark, tmp_path), ["x"])
    (data_file,) = tmp_path.glob(f"{HOUR_PATH[1:]}/*/*.avro")
    assert (data_file.parent / "_SUCCESS").exists()
    header = data_file.read_bytes().decode("latin-1")
    assert header.startswith("Obj\x01")
    assert "avro.codec\x0csnappy" in header
    assert json.JSONDecoder().raw_decode(header, header.index('{"type"'))[
        0
    ] == json.loads(AVRO_SCHEMA)


@pytest.mark.parametrize("route", ["../up", "_é %2F+*"])
def test_route_with_special_characters_stays_under_root_and_round_trips(
    spark, tmp_path, route
):
    archive = open_archive(spark, tmp_path / "a b+c")
    write_batch(archive, ["x"], route=route)
    assert (
        len(list(tmp_path.glob("a b+c/archive/*/hourly/2025/02/28/00/*/*.avro"))) == 1
    )
    assert collect_sorted_rows(archive.read(), "route", "event_type") == [
        (route, route)
    ]


def test_recover_writes_missing_success_markers_after_crash(
    spark, tmp_path, monkeypatch
):
    def simulate_crash(names):
        raise OSError("stopped")

    archive = open_archive(spark, tmp_path)
    monkeypatch.setattr(archive, "_mark", simulate_crash)
    with pytest.raises(OSError, match="stopped"):
        write_batch(archive, ["x"])
    assert not list(tmp_path.glob(f"{HOUR_PATH[1:]}/*/_SUCCESS"))
    open_archive(spark, tmp_path).recover()
    assert len(list(tmp_path.glob(f"{HOUR_PATH[1:]}/*/_SUCCESS"))) == 1


def test_row_numbers_are_preserved_across_input_splits(spark, tmp_path):
    events_expr = "array(struct(sha2(string(id), 256) AS event_type, string(id) AS msg)) AS events"
    envelopes_df = spark.range(150_000, numPartitions=1).selectExpr(
        "'r' AS event_type", events_expr
    )
    create_envelope_writer(envelopes_df).save(str(tmp_path / "big"))
    assert next(tmp_path.glob("big/*.avro")).stat().st_size > 8 << 20
    rows_df = read_rows(spark, str(tmp_path))
    assert collect_sorted_rows(
        rows_df, "count(*)", "count_if(string(row_no) = event_list[0].msg)"
    ) == [(150_000, 150_000)]


def test_backfill_is_idempotent_and_preserves_other_folders(spark, tmp_path):
    write_batch(open_archive(spark, tmp_path), ["99"])
    for offset in (1, 2):
        add_file(tmp_path, "message_log", [message(offset)])
        report_df = backfills.hourly_layout_write(spark, str(tmp_path), str(tmp_path))
    files_before = list_files_under(tmp_path)
    assert collect_sorted_rows(
        backfills.hourly_layout_write(spark, str(tmp_path), str(tmp_path))
    ) == collect_sorted_rows(report_df)
    assert list_files_under(tmp_path) == files_before
    assert collect_sorted_rows(report_df, "n_envelopes") == [(2,)]
    assert get_event_messages(open_archive(spark, tmp_path).read()) == ["1", "2", "99"]
    assert read_offsets_by_markers(spark, str(tmp_path / "archive")) == [1, 2, 99]


def test_batch_with_many_folders_is_committed_on_executors(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Folder, "move", None)
    add_file(
        tmp_path,
        "message_log",
        [message(hour, ts=at(hours=hour)) for hour in range(MAX_DRIVER_FOLDERS + 1)],
    )
    backfills.hourly_layout_write(spark, str(tmp_path), str(tmp_path / "a b+c"))
    assert read_offsets_by_markers(spark, str(tmp_path / "a b+c/archive")) == list(
        range(MAX_DRIVER_FOLDERS + 1)
    )


def test_redrive_is_idempotent_and_keeps_unrecoverable_rejects(spark, tmp_path):
    add_file(
        tmp_path,
        "message_log",
        [message(1, " View-Event\n"), message(2, "unlisted"), message(3, payload=None)],
    )
    first_run_rows = collect_sorted_rows(
        backfills.reject_redrive(spark, str(tmp_path), str(tmp_path))
    )
    files_before = list_files_under(tmp_path)
    assert (
        collect_sorted_rows(
            backfills.reject_redrive(spark, str(tmp_path), str(tmp_path))
        )
        == first_run_rows
    )
    assert list_files_under(tmp_path) == files_before
    archive = open_archive(spark, tmp_path)
    assert collect_sorted_rows(
        archive.read(), "route", "event_type", "events[0].msg"
    ) == [("view-event", "view-event", "1")]
    assert collect_sorted_rows(archive.store.read(REJECTS), "msg_offset", "reason") == [
        (2, "unrouted"),
        (3, "null_payload"),
    ]


def test_lost_message_backfill_is_idempotent(spark, tmp_path, listed):
    add_file(Path(listed), "message_log", [message(offset) for offset in (1, 2, 3)])
    add_file(
        Path(listed),
        "offset_ledger",
        [(1, "archiver", "processed", "view-event", 0, 2)],
    )
    for _ in range(2):
        report_df = backfills.lost_message_backfill(spark, listed, str(tmp_path))
    assert collect_sorted_rows(report_df, "msg_offset", "cause") == [
        (2, "never_written")
    ]
    assert get_event_messages(open_archive(spark, tmp_path).read()) == ["2"]


def test_compaction_merges_folders_into_new_archive(spark, tmp_path):
    archive = open_archive(spark, tmp_path)
    write_batch(archive, [str(n) for n in range(20)])
    write_batch(archive, [str(n) for n in range(20, 40)])
    tables_dir = str(tmp_path / "tables")
    assert collect_sorted_rows(
        archive_inventory(spark, archive.folder.root, tables_dir),
        "n_folders",
        "n_envelopes",
    ) == [(2, 40)]
    for _ in range(2):
        report_df = maintenance.archive_compaction(
            spark, tables_dir, str(tmp_path / "new"), target_bytes=1
        )
    assert collect_sorted_rows(
        report_df, "n_files_before", "n_envelopes", "n_files_after <= 2"
    ) == [(2, 40, True)]

    compacted = open_archive(spark, tmp_path / "new")
    assert (
        read_offsets_by_markers(spark, archive.folder.root)
        == read_offsets_by_markers(spark, compacted.folder.root)
        == list(range(40))
    )
    (new_folder,) = collect_sorted_rows(compacted.folders(), "folder_path")
    path_mapping = [
        old_folder + new_folder
        for old_folder in collect_sorted_rows(archive.folders(), "folder_path")
    ]
    assert collect_sorted_rows(compacted.store.read(rewrites.REPLACED)) == path_mapping


@pytest.mark.parametrize(
    "job",
    [
        maintenance.archive_compaction,
        maintenance.archive_rehour,
        maintenance.archive_dedup,
    ],
)
def test_in_place_rewrite_raises(spark, tmp_path, listed, job):
    write_batch(open_archive(spark, tmp_path), ["1"])
    files_before = list_files_under(tmp_path)
    with pytest.raises(FileExistsError, match="whole new archive"):
        job(spark, listed, str(tmp_path))
    assert list_files_under(tmp_path) == files_before


def test_compacted_archive_rejects_in_place_compaction_and_backfill(
    spark, tmp_path, listed
):
    maintenance.archive_compaction(spark, listed, str(tmp_path))
    archive_inventory(spark, str(tmp_path / "archive"), str(tmp_path / "own"))
    with pytest.raises(FileExistsError, match="into itself"):
        maintenance.archive_compaction(spark, str(tmp_path / "own"), str(tmp_path))
    add_file(tmp_path, "message_log", [message(1)])
    with pytest.raises(ValueError, match="was written by compaction"):
        backfills.hourly_layout_write(spark, str(tmp_path), str(tmp_path))
    assert get_event_messages(open_archive(spark, tmp_path).read()) == [
        "x",
        "y",
        "y",
        "z",
    ]


def test_rehour_creates_reported_paths_and_records_mapping(spark, tmp_path, listed):
    for _ in range(2):
        report_df = maintenance.archive_rehour(spark, listed, str(tmp_path))
    archive = open_archive(spark, tmp_path)
    new_hour_path = HOUR_PATH.removesuffix("00") + "02"
    path_mapping = [
        (f"{HOUR_PATH}/a", f"{HOUR_PATH}/a"),
        (f"{HOUR_PATH}/b", f"{new_hour_path}/b"),
    ]
    assert (
        collect_sorted_rows(archive.store.read(rewrites.REPLACED))
        == collect_sorted_rows(report_df, "folder_path", "new_path")
        == path_mapping
    )
    committed_folders = {
        marker.parent for marker in tmp_path.glob("archive/*/hourly/**/_SUCCESS")
    }
    assert committed_folders == {
        tmp_path / new_path[1:] for _, new_path in path_mapping
    }
    expected = [
        (f"{HOUR_PATH}/a", "x"),
        (f"{HOUR_PATH}/a", "y"),
        (f"{new_hour_path}/b", "y"),
        (f"{new_hour_path}/b", "z"),
    ]
    assert (
        collect_sorted_rows(archive.read(), "folder_path", "events[0].msg") == expected
    )


def test_inventory_reports_unreadable_files_and_skips_their_rows(spark, tmp_path):
    write_batch(open_archive(spark, tmp_path), ["1", "2"])
    valid_bytes = next(tmp_path.glob(f"{HOUR_PATH[1:]}/*/*.avro")).read_bytes()
    # The corruption in these files is synthetic.
    injected_files = {
        "failed/cut in header.avro": valid_bytes[:30],
        "failed/cut [in block].avro": valid_bytes[:-20],
        "failed/empty.avro": b"",
        "failed/{sound}.avro": valid_bytes,
        "marked/checksum.avro": valid_bytes[:-17]
        + bytes([valid_bytes[-17] ^ 1])
        + valid_bytes[-16:],
        "marked/foreign.avro": valid_bytes.replace(b'"msg"', b'"txt"'),
        "marked/_SUCCESS": b"",
    }
    for name, content in injected_files.items():
        (tmp_path / HOUR_PATH[1:] / name).parent.mkdir(exist_ok=True)
        (tmp_path / HOUR_PATH[1:] / name).write_bytes(content)

    report_df = archive_inventory(
        spark, str(tmp_path / "archive"), str(tmp_path / "tables")
    )
    assert collect_sorted_rows(report_df.drop("route", "hour_label", "n_events")) == [
        (3, 1, 2, 5, 2)
    ]
    assert read_table(spark, str(tmp_path / "tables"), "archive_rows").count() == 4
    unreadable_df = spark.read.parquet(
        str(tmp_path / "tables/unreadable_files.parquet")
    )
    assert collect_sorted_rows(unreadable_df.groupBy("state").count()) == [
        ("damaged", 4),
        ("foreign", 1),
    ]
    with pytest.raises(ValueError, match="marked complete"):
        archive_inventory(spark, str(tmp_path / "archive"), strict=True)


def test_scan_warns_when_skipping_undated_folders(spark, tmp_path, caplog):
    add_file(tmp_path, "message_log", [message(1), message(2, ts=None)])
    backfills.hourly_layout_write(spark, str(tmp_path), str(tmp_path))
    archive_inventory(spark, str(tmp_path / "archive"), str(tmp_path))
    assert (
        maintenance.committed_archive_scan(
            spark, str(tmp_path), layout=Layout(undated=True)
        ).count()
        == 2
    )
    assert "--undated" not in caplog.text
    assert maintenance.committed_archive_scan(spark, str(tmp_path)).count() == 1
    assert "--undated" in caplog.text


def test_dedup_removes_duplicate_envelopes(spark, tmp_path, listed):
    maintenance.archive_dedup(spark, listed, str(tmp_path))
    assert get_event_messages(open_archive(spark, tmp_path).read()) == ["x", "y", "z"]


def test_replay_writes_decodable_message_log(spark, tmp_path, listed):
    maintenance.archive_replay(spark, listed, str(tmp_path))
    assert get_event_messages(
        decode(read_table(spark, str(tmp_path), "message_log"), strict=True)
    ) == ["x", "y", "y", "z"]


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (maintenance.startup_cleanup, {}),
        (maintenance.orphan_outputs, {"remove": True}),
        (maintenance.archive_retention, {"cutoff": at(hours=1)}),
    ],
)
def test_folders_on_purge_list_are_fully_removed_from_listing(
    spark, tmp_path, listed, job, options
):
    job(spark, listed, str(tmp_path), **options)
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "purge_list"))) == [
        (f"{HOUR_PATH}/c", 1, 100)
    ]
    remaining_df = read_table(spark, listed, "archive_files").filter(
        f"file_path NOT LIKE '{HOUR_PATH}/c%'"
    )
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path), "archive_files")
    ) == collect_sorted_rows(remaining_df)


def test_orphans_are_only_reported_by_default(spark, tmp_path, listed):
    assert maintenance.orphan_outputs(spark, listed, str(tmp_path / "out")).count() == 1
    assert not (tmp_path / "out").exists()
