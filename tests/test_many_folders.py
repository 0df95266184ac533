"""Tests for writing an archive of many small batches, with one folder per batch."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from millrace import task_files
from millrace.filesystem import Folder
from millrace.functions.avro_frames import (
    BLOCK_BYTES,
    SOUND,
    SYNC_BYTES,
    validate_container,
)
from millrace.functions.envelopes import AVRO_SCHEMA
from millrace.jobs.archive import archive_rehour
from millrace.model import EVENTS_TYPE
from millrace.sinks.archive import Archive
from tests.building import (
    add_file,
    at,
    read_offsets_by_markers,
    create_df,
    collect_sorted_rows,
)

DAY_PATH = "view-event/hourly/2025/02/28"


def add_folders(data_dir: Path, n_folders: int) -> None:
    """Write tables of complete hour-00 folders with batch times in hour 02, each with its index as its only event."""
    paths = [f"/archive/{DAY_PATH}/00/{index}" for index in range(n_folders)]
    files = [
        (path + suffix, not suffix, 0)
        for path in paths
        for suffix in ("", "/part.avro", "/_SUCCESS")
    ]
    rows = [
        (f"{path}/part.avro", 0, "view-event", [("open", str(index))])
        for index, path in enumerate(paths)
    ]
    batch_records = [
        (path, "archiver", "view-event", 0, 1, None, None, at(hours=2))
        for path in paths
    ]
    add_file(data_dir, "archive_files", files)
    add_file(data_dir, "archive_rows", rows)
    add_file(data_dir, "batch_records", batch_records)


def write_folders(
    archive: Archive, folder_names: list[str], envelopes: list[tuple]
) -> None:
    envelopes_df = create_df(
        archive.spark,
        f"name string, event_type string, events {EVENTS_TYPE}",
        envelopes,
    )
    with archive.batch("other") as batch:
        batch.write_folders(
            envelopes_df, create_df(archive.spark, "name string", zip(folder_names))
        )


def test_archive_rehour_avoids_per_folder_cleanup_on_driver(
    spark, tmp_path, monkeypatch
):
    n_folders = 200
    removed_paths = []
    original_remove = Folder.remove_own

    def record_and_remove(folder, name):
        removed_paths.extend((tmp_path / "archive" / name).rglob("*"))
        original_remove(folder, name)

    monkeypatch.setattr(Folder, "remove_own", record_and_remove)
    add_folders(tmp_path / "in", n_folders)
    archive_rehour(spark, str(tmp_path / "in"), str(tmp_path))
    archive = Archive(spark, str(tmp_path / "archive"))
    expected = [
        (index, f"/archive/{DAY_PATH}/02/{index}") for index in range(n_folders)
    ]
    assert (
        collect_sorted_rows(archive.read(), "int(events[0].msg)", "folder_path")
        == expected
    )
    assert not list(tmp_path.glob("archive/_staging/*"))
    assert len(removed_paths) < n_folders / 10


@pytest.mark.parametrize("reachable", [True, False])
def test_write_folders_stores_envelopes_on_any_filesystem(
    spark, tmp_path, monkeypatch, reachable
):
    monkeypatch.setattr(task_files, "tasks_can_reach", lambda folder: reachable)
    special_dir, nulls_dir, empty_dir = (
        f"{DAY_PATH}/00/{name}" for name in ("é %2F+", "bare", "empty")
    )
    events = [("é", "\x00😀"), ("open", "x" * 64), ("open", "y" * 8_192)]
    envelopes = [
        (special_dir, "r", events),
        (nulls_dir, None, None),
        (special_dir, "r", events),
        (nulls_dir, "r", [None, (None, "z")]),
    ]
    archive = Archive(spark, str(tmp_path / "a b+c"))
    write_folders(archive, [special_dir, nulls_dir, empty_dir, special_dir], envelopes)

    archived_df = archive.read().select("*", archive.name_of())
    actual = collect_sorted_rows(
        archived_df, "name", "event_type", "events.event_type", "events.msg"
    )
    duplicate_row = (special_dir, "r", *map(list, zip(*events)))
    assert actual == [
        (nulls_dir, "", [], []),
        (nulls_dir, "r", ["", ""], ["", "z"]),
        duplicate_row,
        duplicate_row,
    ]
    assert collect_sorted_rows(archive.folders(), "name") == [
        (nulls_dir,),
        (empty_dir,),
        (special_dir,),
    ]
    complete_dirs = {
        marker.parent for marker in tmp_path.glob(f"a b+c/{DAY_PATH}/00/*/_SUCCESS")
    }
    assert complete_dirs == {
        tmp_path / "a b+c" / name for name in (special_dir, nulls_dir, empty_dir)
    }


def test_large_folder_is_written_as_snappy_avro_with_bounded_blocks(spark, tmp_path):
    folder_name = f"{DAY_PATH}/00/large"
    offsets = list(range(25_000))
    write_folders(
        Archive(spark, str(tmp_path)),
        [folder_name],
        [(folder_name, "r", [("open", str(n))]) for n in offsets],
    )
    assert read_offsets_by_markers(spark, str(tmp_path)) == offsets

    (data_file,) = tmp_path.glob(f"{folder_name}/*.avro")
    content = data_file.read_bytes()
    with data_file.open("rb") as file:
        assert validate_container(file, len(content)) == (SOUND, len(offsets))
    header, *blocks, _ = (
        part.decode("latin-1") for part in content.split(content[-SYNC_BYTES:])
    )
    assert "avro.codec\x0csnappy" in header
    assert json.JSONDecoder().raw_decode(header, header.index('{"type"'))[
        0
    ] == json.loads(AVRO_SCHEMA)
    assert len(blocks) > 1
    assert max(map(len, blocks)) < BLOCK_BYTES


def test_task_retries_do_not_duplicate_envelopes(spark, tmp_path, monkeypatch):
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def map_in_arrow_twice(df, *args):
        original_map_in_arrow(df, *args).collect()
        return original_map_in_arrow(df, *args)

    add_folders(tmp_path / "in", 5)
    with monkeypatch.context() as patch:
        patch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_twice)
        archive_rehour(spark, str(tmp_path / "in"), str(tmp_path))
    assert read_offsets_by_markers(spark, str(tmp_path / "archive")) == list(range(5))


def test_move_file_raises_when_staged_file_is_missing(tmp_path):
    with pytest.raises(FileNotFoundError):
        task_files.TaskFolder(f"file:{tmp_path}").move_file(
            "staged", "folder/part.avro"
        )
