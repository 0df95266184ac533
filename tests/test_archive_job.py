"""Tests for the archive job's crash recovery, restarts and options. All corrupt payloads are synthetic."""

from __future__ import annotations

import time
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from millrace.jobs import backfills, ingest
from millrace.sinks import archive as archives
from millrace.sinks.archive import Archive
from millrace.sinks.rejects import REJECTS
from millrace.sources.logs import TableLog
from millrace.sources.tables import CATCH_UP, Pace
from millrace.streaming.archiver import ArchiveJob, ArchiveSettings
from millrace.streaming.drills import run_until_crash
from tests.building import (
    add_file,
    at,
    read_offsets_by_markers,
    list_files_under,
    create_df,
    message,
    collect_offsets,
    collect_sorted_rows,
)

ONE_FILE_PER_BATCH = Pace(interval_seconds=None, max_files=1)
STEPS = ["received", "written", "marked", "processed"]

# The second batch has a duplicate from the first, a late message that fills an offset gap, and trailing rejects.
FIRST_BATCH = [message(0), message(1, "search-event"), message(3, ts=None)]
SECOND_BATCH = [
    FIRST_BATCH[1],
    message(2),
    message(4, ts=at(hours=1)),
    message(5, "unlisted"),
    message(6, payload=b"\x01"),
]


def make_archive_settings(base_dir: Path, **overrides) -> ArchiveSettings:
    return ArchiveSettings(
        str(base_dir / "archive"), str(base_dir / "state"), **overrides
    )


def create_table_log(spark, base_dir: Path, *files: list[tuple]) -> TableLog:
    for rows in files:
        add_file(base_dir, "message_log", rows)
    return TableLog(spark, str(base_dir))


@pytest.fixture(scope="module")
def drills(spark, pool, tmp_path_factory) -> dict:
    """Crash the second batch at each step, and return futures of the job state after the crash and after a restart."""

    def crash_and_restart(step: str, base_dir: Path) -> list[tuple]:
        log = create_table_log(spark, base_dir, FIRST_BATCH, SECOND_BATCH)
        settings = make_archive_settings(base_dir)

        def snapshot_state() -> tuple:
            job = ArchiveJob(spark, settings)
            archived_offsets = collect_offsets(job.archive.read())
            assert (
                read_offsets_by_markers(spark, settings.archive_dir) == archived_offsets
            )
            return (
                archived_offsets,
                job.archive.store.read(REJECTS).count(),
                collect_sorted_rows(job.offsets())[0][2:],
            )

        assert run_until_crash(
            step,
            lambda on_step: ArchiveJob(spark, settings, on_step).start(
                log, ONE_FILE_PER_BATCH
            ),
            skip=1,
        )
        state_after_crash = snapshot_state()
        ArchiveJob(spark, settings).start(log, ONE_FILE_PER_BATCH).awaitTermination()
        return [
            state_after_crash,
            snapshot_state(),
            Archive(spark, settings.archive_dir).failed().count(),
        ]

    return {
        step: pool.submit(crash_and_restart, step, tmp_path_factory.mktemp(step))
        for step in STEPS
    }


@pytest.mark.parametrize("step", STEPS)
def test_archives_exactly_once_after_crash_at_any_step(drills, step):
    state_after_crash, state_after_restart, n_failed = drills[step].result()
    all_valid_offsets = [0, 1, 2, 3, 4]
    assert (
        state_after_crash
        == {
            "received": ([0, 1, 3], 0, (6, 3)),
            "written": ([0, 1, 3], 0, (6, 3)),
            "marked": (all_valid_offsets, 2, (6, 3)),
            "processed": (all_valid_offsets, 2, (6, 6)),
        }[step]
    )
    assert state_after_restart == (all_valid_offsets, 2, (6, 6))
    # Two uncommitted folders plus their staging folder.
    assert n_failed == (3 if step == "written" else 0)


def test_restart_without_new_messages_writes_nothing(spark, tmp_path):
    settings = make_archive_settings(tmp_path / "out")
    ArchiveJob(spark, settings).start(
        create_table_log(spark, tmp_path, FIRST_BATCH), CATCH_UP
    ).awaitTermination()
    files_before = list_files_under(tmp_path / "out")
    log = create_table_log(
        spark, tmp_path, [], FIRST_BATCH, [message(9, topic="unsubscribed")]
    )
    ArchiveJob(spark, settings).start(log, ONE_FILE_PER_BATCH).awaitTermination()
    assert list_files_under(tmp_path / "out") == files_before


def test_rewind_after_checkpoint_loss_writes_no_duplicates(spark, tmp_path):
    first_job = ArchiveJob(spark, make_archive_settings(tmp_path))
    first_job.start(
        create_table_log(spark, tmp_path, FIRST_BATCH), CATCH_UP
    ).awaitTermination()
    files_before = list_files_under(tmp_path / "archive")

    second_job = ArchiveJob(
        spark,
        replace(
            first_job.settings, state_dir=str(tmp_path / "new-state"), resume="rewind"
        ),
    )
    second_job.ledger.adopt(first_job.ledger.entries())
    second_job.start(
        create_table_log(spark, tmp_path, [message(4)]), CATCH_UP
    ).awaitTermination()
    assert collect_sorted_rows(second_job.starts(), "start_offset") == [(3,)]
    assert collect_offsets(second_job.archive.read()) == [0, 1, 3, 4]
    assert files_before <= list_files_under(tmp_path / "archive")


def test_running_job_picks_up_new_files(spark, tmp_path):
    steps = []
    job = ArchiveJob(spark, make_archive_settings(tmp_path), steps.append)
    query = job.start(create_table_log(spark, tmp_path, []), Pace(interval_seconds=0.5))
    try:
        add_file(tmp_path / "incoming", "message_log", FIRST_BATCH)
        (tmp_path / "incoming/message_log.parquet/000.parquet").rename(
            tmp_path / "message_log.parquet/new.parquet"
        )
        deadline = time.monotonic() + 300
        while "processed" not in steps and time.monotonic() < deadline:
            query.awaitTermination(0.2)
    finally:
        query.stop()
    assert steps == STEPS
    assert collect_offsets(job.archive.read()) == [0, 1, 3]


def test_run_once_processes_only_new_messages(spark, tmp_path):
    def run_job(rows: list[tuple]) -> list[tuple]:
        report_df = ArchiveJob(spark, make_archive_settings(tmp_path)).run_once(
            create_df(spark, "message_log", rows)
        )
        return collect_sorted_rows(report_df, "route", "n_messages")

    assert run_job(FIRST_BATCH) == [("search-event", 1), ("view-event", 2)]
    files_before = list_files_under(tmp_path)
    assert run_job(FIRST_BATCH) == []
    assert list_files_under(tmp_path) == files_before
    assert run_job(FIRST_BATCH + SECOND_BATCH) == [(None, 2), ("view-event", 1)]


def test_fixed_hour_drop_unrouted_and_progress_options(spark, tmp_path):
    overrides = {
        "fixed_hour": "2030-01-02 03:59",
        "on_unrouted": "drop",
        "progress": "archived",
        "routes": "view-event",
    }
    job = ArchiveJob(
        spark, make_archive_settings(tmp_path, partition_count=1, **overrides)
    )
    job.run_once(
        create_df(
            spark,
            "message_log",
            [*FIRST_BATCH, *SECOND_BATCH, message(7, partition_id=1)],
        )
    )
    assert collect_sorted_rows(job.archive.folders(), "route", "hour_label") == [
        ("view-event", "2030/01/02/03")
    ]
    assert collect_offsets(job.archive.read()) == [0, 2, 3, 4]
    assert collect_sorted_rows(
        job.archive.store.read(REJECTS), "msg_offset", "reason", "payload"
    ) == [(6, "corrupt", b"\x01")]
    assert collect_sorted_rows(job.offsets()) == [("view-event", 0, 6, 4)]


def test_fully_rejected_batch_advances_offsets_without_creating_folders(
    spark, tmp_path
):
    job = ArchiveJob(spark, make_archive_settings(tmp_path))
    job.run_once(create_df(spark, "message_log", [message(0, "unlisted")]))
    assert not list((tmp_path / "archive").glob("*/hourly"))
    assert job.archive.read().count() == 0
    assert collect_sorted_rows(job.offsets()) == [("view-event", 0, 0, 0)]


def test_timestamp_after_year_9999_gets_correct_hour_partition(spark, tmp_path):
    job = ArchiveJob(spark, make_archive_settings(tmp_path))
    job.run_once(
        create_df(spark, "message_log", [message(0)]).withColumn(
            "ts", F.timestamp_seconds(F.lit(10**12))
        )
    )
    assert collect_sorted_rows(job.archive.read(), "route", "hour_label") == [
        ("view-event", "+33658/09/27/01")
    ]


def test_spark_job_count_does_not_grow_with_route_count(spark, tmp_path):
    def count_spark_jobs(n_routes: int) -> int:
        routes = [f"route-{i}" for i in range(n_routes)]
        log_df = create_df(
            spark,
            "message_log",
            [message(offset, route) for offset, route in enumerate(routes)],
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", routes[-1])
        ArchiveJob(
            spark, make_archive_settings(tmp_path / routes[-1], routes=routes)
        ).run_once(log_df)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(routes[-1]))

    assert 0 < count_spark_jobs(30) <= count_spark_jobs(2)


def test_failure_on_corrupt_payload_commits_nothing(spark, tmp_path):
    job = ArchiveJob(spark, make_archive_settings(tmp_path, on_corrupt="fail"))
    with pytest.raises(StreamingQueryException, match="at offset 6"):
        job.start(
            create_table_log(spark, tmp_path, SECOND_BATCH), CATCH_UP
        ).awaitTermination()
    assert not (tmp_path / "archive").exists()
    assert job.ledger.is_new()


def test_clients_with_different_routes_share_archive_without_loss_or_duplicates(
    spark, tmp_path
):
    add_file(
        tmp_path, "message_log", [message(1), message(2, "search-event"), message(3)]
    )

    def run_client(client_id: str, routes: str) -> list[tuple]:
        report_df = ingest.stream_archive_etl(
            spark, str(tmp_path), str(tmp_path), client_id=client_id, routes=routes
        )
        return collect_sorted_rows(
            report_df, "outcome", "n_messages", "received_offset", "processed_offset"
        )

    assert run_client("a", "view-event") == [
        ("rejected", 1, 3, 3),
        ("view-event", 2, 3, 3),
    ]
    assert run_client("b", "search-event") == [
        ("rejected", 2, 3, 2),
        ("search-event", 1, 3, 2),
    ]
    backfills.reject_redrive(spark, str(tmp_path), str(tmp_path))
    assert read_offsets_by_markers(spark, str(tmp_path / "archive")) == [1, 2, 3]


def test_incremental_run_counts_already_quarantined_rejects(spark, tmp_path):
    add_file(
        tmp_path,
        "message_log",
        [message(1), message(2, "unlisted"), message(3, payload=None)],
    )
    add_file(tmp_path, "offset_ledger", [])
    backfills.reject_quarantine(spark, str(tmp_path), str(tmp_path))
    report_df = ingest.incremental_archive_run(spark, str(tmp_path), str(tmp_path))
    assert collect_sorted_rows(report_df, "n_archived", "n_rejected", "new_offset") == [
        (1, 2, 3)
    ]
    assert Archive(spark, str(tmp_path / "archive")).store.read(REJECTS).count() == 2


def test_restart_on_existing_archive_reports_current_run_including_replayed_messages(
    spark, tmp_path
):
    add_file(tmp_path, "message_log", [message(offset) for offset in (1, 2, 3)])
    ingest.stream_archive_etl(spark, str(tmp_path), str(tmp_path))
    add_file(tmp_path, "message_log", [message(4)])
    ledger_entries = [
        (n, "archiver", kind, "view-event", 0, 3)
        for n, kind in enumerate(["received", "processed"])
    ]
    add_file(tmp_path, "offset_ledger", ledger_entries)
    report_df = ingest.stream_restart_resume(
        spark, str(tmp_path), str(tmp_path), state_dir=str(tmp_path / "new-state")
    )
    assert collect_sorted_rows(report_df, "n_read", "n_archived", "n_replayed") == [
        (2, 2, 1)
    ]
    assert read_offsets_by_markers(spark, str(tmp_path / "archive")) == [1, 2, 3, 4]


def test_committing_backlog_in_batches_produces_same_report(spark, tmp_path):
    offsets = [*range(20), *range(2**40, 2**40 + 10), 5, 29]
    add_file(
        tmp_path,
        "message_log",
        [
            message(n, ["view-event", "other"][n % 2], partition_id=n % 3)
            for n in offsets
        ],
    )
    add_file(
        tmp_path, "offset_ledger", [(1, "archiver", "processed", "view-event", 0, 3)]
    )
    single_commit_df = ingest.incremental_archive_run(spark, str(tmp_path))
    multi_commit_df = ingest.incremental_archive_run(
        spark, str(tmp_path), str(tmp_path), messages_per_commit=12
    )
    assert collect_sorted_rows(multi_commit_df) == collect_sorted_rows(single_commit_df)
    assert Archive(spark, str(tmp_path / "archive")).folders().count() == 3


def test_large_hour_partition_is_split_across_files_and_deduplicated(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(archives, "MESSAGES_PER_FILE", 20)
    job = ArchiveJob(spark, make_archive_settings(tmp_path))
    job.run_once(
        create_df(spark, "message_log", [message(offset % 50) for offset in range(100)])
    )
    assert collect_offsets(job.archive.read()) == list(range(50))
    assert len(list(tmp_path.glob("archive/*/hourly/**/*.avro"))) > 1


def test_spark_job_count_per_micro_batch_is_bounded(spark, tmp_path):
    log = create_table_log(
        spark, tmp_path, *([message(offset)] for offset in (1, 2, 3))
    )
    job_counts = []

    def record_job_count(step: str) -> None:
        if step == "processed":
            job_group_id = spark.sparkContext.getLocalProperty("spark.jobGroup.id")
            job_counts.append(
                len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group_id))
            )

    ArchiveJob(spark, make_archive_settings(tmp_path), record_job_count).start(
        log, ONE_FILE_PER_BATCH
    ).awaitTermination()
    assert 0 < job_counts[2] - job_counts[1] <= 25


def test_startup_lists_failed_folders_from_any_writer_without_modifying_them(
    spark, tmp_path
):
    hour_dir = tmp_path / "archive/view-event/hourly/2025/02/28/00"
    for name in ("whole/_SUCCESS", "failed/part.avro", "false/._SUCCESS.crc"):
        (hour_dir / name).parent.mkdir(parents=True)
        (hour_dir / name).write_bytes(b"Obj")
    files_before = list_files_under(hour_dir)
    job = ArchiveJob(spark, make_archive_settings(tmp_path))
    job.start(
        create_table_log(spark, tmp_path, [message(1)]), CATCH_UP
    ).awaitTermination()
    assert collect_sorted_rows(
        job.archive.failed(), "substring_index(folder_path, '/', -1)"
    ) == [("failed",), ("false",)]
    assert files_before < list_files_under(hour_dir)
    assert collect_offsets(job.archive.read()) == [1]
