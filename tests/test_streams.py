"""Tests for streaming restarts, batch replays, empty batches and the receiver entry points."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import StreamingQueryException

from millrace.jobs import ingest, offsets, streams
from millrace.model import Subscription
from millrace.operators.log import union_streams
from millrace.sinks.store import Store
from millrace.sources.logs import TableLog
from millrace.sources.tables import CATCH_UP, Pace, stream_table
from millrace.streaming import receiver
from tests.building import (
    add_file,
    at,
    list_files_under,
    create_df,
    message,
    collect_sorted_rows,
)

OFFSET_NODE_PREFIX = "/readers/c/view-event"
OFFSET_RANGES_SCHEMA = (
    "topic string, partition_id bigint, earliest_offset bigint, log_end bigint"
)


def make_subscription(client_id: str = "c", **overrides) -> Subscription:
    defaults = Subscription(
        client_id, "view-event", None, "/readers", "state.invalid", "broker.invalid"
    )
    return defaults._replace(**overrides)


def collect_batches(stream_df, checkpoint_dir) -> list[list[tuple]]:
    """Run the stream and return the sorted (partition, offset) pairs of each micro-batch."""
    batches = []

    def collect_batch(batch_df, batch_id: int) -> None:
        batches.append(collect_sorted_rows(batch_df, "partition_id", "msg_offset"))

    writer = stream_df.writeStream.foreachBatch(collect_batch)
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(checkpoint_dir)
    ).awaitTermination()
    return batches


def remove_last_commit(output_dir) -> None:
    """Clear the checkpoint's commit log to simulate a crash between writing and committing a batch."""
    for path in (output_dir / "_checkpoint" / "commits").iterdir():
        path.unlink()


def test_client_stream_resumes_from_offset_docs(spark, tmp_path):
    add_file(
        tmp_path,
        "message_log",
        [message(offset, partition_id=p) for p in range(3) for offset in (1, 2, 3)],
    )
    docs = [
        (1, f"{OFFSET_NODE_PREFIX}/partition-0", '{"offset":3}'),
        (2, f"{OFFSET_NODE_PREFIX}/process/partition-0", '{"offset":2}'),
    ]
    log = TableLog(spark, str(tmp_path))
    stream_df = receiver.create_stream(
        make_subscription(partition_count=2), log, create_df(spark, "offset_docs", docs)
    )
    assert collect_batches(stream_df, tmp_path / "checkpoint") == [
        [(0, 2), (0, 3), (1, 1), (1, 2), (1, 3)]
    ]


def test_receiver_stream_reports_problems_preserves_start_offsets_and_writes_offset_docs(
    spark, tmp_path
):
    add_file(
        tmp_path,
        "subscriptions",
        [make_subscription(), make_subscription("d", broker_port=0)],
    )
    # The truncated offset document is synthetic test data.
    docs = [
        (1, f"{OFFSET_NODE_PREFIX}/partition-0", '{"offset":99}'),
        (2, "/readers/d/view-event/partition-0", '{"offs'),
    ]
    add_file(tmp_path, "offset_docs", docs)
    for rows in (
        [message(1, msg_key=b"\xff")],
        [message(2, payload=b"\x01"), message(1, msg_key=b"\xff")],
    ):
        add_file(tmp_path, "message_log", rows)
        ingest.receiver_stream(spark, str(tmp_path), str(tmp_path / "out"))

    store = Store(spark, str(tmp_path / "out"))
    assert collect_sorted_rows(store.read(receiver.RECORDS)) == [
        ("c", *rows[0]),
        ("d", *rows[1]),
        ("d", *rows[0]),
    ]
    assert collect_sorted_rows(
        store.read(receiver.PROBLEMS), "client_id", "subject"
    ) == [("d", docs[1][1]), ("d", "broker_port")]
    written_docs = dict(
        collect_sorted_rows(store.read(receiver.RECEIVED_DOCS), "node_path", "doc")
    )
    assert {path: json.loads(doc)["offset"] for path, doc in written_docs.items()} == {
        docs[0][1]: 2,
        docs[1][1]: 2,
    }


def test_max_bytes_splits_batches_without_stalling(spark, tmp_path):
    for offset in (1, 2):
        add_file(tmp_path, "message_log", [message(offset)])
    stream_df = stream_table(spark, str(tmp_path), "message_log", Pace(max_bytes=1))
    assert collect_batches(stream_df, tmp_path / "checkpoint") == [[(0, 1)], [(0, 2)]]


def test_stream_table_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="message_log"):
        stream_table(spark, str(tmp_path / "misspelt"), "message_log")


def test_union_streams_preserves_duplicates(spark, tmp_path):
    add_file(tmp_path, "message_log", [message(1)])
    stream_df = stream_table(spark, str(tmp_path), "message_log", CATCH_UP)
    assert union_streams(stream_df) is stream_df
    assert collect_batches(
        union_streams(stream_df, stream_df), tmp_path / "checkpoint"
    ) == [[(0, 1), (0, 1)]]


@pytest.mark.parametrize(
    ("job", "count"),
    [
        (streams.stream_hourly_event_counts, "n_events"),
        (streams.union_streams, "n_records"),
    ],
)
def test_replayed_batch_is_not_double_counted(spark, tmp_path, job, count):
    add_file(tmp_path, "subscriptions", [make_subscription()])
    add_file(tmp_path, "message_log", [message(1), message(2)])
    job(spark, str(tmp_path), str(tmp_path / "out"))
    remove_last_commit(tmp_path / "out")
    add_file(tmp_path, "message_log", [message(0)])
    assert collect_sorted_rows(
        job(spark, str(tmp_path), str(tmp_path / "out")), count
    ) == [(3,)]


def test_tombstone_persists_across_restart_unless_superseded_by_higher_offset(
    spark, tmp_path
):
    add_file(
        tmp_path,
        "message_log",
        [
            message(5, msg_key=b"a", payload=None),
            message(6, msg_key=b"b", payload=None),
        ],
    )
    assert (
        streams.stream_key_upsert(spark, str(tmp_path), str(tmp_path / "out")).count()
        == 0
    )
    add_file(
        tmp_path, "message_log", [message(4, msg_key=b"a"), message(7, msg_key=b"b")]
    )
    keys_df = streams.stream_key_upsert(spark, str(tmp_path), str(tmp_path / "out"))
    assert collect_sorted_rows(keys_df, "key_hex", "msg_offset") == [("62", 7)]


def test_replay_and_late_fetch_do_not_change_received_offset(spark, tmp_path):
    add_file(
        tmp_path,
        "offset_ledger",
        [(1, "c", "received", "t", 0, 50, None, None, at(hours=0))],
    )
    add_file(tmp_path, "fetch_responses", [(8, "c", "t", 0, 10, [10, 11], 0)])
    offsets.received_offsets_commit(spark, str(tmp_path), str(tmp_path / "out"))
    remove_last_commit(tmp_path / "out")
    add_file(tmp_path, "fetch_responses", [(7, "c", "t", 0, 90, [90], 0)])
    report_df = offsets.received_offsets_commit(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert collect_sorted_rows(report_df, "received_offset", "outcome") == [
        (11, "lowered")
    ]


def test_batch_without_deliveries_writes_no_output(spark, tmp_path):
    idle_responses = [
        (1, "c", "t", 0, 10, [], 0),
        (2, "c", "t", 0, 10, [9], 0),
        (3, "c", "t", 0, 10, None, 6),
    ]
    add_file(tmp_path, "fetch_responses", idle_responses)
    assert (
        streams.stream_micro_batches(
            spark, str(tmp_path), str(tmp_path / "out")
        ).count()
        == 0
    )
    assert not list_files_under(tmp_path / "out")


def test_preview_prints_first_ten_records_of_batch(spark, tmp_path, capsys):
    add_file(tmp_path, "message_log", [message(offset) for offset in range(12)])
    preview_df = streams.stream_preview(spark, str(tmp_path))
    assert capsys.readouterr().out.count("view-event") == 10
    assert collect_sorted_rows(preview_df, "line_no", "msg_offset", "has_more") == [
        (n + 1, n, True) for n in range(10)
    ]


def test_archive_tail_loads_each_file_once_after_directory_is_complete(spark, tmp_path):
    archive_dir = "/archive/view-event/hourly/2025/02/28/00/a"
    add_file(
        tmp_path,
        "archive_rows",
        [(f"{archive_dir}/{n}.avro", 0, "view-event", [("open", "")]) for n in (1, 2)],
    )
    listing_steps = [
        (
            [
                (f"{archive_dir}/_SUCCESS", False, 0),
                (f"{archive_dir}/1.avro", False, 9),
            ],
            [],
        ),
        ([(archive_dir, True, 0)], [(1,)]),
        (
            [
                (f"{archive_dir}/copy_SUCCESS", False, 0),
                (f"{archive_dir}/2.avro", False, 9),
            ],
            [(2,)],
        ),
    ]
    for entries, expected_counts in listing_steps:
        add_file(tmp_path, "archive_files", entries)
        assert (
            collect_sorted_rows(
                streams.stream_archive_tail(
                    spark, str(tmp_path), str(tmp_path / "out")
                ),
                "n_events",
            )
            == expected_counts
        )


def test_archive_tail_loads_rows_arriving_after_file_listing(spark, tmp_path):
    archive_dir = "/archive/view-event/hourly/2025/02/28/00/a"
    files = [
        (archive_dir, True, 0),
        *(
            (f"{archive_dir}/{name}", False, 9)
            for name in ("_SUCCESS", "1.avro", "2.avro")
        ),
    ]
    add_file(tmp_path, "archive_files", files)
    for name, expected_counts in [
        ("other.avro", []),
        ("1.avro", [(1,)]),
        ("2.avro", [(2,)]),
    ]:
        add_file(
            tmp_path,
            "archive_rows",
            [(f"{archive_dir}/{name}", 0, "view-event", [("open", "")])],
        )
        assert (
            collect_sorted_rows(
                streams.stream_archive_tail(
                    spark, str(tmp_path), str(tmp_path / "out")
                ),
                "n_events",
            )
            == expected_counts
        )


def test_consumer_resumes_from_own_offset_docs_and_commits_only_delivered_offsets(
    spark, tmp_path
):
    log = TableLog(spark, str(tmp_path))
    delivered_batches = []

    def run_consumer(
        run_name: str,
        docs_df,
        handler=lambda records_df: delivered_batches.append(
            collect_sorted_rows(records_df, "msg_offset")
        ),
    ):
        store = Store(spark, str(tmp_path / run_name))
        receiver.consume(
            make_subscription(), log, docs_df, store, handler, CATCH_UP
        ).awaitTermination()
        return receiver.documents(store)

    add_file(tmp_path, "message_log", [message(1), message(2), message(2)])
    docs_df = run_consumer("first", create_df(spark, "offset_docs", []))
    assert docs_df.dtypes == create_df(spark, "offset_docs", []).dtypes
    add_file(tmp_path, "message_log", [message(3)])
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        run_consumer("failed", docs_df, lambda records_df: 1 / 0)
    assert receiver.documents(Store(spark, str(tmp_path / "failed"))).isEmpty()
    docs_df = docs_df.union(run_consumer("second", docs_df))
    assert delivered_batches == [[(1,), (2,)], [(2,), (3,)]]
    assert collect_batches(
        receiver.create_stream(make_subscription(), log, docs_df),
        tmp_path / "checkpoint",
    ) == [[(0, 3)]]


def test_new_client_receives_full_log_without_redelivery_to_existing_clients(
    spark, tmp_path
):
    add_file(tmp_path, "offset_docs", [])
    for subscription, msg_offsets in [
        (make_subscription("c"), (1, 2)),
        (make_subscription("d"), (3,)),
    ]:
        add_file(tmp_path, "subscriptions", [subscription])
        add_file(tmp_path, "message_log", map(message, msg_offsets))
        records_df = ingest.receiver_stream(spark, str(tmp_path), str(tmp_path / "out"))
    assert collect_sorted_rows(records_df, "client_id", "msg_offset") == [
        (client_id, n) for client_id in "cd" for n in (1, 2, 3)
    ]


@pytest.mark.parametrize(
    ("rule", "resets", "handed_on"),
    [
        ("latest", [(3, 7), (8, 2)], [1, 2, 2, 7]),
        ("earliest", [(3, 5), (8, 1)], [1, 1, 2, 2, 5, 6, 7]),
    ],
)
def test_running_consumer_resets_when_offsets_expire_or_log_is_recreated(
    spark, tmp_path, rule, resets, handed_on
):
    log = TableLog(spark, str(tmp_path))
    store = Store(spark, str(tmp_path / "out"))
    log_states = [
        ([1, 2], (1, 3)),
        ([5, 6], (5, 7)),
        ([7], (5, 8)),
        ([1], (1, 2)),
        ([2], (1, 3)),
    ]
    for msg_offsets, _ in log_states:
        add_file(tmp_path, "message_log", map(message, msg_offsets))

    def handle_batch(records_df) -> dict:
        log_states.pop(0)
        return receiver.keep_records(records_df)

    log.expires, log.ranges = True, lambda: create_df(
        spark, OFFSET_RANGES_SCHEMA, [("view-event", 0, *log_states[0][1])]
    )
    docs_df = create_df(spark, "offset_docs", [])
    trigger_config = Pace(interval_seconds=None, max_files=1)
    receiver.consume(
        make_subscription(),
        log,
        docs_df,
        store,
        handle_batch,
        trigger_config,
        on_out_of_range=rule,
    ).awaitTermination()
    assert (
        collect_sorted_rows(store.read(receiver.RESETS), "reset_from", "reset_to")
        == resets
    )
    assert collect_sorted_rows(store.read(receiver.RECORDS), "msg_offset") == [
        (offset,) for offset in handed_on
    ]
    assert collect_sorted_rows(
        receiver.summarize_deliveries(store), "stored_offset"
    ) == [(2,)]
