from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from millrace.filesystem import Folder
from millrace.operators.ledger import get_stored_offsets
from millrace.sinks import store as stores
from millrace.sinks.ledger import Ledger
from millrace.sinks.seen import SEEN_FETCHES
from millrace.sinks.store import ConcurrentWriteError, Store, Table, merge_by
from tests.building import at, list_files_under, create_df, collect_sorted_rows

TABLE_SCHEMA = "key string, n bigint"
LINES_TABLE = Table("lines", TABLE_SCHEMA)
SUMS_TABLE = Table("sums", TABLE_SCHEMA, merge_by(["key"], n="sum"))
OFFSETS_SCHEMA = "client_id string, topic string, partition_id bigint, msg_offset bigint, broker_host string, broker_port int"


def test_commit_is_idempotent_per_label_after_reopening(spark, tmp_path):
    df = create_df(spark, TABLE_SCHEMA, [("a", 1), ("a", 2)])
    for label in ("first", "first", "second"):
        Store(spark, str(tmp_path)).commit(label, add={LINES_TABLE: df, SUMS_TABLE: df})
    store = Store(spark, str(tmp_path))
    assert store.read(LINES_TABLE).count() == 4
    assert collect_sorted_rows(store.read(SUMS_TABLE)) == [("a", 6)]


def test_commit_is_atomic_when_write_fails(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    df = create_df(spark, TABLE_SCHEMA, [("a", 1)])
    store.commit("first", add={LINES_TABLE: df, SUMS_TABLE: df})
    failing_df = spark.range(2).selectExpr("'b' AS key", "1 div id AS n")
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        store.commit("second", add={LINES_TABLE: df}, replace={SUMS_TABLE: failing_df})
    for instance in (store, Store(spark, str(tmp_path))):
        assert (
            collect_sorted_rows(instance.read(LINES_TABLE))
            == collect_sorted_rows(instance.read(SUMS_TABLE))
            == [("a", 1)]
        )
        assert not instance.has("second")


def test_stale_writer_raises_concurrent_write_error(spark, tmp_path):
    stale_store = Store(spark, str(tmp_path))
    fresh_store = Store(spark, str(tmp_path))
    fresh_store.commit(
        "fresh", add={LINES_TABLE: create_df(spark, TABLE_SCHEMA, [("a", 1)])}
    )
    with pytest.raises(ConcurrentWriteError):
        stale_store.commit(
            "stale", replace={LINES_TABLE: create_df(spark, TABLE_SCHEMA, [("b", 2)])}
        )
    assert collect_sorted_rows(Store(spark, str(tmp_path)).read(LINES_TABLE)) == [
        ("a", 1)
    ]


def test_small_deltas_to_large_table_are_merged_on_read_until_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "SMALL_PART_BYTES", 0)
    monkeypatch.setattr(stores, "MAX_PARTS", 3)
    store = Store(spark, str(tmp_path))
    store.commit(
        "base",
        add={
            SUMS_TABLE: spark.range(20_000).selectExpr("string(id) AS key", "1L AS n")
        },
    )
    for step, n_parts in enumerate([2, 3, 1], 1):
        store.commit(
            f"change-{step}",
            add={SUMS_TABLE: create_df(spark, TABLE_SCHEMA, [("7", 10)])},
        )
        assert len(store.parts(SUMS_TABLE)) == n_parts
        assert collect_sorted_rows(store.read(SUMS_TABLE), "count(*)", "max(n)") == [
            (20_000, 1 + 10 * step)
        ]


def test_cleanup_removes_only_versions_written_in_same_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "GRACE_SECONDS", 0)
    df = create_df(spark, TABLE_SCHEMA, [("a", 1)])
    Store(spark, str(tmp_path)).commit("earlier", add={SUMS_TABLE: df})
    store = Store(spark, str(tmp_path))
    store.commit("superseded", add={SUMS_TABLE: df})
    store.commit("latest", add={SUMS_TABLE: df})
    assert sorted(path.name.split(".")[1] for path in tmp_path.glob("sums/*/*")) == [
        "earlier",
        "latest",
    ]
    assert collect_sorted_rows(Store(spark, str(tmp_path)).read(SUMS_TABLE)) == [
        ("a", 3)
    ]


@pytest.mark.parametrize("store_zero", [False, True])
def test_processed_offsets_increase_monotonically(spark, tmp_path, store_zero):
    stored_offsets = {2: 5, 3: 5, 4: 9, 5: 5}
    candidate_offsets = {0: 5, 1: 0, 2: 3_000_000_000, 3: 5, 4: 5}
    ledger = Ledger(spark, str(tmp_path))
    ledger.adopt(
        create_df(
            spark,
            "offset_ledger",
            [
                (p, "c", "processed", "t", p, offset)
                for p, offset in stored_offsets.items()
            ],
        )
    )
    candidates_df = create_df(
        spark,
        OFFSETS_SCHEMA,
        [("c", "t", p, offset) for p, offset in candidate_offsets.items()],
    )
    ledger.advance(candidates_df, store_zero=store_zero)

    expected = {0: 5, 2: 3_000_000_000, 3: 5, 4: 9, 5: 5} | (
        {1: 0} if store_zero else {}
    )
    assert (
        dict(
            collect_sorted_rows(
                get_stored_offsets(ledger.entries()), "partition_id", "processed_offset"
            )
        )
        == expected
    )
    assert collect_sorted_rows(
        ledger.entries(), "count(*)", "count(DISTINCT entry_id)"
    ) == [(6 + store_zero,) * 2]
    files_before = list_files_under(tmp_path)
    ledger.advance(candidates_df, store_zero=store_zero)
    assert list_files_under(tmp_path) == files_before


def test_compaction_keeps_last_written_received_offset(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path))
    for offset in (9, 4):
        ledger.record(
            f"to-{offset}",
            create_df(
                spark,
                f"kind string, {OFFSETS_SCHEMA}",
                [("received", "c", "t", 0, offset)],
            ),
        )
    assert ledger.entries().count() == 2
    ledger.compact(at(days=100_000))
    assert collect_sorted_rows(
        Ledger(spark, str(tmp_path)).entries(), "msg_offset"
    ) == [(4,)]


def test_open_lists_only_latest_commit_pages_and_read_finds_all_parts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "COMMITS_PER_PAGE", 2)
    store = Store(spark, str(tmp_path))
    df = create_df(spark, TABLE_SCHEMA, [("a", 1)])
    for batch_id in range(20):
        store.commit(
            f"batch-{batch_id}",
            add={LINES_TABLE: df, SUMS_TABLE: df} if batch_id in (0, 9, 19) else None,
        )
    listed_dirs = []
    original_children = Folder.children
    monkeypatch.setattr(
        Folder,
        "children",
        lambda folder, name: listed_dirs.append(name)
        or original_children(folder, name),
    )
    store = Store(spark, str(tmp_path))
    assert store.has("batch-19") and collect_sorted_rows(store.read(SUMS_TABLE)) == [
        ("a", 3)
    ]
    assert {int(name[-10:]) for name in listed_dirs if "/" in name} == {8, 9}
    assert store.read(LINES_TABLE).count() == 3


@pytest.mark.parametrize("gap", [100, 10**9])
def test_state_reads_do_not_grow_with_history_and_late_duplicates_are_dropped(
    spark, tmp_path, gap
):
    def count_state_rows_read(history_size: int) -> int:
        store = Store(spark, str(tmp_path / str(history_size)))
        history_df = (
            spark.range(history_size).filter(f"id % {gap} <> 7").toDF("fetch_id")
        )
        store.commit(
            "history", add={SEEN_FETCHES.table: SEEN_FETCHES.marks(history_df)}
        )
        batch_df = create_df(
            spark, "fetch_id bigint", [(6,), (7,), (history_size - 1,), (history_size,)]
        )
        assert collect_sorted_rows(SEEN_FETCHES.unseen(store, batch_df)) == [
            (7,),
            (history_size,),
        ]
        pruned_state_df = SEEN_FETCHES.nearby(store, batch_df)
        assert (
            "GreaterThanOrEqual(last_word"
            in pruned_state_df._jdf.queryExecution().executedPlan().toString()
        )
        return pruned_state_df.count()

    assert count_state_rows_read(1_100_000) == count_state_rows_read(110_000_000) == 2


def test_seen_offsets_merge_into_ranges_regardless_of_arrival_order(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    seen_ids = set()
    all_ids_df = spark.range(-200, 900).toDF("fetch_id")
    for step, ids in enumerate(
        [
            range(-130, 200),
            range(260, 700, 2),
            [5, 300],
            range(261, 704),
            range(200, 260),
        ]
    ):
        bitmaps_df = SEEN_FETCHES.marks(create_df(spark, "fetch_id bigint", zip(ids)))
        store.commit(f"step-{step}", add={SEEN_FETCHES.table: bitmaps_df})
        seen_ids.update(ids)
        assert collect_sorted_rows(SEEN_FETCHES.unseen(store, all_ids_df)) == [
            (n,) for n in range(-200, 900) if n not in seen_ids
        ]
    # Expect one partially filled bitmap word, and a range of full words on each side of a block boundary.
    assert collect_sorted_rows(store.read(SEEN_FETCHES.table), "word", "last_word") == [
        (-3, -3),
        (-2, -1),
        (0, 10),
    ]
