"""Tests for get_next_slices with readers at widely separated offsets in a partition that spans many offset blocks."""

from __future__ import annotations

from itertools import accumulate

import pytest

from millrace.operators.slices import get_next_slices
from millrace.plans import lookup
from tests.building import create_df

SIZES_BY_OFFSET = {offset: offset % 7 for offset in range(0, 1_000_000, 9_973)}
# Each client's processed offset and fetch size.
READERS = {
    "new": (None, 40),
    "tight": (65_535, 1),
    "midway": (498_650, 60),
    "last": (990_000, 99),
    "done": (10**7, 9),
}


def compute_expected_slice(client_id: str) -> list[tuple]:
    processed_offset, fetch_size = READERS[client_id]
    pending_offsets = [
        offset
        for offset in SIZES_BY_OFFSET
        if processed_offset is None or offset > processed_offset
    ]
    running_totals = zip(
        pending_offsets,
        accumulate(SIZES_BY_OFFSET[offset] for offset in pending_offsets),
    )
    return [
        (client_id, offset, total)
        for offset, total in running_totals
        if total <= fetch_size or offset == pending_offsets[0]
    ]


@pytest.mark.parametrize("small_rows", [lookup.MAX_SMALL_ROWS, 0])
def test_next_slices_respect_per_reader_offset_and_fetch_size(
    spark, monkeypatch, small_rows
):
    monkeypatch.setattr(lookup, "MAX_SMALL_ROWS", small_rows)
    subscriptions_df = create_df(
        spark,
        "client_id string, topics string, partition_count int, base_path string, fetch_size_bytes int",
        [
            (client_id, "t", 1, "/", fetch_size)
            for client_id, (_, fetch_size) in READERS.items()
        ],
    )
    ledger_df = create_df(
        spark,
        "entry_id bigint, client_id string, kind string, topic string, partition_id bigint, msg_offset bigint",
        [
            (1, client_id, "processed", "t", 0, offset)
            for client_id, (offset, _) in READERS.items()
            if offset is not None
        ],
    )
    messages = [
        ("t", 0, offset, bytes(size)) for offset, size in SIZES_BY_OFFSET.items()
    ]
    log_df = create_df(
        spark,
        "topic string, partition_id bigint, msg_offset bigint, payload binary",
        messages + messages[::3],
    )
    slices_df = get_next_slices(subscriptions_df, ledger_df, log_df).select(
        "client_id", "msg_offset", "running_bytes"
    )
    assert sorted(map(tuple, slices_df.collect())) == sorted(
        row for client_id in READERS for row in compute_expected_slice(client_id)
    )
