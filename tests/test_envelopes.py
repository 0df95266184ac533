"""Tests for payload encoding and decoding. All corrupt payloads are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from millrace.functions import avro_scan
from millrace.functions.envelopes import encode_payload
from millrace.model import EVENTS_TYPE
from millrace.operators import envelopes
from tests import wire
from tests.building import create_df, message, collect_sorted_rows

event_lists = st.lists(st.tuples(st.text(max_size=5), st.text(max_size=80)), max_size=4)
valid_payloads = st.builds(
    wire.envelope, st.text(max_size=9), event_lists, event_lists, sized=st.booleans()
)


@st.composite
def damaged_payloads(draw) -> bytes:
    payload = draw(valid_payloads)
    position = draw(st.integers(0, len(payload)))
    noise = (
        st.binary(max_size=3)
        | st.integers(-(2**63), 2**63 - 1).map(wire.number)
        | st.just(b"\xff" * 9)
    )
    return (
        payload[:position]
        + draw(noise)
        + payload[draw(st.integers(position, len(payload))) :]
    )


def scan_payloads(payloads: list[bytes | None], salvage: bool = False) -> list[tuple]:
    """Return the scan results, asserting that vectorized, scalar and mixed decoding all agree."""
    results = []
    for n_copies in (
        1,
        avro_scan.SCALAR_DECODE_THRESHOLD // 2,
        avro_scan.SCALAR_DECODE_THRESHOLD + 1,
    ):
        # Use a slice because Arrow arrays from Spark may have a nonzero buffer offset.
        array = pa.array([b"\xff\xff", *payloads * n_copies], pa.binary()).slice(1)
        results.append(
            avro_scan.scan(array, True, salvage)[: len(payloads)].to_pylist()
        )
    assert results[0] == results[1] == results[2]
    return [
        (
            row["status"],
            row["route"],
            row["events"] and [tuple(event.values()) for event in row["events"]],
        )
        for row in results[0]
    ]


@pytest.mark.parametrize(
    ("payload_hex", "route", "events"),
    [
        ("02 61 00", "a", []),
        ("02 61 02 02 62 04 7b 7d 00", "a", [("b", "{}")]),
        ("02 61 04 02 62 02 78 02 63 02 79 00", "a", [("b", "x"), ("c", "y")]),
        ("02 61 02 02 62 02 78 02 02 63 02 79 00", "a", [("b", "x"), ("c", "y")]),
        ("02 61 01 08 02 62 02 78 00", "a", [("b", "x")]),
        ("02 61 01 7f 02 62 02 78 00", "a", [("b", "x")]),
        ("04 c3 a9 02 00 00 00", "é", [("", "")]),
        ("02 61 02 02 62 80 01" + " 78" * 64 + " 00", "a", [("b", "x" * 64)]),
        ("02 61 00 ff ff", "a", []),
        ("82 80 80 80 80 80 80 80 80 00 61 00", "a", []),
        ("08 ff 61 e2 82 00", "\ufffda\ufffd", []),
    ],
)
def test_decodes_known_payloads(payload_hex, route, events):
    assert scan_payloads([bytes.fromhex(payload_hex)]) == [("ok", route, events)]


@pytest.mark.parametrize(
    "payload_hex",
    [
        "",
        "01",
        "02 61",
        "02 61 02 02 62 04 7b",
        "02 61 80 80 80 80 80 80 80 80 80 80 00",
        "02 61 80 80 80 80 80 80 80 80 80 02",
        "fe ff ff ff ff ff ff ff ff 01 61 00",
        "02 61 ff ff ff ff ff ff ff ff ff 01 00 00 00 00",
    ],
)
def test_flags_corrupt_payloads_without_affecting_adjacent_rows(payload_hex):
    valid_payload = wire.envelope("a")
    assert scan_payloads(
        [valid_payload, bytes.fromhex(payload_hex), None, valid_payload]
    ) == [
        ("ok", "a", []),
        ("corrupt", None, None),
        ("null_payload", None, None),
        ("ok", "a", []),
    ]


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(valid_payloads | damaged_payloads() | st.binary(max_size=12), max_size=8)
)
def test_scanner_matches_reference_decoder(payloads):
    expected = [wire.parse(payload) for payload in payloads]
    assert scan_payloads(payloads) == [
        ("ok", *content) if ok else ("corrupt", None, None) for ok, *content in expected
    ]
    assert [
        (status == "ok", route, events or [])
        for status, route, events in scan_payloads(payloads, True)
    ] == expected


def test_large_envelope_does_not_trigger_vectorized_read_per_event(monkeypatch):
    calls, read_span = [], avro_scan._read_span
    monkeypatch.setattr(
        avro_scan, "_read_span", lambda *args: calls.append(1) or read_span(*args)
    )
    payloads = [
        wire.envelope("long", [("", "")] * 400_000),
        *[wire.envelope("short", [("a", "b")])] * 100,
    ]
    assert avro_scan.scan(pa.array(payloads), True, False).field(
        "n_events"
    ).to_pylist() == [400_000, *[1] * 100]
    assert len(calls) < 10


def test_encoding_is_canonical_at_varint_length_boundaries(spark):
    lengths = [0, 1, 63, 64, 8_191, 8_192, 1_048_575, 1_048_576]
    cases = [("é", [("t", "x" * length)]) for length in lengths] + [
        ("", []),
        ("many", [("", "\0\U0001f600")] * 70),
    ]
    encoded_df = create_df(spark, f"route string, events {EVENTS_TYPE}", cases).select(
        encode_payload("route", "events")
    )
    assert [row[0] for row in encoded_df.collect()] == [
        wire.envelope(route, events) for route, events in cases
    ]


def test_strict_decode_identifies_corrupt_message_and_allows_tombstones(spark):
    valid_messages = [message(1), message(2, payload=None)]
    decoded_df = envelopes.decode(
        create_df(spark, "message_log", valid_messages), strict=True
    )
    assert collect_sorted_rows(decoded_df, "msg_offset", "status", "events[0].msg") == [
        (1, "ok", "1"),
        (2, "null_payload", None),
    ]
    corrupt_df = envelopes.decode(
        create_df(spark, "message_log", [*valid_messages, message(3, payload=b"\x01")]),
        strict=True,
    )
    with pytest.raises(
        SparkRuntimeException, match="view-event, partition 0, at offset 3"
    ):
        corrupt_df.select("route").collect()


def test_pack_events_round_trips_in_order_with_many_duplicates(spark, monkeypatch):
    monkeypatch.setattr(envelopes, "MESSAGES_PER_CHUNK", 2)
    event_messages = ["first"] + ["flood"] * 41 + ["last"] * 2
    events_df = create_df(
        spark, "events", [(5, 0, "tap", msg) for msg in reversed(event_messages)]
    )
    packed_df = envelopes.pack_events(events_df, events_per_message=3).drop("n_events")
    expected = [
        (offset, "tap-event", event_messages[3 * offset : 3 * offset + 3])
        for offset in range(15)
    ]
    assert (
        collect_sorted_rows(
            envelopes.decode(packed_df), "msg_offset", "route", "events.msg"
        )
        == expected
    )
