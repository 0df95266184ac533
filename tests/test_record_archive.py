"""Tests for archiving records with an Avro schema loaded from a file. The truncated payload is synthetic."""

from __future__ import annotations

import json
import struct
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from millrace.jobs.ingest import record_archive
from tests import wire
from tests.building import add_file, message, collect_sorted_rows

READING_SCHEMA = {
    "type": "record",
    "name": "Reading",
    "doc": "Température, 'as measured'",
    "fields": [
        {
            "name": "route",
            "type": {"type": "enum", "name": "Way", "symbols": ["IN", "OUT"]},
        },
        {"name": "eventType", "type": "string"},
        {"name": "values", "type": {"type": "map", "values": ["float", "null"]}},
        {"name": "raw", "type": "bytes"},
    ],
}


def make_reading_message(offset: int, event_type: str) -> tuple:
    encoded_values = (
        wire.number(1)
        + wire.text("t")
        + wire.number(0)
        + struct.pack("<f", offset / 2)
        + wire.number(0)
    )
    return message(
        offset,
        payload=wire.number(1)
        + wire.text(event_type)
        + encoded_values
        + wire.text(b"\xff\n\0" * offset),
    )


def archive(spark, data_dir: Path, schema: object = READING_SCHEMA):
    (data_dir / "schema.avsc").write_text(
        json.dumps(schema, ensure_ascii=False, indent=2)
    )
    return record_archive(
        spark,
        str(data_dir),
        str(data_dir),
        schema_file=str(data_dir / "schema.avsc"),
        routes="hot,cold",
    )


def test_full_records_are_archived_exactly_once_with_custom_schema_across_restart(
    spark, tmp_path
):
    add_file(
        tmp_path,
        "message_log",
        [
            *[make_reading_message(1, "hot")] * 2,
            make_reading_message(2, "Hot"),
            message(3, payload=None),
        ],
    )
    archive(spark, tmp_path)
    add_file(
        tmp_path,
        "message_log",
        [make_reading_message(1, "hot"), make_reading_message(100, "cold")],
    )
    assert collect_sorted_rows(
        archive(spark, tmp_path),
        "route",
        "record.route AS way",
        "record.values['t']",
        "record.raw",
    ) == [
        ("cold", "OUT", 50, b"\xff\n\0" * 100),
        ("hot", "OUT", 0.5, b"\xff\n\0"),
    ]
    (data_file,) = tmp_path.glob("archive/hot/hourly/*/*/*/*/*/*.avro")
    header = data_file.read_bytes().decode("utf-8", "replace")
    assert (data_file.parent / "_SUCCESS").exists() and "avro.codec\x0csnappy" in header
    assert (
        json.JSONDecoder().raw_decode(header, header.index('{"type"'))[0]
        == READING_SCHEMA
    )


def test_archive_is_empty_when_no_route_matches(spark, tmp_path):
    add_file(tmp_path, "message_log", [make_reading_message(1, "mild")])
    assert archive(spark, tmp_path).select("record.raw").count() == 0
    assert not list(tmp_path.glob("archive/*/hourly"))


def test_malformed_payload_fails_job_before_writing_success_markers(spark, tmp_path):
    add_file(
        tmp_path,
        "message_log",
        [
            make_reading_message(1, "hot"),
            message(2, payload=make_reading_message(2, "hot")[4][:-1]),
        ],
    )
    with pytest.raises(StreamingQueryException):
        archive(spark, tmp_path)
    assert not list(tmp_path.glob("archive/*/hourly/**/_SUCCESS"))


@pytest.mark.parametrize(
    "schema", ["string", {**READING_SCHEMA, "fields": READING_SCHEMA["fields"][2:]}]
)
def test_schema_without_event_type_is_rejected(spark, tmp_path, schema):
    with pytest.raises(ValueError, match="string eventType"):
        archive(spark, tmp_path, schema)
