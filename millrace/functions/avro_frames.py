"""Validate and write Avro container framing: the header and each block's record count, size and sync marker.

Spark's reader silently treats a file truncated mid-block as a shorter file, and fails the job on most other
corruption. Record encoding and decoding are left to Spark.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa

MAGIC = b"Obj\x01"
SYNC_BYTES = 16
BLOCK_BYTES = 64 << 10
MAX_HEADER_FIELD_BYTES = 16 << 20

SOUND = "sound"
DAMAGED = "damaged"
FOREIGN = "foreign"


def _read_exact(file: BinaryIO, size: int) -> bytes:
    if (
        not 0 <= size <= MAX_HEADER_FIELD_BYTES
        or len(content := file.read(size)) < size
    ):
        raise ValueError("the file ends too soon")
    return content


def _read_long(file: BinaryIO) -> int:
    raw = 0
    for shift in range(0, 70, 7):
        (byte,) = _read_exact(file, 1)
        raw |= (byte & 0x7F) << shift
        if byte < 0x80:
            return (raw >> 1) ^ -(raw & 1)
    raise ValueError("a number is too long")


def _metadata(file: BinaryIO) -> dict[bytes, bytes]:
    if _read_exact(file, len(MAGIC)) != MAGIC:
        raise ValueError("not an Avro container")
    metadata = {}
    while count := _read_long(file):
        if count < 0:
            _read_long(file)
        for _ in range(abs(count)):
            key = _read_exact(file, _read_long(file))
            metadata[key] = _read_exact(file, _read_long(file))
    return metadata


def _schema_type(schema: object) -> object:
    return schema.get("type") if isinstance(schema, dict) else schema


def _field_types(schema: object) -> dict:
    return (
        {field["name"]: field["type"] for field in schema["fields"]}
        if _schema_type(schema) == "record"
        else {}
    )


def _is_envelope_schema(schema: object) -> bool:
    outer = _field_types(schema)
    inner = (
        _field_types(outer["value"]["items"])
        if _schema_type(outer.get("value")) == "array"
        else {}
    )
    return all(
        _schema_type(field) == "string"
        for field in (outer.get("eventType"), inner.get("eventType"), inner.get("msg"))
    )


def validate_container(file: BinaryIO, size: int) -> tuple[str, int]:
    """Return the file's status and the total record count declared by its blocks.

    The status is ``sound`` (valid), ``damaged`` (corrupt) or ``foreign`` (schema mismatch).
    """
    try:
        status = (
            SOUND
            if _is_envelope_schema(json.loads(_metadata(file)[b"avro.schema"]))
            else FOREIGN
        )
        sync, n_records = _read_exact(file, SYNC_BYTES), 0
        while file.tell() < size:
            count, block_bytes = _read_long(file), _read_long(file)
            if not (0 <= count < 2**31 and 0 <= block_bytes <= size - file.tell()):
                return DAMAGED, 0
            file.seek(file.tell() + block_bytes)
            if _read_exact(file, SYNC_BYTES) != sync:
                return DAMAGED, 0
            n_records += count
    except (ValueError, KeyError, TypeError):
        return DAMAGED, 0
    return status, n_records


def _encode_long(value: int) -> bytes:
    raw, groups = 2 * value, []
    while raw >= 0x80:
        groups.append(raw & 0x7F | 0x80)
        raw >>= 7
    return bytes([*groups, raw])


def _encode_bytes(content: bytes) -> bytes:
    return _encode_long(len(content)) + content


def _iter_blocks(datums: Iterable[bytes]) -> Iterator[tuple[int, bytearray]]:
    count, block = 0, bytearray()
    for datum in datums:
        count += 1
        block += datum
        if len(block) >= BLOCK_BYTES:
            yield count, block
            count, block = 0, bytearray()
    if count:
        yield count, block


def write_container(file: BinaryIO, schema: str, datums: Iterable[bytes]) -> None:
    """Write records already encoded with ``schema`` to a Snappy-compressed Avro container, one block at a time."""
    metadata = {b"avro.schema": schema.encode(), b"avro.codec": b"snappy"}
    sync = os.urandom(SYNC_BYTES)
    entries = b"".join(
        _encode_bytes(key) + _encode_bytes(value) for key, value in metadata.items()
    )
    file.write(MAGIC + _encode_long(len(metadata)) + entries + _encode_long(0) + sync)
    for count, block in _iter_blocks(datums):
        checksum = zlib.crc32(block).to_bytes(4, "big")
        file.write(
            _encode_long(count)
            + _encode_bytes(pa.compress(block, "snappy", asbytes=True) + checksum)
            + sync
        )
