"""Encode and decode payloads. Each is a single raw Avro datum with an event type and a list of inner events."""

import json
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions import avro_scan
from millrace.model import EVENTS_TYPE

# Pickle the scanner by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(avro_scan)

# Avro schema for payloads and archive files. Field names and order must match the producers' schema.
AVRO_SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "EventList",
        "fields": [
            {"name": "eventType", "type": "string"},
            {
                "name": "value",
                "type": {
                    "type": "array",
                    "items": {
                        "type": "record",
                        "name": "Event",
                        "fields": [
                            {"name": "eventType", "type": "string"},
                            {"name": "msg", "type": "string"},
                        ],
                    },
                },
            },
        ],
    }
)


def decode_payload(
    payload: Column | str, *, with_events: bool = True, salvage: bool = False
) -> Column:
    """Decode a payload into a struct of ``status``, ``route``, ``n_events`` and, optionally, ``events``.

    ``status`` is ``ok``, ``null_payload`` or ``corrupt``. The other fields are null unless it is ``ok``;
    with ``salvage``, a corrupt payload returns whatever was decoded before the error. Disabling
    ``with_events`` still validates the whole payload and only avoids sending the event strings to the JVM.
    """
    schema = "status string, route string, n_events int" + (
        f", events {EVENTS_TYPE}" if with_events else ""
    )

    @F.arrow_udf(schema)
    def decode_avro(payloads: pa.Array) -> pa.Array:
        return avro_scan.scan(payloads, with_events, salvage)

    return decode_avro(payload)


def _encode_length_sql(length_sql: str) -> str:
    """Build SQL that encodes a non-negative int as a minimal Avro zigzag varint (doubled, seven bits per byte)."""

    def pack_varint(width: int) -> str:
        groups = [
            f"(shiftright(2L * {length_sql}, {7 * i}) & 127)" for i in range(width)
        ]
        return reduce(lambda acc, group: f"({acc} + 128) * 256 + {group}", groups)

    cases = " ".join(
        f"WHEN {length_sql} < {1 << (7 * width - 1)} THEN {pack_varint(width)}"
        for width in range(1, 5)
    )
    return f"string(unhex(hex(CASE {cases} ELSE {pack_varint(5)} END)))"


def encode_string_sql(text: str) -> str:
    """Build SQL that Avro-encodes a string as its byte length followed by its bytes."""
    return f"{_encode_length_sql(f'octet_length({text})')} || {text}"


def encode_payload(route: str, events: str) -> Column:
    """Encode an envelope in canonical form: minimal varints, a single event block and a zero terminator.

    ``array_join`` does not accept binary, so the parts are concatenated as strings, which Spark treats as raw bytes.
    """
    item = f"{encode_string_sql('e.event_type')} || {encode_string_sql('e.msg')}"
    items = f"array_join(transform({events}, e -> {item}), '')"
    block = f"if(size({events}) = 0, '', {_encode_length_sql(f'size({events})')} || {items})"
    return F.expr(f"binary({encode_string_sql(route)} || {block} || chr(0))")


def fill_event_nulls(events: str) -> Column:
    """Fill null events and null event fields with empty strings, since the Avro schema is not nullable."""
    return F.expr(
        f"transform({events}, e -> struct(coalesce(e.event_type, '') AS event_type, coalesce(e.msg, '') AS msg))"
    )


def content_digest(route: str, events: str) -> Column:
    """Return the 32-byte SHA-256 digest of the canonical envelope, to shuffle instead of the full content."""
    return F.unhex(F.sha2(encode_payload(route, events), 256))
