"""An unoptimized reference Avro encoder and decoder for envelopes, independent of the library's codec."""

from __future__ import annotations

import io

Event = tuple[str, str]


def number(value: int, padding: int = 0) -> bytes:
    """Encode ``value`` as a zigzag varint with ``padding`` redundant bytes."""
    remaining, groups = (value << 1) ^ (value >> 63), []
    while remaining or not groups:
        remaining, group = divmod(remaining, 128)
        groups.append(group)
    groups += [0] * padding
    return bytes([group + 128 for group in groups[:-1]] + groups[-1:])


def text(value: str | bytes, padding: int = 0) -> bytes:
    encoded = value.encode() if isinstance(value, str) else value
    return number(len(encoded), padding) + encoded


def envelope(
    route: str | bytes, *blocks: list[Event], sized: bool = False, padding: int = 0
) -> bytes:
    """Encode an envelope with one Avro array block per non-empty list of events."""
    payload = text(route, padding)
    for events in filter(None, blocks):
        body = b"".join(text(event_type) + text(msg) for event_type, msg in events)
        payload += (
            number(-len(events)) + number(len(body)) if sized else number(len(events))
        ) + body
    return payload + number(0)


def parse(payload: bytes) -> tuple[bool, str | None, list[Event]]:
    """Decode an envelope, returning a success flag and the route and events read before any error."""
    stream = io.BytesIO(payload)

    def read_bytes(size: int) -> bytes:
        if not 0 <= size <= len(payload) - stream.tell():
            raise ValueError
        return stream.read(size)

    def read_long() -> int:
        groups = read_bytes(1)
        while groups[-1] > 127:
            groups += read_bytes(1)
        zigzag = sum((group & 127) << 7 * index for index, group in enumerate(groups))
        if len(groups) > 10 or zigzag >> 64:
            raise ValueError
        return (zigzag >> 1) ^ -(zigzag & 1)

    def read_string() -> str:
        return read_bytes(read_long()).decode("utf-8", "replace")

    route, events = None, []
    try:
        route = read_string()
        while item_count := read_long():
            if item_count < 0:
                read_long()
            for _ in range(abs(item_count)):
                events.append((read_string(), read_string()))
    except ValueError:
        return False, route, events
    return True, route, events
