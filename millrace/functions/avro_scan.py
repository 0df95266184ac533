"""Decode an Arrow array of raw Avro envelopes with NumPy inside a Spark task.

Decoding is vectorized across payloads, one inner event per step, to avoid a Python loop over messages. Once only
a few long envelopes remain, they fall back to scalar decoding. A position past the end of a payload signals a
decode error, and subsequent reads keep it past the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# One vectorized step costs about as much as decoding this many events individually.
SCALAR_DECODE_THRESHOLD = 48


def _read_long(data, pos, end):
    """Decode the zigzag varint at each position and return the values and next positions."""
    byte = data.take(pos, mode="clip")
    raw = (byte & 0x7F).astype(np.uint64)
    pos = pos + 1
    pending = np.flatnonzero(byte > 0x7F)
    shift = 7
    while pending.size:
        byte = data.take(pos[pending], mode="clip")
        raw[pending] |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
        pos[pending] += 1
        if shift == 63:
            overflowed = pending[byte > 1]
            pos[overflowed] = end[overflowed] + 1
            break
        pending, shift = pending[byte > 0x7F], shift + 7
    return (raw >> np.uint64(1)).view(np.int64) ^ -(raw.view(np.int64) & 1), pos


def _read_span(data, pos, end):
    """Return the start and stop offsets of the length-prefixed string at each position."""
    length, start = _read_long(data, pos, end)
    return start, np.where(
        (length >= 0) & (length <= end - start), start + length, end + 1
    )


def _read_remaining_events(payload: bytes, remaining: int) -> tuple[bool, list[int]]:
    """Scan the rest of a single event array.

    Return whether it terminates correctly, and four span offsets for each complete event.
    """
    pos, offsets = 0, []

    def read_varint() -> int:
        nonlocal pos
        raw, shift, pos = payload[pos], 7, pos + 1
        while raw >> shift:
            if shift == 63 and payload[pos] > 1:
                raise IndexError
            raw, shift, pos = raw ^ (1 ^ payload[pos]) << shift, shift + 7, pos + 1
        return (raw >> 1) ^ -(raw & 1)

    try:
        while remaining or (remaining := read_varint()):
            if remaining < 0:
                read_varint()
            for _ in range(2 * abs(remaining)):
                length = read_varint()
                if not 0 <= length <= len(payload) - pos:
                    raise IndexError
                offsets += pos, pos + length
                pos += length
            remaining = 0
    except IndexError:
        return False, offsets[: len(offsets) // 4 * 4]
    return True, offsets


def _read_events(data, pos, end):
    """Return a mask of correctly terminated arrays, and each complete event's row, type span and message span."""
    is_valid = np.zeros(len(pos), bool)
    row = np.arange(len(pos))
    remaining = np.zeros(len(pos), np.int64)
    chunks = [np.zeros((5, 0), np.int64)]
    while row.size > SCALAR_DECODE_THRESHOLD:
        at_header = np.flatnonzero(remaining == 0)
        if at_header.size:
            count, next_pos = _read_long(data, pos[at_header], end[at_header])
            has_block_size = count < 0
            next_pos[has_block_size] = _read_long(
                data, next_pos[has_block_size], end[at_header[has_block_size]]
            )[1]
            pos[at_header], remaining[at_header] = next_pos, np.abs(count)
            is_valid[row[at_header]] = (count == 0) & (next_pos <= end[at_header])
        type_start, type_stop = _read_span(data, pos, end)
        msg_start, pos = _read_span(data, type_stop, end)
        state = np.array(
            [row, type_start, type_stop, msg_start, pos, end, remaining - 1]
        )
        state = state[:, (remaining != 0) & (pos <= end)]
        chunks.append(state[:5].copy())
        row = state[0]
        pos = state[4]
        end = state[5]
        remaining = state[6]
    for row_idx, start, stop, n_remaining in zip(
        row, pos, end, remaining.view(np.uint64).tolist()
    ):
        is_valid[row_idx], offsets = _read_remaining_events(
            data[start:stop].tobytes(), n_remaining
        )
        spans = start + np.array(offsets, np.int64).reshape(-1, 4).T
        chunks.append(np.vstack([np.full(spans.shape[1], row_idx), spans]))
    events = np.concatenate(chunks, axis=1)
    return is_valid, events[:, np.argsort(events[0], kind="stable")]


def _decode_strings(data, start, stop) -> pa.Array:
    """Decode spans of ``data`` as UTF-8, replacing invalid bytes with U+FFFD. Spans must be in ascending order."""
    offsets = np.append(np.column_stack([start, stop]), len(data))
    spans = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
    raw = spans.take(np.arange(0, len(spans), 2)).cast(pa.binary())
    try:
        return raw.cast(pa.string())
    except pa.ArrowInvalid:
        non_ascii = pc.invert(pc.string_is_ascii(raw.view(pa.string())))
        repaired = [
            text.decode("utf-8", "replace")
            for text in raw.filter(non_ascii).to_numpy(zero_copy_only=False)
        ]
        return pc.replace_with_mask(
            raw.view(pa.string()), non_ascii, pa.array(repaired, pa.string())
        )


def scan(payloads: pa.Array, with_events: bool, salvage: bool) -> pa.StructArray:
    """Decode each payload into ``status``, ``route``, ``n_events`` and, optionally, ``events``."""
    payloads = payloads.cast(pa.large_binary())
    _, offsets, values = payloads.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        payloads.offset : payloads.offset + len(payloads) + 1
    ]
    data = np.frombuffer(values or b"\0", np.uint8)
    end = bounds[1:]

    route_start, route_stop = _read_span(data, bounds[:-1], end)
    is_valid, (row, type_start, type_stop, msg_start, msg_stop) = _read_events(
        data, route_stop.copy(), end
    )
    has_output = route_stop <= end if salvage else is_valid
    routes = _decode_strings(
        data,
        np.where(has_output, route_start, end),
        np.where(has_output, route_stop, end),
    )
    counts = np.bincount(row, minlength=len(payloads))
    fields = {
        "status": pc.if_else(
            is_valid, "ok", pc.if_else(payloads.is_null(), "null_payload", "corrupt")
        ),
        "route": pc.if_else(has_output, routes, None),
        "n_events": pa.array(counts, pa.int32(), mask=~has_output),
    }
    if with_events:
        mask = has_output[row]
        events = pa.StructArray.from_arrays(
            [
                _decode_strings(data, type_start[mask], type_stop[mask]),
                _decode_strings(data, msg_start[mask], msg_stop[mask]),
            ],
            ["event_type", "msg"],
        )
        list_offsets = pa.array(
            np.append(0, np.cumsum(counts * has_output)), pa.int32()
        )
        fields["events"] = pa.ListArray.from_arrays(
            list_offsets, events, mask=pa.array(~has_output)
        )
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
