"""Executor-side steps of ``operators.slices.split_into_slices``, applied per block or per group of summaries.

Slicing a range of messages depends on earlier messages only through ``room``: the remaining capacity of the open
slice, or -1 if there is none. A range's summary is a step function of that capacity. If all ``total`` bytes fit,
they are subtracted from it. Otherwise, the first value in ``limits`` greater than the capacity selects a step:
the range starts ``opened[step]`` new slices and leaves ``rooms[step]`` bytes of capacity in the last one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

CHAIN_KEY = ["fetch_size_bytes", "topic", "partition_id"]

_NODE_SCHEMA = "fetch_size_bytes int, topic string, partition_id bigint, node bigint"
SUMMARY_SCHEMA = f"{_NODE_SCHEMA}, total bigint, limits array<bigint>, rooms array<bigint>, opened array<bigint>"
ENTRY_SCHEMA = f"{_NODE_SCHEMA}, room bigint, slice_no bigint"
PARTIAL_SLICE_SCHEMA = f"{_NODE_SCHEMA}, slice_no bigint, first_offset bigint, last_offset bigint, n_messages bigint, slice_bytes bigint"


def _node_key(row, node: int) -> dict:
    return {**{name: getattr(row, name) for name in CHAIN_KEY}, "node": node}


def _ends_and_successors(block) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's cumulative byte sizes and, for a slice starting at each message, the next slice's start."""
    cum_bytes = np.cumsum(block.sizes)
    next_start = np.searchsorted(
        cum_bytes, cum_bytes - block.sizes + block.fetch_size_bytes, side="right"
    )
    return cum_bytes, np.maximum(next_start, np.arange(1, len(cum_bytes) + 1))


def _build_summary(
    row,
    node: int,
    total: int,
    limits: np.ndarray,
    rooms: np.ndarray,
    opened: np.ndarray,
) -> dict:
    """Build a summary, pruning unreachable steps so its size is bounded by the number of messages in one fetch."""
    steps = np.flatnonzero(
        (np.diff(limits, prepend=-1) > 0)
        & (np.append(0, limits[:-1]) <= row.fetch_size_bytes)
    )
    step_function = {
        "limits": limits[steps],
        "rooms": rooms[steps],
        "opened": opened[steps],
    }
    return {**_node_key(row, node), "total": total, **step_function}


def _apply_summary(summary, room):
    """Return the remaining capacity and number of new slices for an initial capacity ``room`` (scalar or array)."""
    step = np.minimum(
        np.searchsorted(summary.limits, room, side="right"), len(summary.limits) - 1
    )
    all_fit = room >= summary.total
    return np.where(all_fit, room - summary.total, summary.rooms[step]), np.where(
        all_fit, 0, summary.opened[step]
    )


def _summarise_block(block) -> dict:
    cum_bytes, next_start = _ends_and_successors(block)
    # For a slice starting at each message, use pointer jumping to find the block's last slice.
    has_next = next_start < len(cum_bytes)
    last_start = np.where(has_next, next_start, np.arange(len(cum_bytes)))
    jumps = has_next.astype(np.int64)
    while has_next[last_start].any():
        last_start, jumps = last_start[last_start], jumps + jumps[last_start]
    last_slice_bytes = cum_bytes[-1] - cum_bytes[last_start] + block.sizes[last_start]
    rooms = np.maximum(block.fetch_size_bytes - last_slice_bytes, -1)
    return _build_summary(block, block.node, cum_bytes[-1], cum_bytes, rooms, jumps + 1)


def summarise_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compute one ``SUMMARY_SCHEMA`` row per block from its message ``sizes``."""
    for batch in batches:
        yield pd.DataFrame(map(_summarise_block, batch.itertuples()))


def chain_children(children: pd.DataFrame) -> pd.DataFrame:
    """Compose child summaries in node order into their parent's ``SUMMARY_SCHEMA`` row."""
    total = 0
    limits = rooms = opened = np.zeros(0, np.int64)
    for child in children.sort_values("node").itertuples():
        rooms, n_new_slices = _apply_summary(child, rooms)
        opened = opened + n_new_slices
        if total <= child.fetch_size_bytes:
            limits = np.append(limits, child.limits + total)
            rooms = np.append(rooms, child.rooms)
            opened = np.append(opened, child.opened)
        total += child.total
    return pd.DataFrame(
        [_build_summary(child, child.parent, total, limits, rooms, opened)]
    )


def enter_children(children: pd.DataFrame) -> pd.DataFrame:
    """Compute each child's entry state (``ENTRY_SCHEMA``) from the child summaries and the parent's entry state."""
    room = children["room"].iloc[0]
    slice_no = children["slice_no"].iloc[0]
    entries = []
    for child in children.sort_values("node").itertuples():
        entries.append(
            {
                **_node_key(child, child.node),
                "room": int(room),
                "slice_no": int(slice_no),
            }
        )
        room, opened = _apply_summary(child, room)
        slice_no += opened
    return pd.DataFrame(entries)


def _slice_block(block) -> pd.DataFrame:
    cum_bytes, next_start = _ends_and_successors(block)
    boundaries = [0, np.searchsorted(cum_bytes, block.room, side="right")]
    while boundaries[-1] < len(cum_bytes):
        boundaries.append(next_start[boundaries[-1]])
    slice_indices = np.flatnonzero(np.diff(boundaries))
    first = np.array(boundaries)[slice_indices]
    last = np.array(boundaries)[slice_indices + 1] - 1
    return pd.DataFrame(
        {
            **_node_key(block, block.node),
            "slice_no": block.slice_no + slice_indices,
            "first_offset": block.offsets[first],
            "last_offset": block.offsets[last],
            "n_messages": last - first + 1,
            "slice_bytes": cum_bytes[last] - cum_bytes[first] + block.sizes[first],
        }
    )


def cut_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Split each block into partial slices (``PARTIAL_SLICE_SCHEMA``), given its entry state.

    A block's first partial slice may continue a slice from an earlier block.
    """
    for batch in batches:
        yield from map(_slice_block, batch.itertuples())
