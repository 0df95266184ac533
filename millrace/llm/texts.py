"""Texts as flat NumPy arrays of bytes and words, so that a task treats hundreds of documents in one step."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLAB_BYTES = 1 << 20
SLAB_ROWS = 1 << 10

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a bijection of 64-bit integers whose outputs look independent."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def byte_class(pattern: bytes) -> np.ndarray:
    """For each of the 256 bytes, whether ``pattern`` matches it."""
    return np.array(
        [re.fullmatch(pattern, bytes([value])) is not None for value in range(256)]
    )


# In lower-cased text: digits, letters, and every character beyond ASCII.
ALPHANUMERIC = byte_class(rb"[0-9a-z\x80-\xff]")
NOT_SPACE = byte_class(rb"[^\x20\x09-\x0d]")


def segment_bounds(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive segments of these sizes begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of its segment."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The ranges ``start, ..., start + size - 1``, one after the other."""
    bounds = segment_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each segment along the first axis; 0 for an empty one."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    filled = np.flatnonzero(np.diff(bounds))
    sums[filled] = np.add.reduceat(values, bounds[filled])
    return sums


def find_runs(flags: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last place of each run of true flags. No run crosses a bound."""
    joined = np.zeros(len(flags) + 1, bool)
    joined[1:-1] = flags[1:] & flags[:-1]
    joined[bounds] = False
    return np.flatnonzero(flags & ~joined[:-1]), np.flatnonzero(flags & ~joined[1:])


def lookup_indices(ordered: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The place of each key in a sorted array, or the array's length for a key that it lacks."""
    if not len(ordered):
        return np.zeros(len(keys), np.int64)
    places = np.searchsorted(ordered, keys)
    return np.where(ordered.take(places, mode="clip") == keys, places, len(ordered))


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct keys and each key's place among them. Hashing first makes it faster than a sort."""
    encoded = pc.dictionary_encode(pa.array(keys))
    distinct, places = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return distinct, places[encoded.indices.to_numpy()]


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


class Words(NamedTuple):
    """The byte range and 64-bit hash of each word. Text ``i`` has the words ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


class TextBatch(NamedTuple):
    """The UTF-8 bytes of several texts in one array. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | Iterable[str | None]) -> TextBatch:
        array = (
            texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string())
        )
        _, offsets, content = (
            array := array.cast(pa.large_binary()).fill_null(b"")
        ).buffers()
        bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @property
    def n_texts(self) -> int:
        return len(self.bounds) - 1

    def take(self, rows: np.ndarray) -> TextBatch:
        sizes = np.diff(self.bounds)[rows]
        return TextBatch(
            self.data[ranges(self.bounds[rows], sizes)], segment_bounds(sizes)
        )

    def slabs(self) -> Iterator[TextBatch]:
        """All texts, whole and in order, in groups small enough for the processor's cache."""
        first = 0
        while first < self.n_texts:
            fitting = (
                np.searchsorted(self.bounds, self.bounds[first] + SLAB_BYTES, "right")
                - 1
            )
            end = min(max(fitting, first + 1), first + SLAB_ROWS)
            bounds = self.bounds[first : end + 1]
            yield TextBatch(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])
            first = end

    def lower(self) -> TextBatch:
        """With A to Z lower-cased and every other byte as it is."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return TextBatch(
            self.data + is_upper.view(np.uint8) * np.uint8(32), self.bounds
        )

    def words(self, word_bytes: np.ndarray = ALPHANUMERIC) -> Words:
        """The maximal runs of bytes of the given class."""
        starts, lasts = find_runs(word_bytes.take(self.data), self.bounds)
        hashes = self.hash_ranges(starts, lasts + 1 - starts)
        return Words(starts, lasts + 1, hashes, np.searchsorted(starts, self.bounds))

    def hash_ranges(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Hashes byte ranges eight bytes at a time. Most words need only the first step."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eights = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        hashes = (
            mix64(eights[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
            + sizes.astype(np.uint64) * GOLDEN_GAMMA
        )
        long = np.flatnonzero(sizes > 8)
        n_steps = (sizes[long] - 1) // 8
        word = np.repeat(long, n_steps)
        skip = 8 * ranges(1, n_steps)
        rest = (
            eights[starts[word] + skip]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word] - skip, 8)]
        )
        hashes[long] += segment_sums(
            mix64(mix64(rest) + skip.astype(np.uint64)), segment_bounds(n_steps)
        )
        return hashes

    def code_points(self, places: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Places in ``data`` as offsets in characters from the start of the texts ``rows``."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        origins = self.bounds[rows]
        return (
            places
            - origins
            - (
                np.searchsorted(continuations, places)
                - np.searchsorted(continuations, origins)
            )
        )

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_string(), self.n_texts, buffers)


def window_hashes(
    word_hashes: np.ndarray, longest: int
) -> Iterator[tuple[int, np.ndarray]]:
    """For each length from 1 to ``longest``, the hash of the window of that many words from each place."""
    hashes = word_hashes
    yield 1, hashes
    for length in range(2, longest + 1):
        hashes = hashes[:-1] * GOLDEN_GAMMA + word_hashes[length - 1 :]
        yield length, hashes


def map_texts(kernel: Callable[[TextBatch], dict], fields: str) -> Column:
    """A struct of ``fields`` from the column ``text``. The kernel gets a slab and returns an array per field.

    Only the text crosses to Python. The function is marked as not deterministic only so that a filter on its
    result does not run it a second time.
    """

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            pa.record_batch(kernel(slab)).to_struct_array()
            for slab in TextBatch.of(texts).slabs()
        ]
        return pa.concat_arrays(results)

    return F.arrow_udf(apply, fields).asNondeterministic()(F.col("text").cast("string"))
