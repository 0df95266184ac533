"""Benchmark decontamination using a broadcast hash set of the benchmark's word n-grams (windows).

A word is a run of digits, letters and non-ASCII characters, with A to Z lowercased. A window is ``window_words``
consecutive words of a benchmark item, or the whole item if it is shorter. Tasks hash every window of every document
and probe the set. Hash matches are verified by comparing the words, so the result is exact. Documents are never
shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.columns import text_or_empty, unique_column_name
from millrace.llm.texts import (
    TextBatch,
    Words,
    segment_bounds,
    to_list_array,
    map_texts,
    segment_ids,
    ranges,
    find_runs,
    window_hashes,
)
from millrace.session import write_scratch_table

_SLOTS_PER_WINDOW = 32
_HITS_SCHEMA = "n_words bigint, hit_words array<int>, item_ids array<string>"


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if benchmark windows cover at least one word and at least ``min_percent`` of its words.

    If the benchmark's hash set would exceed ``max_broadcast_bytes``, it is split into shards of that size, with one
    pass over the documents per shard.
    """

    window_words: int = 13
    min_percent: int = 5
    max_broadcast_bytes: int = 128 << 20

    def is_broken(self, hits: Column) -> Column:
        n_hit_words = F.size(hits.hit_words).cast("bigint")
        return (n_hit_words > 0) & (
            100 * n_hit_words >= self.min_percent * hits.n_words
        )


def _window_texts(
    lowercased: TextBatch, words: Words, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Return each window's words joined by spaces."""
    word_indices, inverse = np.unique(ranges(starts, lengths), return_inverse=True)
    sizes = words.ends[word_indices] - words.starts[word_indices]
    word_bytes = (
        TextBatch(
            lowercased.data[ranges(words.starts[word_indices], sizes)],
            segment_bounds(sizes),
        )
        .to_arrow()
        .cast(pa.binary())
    )
    return pc.binary_join(
        to_list_array(segment_bounds(lengths), word_bytes.take(inverse)), b" "
    )


def benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Extract distinct windows from (item_id, text) rows as ``item_id`` (string), ``length``, ``hash`` and ``words``."""

    def extract_windows(texts: TextBatch) -> dict:
        lowercased = texts.lower()
        words = lowercased.words()
        n_words = np.diff(words.bounds)
        n_windows = np.maximum(n_words - window_words + 1, n_words > 0)
        starts = ranges(words.bounds[:-1], n_windows)
        lengths = np.repeat(np.minimum(n_words, window_words), n_windows)
        keys = np.zeros(len(starts), np.uint64)
        for length, hashes in window_hashes(words.hashes, window_words):
            keys[lengths == length] = hashes[starts[lengths == length]]
        fields = [
            lengths,
            keys.view(np.int64),
            _window_texts(lowercased, words, starts, lengths),
        ]
        return {
            "windows": to_list_array(
                segment_bounds(n_windows),
                pa.StructArray.from_arrays(fields, ["length", "hash", "words"]),
            )
        }

    windows = map_texts(
        extract_windows,
        "windows array<struct<length: bigint, hash: bigint, words: binary>>",
    ).windows
    items = benchmark.select(F.col("item_id").cast("string"), windows.alias("windows"))
    return items.select("item_id", F.inline("windows")).distinct()


class WindowSet(NamedTuple):
    """Windows sorted by hash, with a slot occupancy table that filters out most misses before the binary search."""

    occupied: np.ndarray
    hashes: np.ndarray
    words: pa.Array
    item_ids: pa.ListArray
    lengths: frozenset[int]

    @classmethod
    def of(cls, windows: DataFrame) -> WindowSet:
        table = (
            windows.groupBy("hash", "length", "words")
            .agg(F.collect_list("item_id").alias("item_ids"))
            .toArrow()
        )
        table = table.sort_by("hash")
        hashes = table["hash"].to_numpy()
        occupied = np.zeros(
            1 << (_SLOTS_PER_WINDOW // 2 * len(hashes) | 1 << 19).bit_length(), bool
        )
        occupied[hashes >> 32 & len(occupied) - 1] = True
        lengths = frozenset(table["length"].unique().to_pylist())
        return cls(
            occupied,
            hashes,
            table["words"].combine_chunks(),
            table["item_ids"].combine_chunks(),
            lengths,
        )

    def _occurrences(
        self, lowercased: TextBatch, words: Words
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start word index, length and index in this set of every verified window match."""
        candidates = [np.zeros((3, 0), np.int64)]
        for length, hashes in window_hashes(words.hashes, max(self.lengths, default=1)):
            if length in self.lengths:
                hashes = hashes.view(np.int64)
                starts = np.flatnonzero(
                    self.occupied.take(hashes >> 32 & len(self.occupied) - 1)
                )
                low, high = (
                    np.searchsorted(self.hashes, hashes[starts], side)
                    for side in ("left", "right")
                )
                starts = np.repeat(starts, high - low)
                candidates.append(
                    np.stack(
                        [starts, np.full_like(starts, length), ranges(low, high - low)]
                    )
                )
        starts, lengths, window_indices = np.concatenate(candidates, axis=1)
        is_within_doc = (
            starts + lengths
            <= words.bounds[np.searchsorted(words.bounds, starts, "right")]
        )
        is_equal = pc.equal(
            _window_texts(lowercased, words, starts, lengths),
            self.words.take(window_indices),
        )
        is_hit = is_within_doc & is_equal.to_numpy(zero_copy_only=False)
        return starts[is_hit], lengths[is_hit], window_indices[is_hit]

    def scan(self, texts: TextBatch) -> dict:
        """Return each text's word count, matched word positions and matching benchmark item ids."""
        lowercased = texts.lower()
        words = lowercased.words()
        starts, lengths, window_indices = self._occurrences(lowercased, words)
        hit_indices = np.unique(ranges(starts, lengths))
        hit_bounds = np.searchsorted(hit_indices, words.bounds)
        rows, window_indices = np.unique(
            [np.searchsorted(words.bounds, starts, "right") - 1, window_indices], axis=1
        )
        items = self.item_ids.take(window_indices)
        matches = pa.table(
            {
                "row": rows[items.value_parent_indices().to_numpy()],
                "item_id": items.flatten(),
            }
        )
        matches = (
            matches.group_by(["row", "item_id"], use_threads=False)
            .aggregate([])
            .sort_by("row")
        )
        item_bounds = np.searchsorted(
            matches["row"].to_numpy(), np.arange(texts.n_texts + 1)
        )
        return {
            "n_words": np.diff(words.bounds),
            "hit_words": to_list_array(
                hit_bounds,
                (hit_indices - words.bounds[segment_ids(hit_bounds)]).astype(np.int32),
            ),
            "item_ids": to_list_array(item_bounds, matches["item_id"].combine_chunks()),
        }


def _with_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule, hits_col: str
) -> DataFrame:
    """Add the struct column ``hits_col`` to ``docs``, holding the ``WindowSet.scan`` result for the whole benchmark."""
    windows = write_scratch_table(benchmark_windows(benchmark, rule.window_words))
    window_bytes = (
        F.octet_length("words")
        + F.octet_length(text_or_empty("item_id"))
        + 24
        + _SLOTS_PER_WINDOW
    )
    n_shards = (
        windows.agg(F.sum(window_bytes)).first()[0] or 0
    ) // rule.max_broadcast_bytes + 1

    def match_shard(shard: int) -> Column:
        shard_windows = windows.filter(
            f"pmod(xxhash64(hash, item_id), {n_shards}) = {shard}"
        )
        broadcast_set = docs.sparkSession.sparkContext.broadcast(
            tuple(WindowSet.of(shard_windows))
        )
        return map_texts(
            lambda texts: WindowSet(*broadcast_set.value).scan(texts), _HITS_SCHEMA
        )

    docs = docs.withColumn(hits_col, match_shard(0))
    shard_hits_col = unique_column_name(docs, "more")
    for shard in range(1, n_shards):
        merged = F.col(hits_col)
        for field in ("hit_words", "item_ids"):
            merged = merged.withField(
                field,
                F.array_union(F.col(hits_col)[field], F.col(shard_hits_col)[field]),
            )
        docs = (
            write_scratch_table(docs)
            .withColumn(shard_hits_col, match_shard(shard))
            .withColumn(hits_col, merged)
            .drop(shard_hits_col)
        )
    return docs


def contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Report ``doc_id``, ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated`` for each row.

    ``hit_words`` holds the zero-based positions of the words covered by any matching window. ``item_ids`` holds the
    distinct ids of the matching benchmark items, sorted as strings. Null or empty text has no words in either table.
    An item with a null id contributes to ``hit_words`` but is omitted from ``item_ids``.
    """
    return _with_benchmark_hits(
        docs.select("doc_id", "text"), benchmark, rule, "hits"
    ).select(
        "doc_id",
        "hits.n_words",
        F.sort_array("hits.hit_words").alias("hit_words"),
        F.sort_array("hits.item_ids").alias("item_ids"),
        rule.is_broken(F.col("hits")).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the rows that are not contaminated."""
    hits_col = unique_column_name(docs, "hits")
    return (
        _with_benchmark_hits(docs, benchmark, rule, hits_col)
        .filter(~rule.is_broken(F.col(hits_col)))
        .drop(hits_col)
    )


def _remove_hit_words(texts: pa.Array, hit_words: pa.Array) -> pa.Array:
    """Remove each run of consecutive matched words from the texts, including the separators within the run."""
    cleaned_chunks, offset = [], 0
    for chunk in TextBatch.of(texts).slabs():
        positions = hit_words.slice(offset, chunk.n_texts)
        offset += chunk.n_texts
        words = chunk.lower().words()
        is_hit = np.zeros(len(words.starts), bool)
        is_hit[
            np.repeat(words.bounds[:-1], positions.value_lengths().to_numpy())
            + positions.flatten().to_numpy()
        ] = True
        first_words, last_words = find_runs(is_hit, words.bounds)
        drop_indices = ranges(
            words.starts[first_words],
            words.ends[last_words] - words.starts[first_words],
        )
        cleaned_chunks.append(
            TextBatch(
                np.delete(chunk.data, drop_indices),
                chunk.bounds - np.searchsorted(drop_indices, chunk.bounds),
            ).to_arrow()
        )
    return pa.concat_arrays(cleaned_chunks).cast(pa.string())


def cut_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Remove spans that match benchmark windows from ``text``, keeping every row. Null text stays null."""
    hits_col = unique_column_name(docs, "hits")
    hit_words = F.col(hits_col).hit_words
    has_hits = F.size(hit_words) > 0
    cleaned_text = F.arrow_udf(_remove_hit_words, "string")(
        F.when(has_hits, text_or_empty()), hit_words
    )
    scanned = _with_benchmark_hits(docs, benchmark, rule, hits_col)
    return scanned.withColumn(
        "text", F.when(has_hits, cleaned_text).otherwise(F.col("text"))
    ).drop(hits_col)
