"""Task-local near-duplicate detection: LSH banding, Jaccard estimation, then exact verification on the full sets."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from millrace.llm.set_sketch import N_REGISTERS, HashSets, estimate_jaccard
from millrace.llm.texts import (
    TextBatch,
    segment_bounds,
    factorize,
    ranges,
    segment_sums,
)

_MARGIN_DEVIATIONS = 6


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: texts match if their shingle sets have a Jaccard similarity of at least ``percent``.

    LSH bands use the largest size for which a pair exactly at the threshold has a false negative probability of
    at most ``max_miss``. More similar pairs are missed far less often.
    """

    percent: int = 80
    shingle_words: int = 5
    max_miss: float = 1e-5

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(f"not a similarity that can be searched for: {self}")

    @property
    def band_registers(self) -> int:
        def miss_rate(size: int) -> float:
            return (1 - (self.percent / 100) ** size) ** (N_REGISTERS // size)

        return max(
            (
                size
                for size in range(1, N_REGISTERS + 1)
                if miss_rate(size) <= self.max_miss
            ),
            default=1,
        )

    @property
    def n_bands(self) -> int:
        return N_REGISTERS // self.band_registers

    @property
    def lowest_estimate(self) -> float:
        """Minimum estimated Jaccard similarity for a pair to be worth verifying."""
        threshold = self.percent / 100
        return (
            threshold
            - _MARGIN_DEVIATIONS * math.sqrt(threshold * (1 - threshold) / N_REGISTERS)
            - 2 / N_REGISTERS
        )

    def is_reached(
        self, n_shared: np.ndarray, n_left: np.ndarray, n_right: np.ndarray
    ) -> np.ndarray:
        return 100 * n_shared >= self.percent * (n_left + n_right - n_shared)


class SketchedSets(NamedTuple):
    """Shingle sets with their sizes and sketch registers, read from a list column and a binary column."""

    sets: HashSets
    sizes: np.ndarray
    registers: np.ndarray

    @classmethod
    def of(cls, shingles: pa.ListArray, registers: pa.Array) -> SketchedSets:
        sizes = shingles.value_lengths().to_numpy().astype(np.int64)
        sets = HashSets(
            shingles.flatten().to_numpy().view(np.uint64), segment_bounds(sizes)
        )
        return cls(
            sets,
            sizes,
            TextBatch.of(registers).data.view(np.uint16).reshape(-1, N_REGISTERS),
        )


def find_similar_pairs(
    left: SketchedSets, right: SketchedSets, config: SimilarityConfig
) -> np.ndarray:
    """Return the indices at which the left and right sets meet the similarity threshold."""
    estimates = estimate_jaccard(
        left.registers, right.registers, left.sizes, right.sizes
    )
    candidates = np.flatnonzero(estimates >= config.lowest_estimate)
    n_shared = [
        len(np.intersect1d(left.sets.at(i), right.sets.at(i), assume_unique=True))
        for i in candidates
    ]
    return candidates[
        config.is_reached(
            np.array(n_shared, np.int64),
            left.sizes[candidates],
            right.sizes[candidates],
        )
    ]


def _candidate_pair_mask(
    members: SketchedSets, rows: np.ndarray, cols: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    """Return the indices of the pairs that share an LSH band and meet the minimum Jaccard estimate."""
    left = members.registers[rows]
    right = members.registers[cols]
    is_equal = (left == right)[:, : config.n_bands * config.band_registers]
    pairs = np.flatnonzero(
        is_equal.reshape(-1, config.n_bands, config.band_registers)
        .all(axis=2)
        .any(axis=1)
    )
    estimates = estimate_jaccard(
        left[pairs],
        right[pairs],
        members.sizes[rows[pairs]],
        members.sizes[cols[pairs]],
    )
    return pairs[estimates >= config.lowest_estimate]


def find_spanning_links(
    members: SketchedSets,
    components: np.ndarray,
    should_compare: np.ndarray,
    config: SimilarityConfig,
) -> list[tuple[int, int]]:
    """Return the edges of a spanning forest over the components that near-duplicate members connect.

    ``should_compare`` is a square mask of the member pairs to check. A pair is skipped if it is already connected,
    or if either side shares too few shingles with other members. There are fewer edges than members.
    """
    sets, sizes = members.sets, members.sizes
    vocabulary, tokens = factorize(sets.elements)
    max_overlap = segment_sums(
        (np.bincount(tokens)[tokens] > 1).astype(np.int64), sets.bounds
    )
    can_match = config.is_reached(
        np.minimum.outer(max_overlap, max_overlap), sizes[:, None], sizes
    )
    rows, cols = np.nonzero(
        should_compare & can_match & (components[:, None] != components)
    )
    if not len(rows):
        return []
    candidates = _candidate_pair_mask(members, rows, cols, config)
    rows, row_starts = np.unique(rows[candidates], return_index=True)

    edges = []
    labels = components.copy()
    in_row = np.zeros(len(vocabulary), np.int64)
    for row, neighbors in zip(rows, np.split(cols[candidates], row_starts[1:])):
        neighbors = neighbors[labels[neighbors] != labels[row]]
        row_tokens = tokens[sets.bounds[row] : sets.bounds[row + 1]]
        in_row[row_tokens] = 1
        neighbor_tokens = tokens[ranges(sets.bounds[neighbors], sizes[neighbors])]
        n_shared = segment_sums(
            in_row[neighbor_tokens], segment_bounds(sizes[neighbors])
        )
        in_row[row_tokens] = 0
        for label in np.unique(
            labels[neighbors[config.is_reached(n_shared, sizes[row], sizes[neighbors])]]
        ):
            edges.append((int(labels[row]), int(label)))
            labels[labels == label] = labels[row]
    return edges
