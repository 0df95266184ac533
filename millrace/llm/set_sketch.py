"""Word shingling and SetSketch signatures (Ertl, VLDB 2021).

Each set element generates a sequence of positive points with exponentially distributed spacings, and each point is
assigned to a random register. A register stores the negated logarithm of its minimum point, quantized to 16 bits.
The sketch of a union is the element-wise maximum of the sketches, and the probability that two sets collide in a
register is at least their Jaccard similarity.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from millrace.llm.texts import (
    GOLDEN_GAMMA,
    NOT_SPACE,
    TextBatch,
    segment_bounds,
    segment_ids,
    ranges,
    mix64,
    window_hashes,
)

N_REGISTERS = 252

# The paper's parameters for two-byte registers: logarithm base, exponential rate and maximum register value.
BASE = 1.001
RATE = 20.0
MAX_REGISTER_VALUE = 2**16 - 1

_SEARCH_STEPS = 12


class HashSets(NamedTuple):
    """Sets of 64-bit hashes. Set ``i`` is ``elements[bounds[i]:bounds[i + 1]]``, in ascending order."""

    elements: np.ndarray
    bounds: np.ndarray

    def at(self, index: int) -> np.ndarray:
        return self.elements[self.bounds[index] : self.bounds[index + 1]]


def shingle_sets(texts: TextBatch, shingle_words: int) -> HashSets:
    """Return the distinct shingle hashes of each text.

    A text with fewer than ``shingle_words`` words yields a single shingle, and a text with no words yields none.
    """
    words = texts.lower().words(NOT_SPACE)
    n_words = np.diff(words.bounds)
    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    bounds = segment_bounds(counts)
    shingles = np.empty(bounds[-1], np.uint64)
    for length, hashes in window_hashes(words.hashes, shingle_words):
        rows = np.flatnonzero(np.minimum(n_words, shingle_words) == length)
        shingles[ranges(bounds[rows], counts[rows])] = hashes[
            ranges(words.bounds[rows], counts[rows])
        ]
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[bounds] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return HashSets(shingles[unique_indices], np.searchsorted(unique_indices, bounds))


def sketch(sets: HashSets) -> np.ndarray:
    """Compute the SetSketch of each set as one row of registers.

    An element stops generating points once it can no longer lower any register's minimum, so a large set costs about
    one point per element. Elements that remain active generate points in increasingly large batches.
    """
    min_points = np.full((len(sets.bounds) - 1, N_REGISTERS), np.inf)
    seeds = sets.elements
    set_ids = segment_ids(sets.bounds)
    last_points = np.zeros(len(sets.elements))
    n_drawn = 0
    while len(seeds):
        counters = np.arange(n_drawn, n_drawn + n_drawn // 2 + 1, dtype=np.uint64)
        random_bits = mix64(seeds + counters[:, None] * GOLDEN_GAMMA)
        spacings = -np.log(
            ((random_bits >> np.uint64(16)).view(np.int64) + 0.5) / 2**48
        ) / (N_REGISTERS * RATE)
        points = last_points + (
            spacings if len(counters) == 1 else spacings.cumsum(axis=0)
        )
        register_ids = (random_bits & np.uint64(0xFFFF)).view(
            np.int64
        ) * N_REGISTERS >> 16
        np.minimum.at(
            min_points.reshape(-1),
            (set_ids * N_REGISTERS + register_ids).ravel(),
            points.ravel(),
        )
        active = np.flatnonzero(points[-1] < min_points.max(axis=1)[set_ids])
        seeds = seeds[active]
        set_ids = set_ids[active]
        last_points = points[-1, active]
        n_drawn += len(counters)
    return np.clip(
        np.floor(1 - np.log(min_points) / np.log(BASE)), 0, MAX_REGISTER_VALUE
    ).astype(np.uint16)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray
) -> np.ndarray:
    """Return the maximum likelihood estimate of the Jaccard similarity of each sketch pair, given the set sizes.

    The likelihood is based on how many left registers are greater than, less than and equal to the right ones.
    The log-likelihood is concave, so bisection on the sign of its derivative finds the maximum.
    """
    n_higher = (left > right).sum(axis=1)
    n_lower = (left < right).sum(axis=1)
    n_equal = N_REGISTERS - n_higher - n_lower
    left_frac = n_left / (n_left + n_right)
    right_frac = 1 - left_frac

    def prob_higher(
        frac: np.ndarray, other_frac: np.ndarray, jaccard: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probability that one side's register is higher, and its derivative with respect to ``jaccard``."""
        log_arg = 1 - (frac - other_frac * jaccard) * (1 - 1 / BASE)
        return np.maximum(-np.log(log_arg) / np.log(BASE), 1e-300), -other_frac * (
            1 - 1 / BASE
        ) / log_arg / np.log(BASE)

    low = np.zeros(len(left))
    high = np.minimum(n_left, n_right) / np.maximum(n_left, n_right)
    for _ in range(_SEARCH_STEPS):
        mid = (low + high) / 2
        p_higher, d_higher = prob_higher(left_frac, right_frac, mid)
        p_lower, d_lower = prob_higher(right_frac, left_frac, mid)
        p_equal = 1 - p_higher - p_lower
        d_equal = -d_higher - d_lower
        is_increasing = (
            n_higher * d_higher / p_higher
            + n_lower * d_lower / p_lower
            + n_equal * d_equal / p_equal
            > 0
        )
        low = np.where(is_increasing, mid, low)
        high = np.where(is_increasing, high, mid)
    return (low + high) / 2
