from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from millrace.llm import crowds, near_dedup
from millrace.llm.crowds import regroup_by_prefix
from millrace.llm.near_dedup import drop_near_duplicates, near_duplicates
from millrace.llm.near_links import SimilarityConfig
from millrace.llm.set_sketch import (
    BASE,
    N_REGISTERS,
    RATE,
    HashSets,
    estimate_jaccard,
    shingle_sets,
    sketch,
)
from millrace.llm.texts import TextBatch, segment_bounds
from millrace.plans import lookup
from tests.building import create_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    documents,
    generate_text,
    words,
)


def compute_sketches(*sets: np.ndarray) -> np.ndarray:
    return sketch(
        HashSets(
            np.concatenate(sets),
            segment_bounds(np.array([len(hashes) for hashes in sets])),
        )
    )


def elements(seed: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


def create_shingles_df(spark, sets: list[np.ndarray]):
    rows = [(n, len(hashes), hashes.view(np.int64)) for n, hashes in enumerate(sets)]
    return create_df(
        spark, "node bigint, n_shingles bigint, shingles array<bigint>", rows
    )


def brute_force_near_dedup(
    texts: list[str | None], threshold_percent: int
) -> list[tuple]:
    sets = []
    for text in texts:
        tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        sets.append(
            {
                tuple(tokens[start : start + 5])
                for start in range(max(len(tokens) - 4, bool(tokens)))
            }
        )
    component_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= threshold_percent * len(
            sets[a] | sets[b]
        ):
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return [
        (doc_id, len(sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in enumerate(component_ids)
    ]


def generate_near_duplicates() -> list[str | None]:
    """Generate variants above and below the similarity threshold, sliding windows, and texts sharing a passage."""
    rng = random.Random(4)
    base_words = words("base", 150)
    window_words = words("chain", 600)
    passage = generate_text("passage", 60)
    variants = [
        " ".join(
            f"edit{variant_idx % 50}" if rng.random() < 0.015 else word
            for word in base_words
        )
        for variant_idx in range(120)
    ]
    sliding_windows = [
        " ".join(window_words[start : start + 200]) for start in range(0, 400, 12)
    ]
    shared_passage_texts = [
        f"{generate_text(n, n % 20, 'bb')} {passage}" for n in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a b " * 300,
        *variants,
        *sliding_windows,
        *shared_passage_texts,
        *[generate_text("hot", 30)] * 100,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("count", [1, 40, 20_000])
def test_union_sketch_is_elementwise_max_and_estimates_cardinality(count):
    left = elements(1, count)
    right = elements(2, 3 * count)
    left_sketch, right_sketch, union_sketch = compute_sketches(
        left, right, np.concatenate([right, left])
    )
    assert np.array_equal(np.maximum(left_sketch, right_sketch), union_sketch)
    cardinality = (
        N_REGISTERS
        * (1 - 1 / BASE)
        / (RATE * np.log(BASE) * (BASE ** -union_sketch.astype(float)).sum())
    )
    assert cardinality == pytest.approx(4 * count, rel=0.25)


@pytest.mark.parametrize(
    ("n_left", "n_right", "n_shared"),
    [(200, 200, 0), (100, 300, 90), (925, 925, 850), (9, 9, 9)],
)
def test_jaccard_estimate_is_unbiased_and_as_precise_as_minhash(
    n_left, n_right, n_shared
):
    n_union = n_left + n_right - n_shared
    unions = [elements(seed, n_union) for seed in range(200)]
    left = compute_sketches(*(u[:n_left] for u in unions))
    right = compute_sketches(*(u[-n_right:] for u in unions))
    estimates = estimate_jaccard(
        left, right, np.full(200, n_left), np.full(200, n_right)
    )
    jaccard = n_shared / n_union
    assert estimates.mean() == pytest.approx(jaccard, abs=0.006)
    assert (
        estimates.std() <= 1.15 * np.sqrt(jaccard * (1 - jaccard) / N_REGISTERS) + 0.002
    )


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_lsh_uses_largest_band_size_within_false_negative_limit(percent):
    config = SimilarityConfig(percent)
    assert (
        1 - (percent / 100) ** config.band_registers
    ) ** config.n_bands <= config.max_miss
    assert config.band_registers == {50: 2, 80: 6, 85: 7, 100: N_REGISTERS}[percent]


def test_connected_components_match_brute_force(spark):
    texts = generate_near_duplicates()
    assert collect_sorted_rows(
        near_duplicates(documents(spark, texts))
    ) == brute_force_near_dedup(texts, 80)


def test_matches_brute_force_with_multi_tile_buckets_and_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "BLOCK_MEMBERS", 8)
    monkeypatch.setattr(lookup, "MAX_SMALL_ROWS", 0)
    texts = generate_near_duplicates()
    assert collect_sorted_rows(
        near_duplicates(documents(spark, texts), SimilarityConfig(85))
    ) == brute_force_near_dedup(texts, 85)


@pytest.mark.parametrize(
    "bits", [crowds.COUNTER_BITS, 9], ids=["counters to spare", "counters overrun"]
)
def test_regroup_by_prefix_yields_one_candidate_per_matchable_member(
    spark, monkeypatch, bits
):
    monkeypatch.setattr(crowds, "COUNTER_BITS", bits)
    # Each set has 100 shared shingles and up to 39 unique ones. A set with more than 25 unique shingles has no match.
    sets = [
        np.concatenate([elements(0, 100), elements(n + 1, n % 40)])
        for n in range(4_000)
    ]
    candidates_df = regroup_by_prefix(
        create_shingles_df(spark, sets), SimilarityConfig(80)
    )
    assert collect_sorted_rows(candidates_df.distinct()) == [
        (n, 0) for n in range(1, 4_000) if n % 40 <= 25
    ]


@pytest.mark.parametrize(
    "max_noise", [crowds.MAX_NOISE, 0], ids=["by counters", "by exact counts"]
)
def test_regroup_by_prefix_assigns_common_pivot_to_every_similar_pair(
    spark, monkeypatch, max_noise
):
    monkeypatch.setattr(crowds, "MAX_NOISE", max_noise)
    monkeypatch.setattr(lookup, "MAX_SMALL_ROWS", 0)
    shingles = shingle_sets(TextBatch.of(generate_near_duplicates()), 5)
    threshold_pair = [elements(1, 100), elements(1, 85)]
    sets = [
        hashes for hashes in np.split(shingles.elements, shingles.bounds) if len(hashes)
    ] + threshold_pair
    pivots = [{node} for node in range(len(sets))]
    for node, pivot in collect_sorted_rows(
        regroup_by_prefix(create_shingles_df(spark, sets), SimilarityConfig(85))
    ):
        pivots[node].add(pivot)
    for (a, left), (b, right) in combinations(
        enumerate(set(hashes.tolist()) for hashes in sets), 2
    ):
        assert pivots[a] & pivots[b] or 100 * len(left & right) < 85 * len(left | right)


def test_threshold_is_inclusive_and_duplicate_rows_are_deduplicated(spark):
    def make_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(n_shingles + 4))

    rows = [
        (1, make_text("a", 100)),
        (2, make_text("A", 80)),
        (3, make_text("b", 100)),
        (4, make_text("b", 79)),
    ]
    rows += [
        (None, make_text("a", 99)),
        (5, "same"),
        (5, "same"),
        (None, "alone"),
        (6, None),
        (7, None),
    ]
    deduplicated_df = drop_near_duplicates(create_df(spark, DOCUMENTS_SCHEMA, rows))
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (1,),
        (3,),
        (4,),
        (5,),
        (6,),
        (7,),
    ]
