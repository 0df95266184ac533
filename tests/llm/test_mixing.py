from __future__ import annotations

import random
from collections import Counter

import pytest

from millrace.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.building import create_df, collect_sorted_rows
from tests.llm.corpus import DOCUMENTS_SCHEMA


def compute_expected_targets(
    sizes: dict, weights: dict, total: float, max_copies: int
) -> dict:
    """Compute reference targets: allocate by weight, cap sources at their limit, and redistribute the remainder."""
    capped_targets: dict = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_words = total * sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            source: remaining_words * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_copies * sizes[source]
            for source in uncapped_weights
            if targets[source] > max_copies * sizes[source]
        }
        if not newly_capped:
            return {**capped_targets, **targets}
        capped_targets.update(newly_capped)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    sources = (
        ["hot"] * 500
        + ["Z"] * 3
        + ["a"] * 300
        + ["é"] * 200
        + [""] * 150
        + [None] * 100
    )
    rows = [
        (n, "w\t" * rng.randint(1, 60), None, source)
        for n, source in enumerate(sources)
    ]
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [*rows, (-1, None, None, "a"), (-2, " ", None, "wordless")],
    )


@pytest.mark.parametrize("fan_in", [4, 256])
def test_targets_follow_weights_and_are_met_within_half_a_document(docs, fan_in):
    plan = plan_mix(docs, MixConfig((3, 1, 2), total=1.5, fan_in=fan_in)).collect()
    by_source = {
        source: [row for row in plan if row.source == source]
        for source in {row.source for row in plan}
    }
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    weights = dict(
        zip(["", "Z", "a", "hot", "wordless", "é", None], [3, 1, 2, 3, 1, 2, 3])
    )
    assert len(plan) == docs.count()
    for source, target in compute_expected_targets(sizes, weights, 1.5, 2).items():
        rows = by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )
        assert all(
            (
                abs(row.copies - target / sizes[source]) < 1
                if row.size
                else row.copies == 0
            )
            for row in rows
        )


def test_mix_matches_planned_copies_regardless_of_partitioning(docs):
    config = MixConfig({"hot": 1, None: 2, "a": 1}, total=0.8, max_copies=3, fan_in=16)
    planned_copies = {
        doc_id: copies
        for doc_id, copies in collect_sorted_rows(
            plan_mix(docs, config), "doc_id", "copies"
        )
        if copies
    }
    mixed_rows = collect_sorted_rows(
        mix_sources(docs.repartition(7), config), "doc_id", "copy_no", "source"
    )
    assert Counter(doc_id for doc_id, _, _ in mixed_rows) == planned_copies
    assert len(set(mixed_rows)) == len(mixed_rows) and max(planned_copies.values()) == 3
    assert {source for _, _, source in mixed_rows} == {"hot", None, "a"}


def test_sampling_is_not_biased_by_document_length(spark):
    docs = create_df(
        spark, DOCUMENTS_SCHEMA, [(n, "w " * (1, 10, 100)[n % 3]) for n in range(9_000)]
    )
    sampling_rates_df = (
        plan_mix(docs, MixConfig(total=0.3, fan_in=8)).groupBy("size").avg("copies")
    )
    assert [
        rate for _, rate in collect_sorted_rows(sampling_rates_df)
    ] == pytest.approx([0.3] * 3, abs=0.03)


def test_all_sources_are_capped_when_word_budget_exceeds_capacity(spark):
    docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, "a b", None, "x"), (1, "a b", None, "x"), (None, "c", None, "y")],
    )
    assert collect_sorted_rows(
        plan_mix(docs, MixConfig(total=9)), "doc_id", "target", "taken"
    ) == [(None, 2, 2), (1, 8, 4), (1, 8, 4)]


@pytest.mark.parametrize(
    "choices", [{"weights": ()}, {"weights": (1, -1)}, {"max_copies": 0}, {"fan_in": 1}]
)
def test_rejects_invalid_mix_config(choices):
    with pytest.raises(ValueError):
        MixConfig(**choices)
