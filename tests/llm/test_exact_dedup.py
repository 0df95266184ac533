from __future__ import annotations

import hashlib
import random
import re

import pytest

from millrace.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, merge_runs
from millrace.plans import lookup
from tests.building import create_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    documents,
    get_executed_plan,
)

ENTRIES_SCHEMA = "run int, text_sha256 string, witness bigint, n_bytes int, best struct<id: bigint>, n_rows bigint"


def brute_force_exact_dedup(texts: list[str | None]) -> list[tuple]:
    normalized_texts = [re.sub(r"[\x20\x09-\x0d]", "", text or "") for text in texts]
    report = []
    for doc_id, normalized_text in enumerate(normalized_texts):
        group = [
            other_id
            for other_id, other_text in enumerate(normalized_texts)
            if other_text == normalized_text
        ]
        keep_id = min(
            group, key=lambda other_id: (-len(texts[other_id] or ""), other_id)
        )
        report.append(
            (
                doc_id,
                keep_id,
                len(group),
                doc_id == keep_id,
                hashlib.sha256(normalized_text.encode()).hexdigest(),
            )
        )
    return report


@pytest.mark.parametrize(("fan_in", "small_rows"), [(2, 0), (16, 1_000)])
def test_duplicate_groups_match_brute_force_at_any_merge_depth(
    spark, monkeypatch, fan_in, small_rows
):
    monkeypatch.setattr(lookup, "MAX_SMALL_ROWS", small_rows)
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *["hot copy"] * 100,
        *("".join(rng.choices("ab𝒳 \n", k=5)) for _ in range(200)),
    ]
    assert collect_sorted_rows(
        exact_duplicates(documents(spark, texts).repartition(11), fan_in=fan_in)
    ) == brute_force_exact_dedup(texts)


def test_keeps_one_row_per_duplicate_group_and_ranks_null_ids_last(spark):
    docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, "a"), (1, "a"), (1, "b"), (None, "b"), (None, "c"), (None, "c")],
    )
    assert collect_sorted_rows(
        exact_duplicates(docs), "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (None, None, 2, False),
        (None, None, 2, True),
        (None, 1, 2, False),
        (1, 1, 2, False),
        (1, 1, 2, True),
        (1, 1, 2, True),
    ]
    assert collect_sorted_rows(drop_exact_duplicates(docs), "doc_id", "text") == [
        (None, "c"),
        (1, "a"),
        (1, "b"),
    ]


def test_merge_runs_keeps_hash_collisions_separate_and_sort_merges_each_round(spark):
    entries = [(run, "f" * 64, run % 2, 5, {"id": 10 - run}, 1) for run in range(8)]
    merged = merge_runs(create_df(spark, ENTRIES_SCHEMA, entries), n_runs=8, fan_in=2)
    assert get_executed_plan(merged).count("shufflepartitionidpassthrough") == 3
    assert "HashAggregate" not in get_executed_plan(merged)
    assert collect_sorted_rows(merged, "witness", "best.id", "n_rows") == [
        (0, 4, 4),
        (1, 3, 4),
    ]
