from __future__ import annotations

import random
import re

import numpy as np
import pytest

from millrace.llm.decontamination import (
    ContaminationRule,
    WindowSet,
    benchmark_windows,
    contamination,
    cut_benchmark_spans,
    drop_contaminated,
)
from millrace.llm.texts import TextBatch
from tests.building import create_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = generate_text("question", 20)


def reference_tokenize(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def brute_force_overlap(
    doc_id: int, text: str | None, items: list[tuple], window_words: int
) -> tuple:
    words = reference_tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, reference_tokenize(item_text)) for item_id, item_text in items
    ):
        size = min(len(item_words), window_words)
        windows = [
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
            if item_words
        ]
        for position in range(len(words)):
            if words[position : position + size] in windows:
                hit_positions.update(range(position, position + size))
                matched_ids.add(item_id)
    sorted_ids = sorted(str(item_id) for item_id in matched_ids - {None})
    return (
        doc_id,
        len(words),
        sorted(hit_positions),
        sorted_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("max_broadcast_bytes", [1_500, 1 << 20])
def test_contamination_matches_brute_force_with_and_without_benchmark_chunking(
    spark, max_broadcast_bytes
):
    rng = random.Random(3)

    def generate_random_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "é", "É", "b7"]) + rng.choice(" ,_\n")
            for _ in range(n_words)
        )

    items = [(n, generate_random_text(rng.randint(3, 12))) for n in range(12)]
    items += [
        (12, "ONE"),
        (13, None),
        (14, "..."),
        (None, "İß𝒳"),
        items[0],
        (100, items[1][1]),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_random_text(rng.randint(1, 150)) for _ in range(80)),
    ]
    rule = ContaminationRule(window_words=5, max_broadcast_bytes=max_broadcast_bytes)
    report = contamination(
        documents(spark, texts), create_df(spark, BENCHMARK_SCHEMA, items), rule
    )
    assert collect_sorted_rows(report) == [
        brute_force_overlap(doc_id, text, items, 5) for doc_id, text in enumerate(texts)
    ]


def test_drops_documents_at_five_percent_overlap_without_shuffle(spark):
    texts = [
        f"{QUESTION} {generate_text(1, 380, 'bb')}",
        f"{QUESTION} {generate_text(1, 381, 'bb')}",
        QUESTION.rsplit(" ", 8)[0],
    ]
    clean_docs = drop_contaminated(
        documents(spark, texts), create_df(spark, BENCHMARK_SCHEMA, [(1, QUESTION)])
    )
    assert (
        "Exchange" not in get_executed_plan(clean_docs)
        and get_executed_plan(clean_docs).count("ArrowEvalPython") == 1
    )
    assert collect_sorted_rows(clean_docs, "doc_id") == [(1,), (2,)]


def test_hash_collision_is_not_a_match(spark):
    windows = WindowSet.of(
        benchmark_windows(create_df(spark, BENCHMARK_SCHEMA, [(1, "two words")]), 13)
    )
    assert windows.scan(TextBatch.of(["Two words"]))["hit_words"].to_pylist() == [
        [0, 1]
    ]
    colliding = windows._replace(
        words=TextBatch.of(["other words"]).to_arrow().cast(windows.words.type)
    )
    assert colliding.scan(TextBatch.of(["Two words"]))["hit_words"].to_pylist() == [[]]
    assert np.array_equal(
        windows.scan(TextBatch.of(["two", "words"]))["n_words"], [1, 1]
    )
    assert windows.scan(TextBatch.of(["two", "words"]))["hit_words"].to_pylist() == [
        [],
        [],
    ]


def test_removes_benchmark_spans_and_preserves_other_text(spark):
    docs = documents(
        spark,
        [f"Béfore: {QUESTION.upper()}. After, {QUESTION}", None, "Clean.", QUESTION],
    )
    clean_docs = cut_benchmark_spans(
        docs, create_df(spark, BENCHMARK_SCHEMA, [(1, QUESTION)])
    )
    assert collect_sorted_rows(clean_docs, "doc_id", "text") == [
        (0, "Béfore: . After, "),
        (1, None),
        (2, "Clean."),
        (3, ""),
    ]


def test_empty_benchmark_has_no_matches(spark):
    assert collect_sorted_rows(
        contamination(documents(spark, ["a b"]), create_df(spark, BENCHMARK_SCHEMA, []))
    ) == [(0, 2, [], [], False)]
