from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from millrace.llm import language
from millrace.llm.language import LanguageModel, identify_language, filter_by_language
from millrace.llm.texts import TextBatch
from tests.building import create_df, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    documents,
    get_executed_plan,
    generate_text,
)

TRAINING_ROWS = [
    (n, generate_text(n, 40, lang), lang) for n, lang in enumerate(list(SYLLABLES) * 20)
]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    invalid_rows = [(100, None, "aa"), (101, "qqq", None), (102, "", "dd")]
    return LanguageModel.fit(
        create_df(spark, DOCUMENTS_SCHEMA, TRAINING_ROWS + invalid_rows)
    )


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    """Return the code length in bits using textbook prediction by partial matching (PPM), byte by byte with exclusion."""
    context_counts: dict[bytes, Counter] = defaultdict(Counter)
    for data in (sample.encode().lower() for sample in training_texts):
        for position, byte in enumerate(data):
            for length in range(min(position, order) + 1):
                context_counts[data[position - length : position]][byte] += 1
    bits, data = 0.0, text.encode().lower()
    for position, byte in enumerate(data):
        excluded: set[int] = set()
        for counts in filter(
            None,
            (
                context_counts[data[position - n : position]]
                for n in range(min(position, order), -1, -1)
            ),
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2((counts[byte] or len(counts)) / total)
            if counts[byte]:
                break
            excluded.update(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("piece_bytes", [7, 1 << 20])
def test_code_lengths_match_reference_for_any_chunk_size(
    model, monkeypatch, piece_bytes
):
    monkeypatch.setattr(language, "SLAB_BYTES", piece_bytes)
    texts = [
        "k",
        "",
        "KAlo",
        generate_text("new", 30, "bb"),
        "ab",
        "c",
        "日本語 ka\0",
        generate_text("new", 9, "cc"),
        "",
    ]
    expected = [
        [
            reference_code_length(
                [
                    sample
                    for _, sample, sample_lang in TRAINING_ROWS
                    if sample_lang == lang
                ],
                text,
                model.order,
            )
            for lang in SYLLABLES
        ]
        for text in texts
    ]
    assert list(model.trees) == list(SYLLABLES)
    assert model.code_lengths(TextBatch.of(texts)) == pytest.approx(np.array(expected))


@pytest.mark.parametrize("context", [b"", b"ka", b"kalo", b"xxka", b"????"])
def test_byte_probabilities_sum_to_one(model, context):
    packed_ngrams = int.from_bytes(b"\1" + context + b"\0") + np.arange(256)
    assert np.exp2(
        -model.trees["aa"].bits(packed_ngrams, model.order)
    ).sum() == pytest.approx(1)


def test_identifies_language_of_unseen_texts_in_one_pass(spark, model):
    expected_langs = list(SYLLABLES) * 30
    report = identify_language(
        documents(
            spark, [generate_text(-n, 4, lang) for n, lang in enumerate(expected_langs)]
        ),
        model,
    )
    assert (
        "Exchange" not in get_executed_plan(report)
        and get_executed_plan(report).count("ArrowEvalPython") == 1
    )
    assert collect_sorted_rows(
        report.filter("score > 0.9"), "doc_id", "lang_pred"
    ) == list(enumerate(expected_langs))


def test_long_text_is_scored_without_truncation(spark, model):
    docs = documents(
        spark, [f"{generate_text(1, 100_000, 'aa')} {generate_text(2, 250_000, 'cc')}"]
    )
    assert collect_sorted_rows(identify_language(docs, model), "lang_pred") == [("cc",)]


def test_texts_without_letters_are_undetermined_and_unknown_scripts_are_rejected(
    spark, model
):
    docs = documents(
        spark,
        [
            None,
            "",
            "12 + 3!",
            "完全に知らない言葉です",
            generate_text(1, 9, "aa"),
            generate_text(1, 9, "bb"),
        ],
    )
    report = collect_sorted_rows(
        identify_language(docs, model), "doc_id", "lang_pred = 'und'", "round(score)"
    )
    assert report == [
        (0, True, 0),
        (1, True, 0),
        (2, True, 0),
        (3, False, 0),
        (4, False, 1),
        (5, False, 1),
    ]
    assert collect_sorted_rows(filter_by_language(docs, model), "doc_id") == [
        (4,),
        (5,),
    ]
    assert collect_sorted_rows(filter_by_language(docs, model, ["bb"]), "doc_id") == [
        (5,)
    ]


def test_empty_model_rejects_only_texts_without_letters(spark):
    docs = documents(spark, ["words", "123"])
    model = LanguageModel.fit(docs)
    assert (
        collect_sorted_rows(identify_language(docs, model), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert collect_sorted_rows(filter_by_language(docs, model), "text") == [("words",)]
