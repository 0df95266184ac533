"""Tests for the conditional random field and the toxicity tagger. All insults are synthetic."""

from __future__ import annotations

import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.crf import forward_backward
from millrace.llm.texts import TextBatch, segment_bounds
from millrace.llm.toxicity import (
    Tokens,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    tag_annotated,
)
from millrace.llm.training import Sample
from tests.building import create_df, collect_sorted_rows
from tests.llm.corpus import documents, generate_text, words

INSULTS = ["grubwit", "snörkel", "dimplod"]
SPANS_SCHEMA = "doc_id bigint, start int, end int"


def insulting(seed: int) -> str:
    rng, tokens = random.Random(seed), words(seed, 60)
    for _ in range(3):
        tokens.insert(rng.randrange(60), rng.choice(INSULTS))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    near_duplicates = [f"{insulting(0)} a bystander here {n}" for n in range(30)]
    docs = documents(
        spark,
        [
            *near_duplicates,
            *map(insulting, range(30)),
            *(generate_text(-n, 60) for n in range(1, 141)),
        ],
    )
    return ToxicityModel.fit(
        docs,
        docs.selectExpr("doc_id", "if(doc_id = 70, NULL, int(doc_id < 60)) AS label"),
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.floats(-12, 12), max_size=6), max_size=4), st.floats(-4, 4))
def test_crf_marginals_match_brute_force(sequences, transition_score):
    token_marginals, pair_marginals = [], []
    for scores in filter(None, sequences):
        tags = np.array(list(product([0, 1], repeat=len(scores))))
        pairs = np.column_stack(
            [np.zeros(len(tags)), *(a * b for a, b in pairwise(tags.T))]
        )
        weights = np.exp(tags @ scores + transition_score * pairs.sum(axis=1))
        token_marginals += list(weights @ tags / weights.sum())
        pair_marginals += list(weights @ pairs / weights.sum())
    actual = forward_backward(
        np.array(sum(sequences, [])),
        transition_score,
        segment_bounds(np.array(list(map(len, sequences)), int)),
    )
    assert actual.inside == pytest.approx(
        token_marginals
    ) and actual.both_inside == pytest.approx(pair_marginals)


def test_forward_backward_is_numerically_stable_on_long_sequence_of_extreme_scores():
    scores = np.random.default_rng(0).choice([-500.0, 500.0], 100_001)
    assert np.array_equal(
        forward_backward(scores, 5, np.array([0, len(scores)])).inside > 0.5, scores > 0
    )


def test_classifies_unseen_documents(spark, model):
    docs = documents(
        spark,
        [
            *map(insulting, range(100, 140)),
            *(generate_text(n, 60) for n in range(200, 240)),
        ],
    )
    assert collect_sorted_rows(drop_toxic(docs, model), "doc_id") == [
        (n,) for n in range(40, 80)
    ]


def test_spans_use_character_offsets_and_benign_words_from_duplicated_documents_are_not_flagged(
    spark, model
):
    docs = documents(
        spark,
        ["𝒳é kalo, Snörkel grubwit! mi dimplod", "a bystander here", None, "", "..."],
    )
    report = collect_sorted_rows(
        score_toxicity(docs, model),
        "doc_id",
        "round(score)",
        "spans.start",
        "spans.end",
    )
    assert report == [
        (0, 1, [9, 29], [24, 36]),
        *((doc_id, 0, [], []) for doc_id in range(1, 5)),
    ]


def test_unseen_inflection_is_flagged_by_stem(model):
    inflected, unrelated = model.tag(
        TextBatch.of(["kalo grubwits mi", "kalo kindly mi"])
    )["toxic_words"]
    assert inflected > 0.5 > 0.01 > unrelated


def test_calibration_learns_whether_single_toxic_word_flags_document(model):
    texts = ["kalo mi", "kalo grubwit mi", "grubwit so dimplod va snörkel"]
    lenient_model = model.calibrated(
        Tokens.of(TextBatch.of(texts * 50)), np.tile([False, False, True], 50)
    )
    assert list(model.tag(TextBatch.of(texts))["score"].round()) == [0, 1, 1]
    assert list(lenient_model.tag(TextBatch.of(texts))["score"].round()) == [0, 0, 1]


def test_long_clean_text_is_retained_and_trailing_toxic_word_is_detected(spark, model):
    long_text = generate_text("long", 300_000)
    assert collect_sorted_rows(
        drop_toxic(documents(spark, [long_text, f"{long_text} grubwit"]), model),
        "doc_id",
    ) == [(0,)]


def test_model_learns_context_from_token_labels():
    tokens = Tokens.of(
        TextBatch.of(["you utter turnip", "boil the turnip", "the utter calm"] * 200)
    )
    model = ToxicityModel.from_tokens(
        tokens, np.tile([0, 1, 1, 0, 0, 0, 0, 0, 0], 200).astype(bool)
    )
    spans = model.tag(TextBatch.of(["you utter turnip", "boil the turnip"]))[
        "spans"
    ].to_pylist()
    assert spans == [[{"start": 4, "end": 16}], []]


def test_annotations_tag_only_overlapping_tokens_in_same_document(spark):
    sample = Sample(
        TextBatch.of(["𝒳é bb cc dd", "ee ff", "gg hh"]),
        np.ones(3, bool),
        pa.chunked_array([[7, 8, 9]]),
    )
    matching_spans = [(7, 2, 6), (7, 2, 4), (7, 10, 999), (9, 1, 2), (9, 1, 2)]
    ignored_spans = [
        (8, 2, 3),
        (8, 1, 1),
        (8, 4, 1),
        (8, -2, 1),
        (8, 5, 9),
        (8, None, 2),
        (8, 0, None),
        (None, 0, 5),
        (6, 0, 5),
    ]
    tags = tag_annotated(
        Tokens.of(sample.texts),
        sample,
        create_df(spark, SPANS_SCHEMA, matching_spans + ignored_spans),
    )
    assert tags.tolist() == [False, True, False, True, False, False, True, False]


def test_span_annotations_prevent_flagging_benign_cooccurring_word(spark):
    docs = documents(
        spark,
        [f"{'forum grubwit ' * (n < 40)}{generate_text(n, 30)}" for n in range(120)],
    )
    labels = docs.selectExpr("doc_id", "int(doc_id < 40) AS label")
    model = ToxicityModel.fit(
        docs,
        labels,
        spans=create_df(spark, SPANS_SCHEMA, [(n, 6, 13) for n in range(40)]),
    )
    report = score_toxicity(
        documents(spark, ["kalo forum grubwit mi", "kalo forum mi"]), model
    )
    assert collect_sorted_rows(
        report, "doc_id", "round(score)", "spans.start", "spans.end"
    ) == [(0, 1, [11], [18]), (1, 0, [], [])]


@pytest.mark.parametrize("labels", [[], [(0, 1)]])
def test_toxicity_is_zero_when_span_annotations_are_empty(spark, labels):
    docs = documents(spark, [insulting(1)])
    model = ToxicityModel.fit(
        docs,
        create_df(spark, "doc_id bigint, label int", labels),
        spans=create_df(spark, SPANS_SCHEMA, []),
    )
    assert collect_sorted_rows(
        score_toxicity(docs, model), "round(score, 9)", "size(spans)"
    ) == [(0, 0)]


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 0)]])
def test_toxicity_is_zero_when_training_data_is_missing_a_class(spark, labels):
    docs = documents(spark, [insulting(1)])
    model = ToxicityModel.fit(
        docs, create_df(spark, "doc_id bigint, label int", labels)
    )
    assert collect_sorted_rows(
        score_toxicity(docs, model), "round(score, 9)", "size(spans)"
    ) == [(0, 0)]
