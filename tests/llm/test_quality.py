"""Tests for the convolutional quality classifier. All low-quality text is synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from millrace.llm.quality import (
    CHUNK_STRIDE,
    PADDING_SYMBOL,
    Chunks,
    QualityModel,
    filter_by_quality,
    score_quality,
)
from millrace.llm.texts import TextBatch
from millrace.llm.training import Sample
from tests.building import create_df, collect_sorted_rows
from tests.llm.corpus import documents, generate_text, words


def junk(seed: int, count: int = 50) -> str:
    base_words = words(seed, count)
    repeated_words = [word for word in base_words[: count // 10] for _ in range(10)]
    return [
        " | ".join(base_words),
        "!! ".join(base_words).upper(),
        " ".join(repeated_words),
    ][seed % 3]


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    docs = documents(
        spark, [*(generate_text(n, 50) for n in range(100)), *map(junk, range(100))]
    )
    return QualityModel.fit(
        docs, docs.selectExpr("doc_id", "int(doc_id < 100) AS label")
    )


def test_chunks_overlap_cover_all_bytes_and_respect_document_boundaries():
    texts = ["abcdefghij", "", "abcdefghij", generate_text(1, 40), "x" * CHUNK_STRIDE]
    chunks = Chunks.of(TextBatch.of(texts))
    for row, text in enumerate(texts):
        text_chunks = chunks.take(np.array([row]))
        assert np.array_equal(
            text_chunks.symbols, Chunks.of(TextBatch.of([text])).symbols
        )
        stride_symbols = text_chunks.symbols[:, :CHUNK_STRIDE].ravel()
        assert (
            stride_symbols[stride_symbols != PADDING_SYMBOL].astype(np.uint8).tobytes()
            == text.encode()
        )
        assert np.array_equal(
            text_chunks.symbols[:-1, CHUNK_STRIDE:],
            text_chunks.symbols[1:, :-CHUNK_STRIDE],
        )
        assert text_chunks.shares.sum() == pytest.approx(int(bool(text)))


def test_gradient_matches_finite_differences():
    sample = Sample(
        TextBatch.of([generate_text(1, 30), junk(2), junk(3)]),
        np.array([True, False, False]),
    )
    model = QualityModel(
        *(
            weights.astype(float)
            for weights in QualityModel.from_sample(sample, steps=3, seed=1)
        )
    )
    chunks = Chunks.of(sample.texts)
    rng = np.random.default_rng(0)

    def compute_loss(name: str, delta: np.ndarray) -> float:
        probabilities = model._replace(
            **{name: getattr(model, name) + delta}
        ).probabilities(chunks)
        return -np.log(np.where(sample.labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in model.gradient(chunks, sample.labels)._asdict().items():
        delta = 1e-7 * rng.normal(size=gradient.shape)
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=1e-3)


def test_classifies_unseen_documents(spark, model):
    docs = documents(
        spark,
        [*(generate_text(n, 50) for n in range(200, 260)), *map(junk, range(200, 260))],
    )
    assert collect_sorted_rows(filter_by_quality(docs, model), "doc_id") == [
        (n,) for n in range(60)
    ]


def test_short_clean_text_is_not_scored_as_low_quality(model):
    assert (
        model.score(TextBatch.of([generate_text(n, 3) for n in range(300, 350)]))[
            "score"
        ].min()
        >= 0.7
    )


def test_long_document_is_scored_on_full_text(spark, model):
    docs = documents(
        spark,
        [
            generate_text(1, 20_000) + junk(3, 200_000),
            junk(3, 100) + generate_text(1, 200_000),
            None,
            "",
        ],
    )
    assert collect_sorted_rows(
        score_quality(docs, model), "doc_id", "round(score)"
    ) == [(0, 0), (1, 1), (2, 0), (3, 0)]


def test_score_is_neutral_without_training_examples(spark):
    docs = documents(spark, ["text", None])
    model = QualityModel.fit(
        docs,
        create_df(spark, "doc_id bigint, label int", [(0, None), (1, 1), (None, 0)]),
    )
    assert collect_sorted_rows(score_quality(docs, model)) == [(0, 0.5), (1, 0)]
