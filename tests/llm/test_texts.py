"""Tests for array-backed text batches and size-limited training samples."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from millrace.llm import texts as text_arrays
from millrace.llm.texts import NOT_SPACE, TextBatch, segment_ids
from millrace.llm.training import MAX_LABELS, SampleLimits, in_fold, sample_texts
from tests.building import create_df, collect_sorted_rows
from tests.llm.corpus import documents, generate_text

TEXTS_STRATEGY = st.lists(st.none() | st.text("aAbé𝒳 \n.\0", max_size=30), max_size=8)


@given(TEXTS_STRATEGY)
def test_word_offsets_match_regex_and_only_equal_words_share_a_hash(texts):
    lowercase_batch = TextBatch.of(pa.array(["skipped", *texts])[1:]).lower()
    words = lowercase_batch.words(NOT_SPACE)
    rows = segment_ids(words.bounds)
    matches = [
        (row, match)
        for row, text in enumerate(texts)
        for match in re.finditer(r"[^ \n]+", text or "")
    ]
    offsets = zip(
        rows,
        lowercase_batch.code_points(words.starts, rows),
        lowercase_batch.code_points(words.ends, rows),
    )
    assert list(offsets) == [(row, *match.span()) for row, match in matches]
    expected_words = [match[0].replace("A", "a") for _, match in matches]
    assert (
        len(set(zip(expected_words, words.hashes)))
        == len(set(expected_words))
        == len(set(words.hashes))
    )


def test_slabs_preserve_all_texts_without_splitting(monkeypatch):
    monkeypatch.setattr(text_arrays, "SLAB_BYTES", 10)
    texts = ["", "abc", "x" * 25, "", "defgh", "ijklmn", ""]
    slabs = [slab.to_arrow().to_pylist() for slab in TextBatch.of(texts).slabs()]
    assert slabs == [["", "abc"], ["x" * 25], ["", "defgh"], ["ijklmn", ""]]


def test_folds_are_assigned_by_crc32_of_doc_id(spark):
    ids = create_df(spark, "doc_id bigint", [(None,), *((n,) for n in range(-5, 40))])
    expected = [(n,) for n in range(-5, 40) if zlib.crc32(str(n).encode()) % 4 == 2]
    assert collect_sorted_rows(ids.filter(in_fold(2, 4))) == expected
    assert ids.filter(~in_fold(2, 4)).count() == 46 - len(expected)


@pytest.mark.parametrize(
    "bound", [SampleLimits(documents=40), SampleLimits(text_bytes=4_000)]
)
def test_sample_respects_limits_and_is_independent_of_partitioning(spark, bound):
    docs = documents(spark, [generate_text(n, 20) for n in range(300)])
    labels = docs.selectExpr("doc_id", "int(doc_id < 5) AS label")
    sample = collect_sorted_rows(sample_texts(docs, labels, bound), "label", "text")
    assert sample == collect_sorted_rows(
        sample_texts(docs.repartition(5), labels.repartition(2), bound), "label", "text"
    )
    sizes = np.array([len(text) for label, text in sample if label == 0])
    assert (
        10 <= len(sizes) <= bound.documents // 2
        and sizes.sum() <= bound.text_bytes // 2
    )
    assert len(sample) - len(sizes) == 5


def test_rejects_too_many_labels(spark):
    docs = documents(spark, ["a"] * (MAX_LABELS + 1))
    with pytest.raises(ValueError, match="labels"):
        sample_texts(docs, docs.selectExpr("doc_id", "doc_id AS label"), SampleLimits())
