"""Tests for trigram queries and secret scanning. All keys and passwords are fake."""

from __future__ import annotations

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.secret_scan import (
    FORMAT_RULES,
    RULES,
    SecretRule,
    drop_with_secrets,
    find_secrets,
    trigram_index,
)
from millrace.llm.trigram_queries import trigram_query
from millrace.plans import lookup
from tests.building import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

# Reference versions of the generic rules: match greedily, then filter by minimum length.
PLAIN_RULES = [
    RULES[0],
    SecretRule("access", "AKIA[A-Z0-9]+", 0, 20),
    SecretRule("hex", "[0-9a-f]+", 0, 24),
]
FRAGMENTS = (
    'token|PassWd|api_key|ApiKey|=|: | |"|AKIA|A1B2C3D4|0123456789ab|é𝒳|\n'.split("|")
)
PATTERNS = [
    RULES[0].pattern,
    RULES[4].pattern,
    "(ab){2,5}c",
    "x(y|zz?)+w{4}(?=v)v",
    "a[^b]cde",
]


def brute_force_secret_spans(text: str | None) -> list[dict]:
    spans = [
        (
            match.start(),
            rule_idx,
            {"kind": rule.kind, "start": match.start(), "end": match.end()},
        )
        for rule_idx, rule in enumerate([*PLAIN_RULES, *FORMAT_RULES])
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [span for _, _, span in sorted(spans)]


@pytest.mark.parametrize(
    ("pattern", "terms"),
    [
        ("AKIA[A-Z0-9]+", [["aki", "kia"]]),
        ("ab(c|de)", [["abc"], ["abd", "bde"]]),
        ("abc.*xyz", [["abc", "xyz"]]),
        ("abcd?", [["abc"]]),
        (r"\ba[Bb]c+d", [["abc"]]),
        ("[0-9a-f]{24,}", None),
        ("abc|d", None),
        ("(abc)*", None),
        (r"\p{L}abc", None),
        ("[a-z&&[^b]]cd", None),
    ],
)
def test_trigram_query_extracts_required_trigrams(pattern, terms):
    query = trigram_query(pattern)
    assert (query and sorted(map(sorted, query))) == terms


@pytest.mark.parametrize("pattern", PATTERNS)
@settings(deadline=None, max_examples=40)
@given(data=st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(
        st.from_regex(
            re.compile(pattern, re.ASCII), alphabet=st.characters(codec="ascii")
        )
    ).lower()
    assert any(
        all(trigram in text for trigram in term) for term in trigram_query(pattern)
    )


@pytest.mark.parametrize("small_rows", [0, 1_000])
def test_secret_spans_match_brute_force(spark, monkeypatch, small_rows):
    monkeypatch.setattr(lookup, "MAX_SMALL_ROWS", small_rows)
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=30)) for _ in range(200)),
        *("İ" * (1_995 + offset) + "AKIA" + "Z" * 16 for offset in range(8)),
        "token:token: abcdefgh to\u212aen=abcdefgh",
        f"-----BEGIN RSA PRIVATE KEY----- ghp_{'x' * 36}",
        "secret=abcdef " * 3_000,
        f"{generate_text(1, 100_000)} password = 'hunter22'",
    ]
    assert collect_sorted_rows(find_secrets(documents(spark, texts))) == [
        (n, brute_force_secret_spans(text)) for n, text in enumerate(texts)
    ]


def test_prebuilt_index_limits_candidates_except_for_rules_without_trigrams(spark):
    docs = documents(spark, [f"token={'a' * 24}", f"TOKEN={'b' * 24}"])
    index = trigram_index(docs.filter("doc_id = 1"))
    assert collect_sorted_rows(index, "trigram") == [
        ("=bb",),
        ("bbb",),
        ("en=",),
        ("ken",),
        ("n=b",),
        ("oke",),
        ("tok",),
    ]
    assert collect_sorted_rows(
        find_secrets(docs, index=index), "doc_id", "spans.kind"
    ) == [(0, ["hex"]), (1, ["assign", "hex"])]
    assert collect_sorted_rows(
        find_secrets(docs, [SecretRule("run", "b+")]), "doc_id", "spans.end"
    ) == [(0, []), (1, [30])]


def test_drop_with_secrets_removes_matching_rows_and_preserves_columns_and_duplicates(
    spark,
):
    docs = with_conflicting_columns(
        documents(spark, ["token=abcdef", "f" * 24, "token=short", *EDGE_CASE_TEXTS])
    )
    filtered_df = drop_with_secrets(docs.union(docs))
    assert (
        filtered_df.columns == docs.columns
        and collect_sorted_rows(filtered_df)
        == collect_sorted_rows(docs.union(docs))[4:]
    )
    assert drop_with_secrets(docs.limit(0)).isEmpty()
