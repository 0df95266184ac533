from __future__ import annotations

from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from millrace.llm.license_templates import TEMPLATES, LicenseTemplate
from millrace.llm.licenses import LicenseScanner, drop_licensed, scan_licenses
from millrace.llm.patience import align, longest_increasing_subsequence
from millrace.llm.texts import TextBatch
from tests.building import collect_sorted_rows
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

SCANNER = LicenseScanner()
MIT_GRANT = max(
    (template.text for template in TEMPLATES if template.license == "MIT"), key=len
)


def find_license_matches(*texts: str) -> list[list[tuple]]:
    matches = SCANNER.scan(TextBatch.of(texts))["matches"].to_pylist()
    return [
        [(m["license"], text[m["start"] : m["end"]]) for m in text_matches]
        for text, text_matches in zip(texts, matches)
    ]


@given(st.permutations(range(8)))
def test_patience_sorting_finds_a_longest_increasing_subsequence(values):
    max_length = max(
        n
        for n in range(9)
        for candidate in combinations(values, n)
        if list(candidate) == sorted(candidate)
    )
    subsequence = longest_increasing_subsequence(list(enumerate(values)))
    assert len(subsequence) == max_length and all(
        a < c and b < d for (a, b), (c, d) in pairwise(subsequence)
    )


@given(st.text("abcdef", max_size=20), st.text("abcdef", max_size=20))
def test_align_pairs_equal_tokens_in_order_and_fully_covers_exact_match(template, text):
    pairs = align(template, text)
    assert all(template[a] == text[b] for a, b in pairs) and all(
        a < c and b < d for (a, b), (c, d) in pairwise(pairs)
    )
    assert len(align(template, f"xy{template}z")) == len(template)


def test_align_anchors_on_unique_tokens_then_aligns_gaps():
    assert align("the cat the dog".split(), "the old cat bit the big dog".split()) == [
        (0, 0),
        (1, 2),
        (2, 4),
        (3, 6),
    ]
    assert align("a b c d".split(), "d a b c".split()) == [(0, 1), (1, 2), (2, 3)]


def test_each_template_matches_only_its_own_license():
    texts = [
        f"{generate_text(n, 30, 'cc')}. {template.text}\n{generate_text(n, 30)}"
        for n, template in enumerate(TEMPLATES)
    ]
    assert find_license_matches(*texts) == [
        [(template.license, template.text)] for template in TEMPLATES
    ]


def test_no_match_for_scattered_words_other_versions_or_across_documents():
    scattered = f"all {generate_text(1, 5)} rights {generate_text(2, 5)} reserved"
    assert (
        find_license_matches(
            scattered, "Apache License, Version 1.0", "All rights", "reserved"
        )
        == [[]] * 4
    )


def test_finds_all_adjacent_notices():
    assert find_license_matches("All rights reserved. " * 50) == [
        [("All-Rights-Reserved", "All rights reserved")] * 50
    ]
    assert (
        len(find_license_matches("GNU General Public License, version 3 " * 50)[0])
        == 50
    )


def test_finds_reworded_notice_at_end_of_long_text_and_reports_coverage(spark):
    reworded = (
        MIT_GRANT.upper()
        .replace("FREE OF CHARGE", "at no cost whatever")
        .replace(" ", "\n * ")
    )
    docs = documents(
        spark,
        [
            f"CC BY-NC 4.0 {generate_text(1, 250_000)} {reworded}",
            MIT_GRANT[:200],
            None,
            "",
        ],
    )
    report = collect_sorted_rows(
        scan_licenses(docs),
        "doc_id",
        "licenses",
        "transform(matches, m -> round(m.coverage, 2))",
    )
    assert report == [
        (0, ["CC-BY-NC-4.0", "MIT"], [1, 0.95]),
        (1, [], []),
        (2, [], []),
        (3, [], []),
    ]


@pytest.mark.parametrize(
    "template",
    [LicenseTemplate("X", "..."), LicenseTemplate("X", "some words", "other")],
)
def test_rejects_unmatchable_template(template):
    with pytest.raises(ValueError):
        LicenseScanner([template])


def test_drop_licensed_removes_only_specified_licenses_and_preserves_columns(spark):
    texts = [
        "CC BY-NC 4.0",
        "MIT License. All rights reserved.",
        "CC BY 4.0",
        "no notice",
        "",
        None,
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    filtered_df = drop_licensed(docs, ["CC-BY-NC-4.0", "All-Rights-Reserved"])
    assert (
        filtered_df.columns == docs.columns
        and collect_sorted_rows(filtered_df) == collect_sorted_rows(docs)[2:]
    )
    assert (
        drop_licensed(docs, []).count() == len(texts)
        and drop_licensed(docs.limit(0), ["MIT"]).isEmpty()
    )
    with pytest.raises(ValueError, match="CC-BY-NC"):
        drop_licensed(docs, ["CC-BY-NC"])
