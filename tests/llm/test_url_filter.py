from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from millrace.llm.jobs import url_verdicts
from millrace.llm.url_filter import (
    BloomSize,
    UrlRule,
    build_bloom_filter,
    canonical_url,
    classify_urls,
    filter_allowed_pages,
    probe_bloom_filter,
)
from tests.building import create_df, collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string"


def create_urls_df(spark, *urls: str | None):
    return create_df(spark, "url string", [(url,) for url in urls])


def test_longest_matching_rule_takes_precedence_with_blocklist_fallback(spark):
    cases = [
        (
            "https://WWW.Example.ORG/es/1?x#y",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/123",
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?to=/es/", "example.org", "", None, "allow"),
        ("http://a.com/de/x\ny", "a.com", "/de/x\ny", "com/de/", "block"),
        ("http://a.com/DE/", "a.com", "/DE/", None, "allow"),
        ("http://a.com/fr/listed", "a.com", "/fr/listed", "com/fr/", "allow"),
        (
            "https://www.É.net:443/listed/#top",
            "www.É.net:443",
            "/listed/",
            None,
            "block",
        ),
        ("x?u=ftp://b.net/p://c.com/de/", "b.net", "/p://c.com/de/", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = create_df(
        spark, PAGES_SCHEMA, [(n, case[0]) for n, case in enumerate(cases)]
    )
    verdicts = url_verdicts(
        pages,
        create_urls_df(
            spark, "http://É.net/listed", "http://a.com/fr/listed", None, "", "junk"
        ),
    )
    assert collect_sorted_rows(verdicts.drop("canonical", "listed")) == [
        (n, *case[1:]) for n, case in enumerate(cases)
    ]


def test_equivalent_urls_normalize_to_same_canonical_url(spark):
    urls = [
        "HTTP://me:pw@WWW.A.test.:80/p/?b=2&utm_source=x&a=1#f",
        "https://a.test/p?a=1&&b=2&ref",
        "a.test/p",
    ]
    canonical_df = create_urls_df(
        spark, *urls, "http://a.test:8080/P?refresh=1"
    ).select(canonical_url(F.col("url")))
    assert collect_sorted_rows(canonical_df) == [
        (None,),
        ("a.test/p?a=1&b=2",),
        ("a.test/p?a=1&b=2",),
        ("a.test:8080/P?refresh=1",),
    ]


def test_bloom_filter_has_no_false_negatives_and_low_false_positive_rate(spark):
    urls = spark.range(100_000).selectExpr(
        "id < 20000 AS is_listed", "'a.test/' || id AS canonical"
    )
    n_blocks = 20_000 * BloomSize().bits_per_url // 512
    candidates_df = probe_bloom_filter(
        urls, build_bloom_filter(urls.filter("is_listed"), n_blocks), n_blocks
    ).filter("maybe_listed")
    (_, n_false_positives), (_, n_true_positives) = collect_sorted_rows(
        candidates_df.groupBy("is_listed").count()
    )
    assert n_true_positives == 20_000 and n_false_positives < 0.01 * 80_000


@pytest.mark.parametrize("size", [BloomSize(), BloomSize(max_blocks=1)])
def test_classification_is_exact_even_when_bloom_filter_is_saturated(spark, size):
    pages = spark.range(6_000).selectExpr(
        "id AS page_id", "'http://a.test/' || if(id < 2000, 0, id) AS url"
    )
    blocklist = spark.range(0, 6_000, 3).selectExpr("'https://a.test/' || id AS url")
    blocked_df = classify_urls(pages, blocklist.union(blocklist), size=size).filter(
        "verdict = 'block'"
    )
    assert collect_sorted_rows(blocked_df, "page_id") == [
        (n,) for n in range(6_000) if n < 2_000 or n % 3 == 0
    ]


def test_handles_duplicates_null_ids_conflicting_columns_long_urls_and_empty_inputs(
    spark,
):
    url = "http://a.test/" + "x" * 500_000
    pages = create_df(spark, PAGES_SCHEMA, [(None, url), (1, url), (1, url)])
    pages = pages.withColumns(
        {name: F.lit(0) for name in ("host", "canonical", "block", "salt", "verdict")}
    )
    assert collect_sorted_rows(
        classify_urls(pages, create_urls_df(spark, url)), "page_id", "listed"
    ) == [(None, True), (1, True), (1, True)]
    assert (
        collect_sorted_rows(classify_urls(pages, create_urls_df(spark)), "verdict")
        == [("allow",)] * 3
    )
    assert classify_urls(pages.limit(0), create_urls_df(spark, url)).count() == 0


def test_block_rule_takes_precedence_over_allow_rule_of_equal_length(spark):
    rules = [UrlRule("allow", "a.test", "/"), UrlRule("block", "TEST", "/xy")]
    pages = create_df(spark, PAGES_SCHEMA, [(1, "http://a.test/xyz")])
    assert collect_sorted_rows(
        classify_urls(pages, create_urls_df(spark), rules), "verdict"
    ) == [("block",)]


def test_filter_allowed_pages_preserves_columns_and_duplicates(spark):
    allowed_rows = [(None, None), (1, "http://a.test/fine"), (1, "http://a.test/fine")]
    pages = with_conflicting_columns(
        create_df(
            spark,
            PAGES_SCHEMA,
            [*allowed_rows, (1, "http://a.test/listed"), (2, "http://b.test/")],
        )
    )
    blocklist = create_urls_df(spark, "https://a.test/listed")
    filtered_df = filter_allowed_pages(pages, blocklist, [UrlRule("block", "b.test")])
    assert (
        filtered_df.columns == pages.columns
        and collect_sorted_rows(filtered_df) == collect_sorted_rows(pages)[:3]
    )
    assert filter_allowed_pages(pages.limit(0), blocklist).isEmpty()
