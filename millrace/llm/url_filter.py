"""URL filtering with host and path rules and a Bloom-filtered blocklist, using only DataFrame functions.

The blocklist may be far too large to broadcast, so a size-capped blocked Bloom filter is broadcast instead. Pages
that miss the filter need no shuffle. Candidate matches go through an exact hash join with the blocklist,
which removes the false positives.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.columns import text_or_empty
from millrace.plans.lookup import hash_salt
from millrace.session import write_scratch_table

ALLOW, BLOCK = "allow", "block"

# A block is one cache line of eight 64-bit words. A URL sets one bit in each word.
_BLOOM_WORD_COLUMNS = [f"word_{index}" for index in range(8)]
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that only identify the traffic source.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|gclid|fbclid|msclkid|ref)(=|$)"


class UrlRule(NamedTuple):
    """A rule that matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class BloomSize:
    """Bloom filter sizing. Twelve bits per URL give a false positive rate of about 0.5%. A blocklist that needs more
    than ``max_blocks`` 64-byte blocks sends more false positives to the exact join; the verdicts stay the same.
    """

    bits_per_url: int = 12
    max_blocks: int = 1 << 20


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(url, _URL_PARTS_PATTERN, group_index)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the text between the first ``://`` and the next ``/``, ``?`` or ``#``, lower-casing ASCII letters."""
    return _lower_ascii(_extract_url_part(url, 1))


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, ``www.``, default port, trailing dot and slash, tracking parameters and fragment.
    The remaining query parameters are sorted.
    """
    host = F.regexp_replace(url_host(url), r"(?s)^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = F.rtrim(_extract_url_part(url, 2), F.lit("/"))
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


def _block(n_blocks: int) -> Column:
    return F.expr(f"pmod(xxhash64(canonical), {n_blocks})")


def _bloom_bit_mask_sql(word_index: int) -> str:
    return (
        f"shiftleft(1L, int(shiftright(xxhash64(1, canonical), {6 * word_index}) & 63))"
    )


def build_bloom_filter(urls: DataFrame, n_blocks: int) -> DataFrame:
    """Build a Bloom filter over the ``canonical`` column, with one row per non-empty block."""
    words = [
        F.expr(f"bit_or({_bloom_bit_mask_sql(index)}) AS {name}")
        for index, name in enumerate(_BLOOM_WORD_COLUMNS)
    ]
    return urls.groupBy(_block(n_blocks).alias("block")).agg(*words)


def probe_bloom_filter(df: DataFrame, blocks: DataFrame, n_blocks: int) -> DataFrame:
    """Add ``maybe_listed``, which is true for every ``canonical`` in the filter and for a few false positives."""
    all_bits_set = " AND ".join(
        f"({name} & {_bloom_bit_mask_sql(index)}) <> 0"
        for index, name in enumerate(_BLOOM_WORD_COLUMNS)
    )
    probed = df.join(F.broadcast(blocks), _block(n_blocks) == F.col("block"), "left")
    return probed.select(
        *df.columns,
        F.expr(f"canonical IS NOT NULL AND nvl({all_bits_set}, false) AS maybe_listed"),
    )


def _with_blocklist_flag(
    df: DataFrame, blocklist: DataFrame, size: BloomSize
) -> DataFrame:
    blocked_urls = write_scratch_table(
        blocklist.select(canonical_url(text_or_empty("url")).alias("canonical"))
        .dropna()
        .distinct()
    )
    n_blocks = min(
        blocked_urls.count() * size.bits_per_url // (64 * len(_BLOOM_WORD_COLUMNS)) + 1,
        size.max_blocks,
    )
    probed = write_scratch_table(
        probe_bloom_filter(df, build_bloom_filter(blocked_urls, n_blocks), n_blocks)
    )

    # Salt the join key to avoid skew from URLs shared by many pages. Each URL is looked up once per salt value.
    candidates = probed.filter("maybe_listed").withColumn("salt", hash_salt("page_id"))
    confirmed = blocked_urls.join(
        candidates.select("canonical", "salt").distinct().hint("shuffle_hash"),
        "canonical",
    )
    checked = candidates.join(
        confirmed.withColumn("listed", F.lit(True)).hint("shuffle_hash"),
        confirmed.columns,
        "left",
    )
    bloom_misses = probed.filter("NOT maybe_listed").selectExpr(
        *df.columns, "false AS listed"
    )
    return bloom_misses.union(
        checked.selectExpr(*df.columns, "nvl(listed, false) AS listed")
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def matches(rule: UrlRule) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(
            _lower_ascii(F.lit(f".{rule.host}"))
        )
        return host_matches & F.col("path").startswith(rule.path)

    def add_branch(case_expr: Column, rule: UrlRule) -> Column:
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must allow or block: {rule}")
        return case_expr.when(
            matches(rule), F.lit([rule.host + rule.path, rule.verdict])
        )

    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    return reduce(
        add_branch,
        sorted_rules,
        F.when(F.lit(False), F.lit(None).cast("array<string>")),
    )


def _with_verdicts(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule],
    size: BloomSize,
    *extra_columns: Column,
) -> DataFrame:
    """Return each page's URL parts and verdict, along with ``extra_columns``."""
    url = text_or_empty("url")
    parts = [
        url_host(url).alias("host"),
        _extract_url_part(url, 2).alias("path"),
        canonical_url(url).alias("canonical"),
    ]
    flagged = _with_blocklist_flag(
        pages.select("page_id", *parts, *extra_columns), blocklist, size
    )
    verdict = f"coalesce(fitting[1], if(listed, '{BLOCK}', '{ALLOW}')) AS verdict"
    return flagged.withColumn("fitting", _longest_matching_rule(rules)).selectExpr(
        "*", "fitting[0] AS rule", verdict
    )


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    size: BloomSize = BloomSize(),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``canonical`` and ``listed`` per (page_id, url).

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a page is blocked when
    its canonical URL equals that of a ``url`` in ``blocklist``. A URL that is null or lacks ``://`` has an empty host
    and path, and is allowed; such URLs in the blocklist are ignored.
    """
    classified = _with_verdicts(pages, blocklist, rules, size)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "canonical", "listed"
    )


def filter_allowed_pages(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    size: BloomSize = BloomSize(),
) -> DataFrame:
    """Keep the pages that ``classify_urls`` allows. Only pages that hit the Bloom filter are shuffled."""
    classified = _with_verdicts(
        pages, blocklist, rules, size, F.struct("*").alias("page")
    )
    return classified.filter(F.col("verdict") == ALLOW).select("page.*")
