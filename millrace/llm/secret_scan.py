"""Secret scanning with a trigram inverted index, using only built-in DataFrame functions.

Each rule's regex is converted to a Boolean query over trigrams. Intersecting the posting lists of those trigrams
yields the rule's candidate documents, and the regex runs only on those. A rule with no required trigrams falls back
to scanning every document.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.columns import (
    bind,
    row_key,
    materialize_join_side,
    text_or_empty,
    unique_column_name,
)
from millrace.llm.trigram_queries import Query, trigram_query

_PIECE_CHARACTERS = 2_000


class SecretRule(NamedTuple):
    """A detection rule that reports the leftmost non-overlapping matches of ``pattern``.

    Matches whose capture ``group`` is shorter than ``min_length`` are ignored. The pattern is a Java regex and must
    not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Published formats for private keys and service-specific tokens.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "web_token",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
)
RULES = (*BASE_RULES, *FORMAT_RULES)


def trigram_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build distinct (``trigram``, ``row_key``) postings for the given trigrams, or all ASCII trigrams by default.

    A full index, written sorted by trigram, can be reused by later scans with any rules.
    """
    # Split into overlapping chunks so the cost of extracting a trigram is independent of the text length.
    chunk_pattern = (
        f"(?s)(?=(.{{3,{_PIECE_CHARACTERS + 2}}})).{{1,{_PIECE_CHARACTERS}}}"
    )
    chunks = docs.select(
        row_key().alias("row_key"), text_or_empty().alias("text")
    ).select(
        "row_key",
        F.explode(F.regexp_extract_all("text", F.lit(chunk_pattern), 1)).alias("piece"),
    )
    postings = (
        chunks.selectExpr("row_key", "binary(lower(piece)) AS piece")
        .selectExpr(
            "row_key", "piece", "explode(sequence(1, length(piece) - 2)) AS place"
        )
        .selectExpr("string(substring(piece, place, 3)) AS trigram", "row_key")
    )
    trigram = F.col("trigram")
    return postings.filter(
        trigram.rlike(r"\p{ASCII}{3}") if trigrams is None else trigram.isin(*trigrams)
    ).distinct()


def _find_candidates(index: DataFrame, queries: dict[int, Query]) -> DataFrame:
    """Return each candidate ``row_key`` with the IDs of the ``rules`` for which it has every trigram of some term."""
    terms = [
        (rule_id, sorted(term)) for rule_id, query in queries.items() for term in query
    ]
    terms_by_trigram: dict[str, list[int]] = {}
    for term_id, (_, trigrams) in enumerate(terms):
        for trigram in trigrams:
            terms_by_trigram.setdefault(trigram, []).append(term_id)
    term_lookup = F.map_from_arrays(
        F.lit(list(terms_by_trigram)), F.array(*map(F.lit, terms_by_trigram.values()))
    )
    rule_ids = F.lit([rule_id for rule_id, _ in terms])
    term_sizes = F.lit([len(trigrams) for _, trigrams in terms])
    return (
        index.filter(F.col("trigram").isin(*terms_by_trigram))
        .select(
            "row_key", F.explode(F.try_element_at(term_lookup, "trigram")).alias("term")
        )
        .groupBy("row_key", "term")
        .count()
        .filter(F.col("count") == term_sizes[F.col("term")])
        .groupBy("row_key")
        .agg(F.collect_set(rule_ids[F.col("term")]).alias("rules"))
    )


def _prefix_sums(values: Column) -> Column:
    """Compute the prefix sums of a non-empty array by stride doubling; appending one at a time would be quadratic."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc, lambda x, i: x + F.coalesce(F.get(acc, i - stride), F.lit(0))
        )

    return bind(
        values,
        lambda arr: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(arr)).cast("int")), arr, scan_step
        ),
    )


def _match_spans(text: Column, rule: SecretRule, rule_id: int) -> Column:
    """Return the rule's match spans. End offsets are the cumulative lengths of the matches and the gaps before them."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        ends = _prefix_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        values = (
            F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
            if rule.group
            else matches
        )
        spans = F.zip_with(
            matches,
            ends,
            lambda match, end: F.struct(
                (end - F.length(match)).alias("start"),
                F.lit(rule_id).alias("rule"),
                end.alias("end"),
            ),
        )
        return F.zip_with(
            spans,
            values,
            lambda span, value: F.when(F.length(value) >= rule.min_length, span),
        )

    all_matches = F.regexp_extract_all(text, F.lit(rule.pattern), 0)
    return bind(
        all_matches, lambda matches: F.when(F.size(matches) > 0, build_spans(matches))
    )


def _with_spans(
    docs: DataFrame,
    rules: Sequence[SecretRule],
    index: DataFrame | None,
    output_col: str,
) -> DataFrame:
    """Add the match spans of each text to ``docs`` as ``output_col``."""
    if not rules:
        raise ValueError("a scan needs at least one rule")
    queries = {
        rule_id: query
        for rule_id, rule in enumerate(rules)
        if (query := trigram_query(rule.pattern))
    }
    join_key = unique_column_name(docs, "row_key")
    rules_col = unique_column_name(docs, "rules")
    if queries:
        if index is None:
            index = trigram_index(
                docs,
                {
                    trigram
                    for query in queries.values()
                    for term in query
                    for trigram in term
                },
            )
        candidates = materialize_join_side(
            _find_candidates(index, queries).toDF(join_key, rules_col)
        )
        docs = docs.withColumn(join_key, row_key()).join(candidates, join_key, "left")

    def apply_rule(rule_id: int, rule: SecretRule) -> Column:
        spans = _match_spans(text_or_empty(), rule, rule_id)
        return (
            F.when(F.array_contains(rules_col, rule_id), spans)
            if rule_id in queries
            else spans
        )

    rule_spans = F.array_compact(
        F.array(*(apply_rule(rule_id, rule) for rule_id, rule in enumerate(rules)))
    )
    kinds = F.lit([rule.kind for rule in rules])
    spans = F.transform(
        F.sort_array(F.array_compact(F.flatten(rule_spans))),
        lambda span: F.struct(
            kinds[span.rule].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    return docs.withColumn(output_col, spans).drop(join_key, rules_col)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` (``kind``, ``start``, ``end``) of detected secrets for each row.

    Spans are zero-based, end-exclusive character offsets, sorted by start and then by rule order. Spans from
    different rules may overlap. Null and empty texts have no spans. ``index`` is a precomputed ``trigram_index`` of
    ``docs``; if omitted, only the postings that the rules need are built.
    """
    return _with_spans(docs.select("doc_id", "text"), rules, index, "spans").drop(
        "text"
    )


def drop_with_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Drop the rows in which ``find_secrets`` detects a secret."""
    spans_col = unique_column_name(docs, "spans")
    return (
        _with_spans(docs, rules, index, spans_col)
        .filter(F.size(spans_col) == 0)
        .drop(spans_col)
    )
