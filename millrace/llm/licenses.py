"""License detection using patience alignment between documents and license templates.

Aligning every template with every document would be slow and could match words that are pages apart. Instead, a
template is aligned only with candidate windows that contain enough of its words, including one of its rarest, to
reach the minimum coverage. This prefilter is vectorized and has no false negatives.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.columns import filter_by_result
from millrace.llm.license_templates import TEMPLATES, LicenseTemplate
from millrace.llm.patience import align
from millrace.llm.texts import TextBatch, factorize, map_texts, lookup_indices

_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


class _CompiledTemplate(NamedTuple):
    """A template encoded as token ids. A match must align ``needed`` tokens, offset by at most ``slack`` positions."""

    license: str
    words: list[int]
    required: frozenset[int]
    needed: int
    slack: int


class _Match(NamedTuple):
    """A template match. ``fit`` is the number of aligned words minus the missing and inserted words."""

    fit: int
    first: int
    last: int
    license: str
    coverage: float


class LicenseScanner:
    """Finds license notices in texts, ignoring case and punctuation."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = TEMPLATES,
        min_coverage: float = 0.8,
    ):
        if not 0 < min_coverage <= 1:
            raise ValueError(
                f"min_coverage must be above 0 and at most 1, got {min_coverage}"
            )
        self._vocabulary = np.unique(
            TextBatch.of([template.text for template in templates])
            .lower()
            .words()
            .hashes
        )
        self._notices = []
        for template in templates:
            tokens = self._numbers(template.text)
            required = frozenset(self._numbers(template.required))
            if not tokens or not required <= set(tokens):
                raise ValueError(
                    f"a template needs words, among them the required ones: {template}"
                )
            min_aligned = math.ceil(round(min_coverage * len(tokens), 6))
            self._notices.append(
                _CompiledTemplate(
                    template.license, tokens, required, min_aligned, len(tokens) // 4
                )
            )

    def _numbers(self, text: str) -> list[int]:
        return lookup_indices(
            self._vocabulary, TextBatch.of([text]).lower().words().hashes
        ).tolist()

    @staticmethod
    def _stretches(
        template: _CompiledTemplate,
        tokens: np.ndarray,
        counts: np.ndarray,
        bounds: np.ndarray,
    ) -> list[list[int]]:
        """Return candidate windows around the template's rarest words, since any match must contain one of them."""
        by_rarity = sorted(
            range(len(template.words)), key=lambda pos: counts[template.words[pos]]
        )
        if not counts[template.words[by_rarity[-template.needed]]] or not all(
            counts[token] for token in template.required
        ):
            return []
        hits = np.flatnonzero(np.isin(np.arange(len(counts)), template.words)[tokens])
        windows = []
        for pos in by_rarity[: len(template.words) - template.needed + 1]:
            seeds = hits[tokens[hits] == template.words[pos]]
            rows = np.searchsorted(bounds, seeds, "right")
            starts = np.maximum(seeds - pos - template.slack, bounds[rows - 1])
            ends = np.minimum(
                seeds - pos + len(template.words) + template.slack, bounds[rows]
            )
            has_enough_hits = (
                np.searchsorted(hits, ends) - np.searchsorted(hits, starts)
                >= template.needed
            )
            windows.append(np.column_stack([starts, ends])[has_enough_hits])
        return np.unique(np.concatenate(windows), axis=0).tolist()

    def _alignments(self, tokens: np.ndarray, bounds: np.ndarray) -> Iterator[_Match]:
        counts = np.bincount(tokens, minlength=len(self._vocabulary) + 1)
        for template in self._notices:
            for start, end in self._stretches(template, tokens, counts, bounds):
                window = tokens[start:end].tolist()
                if (
                    Counter(template.words) & Counter(window)
                ).total() < template.needed:
                    continue
                pairs = align(template.words, window)
                if len(pairs) >= template.needed and template.required <= {
                    window[pos] for _, pos in pairs
                }:
                    first = start + pairs[0][1]
                    last = start + pairs[-1][1]
                    score = 3 * len(pairs) - len(template.words) - (last - first + 1)
                    yield _Match(
                        score,
                        first,
                        last,
                        template.license,
                        len(pairs) / len(template.words),
                    )

    def scan(self, texts: TextBatch) -> dict:
        """Return each text's matches in position order, resolving overlaps by fit, then coverage, then license name."""
        words = texts.lower().words()
        unique_hashes, inverse = factorize(words.hashes)
        candidates = self._alignments(
            lookup_indices(self._vocabulary, unique_hashes)[inverse], words.bounds
        )
        is_covered = np.zeros(len(inverse), bool)
        selected = []
        for match in sorted(
            candidates,
            key=lambda match: (-match.fit, -match.coverage, match.license, match.first),
        ):
            if not is_covered[match.first : match.last + 1].any():
                is_covered[match.first : match.last + 1] = True
                selected.append(match)
        selected.sort(key=lambda match: match.first)

        first_idx, last_idx = (
            np.array([(match.first, match.last) for match in selected], np.int64)
            .reshape(-1, 2)
            .T
        )
        rows = np.searchsorted(words.bounds, first_idx, "right") - 1
        starts = texts.code_points(words.starts[first_idx], rows)
        ends = texts.code_points(words.ends[last_idx], rows)
        matches = [[] for _ in range(texts.n_texts)]
        for row, match, start, end in zip(rows, selected, starts, ends):
            matches[row].append((match.license, match.coverage, start, end))
        return {"matches": pa.array(matches, pa.list_(_MATCH_TYPE))}

    def matches(self) -> Column:
        """Return an array column of the license matches in the ``text`` column."""
        schema = "matches array<struct<license: string, coverage: double, start: bigint, end: bigint>>"
        return map_texts(self.scan, schema).matches


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``licenses`` and ``matches`` for each row, in one pass without a shuffle.

    Each match has a ``license``, a ``coverage`` (the fraction of template words aligned), and zero-based ``start``
    and ``end`` character offsets (end exclusive). ``licenses`` holds the sorted, distinct license names. Both arrays
    are empty if the text is null, empty or has no license notice.
    """
    scanned = docs.select(
        "doc_id", LicenseScanner(templates, min_coverage).matches().alias("matches")
    )
    return scanned.select(
        "doc_id",
        F.sort_array(F.array_distinct("matches.license")).alias("licenses"),
        "matches",
    )


def drop_licensed(
    docs: DataFrame,
    licenses: Collection[str],
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Drop rows that match any of ``licenses``. Null and empty texts are kept.

    Raises ``ValueError`` if a license has no template.
    """
    if unknown := set(licenses) - {template.license for template in templates}:
        raise ValueError(f"no template is known for {sorted(unknown)}")
    matches = LicenseScanner(templates, min_coverage).matches()
    return filter_by_result(
        docs,
        matches,
        lambda result: ~F.exists(
            result, lambda match: match.license.isin(list(licenses))
        ),
    )
