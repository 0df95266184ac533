"""Language identification using prediction by partial matching (PPM; Cleary and Witten 1984; escape method C).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was observed, plus
an escape cost for every longer context. The model is static, so all costs are precomputed when the tree is built.
The predicted language is the one that encodes the text in the fewest bits.

Strings of up to seven bytes are packed into integers, with a leading sentinel 1 bit that marks their length.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.columns import text_or_empty, filter_by_result
from millrace.llm.texts import (
    SLAB_BYTES,
    TextBatch,
    factorize,
    map_texts,
    lookup_indices,
    segment_sums,
)
from millrace.llm.training import SampleLimits, sample_texts

UNDETERMINED = "und"
MAX_ORDER = 6

_LENGTH_SENTINELS = 1 << 8 * np.arange(MAX_ORDER + 2)


def _packed_lengths(packed: np.ndarray) -> np.ndarray:
    return np.searchsorted(_LENGTH_SENTINELS, packed, "right") - 1


def _packed_suffixes(packed: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    sentinel = _LENGTH_SENTINELS[length]
    return packed & (sentinel - 1) | sentinel


def _iter_ngrams(
    texts: TextBatch, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield packed n-grams (each byte and up to ``order`` preceding bytes of its text) with the text boundaries.

    Long texts are processed in chunks to bound memory usage.
    """
    padded = np.concatenate([np.zeros(7, np.uint8), texts.lower().data])
    byte_windows = np.ndarray(len(texts.data), ">i8", padded, strides=(1,))
    for start in range(0, len(byte_windows), SLAB_BYTES):
        events = _packed_suffixes(
            byte_windows[start : start + SLAB_BYTES].astype(np.int64), order + 1
        )
        for depth in reversed(range(order)):
            truncate_idx = texts.bounds[:-1] + depth - start
            truncate_idx = truncate_idx[
                (truncate_idx >= 0) & (truncate_idx < len(events))
            ]
            events[truncate_idx] = _packed_suffixes(events[truncate_idx], depth + 1)
        yield events, np.clip(texts.bounds - start, 0, len(events))


class ContextTree(NamedTuple):
    """Sorted contexts with their escape costs, and sorted events (a context plus a byte) with their costs, in bits."""

    contexts: np.ndarray
    escape_bits: np.ndarray
    events: np.ndarray
    event_bits: np.ndarray

    @classmethod
    def from_counts(cls, events: np.ndarray, counts: np.ndarray) -> ContextTree:
        """Build a tree from sorted events, which must include all of their own suffixes.

        An escape excludes the bytes observed in its context. This scales the shorter context's remaining
        probabilities by a constant factor, which is folded into the escape probability.
        """
        contexts, context_idx, n_distinct = np.unique(
            events >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_idx, counts) + n_distinct
        event_probs = counts / totals[context_idx]
        suffix_idx = lookup_indices(
            events, _packed_suffixes(events, _packed_lengths(events) - 1)
        )
        excluded_mass = np.bincount(
            context_idx, np.append(event_probs, 1 / 256)[suffix_idx]
        )
        escape_probs = (
            n_distinct / totals / np.maximum(1 - excluded_mass, np.finfo(float).eps)
        )
        return cls(contexts, -np.log2(escape_probs), events, -np.log2(event_probs))

    def bits(self, events: np.ndarray, order: int) -> np.ndarray:
        """Return the exact code length of the last byte of each event."""
        bits = np.zeros(len(events))
        lengths = _packed_lengths(events)
        is_pending = np.ones(len(events), bool)
        for length in range(order + 1, 0, -1):
            active_idx = np.flatnonzero(is_pending & (lengths >= length))
            suffixes = _packed_suffixes(events[active_idx], length)
            event_idx = lookup_indices(self.events, suffixes)
            is_seen = event_idx < len(self.events)
            bits[active_idx[is_seen]] += self.event_bits[event_idx[is_seen]]
            is_pending[active_idx[is_seen]] = False
            context_idx = lookup_indices(self.contexts, suffixes[~is_seen] >> 8)
            has_context = context_idx < len(self.contexts)
            bits[active_idx[~is_seen][has_context]] += self.escape_bits[
                context_idx[has_context]
            ]
        return bits + 8 * is_pending


def _count_ngrams(sample: DataFrame, order: int) -> DataFrame:
    """Count n-grams for every context length up to ``order``, returning ``label``, ``event`` and ``n``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_numpy(zero_copy_only=False)
            for label in set(labels):
                for events, _ in _iter_ngrams(
                    TextBatch.of(batch["text"].filter(labels == label)), order
                ):
                    ngrams, counts = np.unique(events, return_counts=True)
                    for length in range(1, order + 2):
                        mask = _packed_lengths(ngrams) >= length
                        columns = [
                            pa.repeat(label, mask.sum()),
                            _packed_suffixes(ngrams[mask], length),
                            counts[mask],
                        ]
                        yield pa.record_batch(columns, ["label", "event", "n"])

    partial_counts = sample.mapInArrow(
        count_partition, "label string, event bigint, n bigint"
    )
    return partial_counts.groupBy("label", "event").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class LanguageModel:
    """A PPM model with one context tree per language. ASCII letters are lowercased."""

    trees: dict[str, ContextTree]
    order: int

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 4, limits: SampleLimits = SampleLimits()
    ) -> LanguageModel:
        """Train on ``text`` and ``lang`` from a sample capped by ``limits``, which also bounds the model size.

        Rows with a null id, text or language are ignored. If no rows remain, the model has no languages.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"order must be from 0 to {MAX_ORDER}, got {order}")
        labeled_docs = docs.where(F.col("lang").isNotNull())
        labels = labeled_docs.select(
            "doc_id", F.col("lang").cast("string").alias("label")
        )
        counts = (
            _count_ngrams(sample_texts(labeled_docs, labels, limits), order)
            .toArrow()
            .sort_by("event")
            .to_pandas()
        )
        trees = {
            language: ContextTree.from_counts(
                group["event"].to_numpy(), group["n"].to_numpy()
            )
            for language, group in counts.groupby("label")
        }
        return cls(trees, order)

    def code_lengths(self, texts: TextBatch) -> np.ndarray:
        """Return code lengths in bits, with one row per text and one column per language."""
        bits = np.zeros((texts.n_texts, len(self.trees)))
        for events, bounds in _iter_ngrams(texts, self.order):
            unique_events, inverse = factorize(events)
            for lang_idx, tree in enumerate(self.trees.values()):
                bits[:, lang_idx] += segment_sums(
                    tree.bits(unique_events, self.order)[inverse], bounds
                )
        return bits

    def _best(self, texts: TextBatch) -> dict:
        bits = self.code_lengths(texts)
        n_bytes = np.diff(texts.bounds)
        min_bits = bits.min(axis=1)
        log_evidence = np.logaddexp2.reduce(
            -np.column_stack([bits, 8 * n_bytes]), axis=1
        )
        return {
            "lang_pred": pa.array(list(self.trees)).take(bits.argmin(axis=1)),
            "score": np.minimum(np.exp2(-min_bits - log_evidence), 1),
            "bits_per_byte": min_bits / np.maximum(n_bytes, 1),
        }

    def prediction(self) -> Column:
        """Return a struct of ``lang_pred``, ``score`` and ``bits_per_byte`` computed from the ``text`` column."""
        schema = "lang_pred string, score double, bits_per_byte double"
        undetermined = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(None)).cast(
            f"struct<{schema}>"
        )
        if not self.trees:
            return undetermined
        return F.when(_has_letter(), map_texts(self._best, schema)).otherwise(
            undetermined
        )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte`` for each row, in one pass without a shuffle.

    ``score`` is the probability of ``lang_pred`` among the model's languages and a random-bytes baseline, so it is
    near 0 for an unseen script. Ties are broken by language name. Texts that are null or contain no letters get
    ``und`` with score 0, as do all texts if the model has no languages.
    """
    return docs.select("doc_id", model.prediction().alias("prediction")).select(
        "doc_id", "prediction.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.25,
) -> DataFrame:
    """Keep rows whose predicted language scores at least ``min_score`` and is in ``languages``, if given.

    If the model has no languages, it cannot make predictions, so only texts without letters are dropped.
    """
    if not model.trees:
        return docs.where(_has_letter())
    allowed = list(model.trees if languages is None else languages)
    return filter_by_result(
        docs,
        model.prediction(),
        lambda pred: pred.lang_pred.isin(allowed) & (pred.score >= min_score),
    )
