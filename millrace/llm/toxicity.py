"""Toxic span detection and document scoring with a word-level linear-chain conditional random field (CRF).

A word's score is a bias plus weights for the word, its stems and its two neighbours. Forward-backward converts the
scores into the marginal probability that each word is toxic. Runs of high-probability words form the toxic spans,
and the document score is computed from the L2 norm of the marginals.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.columns import filter_by_result
from millrace.llm.crf import forward_backward
from millrace.llm.texts import (
    TextBatch,
    Words,
    factorize,
    to_list_array,
    map_texts,
    segment_ids,
    lookup_indices,
    find_runs,
    segment_sums,
)
from millrace.llm.training import Sample, SampleLimits, fetch_sample, sigmoid

# A word's forms are the word itself and its stems: prefixes of these byte lengths, which generalise to unseen inflections.
STEM_BYTES = (4, 6)
# A discriminative form is at least this many times as frequent in toxic documents as in clean ones.
MIN_LIFT = 20

_NEWTON_STEPS = 30
# Ridge penalties for the features (word, stems, neighbours), the transition weight and the calibration.
_PENALTIES = np.array([0.02, *[0.02] * len(STEM_BYTES), 2.0, 2.0])[:, None]
_TRANSITION_PENALTY = 1.0
_CALIBRATION_PENALTY = 0.1
# Before calibration on document labels, a marginal norm of 0.5 (squared norm 0.25) gives a score of 0.5.
_DEFAULT_CALIBRATION = (-6.0, 12.0)


class Tokens(NamedTuple):
    """Tokenised, lower-cased texts. ``forms`` has one row of hashes per form, and ``numbers`` indexes its columns."""

    words: Words
    numbers: np.ndarray
    forms: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch) -> Tokens:
        lowered = texts.lower()
        words = lowered.words()
        unique_hashes, word_ids = factorize(words.hashes)
        example_indices = np.empty(len(unique_hashes), np.int64)
        example_indices[word_ids] = np.arange(len(word_ids))
        starts = words.starts[example_indices]
        sizes = (words.ends - words.starts)[example_indices]
        stems = [
            lowered.hash_ranges(starts, np.minimum(sizes, size)) for size in STEM_BYTES
        ]
        return cls(words, word_ids, np.stack([unique_hashes, *stems]))

    def features(self, vocabulary: np.ndarray) -> list[np.ndarray]:
        """Return the vocabulary indices of each token's forms, previous word and next word."""
        form_indices = [
            lookup_indices(vocabulary, hashes)[self.numbers] for hashes in self.forms
        ]
        prev_indices = np.roll(form_indices[0], 1)
        next_indices = np.roll(form_indices[0], -1)
        bounds = self.words.bounds
        non_empty = np.flatnonzero(np.diff(bounds))
        prev_indices[bounds[non_empty]] = next_indices[bounds[non_empty + 1] - 1] = len(
            vocabulary
        )
        return [*form_indices, prev_indices, next_indices]


def _count_distinct_contexts(
    forms: np.ndarray, contexts: np.ndarray, n_forms: int
) -> np.ndarray:
    """Count the distinct contexts in which each form occurs."""
    pairs = np.sort(forms << 32 | contexts)
    return np.bincount(pairs[np.diff(pairs, prepend=-1) != 0] >> 32, minlength=n_forms)


def _is_discriminative(
    forms: np.ndarray, tokens: Tokens, in_toxic_doc: np.ndarray
) -> np.ndarray:
    """Return a mask of the tokens whose form distinguishes toxic documents from clean ones.

    A form is counted once per distinct neighbour, so duplicate documents and repeated lines add no evidence. It must
    occur in at least two toxic documents, and be significant enough that fewer than one form would pass by chance.
    """
    n_forms = forms.max() + 1

    def count_contexts(mask: np.ndarray) -> np.ndarray:
        neighbours = (np.roll(tokens.numbers, shift)[mask] for shift in (-1, 1))
        return np.minimum(
            *(
                _count_distinct_contexts(forms[mask], word_ids, n_forms)
                for word_ids in neighbours
            )
        )

    n_toxic = count_contexts(in_toxic_doc)
    n_clean = count_contexts(~in_toxic_doc)
    total = n_toxic + n_clean
    base_rate = n_toxic.sum() / (n_toxic.sum() + n_clean.sum())
    log_likelihood_ratio = sum(
        n * np.log(np.maximum(n, 1) / (total * rate))
        for n, rate in ((n_toxic, base_rate), (n_clean, 1 - base_rate))
    )
    is_discriminative = (
        (log_likelihood_ratio >= np.log(max((total > 2).sum(), 2)))
        & (n_toxic / base_rate >= MIN_LIFT * n_clean / (1 - base_rate))
        & (
            _count_distinct_contexts(
                forms[in_toxic_doc],
                segment_ids(tokens.words.bounds)[in_toxic_doc],
                n_forms,
            )
            >= 2
        )
    )
    return is_discriminative[forms]


def tag_tokens(tokens: Tokens, is_toxic: np.ndarray) -> np.ndarray:
    """Derive token labels from document labels by tagging words with a discriminative form in toxic documents."""
    in_toxic_doc = is_toxic[segment_ids(tokens.words.bounds)]
    if in_toxic_doc.all() or not in_toxic_doc.any():
        return np.zeros(len(in_toxic_doc), bool)
    discriminative_masks = [
        _is_discriminative(factorize(hashes)[1][tokens.numbers], tokens, in_toxic_doc)
        for hashes in tokens.forms
    ]
    return in_toxic_doc & np.any(discriminative_masks, axis=0)


def tag_annotated(tokens: Tokens, sample: Sample, spans: DataFrame) -> np.ndarray:
    """Derive token labels from annotations by tagging the sampled words that overlap any of ``spans``.

    Only the longest span per start offset in a sampled text is collected, so the sample limits also bound the spans.
    """
    texts, words = sample.texts, tokens.words
    # A text has no more characters than bytes, so its byte offset is a collision-free base for its character offsets.
    doc_offsets = pa.table(
        {
            "doc_id": sample.ids,
            "origin": texts.bounds[:-1],
            "size": np.diff(texts.bounds),
        }
    )
    sampled_spans = (
        spans.select("doc_id", "start", "end")
        .join(F.broadcast(spans.sparkSession.createDataFrame(doc_offsets)), "doc_id")
        .filter("0 <= start AND start < `end` AND start < size")
        .groupBy(F.expr("origin + start AS start"))
        .agg(F.expr("max(origin + least(`end`, size)) AS `end`"))
        .toArrow()
    )
    span_starts, span_ends = (
        np.sort(column.to_numpy()) for column in sampled_spans.columns
    )
    rows = segment_ids(words.bounds)
    word_starts, word_ends = (
        texts.bounds[rows] + texts.code_points(byte_offsets, rows)
        for byte_offsets in (words.starts, words.ends)
    )
    return np.searchsorted(span_starts, word_ends) > np.searchsorted(
        span_ends, word_starts, "right"
    )


def _token_scores(
    features: list[np.ndarray], weights: np.ndarray, bias: float
) -> np.ndarray:
    return bias + sum(row[indices] for row, indices in zip(weights, features))


def _marginal_norms(marginals: np.ndarray, words: Words) -> np.ndarray:
    """Return the L2 norm of each text's marginals. Unlike a sum, it barely grows with many small probabilities."""
    return np.sqrt(segment_sums(marginals**2, words.bounds))


def _newton_step(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """Return a clipped Newton step, damped because the weights of a word and its stems are updated together."""
    return np.clip(gradient / curvature / (1 + len(STEM_BYTES)), -1, 1)


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity CRF. ``weights`` has a row per feature and a column per ``vocabulary`` hash, plus one for unknowns.

    ``calibration`` is the intercept and slope that map a text's marginal norm to the log-odds of its score.
    """

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float
    stay: float
    calibration: tuple[float, float] = _DEFAULT_CALIBRATION

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SampleLimits(),
        spans: DataFrame | None = None,
    ) -> ToxicityModel:
        """Fit on a sample, capped by ``limits``, of the documents in ``labels`` (doc_id, label: 1 toxic, 0 clean).

        ``spans`` (doc_id, start, end) annotates toxic passages with zero-based, end-exclusive character offsets. Spans
        may overlap or repeat; null, empty and negative ones are ignored. Without ``spans``, token labels are inferred
        from the document labels, and the model needs examples of both classes to detect any toxicity.
        """
        sample = fetch_sample(docs, labels, limits)
        tokens = Tokens.of(sample.texts)
        tags = (
            tag_tokens(tokens, sample.labels)
            if spans is None
            else tag_annotated(tokens, sample, spans)
        )
        return cls.from_tokens(tokens, tags).calibrated(tokens, sample.labels)

    @classmethod
    def from_tokens(cls, tokens: Tokens, tags: np.ndarray) -> ToxicityModel:
        """Maximise the penalised likelihood of labelled tokens using per-weight Newton steps.

        The vocabulary is limited to the forms of tokens that are tagged toxic or are adjacent to a toxic token.
        """
        vocabulary = np.unique(
            tokens.forms[:, tokens.numbers[tags | np.roll(tags, 1) | np.roll(tags, -1)]]
        )
        weights = np.zeros((len(_PENALTIES), len(vocabulary) + 1))
        transition = 0.0
        bounds = tokens.words.bounds
        if not tags.any():
            return cls(
                vocabulary, weights, -np.inf, transition, calibration=(-np.inf, 0.0)
            )
        features = tokens.features(vocabulary)
        bias = float(np.log(tags.mean()))
        run_starts, run_ends = find_runs(tags, bounds)

        def sum_per_weight(values: np.ndarray) -> np.ndarray:
            return np.stack(
                [
                    np.bincount(indices, values, len(vocabulary) + 1)
                    for indices in features
                ]
            )

        for _ in range(_NEWTON_STEPS):
            marginals, pair_marginals = forward_backward(
                _token_scores(features, weights, bias), transition, bounds
            )
            gradients = sum_per_weight(tags - marginals) - _PENALTIES * weights
            n_transitions = pair_marginals.sum()
            curvatures = sum_per_weight(marginals * (1 - marginals)) + _PENALTIES
            weights[:, :-1] += _newton_step(gradients, curvatures)[:, :-1]
            transition += _newton_step(
                (run_ends - run_starts).sum()
                - n_transitions
                - _TRANSITION_PENALTY * transition,
                n_transitions + _TRANSITION_PENALTY,
            )
            # Subtract the bias update from the word weights so that it only affects out-of-vocabulary words.
            penalty_gradient = _PENALTIES[0, 0] * weights[0].sum()
            penalty_curvature = _PENALTIES[0, 0] * len(vocabulary)
            bias_step = _newton_step(
                gradients[0, -1] + penalty_gradient,
                curvatures[0, -1] + penalty_curvature,
            )
            bias += bias_step
            weights[0, :-1] -= bias_step
        return cls(vocabulary, weights, float(bias), float(transition))

    def calibrated(self, tokens: Tokens, is_toxic: np.ndarray) -> ToxicityModel:
        """Return the model calibrated on labelled texts. It may learn, for example, to tolerate a single toxic word."""
        if not len(self.vocabulary):
            return self
        inputs = np.column_stack(
            [
                np.ones(len(is_toxic)),
                _marginal_norms(self.marginals(tokens), tokens.words),
            ]
        )
        coefficients = np.array(_DEFAULT_CALIBRATION)
        for _ in range(_NEWTON_STEPS):
            scores = sigmoid(inputs @ coefficients)
            gradient = inputs.T @ (is_toxic - scores) - _CALIBRATION_PENALTY * (
                coefficients - _DEFAULT_CALIBRATION
            )
            hessian = inputs.T * (
                scores * (1 - scores)
            ) @ inputs + _CALIBRATION_PENALTY * np.eye(2)
            step = np.linalg.solve(hessian, gradient)
            coefficients += step / max(np.abs(step).max(), 1)
        # Cap the intercept so a text without toxic words scores as clean, even if many such texts are labelled toxic.
        return replace(
            self,
            calibration=(min(float(coefficients[0]), -1.0), float(coefficients[1])),
        )

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Return the probability that each token is toxic."""
        scores = _token_scores(
            tokens.features(self.vocabulary), self.weights, self.bias
        )
        return forward_backward(scores, self.stay, tokens.words.bounds).inside

    def tag(self, texts: TextBatch) -> dict:
        """Return each text's score, expected number of toxic words and toxic spans."""
        tokens = Tokens.of(texts)
        words, marginals, (intercept, slope) = (
            tokens.words,
            self.marginals(tokens),
            self.calibration,
        )
        run_starts, run_ends = find_runs(marginals >= 0.5, words.bounds)
        span_bounds = np.searchsorted(run_starts, words.bounds)
        rows = segment_ids(span_bounds)
        offsets = [
            texts.code_points(byte_offsets, rows)
            for byte_offsets in (words.starts[run_starts], words.ends[run_ends])
        ]
        return {
            "score": sigmoid(intercept + slope * _marginal_norms(marginals, words))
            * (np.diff(words.bounds) > 0),
            "toxic_words": segment_sums(marginals, words.bounds),
            "spans": to_list_array(
                span_bounds, pa.StructArray.from_arrays(offsets, ["start", "end"])
            ),
        }

    def prediction(self) -> Column:
        """Return a struct column of ``score``, ``toxic_words`` and ``spans`` computed from the ``text`` column."""
        return map_texts(
            self.tag,
            "score double, toxic_words double, spans array<struct<start: bigint, end: bigint>>",
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``toxic_words`` and ``spans`` per row, in one pass without a shuffle.

    Spans are zero-based, end-exclusive character offsets. A text that is null or has no words scores 0 and has no spans.
    """
    return docs.select("doc_id", model.prediction().alias("prediction")).select(
        "doc_id", "prediction.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose toxicity score is below ``threshold``."""
    return filter_by_result(
        docs, model.prediction(), lambda prediction: prediction.score < threshold
    )
