"""Document quality classifier: a small byte-level convolutional network implemented in NumPy.

Each document is split into overlapping chunks that cover all of it. Bytes are embedded, convolved with learned
filters and max-pooled per chunk. The pooled features are averaged over the chunks to produce one probability, so a
long document is scored by its proportion of low-quality text rather than by its worst line.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from millrace.llm.columns import filter_by_result
from millrace.llm.texts import (
    TextBatch,
    segment_bounds,
    map_texts,
    segment_ids,
    ranges,
    segment_sums,
)
from millrace.llm.training import Sample, SampleLimits, fetch_sample, sigmoid

EMBEDDING_DIM = 8
FILTER_WIDTH = 4
N_FILTERS = 24
# Chunks overlap just enough for every convolution window to fit entirely within one chunk.
CHUNK_STRIDE = 64
CHUNK_BYTES = CHUNK_STRIDE + FILTER_WIDTH - 1

# Filters are too narrow to detect repeated words, so a byte is encoded with an alternate symbol when it ends a
# sequence of REPEAT_BYTES bytes that also occurred up to REPEAT_LOOKBACK bytes earlier.
REPEAT_BYTES = 8
REPEAT_LOOKBACK = 24
PADDING_SYMBOL = 512

_CHUNKS_PER_STEP = 128
_BATCH_SIZE = 16
_LEARNING_RATE = 0.02


class Chunks(NamedTuple):
    """One row of symbols per chunk, with the fraction of its text that each chunk covers.

    Text ``i`` spans the rows ``bounds[i]:bounds[i + 1]``.
    """

    symbols: np.ndarray
    shares: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch) -> Chunks:
        sizes = np.diff(texts.bounds)
        counts = -(-sizes // CHUNK_STRIDE)
        bounds = segment_bounds(counts)
        text_ids = segment_ids(bounds)
        starts = texts.bounds[text_ids] + CHUNK_STRIDE * ranges(0, counts)
        remaining = texts.bounds[text_ids + 1] - starts
        encoded = np.concatenate(
            [
                texts.data + _repeat_mask(texts) * np.int16(256),
                np.zeros(CHUNK_BYTES, np.int16),
            ]
        )
        symbols = sliding_window_view(encoded, CHUNK_BYTES)[starts]
        symbols[np.arange(CHUNK_BYTES) >= remaining[:, None]] = PADDING_SYMBOL
        return cls(
            symbols,
            (np.minimum(remaining, CHUNK_STRIDE) / sizes[text_ids]).astype(np.float32),
            bounds,
        )

    def take(self, text_ids: np.ndarray) -> Chunks:
        counts = np.diff(self.bounds)[text_ids]
        rows = ranges(self.bounds[text_ids], counts)
        return Chunks(self.symbols[rows], self.shares[rows], segment_bounds(counts))


def _repeat_mask(texts: TextBatch) -> np.ndarray:
    """Flag each byte that ends a sequence already seen within the lookback window of the same text."""
    prefix_sizes = np.minimum(np.diff(texts.bounds), REPEAT_LOOKBACK)
    max_lag = np.full(len(texts.data), REPEAT_LOOKBACK, np.uint8)
    max_lag[ranges(texts.bounds[:-1], prefix_sizes)] = ranges(0, prefix_sizes)
    is_repeat = np.zeros(len(texts.data), bool)
    for lag in range(1, REPEAT_LOOKBACK + 1):
        matches = (texts.data[lag:] == texts.data[:-lag]) & (max_lag[lag:] >= lag)
        length = 1
        while length < REPEAT_BYTES:
            matches = matches[length:] & matches[:-length]
            length = 2 * length
        is_repeat[lag + REPEAT_BYTES - 1 :] |= matches
    return is_repeat


def _augment_with_short_examples(sample: Sample, rng: np.random.Generator) -> Sample:
    """Add short excerpts from the middle of every third text, since short texts are too rare to learn from.

    Low quality takes a few words to detect, so the shortest excerpts come only from positive examples.
    """
    texts = sample.texts
    selected = np.arange(0, len(sample.labels), 3)
    min_sizes = np.where(sample.labels[selected], 1, CHUNK_STRIDE // 2)
    lengths = np.diff(texts.bounds)[selected]
    sizes = np.minimum(rng.integers(min_sizes, 2 * CHUNK_STRIDE), lengths)
    data = np.concatenate(
        [
            texts.data,
            texts.data[ranges(texts.bounds[selected] + (lengths - sizes) // 2, sizes)],
        ]
    )
    bounds = segment_bounds(np.concatenate([np.diff(texts.bounds), sizes]))
    return Sample(
        TextBatch(data, bounds),
        np.concatenate([sample.labels, sample.labels[selected]]),
    )


class QualityModel(NamedTuple):
    """Weights of the quality classifier."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SampleLimits(),
        steps: int = 400,
        seed: int = 0,
    ) -> QualityModel:
        """Train on a sample of the labeled documents, capped by ``limits``.

        ``labels`` has the columns ``doc_id`` and ``label`` (1 for high quality, otherwise 0). With no training
        examples, every non-empty text scores 0.5.
        """
        return cls.from_sample(fetch_sample(docs, labels, limits), steps, seed)

    @classmethod
    def from_sample(cls, sample: Sample, steps: int, seed: int) -> QualityModel:
        """Minimize the cross-entropy loss with Adam, using mini-batches of whole texts."""
        rng = np.random.default_rng(seed)
        shapes = [
            (PADDING_SYMBOL + 1, EMBEDDING_DIM),
            (FILTER_WIDTH * EMBEDDING_DIM, N_FILTERS),
            N_FILTERS,
            N_FILTERS,
            1,
        ]
        init_stds = [0.3, (FILTER_WIDTH * EMBEDDING_DIM) ** -0.5, 0, 0, 0]
        model = cls(
            *(
                rng.normal(0, std, shape).astype(np.float32)
                for shape, std in zip(shapes, init_stds)
            )
        )
        if not len(sample.labels):
            return model
        sample = _augment_with_short_examples(sample, rng)
        chunks = Chunks.of(sample.texts)
        moments = [
            (np.zeros_like(weights), np.zeros_like(weights)) for weights in model
        ]
        for step in range(1, steps + 1):
            batch = rng.permutation(len(sample.labels))[:_BATCH_SIZE]
            step_size = (
                _LEARNING_RATE
                * (1 - step / (steps + 1))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            grads = model.gradient(chunks.take(batch), sample.labels[batch])
            for weights, grad, (first_moment, second_moment) in zip(
                model, grads, moments
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.01 * (grad**2 - second_moment)
                weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
        return model

    def _responses(self, symbols: np.ndarray) -> np.ndarray:
        """Return the convolution outputs, indexed by position, chunk and filter."""
        windows = self.embedding.take(
            sliding_window_view(symbols.T, FILTER_WIDTH, axis=0), axis=0
        )
        return (windows.reshape(-1, len(self.filters)) @ self.filters).reshape(
            CHUNK_STRIDE, -1, N_FILTERS
        )

    def _pool(self, chunks: Chunks, reduce_fn: np.ufunc) -> np.ndarray:
        """Pool each chunk's convolution outputs with ``reduce_fn``, in batches to limit memory use on long texts."""
        batches = np.array_split(
            chunks.symbols, len(chunks.symbols) // _CHUNKS_PER_STEP + 1
        )
        return np.concatenate(
            [reduce_fn(self._responses(batch), axis=0) for batch in batches]
        )

    def _combine(
        self, pooled: np.ndarray, chunks: Chunks
    ) -> tuple[np.ndarray, np.ndarray]:
        """Aggregate the pooled chunk outputs into a feature vector and a probability for each text."""
        features = segment_sums(
            np.maximum(pooled + self.filter_bias, 0) * chunks.shares[:, None],
            chunks.bounds,
        )
        return features, sigmoid(
            (features.astype(float) * self.output).sum(axis=1) + self.output_bias
        )

    def probabilities(self, chunks: Chunks) -> np.ndarray:
        return self._combine(self._pool(chunks, np.max), chunks)[1]

    def gradient(self, chunks: Chunks, labels: np.ndarray) -> QualityModel:
        """Return the gradient of the mean cross-entropy, backpropagated only through each filter's argmax position."""
        positions = self._pool(chunks, np.argmax)[:, :, None] + np.arange(FILTER_WIDTH)
        symbols = chunks.symbols[np.arange(len(positions))[:, None, None], positions]
        windows = self.embedding[symbols].reshape(len(positions), N_FILTERS, -1)
        pooled = np.einsum("cfi,if->cf", windows, self.filters)
        features, probabilities = self._combine(pooled, chunks)

        d_logits = ((probabilities - labels) / len(labels)).astype(pooled.dtype)
        d_pooled = np.outer(
            d_logits[segment_ids(chunks.bounds)] * chunks.shares, self.output
        ) * (pooled > -self.filter_bias)
        bins = (
            symbols * np.int64(N_FILTERS) + np.arange(N_FILTERS)[:, None]
        ) * FILTER_WIDTH + np.arange(FILTER_WIDTH)
        bin_grads = np.bincount(
            bins.ravel(),
            d_pooled.repeat(FILTER_WIDTH),
            (PADDING_SYMBOL + 1) * N_FILTERS * FILTER_WIDTH,
        )
        return QualityModel(
            embedding=bin_grads.reshape(PADDING_SYMBOL + 1, -1)
            @ self.filters.T.reshape(-1, EMBEDDING_DIM),
            filters=np.einsum("cfi,cf->if", windows, d_pooled),
            filter_bias=d_pooled.sum(axis=0),
            output=d_logits @ features,
            output_bias=d_logits.sum(keepdims=True),
        )

    def score(self, texts: TextBatch) -> dict:
        return {
            "score": self.probabilities(Chunks.of(texts)) * (np.diff(texts.bounds) > 0)
        }

    def prediction(self) -> Column:
        """Return a column expression that scores the ``text`` column."""
        return map_texts(self.score, "score double").score


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row, without a shuffle. Null and empty texts score 0."""
    return docs.select("doc_id", model.prediction().alias("score"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows with a quality score of at least ``threshold``."""
    return filter_by_result(docs, model.prediction(), lambda score: score >= threshold)
