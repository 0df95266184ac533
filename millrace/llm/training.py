"""Shared training utilities: fold assignment, size-limited sampling of labelled texts, and scoring."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.columns import text_or_empty
from millrace.llm.texts import TextBatch

MAX_LABELS = 512


@dataclass(frozen=True)
class SampleLimits:
    """Maximum size of a training sample. Both limits are split evenly across labels."""

    documents: int = 8_000
    text_bytes: int = 8 << 20


class Sample(NamedTuple):
    texts: TextBatch
    labels: np.ndarray
    ids: pa.ChunkedArray | None = None


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_texts(docs: DataFrame, labels: DataFrame, limits: SampleLimits) -> DataFrame:
    """Return a stratified sample (draw, label, text, doc_id) of the documents in ``labels`` (doc_id, label).

    Ids are sampled by hash for determinism, and before any text is read so that only sampled texts are shuffled.
    Texts are deduplicated per label and never truncated. Null labels and empty texts are dropped.
    """
    labels = labels.select("doc_id", "label").dropna()
    counts = labels.groupBy("label").count()
    label_counts = counts.limit(MAX_LABELS + 1).toArrow()
    if label_counts.num_rows > MAX_LABELS:
        raise ValueError(f"a model can tell at most {MAX_LABELS} labels apart")
    max_rows, max_bytes = (
        limit // max(label_counts.num_rows, 1)
        for limit in (limits.documents, limits.text_bytes)
    )

    # Downsample to about twice the per-label quota first, so a frequent label does not overload a single task.
    sample_key = (F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2**53).alias("draw")
    label_window = Window.partitionBy("label").orderBy("draw")
    sampled_ids = (
        labels.join(
            F.broadcast(docs.sparkSession.createDataFrame(label_counts, counts.schema)),
            "label",
        )
        .filter(sample_key * F.col("count") <= 2 * max_rows)
        .select("doc_id", "label", sample_key)
        .distinct()
        .withColumn("place", F.row_number().over(label_window))
        .filter(F.col("place") <= max_rows)
    )
    text_bytes = F.octet_length("text")
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_ids), "doc_id")
        .filter(text_bytes.between(1, max_bytes))
        .groupBy("label", "text")
        .agg(F.min("draw").alias("draw"), F.min_by("doc_id", "draw").alias("doc_id"))
        .withColumn("so_far", F.sum(text_bytes).over(label_window))
        .filter(F.col("so_far") <= max_bytes)
        .select("draw", "label", "text", "doc_id")
    )


def fetch_sample(docs: DataFrame, labels: DataFrame, limits: SampleLimits) -> Sample:
    """Collect ``sample_texts`` to the driver in a deterministic order. Labels other than 0 and 1 are ignored."""
    binary_labels = labels.select(
        "doc_id", F.col("label").cast("int").alias("label")
    ).filter("label IN (0, 1)")
    sample = sample_texts(docs, binary_labels, limits).toArrow()
    sample = sample.sort_by([(name, "ascending") for name in sample.column_names])
    return Sample(
        TextBatch.of(sample["text"].combine_chunks()),
        sample["label"].to_numpy().astype(bool),
        sample["doc_id"],
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
