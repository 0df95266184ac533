"""Build a training mix from raw documents: filter by language, deduplicate, decontaminate and mix the sources.

Each stage consumes the previous stage's output. Results are checkpointed to ``spark.checkpoint.dir`` and read
back, so losing an executor recomputes at most one stage. Only the final checkpoint is retained.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.llm.decontamination import drop_contaminated
from millrace.llm.exact_dedup import drop_exact_duplicates
from millrace.llm.jobs import TRAINING_MIX, read_corpus_table
from millrace.llm.language import LanguageModel, filter_by_language
from millrace.llm.mixing import mix_sources
from millrace.llm.near_dedup import drop_near_duplicates
from millrace.session import run_stages


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus languages."""
    return filter_by_language(docs, LanguageModel.fit(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, linking documents that share 80% of their five-word shingles."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages account for at least 5% of the words."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight; ``copy_no`` numbers the copies of a document."""
    return mix_sources(docs, TRAINING_MIX)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the ``documents`` table in ``sf_dir``."""
    return run_stages(
        read_corpus_table(spark, sf_dir),
        [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES],
    )
