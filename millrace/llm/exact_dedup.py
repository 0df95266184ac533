"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame functions.

Each input partition yields one run: its sorted distinct digests, each with its best-ranked row and row count. Each
round merges ``fan_in`` adjacent runs into one, repartitioning them so that each task merges one digest range. This
keeps every task at the size of one input run at all levels of the tree. Texts are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.columns import ASCII_SPACES, one_row_per_key, row_rank, text_or_empty
from millrace.plans.lookup import join_stored_lookup
from millrace.session import write_scratch_table

FAN_IN = 16

# To guard against digest collisions, entries are merged only if an independent hash and the length also match.
_DEDUP_KEY = ["text_sha256", "witness", "n_bytes"]

Normaliser = Callable[[Column], Column]


def without_spaces(text: Column) -> Column:
    return F.regexp_replace(text, f"[{ASCII_SPACES}]+", "")


def _compute_fingerprints(docs: DataFrame, normalise: Normaliser) -> DataFrame:
    """Compute each row's run, dedup key and rank. Deduplication keeps the row with the lowest rank.

    The result is materialized so that retried tasks see the same values.
    """
    text = text_or_empty()
    rank = row_rank((-F.length(text)).alias("shortness"))
    ranked = docs.select(
        F.spark_partition_id().alias("run"),
        rank.alias("rank"),
        normalise(text).alias("text"),
    )
    key_exprs = [
        "sha2(text, 256) AS text_sha256",
        "xxhash64(text) AS witness",
        "octet_length(text) AS n_bytes",
    ]
    return write_scratch_table(ranked.selectExpr("run", "rank", *key_exprs))


def _merge_entries(entries: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate entries by ``group_columns`` and dedup key, keeping the best rank and summing the row counts."""
    return entries.groupBy(*group_columns, *_DEDUP_KEY).agg(
        F.min("best").alias("best"), F.sum("n_rows").alias("n_rows")
    )


def merge_runs(entries: DataFrame, n_runs: int, fan_in: int = FAN_IN) -> DataFrame:
    """Merge entries (``run`` below ``n_runs``, dedup key, ``best``, ``n_rows``) into one entry per dedup key.

    Even a hot key that covers a third of the table is pre-aggregated to one entry per run before any shuffle.
    """
    if fan_in < 2:
        raise ValueError(f"fan_in must be at least 2, got {fan_in}")
    runs = _merge_entries(entries, "run")
    n_partitions = n_runs
    digest_fraction = (
        F.conv(F.substring("text_sha256", 1, 12), 16, 10).cast("double") / 16**12
    )
    while n_runs > 1:
        n_runs = -(-n_runs // fan_in)
        n_ranges = n_partitions // n_runs
        repartitioned = (
            runs.withColumn("run", F.expr(f"run div {fan_in}"))
            .withColumn(
                "holder",
                (F.col("run") * n_ranges + F.floor(digest_fraction * n_ranges)).cast(
                    "int"
                ),
            )
            .repartitionById(n_runs * n_ranges, "holder")
            .sortWithinPartitions("holder", "run", *_DEDUP_KEY)
        )
        runs = _merge_entries(repartitioned, "holder", "run")
    return runs.select(*_DEDUP_KEY, "best", "n_rows")


def _group_duplicates(fingerprints: DataFrame, fan_in: int) -> DataFrame:
    (last_run,) = fingerprints.agg(F.max("run")).first()
    entries = fingerprints.selectExpr(
        "run", *_DEDUP_KEY, "rank AS best", "1L AS n_rows"
    )
    return merge_runs(entries, (last_run or 0) + 1, fan_in)


def exact_duplicates(
    docs: DataFrame, normalise: Normaliser = without_spaces, fan_in: int = FAN_IN
) -> DataFrame:
    """Report ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Rows are duplicates if their normalised texts are equal; null, empty and blank texts form one group. Each group
    keeps the row with the longest original text, breaking ties by smallest id with nulls last. If rows tie on both,
    exactly one is marked ``kept``. ``text_sha256`` is the digest of the normalised text.
    """
    fingerprints = _compute_fingerprints(docs, normalise)
    duplicate_groups = write_scratch_table(
        _group_duplicates(fingerprints, fan_in).filter("n_rows > 1")
    )
    return join_stored_lookup(
        fingerprints, duplicate_groups, _DEDUP_KEY, F.col("run"), "left"
    ).selectExpr(
        "rank.doc_id AS doc_id",
        "coalesce(best, rank).doc_id AS keep_id",
        "coalesce(n_rows, 1L) AS group_size",
        "coalesce(best, rank).row_no = rank.row_no AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = without_spaces, fan_in: int = FAN_IN
) -> DataFrame:
    """Deduplicate ``docs``, returning the rows that ``exact_duplicates`` marks as ``kept``."""
    return one_row_per_key(
        docs,
        _group_duplicates(_compute_fingerprints(docs, normalise), fan_in).select(
            "best.row_key"
        ),
    )
