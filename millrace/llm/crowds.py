"""Prefix filtering to split skewed buckets of near-duplicate candidates without losing any matches.

A template or common passage can put many documents in one bucket, even if most are too dissimilar to match.
Comparing all pairs would be quadratic. With shingles ordered from rare to common, the overlap of two documents is
bounded by the number of shingles either has from their first shared shingle onward (Xiao, Wang, Lin and Yu,
WWW 2008). Skewed buckets are therefore regrouped by prefix shingle, and each document is assigned only to the
groups in which it could still have a match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.columns import materialize_join_side
from millrace.llm.near_links import SimilarityConfig
from millrace.llm.texts import to_list_array, ranges
from millrace.plans.lookup import hash_salt, join_stored_lookup
from millrace.session import write_scratch_table

COUNTER_BITS = 21
# Once most counters exceed this value, collisions make a small bucket's common shingles look the same as rare ones.
MAX_NOISE = 32
_LEVELS_PER_DOUBLING = 3
_STRIPES = 512


def _counter_indices(shingles: np.ndarray) -> np.ndarray:
    return shingles >> 64 - COUNTER_BITS & (1 << COUNTER_BITS) - 1


def _estimate_frequencies(shingle_sets: DataFrame) -> np.ndarray:
    """Estimate shingle frequencies as log-scaled bytes, where a single occurrence maps to 0.

    Shingles are hashed into a fixed number of counters, so collisions can only overestimate a count. That may make
    the filter less selective, but any shingle order produces the same matches.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            np.add.at(
                counts, _counter_indices(batch["shingles"].flatten().to_numpy()), 1
            )
        stripes = to_list_array(
            np.arange(_STRIPES + 1) * (len(counts) // _STRIPES), counts
        )
        yield pa.record_batch({"stripe": np.arange(_STRIPES), "counts": stripes})

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        counts = (
            partial_counts["counts"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(partial_counts.num_rows, -1)
            .sum(axis=0)
        )
        levels = np.ceil(
            _LEVELS_PER_DOUBLING * np.log2(counts.clip(1, 2**42))
        ).astype(np.int8)
        return pa.table({"stripe": partial_counts["stripe"][:1], "levels": [levels]})

    coalesced = shingle_sets.select("shingles").coalesce(
        shingle_sets.sparkSession.sparkContext.defaultParallelism
    )
    partial_counts = coalesced.mapInArrow(
        count_partition, "stripe bigint, counts array<bigint>"
    )
    stripes = (
        partial_counts.groupBy("stripe")
        .applyInArrow(merge_counts, "stripe bigint, levels array<tinyint>")
        .toArrow()
    )
    return stripes.sort_by("stripe")["levels"].combine_chunks().flatten().to_numpy()


def _prefix_by_approx_counts(
    shingle_sets: DataFrame, counters: np.ndarray, percent: int
) -> DataFrame:
    """Compute ``_prefix_shingles`` from the ``_estimate_frequencies`` counters, broadcast to avoid a shuffle."""
    frequencies = shingle_sets.sparkSession.sparkContext.broadcast(counters)

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, sizes = (
                batch["shingles"].flatten().to_numpy(),
                batch["n_shingles"].to_numpy(),
            )
            levels, prefix_lengths = (
                frequencies.value[_counter_indices(shingles)],
                sizes * (100 - percent) // 100 + 1,
            )
            starts = np.cumsum(sizes) - sizes
            prefix_indices = [
                start
                + np.lexsort(
                    (shingles[start : start + size], levels[start : start + size])
                )[:n]
                for start, size, n in zip(starts, sizes, prefix_lengths)
            ]
            indices = np.concatenate(prefix_indices)
            rows = np.repeat(np.arange(len(sizes)), prefix_lengths)
            max_match_sizes = (100 + percent) * (
                sizes[rows] - ranges(0, prefix_lengths)
            ) // percent - sizes[rows]
            columns = [
                shingles[indices],
                batch["node"].take(rows),
                sizes[rows],
                max_match_sizes,
            ]
            yield pa.record_batch(
                columns, ["shingle", "node", "n_shingles", "reach"]
            ).filter(levels[indices] > 0)

    members = shingle_sets.select("node", "n_shingles", "shingles")
    return members.mapInArrow(
        extract_prefixes, "shingle bigint, node bigint, n_shingles bigint, reach bigint"
    )


def _prefix_by_exact_counts(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Compute ``_prefix_shingles`` from exact counts. Requires a shuffle but scales to any number of shingles."""
    exploded = shingle_sets.select(
        "node", "n_shingles", F.explode("shingles").alias("shingle")
    )
    counts = write_scratch_table(
        exploded.groupBy("shingle").count().filter("count > 1")
    )
    return (
        join_stored_lookup(exploded, counts, ["shingle"], hash_salt("node"))
        .groupBy("node", "n_shingles")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "shingle")), asc=False).alias(
                "shared"
            )
        )
        .selectExpr(
            "node", "n_shingles", "posexplode(shared.shingle) AS (n_later, shingle)"
        )
        .filter(f"100L * (n_later + 1) >= {percent} * n_shingles")
        .withColumn(
            "reach",
            F.expr(f"{100 + percent}L * (n_later + 1) div {percent} - n_shingles"),
        )
        .drop("n_later")
    )


def _prefix_shingles(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each ``shingle`` that could be the first one a ``node`` shares with a matching node.

    ``reach`` is the maximum size of the matching node's shingle set in that case. Falls back to exact counts when
    there are too many shingles for the counters, so that large buckets are split just as finely.
    """
    counters = _estimate_frequencies(shingle_sets)
    if 2 ** (np.median(counters) / _LEVELS_PER_DOUBLING) > MAX_NOISE:
        return _prefix_by_exact_counts(shingle_sets, similarity.percent)
    return _prefix_by_approx_counts(shingle_sets, counters, similarity.percent)


def regroup_by_prefix(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (``node``, ``pivot``) pairs such that any two matching nodes share a pivot or one is the other's pivot.

    The smaller of two matching sets always has ``reach >= n_shingles``. Among such members, a group's pivot is the
    one with the highest ``reach`` relative to its size, since it is the most likely to match all the others.
    """
    members = write_scratch_table(_prefix_shingles(shingle_sets, similarity))
    groups = write_scratch_table(
        members.filter("reach >= n_shingles")
        .groupBy("shingle")
        .agg(
            F.expr("min(struct(n_shingles / reach, n_shingles, node)).node AS pivot"),
            F.expr("min(n_shingles) AS least_size"),
            F.expr("max(reach) AS most_reach"),
        )
    )
    candidates = join_stored_lookup(members, groups, ["shingle"], hash_salt("node"))
    return candidates.filter(
        "node <> pivot AND reach >= least_size AND n_shingles <= most_reach"
    ).select("node", "pivot")


def split_skewed_groups(
    assignments: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    max_group_size: int,
) -> DataFrame:
    """Return ``assignments`` after regrouping each pivot with more than ``max_group_size`` nodes, along with its nodes.

    Only the new groups can still be skewed, so only they get a nonzero ``salt``.
    """
    skewed_pivots = write_scratch_table(
        assignments.groupBy("pivot").count().filter(F.col("count") > max_group_size)
    )
    if skewed_pivots.isEmpty():
        return assignments.selectExpr("*", "0L AS salt")
    with_counts = join_stored_lookup(
        assignments, skewed_pivots, ["pivot"], hash_salt("node"), "left"
    )
    skewed_nodes = (
        with_counts.filter("count IS NOT NULL")
        .select(F.explode(F.array("node", "pivot")).alias("node"))
        .distinct()
    )
    skewed_sets = write_scratch_table(
        shingle_sets.join(materialize_join_side(skewed_nodes), "node", "left_semi")
    )
    regrouped = regroup_by_prefix(skewed_sets, similarity).withColumn(
        "salt", hash_salt("node")
    )
    combined = (
        with_counts.filter("count IS NULL")
        .selectExpr("node", "pivot", "0L AS salt")
        .union(regrouped)
    )
    return write_scratch_table(
        combined.groupBy("node", "pivot").agg(F.max("salt").alias("salt"))
    )
