"""Near-duplicate detection with SetSketch registers.

1. Sketch every text in one pass. Documents with identical shingle sets collapse into one node.
2. Put nodes that match on a band of registers in the same LSH bucket. Pair each member with the bucket's smallest
   node, the pivot, so a bucket of any size yields one candidate pair per member. Skewed buckets are split without
   losing matches; see ``crowds``.
3. Compare each member with its pivot, first by the joint estimate, then on the full sets. This links most duplicates.
4. Any other two nodes in a bucket share a pivot. If a pivot's members still span several components, compare them
   across components in tiles of bounded size. No bucket is capped and no candidate is dropped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.columns import (
    one_row_per_key,
    row_key,
    row_rank,
    materialize_join_side,
)
from millrace.llm.crowds import split_skewed_groups
from millrace.llm.near_links import (
    SimilarityConfig,
    SketchedSets,
    find_spanning_links,
    find_similar_pairs,
)
from millrace.llm.set_sketch import shingle_sets, sketch
from millrace.llm.texts import TextBatch, to_list_array, map_texts
from millrace.plans.components import connected_components
from millrace.plans.lookup import hash_salt, salted_join, join_stored_lookup
from millrace.session import write_scratch_table

# Approximate limits on the members and shingles per block. Each tile compares two blocks.
BLOCK_MEMBERS = 128
BLOCK_SHINGLES = 1 << 19


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``rank``, ``digest``, ``n_shingles`` and ``registers`` for each row.

    Deduplication keeps the row with the lowest rank in each component.
    """

    def sketch_batch(texts: TextBatch) -> dict:
        sets = shingle_sets(texts, config.shingle_words)
        return {
            "digest": [
                hashlib.blake2b(sets.at(row), digest_size=16).digest()
                for row in range(texts.n_texts)
            ],
            "n_shingles": np.diff(sets.bounds),
            "registers": [registers.tobytes() for registers in sketch(sets)],
        }

    sketch_col = map_texts(
        sketch_batch, "digest binary, n_shingles bigint, registers binary"
    )
    return write_scratch_table(
        docs.select(row_rank().alias("rank"), sketch_col.alias("sketch")).select(
            "rank", "sketch.*"
        )
    )


def _with_nodes(sketches: DataFrame) -> DataFrame:
    """Add ``node``, the smallest row number with the same shingle set. Each row without shingles is its own node."""
    by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
    groups = by_digest.agg(
        F.min("rank.row_no").alias("node"), F.count("*").alias("n_rows")
    )
    duplicate_groups = write_scratch_table(groups.filter("n_rows > 1").drop("n_rows"))
    joined = join_stored_lookup(
        sketches, duplicate_groups, ["digest"], hash_salt("rank.row_no"), "left"
    )
    return joined.withColumn("node", F.coalesce("node", "rank.row_no"))


def _assign_pivots(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the distinct (``node``, ``pivot``) candidate pairs across all LSH buckets."""
    width = 2 * config.band_registers
    bands = nodes.selectExpr(
        "node", "registers", f"explode(sequence(0, {config.n_bands - 1})) AS band"
    )
    members = bands.selectExpr(
        "node",
        f"xxhash64(band, substring(registers, band * {width} + 1, {width})) AS bucket",
    )
    pivots = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.max("node").alias("last")
    )
    shared_buckets = write_scratch_table(pivots.filter("pivot < last").drop("last"))
    candidates = join_stored_lookup(
        members, shared_buckets, ["bucket"], hash_salt("node")
    ).filter("node <> pivot")
    return write_scratch_table(candidates.select("node", "pivot").distinct())


def _candidate_shingle_sets(
    docs: DataFrame, nodes: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Reread the candidates' texts and return ``node``, ``n_shingles``, ``registers`` and ``shingles``."""

    def shingle_batch(texts: TextBatch) -> dict:
        sets = shingle_sets(texts, config.shingle_words)
        return {
            "n_shingles": np.diff(sets.bounds),
            "registers": [registers.tobytes() for registers in sketch(sets)],
            "shingles": to_list_array(sets.bounds, sets.elements.view(np.int64)),
        }

    candidate_nodes = candidates.select(
        F.explode(F.array("node", "pivot")).alias("node")
    ).distinct()
    candidate_keys = materialize_join_side(
        nodes.select("node", "rank.row_key").join(candidate_nodes, "node", "left_semi")
    )
    texts = (
        docs.select(row_key().alias("row_key"), "text")
        .join(candidate_keys, "row_key")
        .dropDuplicates(["node"])
    )
    set_col = map_texts(
        shingle_batch, "n_shingles bigint, registers binary, shingles array<bigint>"
    )
    return write_scratch_table(
        texts.select("node", set_col.alias("set")).select("node", "set.*")
    )


def _pivot_links(
    candidates: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return an edge (``a``, ``b``) for each node-pivot pair that meets the similarity threshold."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = SketchedSets.of(batch["shingles"], batch["registers"])
            right = SketchedSets.of(batch["pivot_shingles"], batch["pivot_registers"])
            yield batch.select(["node", "pivot"]).take(
                find_similar_pairs(left, right, config)
            )

    pivot_sets = sets.selectExpr(
        "node AS pivot", "registers AS pivot_registers", "shingles AS pivot_shingles"
    )
    pairs = salted_join(candidates, pivot_sets, ["pivot"], F.col("salt")).join(
        sets.drop("n_shingles"), "node"
    )
    return pairs.mapInArrow(verify_pairs, "node bigint, pivot bigint").toDF("a", "b")


def _assign_tiles(candidates: DataFrame) -> DataFrame:
    """Assign candidates (node, pivot, component, n_shingles) to the tiles (pivot, low, high) of their ``block``.

    A pivot's largest component goes in its last blocks, which do not need to be compared with each other. This keeps
    the cost linear for a very large duplicate group with a few outliers.
    """
    component_sizes = candidates.groupBy("pivot", "component").agg(
        F.greatest(
            F.count("*") / BLOCK_MEMBERS, F.sum("n_shingles") / BLOCK_SHINGLES
        ).alias("blocks")
    )
    layouts = write_scratch_table(
        component_sizes.groupBy("pivot")
        .agg(
            F.count("*").alias("n"),
            F.sum("blocks").alias("total"),
            F.expr("max(struct(blocks, component)) AS top"),
        )
        .filter("n > 1")
        .selectExpr(
            "pivot",
            "top.component AS main",
            "greatest(ceil(total - top.blocks), 1) AS n_stray",
            "if(total > 1, ceil(top.blocks), 0) AS n_main",
        )
    )
    block_expr = "if(component = main AND n_main > 0, n_stray + pmod(xxhash64(node), n_main), pmod(xxhash64(node), n_stray))"
    return (
        join_stored_lookup(candidates, layouts, ["pivot"], hash_salt("node"))
        .withColumn("block", F.expr(block_expr))
        .withColumn(
            "other",
            F.expr(
                "explode(sequence(0, n_stray + if(block < n_stray, n_main, 0) - 1))"
            ),
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select("pivot", "low", "high", "block", "node", "component")
    )


def _follower_links(
    candidates: DataFrame,
    sets: DataFrame,
    components: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return edges (``a``, ``b``) between components connected by two similar nodes that share a pivot."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        members = SketchedSets.of(
            tile["shingles"].combine_chunks(), tile["registers"].combine_chunks()
        )
        positions = (
            np.arange(tile.num_rows)
            if tile["low"][0] == tile["high"][0]
            else tile["block"].to_numpy()
        )
        links = find_spanning_links(
            members,
            tile["component"].to_numpy(),
            positions[:, None] < positions,
            config,
        )
        return pa.table(list(np.array(links, np.int64).reshape(-1, 2).T), ["a", "b"])

    labeled_nodes = sets.select("node", "n_shingles").join(components, "node", "left")
    labeled_nodes = labeled_nodes.withColumn(
        "component", F.coalesce("component", "node")
    )
    tiles = _assign_tiles(
        write_scratch_table(candidates.join(labeled_nodes, "node"))
    ).join(sets.drop("n_shingles"), "node")
    # Range partitioning, unlike hash partitioning, gives each task roughly the same number of members.
    tile_keys = ["pivot", "low", "high"]
    return (
        tiles.repartitionByRange(*tile_keys)
        .groupBy(tile_keys)
        .applyInArrow(compare_tile, "a bigint, b bigint")
    )


def _find_components(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``node`` and ``component`` for each node that is linked to at least one other node."""
    candidates = _assign_pivots(nodes, config)
    sets = _candidate_shingle_sets(docs, nodes, candidates, config)
    candidates = split_skewed_groups(candidates, sets, config, BLOCK_MEMBERS)
    components = connected_components(_pivot_links(candidates, sets, config))
    merges = connected_components(_follower_links(candidates, sets, components, config))
    joined = join_stored_lookup(
        components,
        merges.toDF("component", "merged"),
        ["component"],
        hash_salt("node"),
        "left",
    )
    return joined.selectExpr("node", "nvl(merged, component) AS component").union(
        merges.join(components, "node", "left_anti")
    )


def _with_best_rank(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``rank``, ``n_shingles`` and ``best`` (the lowest rank in its component)."""
    rows = _with_nodes(_compute_sketches(docs, config))
    components = write_scratch_table(
        _find_components(
            docs, rows.filter("node = rank.row_no AND n_shingles > 0"), config
        )
    )
    rows = join_stored_lookup(
        rows.select("rank", "n_shingles", "node"),
        components,
        ["node"],
        hash_salt("rank.row_no"),
        "left",
    )
    rows = write_scratch_table(
        rows.selectExpr("rank", "n_shingles", "nvl(component, node) AS component")
    )
    groups = rows.groupBy("component").agg(
        F.min("rank").alias("best"), F.count("*").alias("n_rows")
    )
    groups = write_scratch_table(groups.filter("n_rows > 1").drop("n_rows"))
    joined = join_stored_lookup(
        rows, groups, ["component"], hash_salt("rank.row_no"), "left"
    )
    return joined.selectExpr("rank", "n_shingles", "nvl(best, rank) AS best")


def near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Texts are split on ASCII whitespace, with ASCII letters lowercased. A text shorter than the shingle size forms a
    single shingle. Null or blank texts have no shingles and never match. ``component_id`` is the smallest id in the
    connected component, nulls last. Exactly one row per component is marked ``kept``, even if that id is repeated.
    """
    return _with_best_rank(docs, config).selectExpr(
        "rank.doc_id AS doc_id",
        "n_shingles",
        "best.doc_id AS component_id",
        "rank.row_no = best.row_no AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, returning only the rows that ``near_duplicates`` marks as ``kept``."""
    canonical_rows = _with_best_rank(docs, config).filter("rank.row_no = best.row_no")
    return one_row_per_key(docs, canonical_rows.select("rank.row_key"))
