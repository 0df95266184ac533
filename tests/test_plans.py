"""Tests comparing distributed algorithms with brute-force results on sequences that span many blocks."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from millrace.model import Subscription
from millrace.operators import slices
from millrace.plans import lookup, ordered
from millrace.plans.catch_up import forward_threshold_join
from millrace.plans.components import connected_components
from millrace.plans.offset_sets import with_message_counts_below
from millrace.plans.ordered import (
    make_offset_block_assigner,
    make_range_block_assigner,
    with_preceding_aggregates,
)
from millrace.plans.pruning import MAX_RANGES, build_pruning_filter
from tests.building import create_df, message, collect_sorted_rows

SERIES_SCHEMA = "key string, place bigint, value bigint"


def generate_skewed_series(seed: int, n_rows: int = 600) -> list[tuple]:
    """Generate rows with sparse positions, skewed so that most share one key."""
    rng = random.Random(seed)
    positions = rng.sample(range(-(10**6), 10**6), n_rows)
    return [
        (rng.choice("aaaabc"), position, rng.randrange(-50, 50) + position // 20_000)
        for position in positions
    ]


@pytest.mark.parametrize(
    ("cut", "descending"), [("offset", False), ("range", False), ("range", True)]
)
def test_preceding_aggregates_match_brute_force(spark, cut, descending):
    rows = generate_skewed_series(1)
    df = create_df(spark, SERIES_SCHEMA, rows)
    assign_blocks = (
        make_offset_block_assigner("place")
        if cut == "offset"
        else make_range_block_assigner(df, ["key", "place"])
    )
    aggregates = {
        "total": ("sum", "value"),
        "low": ("min", "value"),
        "high": ("max", "value"),
    }
    expected = []
    for key, position, value in sorted(rows):
        preceding = [
            v
            for k, p, v in rows
            if k == key and (p > position if descending else p < position)
        ]
        expected.append(
            (
                key,
                position,
                value,
                sum(preceding),
                min(preceding, default=None),
                max(preceding, default=None),
            )
        )
    assert (
        collect_sorted_rows(
            with_preceding_aggregates(
                df, ["key"], ["place"], assign_blocks, aggregates, descending=descending
            )
        )
        == expected
    )


def test_range_blocks_split_hot_key(spark):
    df = spark.range(50_000).selectExpr("'hot' AS key", "id * id AS place")
    block_sizes = [
        row["count"]
        for row in make_range_block_assigner(df, ["key", "place"])(df)
        .groupBy("_block")
        .count()
        .collect()
    ]
    assert sum(block_sizes) == 50_000
    assert max(block_sizes) < 50_000 / 4


def test_forward_threshold_join_matches_first_later_row_reaching_threshold(spark):
    rows = generate_skewed_series(2)
    left_rows = rows[:300] + [("alone", 0, 0)]
    right_rows = rows[300:]
    joined_df = forward_threshold_join(
        create_df(spark, SERIES_SCHEMA, left_rows),
        create_df(spark, SERIES_SCHEMA, right_rows),
        ["key"],
        ["place"],
        make_range_block_assigner(
            create_df(spark, SERIES_SCHEMA, rows), ["key", "place"]
        ),
        wanted="value",
        reached="value",
        answer=F.col("place"),
    )
    expected = [
        (
            key,
            position,
            value,
            min(
                (
                    p
                    for k, p, v in right_rows
                    if k == key and p > position and v >= value
                ),
                default=None,
            ),
        )
        for key, position, value in sorted(left_rows)
    ]
    assert collect_sorted_rows(joined_df) == expected


def test_message_counts_below_offset_ignore_duplicates_across_bitmap_words_and_gaps(
    spark,
):
    offsets = [-65, -64, -1, 0, 63, 64, 65, 127, 2**22, 2**40, 2**40 + 63]
    probes = [offset + delta for offset in offsets for delta in (0, 1)] + [
        -(2**62),
        2**30,
        2**62,
    ]
    log_df = create_df(
        spark, "message_log", [message(offset) for offset in offsets * 2]
    )
    probes_df = create_df(
        spark,
        "topic string, partition_id bigint, probe bigint",
        [("view-event", 0, p) for p in probes],
    )
    expected = [
        (probe, sum(offset < probe for offset in offsets)) for probe in sorted(probes)
    ]
    assert (
        collect_sorted_rows(
            with_message_counts_below(probes_df, log_df, n="probe"), "probe", "n"
        )
        == expected
    )


def test_connected_components_handles_long_chain_and_star(spark):
    chain = list(range(-3_000, 150))
    star = list(range(200, 400))
    pair = [500, 501]
    edges = [
        *zip(chain, chain[1:]),
        *((node, star[7]) for node in star),
        (501, 500),
        (500, 501),
        (600, 600),
    ]
    nodes_by_component = defaultdict(list)
    components_df = connected_components(create_df(spark, "a bigint, b bigint", edges))
    for node, component in collect_sorted_rows(components_df, "node", "component"):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [chain, star, pair]


def test_split_into_slices_with_deep_tree_matches_sequential_greedy_pass(
    spark, monkeypatch
):
    monkeypatch.setattr(ordered, "OFFSET_BLOCK_BITS", 3)
    monkeypatch.setattr(slices, "FAN_IN_BITS", 2)
    rng = random.Random(3)
    sizes = {
        offset: rng.choice([0, 0, 1, 2, 5, 10, 11])
        for offset in sorted(rng.sample(range(400), 300))
    }
    fetch_sizes = [1, 10, 170, 10_000]
    expected = []
    for fetch_size in fetch_sizes:
        greedy_slices = []
        for offset, size in sizes.items():
            if (
                not greedy_slices
                or sum(map(sizes.get, greedy_slices[-1])) + size > fetch_size
            ):
                greedy_slices.append([])
            greedy_slices[-1].append(offset)
        for slice_no, offsets in enumerate(greedy_slices, 1):
            expected.append(
                (
                    fetch_size,
                    slice_no,
                    offsets[0],
                    offsets[-1],
                    len(offsets),
                    sum(map(sizes.get, offsets)),
                )
            )
    log_df = create_df(
        spark,
        "message_log",
        [message(offset, payload=b"x" * size) for offset, size in sizes.items()],
    )
    readers_df = create_df(
        spark,
        "subscriptions",
        [Subscription(str(size), "any", fetch_size_bytes=size) for size in fetch_sizes],
    )
    columns = [
        "fetch_size_bytes",
        "slice_no",
        "first_offset",
        "last_offset",
        "n_messages",
        "slice_bytes",
    ]
    assert (
        collect_sorted_rows(slices.split_into_slices(log_df, readers_df), *columns)
        == expected
    )


@pytest.mark.parametrize("limit", ["MAX_SMALL_ROWS", "MAX_SMALL_BYTES"])
def test_lookup_over_size_limit_is_not_broadcast_or_truncated(
    spark, monkeypatch, limit
):
    lookup_df = spark.range(20)
    assert collect_sorted_rows(
        lookup.broadcast_if_small(lookup_df)
    ) == collect_sorted_rows(lookup_df)
    monkeypatch.setattr(lookup, limit, 19)
    assert lookup.broadcast_if_small(lookup_df) is lookup_df


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_join_matches_plain_join(spark, monkeypatch, how):
    monkeypatch.setattr(lookup, "MAX_SMALL_ROWS", 1)
    df = create_df(spark, SERIES_SCHEMA, generate_skewed_series(5))
    lookup_df = create_df(
        spark,
        "key string, note string",
        [("a", "one"), ("a", "two"), ("b", None), ("unused", "three")],
    )
    joined_df = lookup.lookup_join(
        df, lookup_df, ["key"], ordered.offset_block_id("place"), how
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("n_groups", [0, 3, 5 * MAX_RANGES])
def test_pruning_filter_keeps_batch_rows_and_prunes_for_any_group_count(
    spark, n_groups
):
    df = spark.range(10_000).selectExpr(
        "id", "'é\\'\\\\' || lpad(string(id), 5, '0') AS path"
    )
    batch_ids = {5_000 + 2 * group for group in range(n_groups)}
    pruning_filter = build_pruning_filter(
        df.filter(F.col("id").isin(batch_ids)), ["id"], path="path"
    )
    matched_ids = {
        row_id for (row_id,) in collect_sorted_rows(df.filter(pruning_filter), "id")
    }
    assert (
        batch_ids
        <= matched_ids
        <= (
            batch_ids
            if n_groups <= MAX_RANGES
            else set(range(5_000, 5_000 + 2 * n_groups))
        )
    )


def test_connected_components_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_SMALL_ROWS", 0)
    star_and_pair_df = create_df(
        spark, "a bigint, b bigint", [*((0, leaf) for leaf in range(1, 300)), (-1, -2)]
    )
    assert collect_sorted_rows(
        connected_components(star_and_pair_df).groupBy("component").count(), "count"
    ) == [(2,), (300,)]
