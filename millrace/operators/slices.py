"""Split partitions into slices of consecutive messages that fit a byte limit.

Each slice boundary depends on all earlier ones, but no single task should scan a whole partition. Each offset block
is therefore summarized for every possible entry state. The summaries are merged in a tree, the actual entry states
are propagated back down, and each block is then split independently.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions import slice_steps
from millrace.functions.records import payload_bytes
from millrace.model import MESSAGE_ID_COLUMNS, PARTITION_KEY, READER_KEY
from millrace.operators.ledger import get_processed_offsets
from millrace.operators.subscriptions import join_readers
from millrace.plans.lookup import materialize_if_small, salted_join
from millrace.plans.offset_sets import bit_mask_sql, word_of
from millrace.plans.ordered import (
    offset_block_id,
    make_offset_block_assigner,
    with_preceding_aggregates,
)
from millrace.plans.pruning import build_pruning_filter
from millrace.session import checkpoint

# Pickle slice_steps by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(slice_steps)

FAN_IN_BITS = 10


def _compute_slice_bounds(
    subscriptions: DataFrame, ledger: DataFrame, message_sizes: DataFrame
) -> DataFrame:
    """Return each reader's fetch size, processed offset and slice bounds (``first_offset``, ``last_offset``).

    The log is pre-aggregated to one row per bitmap word before the shuffle. Each word's byte count is a lower bound
    that allows for duplicate rows, so the offset range is never too narrow.
    """
    n_duplicates = f"(count(*) - bit_count(bit_or({bit_mask_sql()})))"
    blocks = (
        message_sizes.groupBy(
            *PARTITION_KEY,
            offset_block_id().alias("_block"),
            F.expr(f"{word_of()} AS word"),
        )
        .agg(
            F.expr(
                f"greatest(sum(payload_bytes) - {n_duplicates} * max(payload_bytes), max(payload_bytes)) AS n_bytes"
            )
        )
        .groupBy(*PARTITION_KEY, "_block")
        .agg(
            F.expr("sum(n_bytes) AS n_bytes"),
            F.expr("64 * min(word) AS low"),
            F.expr("64 * max(word) + 63 AS high"),
        )
    )
    pending_bytes = F.when(
        F.col("_block") <= offset_block_id("processed_offset"), 0
    ).otherwise(F.col("n_bytes"))
    preceding_window = (
        Window.partitionBy(READER_KEY)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        join_readers(blocks, subscriptions.where("fetch_size_bytes > 0"))
        .join(get_processed_offsets(ledger), READER_KEY, "left")
        .withColumn("bytes_before", F.sum(pending_bytes).over(preceding_window))
        .where(
            "coalesce(bytes_before, 0) <= fetch_size_bytes AND coalesce(high > processed_offset, true)"
        )
        .groupBy(*READER_KEY, "fetch_size_bytes", "processed_offset")
        .agg(
            F.expr("greatest(min(low), processed_offset) AS first_offset"),
            F.expr("max(high) AS last_offset"),
        )
    )


def _join_slice_bounds(message_sizes: DataFrame, slice_bounds: DataFrame) -> DataFrame:
    """Join messages to ``slice_bounds`` by partition, pruning offset ranges that no reader needs from the scan."""

    def prune_messages(bounds: DataFrame) -> DataFrame:
        # Group ranges by reader position. One range per partition would span from its slowest to its fastest reader.
        endpoints = bounds.selectExpr(
            "first_offset", "explode(array(first_offset, last_offset)) AS msg_offset"
        )
        return message_sizes.where(
            build_pruning_filter(
                endpoints, [offset_block_id("first_offset")], msg_offset="msg_offset"
            )
        )

    materialized = materialize_if_small(slice_bounds)
    if materialized is not slice_bounds:
        return prune_messages(materialized.coalesce(1)).join(
            F.broadcast(materialized), PARTITION_KEY
        )
    checkpointed = checkpoint(slice_bounds)
    return salted_join(
        prune_messages(checkpointed), checkpointed, PARTITION_KEY, offset_block_id()
    )


def get_next_slices(
    subscriptions: DataFrame, ledger: DataFrame, log: DataFrame
) -> DataFrame:
    """Return each reader's unprocessed messages that fit in one fetch. An oversized first message is returned alone."""
    message_sizes = log.select(*MESSAGE_ID_COLUMNS, payload_bytes())
    pending = (
        _join_slice_bounds(
            message_sizes, _compute_slice_bounds(subscriptions, ledger, message_sizes)
        )
        .where("processed_offset IS NULL OR msg_offset > processed_offset")
        .where("msg_offset <= last_offset")
        .select("client_id", *MESSAGE_ID_COLUMNS, "payload_bytes", "fetch_size_bytes")
        .distinct()
    )
    running_totals = with_preceding_aggregates(
        pending,
        READER_KEY,
        ["msg_offset"],
        make_offset_block_assigner(),
        {"bytes_before": ("sum", "payload_bytes"), "n_before": ("sum", "1L")},
    )
    return running_totals.where(
        "n_before = 0 OR bytes_before + payload_bytes <= fetch_size_bytes"
    ).selectExpr(
        "client_id",
        *MESSAGE_ID_COLUMNS,
        "payload_bytes",
        "bytes_before + payload_bytes AS running_bytes",
    )


def _compute_entry_states(summaries: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute each node's entry state: the remaining capacity (``room``) and the slice number.

    ``nodes`` lists the same nodes as ``summaries`` but is cheap to count.
    """
    parent_keys = [*slice_steps.CHAIN_KEY, "parent"]
    if (
        nodes.groupBy(PARTITION_KEY)
        .count()
        .where(f"count > {1 << FAN_IN_BITS}")
        .isEmpty()
    ):
        children = summaries.selectExpr(
            "*", "0L AS parent", "-1L AS room", "0L AS slice_no"
        )
    else:
        parent_sql = f"shiftright(node, {FAN_IN_BITS})"
        children = checkpoint(summaries.selectExpr("*", f"{parent_sql} AS parent"))
        parents = children.groupBy(parent_keys).applyInPandas(
            slice_steps.chain_children, slice_steps.SUMMARY_SCHEMA
        )
        parent_states = _compute_entry_states(
            parents,
            nodes.selectExpr(*PARTITION_KEY, f"{parent_sql} AS node").distinct(),
        )
        children = children.join(
            parent_states.withColumnRenamed("node", "parent"), parent_keys
        )
    return children.groupBy(parent_keys).applyInPandas(
        slice_steps.enter_children, slice_steps.ENTRY_SCHEMA
    )


def split_into_slices(log: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Split each entire partition into consecutive slices, once per distinct fetch size."""
    blocks = checkpoint(
        log.groupBy(*PARTITION_KEY, offset_block_id().alias("node"))
        .agg(
            F.sort_array(F.collect_set(F.struct("msg_offset", payload_bytes()))).alias(
                "messages"
            )
        )
        .selectExpr(
            *PARTITION_KEY,
            "node",
            "messages.msg_offset AS offsets",
            "messages.payload_bytes AS sizes",
        )
    )
    fetch_sizes = (
        subscriptions.where("fetch_size_bytes > 0")
        .agg(F.collect_set("fetch_size_bytes"))
        .scalar()
    )
    exploded_blocks = blocks.withColumn("budgets", fetch_sizes).selectExpr(
        *blocks.columns, "explode(budgets) AS fetch_size_bytes"
    )
    summaries = exploded_blocks.mapInPandas(
        slice_steps.summarise_blocks, slice_steps.SUMMARY_SCHEMA
    )
    entry_states = _compute_entry_states(
        summaries, blocks.select(*PARTITION_KEY, "node")
    )
    return (
        blocks.join(entry_states, [*PARTITION_KEY, "node"])
        .mapInPandas(slice_steps.cut_blocks, slice_steps.PARTIAL_SLICE_SCHEMA)
        .groupBy(*slice_steps.CHAIN_KEY, "slice_no")
        .agg(
            F.expr("min(first_offset) AS first_offset"),
            F.expr("max(last_offset) AS last_offset"),
            F.expr("sum(n_messages) AS n_messages"),
            F.expr("sum(slice_bytes) AS slice_bytes"),
        )
        .selectExpr("*", "slice_bytes > fetch_size_bytes AS is_oversize")
    )
