"""Running aggregates over ordered groups that are too large for one task.

A window over a log partition would sort all its messages in one task. Instead, each group is range-partitioned
into blocks. One window runs within each block, and a second window over per-block totals supplies the aggregate
of the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.session import get_shuffle_partitions

OFFSET_BLOCK_BITS = 16
MIN_BLOCK_ROWS = 20
RANGE_BLOCK_ROWS = 100_000
MAX_RANGE_BLOCKS = 1 << 16
SAMPLES_PER_BLOCK = 8

# Adds a ``_block`` column that is non-decreasing in the sort order.
BlockAssigner = Callable[[DataFrame], DataFrame]

_COMBINE_SQL = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}


def offset_block_id(offset: str = "msg_offset") -> Column:
    """Return an offset's block ID. Offsets are unique in a partition, so a block has at most 65,536 of its messages."""
    return F.expr(f"shiftright({offset}, {OFFSET_BLOCK_BITS})")


def make_offset_block_assigner(offset: str = "msg_offset") -> BlockAssigner:
    """Create a block assigner for a dense integer sort key, such as the offset."""
    return lambda rows: rows.withColumn("_block", offset_block_id(offset))


def make_range_block_assigner(
    population: DataFrame, order: Sequence[str]
) -> BlockAssigner:
    """Create an assigner of roughly equal-sized blocks for any sort key, such as sparse IDs, timestamps or paths.

    Up to about ``MAX_RANGE_BLOCKS`` boundaries are sampled eagerly from ``population``. They are embedded as literals,
    so a recomputed task assigns the same blocks. The boundaries affect only load balance, never the result.
    """
    n_rows = max(population.count(), 1)
    n_blocks = min(
        max(
            4 * get_shuffle_partitions(population.sparkSession),
            n_rows // RANGE_BLOCK_ROWS,
        ),
        MAX_RANGE_BLOCKS,
    )
    fraction = SAMPLES_PER_BLOCK / max(n_rows / n_blocks, MIN_BLOCK_ROWS)
    sampled = population.select(F.struct(*order).alias("cut")).sample(
        fraction=fraction, seed=1
    )
    boundaries_sql = f"filter(sort_array(collect_set(cut)), (cut, place) -> (place + 1) % {SAMPLES_PER_BLOCK} = 0)"
    (boundaries,) = sampled.selectExpr(
        f"transform({boundaries_sql}, cut -> to_json(cut))"
    ).first()
    key_type = sampled.schema["cut"].dataType.simpleString()

    def assign_blocks(rows: DataFrame) -> DataFrame:
        # One projection per binary search step keeps it in codegen. Each embeds only the boundaries it can probe.
        rows = rows.withColumns(
            {"_place": F.struct(*order).cast(key_type), "_block": F.lit(0)}
        )
        for power in reversed(range(len(boundaries).bit_length())):
            pivots = F.from_json(
                F.lit(f"[{','.join(boundaries[2**power - 1 :: 2 * 2**power])}]"),
                f"array<{key_type}>",
            )
            is_above = F.coalesce(
                F.get(pivots, "_block") < F.col("_place"), F.lit(False)
            )
            rows = rows.withColumn(
                "_block", F.expr("2 * _block") + is_above.cast("int")
            )
        return rows.drop("_place")

    return assign_blocks


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    assign_blocks: BlockAssigner,
    aggregates: Mapping[str, tuple[str, str]],
    *,
    descending: bool = False,
) -> DataFrame:
    """Add running aggregates over all strictly preceding rows with the same ``keys``.

    ``aggregates`` maps each output column to a function (``sum``, ``min`` or ``max``) and the SQL to aggregate. With
    no preceding rows, ``sum`` is 0 and the others are null. ``keys`` must not be null.
    """
    direction = "DESC" if descending else "ASC"

    def over_preceding(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
        return (
            f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(f'{name} {direction}' for name in order_by)}"
            " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )

    block_keys = [*keys, "_block"]
    # Filter null keys up front, or the join would add null checks to one side only and prevent exchange reuse.
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    partitioned = (
        assign_blocks(rows.filter(keys_not_null))
        .withColumn("_block", F.expr("coalesce(_block, 0)"))
        .repartition(*block_keys)
    )
    block_totals = partitioned.groupBy(block_keys).agg(
        *[
            F.expr(f"{func}({sql}) AS {name}")
            for name, (func, sql) in aggregates.items()
        ]
    )
    preceding_totals = block_totals.selectExpr(
        *block_keys,
        *[
            f"{func}({name}) {over_preceding(keys, ['_block'])} AS {name}"
            for name, (func, _) in aggregates.items()
        ],
    )
    running_exprs = [
        _COMBINE_SQL[func].format(
            name, f"{func}({sql}) {over_preceding(block_keys, order)}"
        )
        + f" AS {name}"
        for name, (func, sql) in aggregates.items()
    ]
    return partitioned.join(preceding_totals, block_keys).selectExpr(
        *rows.columns, *running_exprs
    )


def with_position(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    assign_blocks: BlockAssigner,
) -> DataFrame:
    """Add ``position``, a consecutive zero-based row number within each ``keys`` group."""
    return with_preceding_aggregates(
        rows, keys, order, assign_blocks, {"position": ("sum", "1L")}
    )
