"""Forward threshold join: match each row to the first later row that reaches its target offset.

A plain join needs two inequality conditions and produces a near-Cartesian product within each partition. Instead,
rows are split into range blocks and processed in two passes: one to find the block containing each match, and one
to find the match within that block.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from millrace.plans.ordered import BlockAssigner

# Pickle this module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _find_first_at_least(
    values: np.ndarray, indices: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """For each start index, return the first index at or after it whose value is at least the threshold.

    An index past the end means no match. The searches are vectorized and use binary lifting, skipping progressively
    shorter ranges whose maximum is below the threshold.
    """
    maxima = [values]
    while (span := 1 << len(maxima) - 1) < len(values):
        maxima.append(
            np.maximum(
                maxima[-1], np.append(maxima[-1][span:], np.zeros(span, values.dtype))
            )
        )
    for level in reversed(range(len(maxima))):
        indices = indices + (
            (maxima[level].take(indices, mode="clip") < thresholds) << level
        )
    return indices


def _match_forward(
    table: pa.Table, keys: Sequence[str], order_by: Sequence[str], value_column: str
) -> pa.Table:
    """Return the probe rows (non-null ``_wanted``) with ``value_column`` taken from their first match.

    A match is a later row with the same keys and ``_reached >= _wanted``. Unmatched rows keep their own value.
    """
    table = table.sort_by([(name, "ascending") for name in [*keys, *order_by]])
    is_probe = table["_wanted"].is_valid().to_numpy()
    # Ranks start at 1, which leaves 0 as the sentinel for rows with a null _reached.
    ranks = (
        pc.rank(pc.coalesce(table["_wanted"], table["_reached"]), tiebreaker="dense")
        .to_numpy()
        .astype(np.int32)
    )
    candidate_ranks = np.where(table["_reached"].is_valid().to_numpy(), ranks, 0)
    match_indices = _find_first_at_least(
        candidate_ranks, np.flatnonzero(is_probe), ranks[is_probe]
    )
    probes = table.filter(is_probe)
    matches = table.take(pa.array(match_indices, mask=match_indices >= table.num_rows))
    is_same_key = reduce(
        pc.and_, [pc.equal(probes[key], matches[key]) for key in keys]
    ).fill_null(False)
    values = pc.if_else(is_same_key, matches[value_column], probes[value_column])
    return probes.set_column(
        table.schema.get_field_index(value_column), value_column, values
    )


def forward_threshold_join(
    probes: DataFrame,
    progress: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    assign_blocks: BlockAssigner,
    *,
    wanted: str,
    reached: str,
    answer: Column,
) -> DataFrame:
    """Add ``answer`` from the first later ``progress`` row where ``reached >= wanted``, or null if there is none.

    Both sides must have the ``keys`` and ``order_by`` columns. ``assign_blocks`` must be built by
    ``make_range_block_assigner`` over those columns, keys first.
    """
    probe_rows = probes.withColumn("_wanted", F.col(wanted))
    progress_rows = progress.select(
        *keys, *order_by, F.col(reached).alias("_reached"), answer.alias("answer")
    )
    combined = assign_blocks(
        probe_rows.unionByName(progress_rows, allowMissingColumns=True)
    )
    schema = StructType(
        [StructField(field.name, field.dataType) for field in combined.schema]
    )
    result_schema = to_arrow_schema(schema)
    candidates = combined.where("_reached IS NOT NULL")

    # Only a block's first key group can start in an earlier block, so one summary row per block is enough.
    block_maxima = (
        candidates.groupBy("_block", *keys)
        .agg(F.max_by(F.struct(*combined.columns), "_reached").alias("peak"))
        .groupBy("_block")
        .agg(F.min_by("peak", F.struct(*keys)).alias("peak"))
        .select("peak.*")
        .toArrow()
    )

    def find_matching_block(block_rows: pa.Table) -> pa.Table:
        key_masks = [
            pc.is_in(block_maxima[key], block_rows[key].unique()) for key in keys
        ]
        is_later = reduce(
            pc.and_,
            key_masks,
            pc.greater(block_maxima["_block"], block_rows["_block"][0]),
        )
        later_maxima = block_maxima.filter(is_later).cast(block_rows.schema)
        return _match_forward(
            pa.concat_tables([block_rows, later_maxima]), keys, order_by, "_block"
        ).cast(result_schema)

    def match_within_block(block_rows: pa.Table) -> pa.Table:
        return _match_forward(block_rows, keys, order_by, "answer").cast(result_schema)

    reassigned_probes = combined.groupBy("_block").applyInArrow(
        find_matching_block, schema
    )
    joined = (
        reassigned_probes.unionByName(candidates)
        .groupBy("_block")
        .applyInArrow(match_within_block, schema)
    )
    return joined.select(*probes.columns, "answer")
