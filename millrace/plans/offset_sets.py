"""Offset bitmaps stored as rows of 64-bit words: bit ``i`` of ``bits`` represents offset ``64 * word + i``.

Offsets are mostly contiguous, so building a bitmap reduces the row count by up to 64x before the shuffle. It also
deduplicates offsets and spreads a hot partition over one shuffle key per word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.model import PARTITION_KEY
from millrace.plans.ordered import make_offset_block_assigner, with_preceding_aggregates


def word_of(offset: str = "msg_offset") -> str:
    """Return SQL for the index of the word that contains ``offset``."""
    return f"shiftright({offset}, 6)"


def bit_mask_sql(offset: str = "msg_offset") -> str:
    """Return SQL for the bit mask of ``offset`` within its word."""
    return f"shiftleft(1L, int({offset} & 63))"


def mask_below_sql(offset: str) -> str:
    """Return SQL for a mask that selects the offsets below ``offset`` in the row's ``word``."""
    return (
        f"CASE WHEN word < {word_of(offset)} THEN -1L WHEN word > {word_of(offset)} THEN 0L"
        f" ELSE ~shiftleft(-1L, int({offset} & 63)) END"
    )


def _select_offset(array_func: str, bits: str) -> Column:
    return F.expr(
        f"if({bits} = 0, NULL, 64 * word + {array_func}(filter(sequence(0, 63), i -> getbit({bits}, i) = 1)))"
    )


def min_bitmap_offset(bits: str) -> Column:
    """Return the lowest offset set in ``bits`` for the row's ``word``, or null if no bit is set."""
    return _select_offset("array_min", f"({bits})")


def max_bitmap_offset(bits: str) -> Column:
    """Return the highest offset set in ``bits`` for the row's ``word``, or null if no bit is set."""
    return _select_offset("array_max", f"({bits})")


def union_bitmaps(bitmaps: DataFrame, keys: Sequence[str] = PARTITION_KEY) -> DataFrame:
    """Merge bitmap rows that share a key and word using bitwise OR."""
    return bitmaps.groupBy(*keys, "word").agg(F.expr("bit_or(bits) AS bits"))


def build_offset_bitmap(
    rows: DataFrame, keys: Sequence[str] = PARTITION_KEY, offset: str = "msg_offset"
) -> DataFrame:
    """Build a bitmap of the offsets in ``rows`` for each key, as ``word`` and ``bits`` columns."""
    return union_bitmaps(
        rows.selectExpr(
            *keys, f"{word_of(offset)} AS word", f"{bit_mask_sql(offset)} AS bits"
        ),
        keys,
    )


def with_message_counts_below(
    probes: DataFrame, log: DataFrame, **offsets: str
) -> DataFrame:
    """Add a column per keyword counting the partition's messages below that offset, which need not be in the log."""
    probe_words = probes.selectExpr(
        *PARTITION_KEY,
        f"explode(array({', '.join(map(word_of, offsets.values()))})) AS word",
        "0L AS bits",
    )
    log_words = log.selectExpr(
        *PARTITION_KEY, f"{word_of()} AS word", f"{bit_mask_sql()} AS bits"
    )
    rank_index = with_preceding_aggregates(
        union_bitmaps(log_words.unionByName(probe_words)),
        PARTITION_KEY,
        ["word"],
        make_offset_block_assigner("word"),
        {"_before": ("sum", "bit_count(bits)")},
    )
    for name, offset in offsets.items():
        probes = (
            probes.withColumn("word", F.expr(word_of(offset)))
            .join(rank_index, [*PARTITION_KEY, "word"], "left")
            .selectExpr(
                *probes.columns,
                f"_before + bit_count(bits & {mask_below_sql(f'({offset})')}) AS {name}",
            )
        )
    return probes
