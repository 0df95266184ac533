"""Pushdown filters that let a scan of a large table skip data that cannot match a small batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_RANGES = 64


def _to_sql_literal(value: Column, sql_type: str) -> Column:
    """Render a value as a SQL literal, preserving strings and timestamps regardless of session settings."""
    if sql_type == "string":
        return F.concat(F.lit("string(X'"), F.hex(value), F.lit("')"))
    if sql_type == "timestamp":
        return F.concat(
            F.lit("timestamp_micros("), F.unix_micros(value).cast("string"), F.lit("L)")
        )
    return value.cast("string")


def build_pruning_filter(
    batch: DataFrame, group_by: Sequence[str | Column], **bounds: str | tuple[str, str]
) -> Column:
    """Build a pushdown filter of simple comparisons that keeps every row within the value ranges of ``batch``.

    Each keyword maps a column of ``batch`` to the scanned column that must fall within its range, or to the start and
    end columns of an interval that must overlap it. Ranges are computed per group. Above ``MAX_RANGES`` groups,
    adjacent groups are merged so that the filter stays short and still prunes.
    """
    stats = {
        f"{stat}_{name}": (getattr(F, stat), name)
        for name in bounds
        for stat in ("min", "max")
    }
    stat_exprs = [func(name).alias(stat) for stat, (func, name) in stats.items()]
    group_stats = batch.groupBy(F.struct(*group_by).alias("group")).agg(*stat_exprs)
    bucket = F.ntile(MAX_RANGES).over(
        Window.partitionBy(F.spark_partition_id()).orderBy("group")
    )
    types = dict(batch.dtypes)
    literals = [
        _to_sql_literal(func(stat), types[name]).alias(stat)
        for stat, (func, name) in stats.items()
    ]
    ranges = (
        group_stats.coalesce(1)
        .withColumn("share", bucket)
        .groupBy("share")
        .agg(*literals)
        .dropna()
        .collect()
    )

    def build_overlap_sql(row: dict[str, str], name: str) -> str:
        low, high = (
            (bounds[name],) * 2 if isinstance(bounds[name], str) else bounds[name]
        )
        return f"{high} >= {row[f'min_{name}']} AND {low} <= {row[f'max_{name}']}"

    return F.expr(
        " OR ".join(
            " AND ".join(build_overlap_sql(row, name) for name in bounds)
            for row in ranges
        )
        or "false"
    )
