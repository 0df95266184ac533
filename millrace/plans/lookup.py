"""Skew-resistant joins between messages and lookup tables that have a few rows per partition or file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

MAX_SMALL_ROWS = 250_000
MAX_SMALL_BYTES = 32 << 20
HASH_SALT_BUCKETS = 1_024


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate row size as eight bytes per column plus the content of variable-length columns."""
    size_exprs = [f"{8 * len(rows.schema)}L"]
    for field in rows.schema:
        if isinstance(field.dataType, ArrayType) and isinstance(
            field.dataType.elementType, NumericType
        ):
            size_exprs.append(f"8L * coalesce(array_size(`{field.name}`), 0)")
        elif isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            size_exprs.append(f"coalesce(octet_length(string(`{field.name}`)), 0)")
    return F.expr(" + ".join(size_exprs))


def is_broadcastable(rows: DataFrame) -> bool:
    """Check whether ``rows`` fits the broadcast limits, without collecting it to the driver."""
    n_rows, n_bytes = rows.agg(F.count("*"), F.sum(_estimate_row_bytes(rows))).first()
    return n_rows <= MAX_SMALL_ROWS and (n_bytes or 0) <= MAX_SMALL_BYTES


def materialize_if_small(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a local relation if it fits the size limits; otherwise return the same object.

    Collection stops at the first row that exceeds the row or byte limit.
    """
    row_bytes = _estimate_row_bytes(rows)
    running_window = Window.partitionBy(F.spark_partition_id()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    head = (
        rows.limit(MAX_SMALL_ROWS + 1)
        .withColumn("_bytes", F.sum(row_bytes).over(running_window))
        .filter(F.col("_bytes") - row_bytes <= MAX_SMALL_BYTES)
        .toArrow()
    )
    if head.num_rows > MAX_SMALL_ROWS or (
        head.num_rows and head["_bytes"][-1].as_py() > MAX_SMALL_BYTES
    ):
        return rows
    return rows.sparkSession.createDataFrame(head.drop_columns("_bytes"), rows.schema)


def broadcast_if_small(side: DataFrame) -> DataFrame:
    """Materialize ``side`` and mark it for broadcast if it fits the size limits.

    Catalyst cannot infer that an aggregate of a huge ledger has one row per partition, so it would shuffle the
    log for the join. Above the limits the join remains a shuffle join, and AQE splits its skewed partitions.
    """
    materialized = materialize_if_small(side)
    return side if materialized is side else F.broadcast(materialized)


def coalesce_if_small(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a single partition if it fits the size limits, to avoid downstream shuffles."""
    materialized = materialize_if_small(rows)
    return rows if materialized is rows else materialized.coalesce(1)


def hash_salt(column: str) -> Column:
    """Return a hash-based salt for rows that have no natural buckets."""
    return F.expr(f"pmod(xxhash64({column}), {HASH_SALT_BUCKETS})")


def salted_join(
    rows: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    salt: Column,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left shuffle join, using ``salt`` to split each join key into buckets.

    Each row of ``side`` is replicated only for the salts that occur with its key, so low-volume keys cost nothing extra.
    ``rows`` is evaluated twice and must produce the same salts both times.
    """
    salted = rows.withColumn("_salt", salt)
    key_salts = salted.select(*keys, "_salt").distinct()
    return salted.join(key_salts.join(side, list(keys)), [*keys, "_salt"], how).drop(
        "_salt"
    )


def lookup_join(
    rows: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    salt: Column,
    how: str = "inner",
) -> DataFrame:
    """Perform a skew-resistant inner or left join: broadcast ``side`` if it is small, otherwise use ``salted_join``."""
    broadcast_side = broadcast_if_small(side)
    if broadcast_side is not side:
        return rows.join(broadcast_side, list(keys), how)
    return salted_join(rows, side, keys, salt, how)


def join_stored_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt: Column,
    how: str = "inner",
) -> DataFrame:
    """Like ``lookup_join``, but for a stored table, whose size can be checked without collecting it."""
    if is_broadcastable(table):
        return rows.join(F.broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, salt, how)
