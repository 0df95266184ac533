"""Column expressions and join helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.plans.lookup import is_broadcastable
from millrace.session import write_scratch_table

ASCII_SPACES = r"\x20\x09-\x0D"


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def row_key() -> Column:
    """Build a non-null join key that distinguishes rows even when their ids are null or duplicated.

    Rows with the same id and text get the same key.
    """
    return F.concat_ws(
        ":", F.hex(F.xxhash64(text_or_empty())), F.col("doc_id").cast("string")
    )


def row_rank(*sort_keys: Column) -> Column:
    """Build a struct that orders rows by ``sort_keys``, then by id with nulls last. ``row_no`` is the final tiebreaker.

    ``row_no`` is nondeterministic across recomputations, so ranks must be materialized before use.
    """
    return F.struct(
        *sort_keys,
        F.col("doc_id").isNull().alias("lacks_id"),
        F.col("doc_id"),
        row_key().alias("row_key"),
        F.monotonically_increasing_id().alias("row_no"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def filter_by_result(
    docs: DataFrame, result: Column, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Filter rows by ``predicate(result)``, evaluating ``result`` once however often the predicate references it."""
    result_col = unique_column_name(docs, "judgement")
    return (
        docs.withColumn(result_col, result)
        .filter(predicate(F.col(result_col)))
        .drop(result_col)
    )


def one_row_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``row_key`` in ``keys``. Duplicates are dropped before the only shuffle."""
    key_col = unique_column_name(docs, "row_key")
    deduplicated = docs.withColumn(key_col, row_key()).dropDuplicates([key_col])
    return deduplicated.join(
        keys.select(F.col("row_key").alias(key_col)), key_col, "left_semi"
    ).drop(key_col)


def materialize_join_side(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for a join on non-skewed keys, adding a broadcast hint if it is small enough."""
    table = write_scratch_table(df)
    return F.broadcast(table) if is_broadcastable(table) else table


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in an array function's lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
