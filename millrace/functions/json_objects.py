"""Strict JSON object parsing in the JVM. Unlike ``from_json``, this distinguishes ``1``, ``1.0`` and ``"1"``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_json_fields(
    df: DataFrame, json_col: str, output_col: str = "fields"
) -> DataFrame:
    """Add the top-level fields of ``json_col`` as a map of variants; null unless it is exactly one JSON object.

    Enables duplicate keys in the session config; the last value of a key is used. Spark's parser ignores
    anything after the first value, so the input is wrapped in an array with its own hash as a sentinel.
    The hash is the second element only if the value has no trailing content.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = F.expr(
        f"try_parse_json('[' || {json_col} || ',' || xxhash64({json_col}) || ']')"
    )
    fields = F.expr(
        f"CASE WHEN try_variant_get(_sealed, '$[1]', 'bigint') = xxhash64({json_col}) "
        "THEN try_variant_get(_sealed, '$[0]', 'map<string, variant>') END"
    )
    return (
        df.withColumn("_sealed", wrapped).withColumn(output_col, fields).drop("_sealed")
    )


def json_type(value: str) -> Column:
    """Return a variant's JSON type: ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``."""
    return F.expr(
        f"""CASE substring_index(coalesce(schema_of_variant({value}), 'VOID'), '<', 1)
            WHEN 'STRING' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'VOID' THEN 'null' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END"""
    )


def json_string(value: str) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return F.expr(
        f"CASE WHEN schema_of_variant({value}) = 'STRING' THEN string({value}) END"
    )


def json_integer(value: str, sql_type: str = "bigint") -> Column:
    """Cast a JSON integer (no fraction or exponent) to ``sql_type``; null for other variants or on overflow."""
    return F.expr(
        f"CASE WHEN schema_of_variant({value}) = 'BIGINT' THEN try_cast({value} AS {sql_type}) END"
    )
