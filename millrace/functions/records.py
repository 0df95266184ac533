"""Helpers for displaying and comparing log record fields."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_hex() -> Column:
    """Format the message key as uppercase hex, since keys may be binary."""
    return F.expr("hex(msg_key) AS key_hex")


def payload_sha256() -> Column:
    """Return the SHA-256 digest that identifies the payload in reports."""
    return F.expr("sha2(payload, 256) AS payload_sha256")


def payload_bytes() -> Column:
    """Return the payload size in bytes. A tombstone (null payload) has size 0."""
    return F.expr("bigint(coalesce(octet_length(payload), 0)) AS payload_bytes")


def total_bytes(df: DataFrame) -> int | None:
    """Return the sum of ``payload_bytes``, or None if the DataFrame is empty."""
    return df.selectExpr("sum(payload_bytes)").first()[0]


def source_key() -> Column:
    """Build the ``route:client:topic:partition`` label. For display only, since its parts may contain colons."""
    return F.expr("concat_ws(':', route, client_id, topic, partition_id) AS source_key")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only; ``lower`` would also convert characters such as the Kelvin sign."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
