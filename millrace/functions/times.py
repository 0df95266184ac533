"""Time buckets and labels, always in UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3_600
DAY = 86_400
UNKNOWN = "unknown"


def to_utc(timestamp: str | datetime) -> datetime:
    """Convert an ISO string or datetime to a timezone-aware datetime. Naive values are assumed to be UTC."""
    parsed = (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def hour_number(timestamp: str | datetime) -> int:
    """Return ``timestamp`` as whole hours since the epoch, matching ``interval_no(..., HOUR)``."""
    return int(to_utc(timestamp).timestamp() // HOUR)


def _floor_micros(ts: str, seconds: int) -> str:
    return f"(unix_micros({ts}) - pmod(unix_micros({ts}), {seconds * 1_000_000}L))"


def _interval_no(ts: str, seconds: int) -> str:
    return f"({_floor_micros(ts, seconds)} div {seconds * 1_000_000}L)"


def _date(ts: str) -> str:
    return f"string(date_from_unix_date(int({_interval_no(ts, DAY)})))"


def interval_no(ts: str, seconds: int) -> Column:
    """Return the index, counted from the epoch, of the interval of length ``seconds`` containing column ``ts``."""
    return F.expr(_interval_no(ts, seconds))


def interval_start(ts: str, seconds: int) -> Column:
    """Floor column ``ts`` to the start of its epoch-aligned interval."""
    return F.expr(f"timestamp_micros({_floor_micros(ts, seconds)})")


def hour_start(hour_no: str) -> Column:
    """Convert an epoch hour number to its start timestamp."""
    return F.expr(f"timestamp_seconds({hour_no} * {HOUR}L)")


def explode_hours(first_hour_no: int, n_hours: int) -> Column:
    """Generate one row for each of ``n_hours`` consecutive hour numbers."""
    return F.expr(
        f"explode(sequence({first_hour_no}L, {first_hour_no + n_hours - 1}L, 1L))"
    )


def day_label(ts: str = "ts") -> Column:
    """Format ``ts`` as ``yyyy-MM-dd``, or ``unknown`` if it is null."""
    return F.expr(f"coalesce({_date(ts)}, '{UNKNOWN}')").alias("day_label")


def hour_label(ts: str = "ts") -> Column:
    """Format ``ts`` as ``yyyy/MM/dd/HH`` for archive paths, or ``unknown`` if it is null."""
    hour = f"lpad(string(pmod({_interval_no(ts, HOUR)}, 24)), 2, '0')"
    return F.expr(
        f"coalesce(replace({_date(ts)}, '-', '/') || '/' || {hour}, '{UNKNOWN}')"
    ).alias("hour_label")
