"""Fault injection for recovery drills: fail a stream between two steps of a batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from millrace.sinks.store import StepListener


class SimulatedCrash(Exception):
    """Raised to abort a stream mid-batch, leaving the same on-disk state as a real crash."""


def run_until_crash(
    crash_step: str,
    start_query: Callable[[StepListener], StreamingQuery],
    *,
    skip: int = 0,
) -> bool:
    """Start a stream and inject a failure at ``crash_step``, ignoring its first ``skip`` occurrences.

    Return whether the failure was triggered, since the stream may run out of input first.
    """
    occurrences = 0

    def on_step(current_step: str) -> None:
        nonlocal occurrences
        occurrences += current_step == crash_step
        if occurrences > skip:
            raise SimulatedCrash(f"recovery drill: stopping at step {crash_step!r}")

    try:
        start_query(on_step).awaitTermination()
    except StreamingQueryException:
        if occurrences <= skip:
            raise
    return occurrences > skip
