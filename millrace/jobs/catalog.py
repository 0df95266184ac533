"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from millrace.jobs import (
    archive,
    backfills,
    drills,
    envelopes,
    fetches,
    health,
    ingest,
    log,
    offsets,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        ingest,
        backfills,
        streams,
        log,
        fetches,
        envelopes,
        offsets,
        archive,
        health,
        drills,
    )
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}
