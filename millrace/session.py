"""Spark session settings and the shared directory for intermediate data."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from millrace.filesystem import Folder
from millrace.sinks.tables import write_table

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A batch runs more distinct stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Names of the scratch tables that the current ``run_stages`` call has created and not yet deleted.
_stage_tables: ContextVar[list[str]] = ContextVar("stage_tables")


def build_session(
    app_name: str = "millrace",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also run on any other session."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, which serves as the cluster's target parallelism."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not configured_dir and not context.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        context.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="millrace-"))
    return configured_dir or context.getCheckpointDir()


def _generate_unique_name() -> str:
    return f"millrace-{uuid.uuid4().hex}"


def resolve_output_location(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return (
        output_dir or f"{get_shared_dir(spark).rstrip('/')}/{_generate_unique_name()}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so that the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def write_scratch_table(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table. Use in loops: a checkpoint keeps a size estimate that each join multiplies."""
    name = _generate_unique_name()
    table = write_table(rows, f"{get_shared_dir(rows.sparkSession).rstrip('/')}/{name}")
    _stage_tables.get([]).append(name)
    return table


def run_stages(
    rows: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Run the stages in order, writing each result to a scratch table that the next stage reads.

    After each result is written, the earlier scratch tables created by this call are deleted. The shared directory
    therefore holds only one stage's input, intermediate data and output at a time, regardless of the stage count.
    """
    shared_dir = Folder(rows.sparkSession, get_shared_dir(rows.sparkSession))
    scratch_tables = []
    token = _stage_tables.set(scratch_tables)
    try:
        for stage in stages:
            rows = write_scratch_table(stage(rows))
            while len(scratch_tables) > 1:
                shared_dir.remove_own(scratch_tables.pop(0))
    finally:
        _stage_tables.reset(token)
    return rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
