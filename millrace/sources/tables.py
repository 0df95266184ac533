"""Batch and streaming readers for the input tables, always with an explicit schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from millrace.filesystem import Folder
from millrace.model import BATCH_SECONDS, SCHEMAS
from millrace.session import get_shuffle_partitions

BATCH_BYTES_PER_TASK = 128 << 20


@dataclass(frozen=True)
class Pace:
    """The trigger interval and rate limits for a stream's micro-batches.

    A batch starts every ``interval_seconds``; with None, batches run back to back and the stream stops once it
    has read the data available at startup. A batch reads at most ``max_files`` or, if unset, ``max_bytes`` of new
    input, by default 128 MB per shuffle partition. Remaining input is deferred to the next batch.
    """

    interval_seconds: float | None = BATCH_SECONDS
    max_files: int | None = None
    max_bytes: int | None = None

    def trigger(self) -> dict[str, bool | str]:
        """Return the keyword arguments for ``DataStreamWriter.trigger``."""
        if self.interval_seconds is None:
            return {"availableNow": True}
        return {"processingTime": f"{self.interval_seconds} seconds"}


LIVE = Pace()
CATCH_UP = Pace(interval_seconds=None)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, trigger: Pace = LIVE
) -> DataFrame:
    """Stream the existing and newly arriving files of the table at ``<data_dir>/<name>.parquet``."""
    if not Folder(spark, data_dir).exists(f"{name}.parquet"):
        raise FileNotFoundError(f"there is no table {name}.parquet in {data_dir}")
    reader = spark.readStream.schema(SCHEMAS[name])
    if trigger.max_files:
        reader = reader.option("maxFilesPerTrigger", trigger.max_files)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            trigger.max_bytes or BATCH_BYTES_PER_TASK * get_shuffle_partitions(spark),
        )
    # The file source rejects the path of a single file, but accepts a glob that matches one.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
