"""The log interface used by the reader and the archive job, and its Parquet-backed implementation."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.log import get_partition_ranges
from millrace.sources.tables import Pace, read_table, stream_table


class Log(Protocol):
    """A message log. ``expires`` indicates whether messages can expire while the log is being read."""

    expires: bool

    def ranges(self) -> DataFrame:
        """Return ``earliest_offset`` and ``log_end`` for each partition."""

    def stream(
        self,
        pace: Pace,
        start_offsets: DataFrame | None = None,
        *,
        fail_on_loss: bool = True,
    ) -> DataFrame:
        """Return a stream with the ``message_log`` schema. It may begin before each partition's ``start_offset``.

        If messages expire before they are read, the stream fails when ``fail_on_loss`` is set and otherwise skips them.
        """


class TableLog:
    """An append-only log backed by the ``message_log`` table in a data directory."""

    expires = False

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def ranges(self) -> DataFrame:
        return get_partition_ranges(
            read_table(self._spark, self._data_dir, "message_log")
        )

    def stream(
        self,
        pace: Pace,
        start_offsets: DataFrame | None = None,
        *,
        fail_on_loss: bool = True,
    ) -> DataFrame:
        return stream_table(self._spark, self._data_dir, "message_log", pace)
