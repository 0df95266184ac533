"""Helpers for building small test tables from Python rows and collecting results."""

from __future__ import annotations

import os
import time
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.functions.archive_paths import Layout
from millrace.model import SCHEMAS
from millrace.operators.archive import committed_envelopes
from millrace.sources.archive import list_files, read_rows
from tests import wire

MIDNIGHT = datetime(2025, 2, 28, tzinfo=timezone.utc)


def at(**since_midnight: float) -> datetime:
    return MIDNIGHT + timedelta(**since_midnight)


def message(offset: int, route: str = "view-event", **fields) -> tuple:
    """Build a log row with a single event whose text is the offset. ``fields`` overrides columns by name."""
    row = {
        "topic": "view-event",
        "partition_id": 0,
        "msg_offset": offset,
        "msg_key": None,
        "payload": wire.envelope(route, [("open", str(offset))]),
        "ts": MIDNIGHT,
        "broker_host": "broker.invalid",
        "broker_port": 9092,
    }
    return tuple({**row, **fields}.values())


def _to_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame. ``schema`` is a table name or a DDL string. Missing trailing columns are null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def add_file(data_dir: Path, table: str, rows: Iterable[tuple]) -> None:
    """Append a Parquet file to a table, setting its mtime so streams read files in the order they were added."""
    folder = data_dir / f"{table}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    file_index = len(list(folder.iterdir()))
    path = folder / f"{file_index:03d}.parquet"
    pq.write_table(_to_arrow_table(table, rows), path)
    os.utime(path, (time.time(), time.time() - 1_000 + file_index))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows, or SQL expressions over them, as tuples in ascending order with nulls first."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_offsets(envelopes) -> list[int]:
    return [
        offset for (offset,) in collect_sorted_rows(envelopes, "int(events[0].msg)")
    ]


def read_offsets_by_markers(spark, location: str) -> list[int]:
    """Return the offsets visible to a reader that relies on marker files and ignores the manifest."""
    files = list_files(spark, location)
    rows = read_rows(spark, location)
    return collect_offsets(committed_envelopes(files, rows, Layout(undated=True)))


def list_files_under(folder: Path) -> set[Path]:
    """List a folder's files recursively, excluding streaming checkpoint files."""
    return {
        path
        for path in folder.rglob("*")
        if path.is_file() and "_checkpoint" not in path.parts
    }
