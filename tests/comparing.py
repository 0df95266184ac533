"""Helpers for comparing a job's output with the result of its reference SQL query."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from millrace.jobs.sql import QUERIES, resolve_ctes
from millrace.model import SCHEMAS


class ReferenceDatabase:
    """DuckDB database over a folder of Parquet tables. Each shared CTE is materialized once, on first use."""

    def __init__(self, data_dir: str):
        self._db = duckdb.connect()
        self._db.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                self._db.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)

    def run(self, sql: str) -> pa.Table:
        return pa.table(self._db.sql(sql))

    def query(self, sql: str) -> pa.Table:
        for name, definition in resolve_ctes(sql).items():
            self._db.execute(f"CREATE TABLE IF NOT EXISTS {name} AS {definition}")
        return self.run(sql)

    def expected(self, job: str) -> pa.Table:
        return self.query(QUERIES[job])


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    sort_keys = [
        (field.name, "ascending")
        for field in table.schema
        if not pa.types.is_floating(field.type)
    ]
    return list(
        zip(*(column.to_pylist() for column in table.sort_by(sort_keys).columns))
    )


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, including duplicates and ignoring row order."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert actual.num_rows == expected.num_rows
