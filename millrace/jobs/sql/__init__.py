"""DuckDB reference queries that compute each job's expected output from the input tables, with default parameters.

The queries favor readability over scalability and share no code with the jobs. The tests compare their results
with the job output. Shared CTEs, such as ``routed``, are in the ``terms`` directory.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def _read_sql_files(directory: Path) -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(directory.glob("*.sql"))
    }


QUERIES = _read_sql_files(_SQL_DIR)
CTES = _read_sql_files(_SQL_DIR / "terms")


def resolve_ctes(query: str) -> dict[str, str]:
    """Return the shared CTEs that ``query`` uses, directly or transitively, in dependency order."""
    dependencies: dict[str, str] = {}
    for name in re.findall(r"(?:FROM|JOIN) (\w+)", query):
        if name in CTES:
            dependencies |= {**resolve_ctes(CTES[name]), name: CTES[name]}
    return dependencies


def with_ctes(query: str) -> str:
    """Return ``query`` as a standalone statement with its required CTEs prepended."""
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in resolve_ctes(query).items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{query})" if definitions else query
