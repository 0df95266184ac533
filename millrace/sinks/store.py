"""Parquet tables with atomic multi-table commits.

A batch writes each of its outputs to a new directory, ``<root>/<table>/<page>/<commit>``, and then creates the
empty marker ``<root>/_commits/<page>/<commit>``. Readers see only directories whose commit has a marker. Nothing
is overwritten, so a job can safely stop at any point, and a replayed batch is not committed again. A page holds a
thousand commits, and opening a store lists only the last two pages.
"""

from __future__ import annotations

import re
import time
import uuid
from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.filesystem import Folder

COMMITS_PER_PAGE = 1_000
# <sequence number>.<label>.<random suffix>
COMMIT_NAME_PATTERN = r"[0-9]{10}\.[A-Za-z0-9_-]+\.[0-9a-f]{8}"

TINY_TABLE_BYTES = 256 << 10
SMALL_PART_BYTES = 16 << 20
MAX_SMALL_PARTS = 24
MAX_PARTS = 128
# How long a superseded directory is retained for queries that are still reading it.
GRACE_SECONDS = 3_600

_COMMITS_DIR = "_commits"
_WHOLE = ".whole"

# Called with the name of each commit step as it completes, for monitoring and recovery testing.
StepListener = Callable[[str], None]


def ignore_step(step: str) -> None:
    """No-op step listener."""


class ConcurrentWriteError(RuntimeError):
    """Another writer has committed to the store since this one opened it."""


@dataclass(frozen=True)
class Table:
    """A table in a store.

    Without ``merge``, added rows are appended. With it they are upserted: it reduces any mix of stored and
    new rows to one row per key, and must give the same result regardless of how earlier merges grouped them.
    Files are sorted by ``order`` to enable data skipping for filters on those columns.
    """

    name: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    order: tuple[str, ...] = ()

    def conform(self, df: DataFrame) -> DataFrame:
        """Select, order and cast the columns of ``df`` to match the table schema. Raise if one is missing."""
        target_schema = StructType.fromDDL(self.schema)
        return df.selectExpr(*target_schema.names).to(target_schema)


def merge_by(
    keys: Sequence[str], **aggregates: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a ``Table.merge`` function that aggregates each named column with ``sum``, ``min`` or ``max``."""
    agg_exprs = [
        f"{agg_func}({name}) AS {name}" for name, agg_func in aggregates.items()
    ]
    return lambda df: df.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def _get_paged_path(name: str) -> str:
    """Prefix ``name``, which starts with a commit number, with its page directory."""
    return f"{int(name.split('.')[0]) // COMMITS_PER_PAGE:010d}/{name}"


class Transaction:
    """The writes of one commit. They start immediately and run concurrently."""

    def __init__(self, store: Store, name: str, pool: ThreadPoolExecutor):
        self.name = name
        self.parts: dict[str, str] = {}
        self._store = store
        self._pool = pool
        self._writes: list[Future] = []

    def add(self, table: Table, df: DataFrame) -> None:
        """Append or upsert ``df``."""
        df = table.conform(df)
        if self._store.worth_rewriting(table):
            self.replace(table, self._store.read_unmerged(table).unionByName(df))
        else:
            self._write(table, df, self.name)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self._write(table, table.conform(df), self.name + _WHOLE)

    def wait(self) -> None:
        for future in self._writes:
            future.result()

    def _write(self, table: Table, df: DataFrame, part: str) -> None:
        self.parts[table.name] = f"{table.name}/{_get_paged_path(part)}"
        merged = table.merge(df) if table.merge else df
        writer = (
            merged.sortWithinPartitions(*table.order) if table.order else merged
        ).write
        write_parquet = inheritable_thread_target(df.sparkSession)(writer.parquet)
        self._writes.append(
            self._pool.submit(
                write_parquet, self._store.folder / self.parts[table.name]
            )
        )


class Store:
    """A snapshot of the tables under one root as of opening, plus this instance's own later commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self._pages = self.folder.children(_COMMITS_DIR)
        names = [
            name
            for page in self._pages[-2:]
            for name in self.folder.children(f"{_COMMITS_DIR}/{page}")
        ]
        self._next_number = int(names[-1].split(".")[0]) + 1 if names else 0
        self._n_at_opening = self._next_number
        self._labels = deque(
            (name.split(".")[1] for name in names if name.count(".") == 2),
            2 * COMMITS_PER_PAGE,
        )
        self._live: dict[str, list[str]] = {}
        self._sizes: dict[str, int] = {}
        self._written_here: set[str] = set()
        self._superseded: list[tuple[float, str]] = []

    def has(self, label: str) -> bool:
        """Return whether a recent commit has ``label``. The lookback covers at least one page of commits."""
        return label in self._labels

    def is_committed(self, name: str) -> bool:
        return bool(re.fullmatch(COMMIT_NAME_PATTERN, name)) and self.folder.exists(
            f"{_COMMITS_DIR}/{_get_paged_path(name)}"
        )

    def parts(self, table: Table) -> list[str]:
        """Return the directories that make up a table: its latest full snapshot and the deltas added since."""
        return self._parts(table.name)

    def _parts(self, name: str) -> list[str]:
        if name not in self._live:
            self._live[name] = list(self._parts_from_last(name))[::-1]
        return self._live[name]

    def _parts_from_last(self, name: str) -> Iterator[str]:
        for page in reversed(self.folder.children(name) if self._pages else []):
            committed = set(self.folder.children(f"{_COMMITS_DIR}/{page}"))
            for part in reversed(self.folder.children(f"{name}/{page}")):
                if (
                    part.removesuffix(_WHOLE) in committed
                    and int(part.split(".")[0]) < self._n_at_opening
                ):
                    yield f"{name}/{page}/{part}"
                    if part.endswith(_WHOLE):
                        return

    def _part_sizes(self, table: Table) -> list[int]:
        parts = self.parts(table)
        self._sizes.update(
            {part: self.folder.size(part) for part in parts if part not in self._sizes}
        )
        return [self._sizes[part] for part in parts]

    def _read_parts(self, table: Table, parts: Sequence[str]) -> DataFrame:
        if not parts:
            return self.spark.range(0).limit(0).to(StructType.fromDDL(table.schema))
        return self.spark.read.schema(table.schema).parquet(
            *(self.folder / part for part in parts)
        )

    def read_unmerged(self, table: Table) -> DataFrame:
        """Read the stored rows without merging, so a key may have several. Empty if nothing was committed.

        A tiny keyed table is coalesced to one partition, so that merging a few more rows into it needs no shuffle.
        """
        df = self._read_parts(table, self.parts(table))
        return (
            df.coalesce(1)
            if table.merge and 0 < sum(self._part_sizes(table)) <= TINY_TABLE_BYTES
            else df
        )

    def written_by(self, commit: str, table: Table) -> DataFrame:
        """Read the directory that ``commit`` wrote for ``table``."""
        return self._read_parts(
            table, self.folder.glob(f"{table.name}/{_get_paged_path(commit)}*")
        )

    def read(self, table: Table) -> DataFrame:
        df = self.read_unmerged(table)
        return table.merge(df) if table.merge and len(self.parts(table)) > 1 else df

    def worth_rewriting(self, table: Table) -> bool:
        """Return whether the next write should compact the table instead of adding a delta directory.

        A small keyed table is compacted on every write. A large one waits until its deltas outgrow its base, so
        the cost of a batch scales with the batch size rather than the table size. An append-only table is
        compacted only once it has accumulated many small directories.
        """
        parts = self.parts(table)
        if not parts or (table.merge is None and len(parts) < MAX_SMALL_PARTS):
            return False
        base_size, *delta_sizes = self._part_sizes(table)
        if table.merge is None:
            return base_size + sum(delta_sizes) <= len(parts) * SMALL_PART_BYTES
        return (
            base_size <= max(sum(delta_sizes), SMALL_PART_BYTES)
            or len(parts) >= MAX_PARTS
        )

    @contextmanager
    def transaction(self, label: str) -> Iterator[Transaction]:
        """Atomically commit the block's writes under ``label``. Nothing is committed if the block fails."""
        if not re.fullmatch(r"[A-Za-z0-9_-]+", label):
            raise ValueError(
                f"a commit label has only letters, digits, '-' and '_', got {label!r}"
            )
        if self.has(label):
            raise ValueError(f"{label!r} is already committed in {self.folder.root}")
        commit_number = f"{self._next_number:010d}"
        with ThreadPoolExecutor() as pool:
            transaction = Transaction(
                self, f"{commit_number}.{label}.{uuid.uuid4().hex[:8]}", pool
            )
            yield transaction
            transaction.wait()
        previous_parts = {table: self._parts(table) for table in transaction.parts}
        # Optimistic concurrency: claiming the commit number first rejects a writer that missed another's commit.
        if not self.folder.touch(f"{_COMMITS_DIR}/{_get_paged_path(commit_number)}"):
            raise ConcurrentWriteError(
                f"another writer has committed to {self.folder.root}"
            )
        self.folder.touch(f"{_COMMITS_DIR}/{_get_paged_path(transaction.name)}")
        self._next_number += 1
        self._labels.append(label)
        for table, part in transaction.parts.items():
            self._written_here.add(part)
            if part.endswith(_WHOLE):
                self._supersede(previous_parts.pop(table))
            self._live[table] = [*previous_parts.get(table, []), part]

    def commit(
        self,
        label: str,
        add: Mapping[Table, DataFrame] | None = None,
        replace: Mapping[Table, DataFrame] | None = None,
    ) -> None:
        """Update several tables atomically. No-op if ``label`` is already committed."""
        if self.has(label):
            return
        with self.transaction(label) as transaction:
            for table, df in (add or {}).items():
                transaction.add(table, df)
            for table, df in (replace or {}).items():
                transaction.replace(table, df)

    def _supersede(self, parts: list[str]) -> None:
        """Expire superseded parts. Only those written by this instance are deleted, after a grace period."""
        now = time.monotonic()
        self._superseded += [
            (now, part) for part in parts if part in self._written_here
        ]
        self._written_here.difference_update(parts)
        for part in parts:
            self._sizes.pop(part, None)
        while self._superseded and now - self._superseded[0][0] >= GRACE_SECONDS:
            self.folder.remove_own(self._superseded.pop(0)[1])


def generate_commit_label(prefix: str) -> str:
    """Generate a commit label that is unique across runs."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"
