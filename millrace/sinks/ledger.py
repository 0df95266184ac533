"""Persistent offset ledger, stored in the schema that the ledger operators expect."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.model import BROKER_COLUMNS, READER_KEY, SCHEMAS
from millrace.operators.commits import should_advance_sql
from millrace.operators.ledger import (
    SEQUENCE_KEYS,
    compact_entries,
    current_entries,
    get_processed_offsets,
)
from millrace.plans.lookup import materialize_if_small
from millrace.sinks.store import Store, Table, generate_commit_label

# Each write assigns interleaved IDs across this many hash buckets, to avoid numbering all rows in one task.
ID_LANES = 64
IDS_PER_WRITE = 1 << 32

CURRENT = Table("current", SCHEMAS["offset_ledger"], current_entries)
HISTORY = Table("history", SCHEMAS["offset_ledger"])


def generate_ids_after(last_id: int, keys: Sequence[str]) -> Column:
    """Generate a unique ID for each row, at most ``IDS_PER_WRITE`` above ``last_id``."""
    keys_sql = ", ".join(keys)
    bucket = f"pmod(xxhash64({keys_sql}), {ID_LANES})"
    return F.expr(
        f"{last_id}L + {bucket} + {ID_LANES}L * row_number() OVER (PARTITION BY {bucket} ORDER BY {keys_sql})"
    )


class Ledger:
    """Stores one row per current offset and, with ``keep_history``, a history table that writes never need to read."""

    def __init__(self, spark: SparkSession, root: str, *, keep_history: bool = True):
        self.store = Store(spark, root)
        self._tables = [CURRENT, HISTORY] if keep_history else [CURRENT]
        self._last_id: int | None = None

    def current(self) -> DataFrame:
        """Return the current entry for each client, kind and partition."""
        return self.store.read(CURRENT)

    def entries(self) -> DataFrame:
        """Return all retained entries."""
        return self.store.read(self._tables[-1])

    def is_new(self) -> bool:
        return not self.store.parts(CURRENT)

    def adopt(self, entries: DataFrame) -> None:
        """Initialize from another ledger's current offsets. Does nothing if this ledger is already in use."""
        if self.is_new():
            self.replace(
                current_entries(entries) if HISTORY in self._tables else entries
            )

    def record(self, label: str, offsets: DataFrame) -> None:
        """Write offsets, at most one per client, kind and partition, unless ``label`` is already committed.

        Rows are assigned new entry IDs. If the ``committed_at`` column is missing, it defaults to the current time.
        """
        if "committed_at" not in offsets.columns:
            offsets = offsets.withColumn(
                "committed_at", F.lit(datetime.now().astimezone())
            )
        if self._last_id is None:
            self._last_id = (
                0
                if self.is_new()
                else self.current().selectExpr("nvl(max(entry_id), 0)").first()[0]
            )
        new_entries = offsets.withColumn(
            "entry_id", generate_ids_after(self._last_id, SEQUENCE_KEYS)
        )
        self.store.commit(label, add=dict.fromkeys(self._tables, new_entries))
        self._last_id += IDS_PER_WRITE

    def record_changes(self, offsets: DataFrame, label: str | None = None) -> None:
        """Call ``record`` unless ``offsets`` is empty, generating a label if none is given."""
        materialized = materialize_if_small(offsets)
        if not materialized.isEmpty():
            self.record(
                label or generate_commit_label("offsets"),
                offsets if materialized is offsets else materialized.coalesce(1),
            )

    def advance(self, candidates: DataFrame, *, store_zero: bool = False) -> None:
        """Record candidates above the stored offset as processed. Skip the write if none qualify."""
        self.record_changes(
            candidates.join(
                get_processed_offsets(self.current()).hint("merge"), READER_KEY, "left"
            )
            .filter(
                should_advance_sql(
                    "msg_offset", "processed_offset", store_zero=store_zero
                )
            )
            .selectExpr(
                *READER_KEY, "'processed' AS kind", "msg_offset", *BROKER_COLUMNS
            )
        )

    def replace(self, entries: DataFrame) -> None:
        """Atomically overwrite the ledger with ``entries``. Readers see the previous version until the commit."""
        self.store.commit(
            generate_commit_label("rewrite"),
            replace=dict.fromkeys(self._tables, entries),
        )
        self._last_id = None

    def compact(self, cutoff: str | datetime) -> None:
        """Drop entries older than ``cutoff``, except those that hold a current offset."""
        self.replace(compact_entries(self.entries(), cutoff))
