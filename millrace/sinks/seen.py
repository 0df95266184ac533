"""Deduplication state: tracks the rows a store has committed, so a duplicate counts once however late it arrives.

``dropDuplicates`` without a watermark would keep one state entry per message indefinitely, shuffle all duplicates
of a row to one task, and lose its state with the checkpoint. This module stores one bit per message, in the same
commit as that message's output, and run-length encodes full bitmap words. State therefore grows with the number
of gaps rather than the number of messages, and a batch reads only the state that overlaps its own offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.plans.lookup import materialize_if_small
from millrace.plans.offset_sets import bit_mask_sql, build_offset_bitmap, word_of
from millrace.plans.pruning import build_pruning_filter
from millrace.sinks.store import Store, Table

# Runs never cross a block of 2^14 words (about a million offsets), which bounds each window partition in a merge.
BLOCK_BITS = 14
# Runs and a batch's words are binned into cells of 2^6 words, which turns the range join into an equi-join.
CELL_BITS = 6

ANY_OWNER = ""


class SeenSet:
    """The processed values of the integer column ``id_column``, per key. Keyword arguments map keys to SQL types.

    Several owners can share one set, so that a single lookup serves all of them.
    """

    def __init__(self, name: str, id_column: str, **keys: str):
        self._number = id_column
        self._keys = list(keys)
        fields = [
            *map(" ".join, keys.items()),
            "owner string",
            "word bigint",
            "last_word bigint",
            "bits bigint",
        ]
        self.table = Table(name, ", ".join(fields), self._runs, order=(*keys, "word"))

    def marks(self, df: DataFrame, owner: Column | str = ANY_OWNER) -> DataFrame:
        """Return the bitmap rows to add to ``table`` to mark ``df`` as processed by ``owner``."""
        word = word_of(self._number)
        bit = bit_mask_sql(self._number)
        owner_df = df.select(*self._keys, self._number, F.lit(owner).alias("owner"))
        return owner_df.selectExpr(
            *self._keys,
            "owner",
            f"{word} AS word",
            f"{word} AS last_word",
            f"{bit} AS bits",
        )

    def with_flags(
        self, store: Store, df: DataFrame, probe: DataFrame | None = None, **owners: str
    ) -> DataFrame:
        """Add a boolean column per keyword argument, true if that owner has already processed the row.

        Duplicates are detected on the bitmap words alone. There are usually few, in which case ``df`` is not
        shuffled. If ``df`` is expensive to recompute, pass a cheaper ``probe`` with the same keys and IDs.
        """
        duplicates = (
            self._repeats(store, df if probe is None else probe, owners)
            if store.parts(self.table)
            else None
        )
        if duplicates is None:
            return df.withColumns(dict.fromkeys(owners, F.lit(False)))
        flags = [
            f"(coalesce({flag}, 0L) & {bit_mask_sql(self._number)}) <> 0 AS {flag}"
            for flag in owners
        ]
        joined = df.withColumn("word", F.expr(word_of(self._number))).join(
            duplicates, [*self._keys, "word"], "left"
        )
        return joined.selectExpr(*df.columns, *flags)

    def unseen(
        self,
        store: Store,
        df: DataFrame,
        owner: str = ANY_OWNER,
        probe: DataFrame | None = None,
    ) -> DataFrame:
        """Return the rows of ``df`` that ``owner`` has not processed yet."""
        if not store.parts(self.table):
            return df
        return (
            self.with_flags(store, df, probe, is_seen=owner)
            .filter("NOT is_seen")
            .drop("is_seen")
        )

    def nearby(self, store: Store, df: DataFrame) -> DataFrame:
        """Return the stored state, pruned to the ranges needed to look up ``df``."""
        words = df.selectExpr(*self._keys, f"{word_of(self._number)} AS word")
        groups = [*self._keys, F.shiftright("word", BLOCK_BITS)]
        predicate = build_pruning_filter(
            words,
            groups,
            **{key: key for key in self._keys},
            word=("word", "last_word"),
        )
        return store.read_unmerged(self.table).filter(predicate)

    def _repeats(
        self, store: Store, df: DataFrame, owners: dict[str, str]
    ) -> DataFrame | None:
        """Return each owner's stored bits for the words where ``df`` has already-processed rows, or None if none do."""
        cells = f"explode(sequence(shiftright(word, {CELL_BITS}), shiftright(last_word, {CELL_BITS}))) AS cell"
        stored = self.nearby(store, df).filter(F.col("owner").isin(*owners.values()))
        runs = stored.selectExpr(
            *self._keys,
            "owner",
            "word AS first_word",
            "last_word",
            "bits AS taken",
            cells,
        )
        seen_bits = [
            F.bit_or(F.when(F.col("owner") == owner, F.col("taken"))).alias(f)
            for f, owner in owners.items()
        ]
        duplicates = (
            build_offset_bitmap(df, self._keys, self._number)
            .withColumn("cell", F.shiftright("word", CELL_BITS))
            .join(runs, [*self._keys, "cell"])
            .filter("word BETWEEN first_word AND last_word AND (bits & taken) <> 0")
            .groupBy(*self._keys, "word")
            .agg(*seen_bits)
        )
        materialized = materialize_if_small(duplicates)
        if materialized is duplicates:
            return duplicates
        return None if materialized.isEmpty() else F.broadcast(materialized)

    def _runs(self, bitmaps: DataFrame) -> DataFrame:
        """Merge bitmap rows into one row per partial word and one per run of full words."""
        keys = [*self._keys, "owner", "stretch"]
        window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY word ROWS BETWEEN UNBOUNDED PRECEDING AND"
        prev_run_end = (
            f"max(if(bits = -1, last_word, NULL)) OVER ({window_prefix} 1 PRECEDING)"
        )
        agg_exprs = [
            F.expr("max(last_word) AS last_word"),
            F.expr("bit_or(bits) AS bits"),
        ]
        return (
            bitmaps.withColumn("stretch", F.shiftright("word", BLOCK_BITS))
            .groupBy(*keys, "word")
            .agg(*agg_exprs)
            .withColumn("joins_run", F.expr(f"word <= {prev_run_end} + int(bits = -1)"))
            .withColumn(
                "word",
                F.expr(
                    f"max(if(joins_run, NULL, word)) OVER ({window_prefix} CURRENT ROW)"
                ),
            )
            .groupBy(*keys, "word")
            .agg(*agg_exprs)
            .drop("stretch")
        )


SEEN_MESSAGES = SeenSet(
    "seen_messages", "msg_offset", topic="string", partition_id="bigint"
)
SEEN_FETCHES = SeenSet("seen_fetches", "fetch_id")

# Owners of the messages in an archive's directories and in its rejects, regardless of which job wrote them.
ARCHIVED, REJECTED = "archived", "rejected"
