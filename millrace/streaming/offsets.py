"""Streaming offset tracking: commit received offsets, monitor consumer lag, and flag unconfirmed entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import MINUTE, interval_no
from millrace.model import BROKER_COLUMNS, MESSAGE_ID_COLUMNS, PARTITION_KEY, READER_KEY
from millrace.operators.fetches import get_max_fetch_offsets
from millrace.operators.ledger import IS_OFFSET_KIND, match_confirmations
from millrace.operators.log import union_streams
from millrace.plans.lookup import broadcast_if_small
from millrace.plans.pruning import build_pruning_filter
from millrace.session import cached
from millrace.sinks.ledger import Ledger
from millrace.sinks.store import Store, Table, merge_by
from millrace.sources.tables import LIVE, Pace
from millrace.streaming.runner import Checkpoint, for_each_new_batch

TIMEOUT_SECONDS = 10 * MINUTE

_ENTRY_COLUMNS = ["entry_id", *READER_KEY, "msg_offset", "committed_at"]
_ENTRY_FIELDS = "entry_id bigint, client_id string, topic string, partition_id bigint, msg_offset bigint, committed_at timestamp"

LAG = Table(
    "lag",
    "client_id string, topic string, n_partitions bigint, n_caught_up bigint, total_lag bigint, max_lag bigint, "
    "worst_partition bigint",
)
ENTRIES = Table("entries", f"{_ENTRY_FIELDS}, kind string", order=("committed_at",))
CONFIRMATIONS = Table(
    "confirmations",
    f"{_ENTRY_FIELDS}, confirmed_at timestamp",
    merge_by(_ENTRY_COLUMNS, confirmed_at="min"),
)


def commit_received(
    fetches: DataFrame, ledger: Ledger, trigger: Pace = LIVE
) -> StreamingQuery:
    """Commit the highest offset of each reader's latest non-empty fetch as its received offset.

    The streaming state holds only that fetch per reader, so a late-arriving fetch cannot overwrite a newer one.
    """
    latest_fetch = F.max_by(F.struct("msg_offset", *BROKER_COLUMNS), "fetch_id").alias(
        "last"
    )
    offsets = (
        get_max_fetch_offsets(fetches)
        .groupBy(READER_KEY)
        .agg(latest_fetch)
        .selectExpr(*READER_KEY, "'received' AS kind", "last.*")
    )
    return Checkpoint.beside(ledger.store).start(
        offsets, trigger, ledger.record_changes, "update"
    )


def _compute_topic_lag(positions: DataFrame) -> DataFrame:
    """Compute lag per client and topic from one row per reader, plus one with a null ``client_id`` per log partition."""
    window_sql = f"OVER (PARTITION BY {', '.join(PARTITION_KEY)})"
    return (
        positions.selectExpr(
            *READER_KEY,
            "processed",
            f"max(first) {window_sql} AS first",
            f"max(last) {window_sql} AS last",
        )
        .filter("client_id IS NOT NULL AND last IS NOT NULL")
        .selectExpr(
            *READER_KEY, "greatest(last - coalesce(processed, first - 1), 0) AS lag"
        )
        .groupBy("client_id", "topic")
        .agg(
            F.expr("count(*) AS n_partitions"),
            F.expr("count_if(lag = 0) AS n_caught_up"),
            F.expr("sum(lag) AS total_lag"),
            F.expr("max(lag) AS max_lag"),
            F.expr("min(struct(-lag, partition_id)).partition_id AS worst_partition"),
        )
    )


def track_lag(
    log: DataFrame, ledger: DataFrame, store: Store, trigger: Pace = LIVE
) -> StreamingQuery:
    """Update ``LAG`` whenever either stream advances. The state holds one row per partition and one per reader."""

    def update_lag(positions: DataFrame, label: str) -> None:
        store.commit(label, replace={LAG: _compute_topic_lag(positions)})

    processed_offsets = ledger.selectExpr(
        *READER_KEY, "if(kind = 'processed', msg_offset, NULL) AS processed"
    )
    agg_exprs = [
        "min(msg_offset) AS first",
        "max(msg_offset) AS last",
        "max(processed) AS processed",
    ]
    state = (
        union_streams(log.select(MESSAGE_ID_COLUMNS), processed_offsets)
        .groupBy(READER_KEY)
        .agg(*map(F.expr, agg_exprs))
    )
    return for_each_new_batch(state, store, trigger, update_lag, "complete")


def track_confirmations(
    ledger: DataFrame,
    store: Store,
    trigger: Pace = LIVE,
    timeout_seconds: int = TIMEOUT_SECONDS,
) -> StreamingQuery:
    """Record in ``CONFIRMATIONS`` when each received entry was first confirmed by a processed entry within the timeout.

    A stream-stream join would require a watermark and would produce every pair of entries within the timeout window.
    Instead, each batch is combined with the stored entries within one timeout of it before matching.
    """

    def union_nearby_entries(batch_df: DataFrame) -> DataFrame:
        if not store.parts(ENTRIES):
            return batch_df
        slot = interval_no("committed_at", timeout_seconds)
        affected_slots = batch_df.select(
            *READER_KEY, F.explode(F.sequence(slot - 1, slot + 1)).alias("slot")
        ).distinct()
        slot_bounds = affected_slots.selectExpr(
            "slot", "explode(array(slot, slot + 1)) AS edge"
        )
        time_bounds = slot_bounds.selectExpr(
            "slot", f"timestamp_seconds(edge * {timeout_seconds:d}) AS moment"
        )
        stored_df = store.read(ENTRIES).filter(
            build_pruning_filter(time_bounds, ["slot"], moment="committed_at")
        )
        stored_df = stored_df.withColumn("slot", slot)
        return batch_df.unionByName(
            stored_df.join(
                broadcast_if_small(affected_slots), affected_slots.columns, "left_semi"
            ).drop("slot")
        )

    def commit_confirmations(batch_df: DataFrame, label: str) -> None:
        with cached(union_nearby_entries(batch_df).distinct()) as entries:
            store.commit(
                label,
                add={
                    ENTRIES: batch_df,
                    CONFIRMATIONS: match_confirmations(entries, timeout_seconds),
                },
            )

    return for_each_new_batch(
        ledger.filter(IS_OFFSET_KIND).select(*_ENTRY_COLUMNS, "kind"),
        store,
        trigger,
        commit_confirmations,
    )
