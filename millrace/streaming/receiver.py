"""Consumer that reads a client's subscription as a single record stream and resumes from its own offset documents.

The documents use the ``offset_docs`` schema, so those written by one run are enough to resume another.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.offset_nodes import node_path, offset_document
from millrace.functions.records import payload_bytes
from millrace.model import (
    BROKER_COLUMNS,
    PARTITION_KEY,
    READER_KEY,
    SCHEMAS,
    Subscription,
)
from millrace.operators.log import RECORD_COLUMNS
from millrace.operators.offset_docs import get_latest_versions, get_stored_positions
from millrace.operators.resume import build_start_offset_filter, with_start_offset
from millrace.operators.subscriptions import (
    explode_topics,
    select_partitions,
    find_invalid_settings,
    join_listed_readers,
)
from millrace.plans.lookup import (
    broadcast_if_small,
    materialize_if_small,
    coalesce_if_small,
)
from millrace.sinks.ledger import IDS_PER_WRITE, generate_ids_after
from millrace.sinks.seen import SeenSet
from millrace.sinks.store import Store, Table, generate_commit_label
from millrace.sources.logs import Log
from millrace.sources.tables import LIVE, Pace
from millrace.streaming.runner import Checkpoint, for_each_new_batch

logger = logging.getLogger(__name__)

# Start offset per reader. ``epoch`` counts the reader's offset resets, after which the same offsets may reappear.
STARTS = Table(
    "starts",
    "client_id string, topic string, partition_id bigint, start_offset bigint, epoch int",
)
RESETS = Table(
    "resets",
    "client_id string, topic string, partition_id bigint, reset_from bigint, reset_to bigint",
)
PROBLEMS = Table("problems", "client_id string, subject string, problem string")
RECORDS = Table("records", f"client_id string, {SCHEMAS['message_log']}")
# Offset documents, each with the reader and offset it represents.
RECEIVED_DOCS = Table(
    "received_docs",
    f"{SCHEMAS['offset_docs']}, client_id string, topic string, partition_id bigint, msg_offset bigint, epoch int",
    lambda docs: get_latest_versions(docs, READER_KEY),
)
DELIVERED_OFFSETS = SeenSet(
    "handed_on",
    "msg_offset",
    topic="string",
    partition_id="bigint",
    client_id="string",
    epoch="int",
)

# Callback for a batch of records. It may return rows for the store's tables, which are then committed exactly once.
RecordHandler = Callable[[DataFrame], Mapping[Table, DataFrame] | None]


def _subscription_to_df(subscription: Subscription, docs: DataFrame) -> DataFrame:
    return docs.sparkSession.createDataFrame([subscription], SCHEMAS["subscriptions"])


def documents(store: Store) -> DataFrame:
    """Return the received-offset documents that readers have written to ``store``, in the ``offset_docs`` schema."""
    return (
        store.read(RECEIVED_DOCS)
        .filter("node_path IS NOT NULL")
        .select("write_id", "node_path", "doc", "written_at")
    )


def keep_records(records: DataFrame) -> dict[Table, DataFrame]:
    """Default record handler, which appends the records to ``RECORDS``."""
    return {RECORDS: records}


class MultiClientConsumer:
    """Reads the log once for multiple clients and tracks each client's progress in ``store``.

    Each reader starts from its offset in ``docs``, unless the store already has a document for that node. ``resume``
    and ``on_out_of_range`` are the policies defined in ``operators.resume``. If log messages can expire,
    ``on_out_of_range`` is applied before every batch and each offset reset is recorded in ``RESETS``. Invalid settings
    and documents are recorded in ``PROBLEMS`` and do not stop any client.
    """

    def __init__(
        self,
        subscriptions: DataFrame,
        log: Log,
        docs: DataFrame,
        store: Store,
        *,
        resume: str = "rewind",
        on_out_of_range: str = "latest",
    ):
        self._subscriptions = subscriptions
        self._log = log
        self._store = store
        self._docs = docs.select("write_id", "node_path", "doc", "written_at")
        self._resume = resume
        self._on_out_of_range = on_out_of_range
        self._listed = broadcast_if_small(explode_topics(subscriptions))
        self._from_starts: Callable[[DataFrame], DataFrame] | None = None
        self._last_write_id = 0

    def start(
        self, trigger: Pace = LIVE, handler: RecordHandler = keep_records
    ) -> StreamingQuery:
        """Deliver each message once per client, writing offset documents after each batch for clients that received data.

        The checkpoint is keyed by the set of subscriptions, so a client added later reads the whole log while
        existing clients resume from their documents.
        """
        subscription_hash = F.expr(
            "hex(nvl(bit_xor(xxhash64(client_id, topic, partition_count)), 0))"
        )
        write_ids = self._docs.select("write_id").union(
            self._store.read_unmerged(RECEIVED_DOCS).select("write_id")
        )
        (self._last_write_id,) = write_ids.orderBy(F.desc("write_id")).first() or (0,)
        checkpoint = Checkpoint.beside(
            self._store, self._listed.coalesce(1).agg(subscription_hash).first()[0]
        )
        checkpoint.at_first_start(self._fix_starts)
        start_offsets = self._store.read(STARTS)
        self._from_starts = build_start_offset_filter(start_offsets, READER_KEY)
        stream = self._log.stream(
            trigger, start_offsets, fail_on_loss=self._on_out_of_range == "fail"
        )
        return for_each_new_batch(
            stream,
            self._store,
            trigger,
            lambda batch_df, label: self._hand_on(batch_df, label, handler),
            checkpoint=checkpoint,
        )

    def _positions(self) -> DataFrame:
        """Return each known reader's ``epoch`` and ``position`` (the next offset to read)."""
        start_offsets = self._store.read(STARTS).selectExpr(
            *READER_KEY, "epoch", "start_offset AS position"
        )
        next_offsets = self._store.read_unmerged(RECEIVED_DOCS).selectExpr(
            *READER_KEY, "epoch", "msg_offset + 1"
        )
        latest_position = F.expr("max(struct(epoch, position)) AS furthest")
        return (
            start_offsets.union(next_offsets)
            .groupBy(READER_KEY)
            .agg(latest_position)
            .select(*READER_KEY, "furthest.*")
        )

    def _fix_starts(self) -> None:
        """Initialize a new checkpoint's start offsets, capped at each reader's last known position.

        The offsets are persisted because one that was reset to the log end would otherwise move on every restart.
        """
        store, docs = self._store, self._docs
        if store.parts(RECEIVED_DOCS):
            docs = docs.join(documents(store), "node_path", "left_anti").unionByName(
                documents(store)
            )
        stored_positions = coalesce_if_small(
            get_stored_positions(self._subscriptions, docs, self._log.ranges())
        )
        invalid_docs = stored_positions.selectExpr(
            "client_id", "explode(unreadable)", "'holds no valid offset'"
        )
        start_offsets = with_start_offset(
            stored_positions, self._resume, self._on_out_of_range
        )
        if store.parts(STARTS):
            column_overrides = {
                "start_offset": F.least("start_offset", "position"),
                "epoch": F.expr("nvl(epoch, 0)"),
            }
            start_offsets = start_offsets.join(
                self._positions(), READER_KEY, "left"
            ).withColumns(column_overrides)
        else:
            start_offsets = start_offsets.withColumn("epoch", F.lit(0))
        problems = find_invalid_settings(self._subscriptions).union(invalid_docs)
        store.commit(
            generate_commit_label("start"),
            replace={STARTS: start_offsets, PROBLEMS: problems},
        )

    def _reset_strays(self) -> None:
        """Reset readers whose position is below or above the log's available offset range."""
        positions = self._positions().selectExpr(
            "*", "position - 1 AS processed_offset"
        )
        joined_df = positions.join(self._log.ranges(), PARTITION_KEY)
        resets = materialize_if_small(
            with_start_offset(joined_df, "next", self._on_out_of_range).filter(
                "status <> 'in_range'"
            )
        )
        if resets.isEmpty():
            return
        logger.warning(
            "The log no longer holds the positions of %d readers, which are reset",
            resets.count(),
        )
        unchanged_df = self._store.read(STARTS).join(resets, READER_KEY, "left_anti")
        self._store.commit(
            generate_commit_label("reset"),
            add={
                RESETS: resets.selectExpr(
                    *READER_KEY, "position AS reset_from", "start_offset AS reset_to"
                )
            },
            replace={
                STARTS: unchanged_df.unionByName(
                    resets.selectExpr(*READER_KEY, "start_offset", "epoch + 1 AS epoch")
                )
            },
        )
        self._from_starts = build_start_offset_filter(
            self._store.read(STARTS), READER_KEY
        )

    def _records(self, df: DataFrame) -> DataFrame:
        records = self._from_starts(join_listed_readers(df, self._listed))
        return records.withColumn("epoch", F.expr("nvl(epoch, 0)"))

    def _hand_on(self, batch_df: DataFrame, label: str, handler: RecordHandler) -> None:
        """Pass undelivered records to ``handler``, then atomically commit its output with the offset documents."""
        if self._log.expires:
            self._reset_strays()
        records = self._records(batch_df)
        updates = handler(
            DELIVERED_OFFSETS.unseen(
                self._store, self._records(batch_df.distinct()), probe=records
            ).select(RECORD_COLUMNS)
        )
        progress = {
            DELIVERED_OFFSETS.table: DELIVERED_OFFSETS.marks(records),
            RECEIVED_DOCS: self._new_documents(batch_df),
        }
        self._store.commit(label, add={**(updates or {}), **progress})
        self._last_write_id += IDS_PER_WRITE

    def _new_documents(self, batch_df: DataFrame) -> DataFrame:
        max_offsets = batch_df.groupBy(PARTITION_KEY).agg(
            F.max(F.struct("msg_offset", *BROKER_COLUMNS)).alias("last")
        )
        received_offsets = self._records(
            max_offsets.selectExpr(*PARTITION_KEY, "last.*", "'received' AS kind")
        )
        if self._store.parts(RECEIVED_DOCS):
            # Late-arriving rows must not move an offset backwards.
            received_offsets = received_offsets.join(
                self._positions(), [*READER_KEY, "epoch"], "left"
            )
            received_offsets = received_offsets.filter(
                "position IS NULL OR msg_offset >= position"
            )
        write_id = generate_ids_after(self._last_write_id, READER_KEY).alias("write_id")
        return received_offsets.select(
            "*", write_id, node_path(), offset_document(), F.now().alias("written_at")
        )


def consume(
    subscription: Subscription,
    log: Log,
    docs: DataFrame,
    store: Store,
    handler: RecordHandler,
    trigger: Pace = LIVE,
    **offset_policies: str,
) -> StreamingQuery:
    """Call ``handler`` with each batch of one client's records, and commit their offsets after it returns.

    To resume in a later run, pass ``documents(store)`` as ``docs``. ``offset_policies`` are forwarded to ``MultiClientConsumer``.
    """
    return MultiClientConsumer(
        _subscription_to_df(subscription, docs), log, docs, store, **offset_policies
    ).start(trigger, handler)


def create_stream(
    subscription: Subscription,
    log: Log,
    docs: DataFrame,
    trigger: Pace = LIVE,
    *,
    resume: str = "rewind",
    on_out_of_range: str = "latest",
) -> DataFrame:
    """Return a streaming DataFrame of one client's records across all its topics and partitions.

    This does not deduplicate records or commit offsets. Use ``consume`` if you need either.
    """
    stored_positions = get_stored_positions(
        _subscription_to_df(subscription, docs), docs, log.ranges()
    )
    start_offsets = materialize_if_small(
        with_start_offset(stored_positions, resume, on_out_of_range).select(
            *READER_KEY, "start_offset"
        )
    )
    stream = log.stream(trigger, start_offsets, fail_on_loss=on_out_of_range == "fail")
    subscribed_df = select_partitions(
        stream, subscription.topics, subscription.partition_count
    )
    records = subscribed_df.withColumn("client_id", F.lit(subscription.client_id))
    return records.transform(
        build_start_offset_filter(start_offsets, READER_KEY)
    ).select(RECORD_COLUMNS)


def summarize_deliveries(store: Store) -> DataFrame:
    """Return the first offset, message count, total bytes and stored document offset for each reader in ``RECORDS``."""
    stored_offsets = store.read(RECEIVED_DOCS).selectExpr(
        *READER_KEY, "bigint(get_json_object(doc, '$.offset')) AS stored_offset"
    )
    agg_exprs = [
        F.expr("min(msg_offset) AS first_offset"),
        F.expr("count(*) AS n_messages"),
    ]
    reader_totals = (
        store.read(RECORDS)
        .groupBy(READER_KEY)
        .agg(*agg_exprs, F.sum(payload_bytes()).alias("n_bytes"))
    )
    return reader_totals.join(stored_offsets, READER_KEY, "left")
