"""Archive job that decodes the log, routes messages to the hourly archive, and tracks offsets.

Each batch is decoded once, regardless of the number of routes, and processed in three steps:

1. Record the received offsets in the ledger.
2. Atomically commit the envelopes, rejects and totals to the archive, then write the folder markers.
3. Advance the processed offsets based on the committed totals.

If the job fails before the commit in step 2, no output is visible and the batch is retried. If it fails after the
commit, the batch is skipped and the remaining steps are completed on restart.

Counts and offsets are scoped to a client's checkpoint and reflect what it has read. Writes are also deduplicated
against the archive, so a message already archived by any job is not written again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.filesystem import Folder
from millrace.functions.times import hour_label, to_utc
from millrace.model import (
    ARCHIVER_CLIENT_ID,
    BROKER_COLUMNS,
    EVENT_TOPICS,
    PARTITION_KEY,
    Names,
    check_choice,
    check_partition_count,
    topic_names,
)
from millrace.operators.ledger import filter_by_client, get_stored_offsets
from millrace.operators.resume import (
    OUT_OF_RANGE_RULES,
    RESUME_RULES,
    build_start_offset_filter,
    with_start_offset,
)
from millrace.operators.routing import classify_messages
from millrace.operators.subscriptions import select_partitions
from millrace.plans.lookup import (
    materialize_if_small,
    coalesce_if_small,
    join_stored_lookup,
)
from millrace.plans.ordered import offset_block_id
from millrace.session import (
    cached,
    write_scratch_table,
    get_shared_dir,
    get_shuffle_partitions,
)
from millrace.sinks.archive import (
    MESSAGES_PER_FILE,
    Archive,
    deduplicate_and_repartition,
)
from millrace.sinks.ledger import Ledger
from millrace.sinks.rejects import REJECTS
from millrace.sinks.seen import ARCHIVED, REJECTED, SEEN_MESSAGES
from millrace.sinks.store import (
    StepListener,
    Table,
    ignore_step,
    merge_by,
    generate_commit_label,
)
from millrace.sinks.tables import write_table
from millrace.sources.logs import Log
from millrace.sources.tables import LIVE, Pace
from millrace.streaming.runner import Checkpoint

# Totals per checkpoint, partition and route. The route is null for messages that were not routed.
TOTALS = Table(
    "totals",
    "stream_id string, topic string, partition_id bigint, route string, n_messages bigint, n_events bigint, "
    "n_replayed bigint, last struct<msg_offset: bigint, broker_host: string, broker_port: int>",
    merge_by(
        ["stream_id", *PARTITION_KEY, "route"],
        n_messages="sum",
        n_events="sum",
        n_replayed="sum",
        last="max",
    ),
)
STARTS = Table(
    "starts",
    "stream_id string, topic string, partition_id bigint, start_offset bigint, processed_offset bigint",
    merge_by(["stream_id", *PARTITION_KEY], start_offset="min", processed_offset="min"),
)


@dataclass(frozen=True)
class ArchiveSettings:
    """Source, destination and error-handling settings for the archive job.

    routes: event types to archive. Defaults to the topic names.
    resume, on_out_of_range: where to start when there is no checkpoint; see ``operators.resume``. If retention deletes
        unread messages while the job runs, ``fail`` stops it and the other policies resume at the earliest available offset.
    on_corrupt: ``reject`` writes corrupt payloads to the rejects table, ``fail`` stops the job.
    on_unrouted: ``reject`` writes envelopes with an unlisted type to the rejects table, ``drop`` only counts them.
    progress: ``handled`` also advances the processed offset past rejects. ``archived`` advances it only to archived
        messages, and treats a missing offset as 0.
    fixed_hour: write all messages to this hour partition (e.g. the job's start hour) regardless of their timestamps.
    """

    archive_dir: str
    state_dir: str
    client_id: str = ARCHIVER_CLIENT_ID
    topics: Names = EVENT_TOPICS
    partition_count: int | None = None
    routes: Names | None = None
    resume: str = "next"
    on_out_of_range: str = "fail"
    on_corrupt: str = "reject"
    on_unrouted: str = "reject"
    progress: str = "handled"
    fixed_hour: str | datetime | None = None

    def __post_init__(self) -> None:
        topic_names(self.topics)
        check_partition_count(self.partition_count)
        check_choice("resume", self.resume, list(RESUME_RULES))
        check_choice("on_out_of_range", self.on_out_of_range, list(OUT_OF_RANGE_RULES))
        check_choice("on_corrupt", self.on_corrupt, ["reject", "fail"])
        check_choice("on_unrouted", self.on_unrouted, ["reject", "drop"])
        check_choice("progress", self.progress, ["handled", "archived"])


class ArchiveJob:
    """Archives a log, calling ``on_step`` as each batch reaches ``received``, ``written``, ``marked`` and ``processed``."""

    def __init__(
        self,
        spark: SparkSession,
        settings: ArchiveSettings,
        on_step: StepListener = ignore_step,
    ):
        self.settings = settings
        self.archive = Archive(spark, settings.archive_dir)
        self.ledger = Ledger(spark, settings.state_dir)
        self._checkpoint = Checkpoint.beside(
            self.ledger.store, settings.client_id.encode().hex()
        )
        self._on_step = on_step

    def start(self, log: Log, trigger: Pace = LIVE) -> StreamingQuery:
        """Start streaming the log from the checkpoint, or from the ledger's offsets if there is no checkpoint."""
        self._recover()
        self._checkpoint.at_first_start(lambda: self._fix_starts(log))
        start_offsets = self.starts() if self.ledger.store.parts(STARTS) else None
        stream = log.stream(
            trigger, start_offsets, fail_on_loss=self.settings.on_out_of_range == "fail"
        )
        return self._checkpoint.start(
            self._wanted(stream, start_offsets), trigger, self._archive_batch
        )

    def run_once(
        self, log: DataFrame, messages_per_commit: int | None = None
    ) -> DataFrame:
        """Archive all messages in a log table after the processed offsets, and return the totals for this run.

        The backlog is committed in batches of about ``messages_per_commit``, by default enough for one file per shuffle
        partition. Each commit advances the offsets, so an interrupted run loses at most one batch of progress.
        """
        self._recover()
        start_offsets = self.offsets().selectExpr(
            *PARTITION_KEY, "processed_offset + 1 AS start_offset", "processed_offset"
        )
        batch_size = messages_per_commit or MESSAGES_PER_FILE * get_shuffle_partitions(
            log.sparkSession
        )
        totals = self.totals().limit(0)
        for batch_df in _split_backlog(self._wanted(log, start_offsets), batch_size):
            if (
                batch_totals := self._archive_batch(
                    batch_df, generate_commit_label("run")
                )
            ) is not None:
                totals = materialize_if_small(
                    TOTALS.merge(totals.unionByName(batch_totals))
                )
        return totals

    def totals(self) -> DataFrame:
        """Return the current checkpoint's totals per partition and route."""
        return self.archive.store.read(TOTALS).filter(
            F.col("stream_id") == self._checkpoint.stream_id
        )

    def offsets(self) -> DataFrame:
        """Return this client's ``received_offset`` and ``processed_offset`` per partition."""
        return filter_by_client(
            get_stored_offsets(self.ledger.current()), self.settings.client_id
        )

    def starts(self) -> DataFrame:
        """Return the current checkpoint's start offset per partition; empty if it started without stored offsets."""
        start_offsets = self.ledger.store.read(STARTS)
        return start_offsets.filter(
            F.col("stream_id") == self._checkpoint.stream_id
        ).drop("stream_id")

    def _recover(self) -> None:
        self.archive.recover()
        self.archive.list_failed()
        if self.archive.store.parts(TOTALS):
            self._advance(self.totals())

    def _fix_starts(self, log: Log) -> None:
        """Initialize a new checkpoint's start offsets. Without stored offsets, none are set and the whole log is read."""
        settings = self.settings
        if not self.ledger.is_new():
            offset_ranges = select_partitions(
                log.ranges(), settings.topics, settings.partition_count
            )
            stored_offsets = offset_ranges.join(self.offsets(), PARTITION_KEY, "left")
            start_offsets = with_start_offset(
                stored_offsets, settings.resume, settings.on_out_of_range
            )
            checkpoint_offsets = start_offsets.withColumn(
                "stream_id", F.lit(self._checkpoint.stream_id)
            )
            self.ledger.store.commit(
                generate_commit_label("start"), add={STARTS: checkpoint_offsets}
            )

    def _wanted(self, log: DataFrame, start_offsets: DataFrame | None) -> DataFrame:
        """Return subscribed rows at or after their start offsets, flagging previously processed ones as ``is_replay``."""
        subscribed_df = select_partitions(
            log, self.settings.topics, self.settings.partition_count
        )
        if start_offsets is None:
            return subscribed_df.withColumn("is_replay", F.lit(False))
        return subscribed_df.transform(
            build_start_offset_filter(start_offsets, PARTITION_KEY)
        ).selectExpr(
            *log.columns, "coalesce(msg_offset <= processed_offset, false) AS is_replay"
        )

    def _archive_batch(self, batch_df: DataFrame, label: str) -> DataFrame | None:
        """Archive a batch and return its totals, or None if this checkpoint has already counted all of its messages."""
        settings = self.settings
        store = self.archive.store
        stream_id = self._checkpoint.stream_id
        if store.has(label):
            return None
        with cached(batch_df):
            owners = {
                "is_counted": stream_id,
                "is_archived": ARCHIVED,
                "is_rejected": REJECTED,
            }
            new_df = deduplicate_and_repartition(
                SEEN_MESSAGES.with_flags(store, batch_df, **owners).filter(
                    "NOT is_counted"
                )
            )
            if new_df is None:
                return None
            classified_df = classify_messages(
                new_df,
                settings.routes or settings.topics,
                strict=settings.on_corrupt == "fail",
            )
            # Only rejected messages still need the raw payload.
            pruned_df = classified_df.withColumn(
                "payload", F.expr("if(reason IS NULL, NULL, payload)")
            )
            with cached(pruned_df) as messages:
                batch_totals = coalesce_if_small(
                    _compute_batch_totals(messages, stream_id)
                )
                self._record_received(batch_totals, label)
                self._commit(messages, batch_totals, label)
        self._advance(batch_totals)
        self._on_step("processed")
        return batch_totals

    def _record_received(self, totals: DataFrame, label: str) -> None:
        # Include earlier batches so that late-arriving rows cannot move the received offset backwards.
        if self.archive.store.parts(TOTALS):
            combined_df = totals.withColumn("is_new", F.lit(True)).unionByName(
                self.totals(), allowMissingColumns=True
            )
            totals = combined_df.withColumn(
                "is_new", F.max("is_new").over(Window.partitionBy(PARTITION_KEY))
            ).filter("is_new")
        self.ledger.record(
            label, self._last_offsets(totals).withColumn("kind", F.lit("received"))
        )
        self._on_step("received")

    def _commit(self, messages: DataFrame, batch_totals: DataFrame, label: str) -> None:
        settings = self.settings
        should_archive = F.expr("reason IS NULL AND NOT is_archived")
        reject_condition = (
            "reason <> 'unrouted'"
            if settings.on_unrouted == "drop"
            else "reason IS NOT NULL"
        )
        should_reject = F.expr(
            f"{reject_condition} AND NOT is_archived AND NOT is_rejected"
        )
        owners = F.array(
            F.lit(self._checkpoint.stream_id),
            F.when(should_archive, ARCHIVED).when(should_reject, REJECTED),
        )
        routed_df = messages.filter(should_archive)
        if settings.fixed_hour is not None:
            routed_df = routed_df.withColumn(
                "ts", F.lit(to_utc(settings.fixed_hour))
            ).withColumn("hour_label", hour_label())
        with self.archive.batch("archive", label, self._on_step) as batch:
            batch.tables.add(TOTALS, batch_totals)
            batch.tables.add(REJECTS, messages.filter(should_reject))
            batch.tables.add(
                SEEN_MESSAGES.table,
                SEEN_MESSAGES.marks(messages, F.explode(F.array_compact(owners))),
            )
            batch.write(routed_df.select("route", "hour_label", "events"), gather=False)

    def _advance(self, totals: DataFrame) -> None:
        include_rejects = self.settings.progress == "handled"
        processed_totals = (
            totals if include_rejects else totals.filter("route IS NOT NULL")
        )
        self.ledger.advance(
            self._last_offsets(processed_totals), store_zero=include_rejects
        )

    def _last_offsets(self, totals: DataFrame) -> DataFrame:
        max_offsets = totals.groupBy(PARTITION_KEY).agg(F.expr("max(last) AS last"))
        return max_offsets.select(
            F.lit(self.settings.client_id).alias("client_id"), *PARTITION_KEY, "last.*"
        )


def _split_backlog(backlog: DataFrame, batch_size: int) -> Iterator[DataFrame]:
    """Split the backlog into batches of about ``batch_size`` rows, each covering the next offset range of every partition.

    A multi-batch backlog is first staged in a table partitioned by batch, to avoid rescanning the log for each one.
    """
    n_batches = -(-backlog.count() // batch_size)
    if n_batches <= 1:
        yield from [backlog] * n_batches
        return
    quantiles = F.percentile_approx(
        "msg_offset", [i / n_batches for i in range(1, n_batches)], 100 * n_batches
    )
    boundaries = write_scratch_table(
        backlog.groupBy(PARTITION_KEY).agg(quantiles.alias("cuts"))
    )
    batched_df = join_stored_lookup(
        backlog, boundaries, PARTITION_KEY, offset_block_id()
    )
    batched_df = batched_df.selectExpr(
        *backlog.columns, "size(filter(cuts, cut -> cut < msg_offset)) AS step"
    )
    folder = Folder(backlog.sparkSession, get_shared_dir(backlog.sparkSession))
    staging_name = generate_commit_label("backlog")
    staged_df = write_table(batched_df, folder / staging_name, partition_by=["step"])
    yield from (
        staged_df.filter(F.col("step") == i).drop("step") for i in range(n_batches)
    )
    folder.remove_own(staging_name)


def _compute_batch_totals(messages: DataFrame, stream_id: str) -> DataFrame:
    return TOTALS.merge(
        messages.withColumn("stream_id", F.lit(stream_id)).selectExpr(
            "stream_id",
            *PARTITION_KEY,
            "if(reason IS NULL, route, NULL) AS route",
            "1L AS n_messages",
            "if(reason IS NULL, n_events, 0) AS n_events",
            "int(reason IS NULL AND is_replay) AS n_replayed",
            f"struct(msg_offset, {', '.join(BROKER_COLUMNS)}) AS last",
        )
    )


def sum_partition_totals(totals: DataFrame) -> DataFrame:
    """Sum ``TOTALS`` across routes into ``n_archived``, ``n_rejected`` and ``n_replayed`` per partition."""
    return totals.groupBy(PARTITION_KEY).agg(
        F.expr("sum(if(route IS NULL, 0, n_messages)) AS n_archived"),
        F.expr("sum(if(route IS NULL, n_messages, 0)) AS n_rejected"),
        F.expr("sum(n_replayed) AS n_replayed"),
    )
