"""Write a stream to a store with exactly-once semantics for each batch."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.filesystem import Folder
from millrace.session import cached
from millrace.sinks.seen import SeenSet
from millrace.sinks.store import StepListener, Store, Table, ignore_step
from millrace.sources.tables import Pace

_ID_PREFIX = "stream-id-"
_STARTED = "started"

# Callback that takes a batch and its commit label.
BatchHandler = Callable[[DataFrame, str], object]


class Checkpoint:
    """A stream's checkpoint directory and the stream ID used to label its commits.

    A replayed batch must be able to find its earlier commit, but batch IDs restart with each new checkpoint. The
    stream ID is therefore scoped to the checkpoint and stored with it.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._folder = Folder(spark, location)
        id_markers = self._folder.glob(f"{_ID_PREFIX}*")
        self.stream_id = (
            id_markers[0].removeprefix(_ID_PREFIX)
            if id_markers
            else uuid.uuid4().hex[:12]
        )
        self._folder.touch(_ID_PREFIX + self.stream_id)

    @classmethod
    def beside(cls, store: Store, name: str = "") -> Checkpoint:
        """Return the store's checkpoint. Use ``name`` to distinguish streams that write to the same store in turn."""
        return cls(store.spark, store.folder / f"_checkpoint/{name}")

    def at_first_start(self, initialize: Callable[[], None]) -> None:
        """Call ``initialize`` unless it has already completed successfully for this checkpoint."""
        if not self._folder.exists(_STARTED):
            initialize()
            self._folder.touch(_STARTED)

    def start(
        self,
        stream: DataFrame,
        trigger: Pace,
        handler: BatchHandler,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` with each batch and its commit label, which is stable across replays."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler(batch_df, f"{self.stream_id}-{batch_id}")

        writer = (
            stream.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .trigger(**trigger.trigger())
        )
        return writer.option("checkpointLocation", self._folder.root).start()


def for_each_new_batch(
    stream: DataFrame,
    store: Store,
    trigger: Pace,
    handler: BatchHandler,
    output_mode: str = "append",
    checkpoint: Checkpoint | None = None,
) -> StreamingQuery:
    """Cache each batch and pass it to ``handler``, skipping batches that are empty or already committed to the store."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        # A stateful stream only saves its state once the batch is fully consumed, so count skipped batches too.
        with cached(batch_df):
            if batch_df.count() and not store.has(label):
                handler(batch_df, label)

    return (checkpoint or Checkpoint.beside(store)).start(
        stream, trigger, process_batch, output_mode
    )


def maintain_tables(
    stream: DataFrame,
    store: Store,
    trigger: Pace,
    compute_updates: Callable[[DataFrame], Mapping[Table, DataFrame]],
    *,
    once: SeenSet | None = None,
    on_step: StepListener = ignore_step,
) -> StreamingQuery:
    """Commit the table updates from ``compute_updates`` for each batch, then call ``on_step`` with ``committed``.

    If ``once`` is set, rows are deduplicated so that ``compute_updates`` only receives those new to the store. No
    watermark is used, so late-arriving rows are never dropped.
    """

    def commit_batch(batch_df: DataFrame, label: str) -> None:
        if once:
            new_df = once.unseen(store, batch_df).distinct()
            store.commit(
                label, add={once.table: once.marks(batch_df), **compute_updates(new_df)}
            )
        else:
            store.commit(label, add=compute_updates(batch_df))
        on_step("committed")

    return for_each_new_batch(stream, store, trigger, commit_batch)
