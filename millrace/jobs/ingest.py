"""Jobs that deliver log messages to consumers, ingest them into the archive and track offsets."""

from __future__ import annotations

from contextlib import nullcontext
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.offset_nodes import NODE_PATTERN
from millrace.functions.records import key_hex, payload_sha256
from millrace.jobs.outputs import archive_settings, output_archive, output_store
from millrace.model import (
    ARCHIVER_CLIENT_ID,
    BROKER_COLUMNS,
    EVENT_TOPICS,
    MESSAGE_ID_COLUMNS,
    PARTITION_KEY,
    Names,
    Subscription,
)
from millrace.operators import offset_docs
from millrace.operators.log import get_partition_ranges
from millrace.operators.subscriptions import (
    create_names_df,
    select_partitions,
    find_invalid_settings,
)
from millrace.sources import state_store
from millrace.sources.datums import read_schema
from millrace.sources.kafka import KafkaLog
from millrace.sources.logs import TableLog
from millrace.sources.tables import CATCH_UP, Pace, read_table, read_tables
from millrace.streaming import receiver
from millrace.streaming.archiver import ArchiveJob, sum_partition_totals
from millrace.streaming.record_archiver import archive_records

# Settings for consumers that track both received and processed offsets and resume from the lower one.
REPLAY_SETTINGS = {
    "resume": "rewind",
    "on_out_of_range": "latest",
    "progress": "archived",
}


def receiver_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Stream records to each subscription, resuming from the positions in its offset documents."""
    subscriptions, docs = read_tables(spark, data_dir, "subscriptions", "offset_docs")
    store = output_store(spark, output_dir)
    nodes = docs.filter(F.col("node_path").rlike(NODE_PATTERN))
    receiver.MultiClientConsumer(
        subscriptions, TableLog(spark, data_dir), nodes, store
    ).start(pace).awaitTermination()
    return store.read(receiver.RECORDS).select(
        "client_id",
        *MESSAGE_ID_COLUMNS,
        key_hex(),
        payload_sha256(),
        "ts",
        *BROKER_COLUMNS,
    )


def stream_archive_etl(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
    **choices,
) -> DataFrame:
    """Stream the log into the hourly archive and report partition totals. Accepts any ``ArchiveSettings`` option."""
    job = ArchiveJob(
        spark, archive_settings(spark, output_dir, {"progress": "archived", **choices})
    )
    job.start(TableLog(spark, data_dir), pace).awaitTermination()
    report = job.totals().join(job.offsets(), PARTITION_KEY)
    return report.selectExpr(
        *PARTITION_KEY,
        "coalesce(route, 'rejected') AS outcome",
        "n_messages",
        "n_events",
        "last.msg_offset AS max_offset",
        "received_offset",
        "processed_offset",
    )


def stream_restart_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
    **choices,
) -> DataFrame:
    """Resume the archive job from ``offset_ledger``, replaying messages that were in flight when it stopped."""
    job = ArchiveJob(
        spark, archive_settings(spark, output_dir, {**REPLAY_SETTINGS, **choices})
    )
    job.ledger.adopt(read_table(spark, data_dir, "offset_ledger"))
    job.start(TableLog(spark, data_dir), pace).awaitTermination()
    return (
        job.starts()
        .join(sum_partition_totals(job.totals()), PARTITION_KEY, "left")
        .selectExpr(
            *PARTITION_KEY,
            "start_offset",
            "n_archived + n_rejected AS n_read",
            "n_archived",
            "n_replayed",
        )
        .fillna(0)
        .join(job.offsets(), PARTITION_KEY, "left")
    )


def stream_skip_empty(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    routes: Names = (*EVENT_TOPICS, "refund-event"),
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Archive the given routes under the job's start hour, and show that routes with no messages get no folder."""
    overrides = {
        "routes": routes,
        "on_unrouted": "drop",
        "fixed_hour": datetime.now(timezone.utc),
    }
    job = ArchiveJob(spark, archive_settings(spark, output_dir, overrides))
    job.start(TableLog(spark, data_dir), pace).awaitTermination()
    return (
        create_names_df(spark, routes, "route")
        .join(
            job.archive.folders().selectExpr("route", "true AS has_folder").distinct(),
            "route",
            "left",
        )
        .join(
            job.archive.read().groupBy("route").agg(F.expr("count(*) AS n_envelopes")),
            "route",
            "left",
        )
        .fillna({"has_folder": False, "n_envelopes": 0})
    )


def incremental_archive_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    messages_per_commit: int | None = None,
    **choices,
) -> DataFrame:
    """Archive messages after the processed offsets in size-limited commits, store the new offsets, and stop."""
    log, entries = read_tables(spark, data_dir, "message_log", "offset_ledger")
    job = ArchiveJob(spark, archive_settings(spark, output_dir, choices))
    job.ledger.adopt(entries)
    old_offsets = job.offsets().selectExpr(
        *PARTITION_KEY, "processed_offset AS old_offset"
    )
    partition_totals = sum_partition_totals(job.run_once(log, messages_per_commit))
    return (
        get_partition_ranges(
            select_partitions(log, job.settings.topics, job.settings.partition_count)
        )
        .join(old_offsets, PARTITION_KEY, "left")
        .join(partition_totals, PARTITION_KEY, "left")
        .join(job.offsets(), PARTITION_KEY, "left")
        .selectExpr(
            *PARTITION_KEY,
            "old_offset",
            """CASE WHEN old_offset IS NULL THEN 'new' WHEN old_offset >= log_end THEN 'ahead'
                WHEN old_offset + 1 < earliest_offset THEN 'expired' ELSE 'ok' END AS status""",
            "coalesce(n_archived, 0) AS n_archived",
            "coalesce(n_rejected, 0) AS n_rejected",
            "processed_offset AS new_offset",
        )
    )


def record_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    schema_file: str,
    routes: Names,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Archive a log whose payloads use the Avro schema in ``schema_file``, and return each ``route`` and ``record``.

    The schema can be any record type with a string ``eventType`` field, which determines the route.
    """
    schema = read_schema(spark, schema_file)
    archive = output_archive(spark, output_dir)
    archive_records(
        TableLog(spark, data_dir), schema, routes, archive, pace
    ).awaitTermination()
    return archive.read_records(schema).select("route", "record")


def _get_valid_subscription(
    subscriptions: DataFrame, client_id: str, live: bool
) -> Subscription:
    row = subscriptions.first()
    if row is None:
        raise ValueError(f"{client_id!r} has no subscription")
    if live and (invalid_setting := find_invalid_settings(subscriptions).first()):
        raise ValueError(
            f"the subscription of {client_id!r} cannot run: {invalid_setting.subject} {invalid_setting.problem}"
        )
    return Subscription(*row)


def live_broker_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    client_id: str = ARCHIVER_CLIENT_ID,
    live: bool = True,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Run the archive job with the settings, brokers and state store from a client's subscription.

    Initial offsets come from the client's offset documents, which are rewritten after each batch. The job fails
    if Spark's Kafka connector is missing. Offline mode requires ``live=False``, which runs the same settings against
    ``message_log`` and ``offset_docs`` without contacting external services. The ``source`` column reports the mode.
    """
    subscriptions = read_table(spark, data_dir, "subscriptions").filter(
        F.col("client_id") == client_id
    )
    subscription = _get_valid_subscription(subscriptions, client_id, live)
    log = KafkaLog(spark, subscription) if live else TableLog(spark, data_dir)
    overrides = {
        "client_id": client_id,
        "topics": subscription.topics,
        "partition_count": subscription.partition_count,
    }

    with (
        state_store.connect(spark, subscription.state_hosts) if live else nullcontext()
    ) as offset_store:

        def read_offset_docs() -> DataFrame:
            if live:
                return offset_store.read(
                    offset_docs.build_reader_node_paths(subscriptions, log.ranges())
                )
            return read_table(spark, data_dir, "offset_docs")

        def publish_offsets(step: str) -> None:
            if live and step == "processed":
                offset_store.write(
                    offset_docs.build_current_documents(
                        job.ledger.current(), subscriptions
                    )
                )

        job = ArchiveJob(
            spark,
            archive_settings(spark, output_dir, {**REPLAY_SETTINGS, **overrides}),
            publish_offsets,
        )
        if job.ledger.is_new():
            job.ledger.adopt(
                offset_docs.to_ledger_entries(
                    offset_docs.get_subscribed_nodes(read_offset_docs(), subscriptions)
                )
            )
        job.start(log, pace).awaitTermination()

    metadata_columns = [
        F.lit(client_id).alias("client_id"),
        F.lit("brokers" if live else "tables").alias("source"),
    ]
    return (
        sum_partition_totals(job.totals())
        .join(job.offsets(), PARTITION_KEY)
        .select(*metadata_columns, "*")
    )
