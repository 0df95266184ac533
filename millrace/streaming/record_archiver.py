"""Archive a log whose payloads are encoded with a user-supplied Avro schema."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.model import MESSAGE_ID_COLUMNS, Names, topic_names
from millrace.sinks.archive import Archive
from millrace.sinks.seen import ARCHIVED, SEEN_MESSAGES
from millrace.sources.datums import ROUTE_FIELD, decoded_datums
from millrace.sources.logs import Log
from millrace.sources.tables import LIVE, Pace
from millrace.streaming.runner import for_each_new_batch


def archive_records(
    log: Log, schema: str, routes: Names, archive: Archive, trigger: Pace = LIVE
) -> StreamingQuery:
    """Archive each full record whose ``eventType`` is in ``routes`` exactly once, partitioned by the hour of this call.

    Other records and null payloads are dropped. A payload that does not match the schema fails the stream.
    """
    partition_columns = {
        "route": F.col("record")[ROUTE_FIELD],
        "hour_label": F.lit(f"{datetime.now(timezone.utc):%Y/%m/%d/%H}"),
    }
    is_routed = F.col("route").isin(topic_names(routes))

    def archive_batch(batch_df: DataFrame, label: str) -> None:
        messages = SEEN_MESSAGES.unseen(
            archive.store, batch_df, ARCHIVED
        ).dropDuplicates(MESSAGE_ID_COLUMNS)
        with decoded_datums(messages, schema) as records, archive.batch(
            "archive", label
        ) as batch:
            batch.tables.add(
                SEEN_MESSAGES.table, SEEN_MESSAGES.marks(batch_df, ARCHIVED)
            )
            batch.write_records(
                records.withColumns(partition_columns).filter(is_routed),
                schema,
                gather=False,
            )

    payloads = (
        log.stream(trigger)
        .filter("payload IS NOT NULL")
        .select(*MESSAGE_ID_COLUMNS, "payload")
    )
    return for_each_new_batch(payloads, archive.store, trigger, archive_batch)
