"""From written batches to processed offsets. Only a folder that is marked complete confirms its records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.model import (
    BROKER_COLUMNS,
    MESSAGE_ID_COLUMNS,
    PARTITION_KEY,
    READER_KEY,
    Names,
)
from millrace.operators.ledger import filter_by_client, get_processed_offsets
from millrace.operators.subscriptions import select_partitions
from millrace.plans.components import connected_components
from millrace.plans.lookup import hash_salt, lookup_join
from millrace.plans.offset_sets import (
    bit_mask_sql,
    mask_below_sql,
    max_bitmap_offset,
    min_bitmap_offset,
    build_offset_bitmap,
    word_of,
)
from millrace.plans.ordered import (
    offset_block_id,
    make_range_block_assigner,
    with_preceding_aggregates,
)
from millrace.session import checkpoint


def should_advance_sql(candidate: str, stored: str, *, store_zero: bool = False) -> str:
    """Return a SQL predicate for whether the candidate offset should replace the stored offset.

    A null stored offset is treated as 0, or as -1 if ``store_zero`` is set.
    """
    return (
        f"coalesce({candidate} > coalesce({stored}, {-1 if store_zero else 0}), false)"
    )


def _get_commit_candidates(records: DataFrame, folders: DataFrame) -> DataFrame:
    """Return ``batch_time``, the highest offset and that record's broker per reader and complete folder."""
    return (
        records.groupBy(*READER_KEY, "folder_path")
        .agg(
            F.expr("min(batch_time) AS batch_time"),
            F.max(F.struct("msg_offset", *BROKER_COLUMNS)).alias("top"),
        )
        .join(folders.filter("is_complete"), "folder_path", "left_semi")
        .select(*READER_KEY, "folder_path", "batch_time", "top.*")
        .withColumnRenamed("msg_offset", "candidate_offset")
    )


def get_commit_decisions(
    records: DataFrame, folders: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return each reader's stored offset, highest confirmed offset with its broker, and resulting offset."""
    max_candidate = F.max(
        F.struct("candidate_offset", "batch_time", *BROKER_COLUMNS)
    ).alias("top")
    candidates = (
        _get_commit_candidates(records, folders)
        .groupBy(READER_KEY)
        .agg(max_candidate)
        .select(*READER_KEY, "top.*")
    )
    should_advance = should_advance_sql("candidate_offset", "processed_offset")
    return candidates.join(
        get_processed_offsets(ledger), READER_KEY, "full"
    ).selectExpr(
        *READER_KEY,
        "processed_offset AS old_offset",
        "candidate_offset",
        f"if({should_advance}, candidate_offset, processed_offset) AS new_offset",
        f"{should_advance} AS advanced",
        *BROKER_COLUMNS,
    )


def build_commit_history(records: DataFrame, folders: DataFrame) -> DataFrame:
    """Replay each complete folder's highest offset as a commit candidate, in batch order.

    A candidate is accepted only if it exceeds the stored offset, which is the running maximum of the
    preceding positive candidates.
    """
    order_cols = ["batch_time", "folder_path"]
    candidates = checkpoint(_get_commit_candidates(records, folders))
    history = with_preceding_aggregates(
        candidates,
        READER_KEY,
        order_cols,
        make_range_block_assigner(candidates, [*READER_KEY, *order_cols]),
        {"stored_before": ("max", "if(candidate_offset > 0, candidate_offset, NULL)")},
    )
    should_advance = should_advance_sql("candidate_offset", "stored_before")
    stored_after = f"if({should_advance}, candidate_offset, stored_before)"
    return history.selectExpr(
        "*", f"{should_advance} AS accepted", f"{stored_after} AS stored_after"
    )


def to_accepted_ledger_entries(history: DataFrame) -> DataFrame:
    """Convert accepted commits from ``build_commit_history`` to processed ledger entries, with IDs increasing per reader."""
    order_cols = [*READER_KEY, "msg_offset"]
    entries = history.filter("accepted").selectExpr(
        *READER_KEY,
        "'processed' AS kind",
        "candidate_offset AS msg_offset",
        *BROKER_COLUMNS,
        "batch_time AS committed_at",
    )
    entry_id = f"shiftleft(bigint(_block), 32) + row_number() OVER (PARTITION BY _block ORDER BY {', '.join(order_cols)})"
    return make_range_block_assigner(entries, order_cols)(entries).selectExpr(
        f"{entry_id} AS entry_id", *entries.columns
    )


def _build_offset_bitmaps(records: DataFrame, folders: DataFrame) -> DataFrame:
    """Build offset bitmaps per reader and word: ``recorded`` for all folders and ``confirmed`` for complete folders."""
    return (
        build_offset_bitmap(records, [*READER_KEY, "folder_path"])
        .join(folders.select("folder_path", "is_complete"), "folder_path", "left")
        .groupBy(*READER_KEY, "word")
        .agg(
            F.expr("bit_or(bits) AS recorded"),
            F.expr("bit_or(if(is_complete, bits, 0L)) AS confirmed"),
        )
    )


def compute_safe_offsets(records: DataFrame, folders: DataFrame) -> DataFrame:
    """Compute each reader's highest confirmed offset that has no failed write below it on any route."""
    bitmaps = checkpoint(
        _build_offset_bitmaps(records, folders).selectExpr(
            "*", "recorded & ~confirmed AS failed"
        )
    )
    first_failures = (
        bitmaps.filter("failed <> 0")
        .groupBy(READER_KEY)
        .agg(F.min(min_bitmap_offset("failed")).alias("first_unconfirmed"))
    )
    return (
        lookup_join(
            bitmaps, first_failures, READER_KEY, offset_block_id("word"), "left"
        )
        .selectExpr(
            "*",
            f"confirmed & coalesce({mask_below_sql('first_unconfirmed')}, -1L) AS safe",
        )
        .groupBy(READER_KEY)
        .agg(
            F.expr("sum(bit_count(confirmed)) AS n_confirmed"),
            F.expr("sum(bit_count(failed)) AS n_unconfirmed"),
            F.max(max_bitmap_offset("confirmed")).alias("confirmed_offset"),
            F.expr("min(first_unconfirmed) AS first_unconfirmed"),
            F.max(max_bitmap_offset("safe")).alias("safe_offset"),
        )
    )


def find_unconfirmed_messages(
    log: DataFrame,
    ledger: DataFrame,
    records: DataFrame,
    folders: DataFrame,
    client_id: str,
    topics: Names,
) -> DataFrame:
    """Return log rows at or below a client's processed offset that are not in any complete folder, with a ``cause``."""
    processed_messages = (
        select_partitions(log, topics)
        .transform(
            lookup_join,
            filter_by_client(get_processed_offsets(ledger), client_id),
            PARTITION_KEY,
            offset_block_id(),
        )
        .filter("msg_offset <= processed_offset")
        .selectExpr(*log.columns, f"{word_of()} AS word")
    )
    return (
        processed_messages.join(
            filter_by_client(_build_offset_bitmaps(records, folders), client_id),
            [*PARTITION_KEY, "word"],
            "left",
        )
        .filter(f"(coalesce(confirmed, 0L) & {bit_mask_sql()}) = 0")
        .selectExpr(
            *log.columns,
            f"if((recorded & {bit_mask_sql()}) <> 0, 'failed_write', 'never_written') AS cause",
        )
    )


def group_overlapping_folders(records: DataFrame) -> DataFrame:
    """Group folders that share messages, directly or transitively.

    Each folder containing a shared message is linked to that message's minimum folder path. This produces the
    same connected components as linking every pair.
    """
    folder_messages = records.select("folder_path", *MESSAGE_ID_COLUMNS).distinct()
    path_bounds = records.groupBy(MESSAGE_ID_COLUMNS).agg(
        F.expr("min(folder_path) AS hub"), F.expr("max(folder_path) AS last")
    )
    messages_with_hub = lookup_join(
        folder_messages,
        path_bounds.filter("hub <> last").drop("last"),
        MESSAGE_ID_COLUMNS,
        hash_salt("folder_path"),
        "left",
    )
    edges = checkpoint(messages_with_hub.groupBy("folder_path", "hub").count())
    components = connected_components(edges.selectExpr("folder_path AS a", "hub AS b"))
    folders = checkpoint(
        edges.groupBy("folder_path")
        .agg(
            F.expr("sum(count) AS n_messages"),
            F.expr("sum(if(hub IS NULL, 0, count)) AS n_shared"),
        )
        .join(components.toDF("folder_path", "component"), "folder_path", "left")
        .withColumn("component", F.coalesce("component", "folder_path"))
    )
    groups = folders.groupBy("component").agg(
        F.expr("min(folder_path) AS group_path"), F.expr("count(*) AS group_size")
    )
    grouped_folders = lookup_join(
        folders, groups, ["component"], hash_salt("folder_path")
    )
    return grouped_folders.select(
        "folder_path", "group_path", "group_size", "n_messages", "n_shared"
    )
