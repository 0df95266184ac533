"""Stream an archive's file listing and load each data file once its folder is complete."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.archive_paths import Layout
from millrace.operators.archive import ROW_KEY, as_envelopes
from millrace.operators.envelopes import inner_events
from millrace.operators.listing import with_folder_and_role, with_route_and_hour
from millrace.plans.lookup import broadcast_if_small, materialize_if_small, lookup_join
from millrace.plans.ordered import offset_block_id
from millrace.plans.pruning import build_pruning_filter
from millrace.session import cached
from millrace.sinks.store import Store, Table, generate_commit_label
from millrace.sources.tables import LIVE, Pace
from millrace.streaming.runner import for_each_new_batch

# Listing entries seen so far. A data file gets an extra row with role "loaded" once its events are ingested.
KNOWN_FILES = Table(
    "known_files",
    "folder_path string, file_path string, role string",
    order=("folder_path",),
)
# Complete folders containing a data file whose rows have not been found yet.
WAITING_FOLDERS = Table("waiting_folders", "folder_path string")
EVENTS = Table(
    "events",
    "route string, folder_hour timestamp, folder_path string, file_path string, row_no bigint, event_no int, "
    "event_type string, msg string",
)


def _find_ready_files(entries: DataFrame, layout: Layout) -> DataFrame:
    """Return data files not yet loaded whose folder and at least one marker both appear in the listing."""
    folders = entries.groupBy("folder_path").agg(
        F.expr("any(role = 'folder') AND any(role = 'marker') AS is_complete")
    )
    files = entries.groupBy("folder_path", "file_path").agg(
        F.expr("every(role = 'data') AS is_waiting")
    )
    return with_route_and_hour(folders.filter("is_complete"), layout).join(
        files.filter("is_waiting"), "folder_path"
    )


def _build_hour_filter(batch: DataFrame, path_column: str) -> Column:
    """Build a filter on ``path_column`` that prunes a scan to the hours of the batch's folders."""
    return build_pruning_filter(
        batch,
        [F.regexp_replace("folder_path", r"[^/]+\z", "")],
        **{path_column: path_column},
    )


def tail_archive(
    files: DataFrame,
    read_rows: Callable[[], DataFrame],
    store: Store,
    trigger: Pace = LIVE,
    layout: Layout = Layout(),
) -> StreamingQuery:
    """Append events from complete folders to ``EVENTS``, regardless of arrival order in the ``files`` stream.

    ``read_rows`` returns the current snapshot of ``archive_rows`` for each batch. A file's rows must appear atomically.
    Files with no rows yet are retried on every batch and at startup.
    """

    def load_batch(batch: DataFrame, commit_label: str, is_retry: bool = False) -> None:
        entries = batch
        if store.parts(KNOWN_FILES):
            folders = materialize_if_small(
                batch.select("folder_path")
                .union(store.read(WAITING_FOLDERS))
                .distinct()
            )
            known_files = store.read(KNOWN_FILES).filter(
                _build_hour_filter(folders, "folder_path")
            )
            entries = batch.unionByName(
                known_files.join(
                    broadcast_if_small(folders), "folder_path", "left_semi"
                )
            )
        with cached(_find_ready_files(entries, layout)) as ready_files:
            rows = lookup_join(
                read_rows().filter(_build_hour_filter(ready_files, "file_path")),
                ready_files,
                ["file_path"],
                offset_block_id("row_no"),
            )
            loaded_files = materialize_if_small(
                rows.selectExpr(
                    "folder_path", "file_path", "'loaded' AS role"
                ).distinct()
            )
            if is_retry and loaded_files.isEmpty():
                return
            events = inner_events(
                as_envelopes(rows), "route", "folder_hour", "folder_path", *ROW_KEY
            )
            waiting_folders = (
                ready_files.join(loaded_files, "file_path", "left_anti")
                .select("folder_path")
                .distinct()
            )
            store.commit(
                commit_label,
                add={KNOWN_FILES: batch.unionByName(loaded_files), EVENTS: events},
                replace={WAITING_FOLDERS: waiting_folders},
            )

    if store.parts(WAITING_FOLDERS) and not store.read(WAITING_FOLDERS).isEmpty():
        load_batch(
            store.read(KNOWN_FILES).limit(0),
            generate_commit_label("retry"),
            is_retry=True,
        )
    listing = (
        with_folder_and_role(files, layout)
        .filter("role IS NOT NULL")
        .select("folder_path", "file_path", "role")
    )
    return for_each_new_batch(listing, store, trigger, load_batch)
