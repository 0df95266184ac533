"""The hourly Avro archive: ``<location>/<route>/hourly/<yyyy/MM/dd/HH>/<batch>``.

One Spark job writes a batch's files for all routes and hours to a staging folder. The batch folders are then moved
into place, committed to the manifest, and given success markers, in that order. The manifest update is the
commit point: no marker is written before it, and if the job is interrupted after it, ``recover`` writes the
missing markers.

The archive is append-only and already archived messages are skipped, so readers see each message exactly once
whether they rely on the success markers or on the manifest.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import task_files
from millrace.filesystem import Folder
from millrace.functions.archive_paths import (
    SUCCESS_MARKER,
    Layout,
    decode_uri,
    hour_path,
    encode_route_folder,
)
from millrace.functions.envelopes import AVRO_SCHEMA, encode_payload, fill_event_nulls
from millrace.functions.times import UNKNOWN, hour_label
from millrace.model import ARCHIVE_ROOT, MESSAGE_ID_COLUMNS
from millrace.operators.listing import summarize_batch_folders
from millrace.plans.lookup import hash_salt, lookup_join
from millrace.session import checkpoint
from millrace.sinks.avro_files import stage_files
from millrace.sinks.store import (
    COMMIT_NAME_PATTERN,
    StepListener,
    Store,
    Table,
    Transaction,
    ignore_step,
    generate_commit_label,
)
from millrace.sources.archive import list_files
from millrace.sources.avro import (
    to_envelopes,
    to_envelope_record,
    read_records,
    create_record_writer,
)

logger = logging.getLogger(__name__)

# Folder names are paths relative to the archive location, so the archive can be moved.
FOLDERS = Table(
    "folders",
    "name string, job string, route string, hour_label string",
    order=("name",),
)
FAILED = Table("failed", "name string")

SMALL_BATCH_BYTES = 64 << 20
SMALL_BATCH_TASKS = 16
MESSAGES_PER_FILE = 500_000
# A streaming batch has one or two folders per route, too few to justify the overhead of launching tasks.
MAX_DRIVER_FOLDERS = 32

_STAGING_DIR = "_staging"
_SETTLED = "_SETTLED"
_RESERVATION_PATH = "_tables/_reserved"
# Not a valid Avro field name, so it cannot collide with a record field.
_TARGET = "to-folder"


def _repartition_by_hour(rows: DataFrame, size_bytes: int | None) -> DataFrame:
    """Repartition so that a low-volume hour produces one file and a high-volume hour is split across tasks.

    Small batches have no skew to split, and a rebalance would leave one task writing all their files sequentially.
    """
    if size_bytes is not None and size_bytes <= SMALL_BATCH_BYTES:
        return rows.repartition(SMALL_BATCH_TASKS, _TARGET)
    return rows.hint("rebalance", F.col(_TARGET))


def deduplicate_and_repartition(rows: DataFrame) -> DataFrame | None:
    """Deduplicate log rows, add ``hour_label``, and repartition for ``write(gather=False)``.

    Duplicates fall in the same hour, so a single shuffle of the compact payloads both groups by hour and deduplicates.
    High-volume hours are salted by message ID. Returns None if the input is empty.
    """
    rows = rows.select("*", hour_label())
    n_buckets_sql = f"ceil(count / {MESSAGES_PER_FILE})"
    hot_hours_sql = f"map_from_entries(collect_list(if({n_buckets_sql} > 1, struct(hour_label, {n_buckets_sql}), NULL)))"
    hourly_counts = rows.groupBy("hour_label").count().coalesce(1)
    n_rows, n_hours, buckets_json = hourly_counts.selectExpr(
        "sum(count)", "count(*)", f"to_json({hot_hours_sql})"
    ).first()
    if not n_hours:
        return None
    n_tasks = max(min(n_hours, SMALL_BATCH_TASKS), 2 * n_rows // MESSAGES_PER_FILE)
    n_buckets = F.coalesce(
        F.try_element_at(
            F.from_json(F.lit(buckets_json), "map<string, int>"), "hour_label"
        ),
        F.lit(1),
    )
    salted = rows.withColumn("slot", F.pmod(F.xxhash64(*MESSAGE_ID_COLUMNS), n_buckets))
    file_keys = ["hour_label", "slot"]
    return (
        salted.repartition(n_tasks, *file_keys)
        .dropDuplicates([*file_keys, *MESSAGE_ID_COLUMNS])
        .drop("slot")
    )


class ArchiveBatch:
    """A single archive commit. Rows written through ``tables`` are committed atomically with its folders."""

    def __init__(self, archive: Archive, transaction: Transaction, job: str):
        self.tables = transaction
        self.staging = f"{_STAGING_DIR}/{transaction.name}"
        self.placed: DataFrame | None = None
        self._archive = archive
        self._job = job

    def write(
        self,
        envelopes: DataFrame,
        *,
        size_bytes: int | None = None,
        gather: bool = True,
    ) -> None:
        """Write ``events`` partitioned by ``route`` and ``hour_label``. ``event_type`` defaults to the route if absent.

        Pass the envelopes' total ``size_bytes`` if known. Set ``gather=False`` to preserve a partitioning that is
        already tuned for output file size.
        """
        record = to_envelope_record(
            "event_type" if "event_type" in envelopes.columns else "route"
        )
        self.write_records(
            envelopes.withColumn("record", record),
            AVRO_SCHEMA,
            size_bytes=size_bytes,
            gather=gather,
        )

    def write_records(
        self,
        rows: DataFrame,
        schema: str,
        *,
        size_bytes: int | None = None,
        gather: bool = True,
    ) -> None:
        """Like ``write``, but for a ``record`` struct column with any Avro schema."""
        rows = rows.select("record", hour_path(encode_route_folder()).alias(_TARGET))
        self._stage(_repartition_by_hour(rows, size_bytes) if gather else rows, schema)
        staged_paths = self._archive.folder.glob(f"{self.staging}/{_TARGET}=*")
        names = [
            f"{unquote(path.partition(f'{_TARGET}=')[2])}/{self.tables.name}"
            for path in staged_paths
        ]
        self._place(self._archive.listed(staged=staged_paths, name=names))

    def write_folders(self, envelopes: DataFrame, folders: DataFrame) -> None:
        """Create a folder for each distinct ``name`` in ``folders``, even if empty, and write envelopes by ``name``.

        There may be a folder for every batch in an archive's history, so all per-folder work runs on executors.
        """
        location = self._archive.folder
        if not task_files.tasks_can_reach(location):
            logger.warning(
                "PyArrow cannot reach %s, so writing many folders there is slow",
                location.root,
            )
            return self._write_folders_through_hadoop(envelopes, folders)
        filled = envelopes.withColumn(
            "events", fill_event_nulls("coalesce(events, array())")
        )
        rows = filled.select(
            "name", encode_payload("coalesce(event_type, '')", "events").alias("datum")
        )
        staged_files = stage_files(
            rows.hint("rebalance", F.col("name")), AVRO_SCHEMA, location, self.staging
        )
        self._enter(folders.select("name").distinct())
        task_files.run_in_tasks(task_files.TaskFolder.move_file, location, staged_files)

    def _write_folders_through_hadoop(
        self, envelopes: DataFrame, folders: DataFrame
    ) -> None:
        rows = envelopes.select(
            to_envelope_record("event_type").alias("record"),
            F.md5("name").alias(_TARGET),
        )
        self._stage(_repartition_by_hour(rows, None), AVRO_SCHEMA)
        staged_path = F.concat(F.lit(f"{self.staging}/{_TARGET}="), F.md5("name"))
        self._place(folders.select(staged_path.alias("staged"), "name").distinct())

    def _stage(self, rows: DataFrame, schema: str) -> None:
        create_record_writer(rows, schema, _TARGET).save(
            self._archive.folder / self.staging
        )

    def _place(self, folders: DataFrame) -> None:
        self._enter(folders)
        self._archive.for_each(task_files.move_if_there, folders, "staged", "name")

    def _enter(self, folders: DataFrame) -> None:
        manifest_columns = {
            "job": F.lit(self._job),
            "route": decode_uri("split_part(name, '/', 1)"),
            "hour_label": F.regexp_extract("name", "(?s)/hourly/(.*)/", 1),
        }
        self.tables.add(FOLDERS, folders.withColumns(manifest_columns))
        self.placed = folders


class Archive:
    """An archive stored at ``location``. Input and output ``folder_path`` values use ``root`` as the prefix instead."""

    def __init__(self, spark: SparkSession, location: str, root: str = ARCHIVE_ROOT):
        self.spark = spark
        self.layout = Layout(root, undated=True)
        self.folder = Folder(spark, location)
        self.store = Store(spark, self.folder / "_tables")

    def folders(self) -> DataFrame:
        """Return the manifest: ``folder_path``, ``job``, ``route`` and ``hour_label`` for each committed folder."""
        return self._read_with_paths(FOLDERS)

    def failed(self) -> DataFrame:
        """Return the purge list: folders that were incomplete at the last ``list_failed`` call."""
        return self._read_with_paths(FAILED)

    def name_of(self, folder_path: str = "folder_path") -> Column:
        """Return a folder's path relative to the archive location."""
        return F.expr(f"substr({folder_path}, {len(self.layout.root) + 2}) AS name")

    def read(self, condition: Column | str = "true") -> DataFrame:
        """Read envelopes from folders whose manifest row matches ``condition``, with that row and the file ``uri``."""
        return to_envelopes(self.read_records(AVRO_SCHEMA, condition))

    def read_records(self, schema: str, condition: Column | str = "true") -> DataFrame:
        """Like ``read``, but return a ``record`` struct column with any Avro schema.

        The scan takes one input path per selected hour, regardless of its batch count, and lists no other hours.
        """
        selected = (
            self.folders()
            .filter(condition)
            .withColumn("location", F.concat(F.lit(f"{self.folder.root}/"), "name"))
        )
        hour_dir = F.regexp_replace("location", r"/[^/]+\z", "")
        is_batch = F.col("name").rlike(rf"/{COMMIT_NAME_PATTERN}\z")
        hour_dirs, all_are_batches = selected.agg(
            F.collect_set(hour_dir), F.every(is_batch)
        ).first()
        # Failed folders from other writers may contain unreadable files, so avoid opening them.
        path_pattern = rf"/{COMMIT_NAME_PATTERN}/[^/]+\z" if all_are_batches else ""
        records = read_records(
            self.spark, hour_dirs, schema, path_pattern, recursiveFileLookup="true"
        )
        with_location = records.selectExpr(
            "uri", "record", "substring_index(uri, '/' || file_name, 1) AS location"
        )
        return lookup_join(
            with_location, selected.drop("name"), ["location"], hash_salt("uri")
        ).drop("location")

    @contextmanager
    def batch(
        self, job: str, label: str | None = None, on_step: StepListener = ignore_step
    ) -> Iterator[ArchiveBatch]:
        """Yield a batch and commit it on exit. ``on_step`` gets ``written`` before the commit and ``marked`` after."""
        for other_job in set(self.folder.children(_RESERVATION_PATH)) - {job}:
            raise ValueError(
                f"{self.folder.root} was written by {other_job}, and cannot tell which messages it has"
            )
        with self.store.transaction(label or generate_commit_label(job)) as transaction:
            batch = ArchiveBatch(self, transaction, job)
            yield batch
            transaction.wait()
            on_step("written")
        if batch.placed is not None:
            self._mark(batch.placed)
            self.folder.remove_own(batch.staging)
        logger.info("Committed batch %s to %s", transaction.name, self.folder.root)
        on_step("marked")

    def reserve(self, job: str) -> None:
        """Reserve the location for a job that rewrites another archive. Fail if it has folders from other jobs.

        Existing folders cannot be removed, so marker-based readers would see every envelope twice. Rewritten
        envelopes have no offsets to deduplicate on, so no other job may append to the location afterwards.
        """
        reservation = f"{_RESERVATION_PATH}/{job}"
        if not self.folder.exists(reservation) and self.folder.glob("*/hourly"):
            raise FileExistsError(
                f"{job} writes a whole new archive, but {self.folder.root} has folders already"
            )
        self.folder.touch(reservation)

    def recover(self) -> None:
        """Write missing success markers for batches that were interrupted after their commit."""
        for name in self.folder.children(_STAGING_DIR):
            recovery_marker = f"{_STAGING_DIR}/{name}/{_SETTLED}"
            if self.store.is_committed(name) and not self.folder.exists(
                recovery_marker
            ):
                self._mark(self.store.written_by(name, FOLDERS))
                self.folder.touch(recovery_marker)

    def list_failed(self) -> None:
        """Refresh ``failed`` with leftover staging folders and any writer's batch folders that lack a success marker.

        Nothing is deleted. Cleanup is left to the storage administrator, who can confirm that no writer is active.
        """
        incomplete = self.listed(name=self.folder.glob(f"{_STAGING_DIR}/*"))
        if self.folder.glob("*/hourly") and task_files.tasks_can_reach(self.folder):
            folders = summarize_batch_folders(
                list_files(self.spark, self.folder.root, self.layout.root), self.layout
            )
            incomplete = checkpoint(
                incomplete.union(
                    folders.filter("NOT is_complete").select(self.name_of())
                )
            )
        else:
            for name in filter(
                lambda name: not self.store.is_committed(name),
                self.folder.children(_STAGING_DIR),
            ):
                incomplete = incomplete.union(
                    self.listed(
                        name=self.folder.glob(f"*/hourly/{{*/*/*/*,{UNKNOWN}}}/{name}")
                    )
                )
        changes = incomplete
        if self.store.parts(FAILED):
            changes = (
                incomplete.union(self.store.read(FAILED))
                .groupBy("name")
                .count()
                .filter("count = 1")
            )
        if not changes.isEmpty():
            logger.warning(
                "The list of folders in %s that were never completed has changed",
                self.folder.root,
            )
            self.store.commit(
                generate_commit_label("failed"), replace={FAILED: incomplete}
            )

    def listed(self, **columns: list[str]) -> DataFrame:
        """Create a DataFrame of string columns from directory listing results."""
        return self.spark.createDataFrame(
            pa.table(columns, pa.schema(dict.fromkeys(columns, pa.string())))
        )

    def for_each(
        self, action: Callable[..., None], folders: DataFrame, *arg_exprs: str
    ) -> None:
        """Call ``action`` per row with the archive folder and ``arg_exprs``. Small local inputs run on the driver."""
        call_args = folders.selectExpr(*arg_exprs)
        local_args = (
            call_args.take(MAX_DRIVER_FOLDERS + 1) if folders.isLocal() else None
        )
        if local_args is not None and len(local_args) <= MAX_DRIVER_FOLDERS:
            task_files.run_in_threads(action, self.folder, local_args)
        else:
            task_files.run_in_tasks(action, self.folder, call_args)

    def _mark(self, folders: DataFrame) -> None:
        self.for_each(
            task_files.touch, folders, f"name || '/{SUCCESS_MARKER}' AS marker"
        )

    def _read_with_paths(self, table: Table) -> DataFrame:
        return self.store.read(table).withColumn(
            "folder_path", F.concat(F.lit(f"{self.layout.root}/"), "name")
        )
