"""Read a file system archive from any writer as the tables ``archive_files`` and ``archive_rows``.

Spark's own listing hides marker files and empty directories, so tasks list through PyArrow, which must be able to
access the location.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.filesystem import Folder
from millrace.functions import avro_frames
from millrace.functions.avro_frames import DAMAGED, SOUND, validate_container
from millrace.model import ARCHIVE_ROOT, SCHEMAS
from millrace.plans.lookup import join_stored_lookup
from millrace.plans.ordered import offset_block_id
from millrace.session import write_scratch_table, get_shuffle_partitions
from millrace.sources.avro import read_avro
from millrace.task_files import TaskFolder

# Pickle the validation code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(avro_frames)

# The depths of the year, day and hour directories in <route>/hourly/<yyyy>/<MM>/<dd>/<HH>.
PARALLEL_LISTING_DEPTHS = (3, 5, 6)
FILES_PER_SCAN = 50_000


def list_files(
    spark: SparkSession, location: str, root: str = ARCHIVE_ROOT
) -> DataFrame:
    """Recursively list the files and directories under ``location``, with paths rebased onto ``root``.

    The listing is parallelized by repartitioning across all tasks at the year, day and hour levels.
    """
    uri = Folder(spark, location).root
    columns = [
        ("file_path", pa.string()),
        ("is_dir", pa.bool_()),
        ("size_bytes", pa.int64()),
    ]
    schema = pa.schema([*columns, ("modified_at", pa.timestamp("us", "UTC"))])

    def walk(folder: TaskFolder, name: str, max_depth: float) -> Iterator[dict]:
        for child, info in folder.entries(name):
            is_dir = info.type == fs.FileType.Directory
            yield dict(
                zip(schema.names, (f"/{child}", is_dir, info.size or 0, info.mtime))
            )
            if is_dir and max_depth > 1:
                yield from walk(folder, child, max_depth - 1)

    def expand_listing(listing: DataFrame, depths: tuple[int, float]) -> DataFrame:
        def list_subtrees(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            folder = TaskFolder(uri)
            for batch in batches:
                yield batch.cast(schema)
                for path in batch.filter(batch["is_dir"])["file_path"].to_pylist():
                    if path.count("/") == depths[0]:
                        yield pa.RecordBatch.from_pylist(
                            list(walk(folder, path[1:], depths[1] - depths[0])), schema
                        )

        partitioned = (
            listing.repartition(n_tasks, "file_path") if depths[0] else listing
        )
        return partitioned.mapInArrow(list_subtrees, SCHEMAS["archive_files"])

    n_tasks = min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    root_df = (
        spark.range(1, numPartitions=1)
        .selectExpr("''", "true", "0L", "timestamp(NULL)")
        .toDF(*schema.names)
    )
    listing = reduce(
        expand_listing,
        zip((0, *PARALLEL_LISTING_DEPTHS), (*PARALLEL_LISTING_DEPTHS, math.inf)),
        root_df,
    )
    return listing.filter("file_path <> ''").withColumn(
        "file_path", F.concat(F.lit(root), "file_path")
    )


def _validate_avro_frames(files: DataFrame, uri: str, root: str) -> DataFrame:
    """Validate the framing of each non-hidden Avro file and return ``file_path``, ``state`` and ``n_records``."""

    def validate_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = TaskFolder(uri)
        for batch in batches:
            results = []
            for path in batch["file_path"].to_pylist():
                with folder.open(path[len(root) + 1 :]) as file:
                    results.append(validate_container(file, file.size()))
            yield pa.record_batch(
                [batch["file_path"], *map(list, zip(*results))],
                ["file_path", "state", "n_records"],
            )

    spark = files.sparkSession
    is_hidden = F.expr(f"substr(file_path, {len(root) + 1}) RLIKE '/[._]'")
    visible = files.filter("NOT is_dir AND file_path LIKE '%.avro'").filter(~is_hidden)
    partitioned = visible.repartition(
        min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
        "file_path",
    )
    return write_scratch_table(
        partitioned.mapInArrow(
            validate_files, "file_path string, state string, n_records bigint"
        )
    )


def _scan_files(files: DataFrame, uri: str, root: str) -> DataFrame:
    """Read the decodable records into a scratch table, with ``read_order`` consecutive within each split."""
    paths = [uri + path[len(root) :] for (path,) in files.select("file_path").collect()]
    event = "struct(make_valid_utf8(e.event_type) AS event_type, make_valid_utf8(e.msg) AS msg)"
    df = read_avro(files.sparkSession, paths, ignoreCorruptFiles="true").select(
        F.concat(F.lit(root), F.expr(f"substr(uri, {len(uri) + 1})")).alias(
            "file_path"
        ),
        "split_start",
        F.monotonically_increasing_id().alias("read_order"),
        F.expr("make_valid_utf8(event_type) AS event_type"),
        F.expr(f"transform(events, e -> {event}) AS event_list"),
    )
    return write_scratch_table(df)


def read_files(
    files: DataFrame, location: str, root: str = ARCHIVE_ROOT
) -> tuple[DataFrame, DataFrame]:
    """Return ``archive_rows`` for the non-hidden Avro files, and ``file_path`` and ``state`` of the unreadable ones.

    A file is ``foreign`` if its records are not envelopes. It is ``damaged`` if its framing is corrupt or it yields
    fewer records than its blocks declare. Neither kind contributes any rows. Files are scanned in batches,
    so the driver never collects the full listing.
    """
    uri = Folder(files.sparkSession, location).root
    file_states = _validate_avro_frames(files, uri, root)
    valid_files = file_states.filter(f"state = '{SOUND}' AND n_records > 0")
    n_scans = valid_files.count() // FILES_PER_SCAN + 1
    scans = (
        _scan_files(
            valid_files.filter(f"pmod(xxhash64(file_path), {n_scans}) = {n}"), uri, root
        )
        for n in range(n_scans)
    )
    records = reduce(DataFrame.union, scans)

    splits = (
        records.groupBy("file_path", "split_start")
        .agg(F.expr("count(*) AS n_rows"), F.expr("max(read_order) AS last_order"))
        .selectExpr(
            "file_path",
            "split_start",
            "sum(n_rows) OVER (PARTITION BY file_path ORDER BY split_start) - last_order - 1 AS shift",
            "sum(n_rows) OVER (PARTITION BY file_path) AS n_records",
        )
    )
    complete_splits = write_scratch_table(
        splits.join(valid_files, ["file_path", "n_records"], "left_semi")
    )
    joined = join_stored_lookup(
        records,
        complete_splits,
        ["file_path", "split_start"],
        offset_block_id("read_order"),
    )
    undecodable = valid_files.join(
        complete_splits, "file_path", "left_anti"
    ).withColumn("state", F.lit(DAMAGED))
    return (
        joined.selectExpr(
            "file_path", "read_order + shift AS row_no", "event_type", "event_list"
        ),
        file_states.filter(f"state <> '{SOUND}'").union(undecodable).drop("n_records"),
    )


def read_rows(
    spark: SparkSession, location: str, root: str = ARCHIVE_ROOT
) -> DataFrame:
    """Read the envelopes of all readable Avro files under ``location``, each with its row number in its file."""
    return read_files(list_files(spark, location, root), location, root)[0]
