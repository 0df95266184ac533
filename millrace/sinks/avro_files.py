"""Write Avro files to many small folders from executors using PyArrow.

Spark's partitioned writer creates a directory and a Hadoop stream per partition value, and the driver then commits
those directories sequentially. With only a few envelopes per folder, that overhead dominates the write time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from millrace.filesystem import Folder
from millrace.functions import avro_frames
from millrace.functions.avro_frames import write_container
from millrace.sinks.tables import write_table
from millrace.task_files import TaskFolder

# Pickle the Avro framing module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(avro_frames)


def stage_files(
    rows: DataFrame, schema: str, folder: Folder, staging_dir: str
) -> DataFrame:
    """Write each ``datum``, encoded with ``schema``, to ``staging_dir``: one file per partition and folder ``name``.

    Returns each file's ``staged`` path and its ``target`` path in that folder. Each task attempt writes to its own
    directory, and only files from attempts that Spark commits are returned.
    """
    root = folder.root

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        location = TaskFolder(root)
        attempt_id = uuid.uuid4().hex
        files = []
        location.make(f"{staging_dir}/{attempt_id}")
        records = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for file_index, (name, folder_records) in enumerate(
            groupby(records, itemgetter(0))
        ):
            staged_path = f"{staging_dir}/{attempt_id}/{file_index}"
            with location.create(staged_path) as file:
                write_container(file, schema, map(itemgetter(1), folder_records))
            files.append(
                {
                    "staged": staged_path,
                    "target": f"{name}/part-{attempt_id}.snappy.avro",
                }
            )
        if files:
            yield pa.RecordBatch.from_pylist(files)

    sorted_rows = rows.select("name", "datum").sortWithinPartitions("name")
    return write_table(
        sorted_rows.mapInArrow(write_partition, "staged string, target string"),
        folder / f"{staging_dir}/files",
    )
