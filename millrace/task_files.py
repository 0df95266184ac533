"""Executor-side file system operations using PyArrow, for when there are too many folders to process on the driver."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from millrace.filesystem import Folder
from millrace.session import get_shuffle_partitions

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FOLDER_THREADS = 16


class TaskFolder:
    """PyArrow implementation of the ``Folder`` operations that Spark tasks need."""

    def __init__(self, root: str):
        self._fs, self._base = fs.FileSystem.from_uri(quote(root, safe=":/@"))

    def exists(self, name: str) -> bool:
        return (
            self._fs.get_file_info(f"{self._base}/{name}").type != fs.FileType.NotFound
        )

    def entries(self, name: str) -> Iterator[tuple[str, fs.FileInfo]]:
        """Yield the relative path and metadata of each direct child of a folder, including hidden files."""
        for info in self._fs.get_file_info(
            fs.FileSelector(f"{self._base}/{name}".rstrip("/"), allow_not_found=True)
        ):
            yield info.path[len(self._base) + 1 :], info

    def open(self, name: str) -> pa.NativeFile:
        return self._fs.open_input_file(f"{self._base}/{name}")

    def make(self, name: str) -> None:
        self._fs.create_dir(f"{self._base}/{name}".rstrip("/"))

    def create(self, name: str) -> pa.NativeFile:
        """Open a new file for writing. The parent folder must exist."""
        return self._fs.open_output_stream(f"{self._base}/{name}", compression=None)

    def touch(self, name: str) -> None:
        self.make(name.rpartition("/")[0])
        self.create(name).close()

    def move_file(self, source: str, target: str) -> None:
        """Move a file idempotently. Raises an error if neither the source nor the target exists."""
        if self.exists(source) or not self.exists(target):
            self.make(target.rpartition("/")[0])
            self._fs.move(f"{self._base}/{source}", f"{self._base}/{target}")

    def move(self, source: str, target: str) -> None:
        """Move a folder file by file, since object stores cannot rename folders. Files already moved are skipped."""
        self._fs.create_dir(f"{self._base}/{target}")
        for _, info in self.entries(source):
            self._fs.move(info.path, f"{self._base}/{target}/{info.base_name}")


def tasks_can_reach(folder: Folder) -> bool:
    """Return whether PyArrow supports the folder's file system. Some, such as viewfs, are Hadoop-only."""
    try:
        TaskFolder(folder.root)
    except (pa.ArrowException, OSError):
        return False
    return True


def move_if_there(folder: Folder | TaskFolder, source: str, target: str) -> None:
    if folder.exists(source):
        folder.move(source, target)


def touch(folder: Folder | TaskFolder, name: str) -> None:
    folder.touch(name)


def run_in_threads(
    action: Callable[..., None],
    folder: Folder | TaskFolder,
    arguments: Iterable[Iterable[str]],
) -> None:
    with ThreadPoolExecutor(FOLDER_THREADS) as pool:
        list(pool.map(lambda args: action(folder, *args), arguments))


def run_in_tasks(
    action: Callable[..., None], folder: Folder, arguments: DataFrame
) -> None:
    """Call ``action`` with the folder and each row's values. It must be idempotent, as task retries call it again."""
    if not tasks_can_reach(folder):
        return run_in_threads(action, folder, arguments.toLocalIterator())
    root = folder.root

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_in_threads(action, TaskFolder(root), zip(*batch.to_pydict().values()))
            yield batch.slice(0, 0)

    spark = arguments.sparkSession
    n_tasks = min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    repartitioned = arguments.repartition(n_tasks, *arguments.columns)
    repartitioned.mapInArrow(process_batches, arguments.schema).write.format(
        "noop"
    ).mode("append").save()
