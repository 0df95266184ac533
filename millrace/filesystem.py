"""Directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """File system operations relative to a root directory. Never reads or writes file contents."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark._jvm
        self._path_type = getattr(jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path_type(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._jvm = jvm
        self.root = self._fs.makeQualified(self._path_type(path)).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _path(self, name: str):
        return self._path_type(self / name)

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching ``pattern``, relative to the root."""
        statuses = self._fs.globStatus(self._path(pattern))
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetch all paths as one "{path,path}" string; a JVM call per path is slow with thousands of entries.
        joined_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return sorted(f",{joined_paths[1:-1]}".split(f",{self.root}/")[1:])

    def children(self, name: str) -> list[str]:
        return [path.removeprefix(f"{name}/") for path in self.glob(f"{name}/*")]

    def size(self, name: str) -> int:
        return self._fs.getContentSummary(self._path(name)).getLength()

    def touch(self, name: str) -> bool:
        """Create an empty file. Return False if it already exists."""
        return self._fs.createNewFile(self._path(name))

    def move(self, source: str, target: str) -> None:
        destination = self._path(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not move {self / source} to {self / target}")

    def remove_own(self, name: str) -> None:
        """Recursively delete a directory. Use only for uniquely named directories the caller created in this run."""
        self._fs.delete(self._path(name), True)
