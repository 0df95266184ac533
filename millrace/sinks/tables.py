"""Plain Parquet output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.filesystem import Folder

# Spark's directory name for null partition values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Raise rather than overwrite if the table exists."""
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_split(
    df: DataFrame, location: str, partition_col: str, *, table: str, rest: str
) -> DataFrame:
    """Write two new tables under ``location`` in one pass, and read back their union without ``partition_col``.

    ``table`` is partitioned by ``partition_col``. Rows with a null partition value, if any, go to ``rest``.
    """
    folder = Folder(df.sparkSession, location)
    if folder.exists(rest):
        raise FileExistsError(f"{folder / rest} exists already")
    written_df = write_table(df, folder / table, [partition_col]).drop(partition_col)
    if not folder.exists(
        null_partition_dir := f"{table}/{partition_col}={_NULL_PARTITION}"
    ):
        return written_df
    folder.move(null_partition_dir, rest)
    reader = df.sparkSession.read.schema(df.schema)
    return (
        reader.parquet(folder / table)
        .unionByName(reader.parquet(folder / rest))
        .drop(partition_col)
    )
