"""Read and write Avro container files of envelopes or of records with an arbitrary schema."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F

from millrace.functions.archive_paths import decode_uri
from millrace.functions.envelopes import AVRO_SCHEMA
from millrace.model import EVENTS_TYPE

# Spark ships this class in its core; the short name "avro" would also need the spark-avro module.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

_ENVELOPE_FIELDS = (
    "eventType string, value array<struct<eventType: string, msg: string>>"
)


def to_envelope_record(event_type_col: str = "event_type") -> Column:
    """Build a record in the payload schema from ``event_type_col`` and ``events``.

    The schema is non-nullable, so nulls become empty values. Spark would otherwise log a warning for each file.
    """
    event = (
        "struct(coalesce(e.event_type, '') AS eventType, coalesce(e.msg, '') AS msg)"
    )
    events = f"transform(coalesce(events, array()), e -> {event})"
    return F.expr(
        f"struct(coalesce({event_type_col}, '') AS eventType, {events} AS value)"
    )


def to_envelopes(records: DataFrame) -> DataFrame:
    """Flatten the payload struct ``record`` into ``event_type`` and ``events``, keeping the other columns."""
    envelope_exprs = [
        "record.eventType AS event_type",
        f"cast(record.value AS {EVENTS_TYPE}) AS events",
    ]
    return records.selectExpr(*envelope_exprs, "* EXCEPT (record)")


def create_record_writer(
    df: DataFrame, schema: str, *partition_by: str
) -> DataFrameWriter:
    """Create a Snappy Avro writer for the struct ``record``. Partition columns go into paths, not files."""
    writer = df.select("record.*", *partition_by).write.format(AVRO_FORMAT)
    return writer.options(avroSchema=schema, compression="snappy").partitionBy(
        *partition_by
    )


def create_envelope_writer(envelopes: DataFrame) -> DataFrameWriter:
    """Create a writer for ``event_type`` and ``events`` using the payload schema."""
    return create_record_writer(
        envelopes.withColumn("record", to_envelope_record()), AVRO_SCHEMA
    )


def _load_with_file_metadata(
    reader: DataFrameReader, paths: Sequence[str], uri_regex: str = ""
) -> DataFrame:
    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
    df = reader.format(AVRO_FORMAT).load(escaped_paths)
    return df.filter(F.col("_metadata.file_path").rlike(uri_regex)).select(
        F.struct(*df.columns).alias("record"),
        decode_uri("_metadata.file_path").alias("uri"),
        "_metadata.file_name",
        F.expr("_metadata.file_block_start AS split_start"),
    )


def read_records(
    spark: SparkSession,
    paths: Sequence[str],
    schema: str,
    uri_regex: str = "",
    **options: str,
) -> DataFrame:
    """Read each ``record`` with the ``uri``, ``file_name`` and ``split_start`` of its source file.

    Only files whose URI matches ``uri_regex`` are opened.
    """
    return _load_with_file_metadata(
        spark.read.options(avroSchema=schema, **options), paths, uri_regex
    )


def read_avro(spark: SparkSession, paths: Sequence[str], **options: str) -> DataFrame:
    """Like ``read_records``, but return envelopes. Files may reorder the payload fields or have extra ones."""
    return to_envelopes(
        _load_with_file_metadata(
            spark.read.schema(_ENVELOPE_FIELDS).options(**options), paths
        )
    )
