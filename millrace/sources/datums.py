"""Decode raw Avro datums with Spark's own Avro decoder, using a schema loaded from a file."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaClass
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.avro.functions import from_avro

from millrace.filesystem import Folder
from millrace.functions.avro_frames import MAGIC, SYNC_BYTES
from millrace.functions.envelopes import encode_string_sql
from millrace.session import get_shared_dir
from millrace.sources.avro import read_records

ROUTE_FIELD = "eventType"


def read_schema(spark: SparkSession, path: str) -> str:
    """Read an Avro schema from any file system. It must be a record with a string ``eventType`` field."""
    schema_json = spark.read.text(path, wholetext=True).first().value
    schema = json.loads(schema_json)
    fields = schema.get("fields", []) if isinstance(schema, dict) else []
    route_types = [field["type"] for field in fields if field["name"] == ROUTE_FIELD]
    if [
        avro_type.get("type") if isinstance(avro_type, dict) else avro_type
        for avro_type in route_types
    ] != ["string"]:
        raise ValueError(
            f"the schema in {path} must be a record with a string {ROUTE_FIELD}"
        )
    return schema_json


@contextmanager
def decoded_datums(rows: DataFrame, schema: str) -> Iterator[DataFrame]:
    """Yield ``payload`` decoded as a struct ``record``, valid only in the block. A malformed payload fails the job.

    ``from_avro`` needs the spark-avro module, but the container file reader does not. Without the module, each
    task writes its payloads to a temporary container file, one per Avro block, which is read back and then deleted.
    """
    spark = rows.sparkSession
    if isinstance(
        getattr(spark._jvm, "org.apache.spark.sql.avro.AvroDataToCatalyst"), JavaClass
    ):
        yield rows.select(from_avro("payload", schema).alias("record"))
        return

    # The text writer copies bytes verbatim and ends each row with the line separator, here the Avro sync marker.
    sync_marker = uuid.uuid4().hex[:SYNC_BYTES]
    count_one, map_end = "chr(2)", "chr(0)"
    header = f"magic || {count_one} || {encode_string_sql('key')} || {encode_string_sql('schema')} || {map_end} || '{sync_marker}'"
    is_first_row = (
        "monotonically_increasing_id() = shiftleft(bigint(spark_partition_id()), 33)"
    )
    constants = {
        "magic": F.lit(MAGIC.decode()),
        "key": F.lit("avro.schema"),
        "schema": F.lit(schema),
    }
    blocks = rows.withColumns(constants).selectExpr(
        f"if({is_first_row}, {header}, '') || {count_one} || {encode_string_sql('string(payload)')}"
    )
    folder = Folder(spark, get_shared_dir(spark))
    temp_dir = f"millrace-{uuid.uuid4().hex}"
    try:
        blocks.write.option("maxRecordsPerFile", 0).text(
            folder / temp_dir, lineSep=sync_marker
        )
        yield read_records(spark, [folder / temp_dir], schema).select("record")
    finally:
        folder.remove_own(temp_dir)
