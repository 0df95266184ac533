"""Build and parse the node paths and JSON documents that represent offsets in the state store."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.json_objects import json_integer, json_string

# <base>/<client>/<topic>[/process]/partition-<n>. The base is non-greedy, so "/process" matches as a suffix first.
NODE_PATTERN = (
    r"(?s)\A(.*?)/([^/]+)/([^/]+)(/process)?/partition-(0|[1-9][0-9]{0,17})\z"
)


def node_path() -> Column:
    """Build the node path from ``base_path``, ``client_id``, ``kind``, ``topic`` and ``partition_id``."""
    return F.expr(
        "base_path || '/' || client_id || '/' || topic || if(kind = 'processed', '/process', '')"
        " || '/partition-' || partition_id AS node_path"
    )


def offset_document() -> Column:
    """Serialize an offset ledger row as JSON. A missing host or port is written as null."""
    return F.expr("""to_json(
            named_struct(
                'consumer', named_struct('id', client_id), 'offset', msg_offset, 'partition', partition_id,
                'broker', named_struct('host', broker_host, 'port', broker_port), 'topic', topic),
            map('ignoreNullFields', 'false')) AS doc""")


def parse_node_path(path: str = "node_path") -> dict[str, Column]:
    """Parse an offset node path into columns. All are null if the path does not match."""
    is_node = F.col(path).rlike(NODE_PATTERN)
    base, client, topic, process_suffix, partition = (
        F.when(is_node, F.regexp_extract(path, NODE_PATTERN, group))
        for group in range(1, 6)
    )
    return {
        "base_path": base,
        "client_id": client,
        "kind": F.when(process_suffix == "", "received").when(is_node, "processed"),
        "topic": topic,
        "partition_id": partition.cast("bigint"),
    }


def extract_offset_fields(fields: str = "fields") -> dict[str, Column]:
    """Extract columns from a parsed offset document. Fields that are missing or have the wrong type are null."""
    return {
        "msg_offset": json_integer(f"{fields}['offset']"),
        "broker_host": json_string(f"variant_get({fields}['broker'], '$.host')"),
        "broker_port": json_integer(
            f"variant_get({fields}['broker'], '$.port')", "int"
        ),
        "named_client": json_string(f"variant_get({fields}['consumer'], '$.id')"),
        "named_topic": json_string(f"{fields}['topic']"),
        "named_partition": json_integer(f"{fields}['partition']"),
    }
