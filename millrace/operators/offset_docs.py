"""Parse JSON offset documents from a state store and convert them to and from ledger entries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.json_objects import with_json_fields
from millrace.functions.offset_nodes import (
    extract_offset_fields,
    node_path,
    parse_node_path,
    offset_document,
)
from millrace.model import BROKER_COLUMNS, READER_KEY
from millrace.operators.ledger import IS_OFFSET_KIND, SEQUENCE_KEYS, current_entries
from millrace.operators.subscriptions import join_readers
from millrace.plans.lookup import hash_salt, lookup_join


def to_offset_documents(offsets: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Convert ledger rows to node paths and documents for clients that have a base path."""
    base_paths = subscriptions.filter("base_path IS NOT NULL").select(
        "client_id", "base_path"
    )
    return offsets.join(base_paths, "client_id").select(
        *READER_KEY, "kind", node_path(), offset_document()
    )


def build_current_documents(ledger: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Build a node path and document for each current offset in the ledger."""
    return to_offset_documents(
        current_entries(ledger.filter(IS_OFFSET_KIND)), subscriptions
    )


def get_latest_versions(
    docs: DataFrame, keys: Sequence[str] = ("node_path",)
) -> DataFrame:
    """Return the latest version of each node by ``write_id``."""
    return (
        docs.groupBy(*keys)
        .agg(F.max_by(F.struct(*docs.columns), "write_id").alias("row"))
        .select("row.*")
    )


def parse_documents(docs: DataFrame) -> DataFrame:
    """Parse each version's path and document, and add a ``status`` of ``ok``, ``invalid`` or ``foreign``.

    The path is the source of truth. ``agrees`` flags whether the document's client, topic and partition match it.
    """
    path_parts = parse_node_path()
    status_sql = "CASE WHEN kind IS NULL THEN 'foreign' WHEN msg_offset IS NULL THEN 'invalid' ELSE 'ok' END"
    matches_path = "named_client <=> client_id AND named_topic <=> topic AND named_partition <=> partition_id"
    return (
        with_json_fields(docs, "doc")
        .withColumns({**path_parts, **extract_offset_fields()})
        .withColumn("status", F.expr(status_sql))
        .selectExpr(
            *docs.columns,
            "status",
            *path_parts,
            *[
                f"if(status = 'ok', {name}, NULL) AS {name}"
                for name in ["msg_offset", *BROKER_COLUMNS]
            ],
            f"if(status = 'ok', {matches_path}, NULL) AS agrees",
        )
    )


def parse_history(docs: DataFrame) -> DataFrame:
    """Deduplicate and parse all document versions, flagging each node's latest with ``is_current``."""
    latest_writes = docs.groupBy("node_path").agg(
        F.expr("max(write_id) AS last_write_id")
    )
    versions = lookup_join(
        parse_documents(docs.distinct()),
        latest_writes,
        ["node_path"],
        hash_salt("write_id"),
    )
    return versions.selectExpr(
        "* EXCEPT (last_write_id)", "write_id = last_write_id AS is_current"
    )


def to_ledger_entries(parsed_docs: DataFrame) -> DataFrame:
    """Convert valid offset documents to ledger entries."""
    return parsed_docs.filter("status = 'ok'").selectExpr(
        "write_id AS entry_id",
        *SEQUENCE_KEYS,
        "msg_offset",
        *BROKER_COLUMNS,
        "written_at AS committed_at",
    )


def get_subscribed_nodes(docs: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return the parsed latest version of each offset node under its own client's base path.

    There is no fallback to an older version if the latest is invalid.
    """
    base_paths = subscriptions.select("client_id", "base_path")
    return parse_documents(get_latest_versions(docs)).join(
        base_paths, ["client_id", "base_path"], "left_semi"
    )


def build_reader_node_paths(subscriptions: DataFrame, ranges: DataFrame) -> DataFrame:
    """Build ``kind`` and ``node_path`` for the received and processed nodes of each client and assigned partition."""
    reader_nodes = join_readers(ranges, subscriptions).selectExpr(
        "*", "explode(array('received', 'processed')) AS kind"
    )
    return reader_nodes.select("*", node_path())


def get_stored_positions(
    subscriptions: DataFrame, docs: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Return each reader's log range and its received and processed offsets.

    Invalid documents are treated as missing, and their paths are listed in ``unreadable``.
    """
    latest_docs = with_json_fields(
        get_latest_versions(docs.select("write_id", "node_path", "doc")), "doc"
    )
    stored_offsets = latest_docs.select(
        "write_id",
        "node_path",
        extract_offset_fields()["msg_offset"].alias("msg_offset"),
    )
    return (
        build_reader_node_paths(subscriptions, ranges)
        .join(stored_offsets, "node_path", "left")
        .groupBy(*READER_KEY, "earliest_offset", "log_end")
        .agg(
            F.expr("max(if(kind = 'received', msg_offset, NULL)) AS received_offset"),
            F.expr("max(if(kind = 'processed', msg_offset, NULL)) AS processed_offset"),
            F.expr(
                "collect_list(if(write_id IS NOT NULL AND msg_offset IS NULL, node_path, NULL)) AS unreadable"
            ),
        )
    )


def get_merge_decisions(imported: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the outcome of upserting each imported entry into the ledger: ``inserted``, ``updated`` or ``kept``.

    A processed offset is updated if the imported offset is greater, and a received offset if the imported commit
    time is later. ``doc`` holds the imported entry.
    """
    source = imported.selectExpr(*SEQUENCE_KEYS, "struct(*) AS doc")
    current = current_entries(ledger.filter(IS_OFFSET_KIND))
    target = current.selectExpr(
        *SEQUENCE_KEYS, "msg_offset AS ledger_offset", "committed_at"
    )
    outcome_sql = """CASE WHEN ledger_offset IS NULL THEN 'inserted'
        WHEN if(kind = 'processed', doc.msg_offset > ledger_offset, doc.committed_at > committed_at) THEN 'updated'
        ELSE 'kept' END"""
    return source.join(target, SEQUENCE_KEYS, "full").selectExpr(
        *READER_KEY,
        "kind",
        "ledger_offset",
        "doc.msg_offset AS doc_offset",
        f"if({outcome_sql} = 'kept', ledger_offset, doc.msg_offset) AS merged_offset",
        f"{outcome_sql} AS outcome",
        "doc",
    )
