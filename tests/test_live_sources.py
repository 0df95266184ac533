"""Tests for live ingestion that need no broker: source options, column mapping, and state store reads and writes."""

from __future__ import annotations

import json
from contextlib import nullcontext
from unittest.mock import MagicMock

import pytest

from millrace.jobs import drills, ingest
from millrace.model import Subscription
from millrace.sources import kafka
from millrace.sources.logs import TableLog
from millrace.sources.state_store import StateStore
from tests.building import add_file, at, create_df, message, collect_sorted_rows

SUBSCRIPTION = Subscription(
    "archiver",
    "view-event,,b,b",
    None,
    "/etl",
    "state.invalid",
    "one.invalid, two.invalid",
    9093,
)
RECEIVED_NODE = "/etl/archiver/view-event/partition-0"
PROCESSED_NODE = "/etl/archiver/view-event/process/partition-0"
REPORT_COLUMNS = ["source", "n_archived", "received_offset", "processed_offset"]


def test_source_options_subscribe_to_topics_without_partition_count():
    assert kafka.build_source_options(SUBSCRIPTION) == {
        "kafka.bootstrap.servers": "one.invalid:9093,two.invalid:9093",
        "kafka.max.partition.fetch.bytes": "800000",
        "groupIdPrefix": "archiver",
        "failOnDataLoss": "true",
        "subscribe": "view-event,b",
        "startingOffsets": "earliest",
    }


def test_source_options_set_starting_offset_for_each_assigned_partition():
    options = kafka.build_source_options(
        SUBSCRIPTION._replace(partition_count=2), [("b", 1, 2**40)]
    )
    assert json.loads(options["assign"]) == {"view-event": [0, 1], "b": [0, 1]}
    assert json.loads(options["startingOffsets"]) == {
        "view-event": {"0": -2, "1": -2},
        "b": {"0": -2, "1": 2**40},
    }


def test_source_options_can_disable_fail_on_data_loss():
    assert (
        kafka.build_source_options(SUBSCRIPTION, fail_on_loss=False)["failOnDataLoss"]
        == "false"
    )


def test_kafka_records_map_to_message_log_schema(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    log_df = kafka.to_message_log(
        create_df(spark, kafka_schema, [(b"k", b"v", "t", 1, 7, at(hours=1))])
    )
    expected_df = create_df(
        spark, "message_log", [("t", 1, 7, b"k", b"v", at(hours=1))]
    )
    assert (log_df.dtypes, collect_sorted_rows(log_df)) == (
        expected_df.dtypes,
        collect_sorted_rows(expected_df),
    )


@pytest.fixture
def tables(spark, tmp_path) -> str:
    add_file(
        tmp_path,
        "subscriptions",
        [SUBSCRIPTION, SUBSCRIPTION._replace(client_id="portless", broker_port=None)],
    )
    add_file(
        tmp_path,
        "message_log",
        [
            message(offset, broker_host=f"leader-{offset}.invalid")
            for offset in (1, 2, 3)
        ],
    )
    return str(tmp_path)


def test_live_ingest_resumes_from_and_commits_to_state_store(
    spark, tables, monkeypatch
):
    nodes = {RECEIVED_NODE: b'{"offset":2}'}
    curator = MagicMock()
    stat = MagicMock(getMzxid=lambda: 1, getMtime=lambda: 0)
    curator.checkExists().forPath = lambda path: stat if path in nodes else None
    curator.getData().forPath = nodes.get
    curator.create().orSetData().creatingParentsIfNeeded().forPath = nodes.__setitem__
    monkeypatch.setattr(
        ingest.state_store, "connect", lambda *_: nullcontext(StateStore(curator))
    )
    monkeypatch.setattr(ingest, "KafkaLog", lambda *_: TableLog(spark, tables))

    assert collect_sorted_rows(
        ingest.live_broker_ingest(spark, tables, live=True), *REPORT_COLUMNS
    ) == [("brokers", 2, 3, 3)]
    assert set(nodes) == {RECEIVED_NODE, PROCESSED_NODE}
    for doc in map(json.loads, nodes.values()):
        assert (doc["offset"], doc["broker"]["host"]) == (3, "leader-3.invalid")


def test_live_ingest_without_connector_fails_instead_of_falling_back_to_tables(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(kafka, "has_kafka_connector", lambda _: False)
    with pytest.raises(RuntimeError, match="spark-sql-kafka"):
        ingest.live_broker_ingest(spark, tables)


def test_ingest_rehearsal_resumes_from_offset_dump_and_reports_table_source(
    spark, tables, tmp_path
):
    add_file(tmp_path, "offset_docs", [(1, RECEIVED_NODE, '{"offset":3}', at(hours=0))])
    assert collect_sorted_rows(
        drills.ingest_rehearsal(spark, tables), *REPORT_COLUMNS
    ) == [("tables", 1, 3, 3)]


@pytest.mark.parametrize(
    ("client_id", "problem"),
    [("portless", "broker_port is not a port"), ("stranger", "no subscription")],
)
def test_invalid_settings_are_rejected_before_connecting(
    spark, tables, client_id, problem
):
    with pytest.raises(ValueError, match=problem):
        ingest.live_broker_ingest(spark, tables, client_id=client_id, live=True)
