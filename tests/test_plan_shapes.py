"""Tests for the physical plan properties that determine whether a job scales to a large log."""

from __future__ import annotations

import re

import pytest

from millrace.jobs.catalog import JOBS


@pytest.fixture
def plan_of(spark, data_root, capsys):
    """Return a function that splits a job's formatted physical plan into one string per operator."""

    def explain_job(job: str) -> list[str]:
        report_df = JOBS[job](spark, f"{data_root}/sf0.001")
        capsys.readouterr()
        report_df.explain("formatted")
        return re.split(r"\n\(\d+\) ", capsys.readouterr().out)[1:]

    return explain_job


def find_plan_nodes(plan: list[str], operator: str) -> list[str]:
    return [node for node in plan if node.split()[0] == operator]


@pytest.mark.parametrize(
    "job",
    ["decode_envelope", "filter_event_type", "batch_counts", "event_field_profile"],
)
def test_payloads_are_decoded_once(plan_of, job):
    assert len(find_plan_nodes(plan_of(job), "ArrowEvalPython")) == 1


@pytest.mark.parametrize(
    "job",
    [
        "decode_envelope",
        "route_totals",
        "offset_bounds",
        "consumer_lag",
        "log_scan",
        "archive_log_reconcile",
    ],
)
def test_reports_do_not_shuffle_payloads(plan_of, job):
    shuffles = find_plan_nodes(plan_of(job), "Exchange")
    assert shuffles
    assert not any(re.search(r"\b(payload|events)#", shuffle) for shuffle in shuffles)


@pytest.mark.parametrize(
    "job", ["offset_gaps", "resume_offsets", "partition_assignment", "hot_keys"]
)
def test_metadata_only_jobs_prune_payload_column(plan_of, job):
    scans = find_plan_nodes(plan_of(job), "Scan")
    assert scans
    assert not any("payload" in scan for scan in scans)


@pytest.mark.parametrize(
    "job",
    ["late_messages", "byte_bounded_read", "processing_latency", "fetch_error_streaks"],
)
def test_windows_are_partitioned_by_block(plan_of, job):
    windows = find_plan_nodes(plan_of(job), "Window")
    assert windows
    assert all(
        re.search(r"windowspecdefinition\([^)]*_block#", window) for window in windows
    )


@pytest.mark.parametrize("job", ["log_scan", "offset_gaps", "late_messages"])
def test_ordered_jobs_scan_the_log_once(spark, data_root, capsys, job):
    report_df = JOBS[job](spark, f"{data_root}/sf0.001")
    report_df.collect()
    report_df.explain()
    assert capsys.readouterr().out.split("== Initial Plan ==")[0].count("FileScan") == 1


@pytest.mark.parametrize("job", ["consumer_lag", "byte_bounded_read"])
def test_log_joins_readers_before_shuffle_with_auto_broadcast_disabled(
    spark, data_root, capsys, job
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    JOBS[job](session, f"{data_root}/sf0.001").explain()
    plan = capsys.readouterr().out
    assert not re.search(r"hashpartitioning\(topic#\d+, \d+\)", plan)
    assert (
        "processed_offset"
        in plan.split("FileScan")[0].rpartition("Exchange hashpartitioning")[2]
    )


def test_byte_bounded_read_pushes_down_offset_bounds(plan_of):
    scans = find_plan_nodes(plan_of("byte_bounded_read"), "Scan")
    assert scans
    assert all(
        "GreaterThanOrEqual(msg_offset" in scan and "LessThanOrEqual(msg_offset" in scan
        for scan in scans
    )


def test_fanout_report_does_not_rescan_log_or_read_payloads(plan_of):
    plan = plan_of("route_fanout")
    assert find_plan_nodes(plan, "Scan")
    assert not any(
        "payload:binary" in scan or "message_log" in scan
        for scan in find_plan_nodes(plan, "Scan")
    )
    assert not any(
        re.search(r"\bpayload#", shuffle)
        for shuffle in find_plan_nodes(plan, "Exchange")
    )


def test_log_scan_pushes_down_topic_filter(plan_of):
    assert all(
        "EqualTo(topic,view-event)" in scan
        for scan in find_plan_nodes(plan_of("log_scan"), "Scan")
    )
