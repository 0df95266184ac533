"""Tests that every job expressible in SQL returns the same rows as its reference query."""

from __future__ import annotations

import inspect
from functools import cache

import pytest

from millrace.jobs.catalog import JOBS
from millrace.jobs.sql import QUERIES
from millrace.plans import lookup
from millrace.sources.tables import Pace
from tests.awkward import write_edge_case_tables
from tests.comparing import ReferenceDatabase, assert_same_rows

ONE_FILE_PER_BATCH = Pace(interval_seconds=None, max_files=1)
RECOVERY_SCENARIO_JOBS = {
    "repeated_backfill": "hourly_layout_write",
    "interrupted_landing": "stream_raw_landing",
}

get_database = cache(ReferenceDatabase)


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": f"{data_root}/sf0.001",
        "awkward": write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
    }


@pytest.fixture(scope="module")
def reports(request, spark, pool, folders) -> dict:
    """Return a future for the report of each selected test case. Streaming jobs read one file per micro-batch."""

    def run_job(job: str, tables: str):
        options = (
            {"pace": ONE_FILE_PER_BATCH}
            if "pace" in inspect.signature(JOBS[job]).parameters
            else {}
        )
        return JOBS[job](spark, folders[tables], **options).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "reports" in item.fixturenames
    ]
    return {
        (case["job"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }


@pytest.mark.parametrize("job", QUERIES)
@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_job_matches_reference_query(job, tables, folders, reports):
    assert_same_rows(
        reports[job, tables].result(), get_database(folders[tables]).expected(job)
    )


@pytest.mark.parametrize(
    "job",
    [
        "consumer_lag",
        "byte_bounded_read",
        "committed_archive_scan",
        "offsets_import",
        "replay_folder_groups",
        "receiver_stream",
        "stream_archive_etl",
    ],
)
def test_job_matches_reference_query_above_broadcast_threshold(
    spark, job, folders, monkeypatch
):
    monkeypatch.setattr(lookup, "MAX_SMALL_ROWS", 0)
    tables_dir = folders["awkward"]
    assert_same_rows(
        JOBS[job](spark, tables_dir).toArrow(), get_database(tables_dir).expected(job)
    )


@pytest.mark.parametrize(("drill", "job"), RECOVERY_SCENARIO_JOBS.items())
def test_recovery_scenario_matches_uninterrupted_job(spark, folders, drill, job):
    assert_same_rows(
        JOBS[drill](spark, folders["awkward"]).toArrow(),
        get_database(folders["awkward"]).expected(job),
    )


def test_only_estimates_models_and_jobs_on_other_inputs_lack_reference_queries():
    assert set(JOBS) ^ set(QUERIES) ^ set(RECOVERY_SCENARIO_JOBS) == {
        "approx_distinct_keys",
        "payload_size_quantiles",
        "delivery_latency_quantiles",
        "traffic_forecast",
        "traffic_anomalies",
        "route_classifier",
        "live_broker_ingest",
        "ingest_rehearsal",
        "record_archive",
    }
