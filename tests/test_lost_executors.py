"""Tests that jobs produce the expected results when shuffle output is lost mid-run."""

from __future__ import annotations

from millrace.jobs.catalog import JOBS
from tests.comparing import ReferenceDatabase, assert_same_rows
from tests.losses import losing_shuffles

# Jobs that write output, iterate, or assign row numbers, and so could be affected by a stage retry.
JOBS_AT_RISK = [
    "stream_archive_etl",
    "incremental_archive_run",
    "receiver_stream",
    "route_fanout",
    "replay_folder_groups",
    "advance_offsets",
    "pack_envelopes",
    "byte_bounded_read",
]


def test_results_match_reference_after_shuffle_output_loss(spark, pool, data_root):
    data_dir = f"{data_root}/sf0.001"
    with losing_shuffles(spark) as retried_stages:
        reports = list(
            pool.map(lambda job: JOBS[job](spark, data_dir).toArrow(), JOBS_AT_RISK)
        )
    assert retried_stages
    reference_db = ReferenceDatabase(data_dir)
    for job, report in zip(JOBS_AT_RISK, reports):
        assert_same_rows(report, reference_db.expected(job))
