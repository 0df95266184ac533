"""Simulate executor loss by removing shuffle output while jobs are running."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def losing_shuffles(spark: SparkSession, every: int = 9) -> Iterator[set[int]]:
    """Unregister all shuffle output during one job in ``every``. Yield the IDs of stages observed retrying."""
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    stop_event = threading.Event()
    affected_jobs = set()
    retried_stages = set()

    def inject_failures() -> None:
        while not stop_event.wait(0.002):
            if (
                target_jobs := {
                    job_id
                    for job_id in status_tracker.getActiveJobsIds()
                    if job_id % every == 0
                }
                - affected_jobs
            ):
                map_output_tracker.removeOutputsOnExecutor("driver")
                affected_jobs.update(target_jobs)
            stages = filter(
                None,
                map(status_tracker.getStageInfo, status_tracker.getActiveStageIds()),
            )
            retried_stages.update(
                stage.stageId for stage in stages if stage.currentAttemptId > 0
            )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield retried_stages
        finally:
            stop_event.set()
        future.result()
