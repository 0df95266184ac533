"""The operators and the pipeline give the same rows if shuffle output disappears while they run."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from millrace.llm import jobs
from tests.losses import losing_shuffles

JOBS_UNDER_TEST = [
    corpus_pipeline.run,
    jobs.near_duplicate_groups,
    jobs.source_mix,
    jobs.exact_duplicate_groups,
    jobs.secret_spans,
    jobs.benchmark_overlap,
    jobs.document_languages,
    jobs.toxicity_scores,
]


def test_results_survive_the_loss_of_shuffle_output(spark, pool, data_root):
    def rows_of(job) -> Counter:
        return Counter(job(spark, f"{data_root}/sf0.001").collect())

    undisturbed = list(pool.map(rows_of, JOBS_UNDER_TEST))
    with losing_shuffles(spark) as repeated_stages:
        disturbed = list(pool.map(rows_of, JOBS_UNDER_TEST))
    assert repeated_stages
    for job, expected, actual in zip(JOBS_UNDER_TEST, undisturbed, disturbed):
        assert expected and actual == expected, job.__name__
