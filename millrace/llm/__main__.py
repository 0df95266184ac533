"""CLI entry point: ``python -m millrace.llm <job> <folder> [--report <path>]``."""

from millrace.cli import Program, main
from millrace.llm import jobs

_JOBS = (
    jobs.document_languages,
    jobs.exact_duplicate_groups,
    jobs.near_duplicate_groups,
    jobs.benchmark_overlap,
    jobs.source_mix,
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.license_notices,
    jobs.secret_spans,
    jobs.page_verdicts,
)
CORPUS_CLI = Program(
    "millrace.llm",
    "Report on a corpus of training documents.",
    {job.__name__: job for job in _JOBS},
)

if __name__ == "__main__":
    main(program=CORPUS_CLI)
