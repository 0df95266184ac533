"""End-to-end tests of the jobs and pipeline on sample, edge-case and empty tables."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from millrace.llm import jobs, statements
from tests.building import create_df, collect_sorted_rows
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    generate_text,
    with_conflicting_columns,
)

JOBS = [
    jobs.source_mix,
    jobs.benchmark_overlap,
    jobs.license_notices,
    jobs.toxicity_scores,
    jobs.near_duplicate_groups,
    jobs.quality_scores,
    jobs.secret_spans,
    jobs.exact_duplicate_groups,
    jobs.document_languages,
]
STAGES = dict(corpus_pipeline.STAGES)
QUESTION = generate_text("question", 30)

EDGE_CASE_ROWS = [
    *(
        (n, text, [None, "aa"][n % 2], [None, "x", "y"][n % 3])
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ),
    *[(20, generate_text(20, 30), "aa", "x")] * 2,
    (20, generate_text(21, 30, "bb"), "bb", "y"),
    (None, generate_text(22, 30), "aa", "x"),
    (None, None, None, None),
    (23, generate_text(23, 200_000), "aa", "y"),
]


def write_tables(spark, data_dir: Path, rows: list[tuple]) -> str:
    docs = with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))
    labels = (
        [(0, 1, 1), (4, 0, None), (20, 1, 0), (20, 0, 1), (None, None, 1), (99, 1, 0)]
        if rows
        else []
    )
    items = [(1, QUESTION), (1, QUESTION), (None, "x"), (2, None)] if rows else []
    docs.write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, "doc_id bigint, quality int, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_df(spark, "item_id bigint, text string", items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def results(request, spark, pool, tmp_path_factory) -> dict:
    """Submit each selected job or stage on the edge-case or empty tables and return the futures."""
    rows = {"awkward": EDGE_CASE_ROWS, "empty": []}
    data_dirs = {
        name: write_tables(spark, tmp_path_factory.mktemp(name), rows[name])
        for name in rows
    }

    def run_step(step, tables: str) -> pa.Table:
        data_dir = data_dirs[tables]
        docs = jobs.read_corpus_table(spark, data_dir)
        return (
            STAGES[step](spark, docs, data_dir)
            if step in STAGES
            else step(spark, data_dir)
        ).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    return {
        (case["step"], case["tables"]): pool.submit(run_step, **case) for case in cases
    }


@pytest.mark.parametrize("step", JOBS)
@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_report_has_one_row_per_input_row(step, tables, results):
    report = results[step, tables].result()
    assert Counter(report["doc_id"].to_pylist()) == Counter(
        row[0] for row in EDGE_CASE_ROWS if tables == "awkward"
    )
    if "score" in report.column_names:
        assert all(0 <= score <= 1 for score in report["score"].to_pylist())


@pytest.mark.parametrize("step", STAGES)
@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_stage_leaves_retained_rows_unchanged(step, tables, results):
    output = results[step, tables].result()
    input_columns = ["doc_id", "text", "lang", "source", *CONFLICTING_COLUMNS]
    assert output.column_names == input_columns + ["copy_no"] * (step == "mixing")
    assert {
        tuple(row.values()) for row in output.select(input_columns).to_pylist()
    } <= {(*r, *CONFLICTING_COLUMNS) for r in EDGE_CASE_ROWS}
    expected_counts = {
        "language_id": 9,
        "exact_dedup": 11,
        "near_dedup": 13,
        "decontamination": 14,
    }
    assert output.num_rows == (
        0 if tables == "empty" else expected_counts.get(step, max(output.num_rows, 1))
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_rows = [
        (n, generate_text(n, 200, ["aa", "bb"][n % 2]), ["aa", "bb"][n % 2], "web")
        for n in range(20)
    ]
    texts_to_drop = [
        "1234 5678",
        clean_rows[0][1].replace(" ", "", 9),
        f"{clean_rows[2][1]} again",
        f"{generate_text(-1, 99)} {QUESTION}",
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        clean_rows
        + [(100 + n, text, "aa", "web") for n, text in enumerate(texts_to_drop)],
    )
    copy_counts = Counter(
        doc_id
        for (doc_id,) in collect_sorted_rows(
            corpus_pipeline.run(spark, data_dir), "doc_id"
        )
    )
    assert (
        set(copy_counts) == set(range(20))
        and copy_counts.total() == 30
        and max(copy_counts.values()) == 2
    )


def test_near_duplicate_groups_keeps_all_rows_with_representative_id(spark, tmp_path):
    data_dir = write_tables(
        spark,
        tmp_path,
        [(1, "same"), (1, "same"), (2, "SAME"), (None, "same"), (None, "alone")],
    )
    report = collect_sorted_rows(
        jobs.near_duplicate_groups(spark, data_dir), "doc_id", "component_id", "kept"
    )
    assert report == [
        (None, None, True),
        (None, 1, False),
        (1, 1, True),
        (1, 1, True),
        (2, 1, False),
    ]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.exact_duplicate_groups, statements.EXACT_DUPLICATE_GROUPS_SQL),
        (jobs.benchmark_overlap, statements.BENCHMARK_OVERLAP_SQL),
        (jobs.near_duplicate_groups, statements.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["exact", "overlap", "near"],
)
def test_job_matches_reference_sql(spark, data_root, job, statement):
    data_dir = f"{data_root}/sf0.01"
    database = duckdb.connect()
    for name in ("documents", "benchmark"):
        database.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    assert_same_rows(job(spark, data_dir).toArrow(), pa.table(database.sql(statement)))


@pytest.mark.parametrize(
    ("job", "table", "rows", "truth", "answer"),
    [
        # Some low-quality sample documents are labelled toxic but no longer contain any toxic words.
        (
            jobs.toxicity_scores,
            "labels",
            "quality = 1 OR toxic = 0",
            "toxic",
            "predicted",
        ),
        (jobs.quality_scores, "labels", "true", "quality", "predicted"),
        (jobs.document_languages, "documents", "true", "lang", "lang_pred"),
    ],
)
def test_classifier_meets_per_class_recall_and_accuracy_on_held_out_documents(
    spark, data_root, job, table, rows, truth, answer
):
    data_dir = f"{data_root}/sf0.1"
    predictions = (
        job(spark, data_dir)
        .filter("held_out")
        .join(jobs.read_corpus_table(spark, data_dir, table), "doc_id")
    )
    recalls = collect_sorted_rows(
        predictions.filter(rows)
        .groupBy(truth)
        .agg(F.expr(f"avg(int({answer} = {truth}))"))
    )
    assert len(recalls) > 1 and all(recall >= 0.97 for _, recall in recalls), recalls
    assert predictions.selectExpr(f"avg(int({answer} = {truth}))").first()[0] >= 0.98


@pytest.mark.parametrize(
    "job", [jobs.toxicity_scores, jobs.quality_scores, jobs.document_languages]
)
def test_held_out_labels_do_not_leak_into_training(spark, data_root, tmp_path, job):
    data_dir = f"{data_root}/sf0.001"
    report = job(spark, data_dir)
    is_held_out = F.col("doc_id").isin(
        [
            doc_id
            for (doc_id,) in collect_sorted_rows(report.filter("held_out"), "doc_id")
        ]
    )
    flipped_labels = {
        name: F.when(is_held_out, 1 - F.col(name)).otherwise(F.col(name))
        for name in ("quality", "toxic")
    }
    doc_overrides = {
        "lang": F.when(is_held_out, "other").otherwise(F.col("lang")),
        "source": F.lit("other"),
    }
    for name, overrides in {
        "labels": flipped_labels,
        "documents": doc_overrides,
    }.items():
        jobs.read_corpus_table(spark, data_dir, name).withColumns(
            overrides
        ).write.parquet(f"{tmp_path}/{name}.parquet")
    assert collect_sorted_rows(job(spark, str(tmp_path))) == collect_sorted_rows(report)
