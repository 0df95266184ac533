"""Tests for stages that materialize intermediate results, and their cleanup in the shared directory."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from millrace.session import run_stages, write_scratch_table, get_shared_dir
from tests.building import collect_sorted_rows


@pytest.fixture
def session(spark, tmp_path) -> SparkSession:
    """Return a new session that uses the test's temporary directory as its shared directory."""
    get_shared_dir(spark)
    isolated_session = spark.newSession()
    isolated_session.conf.set(
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"
    )
    isolated_session.conf.set("spark.checkpoint.dir", str(tmp_path))
    return isolated_session


def doubled(rows: DataFrame) -> DataFrame:
    return write_scratch_table(rows).selectExpr("2 * id AS id")


def test_run_stages_keeps_only_final_result_and_preexisting_tables(session, tmp_path):
    input_df = write_scratch_table(session.range(3))
    table_counts = []

    def count_tables_and_double(rows: DataFrame) -> DataFrame:
        table_counts.append(len(list(tmp_path.iterdir())))
        return doubled(rows)

    assert collect_sorted_rows(run_stages(input_df, [count_tables_and_double] * 3)) == [
        (0,),
        (8,),
        (16,),
    ]
    assert table_counts == [1, 2, 2] and len(list(tmp_path.iterdir())) == 2
    assert collect_sorted_rows(input_df) == [(0,), (1,), (2,)]


def test_failed_stage_input_is_preserved_after_later_run(session):
    stage_inputs = []

    def failing_stage(rows: DataFrame) -> DataFrame:
        stage_inputs.append(rows)
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        run_stages(session.range(2), [doubled, failing_stage])
    run_stages(session.range(2), [doubled])
    assert collect_sorted_rows(stage_inputs[0]) == [(0,), (2,)]
