from __future__ import annotations

from unittest.mock import MagicMock

import pytest

from millrace import cli
from millrace.jobs.catalog import JOBS
from millrace.session import resolve_output_location, get_shared_dir
from millrace.sources.tables import CATCH_UP, Pace
from tests.building import add_file, message


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.parse_arguments(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_options_are_parsed_as_job_parameter_types():
    job, options, _ = cli.parse_arguments(
        [
            "orphan_outputs",
            "in",
            "--min-age-seconds",
            "60",
            "--remove",
            "--archive-root",
            "/a",
        ]
    )
    assert job is JOBS["orphan_outputs"]
    assert options == {
        "data_dir": "in",
        "min_age_seconds": 60,
        "remove": True,
        "layout": cli.Layout("/a"),
    }


def test_archive_job_accepts_settings_and_trigger_options():
    assert cli.parse_arguments(["stream_archive_etl", "in"])[1] == {
        "data_dir": "in",
        "pace": CATCH_UP,
    }
    argv = "stream_archive_etl in --follow --max-files 5 --partition-count 2 --topics a,b".split()
    assert cli.parse_arguments(argv)[1] == {
        "data_dir": "in",
        "pace": Pace(20, 5),
        "partition_count": 2,
        "topics": "a,b",
    }


def test_job_prints_or_writes_report(spark, tmp_path, capsys):
    add_file(tmp_path, "message_log", [message(41), message(44)])
    cli.main(["offset_gaps", str(tmp_path)], spark)
    assert "|42 " in capsys.readouterr().out
    cli.main(
        ["offset_gaps", str(tmp_path), "--report", str(tmp_path / "report")], spark
    )
    assert spark.read.parquet(str(tmp_path / "report")).first().n_missing == 2


def test_output_location_defaults_to_shared_dir(spark):
    assert resolve_output_location(spark, None).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_dir_must_be_configured_on_cluster():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)
