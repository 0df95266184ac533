from __future__ import annotations

import pytest

from millrace import cli
from millrace.llm.__main__ import CORPUS_CLI
from tests.building import create_df, collect_sorted_rows


def test_help_lists_a_job_for_each_operator(capsys):
    with pytest.raises(SystemExit):
        cli.parse_arguments(["--help"], CORPUS_CLI)
    assert len(set(CORPUS_CLI.commands) & set(capsys.readouterr().out.split())) == 10


def test_page_verdicts_uses_blocklist_from_data_dir(spark, tmp_path):
    pages = create_df(
        spark,
        "page_id bigint, url string",
        [(1, "http://a.test/x"), (2, "http://a.test/y")],
    )
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    create_df(spark, "url string", [("https://www.a.test/y/",)]).write.parquet(
        f"{tmp_path}/blocklist.parquet"
    )
    cli.main(
        ["page_verdicts", str(tmp_path), "--report", f"{tmp_path}/report"],
        spark,
        CORPUS_CLI,
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/report"), "page_id", "verdict"
    ) == [(1, "allow"), (2, "block")]
