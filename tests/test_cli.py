"""The command line writes reports and single queries."""

from __future__ import annotations

import pytest

from tagpulse import cli, jobs
from tests.rows import spark_rows


def test_query_names_cover_the_reports():
    names = cli.query_names()
    assert {"daily_city_keywords", "event_summary", "attendee_ranking", "quarantine_summary"} <= set(names)
    assert "run_reports" not in names


def test_query_writes_parquet(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    assert cli.main(["query", "keyword_sets", "--tables", base, "--out", f"{scratch}/sets"], spark) == 0
    assert sorted(spark_rows(spark.read.parquet(f"{scratch}/sets"))) == sorted(spark_rows(jobs.keyword_sets(spark, base)))


def test_run_reports_then_resume(spark, data_dir, scratch, capsys):
    base = f"{data_dir}/sf0.001"
    assert cli.main(["run-reports", "--tables", base, "--out", scratch], spark) == 0
    first = capsys.readouterr().out
    assert "attenders=" in first and "eventsResult=" in first and "tagsResult=" in first
    with pytest.raises(FileExistsError):
        cli.main(["run-reports", "--tables", base, "--out", scratch], spark)
    assert cli.main(["run-reports", "--tables", base, "--out", scratch, "--resume"], spark) == 0
    assert capsys.readouterr().out == first
