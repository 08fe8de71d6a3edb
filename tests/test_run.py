"""Resuming a report run, and running the reports from text files."""

from __future__ import annotations

import os
from dataclasses import replace

from tagpulse import cli
from tagpulse.plans.run import run_reports
from tagpulse.sources.tables import load_inputs
from tests.rows import spark_rows


def test_resume_keeps_written_reports_and_redoes_half_written_ones(spark, data_dir, scratch):
    inputs = load_inputs(spark, f"{data_dir}/sf0.001")
    first = spark_rows(run_reports(spark, inputs, scratch))
    os.remove(f"{scratch}/result/eventsResult/_SUCCESS")
    changed = replace(inputs, attendee_pages=inputs.attendee_pages.where("false"))
    again = spark_rows(run_reports(spark, changed, scratch, resume=True))
    assert sorted(again, key=repr) == sorted(first, key=repr)
    assert os.path.exists(f"{scratch}/result/eventsResult/_SUCCESS")


def test_text_files_give_the_same_reports_as_tables(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    inputs = load_inputs(spark, base)
    inputs.log_lines.select("line").write.text(f"{scratch}/log")
    for name, lines in (("tags", inputs.tag_lines), ("cities", inputs.city_lines)):
        lines.coalesce(1).sortWithinPartitions("line_no").select("line").write.text(f"{scratch}/{name}")
    texts = [f"--{name}={scratch}/{name}" for name in ("log", "tags", "cities")]
    assert cli.main(["run-reports", "--tables", base, "--out", f"{scratch}/a"], spark) == 0
    assert cli.main(["run-reports", "--tables", base, *texts, "--out", f"{scratch}/b"], spark) == 0
    for report in ("tagsResult", "eventsResult", "attenders"):
        a, b = (sorted(spark_rows(spark.read.text(f"{scratch}/{run}/result/{report}"))) for run in "ab")
        assert a and a == b
