"""The three reports and their variants on the hand-made input."""

from __future__ import annotations

import pytest

from tagpulse.plans import reports as R
from tagpulse.plans.run import run_reports
from tagpulse.sources.dictionaries import keyword_vocabulary
from tagpulse.sources.logs import quarantine_log_lines
from tests import golden as G
from tests.rows import spark_rows


@pytest.fixture(scope="module")
def inputs(spark):
    return G.golden_inputs(spark)


def test_vocabulary_keeps_losing_lines(inputs):
    got = {r[0] for r in spark_rows(keyword_vocabulary(inputs.tag_lines))}
    assert got == {"bike", "boat", "car", "old", "red"}


def test_daily_city_keywords(inputs):
    got = spark_rows(R.daily_city_keywords(inputs.log_lines, inputs.tag_lines, inputs.city_lines))
    assert len(got) == len(set(got))
    assert set(got) == G.DAILY_CITY_KEYWORDS


def test_without_cities_everything_is_undefined(inputs):
    got = set(spark_rows(R.daily_city_keywords(inputs.log_lines, inputs.tag_lines, None)))
    assert got == {("undefined", d, k) for _, d, k in G.DAILY_CITY_KEYWORDS}


def test_malformed_lines_are_quarantined_with_reasons(inputs):
    got = {(r[1], r[2]) for r in spark_rows(quarantine_log_lines(inputs.log_lines))}
    assert got == {(5, "short_timestamp"), (6, "bad_city_id"), (7, "too_few_fields")}


def test_keyword_sets(inputs):
    got = set(spark_rows(R.keyword_sets_report(inputs.log_lines, inputs.tag_lines, inputs.city_lines)))
    assert got == {
        ("brest", "20130606", ("boat",)),
        ("minsk", "20130606", ("bike", "car", "red")),
        ("undefined", "20130607", ("car", "red")),
    }


def test_event_summary(inputs):
    got = spark_rows(R.event_summary(inputs.search_pages, inputs.tag_lines))
    assert set(got) == G.EVENT_SUMMARY and len(got) == len(G.EVENT_SUMMARY)


def test_event_summary_minute_days_split_the_car_group(inputs):
    got = {(r[0], r[2]): r[3] for r in spark_rows(R.event_summary(inputs.search_pages, inputs.tag_lines, "minute"))}
    assert got[("2016-30-05", "car")] == 11
    assert got[("2016-00-05", "car")] == 6
    assert got[("2016-30-05", "red")] == 11


def test_attendee_ranking_in_order(inputs):
    got = spark_rows(R.attendee_ranking(inputs.search_pages, inputs.attendee_pages, inputs.tag_lines))
    assert got == G.ATTENDEE_RANKING


def test_attendee_ranking_distinct_events(inputs):
    got = spark_rows(
        R.attendee_ranking(inputs.search_pages, inputs.attendee_pages, inputs.tag_lines, distinct_events=True)
    )
    assert got == G.ATTENDEE_RANKING_DISTINCT_EVENTS


def test_run_reports_writes_three_folders(spark, inputs, scratch):
    rows = spark_rows(run_reports(spark, inputs, scratch))
    by_report = {}
    for report, seq, line in rows:
        by_report.setdefault(report, []).append((seq, line))
    assert "((minsk,20130606),car)" in {l for _, l in by_report["tagsResult"]}
    assert (
        "(Key{day='2016-10-05', city='Minsk', tag='car'},(17,[(car,2), (fast,2), (,1), (Fast,1)]))"
        in {l for _, l in by_report["eventsResult"]}
    )
    assert "(Key{day='2016-12-01', city='Brest', tag='boat'},(3,[]))" in {l for _, l in by_report["eventsResult"]}
    assert sorted(by_report["attenders"]) == [(0, "((u1,Ann),3)"), (1, "((u2,Bob),2)"), (2, "((u3,Cy),1)")]
    written = [r.value for r in spark.read.text(f"{scratch}/result/attenders").collect()]
    assert sorted(written) == sorted(l for _, l in by_report["attenders"])
    with pytest.raises(FileExistsError):
        run_reports(spark, inputs, scratch)


def test_attenders_part_files_follow_the_ranking(spark, data_dir, scratch):
    import glob

    from tagpulse.sources.tables import load_inputs

    raw = load_inputs(spark, f"{data_dir}/sf0.01")
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = run_reports(spark, raw, scratch, reports=["attenders"]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    ordered = [r.line for r in sorted(rows, key=lambda r: r.seq)]
    parts = sorted(glob.glob(f"{scratch}/result/attenders/part-*"))
    assert len(parts) > 1
    written = [line.rstrip("\n") for p in parts for line in open(p, encoding="utf-8")]
    assert written == ordered


def test_strict_mode_fails_on_the_first_malformed_line(spark, inputs):
    from tagpulse.sources.dictionaries import load_tag_dictionary
    from tagpulse.sources.logs import parse_log_lines

    with pytest.raises(Exception, match="malformed input"):
        parse_log_lines(inputs.log_lines, on_malformed="fail").collect()
    good = inputs.log_lines.where("line_no < 5")
    assert parse_log_lines(good, on_malformed="fail").count() == 5
    bad_tags = inputs.tag_lines.unionByName(spark.createDataFrame([(9, "t9")], "line_no bigint, line string"))
    with pytest.raises(Exception, match="malformed dictionary line"):
        load_tag_dictionary(bad_tags, on_malformed="fail").collect()
    assert load_tag_dictionary(inputs.tag_lines, on_malformed="fail").count() == 3


def test_report_lines_print_null_as_null(spark):
    from tagpulse.sinks.text_reports import render_attendee_line, render_event_line

    # Made-up rows: missing ids and names, and values holding commas and tabs.
    users = spark.createDataFrame([(None, None, 4), ("u9", None, 1)], "user_id string, user_name string, occurrences bigint")
    assert [r[0] for r in users.select(render_attendee_line(users)).collect()] == ["((null,null),4)", "((u9,null),1)"]
    summary = spark.createDataFrame(
        [("2016-01-01", "A, b", "k\\t1", 5, [("x", 2), ("", 1)])],
        "day string, city string, keyword string, total_visitors bigint, top_words array<struct<word:string,n:bigint>>",
    )
    assert summary.select(render_event_line(summary)).first()[0] == (
        "(Key{day='2016-01-01', city='A, b', tag='k\\t1'},(5,[(x,2), (,1)]))"
    )
