"""Invariants of the reports: partitioning, repeats and conservation of counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from tagpulse.plans import reports as R
from tagpulse.sources.tables import load_inputs
from tests.rows import spark_rows


def test_daily_keywords_ignore_partitioning_and_repeated_rows(spark, data_dir):
    raw = load_inputs(spark, f"{data_dir}/sf0.001")
    base = set(spark_rows(R.daily_city_keywords(raw.log_lines, raw.tag_lines, raw.city_lines)))
    shuffled = raw.log_lines.repartition(7, "line")
    doubled = raw.log_lines.unionByName(raw.log_lines.withColumn("line_no", F.col("line_no") + 10**9))
    assert set(spark_rows(R.daily_city_keywords(shuffled, raw.tag_lines, raw.city_lines))) == base
    assert set(spark_rows(R.daily_city_keywords(doubled, raw.tag_lines, raw.city_lines))) == base


def test_ranking_occurrences_sum_to_attendee_rows(spark, data_dir):
    raw = load_inputs(spark, f"{data_dir}/sf0.01")
    ranking = R.attendee_ranking(raw.search_pages, raw.attendee_pages, raw.tag_lines)
    pairs = R.event_attendees_report(raw.search_pages, raw.attendee_pages, raw.tag_lines)
    assert ranking.agg(F.sum("occurrences")).first()[0] == pairs.count()


def test_stored_page_copies_count_once(spark, data_dir):
    raw = load_inputs(spark, f"{data_dir}/sf0.001")
    once = set(spark_rows(R.event_summary(raw.search_pages, raw.tag_lines)))
    twice = set(spark_rows(R.event_summary(raw.search_pages.unionByName(raw.search_pages), raw.tag_lines)))
    assert once == twice


def test_keyword_sets_explode_to_daily_keywords(spark, data_dir):
    raw = load_inputs(spark, f"{data_dir}/odd")
    sets = R.keyword_sets_report(raw.log_lines, raw.tag_lines, raw.city_lines)
    exploded = sets.select("city", "day", F.explode("keywords").alias("keyword"))
    daily = R.daily_city_keywords(raw.log_lines, raw.tag_lines, raw.city_lines)
    assert sorted(spark_rows(exploded)) == sorted(spark_rows(daily))


def test_ranked_words_gather_into_summary_top_words(spark, data_dir):
    raw = load_inputs(spark, f"{data_dir}/odd")
    ranked = R.top_words_report(raw.search_pages, raw.tag_lines)
    gathered: dict[tuple, list] = {}
    for r in sorted(ranked.collect(), key=lambda r: r["rank"]):
        gathered.setdefault((r.day, r.city, r.keyword), []).append((r.word, r.n))
    summary = R.event_summary(raw.search_pages, raw.tag_lines).collect()
    for r in summary:
        assert [(w.word, w.n) for w in r.top_words] == gathered.get((r.day, r.city, r.keyword), [])
