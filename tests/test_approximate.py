"""Estimates stay within their stated error bounds of the exact values."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tagpulse import jobs


def _within(est: dict, exact: dict, rel: float, share: float, worst: float) -> None:
    assert set(est) == set(exact)
    errors = []
    for k, v in exact.items():
        if v == 0:
            assert est[k] == 0
            continue
        errors.append(abs(est[k] - v) / v)
    if errors:
        assert sum(e <= rel for e in errors) >= share * len(errors)
        assert max(errors) <= worst


def test_distinct_keywords_per_city_day(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    est = {(r.city, r.day): r.keywords_est for r in jobs.approx_distinct_keywords_per_city_day(spark, base).collect()}
    exact = {(r.city, r.day): len(r.keywords) for r in jobs.keyword_sets(spark, base).collect()}
    _within(est, exact, 0.05, 0.95, 0.25)


def test_distinct_attendees_per_keyword(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    est = {r.keyword: r.attendees_est for r in jobs.approx_distinct_attendees_per_keyword(spark, base).collect()}
    pairs = jobs.event_attendees(spark, base)
    exact = {r.keyword: r.n for r in pairs.groupBy("keyword").agg(F.count_distinct("user_id").alias("n")).collect()}
    _within(est, exact, 0.05, 0.95, 0.25)


def test_heavy_description_words(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    totals = {r.word: r.n for r in jobs.word_counts(spark, base).groupBy("word").agg(F.sum("n").alias("n")).collect()}
    n_all = sum(totals.values())
    got = {r.word: r.n_est for r in jobs.approx_top_description_words(spark, base).collect()}
    assert {w for w, n in totals.items() if n >= 0.001 * n_all} <= set(got)
    assert all(totals[w] >= 0.0005 * n_all for w in got)
    assert all(abs(got[w] - totals[w]) <= 0.0005 * n_all for w in got)


def test_attendance_quantiles(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    per_event = jobs.events_for_keywords(spark, base).groupBy("city", "event_id").agg(F.max("attending_count").alias("v"))
    lists: dict[str, list[int]] = {}
    for r in per_event.collect():
        lists.setdefault(r.city, []).append(r.v)
    rows = jobs.approx_attendance_quantiles(spark, base).collect()
    assert {r.city for r in rows} == set(lists)
    for r in rows:
        values = sorted(lists[r.city])
        n = len(values)
        assert r.events == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(x - target) for x in ranks) <= max(1, 0.01 * n)
