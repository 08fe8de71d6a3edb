"""Tables that the jobs write: log lines, pages and the attendee store.  All rows are made up."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tagpulse.plans.erasure import forget_attendees
from tagpulse.sinks.tables import write_table
from tagpulse.sources import logs as L
from tagpulse.sources import pages as P
from tests import golden as G
from tests.rows import spark_rows


def attendee_pages(spark, rows):
    rows = [(event, page, G.FETCHED, body if isinstance(body, str) else json.dumps(body)) for event, page, body in rows]
    return spark.createDataFrame(rows, "event_id string, page int, fetched_at timestamp, body string")


def test_log_tables_hold_every_line_once(spark, scratch):
    lines = G.golden_inputs(spark).log_lines
    L.write_log_tables(spark, lines, f"{scratch}/lines")
    parsed = spark_rows(L.read_log_table(spark, f"{scratch}/lines", L.PARSED))
    bad = spark_rows(L.read_log_table(spark, f"{scratch}/lines", L.QUARANTINED))
    assert sorted(r[1] for r in parsed + bad) == list(range(len(G.LOG_LINES)))
    assert Counter(parsed) == Counter(spark_rows(L.parse_log_lines(lines)))
    assert Counter(bad) == Counter(spark_rows(L.quarantine_log_lines(lines)))
    with pytest.raises(FileExistsError):
        L.write_log_tables(spark, lines, f"{scratch}/lines")
    L.write_log_tables(spark, lines.limit(0), f"{scratch}/none")
    assert L.read_log_table(spark, f"{scratch}/none", L.PARSED).count() == 0


def test_a_stopped_write_leaves_no_table(spark, scratch):
    rows = spark.range(0, 100, 1, 4).select(F.when(F.col("id") < 90, F.col("id")).otherwise(F.raise_error(F.lit("stop"))).alias("id"))
    with pytest.raises(Exception, match="stop"):
        write_table(spark, rows, f"{scratch}/t")
    assert not os.path.exists(f"{scratch}/t")
    write_table(spark, spark.range(90), f"{scratch}/t")
    assert spark.read.parquet(f"{scratch}/t").count() == 90


def test_page_tables_hold_every_distinct_page_once(spark, scratch):
    search = G.golden_inputs(spark).search_pages
    cut = spark.createDataFrame([("car", 2, G.FETCHED, '{"data": [{"id": "e')], search.schema)
    attendees = attendee_pages(spark, [("e1", 0, {"data": [None]}), ("e1", 0, {"data": [None]}), ("e1", 1, "no page")])
    P.write_page_tables(spark, f"{scratch}/pages", search=search.unionByName(cut).unionByName(cut), attendees=attendees)
    good = spark_rows(P.read_good_pages(spark, f"{scratch}/pages", "search", "keyword"))
    assert Counter(good) == Counter(spark_rows(search))
    assert {r[:3] for r in spark_rows(P.read_quarantined_pages(spark, f"{scratch}/pages"))} == {("search", "car", 2), ("attendees", "e1", 1)}


def test_forgotten_people_are_gone_and_all_else_stays(spark, scratch):
    ann, bob, nobody = {"id": "u1", "name": "Ann", "since": 3}, {"id": "u2", "name": "Bob"}, {"name": "Ann"}
    store = attendee_pages(spark, [
        ("e1", 0, {"data": [ann, bob, None, nobody, bob], "paging": {"next": "p/1"}}),
        ("e1", 0, {"data": [ann, bob, None, nobody, bob], "paging": {"next": "p/1"}}),
        ("e1", 1, {"data": [{"id": "u1", "name": "Other"}]}),
        ("e2", 0, {"data": [bob]}),
        ("e2", 1, '{"data": [{"id": "u1", "na'),
        ("e3", 0, '{"data": [{"id": "u1"}, {"id": "u3"}], "data": [{"id": "u1"}, {"id": "u3"}]}'),
    ])
    people = spark.createDataFrame([("u1", 9), (None, 1), ("u7", 1)], "user_id string, page int")
    new = forget_attendees(spark, store, people, f"{scratch}/1")
    bodies = {(r.event_id, r.page): r.body for r in new.collect()}
    assert new.count() == 5 and set(bodies) == {("e1", 0), ("e1", 1), ("e2", 0), ("e3", 0)}
    assert all("u1" not in body for body in bodies.values())
    assert json.loads(bodies["e1", 0]) == {"data": [bob, None, nobody, bob], "paging": {"next": "p/1"}}
    assert bodies["e2", 0] == json.dumps({"data": [bob]})
    again = forget_attendees(spark, new, people, f"{scratch}/2")
    assert Counter(spark_rows(again)) == Counter(spark_rows(new))
    nobody_listed = forget_attendees(spark, store, people.limit(0), f"{scratch}/3")
    assert Counter(spark_rows(nobody_listed)) == Counter(spark_rows(store.where("body NOT LIKE '%na'")))
