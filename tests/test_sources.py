"""Log line classification and page decoding on crafted odd inputs."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from tagpulse.sources.logs import classify_log_lines
from tagpulse.sources.pages import flatten_attendee_pages, flatten_search_pages, quarantine_bad_pages

FETCHED = dt.datetime(2025, 3, 17, tzinfo=dt.timezone.utc)


def expected_reason(line: str) -> str | None:
    """The well-formedness rules in plain Python."""
    fields = [""] if line == "" else line.rstrip("\t").split("\t") if line.rstrip("\t") else []
    if len(fields) < 21:
        return "too_few_fields"
    if len(fields[1]) < 8:
        return "short_timestamp"
    city = fields[6]
    body = city[1:] if city[:1] in "+-" and city else city
    if not (body and all(c in "0123456789" for c in body)) or not -(2**63) <= int(city) < 2**63:
        return "bad_city_id"
    return None


field = st.sampled_from(["x", "", "null", "20250310123000000", "2025", " 42", "+42", "042", "-7", "4.0",
                         "12a", "9223372036854775807", "9223372036854775808", "é"])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(field, min_size=0, max_size=23).map("\t".join), min_size=1, max_size=30))
def test_classification_follows_the_rules(spark, lines):
    df = spark.createDataFrame(
        [("raw/activity/20250310/w-h00.log", i, FETCHED, l) for i, l in enumerate(lines)],
        "file_name string, line_no bigint, arrived_at timestamp, line string",
    )
    got = {r.line_no: r.reason for r in classify_log_lines(df).collect()}
    assert got == {i: expected_reason(l) for i, l in enumerate(lines)}


def _pages(spark, rows, key="keyword"):
    return spark.createDataFrame(
        [(k, p, FETCHED, b) for k, p, b in rows], f"{key} string, page int, fetched_at timestamp, body string"
    )


def test_search_pages_decoding(spark):
    # Made-up page bodies covering truncation, wrong types and nulls at every level.
    good = json.dumps({"data": [
        None,
        {"id": "1", "name": "A", "description": "café", "attending_count": 3,
         "start_time": "2025-03-03T23:30:00-0100", "place": {"location": {"city": "X"}}, "end_time": "z"},
        {"id": "2", "place": None},
        {"id": "3", "place": {"location": None}},
        {"id": "4", "place": {"location": {"city": None}}},
    ]})
    rows = [
        ("k", 0, good),
        ("k", 0, good),
        ("k", 1, '{"data": [{"id": "5", "attending_count": 3'),
        ("k", 2, '{"data": [{"id": "6", "attending_count": "many"}]}'),
        ("k", 3, '{"data": [{"id": "7", "start_time": "2025-03-03 10:00"}]}'),
        ("k", 4, '{"paging": {}}'),
        ("k", 5, '{"data": []}'),
    ]
    flat = flatten_search_pages(_pages(spark, rows)).orderBy("page", "pos").collect()
    assert [(r.page, r.pos, r.event_id) for r in flat] == [(0, 1, "1"), (0, 2, "2"), (0, 3, "3"), (0, 4, "4")]
    first = flat[0]
    assert first.description == "café" and first.city == "X" and first.attending_count == 3
    assert first.start_time.astimezone(dt.timezone.utc) == dt.datetime(2025, 3, 4, 0, 30, tzinfo=dt.timezone.utc)
    assert [r.city for r in flat[1:]] == [None, None, None]
    bad = quarantine_bad_pages(_pages(spark, rows), _pages(spark, [], "event_id")).collect()
    assert sorted(r.page for r in bad) == [1, 2, 3, 4]


def test_attendee_pages_decoding(spark):
    # Made-up attendee pages: a missing id, a missing name, a null entry, a stored copy.
    body = json.dumps({"data": [{"id": "u1", "name": "Ann"}, {"name": "NoId"}, None, {"id": "u2"}]})
    rows = [("e1", 0, body), ("e1", 0, body), ("e1", 1, '{"data": [')]
    flat = flatten_attendee_pages(_pages(spark, rows, "event_id")).orderBy("pos").collect()
    assert [(r.pos, r.user_id, r.user_name) for r in flat] == [(0, "u1", "Ann"), (1, None, "NoId"), (3, "u2", None)]


def test_dictionary_read_from_text_files_in_many_splits(spark, data_dir, scratch):
    import os

    from pyspark.sql import functions as F

    from tagpulse.sources.dictionaries import load_tag_dictionary
    from tagpulse.sources.tables import read_dictionary_text, read_table

    table = read_table(spark, f"{data_dir}/sf0.01", "tag_lines")
    lines = [r.line for r in table.orderBy("line_no").collect()]
    os.makedirs(f"{scratch}/tags")
    with open(f"{scratch}/tags/tags.txt", "w", encoding="utf-8", newline="\n") as f:
        f.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        from_text = load_tag_dictionary(read_dictionary_text(spark, f"{scratch}/tags"))
        assert from_text.rdd.getNumPartitions() >= 1
        got = {(r.tags_id, tuple(r.keywords), r.n_lines) for r in from_text.collect()}
        splits = spark.read.text(f"{scratch}/tags").select(F.col("_metadata.file_block_start")).distinct().count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = {(r.tags_id, tuple(r.keywords), r.n_lines) for r in load_tag_dictionary(table).collect()}
    assert splits > 3
    assert got == want


def test_pages_with_wrongly_typed_fields_are_bad(spark, data_dir):
    import duckdb

    from tagpulse.sources import pages as P

    # Made-up bodies whose fields have the wrong JSON type.
    search = [
        ("k", 0, '{"data": [{"id": 12, "name": "A"}]}'),
        ("k", 1, '{"data": [{"id": "1", "description": ["x"]}]}'),
        ("k", 2, '{"data": [{"id": "1", "place": {"location": {"city": 5}}}]}'),
        ("k", 3, '{"data": [{"id": "1", "attending_count": 3000000000}]}'),
        ("k", 4, '{"data": [{"id": "1", "place": "hall"}]}'),
        ("k", 5, '{"data": [7]}'),
        ("k", 6, '{"data": [{"id": "1", "name": null, "place": {"location": null}}]}'),
    ]
    attendees = [("e", 0, '{"data": [{"id": 99, "name": "A"}]}'), ("e", 1, '{"data": [{"id": "9"}]}')]
    bad = {(r.source, r.page) for r in quarantine_bad_pages(_pages(spark, search), _pages(spark, attendees, "event_id")).collect()}
    assert bad == {("search_pages", p) for p in range(6)} | {("attendee_pages", 0)}
    con = duckdb.connect()
    spark_pages = _pages(spark, search).toPandas()
    attendee_pdf = _pages(spark, attendees, "event_id").toPandas()
    con.register("search_pages", spark_pages)
    con.register("attendee_pages", attendee_pdf)
    got = {(r[0], r[2]) for r in con.sql(P.QUARANTINE_BAD_PAGES_SQL).fetchall()}
    assert got == bad


def test_log_text_files_parse_like_the_table(spark, data_dir, scratch):
    import os

    from tagpulse.plans import reports as R
    from tagpulse.sources.logs import parse_log_lines
    from tagpulse.sources.tables import read_table, read_text_lines
    from tests.rows import spark_rows

    base = f"{data_dir}/sf0.001"
    table = read_table(spark, base, "log_lines")
    by_file: dict[str, list[str]] = {}
    for r in table.orderBy("file_name", "line_no").collect():
        by_file.setdefault(r.file_name, []).append(r.line)
    for name, lines in by_file.items():
        path = os.path.join(scratch, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="\n") as f:
            f.write("\n".join(lines) + "\n")
    from_text = read_text_lines(spark, f"{scratch}/raw/activity/*/*.log")
    cols = ["ts_raw", "day", "city_id", "tags_id", "n_fields"]
    assert sorted(spark_rows(parse_log_lines(from_text).select(*cols))) == sorted(
        spark_rows(parse_log_lines(table).select(*cols))
    )
    tags, cities = read_table(spark, base, "tag_lines"), read_table(spark, base, "city_lines")
    assert sorted(spark_rows(R.daily_city_keywords(from_text, tags, cities))) == sorted(
        spark_rows(R.daily_city_keywords(table, tags, cities))
    )


def test_bodies_that_are_not_one_json_object_are_bad(spark):
    good = '{"data": [{"id": "5", "name": "n"}]}'
    bodies = [good, good.replace('"', "'"), good + " x", good + good, good + "," + good, "[" + good + "]", f" {good}\n"]
    rows = [(k, body) for k, body in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "page int, body string").selectExpr(
        "'k' AS keyword", "'k' AS event_id", "page", "timestamp_seconds(0) AS fetched_at", "body"
    )
    bad = quarantine_bad_pages(pages.drop("event_id"), pages.drop("keyword")).collect()
    assert sorted(r.page for r in bad) == sorted([1, 2, 3, 4, 5] * 2)
