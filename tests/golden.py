"""A small hand-made input whose report results were worked out by hand.

All rows are made up for the tests.  They cover a trailing comma in a
keyword list, a keyword shared by two lists, a repeated tags id, an unknown
city and tags id, the three kinds of malformed log line, two result pages, a
null event, an empty page, an event under two keywords, a zone offset that
changes the UTC day, missing fields, more than ten distinct words, a
blank-only description, a keyword outside the vocabulary, one user id under
two names and an event nobody searched for.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession

from tagpulse.sources.tables import RawInputs

ARRIVED = dt.datetime(2013, 6, 8, 0, 0, tzinfo=dt.timezone.utc)
FETCHED = dt.datetime(2016, 12, 31, 0, 0, tzinfo=dt.timezone.utc)


def log_line(ts: str, city: str, tags: str | None) -> str:
    fields = ["x"] * 21
    fields[1], fields[6] = ts, city
    if tags is None:
        return "\t".join(fields[:20]) + "\t"
    fields[20] = tags
    return "\t".join(fields)


LOG_LINES = [
    log_line("20130606000104000", "1", "t1"),
    log_line("20130606120000000", "1", "t2"),
    log_line("20130606130000000", "2", "t3"),
    log_line("20130607000000000", "9", "t1"),
    log_line("20130607010000000", "1", "t9"),
    log_line("2013", "1", "t1"),
    log_line("20130607020000000", "abc", "t1"),
    log_line("20130607030000000", "1", None),
]

TAG_LINES = ["t1\tcar,red,", "t2\tcar,bike", "t3\told", "t3\tboat"]
CITY_LINES = ["1\tminsk", "2\tbrest"]

E1 = {"id": "e1", "name": "Show", "description": "fast car fast", "attending_count": 10,
      "start_time": "2016-10-05T18:30:00+0000", "place": {"location": {"city": "Minsk"}}}
E2 = {"id": "e2", "name": "Fair", "description": " Fast car ", "attending_count": 5,
      "start_time": "2016-10-06T01:00:00+0300", "place": {"location": {"city": "Minsk"}}}
E3 = {"id": "e3", "name": "Ride", "place": {}}
E4 = {"id": "e4", "name": "Quiz", "description": "l l k j i h g f e d c b a", "attending_count": 0,
      "start_time": "2016-11-01T09:00:00+0000"}
E5 = {"id": "e5", "name": "Sail", "description": "  ", "attending_count": 2,
      "start_time": "2016-12-01T09:00:00+0000", "place": {"location": {"city": "Brest"}}}
E6 = {"id": "e6", "name": "Zoo", "description": "cats", "attending_count": 1,
      "start_time": "2016-12-02T09:00:00+0000"}

SEARCH_PAGES = [
    ("car", 0, [E1, None]),
    ("car", 1, [E2]),
    ("red", 0, [E1]),
    ("red", 1, []),
    ("bike", 0, [E3]),
    ("old", 0, [E4]),
    ("boat", 0, [E5]),
    ("zoo", 0, [E6]),
]

ATTENDEE_PAGES = [
    ("e1", 0, [{"id": "u1", "name": "Ann"}]),
    ("e1", 1, [{"id": "u2", "name": "Bob"}]),
    ("e2", 0, [{"id": "u1", "name": "Anna"}, {"id": "u3", "name": "Cy"}]),
    ("e6", 0, [{"id": "u4", "name": "Di"}]),
]

DAILY_CITY_KEYWORDS = {
    ("brest", "20130606", "boat"),
    ("minsk", "20130606", "bike"),
    ("minsk", "20130606", "car"),
    ("minsk", "20130606", "red"),
    ("undefined", "20130607", "car"),
    ("undefined", "20130607", "red"),
}

EVENT_SUMMARY = {
    ("2000-01-01", "unknown", "bike", 1, 1, (("", 1),)),
    ("2016-10-05", "Minsk", "car", 17, 2, (("car", 2), ("fast", 2), ("", 1), ("Fast", 1))),
    ("2016-10-05", "Minsk", "red", 11, 1, (("fast", 2), ("car", 1))),
    ("2016-11-01", "unknown", "old", 1, 1,
     (("l", 2), ("a", 1), ("b", 1), ("c", 1), ("d", 1), ("e", 1), ("f", 1), ("g", 1), ("h", 1), ("i", 1))),
    ("2016-12-01", "Brest", "boat", 3, 1, ()),
}

ATTENDEE_RANKING = [("u1", "Ann", 3), ("u2", "Bob", 2), ("u3", "Cy", 1)]
ATTENDEE_RANKING_DISTINCT_EVENTS = [("u1", "Ann", 2), ("u2", "Bob", 1), ("u3", "Cy", 1)]


def _body(items) -> str:
    return json.dumps({"data": items, "paging": {}})


def golden_inputs(spark: SparkSession) -> RawInputs:
    logs = spark.createDataFrame(
        [("raw/activity/20130607/w-h00.log", i, ARRIVED, line) for i, line in enumerate(LOG_LINES)],
        "file_name string, line_no bigint, arrived_at timestamp, line string",
    )
    tags = spark.createDataFrame(list(enumerate(TAG_LINES)), "line_no bigint, line string")
    cities = spark.createDataFrame(list(enumerate(CITY_LINES)), "line_no bigint, line string")
    search = spark.createDataFrame(
        [(k, p, FETCHED, _body(items)) for k, p, items in SEARCH_PAGES],
        "keyword string, page int, fetched_at timestamp, body string",
    )
    attendees = spark.createDataFrame(
        [(e, p, FETCHED, _body(items)) for e, p, items in ATTENDEE_PAGES],
        "event_id string, page int, fetched_at timestamp, body string",
    )
    return RawInputs(logs, tags, cities, search, attendees)
