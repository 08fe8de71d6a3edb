"""The analyses of logs, dictionaries, events and attendees on rows worked out by hand.

The rows are made up.  They extend the hand-made report input by a second log
file with a repeated line and a late one, a tags id that is given again, an
event that one search returns twice and an event without an id.
"""

from __future__ import annotations

import pytest

from tagpulse.plans import attendee_analytics as AA
from tagpulse.plans import dictionary_quality as DQ
from tagpulse.plans import event_analytics as EA
from tests import golden as G
from tests.rows import assert_same_rows, spark_rows

FIRST_FILE, SECOND_FILE = "raw/activity/20130607/w-h00.log", "raw/activity/20130608/w-h06.log"
NO_ID = {"name": "Gala", "description": "fast boat", "attending_count": 4,
         "start_time": "2016-10-05T10:00:00+0000", "place": {"location": {"city": "Minsk"}}}


@pytest.fixture(scope="module")
def tables(spark):
    inputs = G.golden_inputs(spark)
    lines = [G.LOG_LINES[0], G.log_line("20130607050000000", "1", "t1")]
    more_log = spark.createDataFrame([(SECOND_FILE, n, G.ARRIVED, line) for n, line in enumerate(lines)], inputs.log_lines.schema)
    more_pages = [("red", 2, G.FETCHED, G._body([NO_ID])), ("red", 3, G.FETCHED, G._body([G.E1]))]
    return {
        "log": inputs.log_lines.unionByName(more_log),
        "tags": inputs.tag_lines,
        "more_tags": inputs.tag_lines.unionByName(spark.createDataFrame([(4, "t2\tcar,bike,Car")], inputs.tag_lines.schema)),
        "cities": inputs.city_lines,
        "pages": inputs.search_pages.unionByName(spark.createDataFrame(more_pages, inputs.search_pages.schema)),
        "attendees": inputs.attendee_pages,
    }

DICTIONARY_CASES = [
    (DQ.dictionary_id_conflicts, "more_tags", [("t2", 2, 2, 4, ()), ("t3", 2, 2, 3, ("old",))]),
    (DQ.overridden_only_keywords, "more_tags", [("old", 1)]),
    (DQ.keyword_variant_groups, "more_tags", [("car", ("Car", "car"), 2)]),
    (DQ.keyword_cooccurrence, "more_tags", [("car", "red", 1), ("Car", "bike", 1), ("Car", "car", 1), ("bike", "car", 1)]),
]

EVENT_CASES = [
    (EA.keyword_event_stats, "pages tags", [
        ("car", 2, 2, 1, 2, 15), ("red", 3, 1, 1, 3, 10), ("bike", 1, 1, 1, 1, 0), ("old", 1, 1, 1, 1, 0), ("boat", 1, 1, 1, 1, 2)]),
    (EA.city_day_events, "pages tags", [
        ("2016-10-05", "Minsk", 2, 15, 2), ("2000-01-01", "unknown", 1, 0, 1), ("2016-11-01", "unknown", 1, 0, 1), ("2016-12-01", "Brest", 1, 2, 1)]),
    (EA.event_keyword_fanout, "pages attendees tags", [
        ("e1", 2, 3, 2), ("e2", 1, 1, 2), ("e3", 1, 1, 0), ("e4", 1, 1, 0), ("e5", 1, 1, 0), (None, 1, 1, 0)]),
    (EA.description_word_event_frequency, "pages tags", [
        ("", 2), ("fast", 1), ("Fast", 1), ("car", 2), ("boat", 0), *((letter, 1) for letter in "abcdefghijkl")]),
    (EA.paging_repeats, "pages", [("red", "e1", 2, 2)]),
    (EA.search_coverage, "tags pages", [
        ("car", True, 2, 0, 2), ("red", True, 4, 0, 3), ("bike", True, 1, 0, 1), ("old", True, 1, 0, 1), ("boat", True, 1, 0, 1), ("zoo", False, 1, 0, 1)]),
    (EA.event_city_dictionary_match, "pages tags cities", [("Minsk", 5, 2, "minsk"), ("Brest", 1, 1, "brest")]),
]

ATTENDEE_CASES = [
    (AA.attendee_name_conflicts, "attendees", [("u1", ("Ann", "Anna"), 2)]),
    (AA.events_without_attendees, "pages attendees tags", [("e3", 1, None), ("e4", 1, 0), ("e5", 1, 2)]),
    (AA.attendance_gaps, "pages attendees tags", [("e1", 10, 2, 2, -8), ("e2", 5, 2, 2, -3)]),
    (AA.user_keyword_affinity, "pages attendees tags", [("u1", "car", 2), ("u1", "red", 1), ("u2", "car", 1), ("u2", "red", 1), ("u3", "car", 1)]),
    (AA.city_attendee_reach, "pages attendees tags", [("Minsk", 2, 3), ("Brest", 1, 0), ("unknown", 2, 0)]),
]


def test_log_keywords_meet_events_of_the_same_city_and_day(spark, tables):
    rows = [("20161005120000000", "1"), ("20161005120000000", "2"), ("20161006120000000", "1"), ("20161005120000000", "9")]
    log = spark.createDataFrame([(FIRST_FILE, n, G.ARRIVED, G.log_line(ts, city, "t1")) for n, (ts, city) in enumerate(rows)], tables["log"].schema)
    pages = G.golden_inputs(spark).search_pages
    got = spark_rows(EA.log_event_keyword_matches(log, tables["tags"], tables["cities"], pages))
    assert_same_rows(got, [("minsk", "20161005", "car", 2, 17), ("minsk", "20161005", "red", 1, 11)])
