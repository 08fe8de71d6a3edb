"""Similar events, audiences, trends and summary changes on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from tagpulse.plans.audience import event_audience
from tagpulse.plans.reports import event_summary
from tagpulse.plans.similar_events import most_similar
from tagpulse.plans.snapshots import apply_changes, summary_changes
from tests import golden as G
from tests.rows import assert_same_rows, spark_rows


def brute_similar(people: dict[str, set], k: int) -> set[tuple]:
    out = set()
    for a, ours in people.items():
        found = [(-len(ours & theirs) / len(ours | theirs), b, len(ours & theirs)) for b, theirs in people.items() if a != b and ours & theirs]
        out |= {(a, r, b, n, round(-s, 9)) for r, (s, b, n) in enumerate(sorted(found)[:k], 1)}
    return out


@pytest.mark.parametrize("busy_events", [2, 5, 1000])
def test_similar_events_equal_a_comparison_of_all_pairs(spark, busy_events):
    rng = random.Random(1)
    people = {f"e{k}": {f"u{rng.randrange(90)}" for _ in range(rng.randrange(1, 6))} | {"everywhere"} for k in range(60)}
    people["huge"] = {f"u{k}" for k in range(3000)}
    people |= {f"twin{k}": {"everywhere", "often"} for k in range(15)}
    people["alone"] = {"hermit"}
    entries = spark.createDataFrame([(e, u) for e, us in people.items() for u in us], "event_id string, user_id string")
    got = spark_rows(most_similar(entries, 4, busy_events))
    assert_same_rows(got, list(brute_similar(people, 4)))
    assert most_similar(entries.limit(0)).count() == 0


def log_table(spark, rows):
    """Log lines from ``(day, city id, tags id, visitor)``."""
    lines = []
    for n, (day, city, tags, visitor) in enumerate(rows):
        fields = G.log_line(f"{day}120000000", city, tags).split("\t")
        fields[3] = visitor
        lines.append(("raw/activity/20130607/w-h00.log", n, G.ARRIVED, "\t".join(fields)))
    return spark.createDataFrame(lines, "file_name string, line_no bigint, arrived_at timestamp, line string")


def test_audience_counts_each_visitor_once(spark):
    inputs = G.golden_inputs(spark)
    # t1 is car and red, t2 car and bike, t3 boat; e1 and e2 are in Minsk under car or red, e5 in Brest under boat
    rows = [("20130606", "1", "t1", "v1"), ("20130607", "1", "t2", "v1"), ("20130607", "1", "t2", "v2"), ("20130607", "1", "t2", "v2"),
            ("20130607", "1", "t1", "null"), ("20130607", "1", "t1", ""), ("20130607", "9", "t1", "v3"), ("20130607", "2", "t1", "v4"),
            ("20130607", "2", "t3", "v1"), ("20130607", "1", "t3", "v5")]
    got = spark_rows(event_audience(log_table(spark, rows), inputs.tag_lines, inputs.city_lines, inputs.search_pages))
    assert dict(got) == {"e1": 2, "e2": 2, "e3": 0, "e4": 0, "e5": 1} and len(got) == 5


def test_changes_turn_the_earlier_summary_into_the_later(spark):
    inputs = G.golden_inputs(spark)
    later = inputs.search_pages.where("NOT (keyword = 'car' AND page = 1) AND keyword <> 'boat'").unionByName(
        inputs.search_pages.where("keyword = 'zoo'").selectExpr("'bike' AS keyword", "7 AS page", "fetched_at", "body")
    )
    old, new = event_summary(inputs.search_pages, inputs.tag_lines), event_summary(later, inputs.tag_lines)
    changes = summary_changes(old, new)
    rows = defaultdict(list)
    for r in changes.collect():
        rows[r.change].append((r.day, r.city, r.keyword, r.total_visitors))
    assert rows == {
        "changed": [("2016-10-05", "Minsk", "car", 11)],
        "removed": [("2016-12-01", "Brest", "boat", None)],
        "added": [("2016-12-02", "unknown", "bike", 2)],
    }
    assert Counter(spark_rows(apply_changes(old, changes))) == Counter(spark_rows(new))
    assert summary_changes(new, new).count() == 0
