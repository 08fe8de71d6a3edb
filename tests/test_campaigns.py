"""Campaign keywords, suggestions, nearest events and event versions on made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict

import pytest

from tagpulse.plans import campaigns as CA
from tagpulse.plans import history as H
from tagpulse.plans.campaigns import campaign_keywords, visitor_event_suggestions
from tagpulse.plans.nearest import nearest_events
from tests import golden as G
from tests.rows import assert_same_rows, spark_rows
from tests.test_event_matching import log_table


def lines(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "line_no bigint, line string")


def search_table(spark, rows):
    """Search pages from ``(keyword, page, events)`` or ``(keyword, page, events, day fetched)``."""
    rows = [(r[0], r[1], G.FETCHED + dt.timedelta(days=r[3] if len(r) > 3 else 0), json.dumps({"data": r[2]})) for r in rows]
    return spark.createDataFrame(rows, "keyword string, page int, fetched_at timestamp, body string")


def event(event_id, city=None, start=None, **more):
    return {"id": event_id, "start_time": start, "place": {"location": {"city": city}}, **more}


def test_each_campaign_keyword_adds_most_people(spark):
    rng = random.Random(3)
    lists = {f"t{k}": sorted({f"k{rng.randrange(12)}" for _ in range(rng.randrange(1, 5))}) for k in range(15)}
    rows = [("20240101", "1", f"t{rng.randrange(17)}", f"v{rng.randrange(120)}") for _ in range(300)] + [("20240101", "1", "t0", "null")]
    people = defaultdict(set)
    for _, _, tags, visitor in rows:
        for keyword in lists.get(tags, ()) if visitor != "null" else ():
            people[keyword].add(visitor)
    want, reached = [], set()
    while (best := min(people, key=lambda k: (-len(people[k] - reached), k))) and people[best] - reached:
        new = len(people[best] - reached)
        reached |= people[best]
        want.append((len(want) + 1, best, new, len(reached)))
    tags = lines(spark, [f"{t}\t{','.join(ks)}" for t, ks in lists.items()])
    log = log_table(spark, rows)
    assert spark_rows(campaign_keywords(log, tags, 50)) == want and len(want) > 3
    assert spark_rows(campaign_keywords(log, tags, 2)) == want[:2]
    assert campaign_keywords(log.limit(0), tags).count() == 0


def test_suggestions_prefer_more_keywords_then_earlier_days(spark):
    tags, cities = lines(spark, ["t1\tjazz,art", "t2\tart", "t3\ttea"]), lines(spark, ["1\tMinsk", "2\tBrest "])
    late, soon = "2025-04-02T10:00:00+0000", "2025-04-01T10:00:00+0000"
    pages = search_table(spark, [
        ("jazz", 0, [event("both", "minsk", late), event("past", "minsk", "2025-03-01T10:00:00+0000"), event("nowhere", None, late)]),
        ("art", 0, [event("both", "MINSK ", late), event("soon", "Minsk", soon), event("b", "Minsk", late), event("a", "Minsk", late)]),
        ("tea", 0, [event("tea", "brest", soon), event("tea", "brest", soon)]),
    ])
    log = log_table(spark, [("20250310", "1", "t1", "v1"), ("20250310", "1", "t1", "v2"), ("20250311", "2", "t3", "v2"),
                            ("20250310", "1", "t3", "v3"), ("20250310", "9", "t1", "v4"), ("20250310", "1", "t2", "v5")])
    got = sorted(spark_rows(visitor_event_suggestions(log, tags, cities, pages, k=3)))
    both, soon_, a, tea = ("both", "2025-04-02"), ("soon", "2025-04-01"), ("a", "2025-04-02"), ("tea", "2025-04-01")
    assert got == [
        ("v1", 1, *both, 2), ("v1", 2, *soon_, 1), ("v1", 3, *a, 1),
        ("v2", 1, *both, 2), ("v2", 2, *soon_, 1), ("v2", 3, *tea, 1),
        ("v5", 1, *soon_, 1), ("v5", 2, *a, 1), ("v5", 3, "b", "2025-04-02", 1),
    ]


def most_rows(df):
    """The most rows that any step of ``df``'s plan made, after running it."""
    df.collect()

    def below(node):
        kind = node.nodeName()
        if kind == "AdaptiveSparkPlan":
            return [node.executedPlan()]
        return [node.plan()] if "QueryStage" in kind else [node.children().apply(k) for k in range(node.children().size())]

    most, nodes = 0, [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        rows = node.metrics().get("numOutputRows")
        most = max(most, rows.get().value() if rows.isDefined() else 0)
        nodes += below(node)
    return most


@pytest.mark.parametrize("list_size", [7, 250])
def test_popular_keywords_are_not_paired_with_all_their_events(spark, monkeypatch, list_size):
    monkeypatch.setattr(CA, "LIST_SIZE", list_size)
    rng = random.Random(5)
    names, towns = [f"k{k}" for k in range(9)], {"1": "minsk", "2": "brest"}
    lists = {f"t{k}": ["music", *rng.sample(names, rng.randrange(5))] for k in range(200)}
    rows = [("20250310", "2" if rng.random() < 0.1 else "1", f"t{k % 200}", f"v{k % 190}") for k in range(220)]
    found, days = defaultdict(set), {}
    for k in range(400):
        days[f"e{k}"] = f"2025-04-{rng.randrange(1, 29):02d}"
        found[f"e{k}"] = {("minsk", w) for w in ["music", *rng.sample(names, rng.choice([0, 0, 0, 1, 2]))]}
        if k % 9 == 0:  # some searches still show an event's former city
            found[f"e{k}"] |= {("brest", w) for w in ["music", rng.choice(names)]}
    pages = search_table(spark, [
        (word, n, [event(e, town, days[e] + "T10:00:00+0000") for e in found if (town, word) in found[e]])
        for word in ["music", *names] for n, town in enumerate(towns.values())
    ])
    seen = defaultdict(set)
    for _, city, tags, visitor in rows:
        seen[visitor] |= {(towns[city], w) for w in lists[tags]}
    want = []
    for visitor, liked in seen.items():
        scored = sorted((-len({w for _, w in liked & offers}), days[e], e) for e, offers in found.items() if liked & offers)
        want += [(visitor, r, e, day, -n) for r, (n, day, e) in enumerate(scored[:10], 1)]
    tags, cities = lines(spark, [f"{t}\t{','.join(ws)}" for t, ws in lists.items()]), lines(spark, ["1\tMinsk", "2\tBrest"])
    got = visitor_event_suggestions(log_table(spark, rows), tags, cities, pages)
    assert_same_rows(spark_rows(got), want)
    assert most_rows(got) < 190 * 400 / 4


def test_nearest_city_with_an_event(spark):
    places = {"1": "Here\t0\t0\t0.0\t0.0", "2": "East\t0\t0\t0.0\t10.0", "3": "West\t0\t0\t0\t-10", "4": "Pole\t0\t0\t91\t0",
              "5": "Twin \t0\t0\t0.0\t0.0", "6": "Words\t0\t0\t1e1\t0", "7": "east\t0\t0\t0.0\t20.0"}
    cities, tags = lines(spark, [f"{k}\t{v}" for k, v in places.items()]), lines(spark, ["t1\tjazz,art,tea,none"])
    day = "2025-05-01T10:00:00+0000"
    pages = search_table(spark, [
        ("jazz", 0, [event("1", "EAST", day), event("2", "west", day)]),
        ("art", 0, [event("3", "Twin", day), event("4", "Here", day), event("5", "Pole", day)]),
        ("tea", 0, [event("6", "Words", day), event("7", "Here", "2025-03-01T10:00:00+0000")]),
    ])
    log = log_table(spark, [("20250310", city, "t1", "v") for city in "14"])
    km = 6371 * 3.141592653589793 / 18
    assert_same_rows(spark_rows(nearest_events(log, tags, cities, pages)), [("here", "art", "here", 0), ("here", "jazz", "west", round(km, 9))])


def test_versions_follow_the_facts(spark, scratch):
    first = search_table(spark, [
        ("a", 0, [event("e", "X", "2025-05-01T10:00:00+0000"), event("f", name="F"), None, {"name": "no id"}], 0),
        ("b", 0, [event("e", "X", "2025-05-01T12:00:00+0200")], 2),  # the same instant
        ("c", 0, [event("e", "Y")], 4),
    ])
    later = search_table(spark, [("a", 0, [event("e", "X", "2025-05-01T10:00:00+0000")], 6), ("d", 0, [event("e", "Z")], 1)])

    def versions():
        rows = H.event_versions(H.read_history(spark, scratch + "/h")).collect()

        def day(t):
            return t and (t.astimezone(dt.timezone.utc) - G.FETCHED).days

        return sorted((r.event_id, r.version, r.city, day(r.valid_from), day(r.valid_to), day(r.last_seen)) for r in rows)

    H.add_snapshot(spark, first, scratch + "/h", 0)
    assert versions() == [("e", 1, "X", 0, 4, 2), ("e", 2, "Y", 4, None, 4), ("f", 1, None, 0, None, 0)]
    H.add_snapshot(spark, later, scratch + "/h", 1)
    want = [("e", 1, "X", 0, 1, 0), ("e", 2, "Z", 1, 2, 1), ("e", 3, "X", 2, 4, 2), ("e", 4, "Y", 4, 6, 4), ("e", 5, "X", 6, None, 6),
            ("f", 1, None, 0, None, 0)]
    assert versions() == want
    H.add_snapshot(spark, first, scratch + "/h", 2)
    assert versions() == want
