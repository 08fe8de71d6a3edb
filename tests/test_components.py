"""Attendee communities against a brute-force union-find on the driver."""

from __future__ import annotations

import pytest

from tagpulse import jobs


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_components_match_union_find(spark, data_dir, sample):
    base = f"{data_dir}/{sample}"
    got = {r.user_id: (r.component, r.size) for r in jobs.attendee_event_components(spark, base).collect()}
    pairs = jobs.event_attendees(spark, base).where("user_id IS NOT NULL").select("event_id", "user_id").distinct()
    parent: dict[str, str] = {}

    def find(x: str) -> str:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_event: dict[str, list[str]] = {}
    for r in pairs.collect():
        by_event.setdefault(r.event_id, []).append(r.user_id)
    for users in by_event.values():
        for u in users:
            parent[find(u)] = find(users[0])
    groups: dict[str, list[str]] = {}
    for u in parent:
        groups.setdefault(find(u), []).append(u)
    want = {u: (min(g), len(g)) for g in groups.values() for u in g}
    assert got == want


def test_too_few_rounds_fail_instead_of_returning_partial_labels(spark, data_dir):
    from tagpulse.plans.attendee_analytics import attendee_event_components
    from tagpulse.sources.tables import load_inputs

    raw = load_inputs(spark, f"{data_dir}/sf0.01")
    with pytest.raises(RuntimeError, match="did not converge"):
        attendee_event_components(spark, raw.search_pages, raw.attendee_pages, raw.tag_lines, max_rounds=1).count()
