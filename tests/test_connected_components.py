"""Connected components against a union-find on random and extreme graphs."""

from __future__ import annotations

import random

from tagpulse.operators.components import connected_components


def _expected(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_random_chain_and_star(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    edges += [(1000 + i, 1001 + i) for i in range(40)]
    edges += [(2000, 2000 + i) for i in range(200)] + [(5, 5), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "x bigint, y bigint")).collect()
    assert {r.node: r.component for r in found} == _expected(edges)
    assert len(found) == len({r.node for r in found})


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "x bigint, y bigint")).count() == 0
