"""Documents ranked for items, against a plain statement of the score.  All texts are made up."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from tagpulse.llm import lexical_search as L

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(docs: list[tuple], items: dict, k: int) -> set[tuple]:
    counts = [(d, Counter(terms(text))) for d, text in docs]
    held = [c for _, c in counts if c]
    n, total = len(held), sum(c.total() for c in held)
    df = Counter(t for c in held for t in c)
    out = set()
    for item, text in items.items():
        scores = []
        for d, c in counts:
            if d is None or not c:
                continue
            m = 75 + 25 * c.total() * n // total
            weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in terms(text)}
            score = sum(weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c)
            scores += [(-score, d)] if score > 0 else []
        out |= {(item, r, d, -s) for r, (s, d) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_ranking_equals_the_plain_score(spark, prose):
    same = prose(1, 30)
    docs = [(k, prose(k, 20 + k)) for k in range(60)]
    docs += [(100 + k, same) for k in range(40)]  # more equal scores than ranks
    docs += [(200, None), (201, ""), (202, " .,- "), (203, "x" * 300_000), (204, "Été ÉTÉ été 日本,日本"), (None, same)]
    items = {1: same, 2: "ÉTÉ 日本 x", 3: "nowhere", 4: None, 5: "", 6: prose(7, 9) * 3, None: prose(9, 5)}
    rows = spark.createDataFrame([(d, t, 9) for d, t in docs], "doc_id bigint, text string, item_id int").repartition(7)
    asked = spark.createDataFrame([(i, t, 1) for i, t in [*items.items(), (1, same)]], "item_id bigint, text string, score int")
    for k in (3, 20):
        got = [tuple(r) for r in L.rank_documents(rows, asked, k).collect()]
        assert len(got) == len(set(got)) and set(got) == expected(docs, items, k)
    assert L.rank_documents(rows.limit(0), asked).count() == 0
    assert L.rank_documents(rows, asked.limit(0)).count() == 0


def test_many_items_are_ranked_in_several_passes(spark, prose, monkeypatch):
    docs = [(k, prose(k, 15)) for k in range(20)]
    items = {k: prose(50 + k, 6) for k in range(12)}
    monkeypatch.setattr(L, "INDEX_ITEMS", 5)
    found = L.rank_documents(
        spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(list(items.items()), "item_id bigint, text string"), 4
    )
    assert {tuple(r) for r in found.collect()} == expected(docs, items, 4)


def test_heaps_keep_the_best_of_any_order():
    rng = np.random.default_rng(3)
    scores = rng.integers(0, 6, (500, 4))
    ids = rng.permutation(500)
    heaps = L.Heaps(4, 10)
    for low in range(0, 500, 37):
        heaps.offer(ids[low : low + 37], scores[low : low + 37])
    for item, heap in enumerate(heaps.best):
        want = sorted((-s, d) for s, d in zip(scores[:, item].tolist(), ids.tolist()) if s)[:10]
        assert sorted((-s, -d) for s, d in heap) == want
