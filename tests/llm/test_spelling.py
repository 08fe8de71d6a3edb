"""Spelling variants against a comparison of all pairs.  All words are made up."""

from __future__ import annotations

import random
from collections import Counter

from tagpulse.llm import spelling as S


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(uses: list, min_length: int, min_count: int, ratio: int) -> set[tuple]:
    n = {w: c for w, c in Counter(w for w in uses if w).items() if len(w) >= min_length and c >= min_count}
    beside = {w: [v for v in n if near(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(beside[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None
    out = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n[w], len(beside[w]), n.get(form[w])))
    return out


def invented(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abé日🙂") for _ in range(rng.randrange(1, 8))) for _ in range(count)]


def test_blocks_find_exactly_the_near_pairs():
    words = list(dict.fromkeys(invented(1, 500))) + ["a" * 90, "a" * 91]
    a, b = S.near_pairs(words)
    found = list(zip(a.tolist(), b.tolist()))
    assert len(found) == len(set(found))
    assert set(found) == {(i, j) for i, x in enumerate(words) for j, y in enumerate(words) if near(x, y)}
    assert [len(x) for x in S.near_pairs(["ab"])] == [0, 0]


def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    rng = random.Random(4)
    words = invented(2, 400)
    uses = [w for w in words for _ in range(rng.choice((1, 2, 3, 30, 400)))] + [None, "", *["aaaaaa"] * 5000]
    rows = spark.createDataFrame([(w, "own") for w in uses], "word string, form string")
    want = expected(uses, 3, 2, 5)
    assert any(r[1] and r[2] != r[1] for r in want)  # some forms lead further
    for group in (1024, 8):  # with groups of 8 words, most are split down to a letter
        monkeypatch.setattr(S, "GROUP_WORDS", group)
        got = [tuple(r) for r in S.spelling_variants(rows, min_length=3, min_count=2, ratio=5).collect()]
        assert len(got) == len(want) and set(got) == want
    assert S.spelling_variants(rows.limit(0)).count() == 0
