"""Near duplicates, repeated lines and benchmark leaks against brute force; the texts are made up."""

from __future__ import annotations

import math
import re

import numpy as np

from tagpulse.llm import near_duplicates as ND
from tagpulse.llm.decontamination import benchmark_leaks, without_leaks
from tagpulse.llm.embedding_duplicates import embedding_duplicates
from tagpulse.llm.line_windows import remove_repeated_lines
from tagpulse.llm.near_duplicates import near_duplicates, without_near_duplicates

DOCS = "doc_id bigint, text string, score string, bucket int"


def _roots(ids, links):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def _pairs(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return set(zip(words, words[1:])) or ({tuple(words)} if words else set())


def test_near_duplicates_equal_brute_force(spark, prose):
    texts = {1: None, 2: "", 3: " \n ", 4: "one", 5: "ONE", 6: "a b c d e", 7: "a b c d e f", 8: "x " * 30000}
    for k in range(12):
        words = prose(k, 80).split()
        for j in range(9):
            edited = list(words)
            for n in range(j):
                edited[(n * 11 + k) % 80] = f"new{k}{j}{n}"
            texts[100 * (k + 1) + j] = " ".join(edited)
    rows = [(i, t, "s", 0) for i, t in texts.items()]
    found = near_duplicates(spark.createDataFrame(rows + rows[:5] + [(None, "one", "s", 0)], DOCS), shingle_words=2).collect()
    sets = {i: _pairs(t) for i, t in texts.items()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0]
    root = _roots(sets, links)
    got = {r.doc_id: r for r in found if r.doc_id is not None}
    assert {i: r.component_id for i, r in got.items()} == root
    assert all(r.n_shingles == len(sets[i]) and r.kept == (root[i] == i) for i, r in got.items())
    assert len(found) == len(rows) + 6
    assert [r.kept for r in found if r.doc_id is None] == [True]


def test_pages_of_one_template_are_compared_only_when_their_own_text_is_alike(spark, prose, monkeypatch):
    """The made-up pages share three quarters of their text; every tenth nearly repeats the page before it."""
    seen = []
    check = ND.confirmed
    monkeypatch.setattr(ND, "confirmed", lambda pairs, *rest: seen.append(pairs.count()) or check(pairs, *rest))
    template, compared = prose(600, 150), []
    for pages in (400, 800):
        texts = {}
        for k in range(pages):
            own = [f"own{k}x{j}" for j in range(45)]
            texts[k] = f"{template} {' '.join(own)}"
            if k % 10 == 9:
                texts[k] = texts[k - 1].rsplit(" ", 20)[0] + "".join(f" other{k}x{j}" for j in range(12))
        sets = {i: _pairs(t) for i, t in texts.items()}
        links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
        seen.clear()
        found = near_duplicates(spark.createDataFrame([(i, t, "s", 0) for i, t in texts.items()], DOCS), shingle_words=2).collect()
        assert len(links) == pages // 10
        assert {r.doc_id: r.component_id for r in found} == _roots(sets, links)
        compared.append(seen[-1])
    assert compared[1] <= 3 * max(compared[0], 50)


def test_one_document_of_each_group_stays(spark, prose):
    rows = [(1, prose(1), "s", 0), (2, prose(1), "t", 1), (3, prose(2), "u", 2), (4, None, "v", 3), (5, None, "v", 3)]
    docs = spark.createDataFrame(rows, DOCS)
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5]
    assert without_near_duplicates(docs.limit(0)).count() == 0


def test_later_occurrences_of_passages_are_cut(spark, prose):
    passage = prose(50, 60) + "."
    rows = [
        (1, f"{prose(1, 27)}\n{passage}\n{prose(2, 27)}", "s", 0),
        (2, f"{prose(3, 27)}\n{passage}\n{prose(4, 27)}", "s", 0),
        (3, prose(5, 90), "s", 0),
        (4, passage, "s", 0),
        (5, None, "s", 0),
        (6, "", "s", 0),
        (None, passage, "s", 0),
    ]
    docs = spark.createDataFrame(rows + rows[2:3], DOCS)
    out = remove_repeated_lines(docs, count_as="score")
    assert out.columns == ["doc_id", "text", "bucket", "score"]
    text = {r.doc_id: r.text for r in out.collect()}
    assert text[1] == rows[0][1]
    assert text[2] == f"{prose(3, 27)}\n{prose(4, 27)}"
    assert (text[3], text[4], text[5], text[6], text[None]) == (rows[2][1], "", None, "", passage)
    assert remove_repeated_lines(docs).columns == docs.columns
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_repeated_passages_of_any_shape_are_cut(spark, prose):
    menu = "".join(f"{w}\n" for w in prose(60, 60).replace(".", "").split())
    sentence = prose(61, 60).replace(".", "") + ". "
    rng = np.random.default_rng(4)
    chinese = "".join("".join(map(chr, rng.integers(0x4E00, 0x9000, 12))) + "。" for _ in range(12))
    rows, want = [], {}
    for k, passage in enumerate((menu, sentence, chinese)):
        for j in range(2):
            before, after = prose(100 * k + 10 * j, 27) + "\n", prose(100 * k + 10 * j + 5, 27)
            rows.append((10 * k + j, before + passage + after, "s", 0))
            want[10 * k + j] = before + after if j else rows[-1][1]
    phrase = " ".join(prose(62, 8).split())
    for j in range(2):
        rows.append((50 + j, f"{prose(300 + j, 8)} {phrase} {prose(400 + j, 8)}\nyes\nno\nyes\n{prose(500 + j, 8)}", "s", 0))
        want[50 + j] = rows[-1][1]
    assert {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()} == want


def test_part_of_a_long_sentence_is_found_again(spark, prose):
    passage = prose(70, 51).replace(".", "")
    rows = [(k, f"{prose(700 + k, 20)} {passage} {prose(800 + k, 20)}".replace(".", ""), "s", 0) for k in range(40)]
    left = {r.doc_id: len(r.text.split()) for r in remove_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert left[0] == 91 and all(40 <= left[k] <= 66 for k in range(1, 40))


def test_leaks_are_items_inside_documents(spark, prose):
    items = {k: prose(200 + k, 8 + 6 * k) for k in range(12)}
    rows = [(100 + k, f"{prose(k, 700)} {t.upper()} {prose(k + 30, 900)}", "s", 0) for k, t in items.items()]
    rows += [(1, prose(90, 4000), "s", 0), (2, None, "s", 0), (3, "", "s", 0), (None, items[3], "s", 0), (4, items[5], "s", 0)]
    half = items[9].split()
    rows.append((5, prose(91) + " ".join(half[: len(half) // 2]) + prose(92), "s", 0))
    docs = spark.createDataFrame(rows + rows[:2], DOCS)
    bench = spark.createDataFrame([*items.items(), (50, None), (51, ""), (None, items[2]), (52, "ba")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, bench).collect()}
    assert found == {(100 + k, k) for k in items} | {(4, 5)}
    clean = without_leaks(docs, bench)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {1, 2, 3, 5, None}
    assert benchmark_leaks(docs, bench.limit(0)).count() == 0
    assert benchmark_leaks(docs.limit(0), bench).count() == 0


def test_embeddings_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(k, rng.normal(size=16).tolist(), k % 2) for k in range(60)]
    base = rng.normal(size=16)
    rows += [(100 + k, (base + rng.normal(size=16) * 0.25).tolist(), 1) for k in range(80)]
    rows += [(300, rows[0][1], 0), (301, [2 * x for x in rows[0][1]], 0), (302, rows[0][1], None), (303, None, 0)]
    odd = [(304, [0.0] * 16, 0), (305, [float("nan")] * 16, 0), (306, [None] * 16, 0), (307, [], 0), (308, [1.0, 2.0], 0)]
    found = embedding_duplicates(spark.createDataFrame(rows + odd + rows[:3], "vec_id bigint, embedding array<double>, label int"))
    got = {r.vec_id: r for r in found.collect()}

    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))

    usable = [r for r in rows if r[1] is not None and r[2] is not None]
    links = [(a[0], b[0]) for a in usable for b in usable if a[0] < b[0] and a[2] == b[2] and cosine(a[1], b[1]) >= 0.93]
    root = _roots([r[0] for r in rows + odd], links)
    assert {i: r.component_id for i, r in got.items()} == root
    assert all(r.n_links == sum(i in pair for pair in links) for i, r in got.items())


def test_lone_pairs_are_found_among_many_embeddings(spark):
    rng = np.random.default_rng(3)
    one = rng.normal(size=(6000, 32))
    one /= np.linalg.norm(one, axis=1)[:, None]
    side = rng.normal(size=(600, 32))
    side -= (side * one[:600]).sum(axis=1)[:, None] * one[:600]
    side /= np.linalg.norm(side, axis=1)[:, None]
    near = 0.932 * one[:600] + math.sqrt(1 - 0.932**2) * side
    rows = [(k, v.tolist(), 0) for k, v in enumerate(np.concatenate([one, near]))]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = embedding_duplicates(vectors, window=4).where("NOT kept").collect()
    assert all(r.vec_id == r.component_id + 6000 for r in found)
    assert len(found) >= 597


def test_links_of_vectors_that_cancel_out(spark):
    """In a ring of sign vectors each is linked with the two next to it on either side, and their mean is zero."""
    ring = [[1.0 if (i - k) % 128 < 64 else -1.0 for i in range(64)] for k in range(128)]
    rows = spark.createDataFrame([(k, v, 1) for k, v in enumerate(ring)], "vec_id bigint, embedding array<double>, label int")
    found = embedding_duplicates(rows, min_cosine=0.93).collect()
    assert len(found) == 128 and {(r.n_links, r.component_id) for r in found} == {(4, 0)}
