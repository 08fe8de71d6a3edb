"""Tokenizer round trips, token files and URL rules against plain statements of the rules."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from tagpulse.llm.sentencepiece_codec import encode_documents, read_model
from tagpulse.llm.token_files import token_counts
from tagpulse.llm.url_rules import PatternSet, UrlRule, judge_urls


def test_ids_equal_sentencepiece(spark, prose):
    from sentencepiece import SentencePieceProcessor

    model = read_model(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["", " ", "a ", "  b  c ", "x\n\ny  z\t", "été 日本 🙂", "▁a ▁▁b", "<s> </s>", "k" * 50_000, None, *(prose(k) for k in range(30))]
    docs = spark.createDataFrame([(k, t, "own") for k, t in enumerate(texts)], "doc_id bigint, text string, token_ids string")
    own = SentencePieceProcessor(model_proto=model)
    rows = encode_documents(docs, model).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id]
        assert r.token_ids == (None if text is None else own.encode(text))
        assert text is None or "▁" in text or (r.round_trip and r.same_ids and r.n_tokens == len(r.token_ids))
    assert encode_documents(docs.limit(0), model).count() == 0


def test_token_files_in_blocks_of_any_size(spark, scratch):
    rng = np.random.default_rng(0)
    ids = rng.integers(0, 9, 5000).astype("<u2")
    files = {"a.bin": np.append(ids, [0, 0, 5, 6]).astype("<u2"), "b.bin": np.array([0], "<u2"), "c.bin": np.ones(70, "<u2"), "d.bin": ids[:0]}
    for name, data in files.items():
        data.tofile(os.path.join(scratch, name))
    want = []
    for name, data in files.items():
        ends = np.flatnonzero(data == 0).tolist()
        starts = [0, *(e + 1 for e in ends)]
        want += [(name, k, s, e - s, True) for k, (s, e) in enumerate(zip(starts, ends))]
        if starts[-1] < len(data):
            want.append((name, len(ends), starts[-1], len(data) - starts[-1], False))
    for block in (2, 64, 1 << 20):
        rows = token_counts(spark, scratch, separator=0, block_bytes=max(block, 64)).collect()
        assert sorted((os.path.basename(r.path), *r[1:]) for r in rows) == sorted(want)


def test_patterns_match_like_shell_globs():
    long = "x" * 150
    found = PatternSet(["a*c", "a**c", "*.b/**", long, "**"]).match(pa.array(["abc", "a/c", "q.b/z/w", long, "", None, "q/x.b/"]))
    assert found.astype(int).tolist() == [
        [1, 1, 0, 0, 1], [0, 1, 0, 0, 1], [0, 0, 1, 0, 1], [0, 0, 0, 1, 1], [0, 0, 0, 0, 1], [0, 0, 0, 0, 1], [0, 0, 0, 0, 1],
    ]


def test_longest_rule_decides(spark):
    rules = [UrlRule("com/", "allow"), UrlRule("example.com/en/", "block"), UrlRule("www.example.com/en/", "allow")]
    cases = [
        ("http://Example.COM/en/x?a=/y", "example.com", "/en/x", "example.com/en/", "block"),
        ("http://www.example.com/en/#t", "www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com", "example.com", "", None, "block"),
        ("http://a.org/x.com/", "a.org", "/x.com/", None, "block"),
        ("example.com/en/", "", "", None, "block"),
        (None, "", "", None, "block"),
    ]
    pages = spark.createDataFrame([(k, c[0], "own") for k, c in enumerate(cases)], "page_id bigint, url string, verdict string")
    rows = judge_urls(pages, rules, default="block").orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in rows] == [c[1:] for c in cases]
    assert judge_urls(pages.limit(0), []).count() == 0
