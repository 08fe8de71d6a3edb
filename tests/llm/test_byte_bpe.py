"""Byte-level BPE against the tiktoken library.  All texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from tagpulse.llm import byte_bpe as B


@pytest.fixture(scope="module")
def ranks(spark) -> bytes:
    return B.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    import tiktoken

    return tiktoken.Encoding("own", pat_str=B.PIECES, mergeable_ranks=B.ByteBpe(ranks).rank, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks, library, prose):
    rng = random.Random(5)
    noise = ["".join(rng.choice("ab cDe'\ns1é日🙂\t  ") for _ in range(rng.randrange(120))) for _ in range(300)]
    texts = ["", None, " ", "it's  we'll\r\n ", "<|endoftext|>", "q" * 20_000, " " * 5000, "é" * 3000, *noise, *noise[:5], prose(1, 5000)]
    docs = spark.createDataFrame([(k, t, "own") for k, t in enumerate(texts)], "doc_id bigint, text string, token_ids string")
    rows = B.decode_documents(B.encode_documents(docs, ranks), ranks).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        assert r.token_ids == library.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.decoded).decode() == (texts[r.doc_id] or "")
    ids = {r.doc_id: r.token_ids for r in rows}
    for r in B.encode_documents(docs, ranks, ("packed_ids", "decoded")).collect():
        assert np.frombuffer(r.packed_ids, "<u4").tolist() == ids[r.doc_id]
        assert bytes(r.decoded).decode() == (texts[r.doc_id] or "")
    assert B.encode_documents(docs.limit(0), ranks).count() == 0


def test_null_lists_decode_to_nothing_and_unknown_ids_fail(spark, ranks):
    rows = spark.createDataFrame([(1, None), (2, []), (3, [64])], "doc_id bigint, token_ids array<int>")
    assert {r.doc_id: len(r.decoded) for r in B.decode_documents(rows, ranks).collect()} == {1: 0, 2: 0, 3: 1}
    with pytest.raises(ValueError):
        B.ByteBpe(ranks).decode(np.array([10**6]), np.array([0, 1]))


def test_perfect_hash_numbers_every_key_once():
    keys = np.random.default_rng(6).integers(0, 1 << 63, 5000, dtype=np.uint64)
    found = B.PerfectHash(keys).find(keys)
    assert sorted(found.tolist()) == list(range(5000))
    with pytest.raises(ValueError):
        B.PerfectHash(np.array([3, 3], np.uint64))
