"""The paged fan-out follows every key's pages to the end and stores each once."""

from __future__ import annotations

import json
import zlib

import pytest

from tagpulse.sources.dictionaries import keyword_vocabulary
from tagpulse.sources.paged_lookup import fetch_and_store
from tagpulse.sources.tables import read_table


def pages_of(key: str) -> int:
    """A pure stand-in for a remote API: 0 to 3 pages per key."""
    return zlib.crc32(key.encode("utf-8")) % 4


def fetch_page(key: str, cursor):
    page = 0 if cursor is None else cursor
    if page >= pages_of(key):
        return None, None
    body = json.dumps({"data": [{"id": f"{key}-{page}"}]})
    return body, (page + 1 if page + 1 < pages_of(key) else None)


def failing_fetch(key: str, cursor):
    raise OSError("no answer")


def test_a_failed_request_fails_the_job(spark, scratch):
    keys = spark.createDataFrame([("jazz",)], "keyword string")
    with pytest.raises(Exception, match="no answer"):
        fetch_and_store(spark, keys, "keyword", failing_fetch, 1, f"{scratch}/pages")


def test_more_pages_than_one_batch_holds(spark, scratch):
    keys = spark.createDataFrame([("jazz",), ("rock",)], "keyword string")
    stored = fetch_and_store(spark, keys, "keyword", hundred_pages, 1, f"{scratch}/pages", "keyword")
    got = sorted((r.keyword, r.page, r.body) for r in stored.collect())
    assert got == [(k, p, str(p)) for k in ("jazz", "rock") for p in range(100)]


def hundred_pages(key: str, cursor):
    page = cursor or 0
    return str(page), (page + 1 if page < 99 else None)


def test_every_page_of_every_key_is_stored_once(spark, data_dir, scratch):
    keys = keyword_vocabulary(read_table(spark, f"{data_dir}/sf0.001", "tag_lines"))
    keys = keys.unionByName(keys)
    stored = fetch_and_store(spark, keys, "keyword", fetch_page, 4, f"{scratch}/pages", "keyword")
    got = sorted((r.keyword, r.page, r.body) for r in stored.collect())
    distinct = sorted({r.keyword for r in keys.collect()})
    want = sorted(
        (k, p, json.dumps({"data": [{"id": f"{k}-{p}"}]})) for k in distinct for p in range(pages_of(k))
    )
    assert got == want
