"""Fan keys out over the cluster and follow each key's result pages to the end.

This is how the stored page tables are filled: every distinct key (a search
keyword, or an event id) is sent to one task, which calls
``fetch_page(key, cursor)`` until the remote API has no further page.  The
calls run inside ``mapInPandas`` so many keys share one Python worker and the
pages come back in small Arrow batches as they arrive.  ``partitions`` bounds
the number of concurrent callers.  A ``fetch_page`` that raises fails the job,
so a stored table never lacks pages.

Fetching has side effects and a task may be retried, so the pages are written
once to a table and read back; every later step reads that stored snapshot
instead of calling the API again.
"""

from __future__ import annotations

import datetime as dt
import itertools
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# fetch_page(key, cursor) -> (body or None, next cursor or None).  A None body
# means the key has no (further) page; cursor None asks for the first page.
FetchPage = Callable[[str, object], tuple]

PAGE_SCHEMA = "key string, page int, fetched_at timestamp, body string"


PAGES_PER_BATCH = 64


def _pages(fetch_page: FetchPage, key: str) -> Iterator[tuple]:
    cursor = None
    for page in itertools.count():
        body, cursor = fetch_page(key, cursor)
        if body is None:
            return
        yield key, page, dt.datetime.now(dt.timezone.utc), body
        if cursor is None:
            return


def _follow(fetch_page: FetchPage, key_col: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for key in batch[key_col] for row in _pages(fetch_page, key))
        while some := list(itertools.islice(rows, PAGES_PER_BATCH)):
            yield pd.DataFrame(some, columns=["key", "page", "fetched_at", "body"])

    return run


def paged_lookup(keys: DataFrame, key_col: str, fetch_page: FetchPage, partitions: int) -> DataFrame:
    """Every page of every distinct non-null key: ``key, page, fetched_at, body`` (lazy)."""
    distinct_keys = keys.select(key_col).where(F.col(key_col).isNotNull()).distinct()
    return distinct_keys.repartition(partitions, key_col).mapInPandas(
        _follow(fetch_page, key_col), PAGE_SCHEMA
    )


def fetch_and_store(
    spark: SparkSession,
    keys: DataFrame,
    key_col: str,
    fetch_page: FetchPage,
    partitions: int,
    out: str,
    key_name: str = "key",
) -> DataFrame:
    """Run ``paged_lookup`` once, write its pages to ``out`` and return the stored table.

    ``key_name`` renames the key column (``keyword`` for search pages,
    ``event_id`` for attendee pages) so the result reads like the stored
    page tables.
    """
    pages = paged_lookup(keys, key_col, fetch_page, partitions).withColumnRenamed("key", key_name)
    pages.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
