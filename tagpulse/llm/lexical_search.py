"""Ranks all documents for each of many items, with the items indexed instead of the documents.

The inverted index goes from a term to the items that hold it.  It is small
enough for every task, so documents stream past it and are never shuffled.  A
task keeps the best documents of each item in a heap; the heaps are merged.

A term is a run of letters and digits, where every character beyond ASCII counts
as a letter and A-Z equal a-z.  Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.llm import words as W
from tagpulse.session import shared_dir

#: Characters and number of the items that are indexed at once; more are ranked in further passes over the documents.
INDEX_CHARS = 8_000_000
INDEX_ITEMS = 2000
#: Parts in which the heaps of one item are merged first.
MERGE_PARTS = 64

_INSIDE = np.zeros(256, bool)
_INSIDE[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all terms in order, and the offsets of each text's; a null text has none."""
    data, offsets = W.text_bytes(texts)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = _INSIDE[data]
    opens, closes = inside[:-1].copy(), inside[:-1].copy()
    opens[1:] &= ~inside[:-2]
    closes &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(opens)
    return W.range_hash(W.letters(data), start, np.flatnonzero(closes) + 1), np.searchsorted(start, offsets)


@dataclass
class ItemIndex:
    """For each term, sorted by hash, the items that hold it and how often."""

    term: np.ndarray
    first: np.ndarray  #: term t has the postings first[t]:first[t + 1]
    item: np.ndarray
    times: np.ndarray
    items: int

    @classmethod
    def of(cls, texts: list[str | None]) -> ItemIndex:
        found, offsets = terms(pa.array(texts, pa.large_string()))
        term, place = np.unique(found, return_inverse=True)
        of_item = np.repeat(np.arange(len(texts)), np.diff(offsets))
        posting, times = np.unique(place * len(texts) + of_item, return_counts=True)
        first = np.searchsorted(posting, np.arange(len(term) + 1) * len(texts))
        return cls(term, first, posting % max(len(texts), 1), times, len(texts))

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All terms of each text, then text, indexed term and its occurrences there."""
        found, offsets = terms(texts)
        at = np.minimum(np.searchsorted(self.term, found), len(self.term) - 1)
        known = self.term[at] == found
        text = np.repeat(np.arange(len(texts)), np.diff(offsets))
        pair, times = np.unique(text[known] * len(self.term) + at[known], return_counts=True)
        return np.diff(offsets), pair // len(self.term), pair % len(self.term), times


@dataclass
class Statistics:
    """Documents with terms, all their terms, and the weight of each indexed term."""

    documents: int
    terms: int
    weight: np.ndarray


def corpus_statistics(docs: DataFrame, index: ItemIndex) -> Statistics:
    """Count over all documents; each task hands on one number for each indexed term."""
    sent = docs.sparkSession.sparkContext.broadcast(index)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        holding = np.zeros(len(known.term) + 2, np.int64)  # the last two: documents with terms, and all terms
        for batch in batches:
            for low, high in W.slices(batch.column(0)):
                size, _, term, _ = known.counts(batch.column(0)[low:high])
                holding[:-2] += np.bincount(term, minlength=len(known.term))
                holding[-2:] += np.count_nonzero(size), size.sum()
        at = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(holding[at])], ["term", "n"])

    rows = docs.select(F.col("text").cast("string")).mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n"))
    total = np.zeros(len(index.term) + 2, np.int64)
    for term, n in rows.collect():
        total[term] = n
    documents = int(total[-2])
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in total[:-2]]
    return Statistics(documents, int(total[-1]), np.array(weights, np.int64))


class Heaps:
    """The ``k`` best documents of each item so far; of equal scores the smaller id is better."""

    def __init__(self, items: int, k: int):
        self.k, self.best = k, [[] for _ in range(items)]
        self.least = np.ones(items, np.int64)  # lower scores need not be offered

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """``scores`` has a row for each document and a column for each item."""
        if len(ids) > self.k:
            self.least = np.maximum(self.least, np.partition(scores, -self.k, axis=0)[-self.k])
        document, item = np.nonzero(scores >= self.least)
        for d, i, score in zip(ids[document].tolist(), item.tolist(), scores[document, item].tolist()):
            heap = self.best[i]
            if len(heap) < self.k:
                heapq.heappush(heap, (score, -d))
            elif heap[0] < (score, -d):
                heapq.heapreplace(heap, (score, -d))
        for i in np.unique(item):
            if len(self.best[i]) == self.k:
                self.least[i] = max(self.least[i], self.best[i][0][0])


def score_texts(texts: pa.Array, index: ItemIndex, known: Statistics) -> np.ndarray:
    """The score of each text (rows) for each item (columns), in whole numbers."""
    size, text, term, times = index.counts(texts)
    length = 75 + 25 * size * known.documents // known.terms
    part = known.weight[term] * (1_000_000_000 * times // (1000 * times + 12 * length[text]))
    postings = index.first[term + 1] - index.first[term]
    at = np.repeat(index.first[term], postings) + W.within(postings)
    scores = np.zeros(len(texts) * index.items, np.int64)
    np.add.at(scores, np.repeat(text, postings) * index.items + index.item[at], np.repeat(part, postings) * index.times[at])
    return scores.reshape(len(texts), index.items)


def _best_of(docs: DataFrame, rows: list, k: int) -> DataFrame:
    """``item_id, doc_id, score``: the heaps of all tasks for the items in ``rows`` (``item_id, text``)."""
    index = ItemIndex.of([r.text for r in rows])
    schema = "item bigint, doc_id bigint, score bigint"
    spark = docs.sparkSession
    known = corpus_statistics(docs, index) if len(index.term) else None
    names = spark.createDataFrame([(n, r.item_id) for n, r in enumerate(rows)], "item bigint, item_id bigint")
    if known is None or not known.documents:
        return names.select("item_id", F.lit(0).cast("bigint").alias("doc_id"), F.lit(0).cast("bigint").alias("score")).where("false")
    sent = spark.sparkContext.broadcast((index, known))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, known = sent.value
        heaps = Heaps(index.items, k)
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for low, high in W.slices(batch.column(1)):
                heaps.offer(ids[low:high], score_texts(batch.column(1)[low:high], index, known))
        found = [(i, -d, score) for i, heap in enumerate(heaps.best) for score, d in heap]
        columns = [pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 3
        yield pa.RecordBatch.from_arrays(columns, ["item", "doc_id", "score"])

    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.mapInArrow(rank, schema).join(F.broadcast(names), "item").select("item_id", "doc_id", "score")


def _item_blocks(items: DataFrame) -> Iterator[list]:
    """All items in lists of bounded size; an item longer than INDEX_CHARS can stand alone."""
    sized = items.select("item_id", "text", F.coalesce(F.length("text"), F.lit(0)).alias("size")).checkpoint()
    n, size = sized.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    parts = max(math.ceil(n / INDEX_ITEMS), math.ceil(size / INDEX_CHARS), 1)
    parts = parts if parts == 1 else 2 * parts  # so that a part that gets more than its share stays within the bounds
    for part in range(parts):
        yield sized.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).select("item_id", "text").collect()


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: for each item the ``k`` documents that fit it best, out of all of ``docs``.

    With N documents that have terms and L terms in them, a term held by df of
    them weighs ``1000 * ln((2 N + 2) / (2 df + 1))``, rounded down.  A document
    scores for every occurrence of a term in the item its weight times a part that
    grows with the term's occurrences in the document and falls with the
    document's length, in whole numbers.  Documents that score 0 are left out; of equal
    scores, the smaller ``doc_id`` comes first.

    Null and empty texts have no terms.  Rows with a null ``doc_id`` count in the
    statistics, but can't be found.  Repeated documents are ranked each by itself.
    Rows with the same ``item_id`` are one item, whose texts count once each.
    Further columns are ignored.
    """
    shared_dir(docs.sparkSession)
    texts = F.array_join(F.array_sort(F.collect_set(F.col("text").cast("string"))), "\n").alias("text")
    whole = items.groupBy(F.col("item_id").cast("bigint").alias("item_id")).agg(texts)
    found = None
    for rows in _item_blocks(whole):
        best = _best_of(docs, rows, k)
        found = best if found is None else found.unionByName(best)
    order = F.desc("score"), F.col("doc_id")
    part = Window.partitionBy("item_id", "part").orderBy(*order)
    parts = found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_PARTS)))
    parts = parts.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= k)
    ranked = parts.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
