"""Finding short benchmark items inside long documents.

An item that fills a small part of a document is far from similar to it, so
items are split into size classes and documents are compared in stretches that
fit each class.  The stretches slide over the text and hold any passage of
their class whole, so an item and its stretch are similar enough for MinHash:
one shared minimum of ``HASHES`` makes them a candidate.  Items of up to
``BLOCK`` shingles are looked up shingle by shingle.  A candidate counts when
the stretch really holds enough of the item's shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm import words as W
from tagpulse.session import shared_dir

HASHES = 40
#: Shingles in a block; a stretch is a number of blocks.
BLOCK = 8
#: Bits of the filter that tells tasks which minima occur in any item (its size never changes).
FILTER_BITS = 1 << 24

_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, HASHES, dtype=np.uint64) | W.U(1)


def size_class(shingles: int) -> int:
    """Blocks in the stretches for an item, 0 for the smallest items.

    A stretch has room for a quarter more than the item, and one more block,
    because the item starts anywhere in its first one.  Classes grow by halves.
    """
    if shingles <= BLOCK:
        return 0
    need, blocks = -(-5 * shingles // (4 * BLOCK)) + 1, 3
    while blocks < need:
        blocks += max(1, blocks // 2)
    return blocks


def _keys(minima: np.ndarray, blocks: int) -> np.ndarray:
    """Names for minima: one row for each stretch, one column for each hash function."""
    return W.mix(minima + np.arange(minima.shape[1], dtype=W.U) * W.U(0x9E3779B97F4A7C15) + W.U(blocks << 8))


def _probes(keys: np.ndarray) -> Iterator[np.ndarray]:
    for shift in (0, 20, 40):
        yield (keys >> W.U(shift)) & W.U(FILTER_BITS - 1)


def item_table(items: DataFrame, shingle_words: int) -> DataFrame:
    """``item_id, blocks, shingles, keys`` for each item that has words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for low, high in W.slices(batch.column(1)):
                sets, offsets = W.shingle_sets(W.scan(batch.column(1)[low:high]), shingle_words)
                for k in range(high - low):
                    own = sets[offsets[k] : offsets[k + 1]]
                    if len(own):
                        blocks = size_class(len(own))
                        minima = (own[:, None] * _FACTORS).min(axis=0)[None] if blocks else own[:, None]
                        keys = _keys(minima, blocks).ravel()
                        rows.append((batch.column(0)[low + k].as_py(), blocks, own.view(np.int64), keys.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int32(), *[pa.list_(pa.int64())] * 2))],
                ["item_id", "blocks", "shingles", "keys"],
            )

    return (
        items.select(F.col("item_id").cast("bigint"), F.col("text").cast("string"))
        .mapInArrow(sign, "item_id bigint, blocks int, shingles array<bigint>, keys array<bigint>")
        .checkpoint()
    )


def _filter_bits(table: DataFrame) -> tuple[np.ndarray, list[int]]:
    """The filter over all keys, as bytes of 8 bits, and the size classes in use.

    Spark merges the bits into 64-bit integers first, so the driver receives at
    most FILTER_BITS / 64 rows, however many items there are.
    """
    key = F.explode("keys").alias("key")
    bit = F.explode(F.array(*[F.shiftrightunsigned("key", s).bitwiseAND(FILTER_BITS - 1) for s in (0, 20, 40)])).alias("bit")
    one = F.expr("shiftleft(1L, cast(bit % 64 as int))")
    cells = table.select(key).select(bit).groupBy((F.col("bit") / 64).cast("int").alias("cell")).agg(F.bit_or(one).alias("bits"))
    filled = np.zeros(FILTER_BITS // 64, np.int64)
    for row in cells.toLocalIterator():
        filled[row["cell"]] = row["bits"]
    return filled.view(np.uint8), sorted(r["blocks"] for r in table.select("blocks").distinct().collect())


def _stretches(shingles: np.ndarray, blocks: list[int]) -> Iterator[tuple[int, int, np.ndarray]]:
    """For each class: its blocks, the shingles from one stretch to the next, and the stretches' keys."""
    if 0 in blocks:
        yield 0, 1, _keys(shingles[:, None], 0)
    if blocks[-1:] > [0]:
        edges = np.arange(0, len(shingles), BLOCK)
        least = np.stack([np.minimum.reduceat(shingles * f, edges) for f in _FACTORS], axis=1)
        span, reach = least, 1
        for size in (b for b in blocks if b):
            while reach < size:
                step = min(reach, size - reach)
                if len(span) > step:
                    span = np.concatenate([np.minimum(span[:-step], span[step:]), span[-step:]])
                reach += step
            yield size, BLOCK, _keys(span, size)


def benchmark_leaks(docs: DataFrame, items: DataFrame, shingle_words: int = 5, min_share: float = 0.8) -> DataFrame:
    """``doc_id, item_id, share``: documents that hold ``min_share`` or more of an item's shingles close together.

    Words are compared without regard to the case of A-Z or to white space.  An
    item with fewer than ``shingle_words`` words is only found in a text that
    consists of the same words.  Null and empty texts, documents without a
    ``doc_id`` and items without an ``item_id`` have no leaks.  Repeated rows
    are reported once, and other columns are not read.
    """
    shared_dir(docs.sparkSession)
    table = item_table(items.where("item_id IS NOT NULL"), shingle_words)
    bits, classes = _filter_bits(table)
    sent = docs.sparkSession.sparkContext.broadcast(bits)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in batches:
            out: list[tuple] = []
            for low, high in W.slices(batch.column(1)):
                words = W.scan(batch.column(1)[low:high])
                shingles, first = W.shingle_rows(words, shingle_words)
                if not len(shingles):
                    continue
                for blocks, step, keys in _stretches(shingles, classes):
                    hit = np.ones(keys.shape, bool)
                    for n, at in enumerate(_probes(keys)):
                        rest = np.nonzero(hit) if n else (slice(None), slice(None))
                        cell = at[rest]
                        hit[rest] = (known[cell >> W.U(3)] >> (cell & W.U(7)).astype(np.uint8)) & 1
                    for k in np.flatnonzero(hit.any(axis=1)):
                        begin, end = k * step, min(k * step + max(1, blocks) * BLOCK, len(shingles))
                        if not blocks:
                            begin = max(0, begin - 2 * BLOCK)
                        for text in range(np.searchsorted(first, begin, "right") - 1, np.searchsorted(first, end, "left")):
                            own = shingles[max(begin, first[text]) : min(end, first[text + 1])]
                            if len(own):
                                doc = batch.column(0)[low + text].as_py()
                                out.append((doc, blocks, keys[k][hit[k]].view(np.int64), np.unique(own).view(np.int64)))
            lists = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in out], t) for k, t in enumerate((pa.int64(), pa.int32(), lists, lists))],
                ["doc_id", "blocks", "keys", "near"],
            )

    found = (
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
        .where("doc_id IS NOT NULL")
        .mapInArrow(search, "doc_id bigint, blocks int, keys array<bigint>, near array<bigint>")
        .withColumn("stretch", F.monotonically_increasing_id())
        .checkpoint()
    )
    entries = table.select("item_id", F.explode("keys").alias("key"))
    pairs = found.select("stretch", F.explode("keys").alias("key")).join(entries, "key").select("stretch", "item_id").distinct()
    share = F.size(F.array_intersect("near", "shingles")) / F.size("shingles")
    return (
        pairs.join(found.select("stretch", "doc_id", "near"), "stretch")
        .join(table.select("item_id", "shingles"), "item_id")
        .select("doc_id", "item_id", share.alias("share"))
        .groupBy("doc_id", "item_id")
        .agg(F.max("share").alias("share"))
        .where(F.col("share") >= min_share)
    )


def without_leaks(docs: DataFrame, items: DataFrame, shingle_words: int = 5, min_share: float = 0.8) -> DataFrame:
    """The rows of ``docs`` without those that hold a benchmark item (see benchmark_leaks), all columns as they are."""
    leaks = benchmark_leaks(docs, items, shingle_words, min_share).select(F.col("doc_id").alias("leak")).distinct()
    return docs.join(leaks, docs["doc_id"].cast("bigint") == leaks["leak"], "left_anti")
