"""Near-duplicate documents by one-permutation MinHash.

Each document becomes the set of its distinct word shingles.  One permutation
(the shingle hashes themselves) is cut into bins, each bin keeps its smallest
hash, and an empty bin borrows from a filled one along a random order of bins
that depends on the empty bin alone (optimal densification).  Runs of bins are
hashed into bands; documents that share a band are candidates.

The number of candidate pairs stays in proportion to the documents: documents
with the same set are one node, and each bucket is a star around the member
that shares most buckets with others.  Every candidate is confirmed on the
full sets.  What a star leaves open (members of one bucket that are not yet in
one component) is then compared pair by pair, except pairs that cannot reach
the threshold: two bitmaps, each holding for every cell whether the set has an
odd number of hashes there, differ in no more cells than the sets have
differing shingles.  So no link is lost to the stars.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm import words as W
from tagpulse.operators.components import connected_components
from tagpulse.session import shared_dir

#: Members of one star that are confirmed in one group of rows.
STAR_PART = 2000
#: Cells of the bitmap that bounds from below how many shingles differ.
PARITY_BITS = 1024


def _orders(bins: int) -> np.ndarray:
    """For each bin a random order of all bins, the same in every task."""
    return np.argsort(np.random.default_rng(7).random((bins, bins)), axis=1).astype(np.int32)


def band_hashes(sets: np.ndarray, offsets: np.ndarray, bands: int, rows: int, orders: np.ndarray) -> np.ndarray:
    """One row of ``bands`` hashes for each non-empty sorted set."""
    bins = bands * rows
    count = len(offsets) - 1
    text = np.repeat(np.arange(count), np.diff(offsets))
    cell = text * bins + ((sets >> W.U(32)) * W.U(bins) >> W.U(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(cell, prepend=-1))
    least = np.zeros(count * bins, W.U)
    least[cell[first]] = sets[first]
    filled = np.zeros(count * bins, bool)
    filled[cell[first]] = True
    empty = np.flatnonzero(~filled & np.repeat(np.diff(offsets) > 0, bins))
    row, column = empty // bins * bins, empty % bins
    for step in range(bins):
        if not len(empty):
            break
        source = row + orders[column, step]
        hit = filled[source]
        least[empty[hit]] = least[source[hit]]
        empty, row, column = empty[~hit], row[~hit], column[~hit]
    factors = W.powers(rows + 2)[0][1 : rows + 1]
    joined = (W.mix(least).reshape(count, bands, rows) * factors).sum(axis=2, dtype=W.U)
    return W.mix(joined + np.arange(1, bands + 1, dtype=W.U) * W.U(0xD1B54A32D192ED03))


def parities(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each set a bitmap, as 64-bit integers: odd or even number of hashes in each cell."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    cell = text * PARITY_BITS + (sets & W.U(PARITY_BITS - 1)).astype(np.int64)
    odd = np.bincount(cell, minlength=(len(offsets) - 1) * PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(W.U)


def signatures(docs: DataFrame, shingle_words: int, bands: int, rows: int) -> DataFrame:
    """``doc_id, n_shingles, set_a, set_b, parity, bands`` for each row of ``docs``.

    ``set_a`` and ``set_b`` are a 128-bit fingerprint of the shingle set,
    ``parity`` is its bitmap.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders = _orders(bands * rows)
        for batch in batches:
            for low, high in W.slices(batch.column(1)):
                sets, offsets = W.shingle_sets(W.scan(batch.column(1)[low:high]), shingle_words)
                sizes = np.diff(offsets)
                marks = []
                for salt in (0x9FB21C651E98DF25, 0x2545F4914F6CDD1D):
                    sums = np.concatenate([np.zeros(1, W.U), np.cumsum(W.mix(sets ^ W.U(salt)), dtype=W.U)])
                    marks.append(pa.array((sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64)))
                hashes = band_hashes(sets, offsets, bands, rows, orders)[sizes > 0]
                ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, bands, 0))])
                parity = W.lists(parities(sets, offsets), np.arange(high - low + 1) * (PARITY_BITS // 64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[low:high], pa.array(sizes), *marks, parity, W.lists(hashes.ravel(), ends)],
                    ["doc_id", "n_shingles", "set_a", "set_b", "parity", "bands"],
                )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        sign, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, parity array<bigint>, bands array<bigint>"
    )


def confirmed(pairs: DataFrame, docs: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """The ``(a, b)`` of ``pairs`` whose full sets overlap enough.

    The texts of all partners ``b`` of one ``a`` are sent to ``a``, in parts of
    about STAR_PART, so neither a large star nor its texts meet in one task.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, own = None, np.zeros(0, W.U)
        for batch in batches:
            a, b = (batch.column(k).to_numpy() for k in (0, 2))
            found: list[tuple[int, int]] = []
            for low, high in W.slices(batch.column(3)):
                sets, offsets = W.shingle_sets(W.scan(batch.column(3)[low:high]), shingle_words)
                for k in range(low, high):
                    other = sets[offsets[k - low] : offsets[k - low + 1]]
                    if a[k] == b[k]:
                        centre, own = a[k], other
                    elif a[k] == centre and len(own) and len(other):
                        small, large = (own, other) if len(own) < len(other) else (other, own)
                        at = np.minimum(np.searchsorted(large, small), len(large) - 1)
                        common = int((large[at] == small).sum())
                        if 100 * common >= min_percent * (len(own) + len(other) - common):
                            found.append((a[k], b[k]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(found, np.int64).reshape(-1, 2)[:, k]) for k in (0, 1)], ["a", "b"]
            )

    parts = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / STAR_PART).alias("parts"))
    centres = parts.select("a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("a").alias("b"))
    members = pairs.join(parts, "a").select("a", F.pmod(F.xxhash64("b"), F.col("parts")).alias("part"), "b")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("b"), F.col("text").cast("string")).where("b IS NOT NULL")
    return (
        members.unionByName(centres)
        .join(texts, "b")
        .select("a", "part", "b", "text")
        .repartition("a", "part")
        .sortWithinPartitions("a", "part", F.col("a") != F.col("b"))
        .mapInArrow(check, "a bigint, b bigint")
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80, bands: int = 48, rows: int = 6
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs``.

    Documents are linked when their sets of ``shingle_words``-word shingles
    overlap by ``min_percent`` of their union or more; ``component_id`` is the
    smallest ``doc_id`` that links lead to, and ``kept`` marks that document.
    With the default bands, a pair at 80 % is missed once in two million.

    Null and empty texts have no shingles and link with nothing.  Rows without
    a ``doc_id`` are kept, with a null component.  Rows that repeat a
    ``doc_id`` are one document and share its result.  Other columns are not
    read.
    """
    spark: SparkSession = docs.sparkSession
    shared_dir(spark)
    signed = signatures(docs, shingle_words, bands, rows).checkpoint()
    usable = signed.where("doc_id IS NOT NULL AND n_shingles > 0")
    classes = usable.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"))
    nodes = usable.join(classes, ["set_a", "set_b"]).where("doc_id = node")
    entries = nodes.select("node", F.col("n_shingles").alias("size"), F.explode("bands").alias("bucket"))
    crowded = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1").checkpoint()
    shared = entries.join(crowded, "bucket").checkpoint()
    reach = shared.groupBy("node").agg(F.sum("members").alias("reach"))
    ranked = shared.join(reach, "node").select("bucket", "node", "size", "reach").checkpoint()
    centres = ranked.groupBy("bucket").agg(F.max(F.struct("reach", "node")).alias("centre")).checkpoint()
    texts = docs.select("doc_id", "text")

    pairs = ranked.join(centres, "bucket").select(F.col("centre.node").alias("a"), F.col("node").alias("b"))
    links = confirmed(pairs.where("a != b").distinct(), texts, shingle_words, min_percent).checkpoint()
    labels = connected_components(links).checkpoint()

    labelled = ranked.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = labelled.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    open_rows = labelled.join(split.select("bucket").checkpoint(), "bucket").select("bucket", "node", "size", "component")
    marks = usable.select(F.col("doc_id").alias("node"), "parity").dropDuplicates(["node"])
    open_rows = open_rows.join(marks, "node").checkpoint()
    other = open_rows.select("bucket", *(F.col(c).alias(f"{c}_2") for c in ("node", "size", "component", "parity")))
    differing = sum((F.bit_count(F.col("parity")[k].bitwiseXOR(F.col("parity_2")[k])) for k in range(PARITY_BITS // 64)), F.lit(0))
    rest = (
        open_rows.join(other, "bucket")
        .where((F.col("component") != F.col("component_2")) & (F.col("node") < F.col("node_2")))
        .where((100 + min_percent) * differing <= (100 - min_percent) * (F.col("size") + F.col("size_2")))
        .select(F.col("node").alias("a"), F.col("node_2").alias("b"))
        .distinct()
        .checkpoint()
    )
    more = confirmed(rest, texts, shingle_words, min_percent).checkpoint()
    if more.limit(1).count():
        labels = connected_components(links.unionByName(more)).checkpoint()

    merged = classes.join(labels, "node", "left").select("set_a", "set_b", F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        signed.select("doc_id", "n_shingles", "set_a", "set_b")
        .join(merged, ["set_a", "set_b"], "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without all but one document of each group (see near_duplicates), all columns as they are."""
    groups = near_duplicates(docs, shingle_words, min_percent)
    repeats = groups.where("NOT kept").select(F.col("doc_id").alias("repeat")).distinct()
    return docs.join(repeats, docs["doc_id"].cast("bigint") == repeats["repeat"], "left_anti")
