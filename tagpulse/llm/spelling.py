"""Groups words that differ by one letter around their most frequent spelling.

The words are compared in blocks.  For each position and letter, a bit set tells
which words of the block have that letter there.  A word is read letter by
letter, and a few operations on whole sets keep track of all words that agree
with it so far, or agree but for one letter replaced, missing or too many.

One slip leaves most of a word as it is, so near words agree in everything
outside some stretch that holds the slip.  Words are first grouped by each half;
groups that are too large are split by narrower stretches.  So every near pair
meets in a block of bounded size, and no block holds all words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.operators.skew import split_join
from tagpulse.session import shared_dir

#: Groups of more words are split while the stretch that may differ is longer than a letter.
GROUP_WORDS = 1024
#: Groups are compared together up to about this number of words.
BLOCK_WORDS = 2048


def count_words(words: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """``word, n`` for the words (first column) of at least ``min_length`` code points and ``min_count`` rows."""
    word = F.col(words.columns[0]).cast("string").alias("word")
    return words.select(word).where(F.length("word") >= min_length).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")
    ).where(F.col("n") >= min_count)


class _Letters:
    """Which words of a block have which letter at a position, as bit sets."""

    def __init__(self, words: list[str], size: np.ndarray):
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        self.alphabet, self.code = np.unique(codes, return_inverse=True)
        self.size, self.start = size, np.cumsum(size) - size
        self.width = -(-len(words) // 64) * 64

    def at(self, position: int) -> np.ndarray:
        """The letter of each word at ``position``; words are sorted by falling length, shorter ones are left out."""
        return self.code[self.start[: np.searchsorted(-self.size, -position)] + position]

    def sets(self, position: int) -> np.ndarray:
        """For each letter, the set of words that have it at ``position``."""
        marks = np.zeros((len(self.alphabet), self.width), bool)
        letters = self.at(position)
        marks[letters, np.arange(len(letters))] = True
        return packed(marks)


def packed(marks: np.ndarray) -> np.ndarray:
    return np.packbits(marks, axis=-1, bitorder="little").view(np.uint64)


def near_pairs(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of places in ``words`` whose words differ by one letter replaced, missing or added; both ways round."""
    size = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(-size, kind="stable")
    size = size[order]
    letters = _Letters([words[k] for k in order], size)
    lengths = np.zeros((size[0] + 2, letters.width), bool)
    lengths[size, np.arange(len(size))] = True
    lengths = packed(lengths)
    live = len(words)
    exact = np.full((live, letters.width // 64), ~np.uint64(0))
    replaced, dropped, added = np.zeros_like(exact), np.zeros_like(exact), np.zeros_like(exact)
    before, here, after = np.zeros_like(letters.sets(0)), letters.sets(0), letters.sets(1)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for position in range(size[0] + 1):
        left = int(np.searchsorted(-size, -position))
        if left < live:  # words of this length have been read to their end
            near = (replaced[left:live] & lengths[position]) | ((added[left:live] | exact[left:live]) & lengths[position + 1])
            near |= dropped[left:live] & lengths[position - 1]
            row, part = np.nonzero(near)
            hit, bit = np.nonzero(np.unpackbits(near[row, part].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            found.append((row[hit] + left, part[hit] * 64 + bit))
            live = left
            exact, replaced, dropped, added = exact[:live], replaced[:live], dropped[:live], added[:live]
        if not live:
            break
        letter = letters.at(position)
        same = here[letter]
        replaced = (replaced & same) | (exact & ~same)
        dropped = (dropped & before[letter]) | exact
        added = (added | exact) & after[letter]
        exact = exact & same
        before, here, after = here, after, letters.sets(position + 2)
    a, b = (np.concatenate([pair[k] for pair in found]) for k in (0, 1))
    return order[a], order[b]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole groups of equal ``key`` in a row, cut into tables of about BLOCK_WORDS rows; the rows come sorted by key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) < BLOCK_WORDS:
            continue
        rows = pa.Table.from_batches(held).combine_chunks()
        keys = rows.column("key").to_numpy()
        ends = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        low = 0
        while len(full := ends[ends >= low + BLOCK_WORDS]):
            yield rows.slice(low, full[0] - low)
            low = full[0]
        held = rows.slice(low).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _blocks(batches):
        word, n = rows.column("word").combine_chunks(), rows.column("n").combine_chunks()
        first = word.dictionary_encode()  # a word can stand in several groups of one block
        place = np.unique(first.indices.to_numpy(), return_index=True)[1]
        word, n = first.dictionary, n.take(pa.array(place))
        a, b = map(pa.array, near_pairs(word.to_pylist()))
        yield pa.RecordBatch.from_arrays([word.take(a), word.take(b), n.take(b)], ["word", "near", "near_n"])


def _stretch(low: str, high: str) -> list:
    """Group columns for a slip between ``low`` and ``high`` of the shorter word: all that lies outside must agree."""
    a, b = F.expr(low), F.expr(high)
    outside = F.substring("word", F.lit(1), a), F.substring("word", F.length("word") - F.col("shorter") + b + 1, F.length("word"))
    return [a.alias("low"), b.alias("high"), F.xxhash64("shorter", a, b, *outside).alias("key")]


def _halves(rows: DataFrame) -> DataFrame:
    """Each row twice, for a slip in either half of its stretch."""
    columns, middle = ["word", "n", "shorter"], "(low + high) div 2"
    first, second = rows.select(*columns, *_stretch("low", middle)), rows.select(*columns, *_stretch(middle, "high"))
    return first.unionByName(second).where("low < high")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, near, near_n`` for each pair of words of ``vocabulary`` (``word, n``) that differ by one letter.

    Each pair is given both ways round; no pair is left out, however many words share a stretch.
    """
    shorter = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("shorter")
    rows = _halves(vocabulary.select("word", "n", shorter).selectExpr("*", "0 AS low", "shorter AS high"))
    settled = None
    while True:
        crowded = rows.where("high - low > 1").groupBy("key").count().where(F.col("count") > GROUP_WORDS)
        rows = split_join(rows, crowded.select("key", F.lit(True).alias("crowded")), "key", "left").checkpoint()
        done = rows.where("crowded IS NULL").select("key", "word", "n")
        settled = done if settled is None else settled.unionByName(done)
        rows = rows.where("crowded")
        if rows.isEmpty():
            break
        rows = _halves(rows)
    pairs = settled.repartition("key").sortWithinPartitions("key").mapInArrow(_pairs, "word string, near string, near_n bigint")
    return pairs.distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the forms lead from each word of ``forms`` (``word, form``).

    A form is more frequent than its word, so there are no rings; each round doubles the steps taken.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = split_join(roots, further, "root", "left").checkpoint()
        if step.where("next IS NOT NULL").isEmpty():
            return roots
        roots = step.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each distinct word, given one row for each use of a word.

    Words are those with at least ``min_length`` code points and ``min_count``
    uses (``n``).  ``n_near`` words differ from a word by one letter replaced,
    missing or added.  The most frequent of them, the first by code point of
    equals, is its ``form`` if used at least ``ratio`` times as often; else form
    and ``form_n`` are null.  ``root`` is where the forms lead, or the word itself.
    Nulls and further columns are ignored; no rows give none.
    """
    if ratio <= 1 or min_length < 2:
        raise ValueError("forms need a ratio above 1, and words at least two letters")
    shared_dir(words.sparkSession)
    vocabulary = count_words(words, min_length, min_count).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near")))
    near = near_words(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    fits = -F.col("best.less") >= ratio * F.col("n")
    known = vocabulary.join(near, "word", "left").select(
        "word",
        F.when(fits, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(fits, -F.col("best.less")).alias("form_n"),
    ).checkpoint()
    roots = _roots(known.where("form IS NOT NULL"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
