"""A quality classifier that needs no labels.

Simple heuristics vote on each text: good, bad, or no opinion.  Expectation
maximisation over the counts of all vote patterns estimates how far each
heuristic can be trusted, and so how likely a text with given votes is good.
These likely labels train a linear scorer on hashed features, which also
judges texts on which the heuristics have no opinion.

In scripts written without blanks each character counts as a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm import words as W
from tagpulse.llm.sampling import different_texts

#: Each heuristic: what it measures, up to where a text is good, and from where it is bad.
HEURISTICS = (
    ("share of symbols among all bytes", 0.01, 0.06),
    ("share of capitals among letters", 0.12, 0.4),
    ("share of words equal to the one before", 0.03, 0.2),
    ("share of words without letters or digits", 0.02, 0.2),
    ("share of words that end in a symbol or in two marks", 0.03, 0.25),
    ("bytes in a word, beyond those of usual words", 4.0, 12.0),
    ("share of digits among all bytes", 0.05, 0.3),
)
#: Texts with fewer words are too short for the heuristics to have an opinion.
LEAST_WORDS = 12
#: A trace of votes either way, so that no heuristic counts as infallible.
PRIOR_VOTES = 0.01
TABLE = 1 << 12
BINS = 12

_KINDS = np.full(256, 9, np.uint16)
for _kind, _chars in enumerate((" \t\n\v\f\r", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".", ",", "!?", "'\"-();:", "|")):
    _KINDS[[ord(c) for c in _chars]] = _kind
_KINDS[128:] = 1
_SYMBOL = _KINDS >= 8


def measures(words: W.Words) -> np.ndarray:
    """The value of each heuristic for each text."""
    kinds, offsets = _KINDS[words.data], words.offsets

    def per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[at]).astype(float)

    size, count = np.maximum(1, np.diff(offsets)), np.maximum(1, np.diff(words.first))
    letters = per_text((kinds == 1) | (kinds == 2), offsets)
    same = np.zeros(len(words.hash), bool)
    same[1:] = words.hash[1:] == words.hash[:-1]
    solid = np.concatenate([[0], np.cumsum((kinds >= 1) & (kinds <= 3))])
    empty = solid[words.end] == solid[words.start]
    last = kinds[words.end - 1]
    before = kinds[np.maximum(words.end - 2, words.start)]
    odd = (last >= 8) | ((last == 6) & (before == 6) & (words.end - words.start > 1))
    return np.stack(
        [
            per_text(_SYMBOL[words.data], offsets) / size,
            per_text(kinds == 2, offsets) / np.maximum(1, letters),
            per_text(same, words.first) / count,
            per_text(empty, words.first) / count,
            per_text(odd, words.first) / count,
            np.maximum(0, per_text(kinds > 0, offsets) / count - 6),
            per_text(kinds == 3, offsets) / size,
        ],
        axis=1,
    )


def votes(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each heuristic's vote for each text: 2 good, 0 bad, 1 no opinion."""
    good, bad = (np.array([h[k] for h in HEURISTICS]) for k in (1, 2))
    return np.where((counts < LEAST_WORDS)[:, None], 1, 1 + (values <= good) * 1 - (values >= bad) * 1)


def _cells(words: W.Words, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features: for each byte the kinds of the four bytes from it on, for each text its binned measures."""
    kinds = np.concatenate([_KINDS[words.data], np.zeros(3, np.uint16)]).astype(W.U)
    runs = kinds[:-3] << W.U(12) | kinds[1:-2] << W.U(8) | kinds[2:-1] << W.U(4) | kinds[3:]
    bad = np.array([h[2] for h in HEURISTICS])
    bins = np.minimum(BINS - 1, values / bad * BINS / 2).astype(W.U) + np.arange(len(bad), dtype=W.U) * W.U(BINS) + W.U(1 << 20)
    return (W.mix(runs) & W.U(TABLE - 1)).astype(np.int32), (W.mix(bins) & W.U(TABLE - 1)).astype(np.int32)


def fit_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """How likely texts with each vote pattern are good, by expectation maximisation.

    A bad text mostly has one fault, and heuristics for other faults call it
    good.  So there is one class of good texts and one for each fault, and for
    every class and heuristic the learned number is how often it votes good
    there, when it has an opinion.  At the start a bad vote names the fault, and
    a fault's own heuristic always finds at least four in five of its texts.
    """
    opinion, good = patterns != 1, patterns == 2
    faults = (patterns == 0).astype(float)
    share = np.column_stack([np.where(faults.any(axis=1), 0.05, 0.95), faults + 0.01])
    share[:, 1:] *= ((1 - share[:, 0]) / share[:, 1:].sum(axis=1))[:, None]
    for _ in range(rounds):
        weight = counts[:, None] * share
        votes_good = (weight.T @ good + PRIOR_VOTES) / (weight.T @ opinion + 2 * PRIOR_VOTES)
        own = (np.arange(1, share.shape[1]), np.arange(patterns.shape[1]))
        votes_good[own] = np.minimum(votes_good[own], 0.2)
        log = good @ np.log(votes_good).T + (opinion & ~good) @ np.log1p(-votes_good).T
        log += np.log((weight.sum(axis=0) + 1) / (counts.sum() + share.shape[1]))
        share = np.exp(log - log.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
    return share[:, 0]


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """How likely each text is good; 0 for texts without words."""
        words = W.scan(texts, characters=True)
        runs, bins = _cells(words, measures(words))
        sums = np.concatenate([[0], np.cumsum(self.weights[runs])])
        odds = np.diff(sums[words.offsets]) / np.maximum(1, np.diff(words.offsets)) + self.weights[bins].sum(axis=1) + self.bias
        return np.where(np.diff(words.first) > 0, 1 / (1 + np.exp(-np.clip(odds, -50, 50))), 0.0)


def fit_quality(docs: DataFrame, max_docs: int = 4000, epochs: int = 300) -> QualityModel:
    """Estimate the heuristics' accuracies on all texts, then train the scorer on about ``max_docs`` different ones.

    The votes of all documents reach the driver as counts of vote patterns, of
    which there are at most 3 to the power of the number of heuristics.
    Without usable texts every text with words is good.
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in W.slices(batch.column(0)):
                words = W.scan(batch.column(0)[low:high], characters=True)
                pattern = votes(measures(words), np.diff(words.first)) @ 3 ** np.arange(len(HEURISTICS))
                pattern, count = np.unique(pattern[np.diff(words.first) > 0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pattern), pa.array(count)], ["pattern", "texts"])

    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in W.slices(batch.column(0)):
                words = W.scan(batch.column(0)[low:high], characters=True)
                values = measures(words)
                runs, bins = _cells(words, values)
                pattern = votes(values, np.diff(words.first)) @ 3 ** np.arange(len(HEURISTICS))
                rows = []
                for k in np.flatnonzero(np.diff(words.first)):
                    row = np.bincount(runs[words.offsets[k] : words.offsets[k + 1]], minlength=TABLE) / np.diff(words.offsets)[k]
                    rows.append((row + np.bincount(bins[k], minlength=TABLE)).astype(np.float32).tobytes())
                kept = pattern[np.diff(words.first) > 0]
                yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(rows, pa.binary())], ["pattern", "features"])

    texts = docs.select(F.col("text").cast("string")).where("text != ''")
    found = texts.mapInArrow(vote, "pattern bigint, texts bigint").groupBy("pattern").agg(F.sum("texts").alias("texts")).toPandas()
    if not len(found):
        return QualityModel(np.zeros(TABLE), 10.0)
    patterns = found["pattern"].to_numpy()[:, None] // 3 ** np.arange(len(HEURISTICS)) % 3
    good = dict(zip(found["pattern"], fit_accuracies(patterns, found["texts"].to_numpy(float))))
    sample = different_texts(texts.withColumn("all", F.lit(0)), max_docs, "all").select("text")
    rows = sample.mapInArrow(show, "pattern bigint, features binary").toArrow()
    if not len(rows):
        return QualityModel(np.zeros(TABLE), 10.0)
    x = np.frombuffer(b"".join(rows.column("features").to_pylist()), np.float32).reshape(-1, TABLE)
    y = np.array([good[p] for p in rows.column("pattern").to_pylist()])
    weights, bias, squares, turn = np.zeros(TABLE), 0.0, np.full(TABLE, 1e-8), 1e-8
    for _ in range(epochs):
        error = 1 / (1 + np.exp(-np.clip(x @ weights.astype(np.float32) + bias, -50, 50))) - y
        grad, lean = x.T @ error.astype(np.float32) / len(y) + 1e-5 * weights, error.mean()
        squares, turn = squares + grad**2, turn + lean**2
        weights, bias = weights - 0.3 * grad / np.sqrt(squares), bias - 0.3 * lean / np.sqrt(turn)
    return QualityModel(weights, float(bias))


def quality_scores(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """``doc_id, score, good`` for every row of ``docs``; only doc_id and text are read.

    Null texts and texts without words score 0.  Equal texts get equal scores.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in W.slices(batch.column(1)):
                score = sent.value.score(batch.column(1)[low:high])
                yield pa.RecordBatch.from_arrays([batch.column(0)[low:high], pa.array(score)], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(judge, "doc_id bigint, score double").withColumn("good", F.col("score") >= threshold)


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores ``threshold`` or more, all columns as they are."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in W.slices(batch.column(at)):
                part = batch.slice(low, high - low)
                yield part.filter(pa.array(sent.value.score(part.column(at)) >= threshold))

    return docs.mapInArrow(sift, docs.schema)
