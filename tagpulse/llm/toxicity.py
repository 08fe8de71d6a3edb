"""Toxicity scores from averaged subword embeddings and a linear softmax.

A word is a bag of hashed character n-grams with an embedding each.  The
average of the embeddings goes through a linear softmax that tells words of
toxic texts from words of harmless ones.  Embeddings and softmax are trained
together, so an insult with a letter changed still shares most of its n-grams.

One insult can make a long text toxic, so a document is judged by its worst
word; how bad that word has to be is fitted on documents set aside for it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm import subwords as S
from tagpulse.llm import words as W
from tagpulse.llm.sampling import different_texts, sampled

SIZES = (3, 4, 5, 0)
TABLE = 1 << 18
WIDTH = 8
#: Share of the labelled documents, in hundredths, that is kept for fitting the score.
SCALE_SHARE = 25
#: Documents beyond this number no longer add to a word's weight in training, so copies of one text don't rule it.
MOST_OFTEN = 30
#: How many times as often as harmless documents toxic ones must hold a toxic word.
LIFT = 10.0
#: Toxic documents that don't count for a word which harmless ones hold too, as a few can do so by chance.
DOUBT = 3.0


@dataclass
class ToxicityModel:
    """Weights of every n-gram in the softmax, and the fit from a document's worst word to its score."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def worst(self, texts: pa.Array) -> np.ndarray:
        """The highest log-odds of any word of each text; NaN for texts without words."""
        g = S.grams(texts, SIZES, TABLE)
        out = np.full(len(texts), np.nan)
        if len(g.words.start):
            start, end = g.spans()
            sums, counts = S.summed(self.weights[:, None], g.cells)
            odds = (sums[end, 0] - sums[start, 0]) / np.maximum(1, counts[end] - counts[start]) + self.bias
            full = np.flatnonzero(np.diff(g.words.first))
            out[full] = np.maximum.reduceat(odds, g.words.first[full])
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; 0 for texts without words."""
        odds = np.clip(self.slope * self.worst(texts) + self.offset, -40, 40)
        return np.nan_to_num(1 / (1 + np.exp(-odds)), nan=0.0)


def _train(
    cells: np.ndarray, sizes: np.ndarray, label: np.ndarray, often: np.ndarray, epochs: int, seed: int
) -> tuple[np.ndarray, float]:
    """Train embeddings and softmax on bags of cells; returns each cell's weight in the log-odds, and the bias.

    Bags are drawn in proportion to ``often``, and as many of one class as of the other.
    """
    rng = np.random.default_rng(seed)
    used, cells = np.unique(cells, return_inverse=True)
    embed = rng.normal(0, 0.1, (len(used), WIDTH)).astype(np.float32)
    out, bias = rng.normal(0, 0.5, (WIDTH, 2)).astype(np.float32), np.zeros(2, np.float32)
    begin = np.cumsum(sizes) - sizes
    drawn = often / np.bincount(label, often)[label] / 2
    squares = np.full(len(used), 1e-6, np.float32)
    for epoch in range(epochs):
        rate = 0.4 * (1 - epoch / epochs)
        order = rng.choice(len(sizes), len(sizes), p=drawn)
        for part in np.array_split(order, max(1, len(order) // 512)):
            n = sizes[part]
            at = cells[np.arange(int(n.sum())) + np.repeat(begin[part] - (np.cumsum(n) - n), n)]
            mean = np.add.reduceat(embed[at], np.cumsum(n) - n) / n[:, None]
            logits = mean @ out + bias
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            chance[np.arange(len(part)), label[part]] -= 1
            error = chance.astype(np.float32)
            pull = np.repeat((error @ out.T) / n[:, None], n, axis=0)
            rows, inverse = np.unique(at, return_inverse=True)
            grad = np.stack([np.bincount(inverse, pull[:, d], len(rows)) for d in range(WIDTH)], axis=1).astype(np.float32)
            squares[rows] += (grad**2).mean(axis=1)
            embed[rows] -= rate * grad / np.sqrt(squares[rows])[:, None]
            out -= 0.05 * rate * mean.T @ error / len(part)
            bias -= 0.05 * rate * error.mean(axis=0)
    weights = np.zeros(TABLE)
    weights[used] = embed @ (out[:, 1] - out[:, 0])
    return weights, float(bias[1] - bias[0])


def sample_labels(labels: DataFrame, max_docs: int = 8000) -> DataFrame:
    """About ``max_docs`` rows of ``doc_id, toxic`` for each class, chosen by a hash of the id.

    Their number is bounded, so texts can be joined to them without a shuffle.
    """
    rows = labels.select("doc_id", F.col("toxic").cast("int")).where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    parts = []
    for toxic in (0, 1):
        one = rows.where(F.col("toxic") == toxic)
        parts.append(one.where(sampled(max_docs / max(1, one.count()), "doc_id")))
    return parts[0].unionByName(parts[1])


def fit_toxicity(
    labelled: DataFrame, max_docs: int = 8000, max_words: int = 60_000, epochs: int = 5, seed: int = 5
) -> ToxicityModel:
    """Learn from ``text, toxic`` rows; rows with a null in either are left out.

    About ``max_docs`` documents of each class and ``max_words`` distinct words
    of each class are used, the words of most documents first.  A word counts as
    toxic by the toxic documents that hold it beyond LIFT times as many as the harmless
    ones let expect, if those are two or more; so some wrong labels do little harm.
    Toxic words that then look no worse than harmless ones are taken for such.  If a
    class has no words, every score is that of the other class.
    """
    rows = labelled.select(F.col("text").cast("string"), F.col("toxic").cast("int")).where("text != '' AND toxic IN (0, 1)")
    sample = different_texts(rows, max_docs, "toxic").checkpoint()
    for_scale = F.pmod(F.xxhash64("text", F.lit(2)), F.lit(100)) < SCALE_SHARE
    word = F.explode(F.array_distinct(F.split(F.lower("text"), "[ \\t-\\r]+"))).alias("word")
    counts = (
        sample.where(~for_scale)
        .select("toxic", word)
        .where("word != ''")
        .groupBy("word")
        .agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("harmless"))
    )
    toxic, harmless = sample.where(~for_scale).agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    expected = F.when(F.col("harmless") > 0, DOUBT + LIFT * toxic / max(1, harmless) * F.col("harmless")).otherwise(0.0)
    counts = counts.withColumn("excess", F.col("toxic") - expected).checkpoint()
    ranked = [
        counts.where(chosen).orderBy(F.desc(by), F.xxhash64("word"), "word").limit(max_words).toArrow()
        for chosen, by in (("excess > 1", "excess"), ("harmless > 0 AND excess <= 1", "harmless"))
    ]
    label = np.repeat([1, 0], [len(t) for t in ranked])
    if len(set(label.tolist())) < 2:
        return ToxicityModel(np.zeros(TABLE), 0.0, 0.0, 40.0 if label.any() else -40.0)
    often = np.concatenate([np.minimum(t.column(c).to_numpy(), MOST_OFTEN) for t, c in zip(ranked, ("excess", "harmless"))])
    often = often - np.where(label == 1, 1, 0)
    texts = pa.concat_tables(ranked).column("word").combine_chunks()
    cells, sizes = [], []
    for low, high in W.slices(texts):
        g = S.grams(texts[low:high], SIZES, TABLE)
        first = np.append(g.words.start, len(g.words.data) + 1) - 1
        found, number = S.features(g, first[g.words.first[:-1]], first[g.words.first[1:]])
        cells.append(found)
        sizes.append(number)
    cells, sizes = np.concatenate(cells), np.concatenate(sizes)
    weights, bias = _train(cells, sizes, label, often, epochs, seed)
    odds = np.add.reduceat(weights[cells], np.cumsum(sizes) - sizes) / sizes + bias
    insult = (label == 1) & (odds > np.quantile(odds[label == 0], 0.999))
    if insult.any():
        weights, bias = _train(cells, sizes, insult.astype(np.int64), often, epochs, seed)
    model = ToxicityModel(weights, bias, 1.0, 0.0)
    worst = _worst(sample.where(for_scale), model).where("NOT isnan(worst)").toArrow().to_pydict()
    toxic = np.array(worst["toxic"], np.int64)
    if len(set(toxic.tolist())) == 2:
        model.slope, model.offset = _scale(np.array(worst["worst"]), toxic)
    return model


def _worst(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in W.slices(batch.column(0)):
                worst = pa.array(model.worst(batch.column(0)[low:high]))
                yield pa.RecordBatch.from_arrays([worst, batch.column(1)[low:high]], ["worst", "toxic"])

    return rows.select("text", "toxic").mapInArrow(judge, "worst double, toxic int")


def _scale(x: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset that give 0.5 where the classes part best, and 0.95 to the middle one of the toxic texts beyond.

    A few texts on the wrong side, such as wrongly labelled ones, hardly move that place.
    """
    order = np.argsort(x, kind="stable")
    x, label = x[order], label[order]
    missed, spared = np.cumsum(label) / label.sum(), np.cumsum(1 - label) / (1 - label).sum()
    gain = np.where(np.append(np.diff(x) > 0, False), spared - missed, 0)
    if gain.max() <= 0:
        return 0.0, 0.0
    at = int(gain.argmax())
    cut = (x[at] + x[at + 1]) / 2
    beyond = x[at + 1 :][label[at + 1 :] == 1]
    slope = math.log(0.95 / 0.05) / (np.median(beyond) - cut)
    return slope, -slope * cut


def toxicity_scores(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs``; only doc_id and text are read.

    Null texts and texts without words score 0.  Repeated rows get equal scores.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in W.slices(batch.column(1)):
                scores = sent.value.score(batch.column(1)[low:high])
                yield pa.RecordBatch.from_arrays([batch.column(0)[low:high], pa.array(scores)], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(score, "doc_id bigint, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
