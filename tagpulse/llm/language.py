"""Language identification for texts that may switch languages.

A linear-chain conditional random field labels every word with a language.
The evidence for a word is its character n-grams, those at its ends (affixes)
and the word itself (a learned lexicon); learned transitions say how readily
the language changes from one word to the next.  Forward-backward gives each
word's probabilities, and a text has the language with the largest sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm import subwords as S
from tagpulse.llm import words as W
from tagpulse.llm.sampling import different_texts

SIZES = (2, 3, 4, 0)
TABLE = 1 << 17
#: Words in one chain; a longer text is a row of chains.
CHAIN = 64
UNDETERMINED = "und"


def marginals(evidence: np.ndarray, moves: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Forward-backward over many chains: each word's probabilities.

    ``evidence`` holds log weights (chain, word, language), ``moves`` the log
    weights of transitions and ``length`` each chain's number of words.
    """
    seen = np.exp(np.clip(evidence - evidence.max(axis=2, keepdims=True), -60, 0))
    step = np.exp(moves)
    ahead, back = np.empty_like(seen), np.ones_like(seen)
    ahead[:, 0] = seen[:, 0]
    for k in range(1, seen.shape[1]):
        ahead[:, k] = (ahead[:, k - 1] @ step) * seen[:, k]
        ahead[:, k] /= ahead[:, k].sum(axis=1, keepdims=True)
    for k in range(seen.shape[1] - 2, -1, -1):
        before = (back[:, k + 1] * seen[:, k + 1]) @ step.T
        back[:, k] = np.where((k < length - 1)[:, None], before / before.sum(axis=1, keepdims=True), 1)
    both = ahead * back
    return both / both.sum(axis=2, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  #: (table cell, language)
    moves: np.ndarray  #: (language, next language)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each text the number of its language and that language's share of the words; -1 without words."""
        g = S.grams(texts, SIZES, TABLE)
        best, share = np.full(len(texts), -1), np.zeros(len(texts))
        counts = np.diff(g.words.first)
        if not counts.any():
            return best, share
        start, end = g.spans()
        sums, _ = S.summed(self.weights, g.cells)
        chains = -(-counts // CHAIN)
        text = np.repeat(np.arange(len(texts)), chains)
        first = g.words.first[text] + CHAIN * (np.arange(len(text)) - np.repeat(np.cumsum(chains) - chains, chains))
        length = np.minimum(CHAIN, g.words.first[text + 1] - first)
        inside = np.arange(CHAIN) < length[:, None]
        evidence = np.zeros((len(text), CHAIN, len(self.languages)))
        evidence[inside] = sums[end] - sums[start]
        chance = marginals(evidence, self.moves, length) * inside[:, :, None]
        full = np.flatnonzero(counts)
        total = np.add.reduceat(chance.sum(axis=1), np.searchsorted(text, full))
        best[full] = total.argmax(axis=1)
        share[full] = np.minimum(1, total.max(axis=1) / counts[full])
        return best, share


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Up to four evenly spread half chains of each text: the cells of their words, and the cells per word."""
    for batch in batches:
        for low, high in W.slices(batch.column(1)):
            g = S.grams(batch.column(1)[low:high], SIZES, TABLE)
            start, end = g.spans()
            rows = []
            for k in range(high - low):
                a, b = g.words.first[k], g.words.first[k + 1]
                for at in np.unique(np.linspace(a, max(a, b - CHAIN // 2), 4).astype(int)) if b > a else ():
                    stop = min(at + CHAIN // 2, b)
                    rows.append((batch.column(0)[low + k].as_py(), *S.features(g, start[at:stop], end[at:stop])))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.string())]
                + [pa.array([r[k].astype(np.int32) for r in rows], pa.list_(pa.int32())) for k in (1, 2)],
                ["lang", "cells", "sizes"],
            )


def fit_language(labelled: DataFrame, max_docs: int = 400, epochs: int = 6, seed: int = 3) -> LanguageModel:
    """Learn from ``text, lang`` rows; rows with a null in either, or without a letter, are left out.

    About ``max_docs`` different texts of each language are used, chosen by a
    hash of the text, and of each up to four passages of half a chain, spread
    evenly.  Half of the training chains join passages of two languages, so that
    the transitions also learn to switch.
    """
    rows = labelled.select(F.col("lang").cast("string"), F.col("text").cast("string")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    chosen = different_texts(rows, max_docs, "lang")
    found = chosen.select("lang", "text").mapInArrow(_passages, "lang string, cells array<int>, sizes array<int>").toArrow()
    languages = sorted(set(found.column("lang").to_pylist()))
    weights, moves = np.zeros((TABLE, max(1, len(languages))), np.float32), np.zeros((len(languages),) * 2)
    if len(languages) < 2:
        return LanguageModel(languages or [UNDETERMINED], weights, np.zeros((1, 1)))
    bags = []
    for batch in found.to_batches():
        for lang, cells, sizes in zip(*batch.columns):
            sizes = sizes.values.to_numpy()
            bags.append((languages.index(lang.as_py()), np.split(cells.values.to_numpy(), np.cumsum(sizes)[:-1])))
    rng = np.random.default_rng(seed)
    bags.sort(key=lambda b: (b[0], len(b[1]), b[1][0].tolist()))
    squares, turns = np.full(TABLE, 1e-3), np.full(moves.shape, 1e-3)
    for epoch in range(epochs):
        rate = 0.5 * (1 - epoch / epochs)
        order = rng.permutation(len(bags))
        for part in np.array_split(order, max(1, len(order) // 64)):
            chains = [[(bags[i][0], w) for w in bags[i][1]] for i in part]
            chains += [a[: rng.integers(1, len(a) + 1)] + b for a, b in zip(chains[::2], chains[1::2])]
            length = np.array([len(c) for c in chains])
            inside = np.arange(length.max()) < length[:, None]
            label = np.array([w[0] for c in chains for w in c])
            sizes = np.array([len(w[1]) for c in chains for w in c])
            cells = np.concatenate([w[1] for c in chains for w in c])
            evidence = np.zeros((*inside.shape, len(languages)))
            evidence[inside] = np.add.reduceat(weights[cells], np.cumsum(sizes) - sizes)
            chance = marginals(evidence, moves, length)
            error = -chance[inside]
            error[np.arange(len(label)), label] += 1
            pull = np.repeat(error, sizes, axis=0)
            used, at = np.unique(cells, return_inverse=True)
            grad = np.stack([np.bincount(at, pull[:, k], len(used)) for k in range(len(languages))], axis=1)
            squares[used] += (grad**2).mean(axis=1)
            weights[used] += (rate * grad / np.sqrt(squares[used])[:, None]).astype(np.float32)
            truth = np.zeros_like(chance)
            truth[inside] = np.eye(len(languages))[label]
            pairs = inside[:, 1:]
            step = np.exp(moves)
            joint = chance[:, :-1, :, None] * step * chance[:, 1:, None, :]
            joint /= joint.sum(axis=(2, 3), keepdims=True)
            turn = np.einsum("cki,ckj->ij", truth[:, :-1][pairs][None], truth[:, 1:][pairs][None]) - joint[pairs].sum(axis=0)
            turns += turn**2
            moves = np.clip(moves + 0.2 * rate * turn / np.sqrt(turns), -8, 8)
    return LanguageModel(languages, weights, moves)


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``; only doc_id and text are read.

    ``score`` is the predicted language's share of the words.  Null texts and
    texts without a letter are ``und`` with score 0.  On a tie the language
    that comes first in the alphabet wins.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*sent.value.languages, UNDETERMINED], object)
        for batch in batches:
            for low, high in W.slices(batch.column(1)):
                best, share = sent.value.predict(batch.column(1)[low:high])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[low:high], pa.array(names[best], pa.string()), pa.array(share)], ["doc_id", "lang_pred", "score"]
                )

    text = F.when(F.col("text").cast("string").rlike(r"\p{L}"), F.col("text").cast("string")).alias("text")
    return docs.select(F.col("doc_id").cast("bigint"), text).mapInArrow(label, "doc_id bigint, lang_pred string, score double")
