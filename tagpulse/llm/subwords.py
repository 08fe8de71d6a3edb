"""Character n-grams of words, hashed into a table, for many texts at once.

Words are bounded by blanks, so n-grams that take in a blank stand for
prefixes and suffixes.  Each n-gram belongs to one word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tagpulse.llm import words as W


@dataclass
class Grams:
    """The n-grams of a slice of texts: one row of ``cells`` for each size, one column for each byte."""

    words: W.Words
    cells: np.ndarray  #: table cell of the n-gram that starts at each byte, -1 where there is none

    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """First and last byte (exclusive) at which n-grams of each word start."""
        return self.words.start - 1, self.words.end


def grams(texts: pa.Array, sizes: tuple[int, ...], table: int) -> Grams:
    """Hash the n-grams of ``sizes`` bytes, and whole words as size 0, into ``table`` cells (a power of two)."""
    padded = pc.binary_join_element_wise(" ", texts.fill_null("").cast(pa.string()), " ", "")
    words = W.scan(padded)
    letters = W.letters(words.data)
    up, down = W.powers(len(letters) + 1)
    sums = np.zeros(len(letters) + 1, W.U)
    np.cumsum(letters * up[:-1], out=sums[1:])
    limit = np.zeros(len(letters), np.int64)
    if len(words.start):
        lengths = words.end - words.start + 1
        begins = np.cumsum(lengths) - lengths
        at = np.arange(int(lengths.sum())) + np.repeat(words.start - 1 - begins, lengths)
        limit[at] = np.repeat(words.end + 1, lengths)
    cells = np.full((len(sizes), len(letters)), -1, np.int32)
    place = np.arange(len(letters))
    for k, size in enumerate(sizes):
        if size:
            at = np.flatnonzero(place + size <= limit)
            value = W.mix((sums[at + size] - sums[at]) * down[at])
        else:
            at, value = words.start, W.mix(words.hash + W.U(1))
        cells[k, at] = (value & W.U(table - 1)).astype(np.int32)
    return Grams(words, cells)


def summed(weights: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums over the bytes of the n-grams' ``weights`` (one column each), and of their number.

    ``sums[b] - sums[a]`` is the total of all n-grams that start in bytes a to b - 1.
    """
    sums = np.zeros((cells.shape[1] + 1, weights.shape[1]))
    for row in cells:
        sums[1:] += np.where((row >= 0)[:, None], weights[row], 0)
    counts = np.concatenate([[0], np.cumsum((cells >= 0).sum(axis=0))])
    return np.cumsum(sums, axis=0), counts


def features(g: Grams, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The table cells in each byte range, flat, and the number in each range."""
    chosen = [g.cells[:, a:b].ravel() for a, b in zip(start, end)]
    chosen = [c[c >= 0] for c in chosen]
    return (np.concatenate(chosen) if chosen else np.zeros(0, np.int32)), np.array([len(c) for c in chosen], np.int64)
