"""Word positions and word hashes of many texts at once, with numpy.

The helpers work on the UTF-8 bytes of an Arrow string column, so a task never
makes a Python object per word.  A word is a run of bytes other than blank and
``\\x09-\\x0D``; A-Z and a-z count as the same letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U = np.uint64
#: Texts are worked on in slices of about this many bytes; numpy needs some 60 times that.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 2000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_LETTER = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_LETTER[65:91] = _LETTER[97:123]
_LETTER[_SPACE] = _LETTER[32]
_POWERS = [np.ones(1, U), np.ones(1, U)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (an invertible step)."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base modulo 2**64, and their inverses."""
    if len(_POWERS[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, U)
            steps[0] = 1
            _POWERS[k] = np.multiply.accumulate(steps)
    return _POWERS[0][:n], _POWERS[1][:n]


@dataclass
class Words:
    """The words of a slice of texts, in order."""

    data: np.ndarray  #: all bytes
    offsets: np.ndarray  #: text i is data[offsets[i]:offsets[i + 1]]
    start: np.ndarray  #: first byte of each word
    end: np.ndarray  #: byte after each word
    first: np.ndarray  #: text i has the words first[i]:first[i + 1]
    hash: np.ndarray  #: 64-bit hash of each word

    def text_of(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and each text's offsets; nulls are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, where, data = texts.buffers()
    if len(texts) == 0 or where is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(where, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def unspaced(data: np.ndarray) -> np.ndarray:
    """Whether a character of a script written without blanks begins at each byte.

    These are Chinese, Japanese, Thai, Lao, Tibetan, Burmese and Khmer.
    """
    after = np.append(data[1:], np.uint8(0))
    return (
        ((data >= 0xE3) & (data <= 0xE9))
        | ((data == 0xE0) & (after >= 0xB8))
        | ((data == 0xE1) & ((after == 0x80) | (after == 0x81) | (after == 0x82) | (after == 0x9E) | (after == 0x9F)))
        | ((data == 0xF0) & (after >= 0xA0) & (after <= 0xB3))
    )


def within(lengths: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each length, in a row."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def letters(data: np.ndarray) -> np.ndarray:
    """A 64-bit value for each byte; all white space is alike, and so are A and a."""
    return _LETTER[data]


def range_hash(letters: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of ``letters[start:end]``, given 64-bit values of all letters."""
    up, down = powers(len(letters) + 1)
    sums = np.zeros(len(letters) + 1, U)
    np.cumsum(letters * up[:-1], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start])


def scan(texts: pa.Array, characters: bool = False) -> Words:
    """Find and hash all words of ``texts``.

    With ``characters``, each character of a script written without blanks is a word.
    """
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    before, after = inside[:-2].copy(), inside[2:].copy()
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges] = False
    after[edges - 1] = False
    if characters and (at := np.flatnonzero(unspaced(data))).size:
        edges = np.concatenate([at, at + np.where(data[at] == 0xF0, 4, 3)])
        before[edges[edges < len(data)]] = False
        after[edges[edges > 0] - 1] = False
    start = np.flatnonzero(inside[1:-1] & ~before)
    end = np.flatnonzero(inside[1:-1] & ~after) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), range_hash(_LETTER[data], start, end))


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of at most SLICE_ROWS and SLICE_BYTES of text; a longer text stands alone."""
    _, offsets = text_bytes(texts)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + SLICE_BYTES, "right")) - 1)
        high = min(high, low + SLICE_ROWS)
        yield low, high
        low = high


def shingle_rows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of each text in order, as hashes, and their offsets.

    A shingle is ``size`` consecutive words.  A text with fewer words has one
    shingle, all its words; a text without words has none.
    """
    counts = np.diff(words.first)
    last = np.repeat(words.first[1:], counts)
    padded = np.zeros(len(words.hash) + size, U)
    padded[: len(words.hash)] = words.hash
    position = np.arange(len(words.hash))
    total = np.zeros(len(words.hash), U)
    for k in range(size):
        part = padded[k : k + len(total)] * powers(size + 2)[0][k + 1]
        total += np.where(position + k < last, part, U(0))
    short = (position == np.repeat(words.first[:-1], counts)) & (np.repeat(counts, counts) < size)
    whole = (position + size <= last) | short
    return mix(total[whole]), np.concatenate([[0], np.cumsum(whole)])[words.first]


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingles of each text, and their offsets."""
    rows, first = shingle_rows(words, size)
    sets = [np.unique(rows[a:b]) for a, b in zip(first[:-1], first[1:])]
    offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return (np.concatenate(sets) if sets else np.zeros(0, U)), offsets


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow list column of 64-bit integers from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))
