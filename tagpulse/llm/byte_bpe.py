"""Byte-level BPE by a rank file: encoding in two tiers, and decoding.

A text is cut into pieces by a pattern.  Most pieces are tokens themselves; a
minimal perfect hash over the vocabulary finds those of a whole batch at once.
The others are merged byte by byte: the parts of a piece form a linked list,
and a heap holds the pairs that can be joined, lowest rank first.
"""

from __future__ import annotations

import base64
import functools
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm import words as W

#: Contractions, words, numbers, other signs (each with a blank before it, if any) and white space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Merged pieces that a Python worker remembers before it starts anew, and the longest that it remembers.
KNOWN_PIECES = 400_000
KNOWN_BYTES = 64

#: Values for hashing bytes; unlike those for words, A and a differ.
_BYTE = np.random.default_rng(12).integers(1, 1 << 63, 256, dtype=np.uint64)


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """The content of a rank file in any store that Spark reads (a few megabytes at most)."""
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


class PerfectHash:
    """Numbers ``n`` different keys from 0 to n - 1.

    Keys that meet no other one in a table keep their slot there; the others go
    on to the next, smaller table.  Unknown keys get -1 or any number.
    """

    def __init__(self, keys: np.ndarray):
        if len(np.unique(keys)) < len(keys):
            raise ValueError("two keys are equal")
        self.tables: list[np.ndarray] = []
        placed = 0
        while len(keys):
            at = self._slots(keys, len(self.tables), 2 * len(keys) + 1)
            alone = np.bincount(at, minlength=2 * len(keys) + 1) == 1
            self.tables.append(np.where(alone, placed + np.cumsum(alone) - 1, -1))
            placed += int(alone.sum())
            keys = keys[~alone[at]]

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (W.mix(keys + W.U(level)) % W.U(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        numbers = np.full(len(keys), -1)
        left = np.arange(len(keys))
        for level, table in enumerate(self.tables):
            numbers[left] = table[self._slots(keys[left], level, len(table))]
            left = left[numbers[left] < 0]
        return numbers


class ByteBpe:
    """A vocabulary of byte strings with their ranks, which are also their ids."""

    def __init__(self, ranks: bytes, pattern: str = PIECES):
        import regex

        pairs = [line.split() for line in ranks.splitlines() if line.strip()]
        self.rank = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.cut = regex.compile(pattern).findall
        tokens = list(self.rank)
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.size = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.begin = np.cumsum(self.size) - self.size
        keys = W.range_hash(_BYTE[self.data], self.begin, self.begin + self.size)
        self.hash = PerfectHash(keys)
        order = np.argsort(self.hash.find(keys))
        self.begin, self.size = self.begin[order], self.size[order]
        self.id = np.fromiter(self.rank.values(), np.int64, len(tokens))[order]
        self.place = np.full(self.id.max(initial=-1) + 1, -1)
        self.place[self.id] = np.arange(len(tokens))
        self.merged: dict[bytes, list[int]] = {}

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one piece: the adjoining pair of lowest rank is joined until none has a rank, the first one of equals."""
        rank, size = self.rank, len(piece)
        after, before = list(range(1, size + 2)), list(range(-1, size))
        pair = [rank.get(piece[k : k + 2], -1) for k in range(size - 1)] + [-1]  # rank of each part joined with the next
        heap = [r * size + k for k, r in enumerate(pair) if r >= 0]
        heapq.heapify(heap)
        while heap:
            lowest, start = divmod(heapq.heappop(heap), size)
            if pair[start] != lowest:
                continue  # one of the two parts has been joined with another since
            middle = after[start]
            end = after[start] = after[middle]
            pair[middle] = -1
            if end < size:
                before[end] = start
                pair[start] = new = rank.get(piece[start : after[end]], -1)
                if new >= 0:
                    heapq.heappush(heap, new * size + start)
            else:
                pair[start] = -1
            if (left := before[start]) >= 0:
                pair[left] = new = rank.get(piece[left:end], -1)
                if new >= 0:
                    heapq.heappush(heap, new * size + left)
        ids, start = [], 0
        while start < size:
            ids.append(rank[piece[start : after[start]]])
            start = after[start]
        return ids

    def _known(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The id of each byte string that is a token, else -1."""
        start, size = offsets[:-1], np.diff(offsets)
        at = self.hash.find(W.range_hash(_BYTE[data], start, offsets[1:]))
        alike = np.flatnonzero((at >= 0) & (self.size[at] == size))
        inner, length = W.within(size[alike]), size[alike]
        same = data[np.repeat(start[alike], length) + inner] == self.data[np.repeat(self.begin[at[alike]], length) + inner]
        wrong = np.bincount(np.repeat(np.arange(len(alike)), length)[~same], minlength=len(alike)) > 0
        ids = np.full(len(size), -1)
        ids[alike[~wrong]] = self.id[at[alike[~wrong]]]
        return ids

    def _merge_known(self, piece: bytes) -> list[int]:
        ids = self.merged.get(piece)
        if ids is None:
            ids = self.merge(piece)
            if len(piece) <= KNOWN_BYTES:
                if len(self.merged) >= KNOWN_PIECES:
                    self.merged.clear()
                self.merged[piece] = ids
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the offsets of each text's; a null text has none."""
        counts, pieces = [0], []
        for text in texts.to_pylist():
            pieces += self.cut(text) if text else []
            counts.append(len(pieces))
        coded = pa.array(pieces, pa.large_string()).dictionary_encode()
        data, offsets = W.text_bytes(coded.dictionary)
        single = self._known(data, offsets)
        lists = [self._merge_known(data[offsets[k] : offsets[k + 1]].tobytes()) for k in np.flatnonzero(single < 0)]
        size = np.ones(len(single), np.int64)
        size[single < 0] = np.fromiter(map(len, lists), np.int64, len(lists))
        begin = np.cumsum(size) - size
        ids = np.repeat(single, size)
        ids[ids < 0] = np.fromiter((i for found in lists for i in found), np.int64)
        at = coded.indices.to_numpy()
        length = size[at]
        ends = np.concatenate([[0], np.cumsum(length)])
        return ids[np.repeat(begin[at], length) + W.within(length)], ends[counts]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all tokens in a row, and the offsets of each text's."""
        at = self.place[ids[(ids >= 0) & (ids < len(self.place))]]
        if len(at) < len(ids) or at.min(initial=0) < 0:
            raise ValueError("an id has no token")
        length = self.size[at]
        ends = np.concatenate([[0], np.cumsum(length)])
        return self.data[np.repeat(self.begin[at], length) + W.within(length)], ends[offsets]


@functools.lru_cache(maxsize=1)
def shared_vocabulary(ranks: bytes, pattern: str) -> ByteBpe:
    """One vocabulary for all tasks of a Python worker, so that they share the pieces already merged."""
    return ByteBpe(ranks, pattern)


OUTPUTS = {"token_ids": "array<int>", "packed_ids": "binary", "decoded": "binary"}


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column from all bytes in a row and the offsets of each value's."""
    buffers = [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, buffers).cast(pa.binary())


def encode_documents(
    docs: DataFrame, ranks: bytes, outputs: tuple[str, ...] = ("token_ids",), pattern: str = PIECES
) -> DataFrame:
    """``doc_id`` and ``outputs`` for every row of ``docs``; only doc_id and text are read.

    Outputs are ``token_ids``; ``packed_ids``, the same as unsigned 32-bit
    little-endian integers, for flat token files; and ``decoded``, the bytes that
    the ids give, to check that nothing was lost.  Special tokens are not looked
    for: their names in a text are ordinary text.  A null or empty text has empty
    outputs.  Repeated rows stay.  Whole texts are encoded; one of many megabytes
    takes about a hundred times its size in memory.  Letters newer than the
    installed ``regex`` module count as signs.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared_vocabulary(sent.value, pattern)
        make = {
            "token_ids": lambda ids, ends: pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.astype(np.int32))),
            "packed_ids": lambda ids, ends: _binary(ids.astype("<u4"), 4 * ends),
            "decoded": lambda ids, ends: _binary(*vocabulary.decode(ids, ends)),
        }
        for batch in batches:
            for low, high in W.slices(batch.column(1)):
                found = vocabulary.encode(batch.column(1)[low:high])
                yield pa.RecordBatch.from_arrays([batch.column(0)[low:high], *(make[o](*found) for o in outputs)], ["doc_id", *outputs])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        encode, ", ".join(["doc_id bigint", *(f"{o} {OUTPUTS[o]}" for o in outputs)])
    )


def decode_documents(encoded: DataFrame, ranks: bytes, pattern: str = PIECES) -> DataFrame:
    """``encoded`` (``doc_id, token_ids``) with the column ``decoded``, the bytes that the ids stand for.

    They are the UTF-8 text, unless ids were cut off inside a character.  A null
    or empty list gives no bytes.  An id without a token is an error.
    """
    sent = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared_vocabulary(sent.value, pattern)
        for batch in batches:
            for low in range(0, batch.num_rows, W.SLICE_ROWS):
                part = batch.slice(low, W.SLICE_ROWS)
                lists = part.column(1)
                counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
                data, ends = vocabulary.decode(lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(counts)]))
                yield pa.RecordBatch.from_arrays([part.column(0), lists, _binary(data, ends)], ["doc_id", "token_ids", "decoded"])

    return encoded.select("doc_id", "token_ids").mapInArrow(decode, "doc_id bigint, token_ids array<int>, decoded binary")
