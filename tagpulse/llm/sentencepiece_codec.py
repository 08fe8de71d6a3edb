"""Encoding and decoding with a SentencePiece model, many texts at a time.

The model file is parsed and rebuilt for the ``tokenizers`` library, which
encodes a batch on several threads: normaliser, blank marker, unigram scores or
merge order, and byte fallback.  Its ids are compared with SentencePiece's own, and
texts that differ are marked.
"""

from __future__ import annotations

import functools
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm import words as W

MARKER = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, USER_DEFINED = 1, 4
#: Distinct words that a Python worker remembers before it starts anew.
KNOWN_WORDS = 400_000
#: New words that are encoded as one text.
BLOCK_WORDS = 1000


def read_model(spark: SparkSession, path: str) -> bytes:
    """The bytes of a model file in any store that Spark reads (a few megabytes at most)."""
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def _merges(pieces: list, ids: dict[str, int]) -> list[tuple[str, str]]:
    """Each way to join two pieces to a third, best third piece first."""
    found = []
    for piece in pieces:
        if piece.type in (NORMAL, USER_DEFINED) and len(piece.piece) > 1:
            halves = [(piece.piece[:k], piece.piece[k:]) for k in range(1, len(piece.piece))]
            halves = [(a, b) for a, b in halves if a in ids and b in ids]
            found += [(-piece.score, ids[a], ids[b], a, b) for a, b in halves]
    return [(a, b) for *_, a, b in sorted(found)]


def build_tokenizer(model: bytes):
    """A ``tokenizers.Tokenizer`` that works like the SentencePiece model in ``model``."""
    from sentencepiece import sentencepiece_model_pb2 as spm
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers

    proto = spm.ModelProto.FromString(model)
    pieces, kind, rules = list(proto.pieces), proto.trainer_spec, proto.normalizer_spec
    unknown = next(k for k, p in enumerate(pieces) if p.type == 2)
    if kind.model_type == UNIGRAM:
        core = models.Unigram([(p.piece, p.score) for p in pieces], unknown, kind.byte_fallback)
    elif kind.model_type == BPE:
        ids = {p.piece: k for k, p in enumerate(pieces)}
        usable = {p.piece: k for k, p in enumerate(pieces) if p.type in (NORMAL, USER_DEFINED)}
        core = models.BPE(
            ids, _merges(pieces, usable), unk_token=pieces[unknown].piece, fuse_unk=True, byte_fallback=kind.byte_fallback
        )
    else:
        raise ValueError(f"model type {kind.model_type} is neither unigram nor BPE")
    steps = [normalizers.Precompiled(rules.precompiled_charsmap)] if rules.precompiled_charsmap else []
    if rules.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if rules.add_dummy_prefix:
        steps += [normalizers.Prepend(" ")]
    back = [decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse()]
    tokenizer = Tokenizer(core)
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])
    tokenizer.decoder = decoders.Sequence(back + ([decoders.Strip(" ", 1, 0)] if rules.add_dummy_prefix else []))
    return tokenizer


class Codec:
    """Encodes and decodes batches of texts with the rebuilt tokenizer, and checks it against SentencePiece.

    If no piece goes on after a blank and the normaliser only puts a blank before
    each text, a text's ids are those of its words in a row.  Each distinct word
    is then encoded once and remembered; otherwise whole texts are.
    """

    def __init__(self, model: bytes, threads: int = 2):
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        from sentencepiece import SentencePieceProcessor
        from sentencepiece import sentencepiece_model_pb2 as spm

        self.fast, self.own, self.threads = build_tokenizer(model), SentencePieceProcessor(model_proto=model), threads
        proto = spm.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        plain = rules.add_dummy_prefix and not (rules.precompiled_charsmap or rules.remove_extra_whitespaces)
        self.opens = np.array([p.piece.startswith(MARKER) for p in proto.pieces])
        self._forget()
        self.by_word = plain and all(MARKER not in p.piece.lstrip(MARKER) for p in proto.pieces)

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[bool]]:
        """The rebuilt tokenizer's ids of each text, and whether SentencePiece finds the same."""
        fast = [e.ids for e in self.fast.encode_batch_fast(texts, add_special_tokens=False)]
        own = self.own.encode(texts, num_threads=self.threads)
        return fast, [a == b for a, b in zip(fast, own)]

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.fast.decode_batch(ids, skip_special_tokens=False)

    def encode_column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All ids in a row, the offsets of each text's, and for each text ``same_ids`` and ``round_trip``."""
        parts, first = texts.fill_null(""), np.arange(len(texts) + 1)
        by_word = self.by_word and MARKER.encode() not in W.text_bytes(texts)[0].tobytes()
        if by_word:
            data, offsets = W.text_bytes(pc.binary_join_element_wise(" ", parts, ""))
            opens = np.append(data == 32, True)
            opens[1:-1] &= data[:-1] != 32
            opens[offsets[1:] - 1] = False
            opens[offsets] = True
            bounds = np.flatnonzero(opens)
            first = np.searchsorted(bounds, offsets)
            parts = pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data.tobytes()))
        coded = parts.dictionary_encode()
        words, at = coded.dictionary, coded.indices.to_numpy()
        words = (pc.utf8_slice_codeunits(words, 1) if by_word else words).to_pylist()
        at = self._numbers(words)[at]
        length = self.size[at]
        ends = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.begin[at] - ends[:-1], length)]
        wrong = [np.concatenate([[0], np.cumsum(~ok[at])])[first] for ok in (self.same, self.back)]
        return ids, ends[first], np.diff(wrong[0]) == 0, np.diff(wrong[1]) == 0

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.begin, self.size = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.same, self.back = np.zeros(0, bool), np.zeros(0, bool)

    def _add(self, words: list[str], ids: list[int], size: np.ndarray, same: list[bool], back: list[bool]) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.begin = np.append(self.begin, len(self.ids) + np.cumsum(size) - size)
        self.ids, self.size = np.append(self.ids, np.array(ids, np.int32)), np.append(self.size, size)
        self.same, self.back = np.append(self.same, same), np.append(self.back, back)

    def _learn_blocks(self, words: list[str]) -> None:
        """Encode words without blanks as a few long texts; a text that gives any doubt is left to be done word by word."""
        blocks = [words[k : k + BLOCK_WORDS] for k in range(0, len(words), BLOCK_WORDS)]
        texts = [" ".join(b) for b in blocks]
        ids, same = self.encode(texts)
        for block, text, found, alike, back in zip(blocks, texts, ids, same, self.decode(ids)):
            starts = np.flatnonzero(self.opens[found])
            if alike and back == text and len(starts) == len(block):
                self._add(block, found, np.diff(starts, append=len(found)), [True] * len(block), [True] * len(block))

    def _numbers(self, words: list[str]) -> np.ndarray:
        """The place of each word among those already encoded; new ones are encoded now."""
        if len(self.known) > KNOWN_WORDS or not self.by_word:
            self._forget()
        new = [w for w in words if w not in self.known]
        if self.by_word:
            plain = [w for w in new if w and " " not in w]
            for low in range(0, len(plain), BLOCK_WORDS * 64):
                self._learn_blocks(plain[low : low + BLOCK_WORDS * 64])
            new = [w for w in new if w not in self.known]
        if new:
            ids, same = self.encode(new)
            sizes = np.array([len(i) for i in ids], np.int64)
            self._add(new, list(itertools.chain.from_iterable(ids)), sizes, same, [a == b for a, b in zip(self.decode(ids), new)])
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))


@functools.lru_cache(maxsize=1)
def shared_codec(model: bytes, threads: int) -> Codec:
    """One codec for all tasks of a Python worker, so that they share the words already encoded."""
    return Codec(model, threads)


def encode_documents(docs: DataFrame, model: bytes, threads: int = 2) -> DataFrame:
    """``doc_id, token_ids, n_tokens, same_ids, round_trip`` for every row of ``docs``; only doc_id and text are read.

    ``same_ids`` tells whether the rebuilt tokenizer and SentencePiece agree,
    ``round_trip`` whether decoding the ids gives the text again.  A null text
    has null results, an empty one no tokens.  Whole texts are encoded.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(sent.value, threads)
        for batch in batches:
            for low, high in W.slices(batch.column(1)):
                part = batch.column(1)[low:high]
                ids, ends, same, back = codec.encode_column(part)
                null = part.is_null().to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[low:high],
                        pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids), mask=pa.array(null)),
                        pa.array(np.diff(ends).astype(np.int32), mask=null),
                        pa.array(same, mask=null),
                        pa.array(back, mask=null),
                    ],
                    ["doc_id", "token_ids", "n_tokens", "same_ids", "round_trip"],
                )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id bigint, token_ids array<int>, n_tokens int, same_ids boolean, round_trip boolean"
    )
