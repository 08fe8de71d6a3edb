"""Judging URLs by many wildcard rules at once.

All rules are laid side by side in one long bit vector, one bit for each
character of each rule (Shift-And).  Reading one character of a URL moves every
rule on by a shift and a mask, and the URLs of a batch move together.

A rule is a pattern over ``host/path``: ``*`` stands for any characters but a
slash, ``**`` for any characters, everything else for itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm import words as W

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``name`` (a host and the start of a path, such as ``example.com/en/``) fits that host and its subdomains."""

    name: str
    verdict: str

    def patterns(self) -> tuple[str, str]:
        return f"{self.name}**", f"*.{self.name}**"


class PatternSet:
    """Wildcard patterns compiled to masks of 64-bit words."""

    def __init__(self, patterns: Sequence[str]):
        places: list[tuple[bytes, str]] = []
        ends = []
        for pattern in patterns:
            places.append((b"", ""))
            parts = pattern.replace("**", "\0").replace("*", "\1").encode()
            for byte in parts:
                if byte > 1:
                    places.append((bytes([byte]), ""))
                else:
                    places[-1] = (places[-1][0], "all" if byte == 0 else places[-1][1] or "name")
            ends.append(len(places) - 1)
        self.size = -(-len(places) // 64)
        self.start, self.ends = np.zeros(self.size, W.U), np.array(ends)
        self.move, self.stay = np.zeros((256, self.size), W.U), np.zeros((256, self.size), W.U)
        for k, (byte, loop) in enumerate(places):
            bit = W.U(1 << (k % 64))
            if byte:
                self.move[byte[0], k // 64] |= bit
            else:
                self.start[k // 64] |= bit
            if loop:
                self.stay[:, k // 64] |= bit
            if loop == "name":
                self.stay[ord("/"), k // 64] &= ~bit

    def match(self, texts: pa.Array) -> np.ndarray:
        """Whether each text (rows) fits each pattern (columns) as a whole."""
        data, offsets = W.text_bytes(texts)
        length = np.diff(offsets)
        order = np.argsort(-length, kind="stable")
        state = np.tile(self.start, (len(texts), 1))
        live = np.searchsorted(-length[order], -np.arange(int(length.max(initial=0))), "left")
        for step, count in enumerate(live):
            byte = data[offsets[:-1][order[:count]] + step]
            now = state[:count]
            moved = now << W.U(1)
            moved[:, 1:] |= now[:, :-1] >> W.U(63)
            state[:count] = (moved & self.move[byte]) | (now & self.stay[byte])
        out = np.empty((len(texts), len(self.ends)), bool)
        out[order] = (state[:, self.ends // 64] >> (self.ends % 64).astype(W.U)) & W.U(1)
        return out


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``; only page_id and url are read.

    A rule fits when the host is the rule's or below it and the path starts
    with the rule's.  The longest fitting rule decides, of equally long ones
    the first.  Where none fits, as for null and malformed URLs, ``rule`` is
    null and the verdict is ``default``.
    """
    ranked = sorted(rules, key=lambda r: -len(r.name))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = PatternSet([p for r in ranked for p in r.patterns()])
        names = np.array([*(r.name for r in ranked), None], object)
        verdicts = np.array([*(r.verdict for r in ranked), default], object)
        for batch in batches:
            for low, high in W.slices(batch.column(3)):
                part = batch.slice(low, high - low)
                fits = patterns.match(part.column(3)).reshape(len(part), len(ranked), 2).any(axis=2)
                best = np.where(fits.any(axis=1), fits.argmax(axis=1), len(ranked)) if ranked else np.zeros(len(part), int)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:3], pa.array(names[best], pa.string()), pa.array(verdicts[best], pa.string())],
                    ["page_id", "host", "path", "rule", "verdict"],
                )

    urls = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"))
    host, path = host_and_path(F.col("url"))
    parts = urls.select("page_id", host.alias("host"), path.alias("path")).withColumn("address", F.concat("host", "path"))
    return parts.mapInArrow(judge, "page_id bigint, host string, path string, rule string, verdict string")
