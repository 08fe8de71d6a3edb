"""Removing passages that earlier documents already hold.

A text is read as lines; a line of running text is also cut after each
sentence.  Long lines and sentences are cut further into pieces, at words that
depend on the words around them only, so a passage has the same pieces wherever
it stands.  Every three consecutive pieces form a window.  A window whose hash
occurs earlier in the corpus, by ``doc_id`` and then by place, is a repeat, and
the pieces that long enough runs of repeats cover are taken out of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.llm import words as W

WINDOW = 3
#: Lines of more words are cut into pieces, once at least in every CUT_SPAN words.
#: With these two numbers, any passage of over 50 words holds a window and PART_WORDS words in common pieces.
LONG_LINE, CUT_SPAN = 12, 7
#: The least length of a repeat that holds neither three whole lines nor a whole text.
PART_WORDS = 25
#: So many bytes count as a word where blanks are rare.
WORD_BYTES = 6
_STOPS = np.isin(np.arange(256), [ord(c) for c in ".!?"])
_WIDE_STOPS = [int.from_bytes(c.encode(), "big") for c in "。！？"]


def pieces(words: W.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first word of each piece, whether a line begins there, and for each text its first piece (one more entry than texts)."""
    breaks = np.concatenate([[0], np.cumsum(words.data == 10)])
    ends = words.end[:-1]
    last = [words.data[np.maximum(ends - k, 0)].astype(np.int32) for k in (3, 2, 1)]
    opens = np.zeros(len(words.start), bool)
    opens[1:] = _STOPS[last[2]] | np.isin(last[0] << 16 | last[1] << 8 | last[2], _WIDE_STOPS)
    opens[1:] |= breaks[ends] < breaks[words.start[1:]]
    opens[words.first[:-1][np.diff(words.first) > 0]] = True
    cuts = opens.copy()
    if len(opens) >= CUT_SPAN:
        line = np.cumsum(opens) - 1
        inside = np.flatnonzero((line[: 1 - CUT_SPAN] == line[CUT_SPAN - 1 :]) & (np.bincount(line)[line[: 1 - CUT_SPAN]] > LONG_LINE))
        cuts[inside + np.lib.stride_tricks.sliding_window_view(words.hash, CUT_SPAN)[inside].argmin(axis=1)] = True
    found = np.flatnonzero(cuts)
    return found, opens[found], np.searchsorted(found, words.first)


def windows(words: W.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first piece and hash of every window.

    A text of fewer pieces than a window has one window, all its pieces.
    """
    parts, _, first = pieces(words)
    if not len(parts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, W.U)
    sizes = np.diff(parts, append=len(words.hash))
    place = np.arange(len(words.hash)) - np.repeat(parts, sizes)
    hashes = W.mix(np.add.reduceat(words.hash * W.powers(int(sizes.max()) + 2)[0][place + 1], parts))
    counts = np.diff(first)
    text, last = np.repeat(np.arange(len(counts)), counts), np.repeat(first[1:], counts)
    index = np.arange(len(parts))
    total = np.zeros(len(parts), W.U)
    for k in range(WINDOW):
        at = np.minimum(index + k, len(parts) - 1)
        total += np.where(index + k < last, hashes[at] * W.powers(WINDOW + 2)[0][k + 1], W.U(0))
    piece = index - first[text]
    usable = (index + WINDOW <= last) | (piece == 0)
    return text[usable], piece[usable], W.mix(total[usable])


def repeats(docs: DataFrame) -> DataFrame:
    """``(doc_id, line, start, stop)``: windows of ``docs`` that occur earlier, as ranges of pieces.

    A window begins at ``line``; from ``start`` on it does not overlap the occurrence it repeats.

    Each task settles the repeats among its own rows and hands on one row for
    each of its windows, so a window that a large part of the corpus shares
    sends few rows to the task that compares them.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            parts = []
            for low, high in W.slices(batch.column(1)):
                text, line, key = windows(W.scan(batch.column(1)[low:high], characters=True))
                parts.append((ids[low:high][text], line, key))
            if not parts:
                continue
            doc, line, key = (np.concatenate([p[k] for p in parts]) for k in range(3))
            order = np.lexsort((line, doc, key))
            doc, line, key = doc[order], line[order], key[order]
            lead = np.flatnonzero(np.diff(key, prepend=~key[:1]) != 0)
            group = np.repeat(lead, np.diff(lead, append=len(key)))
            seen = (doc != doc[group]) | (line != line[group])
            skip = np.where(seen & (doc == doc[group]), np.maximum(0, line[group] + WINDOW - line), 0)
            spread = W.mix(doc.astype(W.U) * W.U(3) + line.astype(W.U))
            in_place = np.lexsort((line, doc))  # neighbouring rows are alike, and so take less room in a shuffle
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[in_place]) for x in (np.where(seen, spread, key).view(np.int64), line, doc, skip, seen)],
                ["key", "line", "doc_id", "skip", "seen"],
            )

    found = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).where("doc_id IS NOT NULL")
    rows = found.mapInArrow(find, "key bigint, line bigint, doc_id bigint, skip bigint, seen boolean")
    earlier = Window.partitionBy("key", "seen").orderBy("doc_id", "line").rowsBetween(Window.unboundedPreceding, 0)
    first_doc, first_line = F.first("doc_id").over(earlier), F.first("line").over(earlier)
    start = F.when(
        ~F.col("seen") & (F.col("first_doc") == F.col("doc_id")), F.greatest("line", F.col("first_line") + WINDOW)
    ).otherwise(F.col("line") + F.col("skip"))
    return (
        rows.withColumns({"first_doc": first_doc, "first_line": first_line})
        .where("seen OR first_doc != doc_id OR first_line != line")
        .select("doc_id", "line", start.alias("start"), (F.col("line") + WINDOW).alias("stop"))
        .where("start < stop")
    )


def _cutter(min_words: int):
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        kept, removed = texts.to_numpy(object, copy=True), np.zeros(len(texts), np.int64)
        for k in np.flatnonzero(ranges.notna().to_numpy()):
            words = W.scan(pa.array([texts.iloc[k]], pa.string()), characters=True)
            parts, opens, _ = pieces(words)
            lines = np.append(np.flatnonzero(opens), len(parts))
            edges = np.append(words.start[parts], len(words.data))
            edges[0] = 0
            data = words.data.tobytes()
            repeated, covered = np.zeros(len(parts) + 2, bool), np.zeros(len(parts), bool)
            for span in ranges.iloc[k]:
                repeated[span["line"] + 1 : min(span["stop"], len(parts)) + 1] = True
                covered[span["start"] : span["stop"]] = True
            for a, b in np.flatnonzero(np.diff(repeated)).reshape(-1, 2):
                whole = np.searchsorted(lines, b, "right") - 1 - np.searchsorted(lines, a)
                passage = data[edges[a] : edges[b]]
                least = min_words if whole >= min(WINDOW, len(lines) - 1) else max(min_words, PART_WORDS)
                if max(len(passage.split()), len(passage) / WORD_BYTES) < least:
                    covered[a:b] = False
            if covered.any():
                kept[k] = b"".join(data[edges[i] : edges[i + 1]] for i in np.flatnonzero(~covered)).decode()
                removed[k] = len(np.unique(np.cumsum(opens)[covered]))
        return pd.DataFrame({"text": kept, "removed": removed})

    return cut


def remove_repeated_lines(docs: DataFrame, min_words: int = 8, count_as: str | None = None) -> DataFrame:
    """``docs`` with later occurrences of repeated passages cut from ``text``.

    The first occurrence stays, by ``doc_id`` and then by place in the text.
    Adjoining and overlapping repeats are merged before they are judged and cut.
    ``min_words`` is the least length of a merged repeat of three or more lines,
    or of a whole text: shorter ones repeat by chance.  Parts of lines count from
    25 words on.  Where blanks are rare, six bytes count as a word.

    Rows and all other columns stay as they are; ``count_as`` names a column to
    add with the number of lines that lost text (it replaces one of that name).  A text
    that only repeats others becomes empty.  Null and empty texts and rows
    without a ``doc_id`` are left alone.  Rows that repeat a ``doc_id`` count as
    one document and keep their first occurrences.
    """
    spans = (
        repeats(docs)
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.collect_set(F.struct("line", "start", "stop")).alias("spans"))
    )
    cut = F.pandas_udf(_cutter(min_words), "text string, removed bigint")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("bigint").alias("id")).join(spans, "id", "left")
    rows = rows.withColumn("cut", cut(F.col("row.text").cast("string"), "spans"))
    columns = [F.col("cut.text").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != count_as]
    return rows.select(*columns, *([F.col("cut.removed").alias(count_as)] if count_as else []))
