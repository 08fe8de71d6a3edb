"""Text splitting with the semantics of Java's ``String.split``.

The input files are produced and consumed by JVM tools that split with
``String.split(regex)``: every separator splits, trailing empty items are
dropped, inner and leading empty items stay, and an empty input yields one
empty item.  Spark's ``split`` keeps trailing empties, so the expressions here
strip trailing separators first and handle the two edge cases explicitly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s: space, tab, newline, vertical tab, form feed, carriage return.
ASCII_SPACE_CLASS = r"[ \t\n\x0B\f\r]"
ASCII_SPACE_CHARS = " \t\n\x0b\f\r"


def _empty() -> Column:
    return F.array().cast("array<string>")


def split_fields(col: Column | str, sep: str) -> Column:
    """Split ``col`` on every occurrence of the single character ``sep``.

    ``'a,,b,'`` gives ``['a', '', 'b']``; ``''`` gives ``['']``; a value made
    only of separators gives ``[]``; null stays null.  Trailing separators
    are cut with a character trim, not a regular expression.
    """
    c = F.col(col) if isinstance(col, str) else col
    stripped = F.rtrim(c, F.lit(sep))
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", _empty())
        .otherwise(F.split(stripped, re.escape(sep), -1))
    )


def tokenize(col: Column | str) -> Column:
    """Split a description into words on runs of ASCII white space.

    ``''`` is the single word ``''``; text made only of white space has no
    words; leading white space yields a leading ``''`` word.  Case,
    punctuation and non-ASCII spaces are kept inside words.
    """
    c = F.col(col) if isinstance(col, str) else col
    stripped = F.rtrim(c, F.lit(ASCII_SPACE_CHARS))
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", _empty())
        .otherwise(F.split(stripped, f"{ASCII_SPACE_CLASS}+", -1))
    )


def parse_int64(col: Column | str) -> Column:
    """Parse an optional sign followed only by ASCII digits into a bigint.

    Blanks, decimals and values outside the signed 64-bit range give null
    (Spark's own cast would trim blanks, hence the pattern guard).
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("bigint"))


def day_prefix(col: Column | str) -> Column:
    """First 8 characters of a ``yyyyMMddHHmmssSSS`` log timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, 1, 8)


def hour_of_timestamp_text(col: Column | str) -> Column:
    """Characters 9 and 10 of a log timestamp, null when it is shorter."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.length(c) >= 10, F.substring(c, 9, 2))


def yyyymmdd_to_date(col: Column | str) -> Column:
    """Date of an 8-digit ``yyyyMMdd`` text; null unless it is a real date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^[0-9]{8}\z"), F.try_to_date(c, "yyyyMMdd"))
