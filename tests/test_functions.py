"""Column functions against plain Python statements of the same rules."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagpulse.functions.text import parse_int64, split_fields, tokenize
from tagpulse.functions.time import utc_day, utc_year_minute_day


def java_split(text: str, sep: str) -> list[str]:
    """Java String.split on a literal: trailing empty items dropped, '' gives ['']."""
    if text == "":
        return [""]
    items = text.split(sep)
    while items and items[-1] == "":
        items.pop()
    return items


def java_words(text: str) -> list[str]:
    if text == "":
        return [""]
    stripped = text.rstrip(" \t\n\x0b\f\r")
    if stripped == "":
        return []
    import re

    return re.split(r"[ \t\n\x0b\f\r]+", stripped)


def _eval(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@pytest.mark.parametrize(
    "text,want",
    [("a,,b,", ["a", "", "b"]), ("", [""]), (",,", []), (",a", ["", "a"]), ("a, b", ["a", " b"])],
)
def test_split_fields_cases(spark, text, want):
    assert _eval(spark, [text], lambda c: split_fields(c, ","))[0] == want


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="ab,\t ", max_size=12), min_size=1, max_size=20))
def test_split_fields_matches_java(spark, texts):
    assert _eval(spark, texts, lambda c: split_fields(c, ",")) == [java_split(t, ",") for t in texts]
    assert _eval(spark, texts, lambda c: split_fields(c, "\t")) == [java_split(t, "\t") for t in texts]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="aB. \t\n\x0b\f\r ", max_size=12), min_size=1, max_size=20))
def test_tokenize_matches_java(spark, texts):
    assert _eval(spark, texts, tokenize) == [java_words(t) for t in texts]


def test_parse_int64(spark):
    values = ["42", "+42", "042", "-7", " 42", "4.0", "", "null", "12a", "9223372036854775807", "9223372036854775808"]
    want = [42, 42, 42, -7, None, None, None, None, None, 9223372036854775807, None]
    assert _eval(spark, values, parse_int64) == want


def test_utc_days_ignore_session_zone(spark):
    ts = dt.datetime(2016, 10, 5, 18, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,), (None,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = df.select(utc_day("t"), utc_year_minute_day("t")).collect()
            assert [tuple(r) for r in got] == [("2016-10-05", "2016-30-05"), (None, None)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
