"""Keying stored search hits and pairing them with attendee entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.time import utc_day, utc_year_minute_day
from tagpulse.operators.skew import split_join

EVENT_KEY = ["day", "city", "keyword"]
DEFAULT_DAY = "2000-01-01"
DEFAULT_CITY = "unknown"

NORMALIZED_COLUMNS = [
    "day", "city", "keyword", "page", "pos", "event_id", "name", "description", "attending_count",
]


def normalize_events(hits: DataFrame, day_style: str = "date") -> DataFrame:
    """Key every hit by (day, city, keyword) and fill missing fields with defaults.

    ``day_style='date'`` gives the UTC date ``yyyy-MM-dd``; ``'minute'`` gives
    year, minute and day of month (the ``yyyy-mm-dd`` pattern as written in
    the original job).  Missing values: day ``2000-01-01``, city ``unknown``
    (an empty name stays empty), description ``''`` and attendance 0.
    """
    if day_style == "date":
        day = utc_day("start_time")
    elif day_style == "minute":
        day = utc_year_minute_day("start_time")
    else:
        raise ValueError(f"unknown day_style {day_style!r}")
    return hits.select(
        F.coalesce(day, F.lit(DEFAULT_DAY)).alias("day"),
        F.coalesce(F.col("city"), F.lit(DEFAULT_CITY)).alias("city"),
        "keyword",
        "page",
        "pos",
        "event_id",
        "name",
        F.coalesce(F.col("description"), F.lit("")).alias("description"),
        F.coalesce(F.col("attending_count"), F.lit(0)).alias("attending_count"),
    )


def events_for_keywords(normalized: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Hits whose search keyword is in the vocabulary (exact match)."""
    return split_join(normalized, vocabulary, "keyword", "left_semi").select(*NORMALIZED_COLUMNS)


def hit_multiplicity(hits: DataFrame) -> DataFrame:
    """``event_id, hits``: how many vocabulary hits each event has."""
    return hits.groupBy("event_id").agg(F.count(F.lit(1)).alias("hits"))


def event_attendees(hits: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per pair of a hit and an attendee entry of the same event."""
    e = entries.select(
        "event_id",
        F.col("page").alias("att_page"),
        F.col("pos").alias("att_pos"),
        "user_id",
        "user_name",
    )
    return hits.select("keyword", "page", "pos", "event_id").join(e, "event_id").select(
        "keyword", "page", "pos", "event_id", "att_page", "att_pos", "user_id", "user_name"
    )
