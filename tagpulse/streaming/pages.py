"""Streaming event summary and attendee counts over landing API pages.

Stored copies of a page, and pages read again after a restart, are dropped
by de-duplicating on (key, page) in the stream's state before any counting.
Each micro-batch then adds partial aggregates (visitor totals and word counts
per event key, or occurrences per user); the current report folds all
partials together, so the state of word counts lives in those tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagpulse.operators.aggregates import gather_top_words, rank_attendees, top_words
from tagpulse.operators.events import EVENT_KEY, events_for_keywords, normalize_events
from tagpulse.operators.aggregates import word_counts
from tagpulse.plans.reports import TOP_WORDS
from tagpulse.sources.pages import (
    attendee_entries,
    decode_attendee_pages,
    decode_search_pages,
    decoded_entries,
    search_hits,
)
from tagpulse.streaming.common import (
    ATTENDEE_PAGES_SCHEMA,
    compact_partials,
    SEARCH_PAGES_SCHEMA,
    append_partials,
    read_partials,
    read_stream,
    start,
)

_TOP_WORDS_TYPE = "array<struct<word:string,n:bigint>>"
_TOTALS = "day string, city string, keyword string, attendance bigint, hits bigint"
_WORDS = "day string, city string, keyword string, word string, n bigint"
_USERS = "user_id string, occurrences bigint, user_name string"


def start_event_summary(
    spark: SparkSession,
    source: str,
    vocabulary: DataFrame,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the summary stream over landing search pages (partials under ``out``)."""
    pages = read_stream(spark, source, SEARCH_PAGES_SCHEMA, max_files_per_trigger).dropDuplicates(
        ["keyword", "page"]
    )

    def hits(decoded: DataFrame) -> DataFrame:
        entries = decoded_entries(decoded, "keyword")
        return events_for_keywords(normalize_events(search_hits(entries)), vocabulary)

    def totals(decoded: DataFrame) -> DataFrame:
        return hits(decoded).groupBy(*EVENT_KEY).agg(
            F.sum("attending_count").cast("bigint").alias("attendance"), F.count(F.lit(1)).alias("hits")
        )

    def words(decoded: DataFrame) -> DataFrame:
        return word_counts(hits(decoded))

    def bad(decoded: DataFrame) -> DataFrame:
        return decoded.where(~F.col("good")).select("keyword", "page", "fetched_at")

    sink = append_partials({"totals": totals, "words": words, "quarantine": bad}, out, decode_search_pages)
    return start(pages.writeStream.foreachBatch(sink), checkpoint, available_now)


def event_summary_state(spark: SparkSession, out: str, k: int = TOP_WORDS) -> DataFrame:
    """The summary over every page consumed so far."""
    t = read_partials(spark, out, "totals", _TOTALS)
    totals = t.groupBy(*EVENT_KEY).agg(
        (F.sum("attendance") + F.sum("hits")).alias("total_visitors"), F.sum("hits").alias("event_count")
    )
    w = read_partials(spark, out, "words", _WORDS)
    counts = w.groupBy(*EVENT_KEY, "word").agg(F.sum("n").alias("n"))
    gathered = gather_top_words(top_words(counts, k))
    return totals.join(gathered, EVENT_KEY, "left").select(
        *EVENT_KEY,
        "total_visitors",
        "event_count",
        F.coalesce("top_words", F.array().cast(_TOP_WORDS_TYPE)).alias("top_words"),
    )


def start_attendee_counts(
    spark: SparkSession,
    source: str,
    event_weights: DataFrame,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the attendee occurrence stream over landing attendee pages.

    ``event_weights`` is a static ``event_id, weight`` table: how many
    vocabulary hits each searched event has.
    """
    pages = read_stream(spark, source, ATTENDEE_PAGES_SCHEMA, max_files_per_trigger).dropDuplicates(
        ["event_id", "page"]
    )

    def users(decoded: DataFrame) -> DataFrame:
        entries = attendee_entries(decoded_entries(decoded, "event_id")).join(event_weights, "event_id")
        return entries.groupBy("user_id").agg(
            F.sum("weight").cast("bigint").alias("occurrences"), F.min("user_name").alias("user_name")
        )

    def bad(decoded: DataFrame) -> DataFrame:
        return decoded.where(~F.col("good")).select("event_id", "page", "fetched_at")

    sink = append_partials({"users": users, "quarantine": bad}, out, decode_attendee_pages)
    return start(pages.writeStream.foreachBatch(sink), checkpoint, available_now)


def attendee_counts_state(spark: SparkSession, out: str) -> DataFrame:
    """Occurrences per user over every page consumed so far, in ranking order."""
    p = read_partials(spark, out, "users", _USERS)
    counts = p.groupBy("user_id").agg(
        F.sum("occurrences").alias("occurrences"), F.min("user_name").alias("user_name")
    )
    return rank_attendees(counts)


def compact_event_summary(spark: SparkSession, out: str) -> None:
    """Fold the summary's per-batch totals and word counts into base snapshots."""
    compact_partials(spark, out, "totals", _TOTALS, ["day", "city", "keyword"], ["attendance", "hits"])
    compact_partials(spark, out, "words", _WORDS, ["day", "city", "keyword", "word"], ["n"])


def compact_attendee_counts(spark: SparkSession, out: str) -> None:
    """Fold the per-batch occurrence counts into a base snapshot."""
    compact_partials(spark, out, "users", _USERS, ["user_id"], ["occurrences"], ["user_name"])
