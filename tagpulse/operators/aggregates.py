"""Aggregations over tagged log lines, search hits and attendee entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.functions.text import tokenize
from tagpulse.operators.events import EVENT_KEY


def daily_keywords(keys: DataFrame) -> DataFrame:
    """Distinct ``(city, day, keyword)`` over ``(city, day, keywords)`` rows."""
    return keys.select("city", "day", F.explode("keywords").alias("keyword")).distinct()


def keyword_sets(keys: DataFrame) -> DataFrame:
    """Sorted distinct keywords per (city, day); all-empty groups keep ``[]``.

    Items are deduplicated as rows first, so the set built per group holds
    each keyword once and a group never materialises repeated items.
    """
    items = keys.select("city", "day", F.explode_outer("keywords").alias("keyword")).distinct()
    return items.groupBy("city", "day").agg(
        F.sort_array(F.collect_list("keyword")).alias("keywords")
    )


def visitor_totals(hits: DataFrame) -> DataFrame:
    """Per event key: hits and attendance plus one per hit."""
    return hits.groupBy(*EVENT_KEY).agg(
        (F.sum("attending_count") + F.count(F.lit(1))).alias("total_visitors"),
        F.count(F.lit(1)).alias("event_count"),
    )


def description_words(hits: DataFrame, drop_empty: bool = False) -> DataFrame:
    """One row per word occurrence of each hit's description."""
    words = hits.select(*EVENT_KEY, "event_id", F.explode(tokenize("description")).alias("word"))
    return words.where(F.col("word") != "") if drop_empty else words


def word_counts(hits: DataFrame, drop_empty: bool = False) -> DataFrame:
    """Per event key and word: occurrences over all hits of the group."""
    return (
        description_words(hits, drop_empty)
        .groupBy(*EVENT_KEY, "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_per_group(df: DataFrame, group: list[str], order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows per group under ``order``, numbered 1..k.

    ``row_number() <= k`` plans as a window group limit, which trims every
    group to ``k`` rows inside each map task before the shuffle, so a hot
    group ships at most ``k`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words per event key: n descending, then word."""
    return top_per_group(counts, EVENT_KEY, [F.desc("n"), F.asc("word")], k).select(
        *EVENT_KEY, "rank", "word", "n"
    )


def gather_top_words(ranked: DataFrame) -> DataFrame:
    """Fold ranked word rows into ``top_words array<struct<word, n>>`` per key."""
    return ranked.groupBy(*EVENT_KEY).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "word", "n"))),
            lambda s: F.struct(s["word"].alias("word"), s["n"].alias("n")),
        ).alias("top_words")
    )


def attendee_counts(weighted_entries: DataFrame) -> DataFrame:
    """Per user id (null ids form one group): summed ``weight`` and smallest name.

    Weights are first summed per (user id, name) in a hash aggregate, so the
    string minimum, which Spark aggregates by sorting, only sees one row per
    distinct pair instead of one per entry.
    """
    pairs = weighted_entries.groupBy("user_id", "user_name").agg(F.sum("weight").alias("weight"))
    return pairs.groupBy("user_id").agg(
        F.min("user_name").alias("user_name"),
        F.sum("weight").cast("bigint").alias("occurrences"),
    )


def rank_attendees(counts: DataFrame) -> DataFrame:
    """Order by occurrences descending, then user id ascending, null id last."""
    return counts.orderBy(F.desc("occurrences"), F.asc_nulls_last("user_id")).select(
        "user_id", "user_name", "occurrences"
    )
