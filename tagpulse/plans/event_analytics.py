"""Analyses of the stored event searches.

Hits are the normalised search hits of vocabulary keywords; one event can be
found by many keywords and a keyword can return an event on several pages.
Per-event values are reduced to one row per event before they are summed, so
an event counts once where the question asks for events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.text import tokenize
from tagpulse.functions.unicode import fold_name
from tagpulse.operators.aggregates import daily_keywords, visitor_totals
from tagpulse.plans.common import (
    DAILY_CTE,
    ENRICHED_CTE,
    EVENT_CTES,
    LOG_CTES,
    WORDS_SQL,
    event_sql,
    log_keys,
    vocabulary_hits,
)
from tagpulse.sources import dictionaries as D
from tagpulse.sources import pages as P
from tagpulse.sources.dictionaries import keyword_vocabulary, load_city_dictionary
from tagpulse.sources.pages import decode_search_pages, flatten_attendee_pages, flatten_search_pages
from tagpulse.sources.sqltext import with_ctes


def _attendance_of_events() -> Column:
    """Summed ``_att`` over rows of one event each; hits without an event id are no event."""
    known = F.when(F.col("event_id").isNotNull(), F.col("_att"))
    return F.coalesce(F.sum(known), F.lit(0)).cast("bigint")


def keyword_event_stats(search_pages: DataFrame, tag_lines: DataFrame) -> DataFrame:
    """Per vocabulary keyword: hits, distinct events, cities, pages and attendance."""
    hits = vocabulary_hits(search_pages, tag_lines)
    counts = hits.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("city").alias("cities"),
        F.count_distinct("page").alias("pages"),
    )
    per_event = hits.groupBy("keyword", "event_id").agg(F.max("attending_count").alias("_att"))
    events = per_event.groupBy("keyword").agg(
        F.count("event_id").alias("events"), _attendance_of_events().alias("attendance")
    )
    return counts.join(events, "keyword").select("keyword", "hits", "events", "cities", "pages", "attendance")


def city_day_events(search_pages: DataFrame, tag_lines: DataFrame) -> DataFrame:
    """Per (day, city): distinct events, their attendance once each, and keywords."""
    hits = vocabulary_hits(search_pages, tag_lines)
    per_event = hits.groupBy("day", "city", "event_id").agg(F.max("attending_count").alias("_att"))
    events = per_event.groupBy("day", "city").agg(
        F.count("event_id").alias("events"), _attendance_of_events().alias("visitors")
    )
    keywords = hits.groupBy("day", "city").agg(F.count_distinct("keyword").alias("keywords"))
    return events.join(keywords, ["day", "city"]).select("day", "city", "events", "visitors", "keywords")


def _attendee_entry_counts(attendee_pages: DataFrame) -> DataFrame:
    return flatten_attendee_pages(attendee_pages).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("attendees")
    )


def event_keyword_fanout(search_pages: DataFrame, attendee_pages: DataFrame, tag_lines: DataFrame) -> DataFrame:
    """Per searched event: finding keywords, hits and listed attendee entries."""
    hits = vocabulary_hits(search_pages, tag_lines)
    per_event = hits.groupBy("event_id").agg(
        F.count_distinct("keyword").alias("keywords"), F.count(F.lit(1)).alias("hits")
    )
    return per_event.join(_attendee_entry_counts(attendee_pages), "event_id", "left").select(
        "event_id", "keywords", "hits", F.coalesce("attendees", F.lit(0)).cast("bigint").alias("attendees")
    )


def description_word_event_frequency(search_pages: DataFrame, tag_lines: DataFrame) -> DataFrame:
    """Per description word: the number of distinct events whose description holds it.

    Hits are reduced to distinct (event, description) before tokenizing, so an
    event found by many keywords is split into words once.
    """
    texts = vocabulary_hits(search_pages, tag_lines).select("event_id", "description").distinct()
    words = texts.select("event_id", F.explode(tokenize("description")).alias("word")).distinct()
    return words.groupBy("word").agg(F.count("event_id").alias("events"))


def paging_repeats(search_pages: DataFrame) -> DataFrame:
    """(keyword, event) pairs returned more than once by one keyword's search."""
    return (
        flatten_search_pages(search_pages)
        .groupBy("keyword", "event_id")
        .agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("page").alias("pages"))
        .where(F.col("hits") >= 2)
    )


def search_coverage(tag_lines: DataFrame, search_pages: DataFrame) -> DataFrame:
    """Per keyword of the vocabulary or of the stored searches: pages, bad pages and hits."""
    vocab = keyword_vocabulary(tag_lines).withColumn("in_vocabulary", F.lit(True))
    decoded = decode_search_pages(search_pages)
    pages = decoded.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("stored_pages"),
        F.count(F.when(~F.col("good"), 1)).alias("bad_pages"),
        F.sum(
            F.when(F.col("good"), F.size(F.filter("data", lambda e: e.isNotNull()))).otherwise(0)
        ).cast("bigint").alias("hits"),
    )
    return vocab.join(pages, "keyword", "full").select(
        "keyword",
        F.coalesce("in_vocabulary", F.lit(False)).alias("in_vocabulary"),
        F.coalesce("stored_pages", F.lit(0)).cast("bigint").alias("stored_pages"),
        F.coalesce("bad_pages", F.lit(0)).cast("bigint").alias("bad_pages"),
        F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
    )


def event_city_dictionary_match(search_pages: DataFrame, tag_lines: DataFrame, city_lines: DataFrame) -> DataFrame:
    """Per event city text: hits, events and the dictionary name it matches loosely."""
    hits = vocabulary_hits(search_pages, tag_lines).where(F.col("city") != "unknown")
    per_city = hits.groupBy("city").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("event_id").alias("events")
    )
    names = (
        load_city_dictionary(city_lines)
        .groupBy(fold_name("city").alias("_fold"))
        .agg(F.min("city").alias("dictionary_city"))
    )
    return per_city.join(names, fold_name("city") == F.col("_fold"), "left").select(
        "city", "hits", "events", "dictionary_city"
    )


def log_event_keyword_matches(
    log_lines: DataFrame, tag_lines: DataFrame, city_lines: DataFrame, search_pages: DataFrame
) -> DataFrame:
    """Log (city, day, keyword) rows that also have events in that city on that day."""
    log_rows = daily_keywords(log_keys(log_lines, tag_lines, city_lines)).where(F.col("city") != "undefined")
    event_rows = (
        visitor_totals(vocabulary_hits(search_pages, tag_lines))
        .where(F.col("city") != "unknown")
        .select(
            "keyword",
            F.regexp_replace("day", "-", "").alias("_day"),
            fold_name("city").alias("_fold"),
            "event_count",
            "total_visitors",
        )
        .groupBy("keyword", "_day", "_fold")
        .agg(F.sum("event_count").alias("events"), F.sum("total_visitors").alias("visitors"))
    )
    matched = log_rows.join(
        event_rows,
        (log_rows["keyword"] == event_rows["keyword"])
        & (log_rows["day"] == event_rows["_day"])
        & (fold_name(log_rows["city"]) == event_rows["_fold"]),
    )
    return matched.select(log_rows["city"], log_rows["day"], log_rows["keyword"], "events", "visitors")


# Reference SQL -------------------------------------------------------------

KEYWORD_EVENT_STATS_SQL = event_sql() + """
SELECT h.keyword, count(*) AS hits, count(DISTINCT event_id) AS events, count(DISTINCT city) AS cities,
       count(DISTINCT page) AS pages,
       coalesce((SELECT CAST(sum(m) AS BIGINT) FROM (SELECT max(attending_count) AS m FROM hits x
                 WHERE x.keyword = h.keyword AND event_id IS NOT NULL GROUP BY event_id)), 0) AS attendance
FROM hits h GROUP BY h.keyword"""

CITY_DAY_EVENTS_SQL = event_sql() + """
SELECT day, city, count(event_id) AS events,
       CAST(coalesce(sum(m) FILTER (WHERE event_id IS NOT NULL), 0) AS BIGINT) AS visitors,
       (SELECT count(DISTINCT keyword) FROM hits x WHERE x.day = e.day AND x.city = e.city) AS keywords
FROM (SELECT day, city, event_id, max(attending_count) AS m FROM hits GROUP BY ALL) e
GROUP BY day, city"""

EVENT_KEYWORD_FANOUT_SQL = event_sql(P.ATTENDEE_ITEMS_CTE) + """
SELECT h.event_id, count(DISTINCT keyword) AS keywords, count(*) AS hits,
       coalesce((SELECT count(*) FROM flat_attendees a WHERE a.event_id = h.event_id), 0) AS attendees
FROM hits h GROUP BY h.event_id"""

DESCRIPTION_WORD_EVENT_FREQUENCY_SQL = event_sql() + f"""
SELECT word, count(DISTINCT event_id) AS events
FROM (SELECT event_id, unnest({WORDS_SQL}) AS word FROM hits)
GROUP BY word"""

PAGING_REPEATS_SQL = with_ctes(P.SEARCH_ITEMS_CTE) + """
SELECT keyword, event_id, count(*) AS hits, count(DISTINCT page) AS pages
FROM flat_search GROUP BY keyword, event_id HAVING count(*) >= 2"""

SEARCH_COVERAGE_SQL = with_ctes(P.SEARCH_ITEMS_CTE, D.TAG_ENTRIES_CTE, D.VOCABULARY_CTE) + f"""
SELECT k.keyword, k.keyword IN (SELECT keyword FROM vocabulary) AS in_vocabulary,
       (SELECT count(*) FROM search_distinct s WHERE s.keyword = k.keyword) AS stored_pages,
       (SELECT count(*) FROM search_distinct s WHERE s.keyword = k.keyword
          AND NOT {P.GOOD_BODY_SQL.format(body="s.body")}) AS bad_pages,
       (SELECT count(*) FROM flat_search f WHERE f.keyword = k.keyword) AS hits
FROM (SELECT keyword FROM vocabulary UNION SELECT keyword FROM search_pages) k"""

EVENT_CITY_DICTIONARY_MATCH_SQL = with_ctes(*EVENT_CTES, D.CITY_ENTRIES_CTE, D.CITY_DICTIONARY_CTE) + """
SELECT h.city, count(*) AS hits, count(DISTINCT event_id) AS events,
       (SELECT min(c.city) FROM city_dictionary c
        WHERE lower(trim(c.city, ' ')) = lower(trim(h.city, ' '))) AS dictionary_city
FROM hits h WHERE h.city <> 'unknown' GROUP BY h.city"""

LOG_EVENT_KEYWORD_MATCHES_SQL = with_ctes(*LOG_CTES, ENRICHED_CTE, DAILY_CTE, *EVENT_CTES) + """
SELECT d.city, d.day, d.keyword, sum(t.event_count) AS events, CAST(sum(t.total_visitors) AS BIGINT) AS visitors
FROM daily d
JOIN (SELECT day, city, keyword, count(*) AS event_count,
             sum(attending_count) + count(*) AS total_visitors
      FROM hits GROUP BY day, city, keyword) t
  ON d.keyword = t.keyword AND d.day = replace(t.day, '-', '')
 AND lower(trim(d.city, ' ')) = lower(trim(t.city, ' '))
WHERE d.city <> 'undefined' AND t.city <> 'unknown'
GROUP BY d.city, d.day, d.keyword"""
