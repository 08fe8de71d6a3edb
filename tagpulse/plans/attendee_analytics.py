"""Analyses of the stored attendee lists and their link to the searched events.

Attendee entries are joined to events, never to individual hits, unless the
question is per hit: hits are first reduced to distinct ``(event_id, ...)``
keys, so an event found by many keywords does not multiply its (possibly very
long) attendee list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators.components import connected_components
from tagpulse.operators.skew import split_join
from tagpulse.plans.common import event_sql, vocabulary_hits
from tagpulse.session import shared_dir
from tagpulse.sources import pages as P
from tagpulse.sources.pages import decode_attendee_pages, flatten_attendee_pages, flatten_search_pages


def attendee_name_conflicts(attendee_pages: DataFrame) -> DataFrame:
    """User ids listed under two or more distinct names."""
    entries = flatten_attendee_pages(attendee_pages).where(F.col("user_id").isNotNull())
    totals = entries.groupBy("user_id").agg(F.count(F.lit(1)).alias("entries"))
    names = (
        entries.where(F.col("user_name").isNotNull())
        .select("user_id", "user_name")
        .distinct()
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list("user_name")).alias("names"))
        .where(F.size("names") >= 2)
    )
    return names.join(totals, "user_id").select("user_id", "names", "entries")


def _stated_attendance(search_pages: DataFrame) -> DataFrame:
    """Largest stated attendance per event over every stored hit (null if never given)."""
    return flatten_search_pages(search_pages).groupBy("event_id").agg(
        F.max("attending_count").alias("attending_count")
    )


def _events_with_good_pages(attendee_pages: DataFrame) -> DataFrame:
    return decode_attendee_pages(attendee_pages).where("good").select("event_id").distinct()


def events_without_attendees(search_pages: DataFrame, attendee_pages: DataFrame, tag_lines: DataFrame) -> DataFrame:
    """Searched events with no usable attendee page."""
    hits = vocabulary_hits(search_pages, tag_lines).where(F.col("event_id").isNotNull())
    per_event = hits.groupBy("event_id").agg(F.count_distinct("keyword").alias("keywords"))
    missing = per_event.join(_events_with_good_pages(attendee_pages), "event_id", "left_anti")
    return missing.join(_stated_attendance(search_pages), "event_id", "left").select(
        "event_id", "keywords", "attending_count"
    )


def attendance_gaps(search_pages: DataFrame, attendee_pages: DataFrame, tag_lines: DataFrame) -> DataFrame:
    """Stated attendance against listed entries for searched events with usable pages.

    Entries are reduced to one row per event before any join, so an event
    with a very long attendee list never meets the event table row by row.
    """
    events = vocabulary_hits(search_pages, tag_lines).select("event_id").distinct()
    listed = flatten_attendee_pages(attendee_pages).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("listed"), F.count_distinct("user_id").alias("distinct_users")
    )
    with_pages = events.join(_events_with_good_pages(attendee_pages), "event_id").join(listed, "event_id", "left")
    return with_pages.join(_stated_attendance(search_pages), "event_id", "left").select(
        "event_id",
        F.col("attending_count").alias("stated"),
        F.coalesce("listed", F.lit(0)).cast("bigint").alias("listed"),
        F.coalesce("distinct_users", F.lit(0)).cast("bigint").alias("distinct_users"),
        (F.coalesce("listed", F.lit(0)) - F.col("attending_count")).cast("bigint").alias("gap"),
    )


def event_users(attendee_pages: DataFrame) -> DataFrame:
    """Distinct ``event_id, user_id`` of the listed attendees that have an id."""
    return (
        flatten_attendee_pages(attendee_pages)
        .where(F.col("user_id").isNotNull())
        .select("event_id", "user_id")
        .distinct()
    )


def user_keyword_affinity(search_pages: DataFrame, attendee_pages: DataFrame, tag_lines: DataFrame) -> DataFrame:
    """Per (user, keyword): distinct events of that keyword listing the user."""
    keyword_events = vocabulary_hits(search_pages, tag_lines).select("keyword", "event_id").distinct()
    return (
        keyword_events.join(event_users(attendee_pages), "event_id")
        .groupBy("user_id", "keyword")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def city_attendee_reach(search_pages: DataFrame, attendee_pages: DataFrame, tag_lines: DataFrame) -> DataFrame:
    """Per event city: distinct events and distinct listed attendees."""
    city_events = vocabulary_hits(search_pages, tag_lines).select("city", "event_id").distinct()
    events = city_events.groupBy("city").agg(F.count("event_id").alias("events"))
    users = (
        city_events.join(event_users(attendee_pages), "event_id")
        .select("city", "user_id")
        .distinct()
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("attendees"))
    )
    return events.join(users, "city", "left").select(
        "city", "events", F.coalesce("attendees", F.lit(0)).cast("bigint").alias("attendees")
    )


def attendee_event_components(
    spark: SparkSession, search_pages: DataFrame, attendee_pages: DataFrame, tag_lines: DataFrame, max_rounds: int = 100
) -> DataFrame:
    """Communities of attendees linked through shared events: ``user_id, component, size``.

    The people of an event are linked with the first of them, never with each
    other, so a huge event costs one edge for each attendee.  ``component`` is the
    smallest user id.
    """
    shared_dir(spark)
    events = vocabulary_hits(search_pages, tag_lines).select("event_id").distinct()
    listed = event_users(attendee_pages).join(events, "event_id", "left_semi").checkpoint()
    firsts = listed.groupBy("event_id").agg(F.min("user_id").alias("first"))
    edges = split_join(listed, firsts, "event_id").select("first", "user_id")
    found = connected_components(edges, max_rounds).withColumnRenamed("node", "user_id")
    labels = listed.select("user_id").distinct().join(found, "user_id", "left").select(
        "user_id", F.coalesce("component", "user_id").alias("component")
    ).checkpoint()
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return split_join(labels, sizes, "component").select("user_id", "component", "size")


# Reference SQL -------------------------------------------------------------

ATTENDEE_NAME_CONFLICTS_SQL = "WITH " + P.ATTENDEE_ITEMS_CTE.strip() + """
SELECT user_id, list_sort(list(DISTINCT user_name) FILTER (WHERE user_name IS NOT NULL)) AS names,
       count(*) AS entries
FROM flat_attendees WHERE user_id IS NOT NULL
GROUP BY user_id HAVING count(DISTINCT user_name) >= 2"""

EVENTS_WITHOUT_ATTENDEES_SQL = event_sql(P.ATTENDEE_ITEMS_CTE) + """
SELECT h.event_id, count(DISTINCT h.keyword) AS keywords,
       (SELECT max(f.attending_count) FROM flat_search f WHERE f.event_id = h.event_id) AS attending_count
FROM hits h
WHERE h.event_id IS NOT NULL AND h.event_id NOT IN (SELECT event_id FROM attendee_good)
GROUP BY h.event_id"""

ATTENDANCE_GAPS_SQL = event_sql(P.ATTENDEE_ITEMS_CTE) + """
SELECT e.event_id, s.stated,
       (SELECT count(*) FROM flat_attendees a WHERE a.event_id = e.event_id) AS listed,
       (SELECT count(DISTINCT user_id) FROM flat_attendees a WHERE a.event_id = e.event_id) AS distinct_users,
       (SELECT count(*) FROM flat_attendees a WHERE a.event_id = e.event_id) - s.stated AS gap
FROM (SELECT DISTINCT event_id FROM hits WHERE event_id IN (SELECT event_id FROM attendee_good)) e
LEFT JOIN (SELECT event_id, max(attending_count) AS stated FROM flat_search GROUP BY event_id) s
  ON e.event_id = s.event_id"""

USER_KEYWORD_AFFINITY_SQL = event_sql(P.ATTENDEE_ITEMS_CTE) + """
SELECT a.user_id, h.keyword, count(DISTINCT h.event_id) AS events
FROM hits h JOIN flat_attendees a ON h.event_id = a.event_id
WHERE a.user_id IS NOT NULL
GROUP BY a.user_id, h.keyword"""

CITY_ATTENDEE_REACH_SQL = event_sql(P.ATTENDEE_ITEMS_CTE) + """
SELECT h.city, count(DISTINCT h.event_id) AS events,
       (SELECT count(DISTINCT a.user_id) FROM flat_attendees a
        WHERE a.event_id IN (SELECT x.event_id FROM hits x WHERE x.city = h.city)) AS attendees
FROM hits h GROUP BY h.city"""
