"""Events that share most of their attendees, exactly and without pairing up the longest lists.

Two events can share people who are listed for few events and people who are
listed for very many.  The first kind gives few pairs of events each, so those
are counted one by one.  One person of the second kind would link almost every
event with every other.  So events are put into classes by the busy people they
list.  Of events that share only busy people, those of one class differ in size
alone, and the smallest are most similar: a few of each class are enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.operators.aggregates import top_per_group
from tagpulse.operators.skew import split_join
from tagpulse.plans.attendee_analytics import event_users
from tagpulse.plans.common import event_sql, vocabulary_hits
from tagpulse.session import shared_dir
from tagpulse.sources import pages as P

#: People listed for more events than this are busy.
BUSY_EVENTS = 100


def _counted_pairs(entries: DataFrame) -> DataFrame:
    """``event_id, other, common``: events that share any of ``entries``' people, both ways round."""
    one, two = entries.select("user_id", "event_id"), entries.select("user_id", F.col("event_id").alias("other"))
    pairs = one.join(two, "user_id").where("event_id < other").groupBy("event_id", "other").agg(F.count(F.lit(1)).alias("common"))
    return pairs.unionByName(pairs.select(F.col("other").alias("event_id"), F.col("event_id").alias("other"), "common"))


def _class_pairs(events: DataFrame, k: int) -> DataFrame:
    """``event_id, other``: each event with the ``k`` smallest others of every class that it shares a busy person with."""
    crowd = events.where(F.size("busy") > 0)
    classes = crowd.groupBy("busy").agg(F.min("event_id").alias("class"))
    members = crowd.join(classes, "busy").select("class", "event_id", "size")
    people = classes.select("class", F.explode("busy").alias("user_id"))
    linked = people.join(people.select("user_id", F.col("class").alias("near")), "user_id").select("class", "near").distinct()
    smallest = top_per_group(members, ["class"], [F.col("size"), F.col("event_id")], k + 1)
    others = smallest.select(F.col("class").alias("near"), F.col("event_id").alias("other"))
    offered = linked.join(others, "near").select("class", "other")
    return members.select("class", "event_id").join(offered, "class").where("event_id <> other").select("event_id", "other")


def most_similar(entries: DataFrame, k: int = 10, busy_events: int = BUSY_EVENTS) -> DataFrame:
    """The ``k`` events most similar to each event of ``entries`` (distinct ``event_id, user_id``).

    ``event_id, rank, similar_event_id, shared, similarity``: similarity is the
    share of common people in all people of both events; equal ones are ordered by
    event id.  Events that share nobody have no rows.  ``busy_events`` decides how
    the work is done, not the result.
    """
    shared_dir(entries.sparkSession)
    entries = entries.checkpoint()
    listed = entries.groupBy("user_id").agg(F.count(F.lit(1)).alias("events"))
    busy = listed.where(F.col("events") > busy_events).select("user_id", F.lit(True).alias("is_busy"))
    marked = split_join(entries, busy, "user_id", "left").checkpoint()
    events = marked.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("size"), F.array_sort(F.collect_set(F.when(F.col("is_busy"), F.col("user_id")))).alias("busy")
    ).checkpoint()
    few = _counted_pairs(marked.where(F.col("is_busy").isNull()))
    many = _class_pairs(events, k).select("event_id", "other", F.lit(0).cast("bigint").alias("common"))
    pairs = few.unionByName(many).groupBy("event_id", "other").agg(F.sum("common").alias("common"))
    there = events.select(F.col("event_id").alias("other"), F.col("size").alias("other_size"), F.col("busy").alias("other_busy"))
    shared = (F.col("common") + F.size(F.array_intersect("busy", "other_busy"))).cast("bigint")
    counted = pairs.join(events, "event_id").join(there, "other").select(
        "event_id", F.col("other").alias("similar_event_id"), shared.alias("shared"), (F.col("size") + F.col("other_size")).alias("sizes")
    )
    scored = counted.withColumn("similarity", F.col("shared") / (F.col("sizes") - F.col("shared")))
    order = [F.desc("similarity"), F.col("similar_event_id")]
    return top_per_group(scored, ["event_id"], order, k).select("event_id", "rank", "similar_event_id", "shared", "similarity")


def similar_events(search_pages: DataFrame, attendee_pages: DataFrame, tag_lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` events that share most of their attendees with each searched event."""
    searched = vocabulary_hits(search_pages, tag_lines).select("event_id").distinct()
    return most_similar(event_users(attendee_pages).join(searched, "event_id", "left_semi"), k)


# Reference SQL -------------------------------------------------------------

SIMILAR_EVENTS_SQL = event_sql(P.ATTENDEE_ITEMS_CTE) + """
, people AS (
  SELECT DISTINCT event_id, user_id FROM flat_attendees
  WHERE user_id IS NOT NULL AND event_id IN (SELECT event_id FROM hits)),
sizes AS (SELECT event_id, count(*) AS size FROM people GROUP BY event_id),
pairs AS (
  SELECT a.event_id, b.event_id AS other, count(*) AS shared
  FROM people a JOIN people b ON a.user_id = b.user_id AND a.event_id <> b.event_id GROUP BY ALL),
scored AS (
  SELECT p.event_id, p.other, p.shared, p.shared / (a.size + b.size - p.shared) AS similarity
  FROM pairs p JOIN sizes a ON a.event_id = p.event_id JOIN sizes b ON b.event_id = p.other)
SELECT event_id, CAST(rank AS INTEGER) AS rank, other AS similar_event_id, shared, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY similarity DESC, other) AS rank FROM scored)
WHERE rank <= 10"""
