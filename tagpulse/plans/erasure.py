"""Erasing people from the stored attendee pages.

The store is written anew beside the old one and appears as a whole.  Only pages
that name one of the people are rewritten; their other entries, and whatever else
the answer holds, stay.  A page that can't be read may name anybody, so it is
left out and not put into a quarantine either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.plans.attendee_analytics import attendee_name_conflicts
from tagpulse.sinks.tables import write_table
from tagpulse.sources import pages as P
from tagpulse.sources.pages import ATTENDEE_SCHEMA, decode_attendee_pages

PAGE = ["event_id", "page", "digest"]
STORE_SCHEMA = "event_id string, page int, fetched_at timestamp, body string"


def _without(body: Column, people: Column) -> Column:
    """The page ``body`` without the entries whose id is in ``people``.

    A body that is readable but no strict JSON, such as one with a repeated key,
    keeps only the ids and names of its entries.
    """
    answer = F.try_parse_json(body)
    others = F.filter(
        F.try_variant_get(answer, "$.data", "array<variant>"),
        lambda e: ~F.coalesce(F.array_contains(people, F.try_variant_get(e, "$.id", "string")), F.lit(False)),
    )
    rest = F.map_filter(answer.cast("map<string,variant>"), lambda key, _: key != "data")
    whole = F.to_json(F.map_concat(rest, F.create_map(F.lit("data"), F.to_variant_object(others))))
    entries = F.from_json(body, P.page_schema(ATTENDEE_SCHEMA))["data"]
    kept = F.filter(entries, lambda e: ~F.coalesce(F.array_contains(people, e["id"]), F.lit(False)))
    return F.coalesce(whole, F.to_json(F.struct(kept.alias("data"))))


def pages_without_people(attendee_pages: DataFrame, people: DataFrame) -> DataFrame:
    """All readable stored pages, copies included, without entries of ``people`` (``user_id``).

    Entries without an id and null entries stay.  Nulls in ``people`` erase nobody.
    """
    stored = attendee_pages.withColumn("digest", F.xxhash64("body"))
    decoded = decode_attendee_pages(attendee_pages).where("good").withColumn("digest", F.xxhash64("body"))
    entries = decoded.select(*PAGE, F.explode("data").alias("e"))
    named = entries.select(*PAGE, F.col("e.id").alias("user_id")).distinct()
    listed = people.select(F.col("user_id").cast("string")).where(F.col("user_id").isNotNull()).distinct()
    found = named.join(listed, "user_id", "left_semi").groupBy(*PAGE).agg(F.collect_list("user_id").alias("people"))
    good = decoded.select(*PAGE).distinct().join(found, PAGE, "left")
    cleaned = F.when(F.col("people").isNull(), F.col("body")).otherwise(_without(F.col("body"), F.col("people")))
    return stored.join(good, PAGE).select("event_id", "page", "fetched_at", cleaned.alias("body"))


def forget_attendees(spark: SparkSession, attendee_pages: DataFrame, people: DataFrame, out: str) -> DataFrame:
    """Write the attendee pages without ``people`` to ``out``, which must not exist, and return the new store.

    Erasing the same people again changes nothing.
    """
    write_table(spark, pages_without_people(attendee_pages, people), out)
    return spark.read.schema(STORE_SCHEMA).parquet(out)


def forget_people_with_two_names(spark: SparkSession, attendee_pages: DataFrame, out: str) -> DataFrame:
    """Erase the ids that are listed under several names, which may belong to several people."""
    return forget_attendees(spark, attendee_pages, attendee_name_conflicts(attendee_pages), out)


# Reference SQL -------------------------------------------------------------

FORGET_ATTENDEES_SQL = "WITH " + P.ATTENDEE_ITEMS_CTE.strip() + """
SELECT event_id, page, user_id, user_name FROM flat_attendees
WHERE user_id IS NULL OR user_id NOT IN (
  SELECT user_id FROM flat_attendees WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(DISTINCT user_name) >= 2)"""
