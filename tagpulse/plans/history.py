"""Every version of each searched event over repeated fetches.

The stored history is a table of observations: what a search said about an event,
and when.  Each snapshot adds its own; versions are read off the observations in
their order.  So a snapshot can be added late or twice, and the history comes out the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.sinks.tables import write_table
from tagpulse.sources import pages as P
from tagpulse.sources.pages import decode_search_pages, search_hits
from tagpulse.sources.sqltext import with_ctes

FACTS = ["name", "description", "attending_count", "start_time", "city"]
ORDER = ["fetched_at", "snapshot", "keyword", "page", "pos"]
STORE_SCHEMA = (
    "event_id string, name string, description string, attending_count int, start_time timestamp, city string, "
    "fetched_at timestamp, keyword string, page int, pos int, snapshot int"
)


def observations(search_pages: DataFrame) -> DataFrame:
    """What each hit of the good pages says about its event, with the time and place of the hit."""
    decoded = decode_search_pages(search_pages)
    entries = decoded.select("keyword", "page", "fetched_at", F.posexplode(F.when(F.col("good"), F.col("data"))).alias("pos", "e"))
    hits = search_hits(entries.where(F.col("e").isNotNull()), "fetched_at").where(F.col("event_id").isNotNull())
    return hits.select("event_id", *FACTS, "fetched_at", "keyword", "page", "pos")


def add_snapshot(spark: SparkSession, search_pages: DataFrame, store: str, snapshot: int) -> None:
    """Add the stored searches to the history in the folder ``store`` as ``snapshot``, a number not used there yet.

    Of observations made at the same time, those of the smaller snapshot come first.
    """
    write_table(spark, observations(search_pages), f"{store.rstrip('/')}/snapshot={snapshot}")


def read_history(spark: SparkSession, store: str) -> DataFrame:
    """All observations in ``store``; one that several snapshots hold counts once."""
    stored = spark.read.schema(STORE_SCHEMA).parquet(store)
    once = [c for c in stored.columns if c != "snapshot"]
    return stored.groupBy(*once).agg(F.min("snapshot").alias("snapshot"))


def event_versions(seen: DataFrame) -> DataFrame:
    """``event_id, version``, the facts, ``valid_from``, ``valid_to`` and ``last_seen`` from observations.

    A version begins whenever any fact differs from the observation before, also
    when it returns to an older value.  Nulls are equal.  The last version has no ``valid_to``.
    """
    in_order = Window.partitionBy("event_id").orderBy(*ORDER)
    facts = F.struct(*FACTS)
    first = F.row_number().over(in_order) == 1
    begins = (first | ~facts.eqNullSafe(F.lag(facts).over(in_order))).cast("int")
    numbered = seen.withColumn("begins", begins).withColumn("version", F.sum("begins").over(in_order).cast("int"))
    versions = numbered.groupBy("event_id", "version", *FACTS).agg(
        F.min("fetched_at").alias("valid_from"), F.max("fetched_at").alias("last_seen")
    )
    following = F.lead("valid_from").over(Window.partitionBy("event_id").orderBy("version"))
    return versions.select("event_id", "version", *FACTS, "valid_from", following.alias("valid_to"), "last_seen")


# Reference SQL -------------------------------------------------------------

_SEEN = """
SELECT {0} AS snapshot, f.*, s.fetched_at FROM flat_search f
JOIN search_distinct s ON s.keyword = f.keyword AND s.page = f.page WHERE event_id IS NOT NULL"""
_EARLIER_SQL = with_ctes(P.SEARCH_ITEMS_CTE) + _SEEN.format(0)
_LATER_SQL = (with_ctes(P.SEARCH_ITEMS_CTE) + _SEEN.format(1)).replace("search_pages", "later_search_pages")
_FACTS = ", ".join(FACTS)

EVENT_HISTORY_SQL = f"""
WITH seen AS (SELECT *, row({_FACTS}) AS facts FROM (({_EARLIER_SQL}) UNION ALL BY NAME ({_LATER_SQL}))),
marked AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 OR facts IS DISTINCT FROM lag(facts) OVER w THEN 1 ELSE 0 END AS begins
  FROM seen WINDOW w AS (PARTITION BY event_id ORDER BY {", ".join(ORDER)})),
numbered AS (
  SELECT *, CAST(sum(begins) OVER (PARTITION BY event_id ORDER BY {", ".join(ORDER)}) AS INTEGER) AS version FROM marked),
versions AS (
  SELECT event_id, version, {_FACTS}, min(fetched_at) AS valid_from, max(fetched_at) AS last_seen
  FROM numbered GROUP BY ALL)
SELECT event_id, version, {_FACTS}, valid_from,
       lead(valid_from) OVER (PARTITION BY event_id ORDER BY version) AS valid_to, last_seen
FROM versions"""
