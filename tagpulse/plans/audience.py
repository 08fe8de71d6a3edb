"""How many people of the activity log an event could interest.

A visitor counts once for an event, whichever of its keywords and lines match.
Visitors are numbered, and those seen with a keyword in a city are kept as a bit
map.  An event's audience is the union of a few bit maps, so the many visitors
of a popular keyword are never repeated for each of its events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.unicode import fold_name
from tagpulse.operators.events import DEFAULT_CITY
from tagpulse.operators.lookups import UNKNOWN_CITY, lookup_city, lookup_tags
from tagpulse.operators.ordering import with_position
from tagpulse.plans.common import ENRICHED_CTE, EVENT_CTES, LOG_CTES, vocabulary_hits
from tagpulse.session import shared_dir
from tagpulse.sources.dictionaries import load_city_dictionary, load_tag_dictionary
from tagpulse.sources.logs import tagged_visits
from tagpulse.sources.sqltext import with_ctes

PLACE_KEYWORD = ["place", "keyword"]


def visitor_keywords(visits: DataFrame, tag_lines: DataFrame, city_lines: DataFrame) -> DataFrame:
    """Distinct ``place, keyword, visitor_id``: who was seen with a keyword in a known city (its folded name)."""
    tagged = lookup_tags(visits, load_tag_dictionary(tag_lines))
    named = lookup_city(tagged, load_city_dictionary(city_lines)).where(F.col("city") != UNKNOWN_CITY)
    rows = named.select(fold_name("city").alias("place"), "visitor_id", F.explode("keywords").alias("keyword"))
    return rows.distinct()


def visitor_bitmaps(seen: DataFrame) -> DataFrame:
    """``place, keyword, bucket, visitors``: the visitors of ``seen`` as bit maps, in buckets of neighbouring numbers.

    Visitors are numbered city by city, so that those of one city fill few buckets.
    """
    home = seen.groupBy("visitor_id").agg(F.min("place").alias("home"))
    numbered = with_position(home, [F.col("home"), F.col("visitor_id")], "number").select("visitor_id", F.col("number") + 1)
    numbered = numbered.toDF("visitor_id", "number")
    return (
        seen.join(numbered, "visitor_id")
        .groupBy(*PLACE_KEYWORD, F.bitmap_bucket_number("number").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("visitors"))
    )


def event_audience(
    log_lines: DataFrame, tag_lines: DataFrame, city_lines: DataFrame, search_pages: DataFrame
) -> DataFrame:
    """``event_id, audience`` for each searched event: visitors seen in its city with one of its keywords, 0 if none."""
    shared_dir(log_lines.sparkSession)
    hits = vocabulary_hits(search_pages, tag_lines).where(F.col("event_id").isNotNull())
    found = hits.select("event_id", "keyword", "city").distinct().checkpoint()
    wanted = found.where(F.col("city") != DEFAULT_CITY).select("event_id", "keyword", fold_name("city").alias("place")).distinct()
    seen = visitor_keywords(tagged_visits(log_lines), tag_lines, city_lines)
    seen = seen.join(wanted.select(*PLACE_KEYWORD).distinct(), PLACE_KEYWORD, "left_semi").checkpoint()
    reached = (
        wanted.join(visitor_bitmaps(seen), PLACE_KEYWORD)
        .groupBy("event_id", "bucket")
        .agg(F.bitmap_or_agg("visitors").alias("visitors"))
        .groupBy("event_id")
        .agg(F.sum(F.bitmap_count("visitors")).alias("audience"))
    )
    return found.select("event_id").distinct().join(reached, "event_id", "left").select(
        "event_id", F.coalesce("audience", F.lit(0)).cast("bigint").alias("audience")
    )


# Reference SQL -------------------------------------------------------------

VISITS_CTE = """
visits AS (
  SELECT DISTINCT f.f[4] AS visitor_id, lower(trim(e.city, ' ')) AS place, unnest(e.keywords) AS keyword
  FROM enriched e JOIN log_fields f ON e.file_name = f.file_name AND e.line_no = f.line_no
  WHERE e.city <> 'undefined' AND f.f[4] NOT IN ('', 'null'))"""

EVENT_AUDIENCE_SQL = with_ctes(*LOG_CTES, ENRICHED_CTE, VISITS_CTE, *EVENT_CTES) + """
SELECT h.event_id, count(DISTINCT v.visitor_id) AS audience
FROM (SELECT DISTINCT event_id, keyword, city FROM hits WHERE event_id IS NOT NULL) h
LEFT JOIN visits v
  ON h.keyword = v.keyword AND h.city <> 'unknown' AND lower(trim(h.city, ' ')) = v.place
GROUP BY h.event_id"""
