"""Where the nearest event for a keyword is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.text import split_fields
from tagpulse.functions.unicode import fold_name
from tagpulse.operators.events import DEFAULT_CITY
from tagpulse.operators.lookups import UNKNOWN_CITY
from tagpulse.plans.campaigns import UPCOMING_FROM
from tagpulse.plans.common import DAILY_CTE, ENRICHED_CTE, EVENT_CTES, LOG_CTES, vocabulary_hits
from tagpulse.plans.reports import daily_city_keywords
from tagpulse.sources.dictionaries import load_city_dictionary
from tagpulse.sources.sqltext import java_split_sql, with_ctes

EARTH_KM = 6371
LATITUDE_FIELD, LONGITUDE_FIELD = 4, 5


def city_positions(city_lines: DataFrame) -> DataFrame:
    """``place, latitude, longitude`` by folded city name, from the last line that names the city.

    Cities whose line has no two plain decimal numbers in range have no position.
    """

    def degrees(at: int, most: int) -> Column:
        text = F.get(F.col("fields"), at)
        number = F.when(text.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"), text.cast("double"))
        return F.when(F.abs(number) <= most, number)

    winners = load_city_dictionary(city_lines).select("line_no", fold_name("city").alias("place"))
    lines = city_lines.select("line_no", split_fields("line", "\t").alias("fields"))
    last = winners.groupBy("place").agg(F.max("line_no").alias("line_no")).join(lines, "line_no")
    placed = last.select("place", degrees(LATITUDE_FIELD, 90).alias("latitude"), degrees(LONGITUDE_FIELD, 180).alias("longitude"))
    return placed.where("latitude IS NOT NULL AND longitude IS NOT NULL")


def _km() -> Column:
    """Great-circle distance between (latitude, longitude) and (there_latitude, there_longitude)."""
    half = [F.radians(F.col(f"there_{c}") - F.col(c)) / 2 for c in ("latitude", "longitude")]
    narrow = F.cos(F.radians("latitude")) * F.cos(F.radians("there_latitude"))
    chord = F.pow(F.sin(half[0]), 2) + narrow * F.pow(F.sin(half[1]), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def nearest_events(
    log_lines: DataFrame,
    tag_lines: DataFrame,
    city_lines: DataFrame,
    search_pages: DataFrame,
    from_day: str = UPCOMING_FROM,
) -> DataFrame:
    """``city, keyword, event_city, km``: the nearest city with an event for a keyword of a city's log, from ``from_day`` on.

    Names are trimmed and lower-cased.  Cities without a position take no part, and
    keywords without an event have no rows.  Of equally near cities the first by code
    point counts.  Distances between two cities are compared once per keyword of both.
    """
    places = city_positions(city_lines)
    there = places.select(F.col("place").alias("event_city"), *(F.col(c).alias(f"there_{c}") for c in ("latitude", "longitude")))
    daily = daily_city_keywords(log_lines, tag_lines, city_lines).where(F.col("city") != UNKNOWN_CITY)
    asked = daily.select(fold_name("city").alias("place"), "keyword").distinct().join(places, "place")
    hits = vocabulary_hits(search_pages, tag_lines).where((F.col("day") >= from_day) & (F.col("city") != DEFAULT_CITY))
    held = hits.select(fold_name("city").alias("event_city"), "keyword").distinct().join(there, "event_city")
    nearest = asked.join(held, "keyword").groupBy("place", "keyword").agg(F.min(F.struct(_km().alias("km"), "event_city")).alias("best"))
    return nearest.select(F.col("place").alias("city"), "keyword", "best.event_city", "best.km")


# Reference SQL -------------------------------------------------------------

_DEGREES = "CASE WHEN regexp_full_match(f[{0}], '[+-]?[0-9]+([.][0-9]+)?') AND abs(f[{0}]::DOUBLE) <= {1} THEN f[{0}]::DOUBLE END"

NEAREST_EVENTS_SQL = with_ctes(*LOG_CTES, ENRICHED_CTE, DAILY_CTE, *EVENT_CTES) + f"""
, named AS (
  SELECT lower(trim(city, ' ')) AS place, max(line_no) AS line_no FROM city_dictionary GROUP BY place),
places AS (
  SELECT place, {_DEGREES.format(5, 90)} AS lat, {_DEGREES.format(6, 180)} AS lon
  FROM named JOIN (SELECT line_no, {java_split_sql("line", chr(9))} AS f FROM city_lines) USING (line_no)
  WHERE lat IS NOT NULL AND lon IS NOT NULL),
asked AS (SELECT DISTINCT lower(trim(city, ' ')) AS place, keyword FROM daily WHERE city <> 'undefined'),
held AS (
  SELECT DISTINCT lower(trim(city, ' ')) AS place, keyword FROM hits
  WHERE city <> 'unknown' AND day >= '{UPCOMING_FROM}'),
pairs AS (
  SELECT a.place AS city, a.keyword, h.place AS event_city,
         2 * {EARTH_KM} * asin(sqrt(least(1, pow(sin(radians(q.lat - p.lat) / 2), 2)
           + cos(radians(p.lat)) * cos(radians(q.lat)) * pow(sin(radians(q.lon - p.lon) / 2), 2)))) AS km
  FROM asked a JOIN held h ON a.keyword = h.keyword
  JOIN places p ON p.place = a.place JOIN places q ON q.place = h.place)
SELECT city, keyword, event_city, km
FROM (SELECT *, row_number() OVER (PARTITION BY city, keyword ORDER BY km, event_city) AS rank FROM pairs)
WHERE rank = 1"""
