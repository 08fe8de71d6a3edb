"""Inputs shared by several reports, built once per plan."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tagpulse.operators.events import events_for_keywords, normalize_events
from tagpulse.operators.lookups import tagged_keys
from tagpulse.sources.dictionaries import keyword_vocabulary, load_city_dictionary, load_tag_dictionary
from tagpulse.sources.logs import parse_log_lines
from tagpulse.sources.pages import flatten_search_pages
from tagpulse.sources.sqltext import with_ctes
from tagpulse.sources import dictionaries as D
from tagpulse.sources import logs as L
from tagpulse.sources import pages as P


def log_keys(log_lines: DataFrame, tag_lines: DataFrame, city_lines: DataFrame | None) -> DataFrame:
    """Distinct ``(city, day, keywords)`` of the well-formed tagged log lines."""
    city_dictionary = None if city_lines is None else load_city_dictionary(city_lines)
    return tagged_keys(parse_log_lines(log_lines), load_tag_dictionary(tag_lines), city_dictionary)


def vocabulary_hits(search_pages: DataFrame, tag_lines: DataFrame, day_style: str = "date") -> DataFrame:
    """Normalised search hits of vocabulary keywords (the event reports' input)."""
    return events_for_keywords(
        normalize_events(flatten_search_pages(search_pages), day_style), keyword_vocabulary(tag_lines)
    )


# Reference SQL building blocks ---------------------------------------------

ENRICHED_CTE = """
enriched AS (
  SELECT p.file_name, p.line_no, p.arrived_at, p.ts_raw, p.day, p.city_id,
         coalesce(c.city, 'undefined') AS city, p.tags_id, t.keywords
  FROM parsed_log_lines p
  JOIN tag_dictionary t ON p.tags_id = t.tags_id
  LEFT JOIN city_dictionary c ON CAST(p.city_id AS VARCHAR) = c.city_id)"""

DAILY_CTE = """
daily AS (
  SELECT DISTINCT city, day, unnest(keywords) AS keyword FROM enriched)"""

LOG_CTES = (
    L.LOG_FIELDS_CTE, L.LOG_CHECKS_CTE, L.PARSED_LOG_LINES_CTE,
    D.TAG_ENTRIES_CTE, D.TAG_DICTIONARY_CTE, D.CITY_ENTRIES_CTE, D.CITY_DICTIONARY_CTE,
)

ASCII_SPACE_SQL = r"[ \t\n\x0B\f\r]"

WORDS_SQL = (
    "(CASE WHEN description = '' THEN [''] "
    f"WHEN regexp_replace(description, '{ASCII_SPACE_SQL}+$', '') = '' THEN []::VARCHAR[] "
    f"ELSE regexp_split_to_array(regexp_replace(description, '{ASCII_SPACE_SQL}+$', ''), "
    f"'{ASCII_SPACE_SQL}+') END)"
)

NORMALIZED_CTE = """
normalized AS (
  SELECT coalesce(strftime(start_time AT TIME ZONE 'UTC', '%Y-%m-%d'), '2000-01-01') AS day,
         coalesce(city, 'unknown') AS city, keyword, page, pos, event_id, name,
         coalesce(description, '') AS description, coalesce(attending_count, 0) AS attending_count
  FROM flat_search)"""

HITS_CTE = """
hits AS (
  SELECT * FROM normalized WHERE keyword IN (SELECT keyword FROM vocabulary))"""

WORD_COUNTS_CTE = f"""
word_rows AS (
  SELECT day, city, keyword, event_id, unnest({WORDS_SQL}) AS word FROM hits),
word_counts AS (
  SELECT day, city, keyword, word, count(*) AS n FROM word_rows GROUP BY day, city, keyword, word),
ranked_words AS (
  SELECT day, city, keyword, word, n,
         row_number() OVER (PARTITION BY day, city, keyword ORDER BY n DESC, word) AS rank
  FROM word_counts)"""

EVENT_CTES = (P.SEARCH_ITEMS_CTE, D.TAG_ENTRIES_CTE, D.VOCABULARY_CTE, NORMALIZED_CTE, HITS_CTE)


def log_sql(*extra: str) -> str:
    return with_ctes(*LOG_CTES, ENRICHED_CTE, *extra)


def event_sql(*extra: str) -> str:
    return with_ctes(*EVENT_CTES, *extra)
