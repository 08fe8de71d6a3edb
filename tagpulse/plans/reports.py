"""The three reports of the job and their documented variants.

* Daily city keywords: the distinct keywords carried by tagged log lines,
  per city and day.
* Event summary: per event day, city and keyword, the visitor total (stated
  attendance plus one per hit), the hit count and the ten most frequent
  description words.
* Attendee ranking: attendees of the events found by vocabulary keywords,
  ranked by how often they are listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.text import tokenize
from tagpulse.operators.aggregates import (
    attendee_counts,
    daily_keywords,
    keyword_sets,
    rank_attendees,
    top_per_group,
    top_words,
    visitor_totals,
    word_counts,
)
from tagpulse.operators.events import EVENT_KEY, event_attendees, hit_multiplicity
from tagpulse.operators.lookups import enrich_log_lines
from tagpulse.operators.skew import split_join
from tagpulse.plans.common import (
    DAILY_CTE,
    WORD_COUNTS_CTE,
    event_sql,
    log_keys,
    log_sql,
    vocabulary_hits,
)
from tagpulse.sources import pages as P
from tagpulse.sources.dictionaries import load_city_dictionary, load_tag_dictionary
from tagpulse.sources.logs import parse_log_lines
from tagpulse.sources.pages import flatten_attendee_pages

TOP_WORDS = 10
DEFAULT_REPORT_DAY = "20250310"


# Log reports ---------------------------------------------------------------

def enriched_log_lines(log_lines: DataFrame, tag_lines: DataFrame, city_lines: DataFrame) -> DataFrame:
    """Well-formed tagged lines with city name and effective keyword list."""
    enriched = enrich_log_lines(
        parse_log_lines(log_lines), load_tag_dictionary(tag_lines), load_city_dictionary(city_lines)
    )
    return enriched.select("file_name", "line_no", "day", "city_id", "city", "tags_id", "keywords")


def daily_city_keywords(log_lines: DataFrame, tag_lines: DataFrame, city_lines: DataFrame | None) -> DataFrame:
    """Distinct ``(city, day, keyword)`` over the tagged well-formed lines.

    With ``city_lines=None`` every city is ``'undefined'``, which is what a
    city lookup that never matches produces.
    """
    return daily_keywords(log_keys(log_lines, tag_lines, city_lines))


def keywords_for_one_day(
    log_lines: DataFrame, tag_lines: DataFrame, city_lines: DataFrame, day: str = DEFAULT_REPORT_DAY
) -> DataFrame:
    """Daily city keywords of one day, chosen by each line's own timestamp.

    The filter sits on the parsed day, so late lines of ``day`` held in files
    of later days count and other days' lines in that day's files do not.
    Catalyst pushes it below the distinct and the joins.
    """
    return daily_city_keywords(log_lines, tag_lines, city_lines).where(F.col("day") == day)


def keyword_sets_report(log_lines: DataFrame, tag_lines: DataFrame, city_lines: DataFrame) -> DataFrame:
    """Sorted keyword set per (city, day)."""
    return keyword_sets(log_keys(log_lines, tag_lines, city_lines))


# Event reports -------------------------------------------------------------

def visitor_totals_report(search_pages: DataFrame, tag_lines: DataFrame) -> DataFrame:
    return visitor_totals(vocabulary_hits(search_pages, tag_lines))


def word_counts_report(search_pages: DataFrame, tag_lines: DataFrame, drop_empty: bool = False) -> DataFrame:
    return word_counts(vocabulary_hits(search_pages, tag_lines), drop_empty)


def top_words_report(search_pages: DataFrame, tag_lines: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    return top_words(word_counts(vocabulary_hits(search_pages, tag_lines)), k)


def summarize_hits(hits: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """Visitor totals and the top ``k`` words of each event key, from one pass over the hits.

    Each hit gives a row for every word and one without a word, which carries
    its visitors.  That row's count ranks before all words of its key.
    """
    words = F.concat(F.array(F.lit(None).cast("string")), tokenize("description"))
    counts = (
        hits.select(*EVENT_KEY, "attending_count", F.explode(words).alias("word"))
        .groupBy(*EVENT_KEY, "word")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("attending_count").alias("attending"))
    )
    order = [F.col("word").isNotNull(), F.desc("n"), F.asc("word")]
    total = F.col("word").isNull()
    item = F.when(~total, F.struct("rank", "word", "n"))
    return (
        top_per_group(counts, EVENT_KEY, order, k + 1)
        .groupBy(*EVENT_KEY)
        .agg(
            F.max(F.when(total, F.col("attending") + F.col("n"))).alias("total_visitors"),
            F.max(F.when(total, F.col("n"))).alias("event_count"),
            F.transform(
                F.array_sort(F.collect_list(item)), lambda s: F.struct(s["word"].alias("word"), s["n"].alias("n"))
            ).alias("top_words"),
        )
    )


def event_summary(search_pages: DataFrame, tag_lines: DataFrame, day_style: str = "date", k: int = TOP_WORDS) -> DataFrame:
    """Per (day, city, keyword): total_visitors, event_count and top_words."""
    return summarize_hits(vocabulary_hits(search_pages, tag_lines, day_style), k)


# Attendee reports ----------------------------------------------------------

def event_attendees_report(search_pages: DataFrame, attendee_pages: DataFrame, tag_lines: DataFrame) -> DataFrame:
    return event_attendees(vocabulary_hits(search_pages, tag_lines), flatten_attendee_pages(attendee_pages))


def attendee_occurrences(hits: DataFrame, entries: DataFrame, distinct_events: bool = False) -> DataFrame:
    """Occurrences per user, without materialising hit x entry pairs.

    Each entry is weighted by its event's number of hits (or 1 when each
    event counts once), so the join emits one row per attendee entry even for
    an event found by many keywords.
    """
    if distinct_events:
        weights = hits.select("event_id").distinct().withColumn("weight", F.lit(1).cast("bigint"))
    else:
        weights = hit_multiplicity(hits).withColumnRenamed("hits", "weight")
    weighted = split_join(entries.select("event_id", "user_id", "user_name"), weights, "event_id")
    return attendee_counts(weighted)


def attendee_ranking(
    search_pages: DataFrame, attendee_pages: DataFrame, tag_lines: DataFrame, distinct_events: bool = False
) -> DataFrame:
    """Users by occurrences descending, then user id, the null id last."""
    hits = vocabulary_hits(search_pages, tag_lines)
    return rank_attendees(attendee_occurrences(hits, flatten_attendee_pages(attendee_pages), distinct_events))


# Reference SQL -------------------------------------------------------------

ENRICHED_LOG_LINES_SQL = log_sql() + """
SELECT file_name, line_no, day, city_id, city, tags_id, keywords FROM enriched"""

DAILY_CITY_KEYWORDS_SQL = log_sql(DAILY_CTE) + """
SELECT city, day, keyword FROM daily"""

DAILY_KEYWORDS_WITHOUT_CITIES_SQL = log_sql() + """
SELECT DISTINCT 'undefined' AS city, day, unnest(keywords) AS keyword FROM enriched"""

KEYWORDS_FOR_ONE_DAY_SQL = log_sql(DAILY_CTE) + f"""
SELECT city, day, keyword FROM daily WHERE day = '{DEFAULT_REPORT_DAY}'"""

KEYWORD_SETS_SQL = log_sql() + """
SELECT city, day, list_sort(list_distinct(flatten(list(keywords)))) AS keywords
FROM enriched GROUP BY city, day"""

NORMALIZE_EVENTS_SQL = event_sql() + """
SELECT day, city, keyword, page, pos, event_id, name, description, attending_count FROM normalized"""

EVENTS_FOR_KEYWORDS_SQL = event_sql() + """
SELECT day, city, keyword, page, pos, event_id, name, description, attending_count FROM hits"""

VISITOR_TOTALS_SQL = event_sql() + """
SELECT day, city, keyword, CAST(sum(attending_count) + count(*) AS BIGINT) AS total_visitors,
       count(*) AS event_count
FROM hits GROUP BY day, city, keyword"""

WORD_COUNTS_SQL = event_sql(WORD_COUNTS_CTE) + """
SELECT day, city, keyword, word, n FROM word_counts"""

WORD_COUNTS_NONEMPTY_SQL = event_sql(WORD_COUNTS_CTE) + """
SELECT day, city, keyword, word, n FROM word_counts WHERE word <> ''"""

TOP_WORDS_SQL = event_sql(WORD_COUNTS_CTE) + """
SELECT day, city, keyword, CAST(rank AS INTEGER) AS rank, word, n FROM ranked_words WHERE rank <= 10"""

_SUMMARY_SELECT = """
SELECT t.day, t.city, t.keyword, t.total_visitors, t.event_count,
       coalesce(w.top_words, []) AS top_words
FROM (SELECT day, city, keyword, CAST(sum(attending_count) + count(*) AS BIGINT) AS total_visitors,
             count(*) AS event_count
      FROM hits GROUP BY day, city, keyword) t
LEFT JOIN (SELECT day, city, keyword,
                  list({'word': word, 'n': n} ORDER BY rank) AS top_words
           FROM ranked_words WHERE rank <= 10 GROUP BY day, city, keyword) w
  ON t.day = w.day AND t.city = w.city AND t.keyword = w.keyword"""

EVENT_SUMMARY_SQL = event_sql(WORD_COUNTS_CTE) + _SUMMARY_SELECT

EVENT_SUMMARY_MINUTE_DAYS_SQL = EVENT_SUMMARY_SQL.replace("'%Y-%m-%d'", "'%Y-%M-%d'")

EVENT_ATTENDEES_SQL = event_sql(P.ATTENDEE_ITEMS_CTE) + """
SELECT h.keyword, h.page, h.pos, h.event_id, a.page AS att_page, a.pos AS att_pos, a.user_id, a.user_name
FROM hits h JOIN flat_attendees a ON h.event_id = a.event_id"""

ATTENDEE_RANKING_SQL = event_sql(P.ATTENDEE_ITEMS_CTE) + """
SELECT a.user_id, min(a.user_name) AS user_name, count(*) AS occurrences
FROM hits h JOIN flat_attendees a ON h.event_id = a.event_id
GROUP BY a.user_id
ORDER BY occurrences DESC, a.user_id NULLS LAST"""

ATTENDEE_RANKING_DISTINCT_EVENTS_SQL = event_sql(P.ATTENDEE_ITEMS_CTE) + """
SELECT a.user_id, min(a.user_name) AS user_name, count(*) AS occurrences
FROM (SELECT DISTINCT event_id FROM hits) h JOIN flat_attendees a ON h.event_id = a.event_id
GROUP BY a.user_id
ORDER BY occurrences DESC, a.user_id NULLS LAST"""
