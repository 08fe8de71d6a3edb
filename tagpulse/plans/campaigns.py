"""Whom to tell about what: keywords for a campaign and events for each visitor.

Most visitors are seen with the same few keyword lists.  Visitors who were seen
with exactly the same ones get the same answer, so it is worked out once for
each such group, and the log's size matters only in finding the groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.functions.unicode import fold_name
from tagpulse.operators.aggregates import top_per_group
from tagpulse.operators.events import DEFAULT_CITY
from tagpulse.operators.lookups import lookup_tags
from tagpulse.operators.ordering import with_position
from tagpulse.operators.skew import split_join
from tagpulse.plans.audience import PLACE_KEYWORD, VISITS_CTE, visitor_keywords
from tagpulse.plans.common import ENRICHED_CTE, EVENT_CTES, LOG_CTES, vocabulary_hits
from tagpulse.session import shared_dir
from tagpulse.sources.dictionaries import load_tag_dictionary
from tagpulse.sources.logs import tagged_visits
from tagpulse.sources.sqltext import with_ctes

#: The first day of events to suggest, unless another is given.
UPCOMING_FROM = "2025-03-17"

#: Events of one interest that are compared with a visitor's interests at a time.
LIST_SIZE = 250


def visitor_groups(visits: DataFrame, *seen_with: str) -> DataFrame:
    """``visitor_id, leader``: visitors with the same set of ``seen_with`` values share a leader, the first of them."""
    sets = visits.groupBy("visitor_id").agg(F.md5(F.to_json(F.array_sort(F.collect_set(F.struct(*seen_with))))).alias("same"))
    leaders = sets.groupBy("same").agg(F.min("visitor_id").alias("leader"))
    return sets.join(leaders, "same").select("visitor_id", "leader")


def _known_visits(log_lines: DataFrame, tag_lines: DataFrame) -> DataFrame:
    return tagged_visits(log_lines).join(load_tag_dictionary(tag_lines).select("tags_id"), "tags_id", "left_semi")


def campaign_keywords(log_lines: DataFrame, tag_lines: DataFrame, size: int = 20) -> DataFrame:
    """Up to ``size`` keywords that together reach most visitors: ``rank, keyword, new_visitors, reached``.

    Each is the one that reaches most people whom those before it miss; of equal
    ones the first by code point.  It ends early when nobody is left.
    """
    spark = log_lines.sparkSession
    shared_dir(spark)
    visits = _known_visits(log_lines, tag_lines).select("tags_id", "visitor_id").distinct().checkpoint()
    groups = visitor_groups(visits, "tags_id").groupBy("leader").agg(F.count(F.lit(1)).alias("visitors"))
    led = visits.join(groups, F.col("visitor_id") == F.col("leader")).select("tags_id", "leader", "visitors")
    missed = lookup_tags(led, load_tag_dictionary(tag_lines)).select("leader", "visitors", F.explode("keywords").alias("keyword"))
    missed, chosen, reached = missed.distinct().checkpoint(), [], 0
    while len(chosen) < size:
        best = missed.groupBy("keyword").agg(F.sum("visitors").alias("n")).orderBy(F.desc("n"), "keyword").first()
        if best is None:
            break
        reached += best.n
        chosen.append((len(chosen) + 1, best.keyword, best.n, reached))
        told = missed.where(F.col("keyword") == best.keyword).select("leader")
        missed = missed.join(told, "leader", "left_anti").checkpoint()
    return spark.createDataFrame(chosen, "rank int, keyword string, new_visitors bigint, reached bigint")


def _event_lists(events: DataFrame, k: int) -> DataFrame:
    """``interest, events``: the events to try for visitors with an interest, in lists of bounded length.

    An event that shares nothing else with a visitor is of use only if it is one of
    the first ``k`` of that interest (``early``).  One that shares more is found by
    the rarest interest shared, so its most common one need not list it for that.
    """
    by_day = Window.partitionBy("interest").orderBy("day", "event_id")
    listed = events.select("*", F.explode("offers.interest").alias("interest")).withColumn("at", F.row_number().over(by_day))
    listed = listed.withColumn("early", F.col("at") <= k)
    listed = listed.where(F.col("early") | (F.col("interest") < F.element_at("offers", -1)["interest"]))
    lists = listed.groupBy("interest", F.floor(F.col("at") / LIST_SIZE).alias("part"))
    return lists.agg(F.collect_list(F.struct("day", "event_id", "offers", "early")).alias("events")).drop("part")


def _best_of_list(k: int) -> Column:
    """The first ``k`` of ``events`` for a visitor with ``interests``, leaving out what another ``interest`` finds."""
    shared = F.transform(
        "events",
        lambda e: F.struct(
            e["day"].alias("day"),
            e["event_id"].alias("event_id"),
            e["early"].alias("early"),
            F.filter(e["offers"], lambda o: F.array_contains("interests", o["interest"])).alias("shared"),
        ),
    )
    found = F.filter(
        shared, lambda e: (e["shared"][0]["interest"] == F.col("interest")) & (e["early"] | (F.size(e["shared"]) > 1))
    )
    ordered = F.transform(
        found,
        lambda e: F.struct(
            (-F.size(F.array_distinct(e["shared"]["keyword"]))).alias("fewer"), e["day"].alias("day"), e["event_id"].alias("event_id")
        ),
    )
    return F.slice(F.array_sort(ordered), 1, k)


def visitor_event_suggestions(
    log_lines: DataFrame,
    tag_lines: DataFrame,
    city_lines: DataFrame,
    search_pages: DataFrame,
    from_day: str = UPCOMING_FROM,
    k: int = 10,
) -> DataFrame:
    """For each visitor the ``k`` events from ``from_day`` on, in a city they were seen in, that match most of their keywords.

    ``visitor_id, rank, event_id, day, keywords``.  Of equal matches the earlier event
    comes first, then the smaller id.  Visitors without a match have no rows.

    A keyword with upcoming events in a city is an interest, numbered from the
    rarest to the most common among visitors.  The visitors of a popular interest
    are not paired with all of its events, only with those that can be among their first ``k``.
    """
    shared_dir(log_lines.sparkSession)
    hits = vocabulary_hits(search_pages, tag_lines).where(F.col("event_id").isNotNull() & (F.col("day") >= from_day))
    hits = hits.select("event_id", "day", "keyword", "city").distinct().checkpoint()
    days = hits.groupBy("event_id").agg(F.min("day").alias("day"))
    offered = hits.where(F.col("city") != DEFAULT_CITY).select("event_id", "keyword", fold_name("city").alias("place")).distinct()
    seen = visitor_keywords(tagged_visits(log_lines), tag_lines, city_lines)
    seen = seen.join(offered.select(*PLACE_KEYWORD).distinct(), PLACE_KEYWORD, "left_semi").checkpoint()
    common = seen.groupBy(*PLACE_KEYWORD).agg(F.count(F.lit(1)).alias("visitors"))
    interests = with_position(common, [F.col("visitors"), *map(F.col, PLACE_KEYWORD)], "interest").drop("visitors")
    visitors = seen.join(interests, PLACE_KEYWORD).groupBy("visitor_id")
    visitors = visitors.agg(F.array_sort(F.collect_list("interest")).alias("interests")).checkpoint()
    offers = F.array_sort(F.collect_list(F.struct("interest", "keyword"))).alias("offers")
    events = offered.join(interests, PLACE_KEYWORD).groupBy("event_id").agg(offers).join(days, "event_id")
    groups = visitors.select("interests").distinct().select("interests", F.explode("interests").alias("interest"))
    tried = split_join(groups, _event_lists(events, k), "interest").select("interests", F.inline(_best_of_list(k)))
    best = top_per_group(tried, ["interests"], [F.col("fewer"), F.col("day"), F.col("event_id")], k)
    return split_join(visitors, best, "interests").select(
        "visitor_id", "rank", "event_id", "day", (-F.col("fewer")).cast("bigint").alias("keywords")
    )


# Reference SQL -------------------------------------------------------------

VISITOR_EVENT_SUGGESTIONS_SQL = with_ctes(*LOG_CTES, ENRICHED_CTE, VISITS_CTE, *EVENT_CTES) + f"""
, coming AS (SELECT * FROM hits WHERE event_id IS NOT NULL AND day >= '{UPCOMING_FROM}'),
matched AS (
  SELECT v.visitor_id, c.event_id, count(DISTINCT c.keyword) AS keywords
  FROM visits v JOIN coming c
    ON c.keyword = v.keyword AND c.city <> 'unknown' AND lower(trim(c.city, ' ')) = v.place
  GROUP BY ALL),
dated AS (SELECT m.*, d.day FROM matched m JOIN (SELECT event_id, min(day) AS day FROM coming GROUP BY event_id) d USING (event_id))
SELECT visitor_id, CAST(rank AS INTEGER) AS rank, event_id, day, keywords
FROM (SELECT *, row_number() OVER (PARTITION BY visitor_id ORDER BY keywords DESC, day, event_id) AS rank FROM dated)
WHERE rank <= 10"""
