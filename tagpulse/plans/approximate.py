"""Dashboard numbers that trade exactness for bounded memory.

Distinct counts use mergeable HyperLogLog sketches: duplicates never change
a sketch, partial sketches are built inside each map task, and only sketches
(a few KB per group) are shuffled.  Quantiles use Spark's streaming quantile
summaries.  Heavy hitters are computed from exact word totals, which a
two-phase aggregation produces as cheaply as a sketch would at this grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.text import tokenize
from tagpulse.plans.common import log_keys, vocabulary_hits
from tagpulse.sources.pages import flatten_attendee_pages

# log2 of the number of HLL buckets: 2^14 buckets, about 0.8% standard error.
HLL_LG_K = 14
# Relative standard deviation asked of approx_count_distinct.
DISTINCT_RSD = 0.01
# Rank accuracy of percentile_approx: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Heavy hitters: words holding at least this share of all word occurrences.
HEAVY_SHARE = 0.001


def approx_distinct_keywords_per_city_day(log_lines: DataFrame, tag_lines: DataFrame, city_lines: DataFrame) -> DataFrame:
    """Estimated distinct keywords per (city, day); a group of empty lists gives 0."""
    items = log_keys(log_lines, tag_lines, city_lines).select(
        "city", "day", F.explode_outer("keywords").alias("keyword")
    )
    return items.groupBy("city", "day").agg(
        F.approx_count_distinct("keyword", DISTINCT_RSD).alias("keywords_est")
    )


def approx_distinct_attendees_per_keyword(
    search_pages: DataFrame, attendee_pages: DataFrame, tag_lines: DataFrame
) -> DataFrame:
    """Estimated distinct attendees reached by each keyword's events.

    One sketch per event is built from its entries; each keyword then unions
    the sketches of its distinct events, so the join carries one row per
    (keyword, event) instead of one per (keyword, event, attendee).
    """
    entries = flatten_attendee_pages(attendee_pages)
    sketches = entries.groupBy("event_id").agg(
        F.hll_sketch_agg("user_id", HLL_LG_K).alias("sketch")
    )
    keyword_events = vocabulary_hits(search_pages, tag_lines).select("keyword", "event_id").distinct()
    per_keyword = keyword_events.join(sketches, "event_id").groupBy("keyword").agg(
        F.hll_union_agg("sketch", True).alias("sketch")
    )
    return per_keyword.select(
        "keyword", F.hll_sketch_estimate("sketch").cast("bigint").alias("attendees_est")
    )


def approx_top_description_words(search_pages: DataFrame, tag_lines: DataFrame) -> DataFrame:
    """Words holding at least 0.1% of all description word occurrences, with counts.

    Hits sharing a description are counted together and tokenized once.  The
    grand total is a one-row aggregate joined on a constant key, so the join
    is a broadcast of exactly one row.
    """
    texts = vocabulary_hits(search_pages, tag_lines).groupBy("description").agg(
        F.count(F.lit(1)).alias("_hits")
    )
    words = texts.select(F.explode(tokenize("description")).alias("word"), "_hits")
    totals = words.groupBy("word").agg(F.sum("_hits").alias("n_est"))
    grand = totals.agg(F.sum("n_est").alias("_all")).withColumn("_k", F.lit(1))
    return (
        totals.withColumn("_k", F.lit(1))
        .join(F.broadcast(grand), "_k")
        .where(F.col("n_est") >= F.col("_all") * F.lit(HEAVY_SHARE))
        .select("word", F.col("n_est").cast("bigint").alias("n_est"))
    )


def approx_attendance_quantiles(search_pages: DataFrame, tag_lines: DataFrame) -> DataFrame:
    """Per event city: number of distinct events and approximate p50 and p90 attendance."""
    per_event = vocabulary_hits(search_pages, tag_lines).groupBy("city", "event_id").agg(
        F.max("attending_count").alias("att")
    )
    q = per_event.groupBy("city").agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx("att", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    )
    return q.select(
        "city", "events", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90")
    )
