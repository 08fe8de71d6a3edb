"""Streaming keyword reports over landing log files.

``start_daily_city_keywords`` keeps the daily city keyword set current: late
lines count like any other (nothing is dropped for lateness).  Each batch is
split once and adds its distinct cities, days and keyword lists and its
malformed lines; ``stored_daily_city_keywords`` gives every (city, day,
keyword) of them once.

``start_day_keyword_counts`` counts tagged lines per day and keyword, keeping
only lines that arrive at most 48 hours after the end of their day.  The
rule is applied per line from its own ``arrived_at``, so the result does not
depend on batch sizes or on the order files are processed in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagpulse.functions.text import yyyymmdd_to_date
from tagpulse.operators.aggregates import daily_keywords, keyword_sets
from tagpulse.operators.lookups import lookup_tags, tagged_keys
from tagpulse.plans.common import log_sql
from tagpulse.sources.logs import QUARANTINE_COLUMNS, classify_log_lines, without_parsed_text
from tagpulse.streaming.common import (
    append_partials,
    compact_partials,
    fold_partials,
    read_log_stream,
    read_partials,
    start,
)

LATENESS_HOURS = 48
_CITY_KEYWORDS = "city string, day string, keywords array<string>"


def start_daily_city_keywords(
    spark: SparkSession,
    source: str,
    tag_dictionary: DataFrame,
    city_dictionary: DataFrame,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    source_format: str = "parquet",
) -> list[StreamingQuery]:
    """Start the stream of keywords and quarantined lines (partials under ``out/batches``); returns it in a list.

    The dictionaries should be materialised (checkpointed) static tables.
    ``source_format="text"`` reads raw log text files instead of Parquet.
    """
    stream = read_log_stream(spark, source, source_format, max_files_per_trigger)

    def keywords(lines: DataFrame) -> DataFrame:
        return tagged_keys(lines.where(F.col("reason").isNull()), tag_dictionary, city_dictionary)

    sink = append_partials({"keywords": keywords, "quarantine": _quarantined}, f"{out}/batches", _split_once)
    return [start(stream.writeStream.foreachBatch(sink), f"{checkpoint}/batches", available_now)]


def compact_daily_city_keywords(spark: SparkSession, out: str) -> None:
    """Fold the per-batch keyword lists into one set per city and day."""
    fold_partials(spark, f"{out}/batches", "keywords", _CITY_KEYWORDS, keyword_sets)


def stored_daily_city_keywords(spark: SparkSession, out: str) -> DataFrame:
    """Every (city, day, keyword) of the batches so far, once."""
    return daily_keywords(read_partials(spark, f"{out}/batches", "keywords", _CITY_KEYWORDS, keep_replays=True))


def _split_once(log_lines: DataFrame) -> DataFrame:
    return without_parsed_text(classify_log_lines(log_lines))


def _quarantined(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def _counted_lines(classified: DataFrame) -> DataFrame:
    """On-time well-formed lines counted per (day, tags_id)."""
    parsed = classified.where(F.col("reason").isNull())
    day_end = F.date_add(yyyymmdd_to_date("day"), 1)
    deadline = F.timestamp_seconds(
        F.unix_date(day_end).cast("bigint") * 86400 + LATENESS_HOURS * 3600
    )
    on_time = parsed.where(day_end.isNotNull() & (F.col("arrived_at") <= deadline))
    return on_time.groupBy("day", "tags_id").agg(F.count(F.lit(1)).alias("lines"))


def start_day_keyword_counts(
    spark: SparkSession,
    source: str,
    tag_dictionary: DataFrame,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    source_format: str = "parquet",
) -> StreamingQuery:
    """Start the per day/keyword line count stream (partials under ``out``).

    With ``source_format="text"`` a line's arrival is its file's modification time.
    """
    stream = read_log_stream(spark, source, source_format, max_files_per_trigger)

    def per_keyword(classified: DataFrame) -> DataFrame:
        counted = lookup_tags(_counted_lines(classified), tag_dictionary)
        spread = counted.select("day", "lines", F.explode(F.array_distinct("keywords")).alias("keyword"))
        return spread.groupBy("day", "keyword").agg(F.sum("lines").alias("lines"))

    sink = append_partials({"counts": per_keyword, "quarantine": _quarantined}, out, _split_once)
    return start(stream.writeStream.foreachBatch(sink), checkpoint, available_now)


def compact_day_keyword_counts(spark: SparkSession, out: str) -> None:
    """Fold the per-batch day/keyword counts into a base snapshot."""
    compact_partials(spark, out, "counts", "day string, keyword string, lines bigint", ["day", "keyword"], ["lines"])


def day_keyword_counts(spark: SparkSession, out: str) -> DataFrame:
    """Current counts: the sum of every batch's partial counts."""
    partials = read_partials(spark, out, "counts", "day string, keyword string, lines bigint")
    return partials.groupBy("day", "keyword").agg(F.sum("lines").alias("lines"))


# Reference SQL -------------------------------------------------------------

DAY_KEYWORD_COUNTS_SQL = log_sql() + f"""
SELECT day, keyword, count(*) AS lines FROM (
  SELECT file_name, line_no, day, unnest(list_distinct(keywords)) AS keyword
  FROM enriched
  WHERE regexp_full_match(day, '[0-9]{{8}}') AND try_strptime(day, '%Y%m%d') IS NOT NULL
    AND arrived_at <= try_strptime(day, '%Y%m%d') + INTERVAL 1 DAY + INTERVAL {LATENESS_HOURS} HOUR)
GROUP BY day, keyword"""
