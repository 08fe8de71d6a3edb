"""What changed between two stored snapshots of the same event searches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.operators.events import EVENT_KEY
from tagpulse.plans.reports import EVENT_SUMMARY_SQL, event_summary

VALUES = ["total_visitors", "event_count", "top_words"]


def summary_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """The rows by which two event summaries differ: the event key, ``change`` and the later values.

    ``change`` is ``added``, ``removed`` (values are null) or ``changed``.  Taking the removed keys
    out of the earlier summary and putting the other rows in gives the later one.
    """
    old = earlier.select(*EVENT_KEY, F.struct(*VALUES).alias("old"))
    new = later.select(*EVENT_KEY, F.struct(*VALUES).alias("new"))
    change = (
        F.when(F.col("old").isNull(), F.lit("added"))
        .when(F.col("new").isNull(), F.lit("removed"))
        .when(F.col("old") != F.col("new"), F.lit("changed"))
    )
    moved = old.join(new, EVENT_KEY, "full").withColumn("change", change).where(F.col("change").isNotNull())
    return moved.select(*EVENT_KEY, "change", *(F.col(f"new.{v}").alias(v) for v in VALUES))


def apply_changes(summary: DataFrame, changes: DataFrame) -> DataFrame:
    """The later summary, from the earlier one and its ``summary_changes``."""
    kept = summary.join(changes.select(*EVENT_KEY), EVENT_KEY, "left_anti")
    return kept.unionByName(changes.where(F.col("change") != "removed").drop("change"))


def event_summary_delta(earlier_pages: DataFrame, later_pages: DataFrame, tag_lines: DataFrame) -> DataFrame:
    """How the event summary changes from one snapshot of the stored searches to the next."""
    return summary_changes(event_summary(earlier_pages, tag_lines), event_summary(later_pages, tag_lines))


# Reference SQL -------------------------------------------------------------

EVENT_SUMMARY_DELTA_SQL = f"""
SELECT coalesce(n.day, o.day) AS day, coalesce(n.city, o.city) AS city, coalesce(n.keyword, o.keyword) AS keyword,
       CASE WHEN o.day IS NULL THEN 'added' WHEN n.day IS NULL THEN 'removed' ELSE 'changed' END AS change,
       n.total_visitors, n.event_count, n.top_words
FROM ({EVENT_SUMMARY_SQL}) o
FULL JOIN ({EVENT_SUMMARY_SQL.replace("search_pages", "later_search_pages")}) n
  ON o.day = n.day AND o.city = n.city AND o.keyword = n.keyword
WHERE o.day IS NULL OR n.day IS NULL OR o.total_visitors <> n.total_visitors
   OR o.event_count <> n.event_count OR o.top_words <> n.top_words"""
