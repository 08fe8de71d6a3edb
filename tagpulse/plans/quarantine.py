"""Input quality over time: how many records each quarantine received.

Log lines are dated by their file's folder day (a malformed line may have no
usable timestamp), pages by the UTC day they were fetched; dictionary lines
carry no day.  One row per (source, reason, day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.sources import dictionaries as D
from tagpulse.sources import logs as L
from tagpulse.sources.logs import classify_log_lines
from tagpulse.sources.pages import decode_attendee_pages, decode_search_pages
from tagpulse.sources.sqltext import java_split_sql, with_ctes
from tagpulse.sources import pages as P
from tagpulse.sources.tables import RawInputs

SUMMARY_COLUMNS = ["source", "reason", "day", "records"]


def _fetch_day(col: str):
    days = F.floor(F.unix_seconds(col) / 86400).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyyMMdd")


def quarantine_summary(inputs: RawInputs) -> DataFrame:
    logs = (
        classify_log_lines(inputs.log_lines)
        .where(F.col("reason").isNotNull())
        .groupBy(F.lit("log_lines").alias("source"), "reason", F.get(F.split("file_name", "/"), 2).alias("day"))
        .agg(F.count(F.lit(1)).alias("records"))
    )
    dictionary = (
        D.quarantine_dictionary_lines(inputs.tag_lines, inputs.city_lines)
        .groupBy("source", F.lit("too_few_fields").alias("reason"), F.lit(None).cast("string").alias("day"))
        .agg(F.count(F.lit(1)).alias("records"))
    )

    def pages(decoded: DataFrame, source: str) -> DataFrame:
        return (
            decoded.where(~F.col("good"))
            .groupBy(F.lit(source).alias("source"), F.lit("unusable_page").alias("reason"),
                     _fetch_day("fetched_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("records"))
        )

    return (
        logs.select(*SUMMARY_COLUMNS)
        .unionByName(dictionary.select(*SUMMARY_COLUMNS))
        .unionByName(pages(decode_search_pages(inputs.search_pages), "search_pages").select(*SUMMARY_COLUMNS))
        .unionByName(pages(decode_attendee_pages(inputs.attendee_pages), "attendee_pages").select(*SUMMARY_COLUMNS))
    )


# Reference SQL -------------------------------------------------------------

QUARANTINE_SUMMARY_SQL = with_ctes(L.LOG_FIELDS_CTE, L.LOG_CHECKS_CTE) + f"""
SELECT 'log_lines' AS source, reason, split_part(file_name, '/', 3) AS day, count(*) AS records
FROM (SELECT file_name,
             CASE WHEN n_fields < 21 THEN 'too_few_fields'
                  WHEN length(ts_raw) < 8 THEN 'short_timestamp'
                  ELSE 'bad_city_id' END AS reason
      FROM log_checks WHERE n_fields < 21 OR length(ts_raw) < 8 OR city_id IS NULL)
GROUP BY ALL
UNION ALL
SELECT 'tag_lines', 'too_few_fields', NULL, count(*) FROM tag_lines
WHERE len({java_split_sql("line", chr(9))}) < 2 HAVING count(*) > 0
UNION ALL
SELECT 'city_lines', 'too_few_fields', NULL, count(*) FROM city_lines
WHERE len({java_split_sql("line", chr(9))}) < 2 HAVING count(*) > 0
UNION ALL
SELECT source, 'unusable_page', strftime(fetched_at AT TIME ZONE 'UTC', '%Y%m%d'), count(*)
FROM ({P.QUARANTINE_BAD_PAGES_SQL}) GROUP BY ALL"""
