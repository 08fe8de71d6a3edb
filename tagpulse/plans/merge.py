"""Folding newly landed log files into a stored daily keyword table.

The stored table lives in a folder with three parts:

* ``triples/``    the (city, day, keyword) rows, one folder per merge;
* ``files/``      the ledger of merged file names, one folder per merge;
* ``quarantine/`` malformed lines of the merged files.

A merge reads only files missing from the ledger, works out their triples,
appends those the table lacks, and then records the files.  The batch is read
and split once: the few columns that the three parts need stay on the
executors' disks until the merge ends.  Only stored rows of the days that the
batch spans are compared with it, so the scan can skip the files of older
merges, and the work of a merge does not grow with the table.  Merging a batch
again adds nothing, and a merge stopped before its ledger entry is
written is simply redone: its triples are already present and filtered out.
Nothing is ever deleted or rewritten.
"""

from __future__ import annotations

import calendar
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators.aggregates import daily_keywords
from tagpulse.operators.lookups import tagged_keys
from tagpulse.sinks import files
from tagpulse.sources.dictionaries import load_city_dictionary, load_tag_dictionary
from tagpulse.sources.logs import classify_log_lines, without_parsed_text

KEY = ["city", "day", "keyword"]


def _read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path`` with ``schema``'s columns, or an empty one.

    The schema is given, not read from a file: after a write that stopped early
    the folder exists but holds no finished file.
    """
    if files.exists(spark, path):
        columns = [f.split()[0] for f in schema.split(",")]
        return spark.read.schema(schema).parquet(path).select(*columns)
    return spark.createDataFrame([], schema)


def stored_keywords(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored (city, day, keyword) table."""
    return _read_if_present(spark, f"{table_dir}/triples", "city string, day string, keyword string")


def _keywords_between(spark: SparkSession, table_dir: str, first_day: str | None, last_day: str | None) -> DataFrame:
    """The stored rows of a range of days; none without a range."""
    return stored_keywords(spark, table_dir).where(F.col("day").between(first_day, last_day))


def merge_log_batch(
    spark: SparkSession,
    batch: DataFrame,
    tag_dictionary: DataFrame,
    city_dictionary: DataFrame,
    table_dir: str,
) -> None:
    """Upsert the triples of ``batch`` (rows of ``log_lines``) into ``table_dir``."""
    merge_id = uuid.uuid4().hex
    ledger = _read_if_present(spark, f"{table_dir}/files", "file_name string")
    new_lines = batch.join(ledger, "file_name", "left_anti")
    lines = without_parsed_text(classify_log_lines(new_lines)).drop("arrived_at").persist(StorageLevel.DISK_ONLY)
    try:
        parsed = lines.where(F.col("reason").isNull())
        triples = daily_keywords(tagged_keys(parsed, tag_dictionary, city_dictionary))
        first_day, last_day = parsed.agg(F.min("day"), F.max("day")).first()
        fresh = triples.join(_keywords_between(spark, table_dir, first_day, last_day), KEY, "left_anti")
        fresh.write.mode("errorifexists").parquet(f"{table_dir}/triples/merge={merge_id}")

        quarantined = lines.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")
        known_bad = _read_if_present(
            spark, f"{table_dir}/quarantine", "file_name string, line_no bigint, reason string, line string"
        )
        quarantined.join(known_bad, ["file_name", "line_no"], "left_anti").write.mode("errorifexists").parquet(
            f"{table_dir}/quarantine/merge={merge_id}"
        )
        lines.select("file_name").distinct().write.mode("errorifexists").parquet(
            f"{table_dir}/files/merge={merge_id}"
        )
    finally:
        lines.unpersist()


def merge_by_arrival_day(
    spark: SparkSession,
    log_lines: DataFrame,
    tag_lines: DataFrame,
    city_lines: DataFrame,
    table_dir: str,
) -> DataFrame:
    """Merge ``log_lines`` file batch by file batch, one UTC arrival day at a time.

    All rows of a file share its ``arrived_at``, so every file falls into
    exactly one batch, and days without files cost nothing; the range of ``arrived_at`` lets the scan skip other
    days' row groups.  The dictionaries are built once and checkpointed.
    Returns the stored table after the last merge.
    """
    from tagpulse.session import shared_dir

    shared_dir(spark)
    tags = load_tag_dictionary(tag_lines).checkpoint()
    cities = load_city_dictionary(city_lines).checkpoint()
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("arrived_at") / 86400).cast("int"))
    days = log_lines.select(utc_day.alias("day")).where("day IS NOT NULL").distinct()
    for day in sorted(r["day"] for r in days.collect()):
        midnight = calendar.timegm(day.timetuple())
        start, end = (F.timestamp_seconds(F.lit(midnight + s)) for s in (0, 86400))
        batch = log_lines.where((F.col("arrived_at") >= start) & (F.col("arrived_at") < end))
        merge_log_batch(spark, batch, tags, cities, table_dir)
    return stored_keywords(spark, table_dir)
