"""Access to the raw tables by name under a base folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLES = ("log_lines", "tag_lines", "city_lines", "search_pages", "attendee_pages")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw text files (one record per line, no quoting or header).

    Gives the ``file_name`` and ``arrived_at`` (file modification time) of
    each line beside its text; the text source has no line position, so
    ``line_no`` is null.  Use it to feed the parsers straight from landed
    files instead of a table.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("line"),
    )


def read_dictionary_text(spark: SparkSession, path: str) -> DataFrame:
    """Read dictionary text files as ``line_no, line`` with ``line_no`` ordered like the files.

    The text source has no line numbers and schedules splits out of file
    order, so the position is the struct (file path, split start, row id
    within the split's task), taken at the scan.  It orders lines exactly as
    they appear in the files, which is all "the last line wins" needs.
    """
    return spark.read.text(path).select(
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("offset"),
            F.monotonically_increasing_id().alias("row"),
        ).alias("line_no"),
        F.col("value").alias("line"),
    )


@dataclass(frozen=True)
class RawInputs:
    """The five raw tables of one run."""

    log_lines: DataFrame
    tag_lines: DataFrame
    city_lines: DataFrame
    search_pages: DataFrame
    attendee_pages: DataFrame


def load_inputs(
    spark: SparkSession, base_dir: str, log: str | None = None, tags: str | None = None, cities: str | None = None
) -> RawInputs:
    """The tables under ``base_dir``; ``log``, ``tags`` and ``cities`` name text files to read instead of theirs."""
    texts = {
        "log_lines": log and read_text_lines(spark, log),
        "tag_lines": tags and read_dictionary_text(spark, tags),
        "city_lines": cities and read_dictionary_text(spark, cities),
    }
    return RawInputs(*(texts.get(name) or read_table(spark, base_dir, name) for name in RAW_TABLES))
