"""Enriching parsed log lines with the effective dictionaries.

Both dictionaries are small next to the log, but their size is not fixed, so
no broadcast is forced: Spark's size estimate and adaptive execution pick a
broadcast join when the materialised dictionary is under the broadcast
threshold and a sort-merge join otherwise, whose hot keys can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.operators.skew import split_join

UNKNOWN_CITY = "undefined"


def lookup_city(df: DataFrame, city_dictionary: DataFrame, id_col: str = "city_id") -> DataFrame:
    """Add ``city``: the dictionary name whose id text equals ``id_col`` in plain decimal.

    ``+42`` and ``042`` were parsed to 42 and find ``'42'``; a dictionary id
    written ``'0042'`` is never found.  Misses get ``'undefined'``.
    """
    names = city_dictionary.select(F.col("city_id").alias("_city_key"), F.col("city").alias("_city"))
    joined = split_join(df.withColumn("_city_key", F.col(id_col).cast("string")), names, "_city_key", "left")
    return joined.withColumn("city", F.coalesce(F.col("_city"), F.lit(UNKNOWN_CITY))).drop(
        "_city_key", "_city"
    )


def lookup_tags(df: DataFrame, tag_dictionary: DataFrame) -> DataFrame:
    """Add ``keywords`` by exact tags id; lines without an entry are dropped."""
    return split_join(df, tag_dictionary.select("tags_id", "keywords"), "tags_id")


def enrich_log_lines(parsed: DataFrame, tag_dictionary: DataFrame, city_dictionary: DataFrame) -> DataFrame:
    """Parsed lines with their effective keyword list and city name, one row per line."""
    return lookup_city(lookup_tags(parsed, tag_dictionary), city_dictionary)


def tagged_keys(parsed: DataFrame, tag_dictionary: DataFrame, city_dictionary: DataFrame | None) -> DataFrame:
    """Distinct ``(city, day, keywords)`` of tagged lines.

    Repeated lines and lines that differ only in fields nobody reads collapse
    to one ``(city_id, day, tags_id)`` key before any join, so the joins and
    the explode that follow see a fraction of the log.
    """
    keys = parsed.select("city_id", "day", "tags_id").distinct()
    tagged = lookup_tags(keys, tag_dictionary)
    if city_dictionary is None:
        tagged = tagged.withColumn("city", F.lit(UNKNOWN_CITY))
    else:
        tagged = lookup_city(tagged, city_dictionary)
    return tagged.select("city", "day", "keywords")
