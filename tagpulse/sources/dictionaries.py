"""The tags and cities dictionaries.

Both are tab-separated text with no header.  A tags line holds the tags id and
a comma-separated keyword list; a cities line holds the city id and name.  A
line with fewer than two fields is unusable and set aside.  When an id is given
on several lines the last line (greatest ``line_no``) wins, so lookups never
multiply log rows; the keyword vocabulary, which drives the event searches,
still takes the keywords of every usable line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.text import split_fields
from tagpulse.sources.sqltext import java_split_sql, with_ctes


def _fields(lines: DataFrame) -> DataFrame:
    return lines.select("line_no", "line", split_fields("line", "\t").alias("fields"))


def split_tsv_fields(tag_lines: DataFrame, city_lines: DataFrame) -> DataFrame:
    """Every dictionary line split on tabs: ``source, line_no, fields, n_fields``."""

    def one(lines: DataFrame, source: str) -> DataFrame:
        return _fields(lines).select(
            F.lit(source).alias("source"),
            "line_no",
            "fields",
            F.size("fields").alias("n_fields"),
        )

    return one(tag_lines, "tag_lines").unionByName(one(city_lines, "city_lines"))


def quarantine_dictionary_lines(tag_lines: DataFrame, city_lines: DataFrame) -> DataFrame:
    """Dictionary lines with fewer than two fields, blank lines included."""

    def one(lines: DataFrame, source: str) -> DataFrame:
        return (
            _fields(lines)
            .where(F.size("fields") < 2)
            .select(F.lit(source).alias("source"), "line_no", "line")
        )

    return one(tag_lines, "tag_lines").unionByName(one(city_lines, "city_lines"))


def _usable(lines: DataFrame, on_malformed: str) -> DataFrame:
    """Split lines that have two or more fields; others are skipped or fail the job."""
    fields = _fields(lines)
    if on_malformed == "fail":
        ok = F.when(F.size("fields") >= 2, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("malformed dictionary line "), F.col("line_no").cast("string")))
        )
        return fields.where(ok)
    if on_malformed != "quarantine":
        raise ValueError(f"on_malformed must be 'quarantine' or 'fail', not {on_malformed!r}")
    return fields.where(F.size("fields") >= 2)


def tag_entries(tag_lines: DataFrame, on_malformed: str = "quarantine") -> DataFrame:
    """Every usable tags line: ``tags_id, keywords, line_no``, losers included."""
    return _usable(tag_lines, on_malformed).select(
        F.get(F.col("fields"), 0).alias("tags_id"),
        split_fields(F.get(F.col("fields"), 1), ",").alias("keywords"),
        "line_no",
    )


def city_entries(city_lines: DataFrame, on_malformed: str = "quarantine") -> DataFrame:
    """Every usable cities line: ``city_id, city, line_no``, losers included."""
    return _usable(city_lines, on_malformed).select(
        F.get(F.col("fields"), 0).alias("city_id"),
        F.get(F.col("fields"), 1).alias("city"),
        "line_no",
    )


def last_per_key(entries: DataFrame, key: str, value: str) -> DataFrame:
    """One row per ``key``: the value of its greatest ``line_no`` and the line count."""
    return entries.groupBy(key).agg(
        F.max_by(F.struct(F.col(value).alias("v"), F.col("line_no").alias("n")), "line_no").alias("w"),
        F.count(F.lit(1)).alias("n_lines"),
    ).select(key, F.col("w.v").alias(value), F.col("w.n").alias("line_no"), "n_lines")


def load_tag_dictionary(tag_lines: DataFrame, on_malformed: str = "quarantine") -> DataFrame:
    """Effective keyword dictionary: ``tags_id, keywords, line_no, n_lines``."""
    return last_per_key(tag_entries(tag_lines, on_malformed), "tags_id", "keywords")


def load_city_dictionary(city_lines: DataFrame, on_malformed: str = "quarantine") -> DataFrame:
    """Effective city dictionary: ``city_id, city, line_no, n_lines``."""
    return last_per_key(city_entries(city_lines, on_malformed), "city_id", "city")


def keyword_vocabulary(tag_lines: DataFrame) -> DataFrame:
    """Distinct keyword items over every usable tags line, winning or not."""
    return tag_entries(tag_lines).select(F.explode("keywords").alias("keyword")).distinct()


# Reference SQL -------------------------------------------------------------

TAG_ENTRIES_CTE = f"""
tag_fields AS (
  SELECT line_no, line, {java_split_sql("line", chr(9))} AS f FROM tag_lines),
tag_entries AS (
  SELECT f[1] AS tags_id, {java_split_sql("f[2]", ",")} AS keywords, line_no
  FROM tag_fields WHERE len(f) >= 2)"""

TAG_DICTIONARY_CTE = """
tag_dictionary AS (
  SELECT tags_id, arg_max(keywords, line_no) AS keywords, max(line_no) AS line_no,
         count(*) AS n_lines
  FROM tag_entries GROUP BY tags_id)"""

CITY_ENTRIES_CTE = f"""
city_fields AS (
  SELECT line_no, line, {java_split_sql("line", chr(9))} AS f FROM city_lines),
city_entries AS (
  SELECT f[1] AS city_id, f[2] AS city, line_no FROM city_fields WHERE len(f) >= 2)"""

CITY_DICTIONARY_CTE = """
city_dictionary AS (
  SELECT city_id, arg_max(city, line_no) AS city, max(line_no) AS line_no, count(*) AS n_lines
  FROM city_entries GROUP BY city_id)"""

VOCABULARY_CTE = """
vocabulary AS (
  SELECT DISTINCT unnest(keywords) AS keyword FROM tag_entries)"""

SPLIT_TSV_FIELDS_SQL = f"""
SELECT 'tag_lines' AS source, line_no, {java_split_sql("line", chr(9))} AS fields,
       CAST(len({java_split_sql("line", chr(9))}) AS INTEGER) AS n_fields
FROM tag_lines
UNION ALL
SELECT 'city_lines', line_no, {java_split_sql("line", chr(9))},
       CAST(len({java_split_sql("line", chr(9))}) AS INTEGER)
FROM city_lines"""

LOAD_TAG_DICTIONARY_SQL = with_ctes(TAG_ENTRIES_CTE, TAG_DICTIONARY_CTE) + """
SELECT tags_id, keywords, line_no, n_lines FROM tag_dictionary"""

LOAD_CITY_DICTIONARY_SQL = with_ctes(CITY_ENTRIES_CTE, CITY_DICTIONARY_CTE) + """
SELECT city_id, city, line_no, n_lines FROM city_dictionary"""

QUARANTINE_DICTIONARY_LINES_SQL = f"""
SELECT 'tag_lines' AS source, line_no, line FROM tag_lines
WHERE len({java_split_sql("line", chr(9))}) < 2
UNION ALL
SELECT 'city_lines', line_no, line FROM city_lines
WHERE len({java_split_sql("line", chr(9))}) < 2"""

KEYWORD_VOCABULARY_SQL = with_ctes(TAG_ENTRIES_CTE, VOCABULARY_CTE) + """
SELECT keyword FROM vocabulary"""
