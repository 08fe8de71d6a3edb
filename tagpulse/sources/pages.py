"""Stored API answers: event search pages and attendee pages.

Each stored row is one result page: a key (the search keyword, or the event
id), a 0-based page number, the fetch time and the JSON body
``{"data": [...], "paging": {...}}``.  Rows equal in key and page are copies
of one page and count once.  Bodies are decoded with declared schemas; a body
that is not a JSON object with a ``data`` array of well-typed entries goes to
the quarantine instead of failing the run.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagpulse.sinks.tables import write_table
from tagpulse.sources.sqltext import with_ctes

START_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssZ"
START_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{4}\z"
_BAD = "_unparsed"

GOOD, QUARANTINED = "good", "quarantined"
PAGE_TABLE_SCHEMA = "page_key string, page int, fetched_at timestamp, body string, source string, status string"

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("attending_count", T.IntegerType()),
        T.StructField("start_time", T.StringType()),
        T.StructField(
            "place",
            T.StructType(
                [T.StructField("location", T.StructType([T.StructField("city", T.StringType())]))]
            ),
        ),
    ]
)

# Entry fields that must be JSON strings where present and not null.
SEARCH_STRING_PATHS = ["$.id", "$.name", "$.description", "$.place.location.city"]
ATTENDEE_STRING_PATHS = ["$.id", "$.name"]

ATTENDEE_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("name", T.StringType())]
)


def page_schema(item: T.StructType) -> T.StructType:
    """Body schema: the ``data`` array plus a column catching undecodable text."""
    return T.StructType(
        [T.StructField("data", T.ArrayType(item)), T.StructField(_BAD, T.StringType())]
    )


def _strings_only(body: Column, paths: list[str]) -> Column:
    """True when, in every entry of ``data``, each path is absent, null or a JSON string.

    The typed decoder turns a number into its text where a string is
    declared, so string-ness is checked on the body parsed as a variant, but
    only for bodies a cheap pattern cannot clear.
    """
    entries = F.try_variant_get(F.try_parse_json(body), "$.data", "array<variant>")

    def entry_ok(e: Column) -> Column:
        ok = F.lit(True)
        for path in paths:
            value = F.try_variant_get(e, path, "variant")
            ok = ok & (value.isNull() | F.schema_of_variant(value).isin("STRING", "VOID"))
        return e.isNull() | ok

    exact = F.coalesce(F.forall(entries, entry_ok), F.lit(False))
    # A non-string, non-null value of one of these keys has to appear as
    # "key" : followed by a digit, sign, bracket, brace, true or false; keys
    # written with \u escapes could hide, so those bodies are checked too.
    keys = "|".join(sorted({path.rsplit(".", 1)[1] for path in paths}))
    suspicious = body.rlike(f'"(?:{keys})"\\s*:\\s*[^"\\sn]') | body.contains("\\u")
    return F.when(suspicious, exact).otherwise(F.lit(True))


def _decode(pages: DataFrame, key: str, item: T.StructType, item_ok, string_paths: list[str]) -> DataFrame:
    """Keep one copy per (key, page) and decode its body.

    Adds ``data`` (the decoded entries) and ``good`` (the page is usable).
    ``from_json`` reads the first object of a body and ignores what follows it,
    so the body is also counted as the only entry of an array.
    Copies of a page are identical rows, so a plain ``distinct`` removes them
    with a hash aggregate (partial de-duplication inside each map task).
    """
    decoded = (
        pages.select(key, "page", "fetched_at", "body")
        .distinct()
        .select(
            key,
            "page",
            "fetched_at",
            "body",
            F.from_json(
                "body",
                page_schema(item),
                {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _BAD, "allowSingleQuotes": "false"},
            ).alias("p"),
            (F.json_array_length(F.concat(F.lit("["), "body", F.lit("]"))) == 1).alias("_single"),
            _strings_only(F.col("body"), string_paths).alias("_strings"),
        )
    )
    good = (
        F.col("p").isNotNull()
        & F.col(f"p.{_BAD}").isNull()
        & F.col("p.data").isNotNull()
        & F.forall("p.data", lambda e: e.isNull() | item_ok(e))
        & F.col("_strings")
        & F.coalesce("_single", F.lit(False))
    )
    return decoded.select(key, "page", "fetched_at", "body", F.col("p.data").alias("data"), good.alias("good"))


def _start_time_ok(e: Column) -> Column:
    st = e["start_time"]
    return st.isNull() | (
        st.rlike(START_TIME_PATTERN) & F.try_to_timestamp(st, F.lit(START_TIME_FORMAT)).isNotNull()
    )


def decode_search_pages(search_pages: DataFrame) -> DataFrame:
    """Distinct search pages with decoded ``data`` and a ``good`` flag."""
    return _decode(search_pages, "keyword", EVENT_SCHEMA, _start_time_ok, SEARCH_STRING_PATHS)


def decode_attendee_pages(attendee_pages: DataFrame) -> DataFrame:
    """Distinct attendee pages with decoded ``data`` and a ``good`` flag."""
    return _decode(attendee_pages, "event_id", ATTENDEE_SCHEMA, lambda e: F.lit(True), ATTENDEE_STRING_PATHS)


def decoded_entries(decoded: DataFrame, key: str) -> DataFrame:
    """Non-null entries of good decoded pages with their index; bad pages give no rows.

    The page check sits inside the generator instead of a filter, so the
    decoded body is computed once per page rather than once per predicate.
    """
    return decoded.select(
        key, "page", F.posexplode(F.when(F.col("good"), F.col("data"))).alias("pos", "e")
    ).where(F.col("e").isNotNull())


def search_hits(entries: DataFrame, *further: str) -> DataFrame:
    """Typed event hits from decoded search entries; columns named in ``further`` are kept."""
    return entries.select(
        "keyword",
        "page",
        "pos",
        F.col("e.id").alias("event_id"),
        F.col("e.name").alias("name"),
        F.col("e.description").alias("description"),
        F.col("e.attending_count").alias("attending_count"),
        F.try_to_timestamp(F.col("e.start_time"), F.lit(START_TIME_FORMAT)).alias("start_time"),
        F.col("e.place.location.city").alias("city"),
        *further,
    )


def attendee_entries(entries: DataFrame) -> DataFrame:
    """Attendee rows from decoded attendee entries."""
    return entries.select(
        "event_id", "page", "pos", F.col("e.id").alias("user_id"), F.col("e.name").alias("user_name")
    )


def flatten_search_pages(search_pages: DataFrame) -> DataFrame:
    """One typed row per event hit of every good page, repeats kept.

    ``keyword, page, pos, event_id, name, description, attending_count,
    start_time, city``; ``pos`` counts null entries too.
    """
    return search_hits(decoded_entries(decode_search_pages(search_pages), "keyword"))


def flatten_attendee_pages(attendee_pages: DataFrame) -> DataFrame:
    """One row per attendee entry of every good page: ``event_id, page, pos, user_id, user_name``."""
    return attendee_entries(decoded_entries(decode_attendee_pages(attendee_pages), "event_id"))


def quarantine_bad_pages(search_pages: DataFrame, attendee_pages: DataFrame) -> DataFrame:
    """Distinct stored pages whose body is unusable: ``source, page_key, page, fetched_at``."""
    pages = _sorted_out(search_pages, "search_pages").unionByName(_sorted_out(attendee_pages, "attendee_pages"))
    return pages.where(F.col("status") == QUARANTINED).select("source", "page_key", "page", "fetched_at")


def _sorted_out(pages: DataFrame, source: str) -> DataFrame:
    """Distinct stored pages in ``PAGE_TABLE_SCHEMA``; event searches have a ``keyword``, attendee lists an ``event_id``."""
    searched = "keyword" in pages.columns
    decoded, key = (decode_search_pages(pages), "keyword") if searched else (decode_attendee_pages(pages), "event_id")
    return decoded.select(
        F.col(key).alias("page_key"),
        "page",
        "fetched_at",
        "body",
        F.lit(source).alias("source"),
        F.when(F.col("good"), F.lit(GOOD)).otherwise(F.lit(QUARANTINED)).alias("status"),
    )


def write_page_tables(spark: SparkSession, out: str, **pages: DataFrame) -> None:
    """Write the distinct pages of each named source to ``out``, good or quarantined.

    Every page is checked once.  All tables are parts of one folder that appears as a
    whole, so the good and the bad pages together are the stored ones.  Fails if
    ``out`` exists.
    """
    tables = [_sorted_out(df, source) for source, df in pages.items()]
    write_table(spark, functools.reduce(DataFrame.unionByName, tables), out, "source", "status")


def read_quarantined_pages(spark: SparkSession, out: str) -> DataFrame:
    """``source, page_key, page, fetched_at`` of the unusable pages stored in ``out``."""
    stored = spark.read.schema(PAGE_TABLE_SCHEMA).parquet(out)
    return stored.where(F.col("status") == QUARANTINED).select("source", "page_key", "page", "fetched_at")


def read_good_pages(spark: SparkSession, out: str, source: str, key: str) -> DataFrame:
    """The usable pages of ``source`` stored in ``out``, with ``key`` (``keyword`` or ``event_id``) as they were given."""
    stored = spark.read.schema(PAGE_TABLE_SCHEMA).parquet(out)
    good = stored.where((F.col("source") == source) & (F.col("status") == GOOD))
    return good.select(F.col("page_key").alias(key), "page", "fetched_at", "body")


# Reference SQL -------------------------------------------------------------
# DuckDB's json_valid decides parseability; entries are read with JSON paths.

GOOD_BODY_SQL = (
    "(CASE WHEN json_valid({body}) THEN json_type({body}) = 'OBJECT' "
    "AND coalesce(json_type({body}, '$.data') = 'ARRAY', false) ELSE false END)"
)


def _absent_or(path: str, types: str) -> str:
    """The entry field at ``path`` is missing, JSON null, or of one of ``types``."""
    return f"coalesce(json_type(j.value, '{path}'), 'NULL') IN ('NULL', {types})"


SEARCH_ENTRY_OK_SQL = f"""(json_type(j.value) = 'NULL' OR (json_type(j.value) = 'OBJECT'
  AND {_absent_or('$.id', "'VARCHAR'")}
  AND {_absent_or('$.name', "'VARCHAR'")}
  AND {_absent_or('$.description', "'VARCHAR'")}
  AND {_absent_or('$.place', "'OBJECT'")}
  AND {_absent_or('$.place.location', "'OBJECT'")}
  AND {_absent_or('$.place.location.city', "'VARCHAR'")}
  AND (coalesce(json_type(j.value, '$.attending_count'), 'NULL') = 'NULL'
       OR (json_type(j.value, '$.attending_count') IN ('BIGINT', 'UBIGINT')
           AND TRY_CAST(json_extract(j.value, '$.attending_count') AS INTEGER) IS NOT NULL))
  AND (coalesce(json_type(j.value, '$.start_time'), 'NULL') = 'NULL'
       OR (json_type(j.value, '$.start_time') = 'VARCHAR'
           AND regexp_full_match(json_extract_string(j.value, '$.start_time'),
                                 '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[+-][0-9]{{4}}')
           AND try_strptime(json_extract_string(j.value, '$.start_time'), '%Y-%m-%dT%H:%M:%S%z') IS NOT NULL))))"""

ATTENDEE_ENTRY_OK_SQL = f"""(json_type(j.value) = 'NULL' OR (json_type(j.value) = 'OBJECT'
  AND {_absent_or('$.id', "'VARCHAR'")}
  AND {_absent_or('$.name', "'VARCHAR'")}))"""


def good_page_sql(body: str, entry_ok: str) -> str:
    """A usable page: an object whose data array holds only acceptable entries."""
    safe = f"CASE WHEN json_valid({body}) THEN {body} ELSE '{{}}' END"
    return (
        f"({GOOD_BODY_SQL.format(body=body)} AND NOT EXISTS ("
        f"SELECT 1 FROM json_each({safe}, '$.data') AS j WHERE NOT {entry_ok}))"
    )


SEARCH_ITEMS_CTE = f"""
search_distinct AS (
  SELECT keyword, page, any_value(fetched_at) AS fetched_at, any_value(body) AS body
  FROM search_pages GROUP BY keyword, page),
search_good AS (
  SELECT keyword, page, body FROM search_distinct
  WHERE {good_page_sql("body", SEARCH_ENTRY_OK_SQL)}),
search_items AS (
  SELECT keyword, page, CAST(i.key AS INTEGER) AS pos, i.value AS e
  FROM search_good, json_each(search_good.body, '$.data') AS i),
flat_search AS (
  SELECT keyword, page, pos,
         json_extract_string(e, '$.id') AS event_id,
         json_extract_string(e, '$.name') AS name,
         json_extract_string(e, '$.description') AS description,
         CAST(json_extract(e, '$.attending_count') AS INTEGER) AS attending_count,
         strptime(json_extract_string(e, '$.start_time'), '%Y-%m-%dT%H:%M:%S%z') AS start_time,
         json_extract_string(e, '$.place.location.city') AS city
  FROM search_items WHERE json_type(e) = 'OBJECT')"""

ATTENDEE_ITEMS_CTE = f"""
attendee_distinct AS (
  SELECT event_id, page, any_value(fetched_at) AS fetched_at, any_value(body) AS body
  FROM attendee_pages GROUP BY event_id, page),
attendee_good AS (
  SELECT event_id, page, body FROM attendee_distinct
  WHERE {good_page_sql("body", ATTENDEE_ENTRY_OK_SQL)}),
attendee_items AS (
  SELECT event_id, page, CAST(i.key AS INTEGER) AS pos, i.value AS e
  FROM attendee_good, json_each(attendee_good.body, '$.data') AS i),
flat_attendees AS (
  SELECT event_id, page, pos,
         json_extract_string(e, '$.id') AS user_id,
         json_extract_string(e, '$.name') AS user_name
  FROM attendee_items WHERE json_type(e) = 'OBJECT')"""

FLATTEN_SEARCH_PAGES_SQL = with_ctes(SEARCH_ITEMS_CTE) + """
SELECT keyword, page, pos, event_id, name, description, attending_count, start_time, city
FROM flat_search"""

FLATTEN_ATTENDEE_PAGES_SQL = with_ctes(ATTENDEE_ITEMS_CTE) + """
SELECT event_id, page, pos, user_id, user_name FROM flat_attendees"""

QUARANTINE_BAD_PAGES_SQL = f"""
SELECT 'search_pages' AS source, keyword AS page_key, page, fetched_at
FROM (SELECT keyword, page, any_value(fetched_at) AS fetched_at, any_value(body) AS body
      FROM search_pages GROUP BY keyword, page)
WHERE NOT {good_page_sql("body", SEARCH_ENTRY_OK_SQL)}
UNION ALL
SELECT 'attendee_pages', event_id, page, fetched_at
FROM (SELECT event_id, page, any_value(fetched_at) AS fetched_at, any_value(body) AS body
      FROM attendee_pages GROUP BY event_id, page)
WHERE NOT {good_page_sql("body", ATTENDEE_ENTRY_OK_SQL)}"""
