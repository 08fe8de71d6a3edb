"""Parsing of raw activity log lines.

A log line is tab separated with no quoting; only three fields are used:
field 1 is the ``yyyyMMddHHmmssSSS`` timestamp (its first 8 characters are
the day), field 6 the city id and field 20 the tags id.  A line is
well-formed when it has at least 21 fields, a timestamp of 8 or more
characters and a city id that is an optional sign followed by ASCII digits
within the signed 64-bit range.  Other lines go to quarantine with the first
rule they break, so one bad line never stops a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.text import day_prefix, parse_int64, split_fields
from tagpulse.operators.barrier import compute_once
from tagpulse.sinks.tables import write_table
from tagpulse.sources.sqltext import java_split_sql, with_ctes

TIMESTAMP_FIELD = 1
CITY_FIELD = 6
TAGS_FIELD = 20
MIN_FIELDS = 21
VISITOR_FIELD = 3

PARSED_COLUMNS = ["file_name", "line_no", "ts_raw", "day", "city_id", "tags_id", "n_fields"]
QUARANTINE_COLUMNS = ["file_name", "line_no", "reason", "line"]

PARSED, QUARANTINED = "parsed", "quarantined"
STORED_SCHEMA = (
    "file_name string, line_no bigint, ts_raw string, day string, city_id bigint, tags_id string, n_fields int, "
    "reason string, line string, status string"
)
STORED_COLUMNS = [column.split()[0] for column in STORED_SCHEMA.split(", ")]


def classify_log_lines(log_lines: DataFrame, **further: int) -> DataFrame:
    """Split every line once and attach its parsed fields and failure reason.

    ``further`` names columns to add, each with the position of its field.

    ``reason`` is null for well-formed lines, else ``too_few_fields``,
    ``short_timestamp`` or ``bad_city_id``, the first check that fails.
    """
    fields = log_lines.select(
        "file_name", "line_no", "arrived_at", "line", split_fields("line", "\t").alias("fields")
    )
    parsed = compute_once(
        fields,
        drop=("fields",),
        n_fields=F.size("fields"),
        ts_raw=F.get(F.col("fields"), TIMESTAMP_FIELD),
        city_id=parse_int64(F.get(F.col("fields"), CITY_FIELD)),
        tags_id=F.get(F.col("fields"), TAGS_FIELD),
        **{name: F.get(F.col("fields"), at) for name, at in further.items()},
    )
    reason = (
        F.when(F.col("n_fields") < MIN_FIELDS, F.lit("too_few_fields"))
        .when(F.length("ts_raw") < 8, F.lit("short_timestamp"))
        .when(F.col("city_id").isNull(), F.lit("bad_city_id"))
    )
    return parsed.withColumn("reason", reason).withColumn(
        "day", F.when(F.col("reason").isNull(), day_prefix("ts_raw"))
    )


def without_parsed_text(classified: DataFrame) -> DataFrame:
    """Classified lines in the columns that later steps read, to be kept while several steps use them.

    Only malformed lines keep their text, so what is kept is a fraction of the log.
    """
    text = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    return classified.select("file_name", "line_no", "arrived_at", "day", "city_id", "tags_id", "reason", text)


def _fail_on(reason: Column, what: Column) -> Column:
    """True for good rows; raises for the first bad row a task meets."""
    return F.when(reason.isNull(), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("malformed input "), what, F.lit(": "), reason))
    )


def parse_log_lines(
    log_lines: DataFrame, keep_arrival: bool = False, keep_line: bool = False, on_malformed: str = "quarantine"
) -> DataFrame:
    """Well-formed lines as ``file_name, line_no, ts_raw, day, city_id, tags_id, n_fields``.

    Repeated lines are kept: each row of the input gives at most one row.
    ``keep_arrival`` also keeps ``arrived_at`` for incremental consumers and
    ``keep_line`` the raw text.  Malformed lines are left to
    ``quarantine_log_lines`` (``on_malformed="quarantine"``) or fail the job
    (``"fail"``).
    """
    cols = PARSED_COLUMNS + (["arrived_at"] if keep_arrival else []) + (["line"] if keep_line else [])
    classified = classify_log_lines(log_lines)
    if on_malformed == "fail":
        where = F.concat_ws(":", F.col("file_name"), F.col("line_no").cast("string"))
        return classified.where(_fail_on(F.col("reason"), where)).select(*cols)
    if on_malformed != "quarantine":
        raise ValueError(f"on_malformed must be 'quarantine' or 'fail', not {on_malformed!r}")
    return classified.where(F.col("reason").isNull()).select(*cols)


def quarantine_log_lines(log_lines: DataFrame) -> DataFrame:
    """Malformed lines with the first rule they break, the text unchanged."""
    return classify_log_lines(log_lines).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def tagged_visits(log_lines: DataFrame) -> DataFrame:
    """Distinct ``city_id, tags_id, visitor_id`` of the well-formed lines that name a visitor."""
    lines = classify_log_lines(log_lines, visitor_id=VISITOR_FIELD)
    named = F.col("reason").isNull() & ~F.col("visitor_id").isin("", "null")
    return lines.where(named).select("city_id", "tags_id", "visitor_id").distinct()


def write_log_tables(spark: SparkSession, log_lines: DataFrame, out: str) -> None:
    """Write every line to ``out``, parsed or quarantined, in one pass over the input.

    The two tables are the parts of one folder that appears as a whole when the
    write has finished, so together they always hold each input line once.
    Only quarantined lines keep their text.  Fails if ``out`` exists.
    """
    lines = classify_log_lines(log_lines).withColumns(
        {
            "status": F.when(F.col("reason").isNull(), F.lit(PARSED)).otherwise(F.lit(QUARANTINED)),
            "line": F.when(F.col("reason").isNotNull(), F.col("line")),
        }
    )
    write_table(spark, lines.select(*STORED_COLUMNS), out, "status")


def read_log_table(spark: SparkSession, out: str, status: str) -> DataFrame:
    """The parsed or the quarantined lines that ``write_log_tables`` stored in ``out``."""
    columns = {PARSED: PARSED_COLUMNS, QUARANTINED: QUARANTINE_COLUMNS}[status]
    return spark.read.schema(STORED_SCHEMA).parquet(out).where(F.col("status") == status).select(*columns)


# Reference SQL -------------------------------------------------------------

LOG_FIELDS_CTE = f"""
log_fields AS (
  SELECT file_name, line_no, arrived_at, line, {java_split_sql("line", chr(9))} AS f
  FROM log_lines)"""

LOG_CHECKS_CTE = """
log_checks AS (
  SELECT file_name, line_no, arrived_at, line, len(f) AS n_fields, f[2] AS ts_raw,
         CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END AS city_id,
         f[21] AS tags_id
  FROM log_fields)"""

PARSED_LOG_LINES_CTE = """
parsed_log_lines AS (
  SELECT file_name, line_no, arrived_at, ts_raw, substr(ts_raw, 1, 8) AS day, city_id, tags_id,
         CAST(n_fields AS INTEGER) AS n_fields
  FROM log_checks
  WHERE n_fields >= 21 AND length(ts_raw) >= 8 AND city_id IS NOT NULL)"""

PARSE_LOG_LINES_SQL = with_ctes(LOG_FIELDS_CTE, LOG_CHECKS_CTE, PARSED_LOG_LINES_CTE) + """
SELECT file_name, line_no, ts_raw, day, city_id, tags_id, n_fields FROM parsed_log_lines"""

QUARANTINE_LOG_LINES_SQL = with_ctes(LOG_FIELDS_CTE, LOG_CHECKS_CTE) + """
SELECT file_name, line_no,
       CASE WHEN n_fields < 21 THEN 'too_few_fields'
            WHEN length(ts_raw) < 8 THEN 'short_timestamp'
            ELSE 'bad_city_id' END AS reason,
       line
FROM log_checks
WHERE n_fields < 21 OR length(ts_raw) < 8 OR city_id IS NULL"""
