"""The report run: read the raw inputs once and write the three text reports.

The vocabulary search hits feed both the event summary and the attendee
ranking; they are computed once and checkpointed to the shared folder, so the
two reports read one stored snapshot and the page bodies are decoded once.
A run can resume: report folders that are already complete are kept as they
are and only the missing ones are written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators.aggregates import daily_keywords
from tagpulse.operators.ordering import with_position
from tagpulse.plans.common import log_keys, vocabulary_hits
from tagpulse.plans.reports import attendee_occurrences, summarize_hits
from tagpulse.session import shared_dir
from tagpulse.sinks import files
from tagpulse.sinks.text_reports import (
    ALL_REPORTS,
    ATTENDERS_REPORT,
    EVENTS_REPORT,
    TAGS_REPORT,
    render_attendee_line,
    render_event_line,
    render_keyword_line,
    report_folder,
    set_aside,
    write_report,
)
from tagpulse.sources.pages import flatten_attendee_pages
from tagpulse.sources.tables import RawInputs, read_dictionary_text


def _keyword_lines(inputs: RawInputs) -> DataFrame:
    daily = daily_keywords(log_keys(inputs.log_lines, inputs.tag_lines, inputs.city_lines))
    return daily.select(render_keyword_line(daily).alias("line"))


def _event_lines(hits: DataFrame) -> DataFrame:
    summary = summarize_hits(hits)
    return summary.select(render_event_line(summary).alias("line"))


def _attendee_lines(hits: DataFrame, inputs: RawInputs) -> DataFrame:
    """Ranked attendee lines with their 0-based position ``seq``."""
    counts = attendee_occurrences(hits, flatten_attendee_pages(inputs.attendee_pages))
    positioned = with_position(counts, [F.desc("occurrences"), F.asc_nulls_last("user_id")])
    return positioned.select("seq", render_attendee_line(positioned).alias("line")).sortWithinPartitions("seq")


def run_reports(
    spark: SparkSession,
    inputs: RawInputs,
    out: str,
    reports: Sequence[str] = ALL_REPORTS,
    resume: bool = False,
) -> DataFrame:
    """Write ``reports`` under ``<out>/result/`` and return every written line.

    Without ``resume`` an existing report folder is an error.  With it, a
    complete folder is kept untouched, a half-written one is set aside, and
    only missing reports are produced; the lines of kept reports come from
    their folders.  Returns ``report, seq, line``; ``seq`` is the ranking
    position of attenders lines and null for the other reports.
    """
    shared_dir(spark)
    unknown = set(reports) - set(ALL_REPORTS)
    if unknown:
        raise ValueError(f"unknown reports: {sorted(unknown)}")
    todo = []
    for report in reports:
        folder = report_folder(out, report)
        if files.exists(spark, folder):
            if not resume:
                raise FileExistsError(f"report folder already exists: {folder}")
            if files.is_complete(spark, folder):
                continue
            set_aside(spark, out, report)
        todo.append(report)

    hits = None
    if EVENTS_REPORT in todo or ATTENDERS_REPORT in todo:
        hits = vocabulary_hits(inputs.search_pages, inputs.tag_lines).checkpoint()
    attendee_lines = _attendee_lines(hits, inputs) if ATTENDERS_REPORT in todo else None

    for report in todo:
        if report == TAGS_REPORT:
            write_report(spark, _keyword_lines(inputs), out, report)
        elif report == EVENTS_REPORT:
            write_report(spark, _event_lines(hits), out, report)
        else:
            write_report(spark, attendee_lines, out, report)

    written = []
    for report in reports:
        if report == ATTENDERS_REPORT:
            if attendee_lines is None:
                stored = read_dictionary_text(spark, report_folder(out, report))
                attendee_lines = with_position(stored, [F.asc("line_no")])
            written.append(attendee_lines.select(F.lit(report).alias("report"), "seq", "line"))
        else:
            text = spark.read.text(report_folder(out, report))
            written.append(
                text.select(F.lit(report).alias("report"), F.lit(None).cast("bigint").alias("seq"),
                            F.col("value").alias("line"))
            )
    result = written[0]
    for part in written[1:]:
        result = result.unionByName(part)
    return result
