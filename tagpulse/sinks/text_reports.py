"""The three reports as text lines, each in its own folder.

Line formats (values printed as they are, unquoted; null prints ``null``):

* tagsResult:   ``((city,day),keyword)``
* eventsResult: ``(Key{day='D', city='C', tag='K'},(total_visitors,[(w,n), (w,n)]))``
* attenders:    ``((user_id,user_name),occurrences)``, in ranking order across
  the part files.

A report folder is committed all or nothing: it is written under a staging
name beside the final one and renamed when the write job has finished, so a
folder under its final name is always complete and a stopped run leaves only
a staging folder that nothing reads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.sinks import files

TAGS_REPORT = "tagsResult"
EVENTS_REPORT = "eventsResult"
ATTENDERS_REPORT = "attenders"
ALL_REPORTS = (TAGS_REPORT, EVENTS_REPORT, ATTENDERS_REPORT)


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def render_keyword_line(df: DataFrame) -> Column:
    return F.concat(
        F.lit("(("), _text(df["city"]), F.lit(","), _text(df["day"]), F.lit("),"), _text(df["keyword"]), F.lit(")")
    )


def render_event_line(df: DataFrame) -> Column:
    pairs = F.concat_ws(
        ", ",
        F.transform(
            df["top_words"], lambda s: F.concat(F.lit("("), _text(s["word"]), F.lit(","), _text(s["n"]), F.lit(")"))
        ),
    )
    return F.concat(
        F.lit("(Key{day='"), _text(df["day"]),
        F.lit("', city='"), _text(df["city"]),
        F.lit("', tag='"), _text(df["keyword"]),
        F.lit("'},("), _text(df["total_visitors"]),
        F.lit(",["), pairs, F.lit("]))"),
    )


def render_attendee_line(df: DataFrame) -> Column:
    return F.concat(
        F.lit("(("), _text(df["user_id"]), F.lit(","), _text(df["user_name"]), F.lit("),"),
        _text(df["occurrences"]), F.lit(")"),
    )


def report_folder(out: str, report: str) -> str:
    return f"{out.rstrip('/')}/result/{report}"


def set_aside(spark: SparkSession, out: str, report: str) -> None:
    """Rename a half-written ``report`` folder to a name that Spark's readers skip.

    Stores that copy instead of renaming can leave one when a run stops.
    """
    files.rename(spark, report_folder(out, report), f"{out.rstrip('/')}/result/_stopped-{report}-{uuid.uuid4().hex}")


def write_report(spark: SparkSession, lines: DataFrame, out: str, report: str) -> str:
    """Write a one-column ``line`` DataFrame as the ``report`` folder under ``out``.

    Fails if the folder exists.  Rows keep their partition order, so a
    range-sorted input stays ordered across part files.
    """
    final = report_folder(out, report)
    if files.exists(spark, final):
        raise FileExistsError(f"report folder already exists: {final}")
    staging = f"{out.rstrip('/')}/result/_staging-{report}-{uuid.uuid4().hex}"
    lines.select("line").write.mode("errorifexists").text(staging)
    files.rename(spark, staging, final)
    return final
