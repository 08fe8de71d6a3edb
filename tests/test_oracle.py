"""Each query against its reference SQL run on DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tagpulse import jobs
from tagpulse.plans import reports as R
from tagpulse.streaming import log_keywords as LK
from tests.conftest import duck_for
from tests.rows import assert_same_rows, duck_rows, spark_rows


def test_ranking_order_matches_reference_sql(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    assert spark_rows(jobs.attendee_ranking(spark, base)) == duck_rows(duck_for(base), R.ATTENDEE_RANKING_SQL)


def test_lateness_rule_matches_reference_sql(spark, data_dir):
    from tagpulse.sources.dictionaries import load_tag_dictionary
    from tagpulse.sources.tables import read_table

    base = f"{data_dir}/odd"
    from tagpulse.sources.logs import classify_log_lines

    counts = LK._counted_lines(classify_log_lines(read_table(spark, base, "log_lines")))
    spread = (
        counts.join(load_tag_dictionary(read_table(spark, base, "tag_lines")).select("tags_id", "keywords"), "tags_id")
        .selectExpr("day", "lines", "explode(array_distinct(keywords)) AS keyword")
        .groupBy("day", "keyword")
        .sum("lines")
    )
    assert_same_rows(spark_rows(spread), duck_rows(duck_for(base), LK.DAY_KEYWORD_COUNTS_SQL))
