"""Physical plans of the reports: no Python in the hot path, no pair products."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tagpulse.operators.lookups import lookup_tags
from tagpulse.plans import reports as R
from tagpulse.sources.tables import load_inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return load_inputs(spark, f"{data_dir}/sf0.001")


def _reports(raw):
    return {
        "daily": R.daily_city_keywords(raw.log_lines, raw.tag_lines, raw.city_lines),
        "summary": R.event_summary(raw.search_pages, raw.tag_lines),
        "ranking": R.attendee_ranking(raw.search_pages, raw.attendee_pages, raw.tag_lines),
    }


def test_no_python_and_no_cartesian_products(raw):
    for name, df in _reports(raw).items():
        plan = _plan(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in plan, f"{name} plans {node}"


def test_top_words_is_limited_before_the_shuffle(raw):
    plan = R.event_summary(raw.search_pages, raw.tag_lines)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_log_scan_reads_only_needed_columns(raw):
    import re

    df = R.daily_city_keywords(raw.log_lines, raw.tag_lines, raw.city_lines)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(r"log_lines\.parquet\][^\n]*ReadSchema: (struct<[^>]*>)", plan)
    assert scans == ["struct<line:string>"]


def test_summary_decodes_the_pages_once(raw):
    plan = R.event_summary(raw.search_pages, raw.tag_lines)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("search_pages.parquet]") == 1


def test_joins_with_dictionaries_and_counts_split_hot_keys(spark):
    rows = spark.range(0, 400_000, 1, 8).select(
        F.when(F.col("id") % 4 > 0, "hot").otherwise(F.col("id").cast("string")).alias("tags_id"),
        F.sha2(F.col("id").cast("string"), 256).alias("text"),
    )
    grouped = rows.groupBy("tags_id").agg(F.count("text").alias("keywords"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = lookup_tags(rows, grouped)
        assert len(joined.collect()) == 400_000
        assert "skew=true" in _plan(joined)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)

