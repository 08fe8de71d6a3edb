"""Incremental merge and streams end equal to the batch reports."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tagpulse.operators.events import hit_multiplicity
from tagpulse.plans import merge as M
from tagpulse.plans import reports as R
from tagpulse.plans.common import vocabulary_hits
from tagpulse.sources.dictionaries import keyword_vocabulary, load_city_dictionary, load_tag_dictionary
from tagpulse.sources.tables import load_inputs
from tagpulse.streaming import log_keywords as LK
from tagpulse.streaming import pages as SP
from tests import golden as G
from tests.rows import assert_same_rows, spark_rows


def _drain(queries):
    for q in queries:
        q.awaitTermination()
        assert q.exception() is None


def test_merge_by_arrival_day_equals_report_and_is_idempotent(spark, data_dir, scratch):
    raw = load_inputs(spark, f"{data_dir}/sf0.001")
    table = f"{scratch}/table"
    got = spark_rows(M.merge_by_arrival_day(spark, raw.log_lines, raw.tag_lines, raw.city_lines, table))
    want = spark_rows(R.daily_city_keywords(raw.log_lines, raw.tag_lines, raw.city_lines))
    assert sorted(got) == sorted(want)
    tags = load_tag_dictionary(raw.tag_lines)
    cities = load_city_dictionary(raw.city_lines)
    M.merge_log_batch(spark, raw.log_lines, tags, cities, table)
    assert sorted(spark_rows(M.stored_keywords(spark, table))) == sorted(want)


def test_keyword_stream_survives_restarts(spark, data_dir, scratch):
    raw = load_inputs(spark, f"{data_dir}/sf0.001")
    tags = load_tag_dictionary(raw.tag_lines).checkpoint()
    cities = load_city_dictionary(raw.city_lines).checkpoint()
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    late = F.col("arrived_at") >= F.lit("2025-03-10").cast("timestamp")
    for wave in (~late, late, F.lit(False)):
        raw.log_lines.where(wave).repartition(3).write.mode("append").parquet(landing)
        _drain(LK.start_daily_city_keywords(spark, landing, tags, cities, out, ckpt, 1))
    got = spark_rows(LK.stored_daily_city_keywords(spark, out))
    want = spark_rows(R.daily_city_keywords(raw.log_lines, raw.tag_lines, raw.city_lines))
    assert sorted(got) == sorted(want)


def test_summary_and_attendee_streams_count_page_copies_once(spark, data_dir, scratch):
    raw = load_inputs(spark, f"{data_dir}/sf0.001")
    vocab = keyword_vocabulary(raw.tag_lines).checkpoint()
    weights = hit_multiplicity(vocabulary_hits(raw.search_pages, raw.tag_lines)).withColumnRenamed("hits", "weight")
    weights = weights.checkpoint()
    for table, start, state, want in (
        (raw.search_pages, lambda l, o, c: SP.start_event_summary(spark, l, vocab, o, c, 1),
         SP.event_summary_state, R.event_summary(raw.search_pages, raw.tag_lines)),
        (raw.attendee_pages, lambda l, o, c: SP.start_attendee_counts(spark, l, weights, o, c, 1),
         SP.attendee_counts_state,
         R.attendee_ranking(raw.search_pages, raw.attendee_pages, raw.tag_lines)),
    ):
        root = f"{scratch}/{id(table)}"
        landing = f"{root}/landing"
        # The same pages land twice, as a re-delivered batch would; the
        # partials are compacted after the first run.
        for wave in range(2):
            table.repartition(2).write.mode("append").parquet(landing)
            _drain([start(landing, f"{root}/out", f"{root}/ckpt")])
            if wave == 0:
                SP.compact_event_summary(spark, f"{root}/out")
                SP.compact_attendee_counts(spark, f"{root}/out")
        assert sorted(spark_rows(state(spark, f"{root}/out"))) == sorted(spark_rows(want))


def test_keyword_stream_reads_landed_text_files(spark, data_dir, scratch):
    import os

    raw = load_inputs(spark, f"{data_dir}/sf0.001")
    tags = load_tag_dictionary(raw.tag_lines).checkpoint()
    cities = load_city_dictionary(raw.city_lines).checkpoint()
    landing, out, ckpt = f"{scratch}/raw", f"{scratch}/out", f"{scratch}/ckpt"
    by_file: dict[str, list[str]] = {}
    for r in raw.log_lines.orderBy("file_name", "line_no").collect():
        by_file.setdefault(r.file_name, []).append(r.line)
    names = sorted(by_file)
    for wave in (names[: len(names) // 2], names[len(names) // 2:]):
        for name in wave:
            path = os.path.join(landing, name)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "w", encoding="utf-8", newline="\n") as f:
                f.write("\n".join(by_file[name]) + "\n")
        _drain(LK.start_daily_city_keywords(spark, landing, tags, cities, out, ckpt, 3, source_format="text"))
    got = spark_rows(LK.stored_daily_city_keywords(spark, out))
    want = spark_rows(R.daily_city_keywords(raw.log_lines, raw.tag_lines, raw.city_lines))
    assert sorted(got) == sorted(want)


def test_replayed_batch_is_counted_once(spark, scratch):
    from tagpulse.streaming.common import append_partials, read_partials

    batch = spark.createDataFrame([("20250310", "jazz", 3), ("20250310", "rock", 1)], "day string, keyword string, lines bigint")
    sink = append_partials({"counts": lambda df: df}, scratch)
    sink(batch, 0)
    sink(batch, 0)
    sink(batch.where("keyword = 'jazz'"), 1)
    got = read_partials(spark, scratch, "counts", "day string, keyword string, lines bigint")
    totals = {r.keyword: r.total for r in got.groupBy("keyword").agg({"lines": "sum"}).withColumnRenamed("sum(lines)", "total").collect()}
    assert totals == {"jazz": 6, "rock": 1}


def test_merge_after_a_write_that_left_no_file(spark, scratch):
    for name in ("triples", "files", "quarantine"):
        os.makedirs(f"{scratch}/table/{name}/_temporary")
    assert M.stored_keywords(spark, f"{scratch}/table").count() == 0


def test_merge_reads_one_arrival_day(spark, data_dir, scratch, monkeypatch):
    raw = load_inputs(spark, f"{data_dir}/sf0.001")
    plans = []
    monkeypatch.setattr(M, "merge_log_batch", lambda s, batch, *rest: plans.append(batch._jdf.queryExecution().toString()))
    M.merge_by_arrival_day(spark, raw.log_lines, raw.tag_lines, raw.city_lines, f"{scratch}/table")
    assert plans and all("GreaterThanOrEqual(arrived_at" in p and "LessThan(arrived_at" in p for p in plans)


def test_merge_reads_each_line_once_and_keeps_odd_rows(spark, scratch):
    inputs = G.golden_inputs(spark)
    tags, cities = load_tag_dictionary(inputs.tag_lines), load_city_dictionary(inputs.city_lines)
    good, bad = G.log_line("20130606000104000", "1", "t1"), "made-up line with one field"
    rows = [("a", 0, G.ARRIVED, good), ("a", 0, G.ARRIVED, good), ("a", 1, G.ARRIVED, bad), ("a", 1, G.ARRIVED, bad),
            ("b", 0, G.ARRIVED, None), (None, None, G.ARRIVED, bad)]
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    batch = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), inputs.log_lines.schema)
    M.merge_log_batch(spark, batch, tags, cities, f"{scratch}/table")
    assert read.value == len(rows)
    want = spark_rows(R.daily_city_keywords(batch, inputs.tag_lines, inputs.city_lines))
    assert want and sorted(spark_rows(M.stored_keywords(spark, f"{scratch}/table"))) == sorted(want)
    stored = spark.read.parquet(f"{scratch}/table/quarantine").drop("merge")
    assert_same_rows(spark_rows(stored), [
        ("a", 1, "too_few_fields", bad), ("a", 1, "too_few_fields", bad), ("b", 0, "bad_city_id", None),
        (None, None, "too_few_fields", bad),
    ])
    assert_same_rows(spark_rows(spark.read.parquet(f"{scratch}/table/files").drop("merge")), [("a",), ("b",), (None,)])


def test_compaction_folds_only_when_batches_are_new(spark, scratch, monkeypatch):
    from tagpulse.streaming import common

    schema = "day string, keyword string, lines bigint"
    batch = spark.createDataFrame([("20250310", "jazz", 3), (None, None, 1)], schema)
    sink = common.append_partials({"counts": lambda df: df}, scratch)
    state = lambda: sorted(spark_rows(LK.day_keyword_counts(spark, scratch)), key=str)
    compact = lambda: common.compact_partials(spark, scratch, "counts", schema, ["day", "keyword"], ["lines"])
    assert compact() is None
    for batch_id, want in ((0, 1), (1, 2)):
        sink(batch, batch_id)
        sink(batch, batch_id)
        assert compact() == batch_id
        assert state() == [("20250310", "jazz", 3 * want), (None, None, want)]

    def no_fold(*_):
        raise AssertionError("nothing new to fold")

    monkeypatch.setattr(common, "read_partials", no_fold)
    assert compact() == 1


def test_keyword_stream_reads_each_line_once_and_keeps_odd_rows(spark, scratch):
    inputs = G.golden_inputs(spark)
    tags, cities = load_tag_dictionary(inputs.tag_lines).checkpoint(), load_city_dictionary(inputs.city_lines).checkpoint()
    good, bad = G.log_line("20130606000104000", "1", "t1"), "made-up line with one field"
    rows = [("a", 0, G.ARRIVED, good), ("a", 0, G.ARRIVED, good), ("a", 1, G.ARRIVED, bad), ("a", 1, G.ARRIVED, bad),
            ("b", 0, G.ARRIVED, None), (None, None, None, good)]
    batch = spark.createDataFrame(rows, inputs.log_lines.schema)
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    read = 0
    for _ in range(2):
        batch.write.mode("append").parquet(landing)
        queries = LK.start_daily_city_keywords(spark, landing, tags, cities, out, f"{scratch}/ckpt")
        _drain(queries)
        read += sum(p["numInputRows"] for q in queries for p in q.recentProgress)
        LK.compact_daily_city_keywords(spark, out)
    assert read == 2 * len(rows)
    want = spark_rows(R.daily_city_keywords(batch, inputs.tag_lines, inputs.city_lines))
    assert want and sorted(spark_rows(LK.stored_daily_city_keywords(spark, out))) == sorted(want)
    stored = spark.read.parquet(f"{out}/batches/quarantine").drop("batch_id")
    assert_same_rows(spark_rows(stored), 2 * [
        ("a", 1, "too_few_fields", bad), ("a", 1, "too_few_fields", bad), ("b", 0, "bad_city_id", None),
    ])


def test_merge_compares_only_the_days_of_the_batch(spark, scratch, monkeypatch):
    inputs = G.golden_inputs(spark)
    tags, cities = load_tag_dictionary(inputs.tag_lines), load_city_dictionary(inputs.city_lines)
    ranges, between = [], M._keywords_between
    monkeypatch.setattr(M, "_keywords_between", lambda *args: ranges.append(args[2:]) or between(*args))
    # The third batch is late and repeats a day of the first; the last one has no usable line.
    for n, starts in enumerate((["20130606"], ["20130609", "20130610"], ["20130607", "20130606"], ["2013"])):
        rows = [(f"file-{n}", i, G.ARRIVED, G.log_line(start, "1", "t2")) for i, start in enumerate(starts)]
        M.merge_log_batch(spark, spark.createDataFrame(rows, inputs.log_lines.schema), tags, cities, f"{scratch}/table")
    assert ranges == [("20130606", "20130606"), ("20130609", "20130610"), ("20130606", "20130607"), (None, None)]
    want = [("minsk", day, word) for day in ("20130606", "20130607", "20130609", "20130610") for word in ("bike", "car")]
    assert sorted(spark_rows(M.stored_keywords(spark, f"{scratch}/table"))) == want
    plan = between(spark, f"{scratch}/table", *ranges[2])._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(day,20130606), LessThanOrEqual(day,20130607)" in plan
