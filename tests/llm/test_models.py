"""The trained models on held-out made-up texts, and every model on odd ones."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tagpulse.llm.language import fit_language, predict_language
from tagpulse.llm.quality import fit_quality, keep_good, quality_scores
from tagpulse.llm.toxicity import fit_toxicity, sample_labels, toxicity_scores

#: Invented insults: training texts hold the first four, new texts the others.
INSULTS = ("vrozzpak", "vrozzpaks", "vrozzpakky", "zvrozzpak", "vrozzpakk", "vrozzpaky")
ODD = [(9001, None), (9002, ""), (9003, " \n "), (9004, "12 34 !!"), (None, "ba"), (9005, "x" * 300_000), (9001, None)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id bigint, text string").withColumn("score", F.lit("own"))


def test_toxicity_finds_new_spellings(spark, prose, odd):
    rng = random.Random(4)

    def text(k, toxic, insults):
        words = prose(k, 70).split()
        for at in (10, 40) if toxic else ():
            words.insert(at, rng.choice(insults))
        return " ".join(words)

    train = spark.createDataFrame([(text(k, k % 3 == 0, INSULTS[:4]), int(k % 3 == 0)) for k in range(450)], "text string, toxic int")
    model = fit_toxicity(train)
    new = spark.createDataFrame([(k, text(k, k % 2 == 0, INSULTS[4:])) for k in range(1000, 1200)], "doc_id bigint, text string")
    rows = toxicity_scores(new, model).collect()
    assert sum(r.predicted == (r.doc_id % 2 == 0) for r in rows) >= 190
    assert all(0 <= r.score <= 1 for r in rows)
    scores = toxicity_scores(odd, model).collect()
    assert len(scores) == len(ODD) and all(r.score == 0 for r in scores if r.doc_id in (9001, 9002, 9003))
    assert toxicity_scores(odd, fit_toxicity(train.limit(0))).where("score > 0.5").count() == 0


def test_toxicity_survives_wrong_labels(spark, prose):
    rng = random.Random(6)

    def text(k, toxic):
        words = prose(k, 70).split()
        if toxic:
            words.insert(rng.randrange(70), rng.choice(INSULTS[:4]))
        return " ".join(words)

    # every tenth toxic text is labelled harmless
    rows = [(text(k, k % 3 == 0), int(k % 3 == 0 and k % 30 != 0)) for k in range(900)]
    model = fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    new = spark.createDataFrame([(k, text(k, k % 2 == 0)) for k in range(1000, 1200)], "doc_id bigint, text string")
    found = {r.doc_id for r in toxicity_scores(new, model).where("predicted = 1").collect()}
    assert sum(k % 2 == 0 for k in found) >= 90 and sum(k % 2 for k in found) <= 5


def test_a_language_made_of_copies_is_learned(spark, prose):
    rows = [("onu vaki " * 20, "aa")] * 3000 + [(prose(k), "bb") for k in range(700)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    for most in (3, 400):
        assert fit_language(docs, max_docs=most, epochs=1).languages == ["aa", "bb"]


def test_language_of_plain_and_mixed_texts(spark, odd):
    stems = {"aa": ("ush", "oth", "ing"), "bb": ("eaux", "ette", "ion"), "cc": ("chen", "ung", "keit")}
    rng = random.Random(2)

    def text(lang, words=40):
        return " ".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") + rng.choice(stems[lang]) for _ in range(words))

    train = [(text(lang), lang) for lang in stems for _ in range(60)] + [(None, "aa"), (text("aa"), None), ("12", "bb")]
    model = fit_language(spark.createDataFrame(train, "text string, lang string"))
    new = [(k, text(sorted(stems)[k % 3])) for k in range(90)] + [(100, text("aa", 10) + " " + text("bb", 40))]
    rows = {r.doc_id: r for r in predict_language(spark.createDataFrame(new, "doc_id bigint, text string"), model).collect()}
    assert sum(rows[k].lang_pred == sorted(stems)[k % 3] for k in range(90)) >= 88
    assert rows[100].lang_pred == "bb" and 0.6 < rows[100].score < 0.95
    got = predict_language(odd, model).collect()
    assert len(got) == len(ODD) and all((r.lang_pred, r.score) == ("und", 0) for r in got if r.doc_id in (9001, 9002, 9003, 9004))
    assert predict_language(odd.limit(0), model).count() == 0


def test_quality_is_learned_without_labels(spark, prose, odd):
    def text(k):
        good = prose(k, 80)
        return (good.capitalize(), good.upper().replace(" ", "!! "), good.replace(" ", "### "), " ".join([good.split()[0]] * 80))[max(0, k % 12 - 8)]

    docs = spark.createDataFrame([(k, text(k), "own") for k in range(600)], "doc_id bigint, text string, good string")
    model = fit_quality(docs)
    rows = quality_scores(docs, model).collect()
    assert sum(r.good == (k % 12 < 9) for r in rows for k in (r.doc_id,)) >= 590
    kept = keep_good(docs, model)
    assert kept.columns == docs.columns and kept.count() == sum(r.good for r in rows)
    assert all(r.score == 0 for r in quality_scores(odd, model).collect() if r.doc_id in (9001, 9002, 9003))
    assert keep_good(odd.limit(0), fit_quality(odd.limit(0))).count() == 0


def test_quality_keeps_clean_texts_without_blanks(spark, prose):
    rng = random.Random(8)
    scripts = ([chr(c) for c in range(0x4E00, 0x5200)], [chr(c) for c in range(0x3041, 0x3097)], [chr(c) for c in range(0x0E01, 0x0E2F)])

    def clean(k):  # made-up sentences of random characters
        letters = scripts[k % 3]
        lines = ["".join(rng.choice(letters) for _ in range(rng.randrange(8, 30))) for _ in range(20)]
        return ("。 " if k % 3 < 2 else " ").join(lines)

    latin = [(k, prose(k, 80) if k % 9 else prose(k, 80).replace(" ", "### ")) for k in range(600)]
    docs = spark.createDataFrame(latin + [(1000 + k, clean(k)) for k in range(150)], "doc_id bigint, text string")
    kept = {r.doc_id for r in keep_good(docs, fit_quality(docs)).collect()}
    assert sum(k >= 1000 for k in kept) >= 147
    assert sum(k < 1000 and k % 9 == 0 for k in kept) <= 1


def test_small_shares_of_large_tables_give_rows(spark):
    rows = spark.range(16_000_000)
    labels = sample_labels(rows.select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("toxic")), max_docs=7)
    assert {r.toxic for r in labels.collect()} == {0, 1}
    texts = rows.select(F.concat(F.lit("ba"), "id").alias("text"), F.when(F.col("id") % 2 == 0, "aa").otherwise("bb").alias("lang"))
    assert fit_language(texts, max_docs=7, epochs=1).languages == ["aa", "bb"]
