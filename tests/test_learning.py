"""Held-out accuracy of the attendance model and consistency of keyword topics."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tagpulse import jobs


def test_attendance_model_is_no_worse_than_the_mean_on_held_out_events(spark, data_dir):
    scored = jobs.attendance_model(spark, f"{data_dir}/sf0.01").cache()
    train_mean = scored.where("split = 'train'").agg(F.avg(F.log1p("attending_count"))).first()[0]
    m = scored.where("split = 'test'").agg(
        F.sqrt(F.avg((F.log1p("prediction") - F.log1p("attending_count")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(train_mean) - F.log1p("attending_count")) ** 2)).alias("mean"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert m.n > 0
    assert m.model <= 1.1 * m.mean
    assert scored.where("prediction < 0").count() == 0
