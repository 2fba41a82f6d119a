"""Repeated rows are drawn on their own, and missing values and empty tables keep their meaning."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablewright.operators import clean, profile
from tablewright.operators.sampling import copy_key, sample_fraction
from tablewright.plans import clinical, wine
from tablewright.session import read_table


def test_copies_land_on_both_sides(spark):
    rows = spark.range(400).withColumn("sample_id", F.col("id") % 200).drop("id")
    split = wine.split_samples(rows, 0.5, 42)
    sides = split.groupBy("sample_id").agg(F.count_distinct("split").alias("n"))
    assert sides.where("n = 2").count() > 50
    again = wine.split_samples(rows.repartition(7), 0.5, 42)
    assert sorted(split.collect()) == sorted(again.collect())


def test_copies_are_sampled_on_their_own(spark):
    rows = spark.range(400).withColumn("k", F.col("id") % 200).drop("id")
    kept = sample_fraction(rows.withColumn("key", copy_key(rows, "k")), 0.5, F.col("key")).groupBy("k").count()
    assert kept.where("count = 1").count() > 50


def test_every_labelled_exam_is_used(spark, tables_mid):
    labelled = read_table(spark, tables_mid, "heart_exams").where("target is not null").count()
    assert clinical.labelled_exams(spark, tables_mid).count() == labelled


def test_clipping_keeps_nan_and_empty_tables_have_no_share(spark):
    df = spark.createDataFrame([(float("nan"),), (9.0,), (None,)], "x double")
    got = [r.x for r in clean.clip(df, {"x": (0.0, 4.0)}).collect()]
    assert got[0] != got[0] and got[1:] == [4.0, None]
    assert profile.missing_fraction(df.where("x = 0")).first().missing_share is None
