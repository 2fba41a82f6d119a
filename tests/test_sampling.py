"""Samples and splits take the smallest draws, ties and repeated keys included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablewright.functions.columns import keyed_uniform
from tablewright.operators import sampling as S


@pytest.mark.parametrize("bits", [32, 4])
def test_exact_split_takes_the_smallest_draws(spark, monkeypatch, bits):
    """With draws of four bits, many rows share the draw at which the quota ends."""
    if bits == 4:
        monkeypatch.setattr(S, "DRAW_BITS", bits)
        monkeypatch.setattr(S, "keyed_uniform", lambda seed, purpose, key: F.floor(keyed_uniform(seed, purpose, key) * 16) / 16)
    df = spark.range(1000).repartition(4)
    key = F.col("id")
    draws = df.select("id", S.keyed_uniform(42, "split", key).alias("u")).orderBy("u", "id").collect()
    for share in (0.0, 0.0005, 0.2, 0.333, 1.0):
        split = S.exact_split(df, share, key)
        want = -int(-(1000 * share - 1e-9) // 1)
        assert {r.id for r in split.where("split = 'test'").collect()} == {r.id for r in draws[:want]}
    assert S.exact_split(df.limit(0), 0.2, key).collect() == []


def test_splits_judge_rows_in_place(spark):
    df = spark.range(500).withColumn("y", F.col("id") % 3)
    for split in (S.exact_split(df, 0.2, F.col("id")), S.stratified_split(df, "y", 0.2, F.col("id"))):
        plan = split._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "Sort" not in plan
        assert split.where("split = 'test'").count() == 100


@pytest.mark.parametrize("drawn", [16, 1])
def test_samples_of_repeated_keys_match_numbering_all_rows(spark, monkeypatch, drawn):
    monkeypatch.setattr(S, "COPIES_DRAWN", drawn)
    df = spark.range(3000).selectExpr("if(id < 30, 7, id % 2000) as k", "id as v").repartition(5)
    df = df.where("k != 7 or v < 12")
    keyed = df.withColumn("_key", S.copy_key(df, "k"))
    want = {(r.k, r.v) for r in keyed.where(keyed_uniform(3, "sample", F.col("_key")) < 0.1).collect()}
    assert {(r.k, r.v) for r in S.sample_fraction(df, 0.1, "k", 3).collect()} == want
    first = {(r.k, r.v) for r in keyed.withColumn("u", keyed_uniform(1, "sample_n", F.col("_key"))).orderBy("u", "_key").limit(200).collect()}
    assert {(r.k, r.v) for r in S.sample_n(df, 200, "k").collect()} == first
