"""Codes of string columns that are mostly NULL, with a dictionary that is not broadcast."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewright.operators import models as M
from tablewright.plans.census import label_encode_frame


@pytest.fixture
def no_broadcast(spark):
    kept = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    for k, v in zip(kept, ("-1", "false")):
        spark.conf.set(k, v)
    yield
    for k, v in kept.items():
        spark.conf.set(k, v)


def test_mostly_null_and_common_values(spark, no_broadcast):
    n = 40_000
    sparse = F.when(F.col("id") % 10 == 0, F.concat(F.lit("v"), F.col("id") % 3000))
    df = spark.range(n).select("id", sparse.alias("s"), F.when(F.col("id") % 4 > 0, "common").otherwise(F.col("id").cast("string")).alias("t")).repartition(8)
    rows = {r.id: r for r in df.collect()}

    coded = label_encode_frame(df, ["s", "t"])
    places = {c: {v: k for k, v in enumerate(sorted({r[c] for r in rows.values() if r[c] is not None}))} for c in "st"}
    got = coded.withColumn("task", F.spark_partition_id()).collect()
    assert len(got) == n
    assert all(r.s_encoded == places["s"].get(r.s) and r.t_encoded == places["t"][r.t] for r in got)
    assert max(Counter(r.task for r in got).values()) < n / 4

    counts = {c: Counter(r[c] for r in rows.values() if r[c] is not None) for c in "st"}
    index = {c: {v: k for k, v in enumerate(sorted(counts[c], key=lambda v: (-counts[c][v], v)))} for c in "st"}
    model = M.FrequencyEncoder(inputCols=["s", "t"], outputCols=["si", "ti"]).fit(df)
    unseen = df.union(spark.createDataFrame([(-1, "new", None)], "id long, s string, t string"))
    got = model.transform(unseen).withColumn("task", F.spark_partition_id()).collect()
    assert len(got) == n + 1
    assert all(r.si == index["s"].get(r.s, 0) and r.ti == index["t"].get(r.t, 0) for r in got)
    assert max(Counter(r.task for r in got).values()) < n / 4
