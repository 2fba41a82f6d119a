"""Property tests: distributed ranks and quantiles equal NumPy on random inputs,
whatever the partitioning."""

from __future__ import annotations

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright.operators import ranking
from tablewright.operators.ranking import exact_quantiles_from_counts, global_rank, running_total

rows = st.lists(st.tuples(st.integers(0, 2), st.one_of(st.none(), st.integers(-5, 5))), min_size=1, max_size=60)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, parts=st.integers(1, 6))
def test_quantiles_equal_numpy(spark, data, parts):
    df = spark.createDataFrame(data, "g int, v int").repartition(parts)
    counts = df.where(F.col("v").isNotNull()).groupBy("g", "v").agg(F.count(F.lit(1)).alias("c"))
    probs = [0.0, 0.3, 0.5, 0.99, 1.0]
    by_group: dict[int, list] = {}
    for r in running_total(counts, ["v"], "c", ["g"], "cum").collect():
        by_group.setdefault(r.g, []).append((r.v, r.c, r.cum))
    for items in by_group.values():
        items.sort()
        assert [cum for _, _, cum in items] == list(np.cumsum([c for _, c, _ in items]))
    got = exact_quantiles_from_counts(counts, "v", "c", probs, ["g"]).collect()
    want = {}
    for g in {g for g, v in data if v is not None}:
        vals = np.array([v for gg, v in data if gg == g and v is not None], dtype=float)
        for p in probs:
            want[(g, p)] = float(np.quantile(vals, p))
    have = {(r.g, r.prob): r.quantile for r in got}
    assert set(have) == set(want)
    for k, v in want.items():
        assert abs(have[k] - v) <= 1e-9 * max(1.0, abs(v)), (k, have[k], v)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.integers(-3, 3), min_size=1, max_size=80), parts=st.integers(1, 5))
def test_global_rank_is_a_sorted_permutation(spark, values, parts):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v int").repartition(parts)
    ranked = global_rank(df, ["v", "id"]).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, len(values) + 1))
    in_rank_order = [r.v for r in sorted(ranked, key=lambda r: r["rank"])]
    assert in_rank_order == sorted(values)


def test_many_groups_are_not_gathered(spark, monkeypatch):
    monkeypatch.setattr(ranking, "BROADCAST_GROUPS", 5)
    rows = spark.range(40).select((F.col("id") % 20).alias("g"), "id")
    joined = ranking.with_group_values(rows, rows.groupBy("g").agg(F.max("id").alias("last")), ["g"])
    assert {(r.id, r.last) for r in joined.collect()} == {(i, i % 20 + 20) for i in range(40)}
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
