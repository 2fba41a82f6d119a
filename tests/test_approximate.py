"""Approximate jobs stay within their stated error against exact computations."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tablewright.operators.profile import distinct_counts
from tablewright.plans import flights


def test_approx_quantiles_rank_error(spark, tables_mid):
    got = flights.delay_approx_quantiles(spark, tables_mid).toPandas()
    data = flights.flights(spark, tables_mid).where(F.col("DepDelay").isNotNull() & ~F.isnan("DepDelay")).select(
        "Origin", "DepDelay").toPandas()
    for origin, part in data.groupby("Origin"):
        vals = np.sort(part["DepDelay"].to_numpy())
        m = len(vals)
        for _, row in got[got.Origin == origin].iterrows():
            assert row["value"] in set(vals)
            lo = np.searchsorted(vals, row["value"], "left") + 1
            hi = np.searchsorted(vals, row["value"], "right")
            target = row["q"] * m
            assert lo - 0.01 * m - 1 <= target <= hi + 0.01 * m + 1


def test_approx_distinct_within_five_percent(spark, tables_mid):
    approx = {r.column_name: r.approx_distinct for r in flights.approx_distinct_counts(spark, tables_mid).collect()}
    exact = {r.column_name: r.distinct for r in flights.distinct_counts(spark, tables_mid).collect()}
    for name, n in exact.items():
        assert abs(approx[name] - n) <= 0.05 * n + 1e-9, name


def test_noise_perturb_laws(spark, tables_mid):
    from tablewright.plans import wine

    raw = wine.samples(spark, tables_mid).toPandas().sort_values("sample_id", kind="stable")
    noisy = wine.noise_perturb(spark, tables_mid).toPandas().sort_values("sample_id", kind="stable")
    again = wine.noise_perturb(spark, tables_mid).toPandas().sort_values("sample_id", kind="stable")
    for c in wine.FEATURES:
        a = raw.groupby("sample_id")[c].apply(sorted)
        b = noisy.groupby("sample_id")[c].apply(sorted)
        diffs = []
        for sid in a.index:
            for x, y in zip(a[sid], b[sid]):
                if x is None or np.isnan(x):
                    assert y is None or np.isnan(y)
                    continue
                diffs.append(y - x)
        d = np.array(diffs)
        m = len(d)
        assert abs(d.mean()) <= 4 * 1.2 / np.sqrt(m)
        assert abs(d.std(ddof=1) - 1.2) <= 0.05 * 1.2
    assert np.allclose(noisy["Alcohol"].fillna(0).to_numpy(), again["Alcohol"].fillna(0).to_numpy())


def test_exact_distinct_counts_by_type_in_narrow_rows(spark):
    nan = float("nan")
    rows = [(1, 0.0, "a", None), (1, -0.0, "A", None), (2, nan, "a ", None), (None, 1.5, None, None), (2, 1.5, "1", None)]
    counts = distinct_counts(spark.createDataFrame(rows, "i int, `d(x` double, s string, none long"))
    assert {tuple(r) for r in counts.collect()} == {("i", 2), ("d(x", 2), ("s", 4), ("none", 0)}
    # An Expand would copy every row once per column, with room for all columns in each copy.
    assert "Expand" not in counts._jdf.queryExecution().optimizedPlan().toString()
