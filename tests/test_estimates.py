"""Predictions by month and estimates from imputed data."""

from __future__ import annotations

import numpy as np
import pytest

from oracle import duckdb_frame
from tablewright.operators import models as M
from tablewright.plans import clinical, flights

TRAINING_LEGS_SQL = """
WITH legs AS (SELECT DISTINCT ON (leg_id) *, make_date(Year, Month, 1) AS start FROM flight_legs
              WHERE Month BETWEEN 1 AND 12 AND NOT isnan(ArrDelay) AND NOT isnan(DepDelay) AND NOT isnan(TaxiOut)),
months AS (SELECT start, count(*) AS test_legs, avg(abs(ArrDelay - DepDelay)) AS baseline_mae FROM legs GROUP BY start)
SELECT year(m.start) AS Year, month(m.start) AS Month, test_legs, baseline_mae,
       (SELECT count(*) FROM legs l WHERE l.start < m.start AND l.received_at < m.start) AS train_legs
FROM months m ORDER BY m.start
"""


@pytest.mark.parametrize("folder", ["tables_mid", "tables_odd"])
def test_arrival_backtest(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = {(r.Year, r.Month): r for r in flights.arrival_backtest(spark, tables).collect()}
    expected = duckdb_frame(tables, TRAINING_LEGS_SQL)
    assert len(got) == len(expected)
    for want in expected.itertuples():
        row = got[want.Year, want.Month]
        assert (row.train_legs, row.test_legs) == (want.train_legs, want.test_legs)
        assert row.baseline_mae == pytest.approx(want.baseline_mae)
        assert (row.mae is None) == (row.train_legs == 0)
        if row.train_legs >= 1000 and row.test_legs >= 500:
            assert row.baseline_mae / 2 < row.mae < row.baseline_mae


def test_fits_so_far_match_a_fit_per_time(spark):
    rng = np.random.default_rng(3)
    rows = [(int(rng.integers(1, 5)), float(x), float(y), float(3 * x - y + 2 + rng.normal())) for x, y in rng.normal(size=(200, 2)) * [1, 500]]
    fits = M.fits_so_far(spark.createDataFrame(rows, "t int, x double, y double, z double"), ["x", "y"], "z", "t", [0, 2, 4])
    assert fits[0] == (0, 0, None)
    for time, n, weights in fits[1:]:
        own = np.array([r[1:] for r in rows if r[0] <= time])
        expected = np.linalg.lstsq(np.column_stack([np.ones(len(own)), own[:, :2]]), own[:, 2], rcond=None)[0]
        assert n == len(own) and weights == pytest.approx(expected, rel=1e-6, abs=1e-8)


def test_log_odds_match_newton_steps(spark):
    rng = np.random.default_rng(5)
    x = np.column_stack([np.ones(400), rng.integers(20, 80, 400), rng.integers(0, 2, 400)])
    y = (rng.random(400) < 1 / (1 + np.exp(-(x @ [-3, 0.05, 0.7])))).astype(float)
    n = rng.integers(1, 4, 400)
    at = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ at))
        spread = np.linalg.inv((x * (n * p * (1 - p))[:, None]).T @ x)
        at = at + spread @ (x.T @ (n * (y - p)))
    rows = spark.createDataFrame([(float(a[1]), float(a[2]), float(b), float(c)) for a, b, c in zip(x, y, n)], "age double, smoke double, target double, n double")
    got = M.log_odds(rows, ["age", "smoke"], "target", "n")
    assert [g[0] for g in got] == pytest.approx(at, rel=1e-6)
    assert [g[1] for g in got] == pytest.approx(np.sqrt(np.diag(spread)), rel=1e-5)


def test_smoking_effect(spark, tables_mid, tables_odd):
    one, other = ({r.term: r for r in clinical.smoking_effect(spark, tables_mid, seed).collect()} for seed in (42, 7))
    assert set(one) == {"intercept", "age", "sex", "smoke"}
    for term, row in one.items():
        assert row.std_error == pytest.approx((row.within_var + 1.05 * row.between_var) ** 0.5)
        assert abs(row.estimate - other[term].estimate) < 0.75 * row.std_error
    assert 0 < one["smoke"].imputed < one["smoke"].n
    odd = clinical.smoking_effect(spark, tables_odd, copies=2).collect()
    assert all(r.std_error > 0 for r in odd)
