"""Whitening against NumPy's eigenvectors and exact whole-number sums."""

from __future__ import annotations

import numpy as np
import pytest

from tablewright.llm import whitening as W
from tablewright.session import read_table


def by_numpy(rows, k: int):
    """``{position: (deviation, whitened up to sign)}, explained, n``"""
    good = [(p, [int(np.floor(float(c) * 256)) for c in v]) for p, v in rows
            if v is not None and None not in v and np.isfinite(np.array(v, float)).all()]
    width = max(len(v) for _, v in good)
    good = [(p, v + [0] * (width - len(v))) for p, v in good]
    fitted = sorted({tuple(v) for _, v in good})
    n, sums = len(fitted), [sum(c) for c in zip(*fitted)]
    centred = np.array([[n * c - s for c, s in zip(v, sums)] for v in fitted], float) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:k], vectors[:, ::-1][:, :k]
    out = {}
    for p, v in good:
        apart = [n * c - s for c, s in zip(v, sums)]
        out[p] = (sum(a * a for a in apart), np.array(apart, float) / n @ vectors / np.sqrt(values))
    return out, values / (centred**2).sum() * n, n


def check(rows, got, k: int) -> None:
    expected, shares, n = by_numpy(rows, k)
    assert len(got) == k * len(expected) and {(r.vec_id, r.component) for r in got} == {(p, c + 1) for p in expected for c in range(k)}
    by = {(r.vec_id, r.component): r for r in got}
    for c in range(k):
        ours = np.array([by[p, c + 1].whitened for p in expected])
        theirs = np.array([x[c] for _, x in expected.values()])
        assert np.allclose(ours, theirs * np.sign(ours @ theirs), atol=1e-7)
    for r in got:
        assert r.deviation == (expected[r.vec_id][0] if expected[r.vec_id][0] < 2**63 else None)
        assert r.n == n and r.explained == pytest.approx(shares[r.component - 1], rel=1e-9) and r.identity_error < 1e-9


def test_whole_tables(spark, tables_mid, tables_odd):
    for tables in (tables_mid, tables_odd):
        rows = read_table(spark, tables, "embeddings").select("vec_id", "embedding").collect()
        check(rows, W.whiten_embeddings(spark, tables).collect(), 4)


def test_odd_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = [list(map(float, v)) for v in rng.normal(size=(40, 5)) * [5, 3, 1, 0.5, 0.1]]
    vectors += [vectors[0]] * 30 + [None, [1.0, None], [float("nan")] * 5, [float("inf")], [2.0, -0.0], [], [-0.001] * 5]
    rows = list(enumerate(vectors))
    df = spark.createDataFrame([(p, v, 1, "x") for p, v in rows], "vec_id long, embedding array<double>, x int, n string").repartition(3)
    check(rows, W.whiten(df, 3).collect(), 3)
    assert W.whiten(df.where("vec_id < 0")).collect() == []
    assert W.whiten(df.where("vec_id >= 40 and vec_id < 70")).collect() == []
    assert {r.component for r in W.whiten(df.where("vec_id < 3")).collect()} == {1, 2}
    twice = W.whiten(df.union(df), 3).collect()
    assert len(twice) == 2 * len(W.whiten(df, 3).collect())


def test_deviations_beyond_64_bits_are_null(spark):
    rows = [(k, [1e7 * k, 3.0 * k * k]) for k in range(8)] + [(9, [1e30, 0.0])]
    got = {r.vec_id: r for r in W.whiten(spark.createDataFrame(rows[:8], "vec_id long, embedding array<double>"), 2).collect()}
    check(rows[:8], W.whiten(spark.createDataFrame(rows[:8], "vec_id long, embedding array<double>"), 2).collect(), 2)
    assert None in {r.deviation for r in got.values()}
    assert len(W.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 1).collect()) == 9


@pytest.mark.parametrize("values", [[9, 4, 1, 0.5], [5, 5, 5, 1], [1, 1, 1, 1], [3, 3 - 1e-9, 1, 0], [1e-12, 0, 0, 0], [2]])
def test_components_of_known_matrices(values):
    rng = np.random.default_rng(1)
    q, _ = np.linalg.qr(rng.normal(size=(len(values), len(values))))
    for basis in (q, np.eye(len(values))):
        matrix = (basis * np.array(values, float)) @ basis.T
        found, vectors = W.leading_components((matrix + matrix.T) / 2, 3)
        want = [v for v in sorted(values, reverse=True)[:3] if v > 0]
        assert np.allclose(found, want, rtol=1e-12)
        assert np.allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-12)
        assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13 * max(values))


def test_components_of_a_large_matrix():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 150))
    matrix = x.T @ x
    found, vectors = W.leading_components(matrix, 6)
    assert np.allclose(found, np.linalg.eigvalsh(matrix)[::-1][:6], rtol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-11 * found[0])
