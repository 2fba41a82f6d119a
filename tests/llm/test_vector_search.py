"""Top-k search against scores of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tablewright.llm import vector_search as V
from tablewright.session import read_table


def by_brute_force(rows, k: int, asks=lambda key: key % 20 == 0) -> set[tuple]:
    good = [(key, np.floor(np.array(v, float) * 64).astype(int)) for key, v in rows
            if v is not None and None not in v and np.isfinite(np.array(v, float)).all()]
    width = max((len(v) for _, v in good), default=0)
    ids = np.array([key for key, _ in good], int)
    table = np.array([np.pad(v, (0, width - len(v))) for _, v in good], int).reshape(len(good), width)
    out = set()
    for key, own in zip(ids, table):
        if asks(key):
            scores = table @ own
            order = [x for x in np.lexsort((ids, -scores)) if ids[x] != key][:k]
            out |= {(int(key), r + 1, int(ids[x]), int(scores[x])) for r, x in enumerate(order)}
    return out


def found(df) -> set[tuple]:
    rows = df.collect()
    assert len(set(rows)) == len(rows)
    return {(r.query_id, r.rank, r.vec_id, r.score) for r in rows}


def test_whole_tables(spark, tables_mid, tables_odd):
    for tables in (tables_mid, tables_odd):
        rows = [(r.vec_id, r.embedding) for r in read_table(spark, tables, "embeddings").collect()]
        assert found(V.search_embeddings(spark, tables)) == by_brute_force(rows, 20)


@pytest.mark.parametrize("per_block", [7, 4096])
def test_odd_vectors(spark, per_block):
    rng = random.Random(4)
    rows = [(k, [rng.choice([0.0, 0.02, -0.3, 0.9]) for _ in range(6)]) for k in range(80)]
    rows += [(100, None), (120, []), (140, [1.0, None]), (160, [float("nan")] * 6), (180, [float("inf")]), (200, [0.5]), (220, [-0.0] * 9), (240, [3e4] * 6)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumnsRenamed({})
    got = V.top_k(df, df.where("vec_id % 20 = 0"), 5, per_block=per_block, queries_per_block=3)
    assert found(got) == by_brute_force(rows, 5)


def test_fewer_vectors_than_asked_for_and_none(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [2.0])], "vec_id long, embedding array<float>")
    assert found(V.top_k(df, df.where("vec_id = 0"), 20)) == {(0, 1, 1, 8192), (0, 2, 2, 8192)}
    assert V.top_k(df.where("vec_id < 0"), df, 20).collect() == []
    assert V.top_k(df, df.where("vec_id < 0"), 20).collect() == []


def test_search_stops_before_the_last_segment():
    """Vectors with one large component each are settled by the first segment."""
    rng = np.random.default_rng(1)
    vectors = rng.integers(-1, 2, (400, 8)).astype(np.int64)
    vectors[np.arange(400), rng.integers(0, 8, 400)] = rng.integers(3000, 9000, 400)
    segments, slots, columns = V.impact_order(vectors)
    broken = columns.copy()
    broken[segments[1]:] = 0  # what lies beyond the first segment is only used for its bound
    ids = np.arange(400)
    same = [V.best_in_block(ids, vectors, (segments, slots, c), ids[:9], vectors[:9], 3) for c in (columns, broken)]
    assert all((a == b).all() for a, b in zip(*same))


def test_large_components_are_exact(spark):
    rows = [(k, [3e5 + k, -4e5, 2.0 ** -6 * k]) for k in range(60)] + [(100, [1e15, 3.0, 1.0]), (101, [1e300, 0.0, 0.0]), (103, [-1e300, 0.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    small = [r for r in rows if r[0] < 100]
    assert found(V.top_k(df.where("vec_id < 100"), df.where("vec_id = 20 or vec_id = 40"), 5, per_block=20)) == by_brute_force(small, 5, lambda key: key in (20, 40))
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in V.top_k(df, df.where("vec_id in (0, 100)"), 70).collect()}
    assert got[0, 1] == (100, V.LARGEST) and got[0, 2] == (101, V.LARGEST) and got[0, 62] == (103, -V.LARGEST)
    assert got[100, 1] == (0, V.LARGEST)


def test_floor_ends_the_search_of_a_block():
    """A block whose vectors cannot reach what was found elsewhere gives nothing, after its first segment."""
    rng = np.random.default_rng(2)
    vectors = rng.integers(-40, 40, (300, 8))
    segments, slots, columns = V.impact_order(vectors)
    columns = np.where(np.arange(len(columns)) < segments[1], columns, 99)  # any later segment would fail
    query, _, _ = V.best_in_block(np.arange(300), vectors, (segments, slots, columns), np.array([-1]), vectors[:1], 3, np.array([10**6]))
    assert not len(query)
