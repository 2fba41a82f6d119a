"""Sums around a time and up to a date, and repeated records, on small tables made for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tablewright.operators.clean import repeated_records
from tablewright.operators.timeline import sum_nearby, sums_ahead
from tablewright.plans.flights import scheduled_minute


@pytest.mark.parametrize("reach", [0, 1, 7])
def test_sums_nearby_match_all_pairs(spark, reach):
    rng = random.Random(reach)
    # Half of all rows belong to one group; places lie on both sides of zero and of cell borders.
    rows = [(rng.choice(["hot", "hot", "a", None]), rng.randrange(-900, 900), rng.randrange(5)) for _ in range(1500)]
    df = spark.createDataFrame(rows, "g string, at int, n int").repartition(5)
    got = sorted((str(r.g), r["at"], r.n, r.nearby) for r in sum_nearby(df, "at", "n", reach, ["g"]).collect())
    assert got == sorted((str(g), at, n, sum(m for h, x, m in rows if h == g and abs(x - at) <= reach)) for g, at, n in rows)


def test_minutes_across_midnight_and_impossible_times(spark):
    rows = [(2022, 1, 1, 2400), (2022, 1, 2, 0), (2022, 1, 1, 2359), (2022, 2, 30, 100), (2022, 1, 1, 1261), (2022, 1, 1, 2401), (2022, 13, 1, 0),
            (2022, 1, 1, -5), (2022, 1, 1, None)]
    df = spark.createDataFrame(rows, "y int, m int, d int, t int")
    got = [r[0] for r in df.select(scheduled_minute(*map(F.col, "ymdt"))).collect()]
    assert got[0] == got[1] == got[2] + 1 and got[3:] == [None] * 6


def test_repeated_records_tell_null_nan_and_zeros_apart(spark):
    nan = float("nan")
    rows = [(1, None, 0.0, "a"), (2, None, -0.0, "a"), (3, nan, 0.0, "a"), (4, nan, 0.0, "a"), (5, None, None, None), (6, None, None, None),
            (7, 1.0, None, "null"), (8, 1.0, None, None), (9, None, 0.0, "a"), (10, nan, None, None), (11, nan, None, None)]
    rows += [(k, 5.0, 5.0, "hot") for k in range(100, 400)]
    df = spark.createDataFrame(rows, "id long, `x(y` double, z double, s string").repartition(4)
    got = {tuple(r) for r in repeated_records(df, "id").collect()}
    assert got == {(2, 1, 2), (9, 1, 3), (4, 3, 2), (11, 10, 2)} | {(k, 100, k - 99) for k in range(101, 400)}
    assert repeated_records(df.limit(0), "id").collect() == []


@pytest.mark.parametrize("first,last", [(0, 0), (1, 6), (-3, 20), (30, 180)])
def test_sums_ahead_match_all_pairs(spark, first, last):
    rng = random.Random(last)

    def some(n: int) -> list[tuple]:
        return [(rng.choice(["hot", "hot", "a", None]), rng.randrange(-150, 400), rng.choice([None, *map(float, range(9))]), k) for k in range(n)]

    points, asks = some(300), some(200)
    got = sums_ahead(spark.createDataFrame(points, "g string, at int, place double, n int").repartition(3),
                     spark.createDataFrame(asks, "g string, at int, place double, id int"), ["g"], first, last, ["n"], "n")
    added = {r.id: (r.n, r.below) for r in got.groupBy("id").agg(F.sum("n").alias("n"), F.sum("below_n").alias("below")).collect()}
    assert set(added) == {a[3] for a in asks}
    for g, at, place, k in asks:
        near = [p for p in points if p[0] == g and first <= p[1] - at <= last]
        assert added[k][0] == sum(p[3] for p in near)
        if place is not None:
            assert added[k][1] == sum(p[3] for p in near if p[2] is not None and p[2] < place)


def test_sums_ahead_leave_out_points_like_the_ask(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["hot", "a"]), rng.choice("xyz"), rng.randrange(-300, 300), rng.choice([None, 1.0, 2.0, 3.0]), k) for k in range(400)]
    df = spark.createDataFrame(rows, "g string, other string, at int, place double, n int")
    got = {r.n: (r.total, r.below_total) for r in sums_ahead(df.withColumn("total", F.col("n")), df, ["g"], 5, 40, ["total"], "total", unlike="other").collect()}
    assert len(got) == len(rows)
    for g, other, at, place, n in rows:
        near = [p for p in rows if p[0] == g and p[1] != other and 5 <= p[2] - at <= 40]
        assert got[n] == (sum(p[4] for p in near), sum(p[4] for p in near if place and p[3] and p[3] < place))


def test_sums_ahead_send_each_ask_once(spark):
    # At one time and place, as at a busy airport: an ask must not be copied for each part of the time that it covers.
    df = spark.range(500).select(F.lit("g").alias("g"), F.lit(7).alias("at"), F.lit(1.0).alias("place"), F.lit(1).alias("n"))
    assert sums_ahead(df, df.drop("n"), ["g"], 0, 150, ["n"], "n").agg(F.count("*"), F.min("n"), F.max("n")).first() == (500, 500, 500)
