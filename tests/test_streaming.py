"""The streaming jobs survive a stop: arrivals are split into files fed in two runs
with the same checkpoint, and the final tables equal a batch computation."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tablewright.streaming import flights as S


def _arrivals(spark, tables_mid, root):
    """Records in arrival (received_at) order, cut into two deliveries; the second
    also re-sends some records of its own period (re-deliveries)."""
    legs = spark.read.parquet(os.path.join(tables_mid, "flight_legs.parquet"))
    stamps = legs.select(F.unix_micros(F.col("received_at").cast("timestamp")).alias("t"))
    cut = stamps.approxQuantile("t", [0.5], 0.001)[0]
    t = F.unix_micros(F.col("received_at").cast("timestamp"))
    first = legs.where(t <= cut)
    later = legs.where(t > cut)
    second = later.unionByName(later.where(F.col("leg_id") % 10 == 0))
    return legs, first, second


def test_daily_delays_restart(spark, tables_mid):
    root = tempfile.mkdtemp(prefix="stream-")
    src, out, ckpt = (os.path.join(root, x) for x in ("src", "out", "ckpt"))
    legs, first, second = _arrivals(spark, tables_mid, root)
    first.write.parquet(os.path.join(src, "part1"))
    S.start_daily_delays(spark, src + "/*", out, ckpt).awaitTermination()
    second.write.parquet(os.path.join(src, "part2"))
    S.start_daily_delays(spark, src + "/*", out, ckpt).awaitTermination()
    got = {(r.flight_date, r.Origin): (r.legs, r.cancelled) for r in S.read_daily_delays(spark, out).collect()}
    batch = S.counted_records(legs).groupBy("flight_date", "Origin").agg(
        F.count(F.lit(1)).alias("legs"), F.sum((F.col("Cancelled") == 1).cast("long")).alias("cancelled"))
    want = {(r.flight_date, r.Origin): (r.legs, r.cancelled) for r in batch.collect()}
    assert got == want


def test_dedupe_sink_restart(spark, tables_mid):
    root = tempfile.mkdtemp(prefix="stream-")
    src, sink, ckpt = (os.path.join(root, x) for x in ("src", "sink", "ckpt"))
    legs, first, second = _arrivals(spark, tables_mid, root)
    first.write.parquet(os.path.join(src, "part1"))
    S.start_dedupe_sink(spark, src + "/*", sink, ckpt).awaitTermination()
    second.write.parquet(os.path.join(src, "part2"))
    S.start_dedupe_sink(spark, src + "/*", sink, ckpt).awaitTermination()
    out = spark.read.parquet(sink)
    assert out.count() == legs.select("leg_id").distinct().count()
    assert out.select("leg_id").distinct().count() == out.count()
