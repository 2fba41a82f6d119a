"""Weighted rendezvous sharding of records by a stable key.

Every shard draws a number for each key, and the record goes to the shard with the
highest draw.  A new shard only adds one more draw, so records either stay or move to
it; with a shard gone, only its own records move.  All work is column expressions and
one shuffle of narrow rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.session import read_table

#: Records that one task numbers at most, on average.
RECORDS_PER_BIN = 200_000


def draw(key: Column, shard: int, weight: float) -> Column:
    """The shard's draw for a key: ``ln(u) / weight`` for a ``u`` in (0, 1) hashed from both.

    The highest of such draws is each shard's with a chance in proportion to its weight.
    """
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12).cast("double")
    return F.log((bits + F.lit(0.5)) / F.lit(float(1 << 52))) / F.lit(float(weight))


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that ``key`` belongs to among shards of these positive weights.

    Depends on nothing but the key and the weights.  A null key has a shard like any other.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("shard weights must be positive, and at least one is needed")
    draws = [F.struct(draw(key, k, w).alias("draw"), F.lit(k).alias("shard")) for k, w in enumerate(weights)]
    return F.array_max(F.array(*draws))["shard"]


def with_slots(df: DataFrame, shard: str, order: Sequence[str], slot: str = "slot",
               per_bin: int = RECORDS_PER_BIN) -> DataFrame:
    """Numbers the records of each shard from 0 without gaps.

    Each shard is split into hashed bins of about ``per_bin`` records.  Bins are numbered
    on their own and start where the bins before them end, so no task holds a whole shard.
    ``order`` names the columns that tell records apart; records equal in all of them
    share a bin and are numbered in any order.
    """
    shards = max(1, df.select(shard).distinct().count())
    bins = max(1, -(-df.count() // (per_bin * shards)))
    binned = df.withColumn("_bin", F.pmod(F.xxhash64(F.lit("bin"), *order), F.lit(bins)))
    sizes = binned.groupBy(F.col(shard).alias("_s"), F.col("_bin").alias("_b")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_s").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_s", "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(shard, "_bin").orderBy(*order)
    numbered = binned.withColumn("_row", F.row_number().over(within))
    return (numbered.join(starts, (numbered[shard] == starts["_s"]) & (numbered["_bin"] == starts["_b"]))
            .withColumn(slot, (F.col("_start") + F.col("_row") - 1).cast("long"))
            .drop("_s", "_b", "_n", "_bin", "_start", "_row"))


def assign_shards(docs: DataFrame, weights: Sequence[float], key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Each record's shard and its place there, with its size and the checksum of its text.

    ``grown_shard`` is where the record would lie with one more shard of weight 1.  A null
    text has no bytes and counts as an empty one; a table without rows gives no rows; records
    with one key share a shard and have places of their own.  Other columns are ignored.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    placed = docs.select(
        F.col(key).alias("doc_id"),
        (F.octet_length(body) + F.lit(8)).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col(key), weights).cast("int").alias("shard"),
        rendezvous_shard(F.col(key), [*weights, 1.0]).cast("int").alias("grown_shard"))
    return with_slots(placed, "shard", ["doc_id"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents over 24 shards of equal weight."""
    return assign_shards(read_table(spark, tables_dir, "documents"), [1.0] * 24)
