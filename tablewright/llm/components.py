"""Connected components of a link table that never leaves the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.session import reliable_checkpoint


def with_least(links: DataFrame) -> DataFrame:
    """The distinct links ``u, v``, each with the smallest ``v`` of its ``u`` as ``m``; of equal ones a moved one stays."""
    own = Window.partitionBy("u").orderBy("v", F.desc("moved"))
    return links.select("*", F.first("v").over(own).alias("m"), F.lag("v").over(own).alias("before")).where(
        "before is null or before != v")


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in the links ``a, b``: the smallest id of its component.

    Alternates two steps that keep components as they are (Kiveris et al., 2014): every id points its
    larger neighbours, then itself and its smaller neighbours, to the smallest of them.  The
    number of links never grows, and long chains fold in a few steps.  Each step shuffles the links once, and
    each pair of steps is checkpointed, so its cost does not pile up and lost executors cost one pair.  The
    links are done when a pair of steps moves none.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v")
    while True:
        both = edges.select(F.inline(F.array(
            F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v"))))).withColumn("moved", F.lit(False))
        large = with_least(both).where("v > u").select(
            F.col("v").alias("u"), F.least("m", "u").alias("v"), (F.col("m") < F.col("u")).alias("moved"))
        small = with_least(large).select(
            F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"),
            (F.col("moved") | (F.col("v") != F.col("m"))).alias("moved"))
        edges = reliable_checkpoint(small)
        if not edges.where("moved").take(1):
            break
    roots = edges.select(F.col("v").alias("id")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        roots.select("id", F.col("id").alias("component")))
