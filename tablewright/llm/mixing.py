"""Mixing sources to target weights by entropy balancing.

Every source gets a target number of words.  The documents' rates are those closest, in
relative entropy, to taking each document once, among all rates that meet the source's
target.  They have the form ``exp(multiplier * size)``; Newton's method finds the
multiplier, the one unknown of the convex dual.  Its sums need only how many
documents have which size, so these are counted first.  Each Newton step is then one aggregation
over the counts, for all sources at once.  Rates are then rounded into whole copies, with the rounding
error of one document carried to the next smaller one.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.ranking import global_rank, null_safe_join
from tablewright.session import read_table, reliable_checkpoint

WORD = r"[^\x20\x09-\x0D]+"
#: Documents that are rounded together.
GROUP_DOCUMENTS = 2_000
#: Newton steps at most; about ten are needed.
NEWTON_STEPS = 100
#: A table of sources with at most this many rows may be copied to every executor.
BROADCAST_SOURCES = 10_000


def word_count(text: Column) -> Column:
    """The number of words between white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """Adds ``target`` to a table of ``source, source_size``: shares by weight, none above the cap.

    Sources take the ``weights`` in turn, in the order of their names, null last.  All
    targets together are as large as all sources.  What a source cannot take, because its target
    stops at ``max_repeats`` times its size, is shared out among the others by weight again.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = global_rank(sources, [F.col("source").asc_nulls_last()], name="_rank")
    ranked = reliable_checkpoint(ranked.select(
        "source", "source_size", "n_docs", (F.col("source_size") * F.lit(float(max_repeats))).alias("_most"),
        F.element_at(cycle, (F.pmod(F.col("_rank") - 1, F.lit(len(weights))) + 1).cast("int")).alias("_weight")))
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        capped = F.col("_weight") * F.lit(level) >= F.col("_most")
        n, taken, left = ranked.agg(
            F.count_if(capped), F.sum(F.when(capped, F.col("_most")).otherwise(0.0)),
            F.sum(F.when(capped, 0.0).otherwise(F.col("_weight")))).first()
        if n == full or not left:
            break
        level, full = (total - taken) / left, n
    return ranked.withColumn("target", F.least("_most", F.col("_weight") * F.lit(level))).drop("_most", "_weight")


def tilt(size: np.ndarray, multiplier: float, mean: float, cap: float) -> np.ndarray:
    """The documents' rates: exponential in their size, at most ``cap``."""
    return np.exp(np.minimum(multiplier * size / mean, np.log(cap)))


def solve_multipliers(sizes: DataFrame, sources: DataFrame, cap: float) -> DataFrame:
    """Adds ``mean`` and ``multiplier`` to the ``sources``, at which the expected words meet each ``target``.

    ``sizes`` has the number ``n`` of documents per ``source`` and ``size``.  Every Newton step is one aggregation over it, for
    all sources at once.  The expected words rise with the multiplier, so each step also narrows an interval; a step that
    would leave it, or goes too far, is replaced by its middle or by a doubling.  Sums are decimal, so reruns agree.
    """
    target, at, low, high = (F.col(c) for c in ("target", "multiplier", "_low", "_high"))
    words_in_all = F.col("source_size").cast("double")
    settled = (F.when(target <= 0, F.lit(float("-inf"))).when(target >= cap * words_in_all * (1 - 1e-12), F.lit(float("inf"))))
    none = F.lit(None).cast("double")
    state = reliable_checkpoint(sources.withColumns({
        "mean": F.greatest(words_in_all / F.col("n_docs"), F.lit(1e-9)), "multiplier": F.when(words_in_all > 0, F.coalesce(settled, F.lit(0.0))).otherwise(0.0),
        "_low": none, "_high": none, "_open": (words_in_all > 0) & settled.isNull()}))
    few = state.count() <= BROADCAST_SOURCES
    for _ in range(NEWTON_STEPS):
        open_ones = state.where("_open")
        if open_ones.isEmpty():
            break
        scaled = at * F.col("size") / F.col("mean")
        words = F.col("size") * F.col("n") * F.exp(F.least(scaled, F.lit(float(np.log(cap)))))
        slope = F.when(scaled < float(np.log(cap)), words * F.col("size") / F.col("mean")).otherwise(0.0)
        current = open_ones.select("source", "mean", "multiplier")
        sums = null_safe_join(sizes, F.broadcast(current) if few else current, ["source"]).groupBy("source").agg(
            *[F.sum(x.cast("decimal(38,9)")).cast("double").alias(name) for name, x in (("_words", words), ("_slope", slope))])
        miss = F.col("_words") - target
        reach = F.greatest(F.lit(1.0), F.abs(at))
        newton = F.when(F.col("_slope") > 0, at - miss / F.col("_slope"))
        inside = (F.abs(newton - at) <= 2 * reach) & F.coalesce(newton > low, F.lit(True)) & F.coalesce(newton < high, F.lit(True))
        step = F.when(inside, newton).otherwise(F.coalesce((low + high) / 2, F.when(miss > 0, at - reach).otherwise(at + reach)))
        narrowed = null_safe_join(state, sums, ["source"], "left").withColumns(
            {"_low": F.when(miss <= 0, at).otherwise(low), "_high": F.when(miss > 0, at).otherwise(high),
             "_open": F.col("_open") & (F.abs(miss) > 1e-9 * target)})
        state = reliable_checkpoint(narrowed.withColumn("multiplier", F.when(F.col("_open"), step).otherwise(at)).drop("_words", "_slope"))
    return state.drop("_low", "_high", "_open")


def round_copies(size: np.ndarray, rate: np.ndarray) -> np.ndarray:
    """Whole copies next to ``rate``, largest documents first, each making up for those before it."""
    copies = np.floor(rate)
    owed = 0.0
    for k in np.flatnonzero(rate > copies):
        owed += size[k] * (rate[k] - copies[k])
        if owed >= size[k] / 2:
            copies[k] += 1
            owed -= size[k]
    return copies.astype(np.int64)


def mix_sources(docs: DataFrame, weights: Sequence[float], max_repeats: int = 3, key: str = "doc_id",
                text: str = "text", source: str = "source") -> DataFrame:
    """How often to take each document so that sources meet their share of words.

    Returns ``doc_id, size, source_size, target, taken, copies, rate``.  A null source is a source of its
    own; a null or empty text has size 0 and is taken once; copies of a document are rounded as
    documents of their own; a table without rows gives no rows; other columns are ignored.  The
    result depends on the rows alone, not on their order or partitions.
    """
    sized = reliable_checkpoint(docs.select(
        F.col(key).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")))
    sizes = reliable_checkpoint(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")))
    sources = source_targets(sizes.groupBy("source").agg(
        F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("n_docs")), weights, max_repeats)

    plan = solve_multipliers(sizes, sources, max_repeats)
    plan = F.broadcast(plan) if plan.count() <= BROADCAST_SOURCES else plan
    groups = F.ceil(F.col("n_docs") / F.lit(GROUP_DOCUMENTS))
    grouped = null_safe_join(sized, plan, ["source"]).withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), groups))

    def take(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
        size = pdf["size"].to_numpy(float)
        mean = max(pdf["mean"].iloc[0], 1e-9)
        rate = np.where(size > 0, tilt(np.maximum(size, 1e-9), pdf["multiplier"].iloc[0], mean, max_repeats), 1.0)
        copies = round_copies(size, rate)
        return pdf[["doc_id", "size", "source_size", "target"]].assign(
            taken=copies * pdf["size"].to_numpy(), copies=copies, rate=rate)

    kind = sized.schema["doc_id"].dataType.simpleString()
    return grouped.groupBy("source", "part").applyInPandas(
        take, f"doc_id {kind}, size long, source_size long, target double, taken long, copies long, rate double")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, with sources weighing 1, 2 and 3 in turn and no document taken over three times."""
    return mix_sources(read_table(spark, tables_dir, "documents"), [1.0, 2.0, 3.0])
