"""Distributed ordering primitives: running totals, global ranks and exact quantiles.

Spark has no partitioned way to number rows in a global order: a window without
``partitionBy`` moves every row into one task.  These helpers range-partition the
rows instead (``repartitionByRange`` samples the keys), number them inside each
partition, and add the total of all earlier partitions, which is a table with one
row per partition.  The numbered rows are checkpointed to the shared checkpoint
folder first, so both uses of them see the same partitioning even after a retry.

Exact quantiles are computed from counts per distinct value, so a column with few
distinct values (delays in whole minutes, codes, flags) costs little however many
rows it has, and a column of distinct doubles is still spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import q
from tablewright.session import reliable_checkpoint

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL, keeping one copy of each key."""
    if not keys:
        raise ValueError("null_safe_join needs at least one key")
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    if how in ("full", "full_outer", "outer", "right", "right_outer"):
        for k in keys:
            joined = joined.withColumn(k, F.coalesce(left[k], renamed[f"__r_{k}"]))
    return joined.drop(*[f"__r_{k}" for k in keys])


def _as_columns(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


BROADCAST_GROUPS = 100_000


def with_group_values(rows: DataFrame, groups: DataFrame, by: Sequence[str], how: str = "inner") -> DataFrame:
    """``rows`` with the columns of ``groups``, which has one row per ``by`` group.

    A few groups hold most rows, so the groups are copied to every executor unless they are too many.  In that case both
    sides are shuffled: Spark underrates the size of long keys made by an expression, and would still gather them all.
    """
    few = groups.limit(BROADCAST_GROUPS + 1).count() <= BROADCAST_GROUPS
    return null_safe_join(rows, F.broadcast(groups) if few else groups.hint("merge"), by, how)


#: At most this many values of a column count as common.
COMMON_VALUES = 1_000
_SALTS = 10_000


def with_codes(df: DataFrame, value: Column, codes: DataFrame, name: str) -> DataFrame:
    """``df`` with ``name``: the ``code`` of ``value`` in ``codes``, NULL where it has none.

    ``codes`` has ``value, code, common``, with each value once and few that are common.  Common ones are copied to every
    executor.  Rows that these settle, and NULLs, are then spread over all tasks, so neither meets in one task however
    large the rest of ``codes`` is.
    """
    common = codes.where("common").select(F.col("value").alias("_value"), F.col("code").alias("_near"))
    rest = codes.where("not common").select(F.struct(F.lit(0).cast("long"), "value").alias("_rare"), F.col("code").alias("_far"))
    near = df.withColumn("_sought", value).join(F.broadcast(common), F.col("_sought") == F.col("_value"), "left")
    # Depends on the row and its task alone, so a task that runs again deals its rows out alike.
    spread = F.pmod(F.xxhash64(F.spark_partition_id(), *_as_columns([q(c) for c in df.columns])), F.lit(_SALTS)) + 1
    settled = F.col("_sought").isNull() | F.col("_near").isNotNull()
    near = near.withColumn("_sought", F.struct(F.when(settled, spread).otherwise(0), F.coalesce("_sought", F.lit(""))))
    found = near.join(rest, F.col("_sought") == F.col("_rare"), "left")
    return found.withColumn(name, F.coalesce("_near", "_far")).drop("_sought", "_value", "_near", "_rare", "_far")


def running_total(df: DataFrame, order: Sequence[str | Column], weight: str | None = None,
                  by: Sequence[str] = (), name: str = "cum") -> DataFrame:
    """Add ``name``: the running sum of ``weight`` (1 per row if None) in ``order``.

    With ``by``, the sum restarts in every group.  The value on a row includes the
    row itself, so with ``weight=None`` it is the 1-based row number.  Rows tied on
    every ordering column are numbered in an arbitrary but fixed order.
    """
    by = list(by)
    keys = [F.col(b) for b in by] + _as_columns(order)
    w = F.lit(1).cast("long") if weight is None else F.col(weight).cast("long")
    staged = (df.withColumn("_w", w)
              .repartitionByRange(*keys)
              .sortWithinPartitions(*keys)
              .withColumn("_mid", F.monotonically_increasing_id()))
    staged = reliable_checkpoint(staged)
    staged = staged.withColumn("_pid", F.shiftright(F.col("_mid"), _POSITION_BITS))
    if weight is None:
        mask = (1 << _POSITION_BITS) - 1
        staged = staged.withColumn("_local", F.col("_mid").bitwiseAND(F.lit(mask)) + 1)
    else:
        in_part = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        staged = staged.withColumn("_local", F.sum("_w").over(in_part))
    # One row per partition: small by construction, so a plain window and a
    # broadcast are safe here.
    totals = staged.groupBy("_pid").agg(F.sum("_w").alias("_t"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))
    ranked = staged.join(F.broadcast(offsets), "_pid").withColumn(
        "_global", F.col("_off") + F.col("_local"))
    if by:
        starts = ranked.groupBy(*by).agg(F.min(F.col("_global") - F.col("_w")).alias("_start"))
        ranked = with_group_values(ranked, starts, by).withColumn(
            "_global", F.col("_global") - F.col("_start")).drop("_start")
    return ranked.withColumnRenamed("_global", name).drop("_w", "_mid", "_pid", "_local", "_off")


def global_rank(df: DataFrame, order: Sequence[str | Column], by: Sequence[str] = (),
                name: str = "rank") -> DataFrame:
    """1-based row number in ``order`` (within each ``by`` group), computed in parallel."""
    return running_total(df, order, None, by, name)


def exact_quantiles(long_df: DataFrame, value: str, probs: Sequence[float],
                    by: Sequence[str] = ()) -> DataFrame:
    """Linearly interpolated quantiles of ``value`` per ``by`` group (one row per observation)."""
    by = list(by)
    counts = (long_df.where(F.col(value).isNotNull())
              .groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c")))
    return exact_quantiles_from_counts(counts, value, "_c", probs, by)


def quantile_columns_from_counts(counts: DataFrame, value: str, weight: str, named_probs: dict[str, float],
                                 by: Sequence[str] = ()) -> DataFrame:
    """``quantile_columns`` for a table that already holds counts per distinct value."""
    by = list(by)
    qs = exact_quantiles_from_counts(counts.where(F.col(value).isNotNull()), value, weight,
                                     list(named_probs.values()), by)
    aggs = [F.max(F.when(F.col("prob") == F.lit(float(p)), F.col("quantile"))).alias(name)
            for name, p in named_probs.items()]
    return qs.groupBy(*by).agg(*aggs) if by else qs.agg(*aggs)


def exact_quantiles_from_counts(counts: DataFrame, value: str, weight: str, probs: Sequence[float],
                                by: Sequence[str] = ()) -> DataFrame:
    """Linearly interpolated quantiles of ``value`` per ``by`` group, from a table of
    counts (``weight``) per distinct value.

    The result has columns ``by..., prob, quantile``; groups without values give no
    rows.  Position ``(n - 1) * p`` is interpolated between
    the order statistics on either side, as pandas, NumPy and DuckDB's
    ``quantile_cont`` do.
    """
    by = list(by)
    counts = counts.select(*by, value, F.col(weight).alias("_c"))
    rt = running_total(counts, [value], "_c", by, "_cum")
    if by:
        sizes = rt.groupBy(*by).agg(F.max("_cum").alias("_n"))
        rt = with_group_values(rt, sizes, by)
    else:
        # A single count: taken to the Spark driver as a literal.
        total = rt.agg(F.max("_cum")).first()[0]
        rt = rt.withColumn("_n", F.lit(total if total is not None else 0).cast("long"))
    start = F.col("_cum") - F.col("_c")          # 0-based rank of the first copy
    end = F.col("_cum") - F.lit(1)               # 0-based rank of the last copy
    hits = []
    for j, p in enumerate(probs):
        pos = (F.col("_n") - F.lit(1)).cast("double") * F.lit(float(p))
        lo, hi = F.floor(pos), F.ceil(pos)
        hits.append(F.when((lo >= start) & (lo <= end), F.struct(
            F.lit(j).alias("j"), F.lit(True).alias("is_lo"), (hi <= end).alias("is_hi"))))
        hits.append(F.when((hi >= start) & (hi <= end) & (lo < start), F.struct(
            F.lit(j).alias("j"), F.lit(False).alias("is_lo"), F.lit(True).alias("is_hi"))))
    exploded = rt.select(*by, value, "_n", F.explode(F.filter(F.array(*hits), lambda h: h.isNotNull())).alias("h"))
    picked = exploded.groupBy(*by, F.col("h.j").alias("j")).agg(
        F.max(F.when(F.col("h.is_lo"), F.col(value))).alias("_vlo"),
        F.max(F.when(F.col("h.is_hi"), F.col(value))).alias("_vhi"),
        F.max("_n").alias("_n"))
    prob_map = F.create_map(*[x for j, p in enumerate(probs) for x in (F.lit(j), F.lit(float(p)))])
    pcol = F.element_at(prob_map, F.col("j"))
    pos = (F.col("_n") - F.lit(1)).cast("double") * pcol
    frac = pos - F.floor(pos)
    vlo, vhi = F.col("_vlo").cast("double"), F.col("_vhi").cast("double")
    return picked.select(*by, pcol.alias("prob"), (vlo + (vhi - vlo) * frac).alias("quantile"))


def quantile_columns(long_df: DataFrame, value: str, named_probs: dict[str, float],
                     by: Sequence[str] = ()) -> DataFrame:
    """``exact_quantiles`` pivoted to one column per name, one row per group."""
    by = list(by)
    probs = list(named_probs.values())
    qs = exact_quantiles(long_df, value, probs, by)
    aggs = [F.max(F.when(F.col("prob") == F.lit(float(p)), F.col("quantile"))).alias(name)
            for name, p in named_probs.items()]
    if by:
        return qs.groupBy(*by).agg(*aggs)
    return qs.agg(*aggs)
