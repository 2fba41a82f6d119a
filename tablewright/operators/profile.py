"""Profiling and aggregation operators.

Statistics for many columns are computed in one pass: the columns are turned into a
long ``(column_name, value)`` table, or folded into a single ``agg``.  Exact
quantiles come from ``ranking.exact_quantiles``; chart-style outputs (histograms,
box plots, QQ plots, trends, smoothing, 2-D densities) are returned as the tables
behind the charts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import col, columns_of_kind, missing, normal_quantile, present_value
from tablewright.operators.ranking import (exact_quantiles_from_counts, null_safe_join, quantile_columns, running_total,
                                            with_group_values)


def to_long(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (),
            cast: str | None = "double", nan_as_null: bool = True) -> DataFrame:
    """One row per (input row, column): ``keep..., column_name, value``.

    Values are cast to ``cast`` (so int and double columns can share a column); with
    ``nan_as_null`` a NaN becomes NULL so aggregates treat it as missing.
    """
    entries = []
    for name in cols:
        v = present_value(df, name) if nan_as_null else col(name)
        if cast:
            v = v.cast(cast)
        entries.append(F.struct(F.lit(name).alias("column_name"), v.alias("value")))
    return df.select(*[col(k) for k in keep], F.explode(F.array(*entries)).alias("_e")).select(
        *[col(k) for k in keep], "_e.column_name", "_e.value")


def shape(df: DataFrame) -> DataFrame:
    """Row and column counts."""
    return df.agg(F.count(F.lit(1)).alias("rows")).withColumn("columns", F.lit(len(df.columns)))


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``column_name, missing, present, any_missing``; NaN counts as missing in floats.

    One aggregate over all columns, then spread into one row per column.
    """
    cols = list(df.columns if cols is None else cols)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.sum(missing(df, c).cast("long")).alias(f"missing__{i}") for i, c in enumerate(cols)]
    one = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"),
                        F.coalesce(F.col(f"missing__{i}"), F.lit(0)).alias("missing"))
               for i, c in enumerate(cols)]
    out = one.select("_rows", F.explode(F.array(*entries)).alias("_e"))
    return out.select(
        "_e.column_name",
        F.col("_e.missing").alias("missing"),
        (F.col("_rows") - F.col("_e.missing")).alias("present"),
        (F.col("_e.missing") > 0).alias("any_missing"))


def missing_fraction(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``column_name, missing_share``: missing rows over all rows (NULL when no rows)."""
    nc = null_counts(df, cols)
    return nc.select("column_name", F.try_divide(F.col("missing"), F.col("missing") + F.col("present")).alias("missing_share"))


def missing_share(df: DataFrame, decimals: int = 2, cols: Sequence[str] | None = None) -> DataFrame:
    """Columns whose missing share, rounded half to even, is above zero."""
    scale = float(10 ** decimals)
    share = F.rint(F.col("missing_share") * F.lit(scale)) / F.lit(scale)
    return (missing_fraction(df, cols).select("column_name", share.alias("share"))
            .where(F.col("share") > 0))


_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def value_count_table(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys..., value, c``: rows per distinct value (NULL included), combined map-side."""
    return long.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("c"))


def _summaries(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """count, missing, distinct, mean, sample std, min and max from a value-count table.

    The mean comes first; the squared deviations are summed in a second pass over the
    (small) count table, which keeps the variance accurate for large values.
    """
    keys = list(keys)
    v, c = F.col("value"), F.col("c")
    present = v.isNotNull()
    first = counts.groupBy(*keys).agg(
        F.sum(F.when(present, c)).alias("_n"), F.sum(F.when(~present, c)).alias("_miss"),
        F.count(F.when(present, v)).alias("_distinct"),
        F.sum(F.when(present, v * c)).alias("_sum"), F.min(v).alias("min"), F.max(v).alias("max"))
    first = first.withColumn("mean", F.col("_sum") / F.col("_n"))
    dev = null_safe_join(counts.where(present), first.select(*keys, "mean"), keys).groupBy(*keys).agg(
        F.sum(F.col("c") * F.pow(F.col("value") - F.col("mean"), 2)).alias("_ss"))
    out = null_safe_join(first, dev, keys, "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return out.select(
        *keys, n.alias("count"), F.coalesce(F.col("_miss"), F.lit(0)).cast("long").alias("missing"),
        F.col("_distinct").cast("long").alias("distinct"), "mean",
        F.when(n >= 2, F.sqrt(F.col("_ss") / (n - 1))).alias("std"), "min", "max")


def _quartiles_from_counts(counts: DataFrame, keys: Sequence[str], probs: dict[str, float]) -> DataFrame:
    from tablewright.operators.ranking import quantile_columns_from_counts

    return quantile_columns_from_counts(counts.where(F.col("value").isNotNull()), "value", "c", probs, keys)


def describe(df: DataFrame, cols: Sequence[str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of numeric columns.

    ``keep`` columns (for example a subset label) become grouping keys.  A column
    without present values gives count 0 and NULL statistics.  Everything derives
    from one table of counts per (column, value).
    """
    cols = list(columns_of_kind(df, "numeric") if cols is None else cols)
    keys = list(keep) + ["column_name"]
    counts = value_count_table(to_long(df, cols, keep), keys).persist()
    return describe_counts(counts, keys)


def describe_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``describe`` from a value-count table (``keys..., value, c``)."""
    keys = list(keys)
    basic = _summaries(counts, keys)
    quart = _quartiles_from_counts(counts, keys, _QUARTILES)
    out = null_safe_join(basic, quart, keys, "left")
    return out.select(*keys, "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def for_every_column(stats: DataFrame, cols: Sequence[str], zeros: Sequence[str]) -> DataFrame:
    """``stats`` with one row for each of ``cols``; those without any value get 0 in the ``zeros`` and NULL elsewhere."""
    names = stats.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(stats, "column_name", "left").fillna(0, list(zeros))


def profile(df: DataFrame, cols: Sequence[str] | None = None, cutoff: int = 100) -> DataFrame:
    """``describe`` plus missing fraction, distinct count and a Continuous/Categorical type."""
    cols = list(columns_of_kind(df, "numeric") if cols is None else cols)
    keys = ["column_name"]
    counts = value_count_table(to_long(df, cols), keys).persist()
    basic = _summaries(counts, keys)
    quart = _quartiles_from_counts(counts, keys, _QUARTILES)
    out = null_safe_join(basic, quart, keys, "left")
    rows = F.col("count") + F.col("missing")
    return out.select(
        "column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max",
        (F.col("missing") / rows).alias("missing_percent"), F.col("distinct").alias("unique_val"),
        F.when(F.col("distinct") >= cutoff, "Continuous").otherwise("Categorical").alias("var_type"))


def group_mean(df: DataFrame, by: Sequence[str], value: str, name: str | None = None) -> DataFrame:
    """Row count and mean of present values per group; a NULL group is kept."""
    name = name or f"mean_{value}"
    return df.groupBy(*[col(b) for b in by]).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(present_value(df, value)).alias(name))


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name, value, n`` for each present value, values rendered as strings."""
    long = to_long(df, cols, cast="string", nan_as_null=True)
    return (long.where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))


def modes(df: DataFrame, cols: Sequence[str], valid: dict[str, Sequence] | None = None) -> DataFrame:
    """``column_name, mode``: most frequent present value, the smallest on a tie.

    With ``valid``, only values in a column's valid set count.  Counting goes
    through ``groupBy(column, value)``, which combines map-side.
    """
    long = to_long(df, cols, cast=None if _same_type(df, cols) else "double")
    counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"))
    if valid:
        # Columns with a valid set count only their valid values; others count all.
        spark = df.sparkSession
        pairs = [(c, float(v)) for c, vs in valid.items() for v in vs]
        allowed = spark.createDataFrame(pairs, "_cn string, _v double").withColumn("_ok", F.lit(True))
        restricted = F.array(*[F.lit(c) for c in valid])
        counts = counts.join(F.broadcast(allowed), (counts.column_name == allowed._cn)
                             & (counts.value.cast("double") == allowed._v), "left")
        counts = counts.where(F.col("_ok") | ~F.array_contains(restricted, F.col("column_name"))).drop(
            "_cn", "_v", "_ok")
    return counts.groupBy("column_name").agg(
        F.min_by("value", F.struct((-F.col("n")).alias("neg_n"), F.col("value"))).alias("mode"))


def _same_type(df: DataFrame, cols: Sequence[str]) -> bool:
    return len({df.schema[c].dataType for c in cols}) == 1


def distinct_counts(df: DataFrame, cols: Sequence[str] | None = None, approx: bool = False,
                    rsd: float = 0.01) -> DataFrame:
    """Number of distinct present values per column (exact, or HyperLogLog++).

    Both run on a long ``(column, value)`` table.  The exact count keeps one narrow row per distinct value, in a
    field of the value's own type; the sketch keeps one HyperLogLog++ buffer per column.
    """
    cols = list(df.columns if cols is None else cols)
    if approx:
        long = to_long(df, cols, cast="string")
        return long.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).alias("distinct"))
    kinds = list(dict.fromkeys(df.schema[c].dataType for c in cols))
    entries = [F.struct(F.lit(c).alias("column_name"), *[
        (present_value(df, c) if df.schema[c].dataType == kind else F.lit(None)).cast(kind).alias(f"value_{i}") for i, kind in enumerate(kinds)]) for c in cols]
    values = df.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
    names = [f"value_{i}" for i in range(len(kinds))]
    present = values.dropna("all", subset=names)
    distinct = present.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct"))
    return for_every_column(distinct, cols, ["distinct"])


def skewness_corrected(x: Column, n: Column) -> Column:
    """Bias-corrected sample skewness from Spark's population skewness."""
    return F.when((n >= 3), x * F.sqrt(n * (n - 1)) / (n - 2))


def column_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name, n, mean, std, median, skew`` (skew bias-corrected, NULL if n < 3)."""
    long = to_long(df, cols)
    basic = long.groupBy("column_name").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.skewness("value").alias("_g1"))
    med = quantile_columns(long, "value", {"median": 0.5}, ["column_name"])
    n = F.col("n").cast("double")
    skew = F.when(F.col("std") > 0, skewness_corrected(F.col("_g1"), n))
    return basic.join(med, "column_name", "left").select(
        "column_name", "n", "mean", "std", "median", skew.alias("skew"))


def min_max(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple]:
    """Driver-side (min, max) per column from one aggregate (one row)."""
    row = df.agg(*[x for i, c in enumerate(cols) for x in (
        F.min(present_value(df, c)).alias(f"lo{i}"), F.max(present_value(df, c)).alias(f"hi{i}"))]).first()
    return {c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(cols)}


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width bins from min to max (the last bin closed); empty bins are kept."""
    return histogram_counts(value_count_table(to_long(df, cols), ["column_name"]), bins)


def histogram_counts(counts: DataFrame, bins: int = 10) -> DataFrame:
    """``histogram`` from a value-count table keyed by ``column_name``."""
    present = counts.where(F.col("value").isNotNull())
    ranges = present.groupBy("column_name").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    ranges = ranges.withColumn("_width", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    b = F.when(F.col("_width") == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("value") - F.col("_lo")) / F.col("_width")), F.lit(bins - 1))).cast("int")
    # One row per column: small, broadcast.
    counted = (present.join(F.broadcast(ranges), "column_name")
               .groupBy("column_name", b.alias("bin")).agg(F.sum("c").alias("n")))
    grid = ranges.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    lo = F.col("_lo") + F.col("bin") * F.col("_width")
    hi = F.col("_lo") + (F.col("bin") + 1) * F.col("_width")
    return (grid.join(counted, ["column_name", "bin"], "left")
            .select("column_name", "bin", lo.alias("lo"), hi.alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def box_stats(df: DataFrame, value: str, by: Sequence[str] = (), k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (most extreme values inside the fences) and outlier count."""
    by = list(by)
    data = df.select(*[col(b) for b in by], present_value(df, value).cast("double").alias("value"))
    return box_stats_long(data, "value", by, k)


def box_stats_long(data: DataFrame, value: str = "value", by: Sequence[str] = (), k: float = 1.5) -> DataFrame:
    """``box_stats`` of a long table, one group per ``by`` (e.g. ``column_name``)."""
    by = list(by)
    counts = data.where(F.col(value).isNotNull()).groupBy(*by, F.col(value).alias("value")).agg(
        F.count(F.lit(1)).alias("c"))
    return box_stats_counts(counts, by, k)


def box_stats_counts(counts: DataFrame, by: Sequence[str], k: float = 1.5,
                     quartiles: DataFrame | None = None) -> DataFrame:
    """Box statistics from a value-count table; ``quartiles`` (``by..., p25, p50, p75``)
    may be passed when already computed."""
    by = list(by)
    present = counts.where(F.col("value").isNotNull())
    quart = quartiles if quartiles is not None else _quartiles_from_counts(present, by, _QUARTILES)
    quart = quart.select(*by, "p25", "p50", "p75")
    iqr = F.col("p75") - F.col("p25")
    quart = quart.withColumn("_lf", F.col("p25") - F.lit(k) * iqr).withColumn("_uf", F.col("p75") + F.lit(k) * iqr)
    if by:
        joined = null_safe_join(present, quart, by)
    else:
        one = quart.first()
        joined = present.select("*", *[F.lit(one[c] if one else None).cast("double").alias(c) for c in quart.columns])
    x = F.col("value")
    outside = (x < F.col("_lf")) | (x > F.col("_uf"))
    return joined.groupBy(*by).agg(
        F.first("p25").alias("p25"), F.first("p50").alias("p50"), F.first("p75").alias("p75"),
        F.min(F.when(x >= F.col("_lf"), x)).alias("lower_whisker"),
        F.max(F.when(x <= F.col("_uf"), x)).alias("upper_whisker"),
        F.sum(F.when(outside, F.col("c")).otherwise(0)).cast("long").alias("outliers"))


def linear_trend(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Least-squares line of y on x with r, r^2 and the slope's standard error."""
    by = list(by)
    xs, ys = present_value(df, x).cast("double"), present_value(df, y).cast("double")
    data = df.select(*[col(b) for b in by], xs.alias("_x"), ys.alias("_y")).where(
        F.col("_x").isNotNull() & F.col("_y").isNotNull())
    agg = data.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxx("_y", "_x").alias("_sxx"), F.regr_syy("_y", "_x").alias("_syy"),
        F.regr_sxy("_y", "_x").alias("_sxy"), F.avg("_x").alias("_mx"), F.avg("_y").alias("_my"))
    ok = (F.col("n") >= 3) & (F.col("_sxx") > 0)
    slope = F.col("_sxy") / F.col("_sxx")
    r = F.when(F.col("_syy") > 0, F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy")))
    rss = F.greatest(F.col("_syy") - slope * F.col("_sxy"), F.lit(0.0))
    se = F.sqrt(rss / (F.col("n") - 2)) / F.sqrt(F.col("_sxx"))
    return agg.select(
        *by, "n",
        F.when(ok, slope).alias("slope"),
        F.when(ok, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.when(ok, r).alias("r"), F.when(ok, r * r).alias("r2"),
        F.when(ok, se).alias("slope_se"))


def pair_density(df: DataFrame, x: str, y: str, bins: int = 25) -> DataFrame:
    """2-D equal-width bin counts of (x, y) and, per cell, rows with y > x."""
    xs, ys = present_value(df, x).cast("double"), present_value(df, y).cast("double")
    data = df.select(xs.alias("_x"), ys.alias("_y")).where(F.col("_x").isNotNull() & F.col("_y").isNotNull())
    r = data.agg(F.min("_x"), F.max("_x"), F.min("_y"), F.max("_y")).first()
    if r[0] is None:
        return data.sparkSession.createDataFrame([], "bx int, by int, n long, above long")

    def bucket(c: Column, lo: float, hi: float) -> Column:
        width = (hi - lo) / bins
        if width == 0:
            return F.lit(0)
        return F.least(F.floor((c - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")

    return data.groupBy(bucket(F.col("_x"), r[0], r[1]).alias("bx"),
                        bucket(F.col("_y"), r[2], r[3]).alias("by")).agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("_y") > F.col("_x")).cast("long")).alias("above"))


def qq_points(df: DataFrame, value: str) -> DataFrame:
    """Ordered values against normal quantiles at Filliben positions, with the line."""
    long = df.select(F.lit(value).alias("column_name"), present_value(df, value).cast("double").alias("value"))
    return qq_points_long(long).drop("column_name")


def qq_points_long(long: DataFrame) -> DataFrame:
    """QQ points of every ``column_name`` group of a long ``(column_name, value)`` table.

    Ranks come from counts per distinct value and a distributed running total; every
    copy of a value gets its own consecutive rank.  The least-squares line of the
    ordered values on the normal quantiles and r repeat on every row of a column.
    """
    counts = value_count_table(long.where(F.col("value").isNotNull()), ["column_name"])
    return qq_points_counts(counts)


RANKS_PER_ROW = 10_000


def qq_points_counts(counts: DataFrame) -> DataFrame:
    """``qq_points_long`` from a value-count table keyed by ``column_name``.

    The ranks of a value with many copies are made in runs of ``RANKS_PER_ROW``, dealt over all tasks.
    """
    counts = counts.where(F.col("value").isNotNull()).select(
        "column_name", F.col("value").alias("v"), F.col("c").alias("_c"))
    rt = running_total(counts, ["v"], "_c", ["column_name"], "_cum")
    sizes = rt.groupBy("column_name").agg(F.max("_cum").alias("_n"))
    runs = with_group_values(rt, sizes, ["column_name"]).select(
        "column_name", "_n", F.col("v").alias("ordered"), "_cum",
        F.explode(F.sequence(F.col("_cum") - F.col("_c") + 1, F.col("_cum"), F.lit(RANKS_PER_ROW).cast("long"))).alias("_first"))
    # A stated number of partitions, as the few bytes of these rows would else end up in one.
    tasks = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranks = runs.repartition(tasks, "column_name", "_first").select(
        "column_name", "_n", "ordered",
        F.explode(F.sequence("_first", F.least(F.col("_first") + RANKS_PER_ROW - 1, F.col("_cum")))).alias("i"))
    n = F.col("_n").cast("double")
    mn = F.pow(F.lit(0.5), F.lit(1.0) / n)
    pos = (F.when(F.col("i") == F.col("_n"), mn)
           .when(F.col("i") == 1, F.lit(1.0) - mn)
           .otherwise((F.col("i") - F.lit(0.3175)) / (n + F.lit(0.365))))
    pts = ranks.withColumn("theoretical", normal_quantile(pos))
    line = pts.groupBy("column_name").agg(
        F.regr_slope("ordered", "theoretical").alias("slope"),
        F.regr_intercept("ordered", "theoretical").alias("intercept"),
        F.corr("ordered", "theoretical").alias("r"))
    return with_group_values(pts, line, ["column_name"]).select(
        "column_name", F.col("i").cast("long").alias("i"), "theoretical", "ordered", "slope", "intercept", "r")


def word_count(df: DataFrame, column: str = "value", min_count: int = 3,
               separators: str = "[ \n]", drop_empty: bool = False) -> DataFrame:
    """Tokens split at each separator (empty tokens kept unless asked), counted exactly."""
    words = df.select(F.explode(F.split(col(column), separators, -1)).alias("word"))
    if drop_empty:
        words = words.where(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def log_if_positive(df: DataFrame, cols: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Adds ``log_<c>`` for each column with no missing value and every value above 0."""
    aggs = []
    for i, c in enumerate(cols):
        aggs.append(F.sum(missing(df, c).cast("long")).alias(f"m{i}"))
        aggs.append(F.min(present_value(df, c)).alias(f"lo{i}"))
    row = df.agg(*aggs).first()
    good = [c for i, c in enumerate(cols) if (row[f"m{i}"] or 0) == 0 and row[f"lo{i}"] is not None
            and row[f"lo{i}"] > 0]
    return df.select(*[col(k) for k in keep], *[F.log(col(c)).alias(f"log_{c}") for c in good])


BROADCAST_X = 20_000


def lowess(df: DataFrame, x: str, y: str, frac: float = 2.0 / 3.0, iters: int = 3,
           grid: int = 50) -> DataFrame:
    """Robust locally weighted linear regression (LOWESS) evaluated on a grid.

    The window of each evaluation point holds the ``ceil(frac * n)`` nearest rows,
    with tricube weights; after the first pass, bisquare weights of the residuals
    at the data points multiply them, ``iters`` times.

    Rows are counted per distinct (x, y) once, and all passes work on those counts: equal
    rows have equal residuals and weights.  The fits cost O(D^2) for D distinct x
    values.  The distinct x are broadcast up to ``BROADCAST_X`` of them.
    """
    spark = df.sparkSession
    xs, ys = present_value(df, x).cast("double"), present_value(df, y).cast("double")
    data = df.select(xs.alias("x"), ys.alias("y")).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    data = data.groupBy("x", "y").agg(F.count(F.lit(1)).alias("c")).persist()
    n = data.agg(F.sum("c")).first()[0]
    if not n:
        data.unpersist()
        return spark.createDataFrame([], "grid int, x double, y_smooth double")
    k = int(math.ceil(frac * n))
    bounds = data.agg(F.min("x"), F.max("x")).first()
    lo, hi = float(bounds[0]), float(bounds[1])
    grid_x = [lo + (hi - lo) * g / (grid - 1) for g in range(grid)] if grid > 1 else [lo]
    distinct = data.groupBy("x").agg(F.sum("c").alias("c")).persist()
    few = distinct.count() <= BROADCAST_X
    points = distinct.select(F.col("x").alias("e"))
    grid_df = spark.createDataFrame([(g, v) for g, v in enumerate(grid_x)], "grid int, e double")
    pts_all = points.select(F.lit(None).cast("int").alias("grid"), "e").unionByName(grid_df)

    # Bandwidth per evaluation point: the k-th smallest |x - e| over rows.
    # Every evaluation point meets every distinct x: D * (D + grid) pairs, which is
    # the cost of exact LOWESS on D distinct values.
    pairs = pts_all.crossJoin(F.broadcast(distinct) if few else distinct)
    pairs = pairs.withColumn("d", F.abs(F.col("x") - F.col("e")))
    from pyspark.sql import Window
    w = Window.partitionBy("grid", "e").orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = pairs.withColumn("_cum", F.sum("c").over(w))
    h = cum.where(F.col("_cum") >= k).groupBy("grid", "e").agg(F.min("d").alias("h"))
    pairs = null_safe_join(pairs, h, ["grid", "e"])
    u = F.col("d") / F.col("h")
    tric = F.when(F.col("h") == 0, F.when(F.col("d") == 0, 1.0).otherwise(0.0)).otherwise(
        F.when(u < 1, F.pow(1 - F.pow(u, 3), 3)).otherwise(0.0))
    pairs = pairs.withColumn("tw", tric).where(F.col("tw") > 0).select("grid", "e", "x", "tw").persist()

    def fit(sums: DataFrame) -> DataFrame:
        j = pairs.join(sums, "x")
        w_ = F.col("tw") * F.col("sw")
        a = j.groupBy("grid", "e").agg(
            F.sum(w_).alias("s0"), F.sum(w_ * F.col("x")).alias("sx"),
            F.sum(w_ * F.col("x") * F.col("x")).alias("sxx"),
            F.sum(F.col("tw") * F.col("swy")).alias("sy"),
            F.sum(F.col("tw") * F.col("swy") * F.col("x")).alias("sxy"))
        mx, my = F.col("sx") / F.col("s0"), F.col("sy") / F.col("s0")
        var = F.col("sxx") / F.col("s0") - mx * mx
        cov = F.col("sxy") / F.col("s0") - mx * my
        slope = F.when(var > 1e-12 * (F.abs(mx) + 1) ** 2, cov / var).otherwise(0.0)
        return a.select("grid", "e", F.when(F.col("s0") > 0, my + slope * (F.col("e") - mx)).alias("fit"))

    rows = data.select("x", "y", F.col("c").cast("double").alias("rw"))
    for it in range(iters + 1):
        sums = rows.groupBy("x").agg(F.sum("rw").alias("sw"), F.sum(F.col("rw") * F.col("y")).alias("swy"))
        fitted = fit(sums).persist()
        if it == iters:
            break
        at_points = fitted.where(F.col("grid").isNull()).select(F.col("e").alias("x"), "fit")
        resid = data.join(at_points, "x").select("x", "y", "c", (F.col("y") - F.col("fit")).alias("r"))
        sizes = resid.where(F.col("r").isNotNull()).groupBy(F.abs("r").alias("size")).agg(F.sum("c").alias("c"))
        middle = exact_quantiles_from_counts(sizes, "size", "c", [0.5]).first()
        med = middle["quantile"] if middle else 0.0
        if med == 0:
            rw = F.when(F.col("r") == 0, 1.0).otherwise(0.0)
        else:
            z = F.col("r") / F.lit(6.0 * med)
            rw = F.when(F.abs(z) < 1, F.pow(1 - z * z, 2)).otherwise(0.0)
        rows = resid.select("x", "y", (F.col("c") * rw).alias("rw"))
    out = fitted.where(F.col("grid").isNotNull()).select("grid", F.col("e").alias("x"), F.col("fit").alias("y_smooth"))
    return out
