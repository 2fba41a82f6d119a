"""Cleaning and imputation operators.

Each repair follows "stats + project": one aggregate computes the statistics of
every column involved (one small row, brought to the Spark driver as literals), then a
single ``select`` applies all repairs.  ``fit_on`` lets the statistics come from a
different frame (a training split) than the rows being repaired.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import col, is_float, keyed_uniform, missing, present, present_value
from tablewright.operators.profile import missing_fraction, modes, skewness_corrected, to_long
from tablewright.operators.ranking import global_rank, quantile_columns, with_group_values


def _replace(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Replace the named columns in place, keeping column order."""
    return df.select(*[exprs[c].alias(c) if c in exprs else col(c) for c in df.columns])


def drop_sparse_columns(df: DataFrame, threshold: float = 0.95) -> tuple[DataFrame, DataFrame]:
    """Drops columns whose missing share is strictly above ``threshold``.

    Returns the reduced frame and the report ``column_name, missing_share, dropped``.
    """
    report = missing_fraction(df).withColumn("dropped", F.col("missing_share") > F.lit(threshold))
    rows = report.collect()  # one row per column of the schema
    gone = [r["column_name"] for r in rows if r["dropped"]]
    return df.drop(*gone), report


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drops rows with any missing (NULL or NaN) value."""
    return df.dropna(how="any", subset=list(cols) if cols else None)


def dedupe_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keeps the first row per key in ``order_by``; a NULL key is one group.

    ``min_by`` over a struct of the ordering combines map-side, so a key repeated in
    many files does not gather its rows in one task.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[col(c) for c in others])
    order = F.struct(*order_by)
    out = df.groupBy(*[col(k) for k in keys]).agg(F.min_by(packed, order).alias("_row"))
    return out.select(*[col(k) for k in keys], *[F.col("_row")[c].alias(c) for c in others]).select(
        *[col(c) for c in df.columns])


def row_identity(df: DataFrame, cols: Sequence[str]) -> Column:
    """A SHA-256 digest by which rows agree if they agree in every column.

    NULL agrees with NULL only, NaN with NaN only, and a negative zero with zero.
    """
    values = [(col(c) + F.lit(0.0) if is_float(df, c) else col(c)).alias(f"c{i}") for i, c in enumerate(cols)]
    return F.unhex(F.sha2(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}), 256))


def repeated_records(df: DataFrame, key: str) -> DataFrame:
    """Records that repeat one with a smaller ``key`` in all other columns: ``key, first_<key>, entry``.

    ``entry`` is the record's place among its equals, 2 for the second.  Records that hold nothing but NULL beside the key are
    left out.  Only records that have an equal are numbered, and those in parallel, so it costs little if there are few and
    does not matter if one record fills half the table.
    """
    others = [c for c in df.columns if c != key]
    filled = F.coalesce(*[F.when(col(c).isNotNull(), True) for c in others])
    records = df.where(filled).select(col(key), row_identity(df, others).alias("_same"))
    repeated = records.groupBy("_same").agg(F.min(col(key)).alias(f"first_{key}"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    numbered = global_rank(with_group_values(records, repeated, ["_same"]), [key], ["_same"], "entry")
    return numbered.where("entry > 1").select(key, f"first_{key}", F.col("entry").cast("int").alias("entry"))


def mode_values(df: DataFrame, cols: Sequence[str], valid: Mapping[str, Sequence] | None = None) -> dict:
    """Driver-side ``{column: mode}`` (pandas rule: missing skipped, smallest wins ties)."""
    if not cols:
        return {}
    out = {c: None for c in cols}
    for r in modes(df, cols, dict(valid) if valid else None).collect():
        out[r["column_name"]] = r["mode"]
    return out


def _lit_like(df: DataFrame, name: str, value) -> Column:
    return F.lit(value).cast(df.schema[name].dataType)


def fill_mode(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None,
              known: Mapping | None = None) -> DataFrame:
    """Missing values become the column's most frequent present value.

    ``known`` passes modes computed earlier (for example all at once).
    """
    m = dict(known) if known is not None else mode_values(fit_on if fit_on is not None else df, cols)
    return _replace(df, {c: F.when(missing(df, c), _lit_like(df, c, m[c])).otherwise(col(c)) for c in cols})


def repair_domain(df: DataFrame, domains: Mapping[str, Sequence], mode_of: str = "valid",
                  fit_on: DataFrame | None = None, known: Mapping | None = None) -> DataFrame:
    """Missing or out-of-set values become the mode of the valid values.

    ``mode_of="all"`` takes the mode over every present value instead, as a plain
    mode would.
    """
    cols = list(domains)
    src = fit_on if fit_on is not None else df
    m = dict(known) if known is not None else mode_values(src, cols, domains if mode_of == "valid" else None)
    exprs = {}
    for c, allowed in domains.items():
        ok = col(c).isin(list(allowed)) & ~missing(df, c)
        exprs[c] = F.when(ok, col(c)).otherwise(_lit_like(df, c, m[c]))
    return _replace(df, exprs)


def repair_above(df: DataFrame, cols: Sequence[str], limit: float = 1,
                 fit_on: DataFrame | None = None, known: Mapping | None = None) -> DataFrame:
    """Missing values or values above ``limit`` become the mode; smaller values stay."""
    m = dict(known) if known is not None else mode_values(fit_on if fit_on is not None else df, cols)
    return _replace(df, {c: F.when(~missing(df, c) & (col(c) <= F.lit(limit)), col(c))
                         .otherwise(_lit_like(df, c, m[c])) for c in cols})


def _stat_row(df: DataFrame, aggs: list[Column]):
    return df.agg(*aggs).first()


def fill_mean(df: DataFrame, cols: Sequence[str], decimals: int | None = None,
              fit_on: DataFrame | None = None) -> DataFrame:
    """Missing values become the mean (optionally rounded half-even first); output double."""
    src = fit_on if fit_on is not None else df
    row = _stat_row(src, [F.avg(present_value(src, c)).alias(f"m{i}") for i, c in enumerate(cols)])
    exprs = {}
    for i, c in enumerate(cols):
        mean = row[f"m{i}"]
        if mean is not None and decimals is not None:
            mean = _round_half_even(mean, decimals)
        exprs[c] = F.when(missing(df, c), F.lit(mean).cast("double")).otherwise(col(c).cast("double"))
    return _replace(df, exprs)


def _round_half_even(x: float, decimals: int) -> float:
    scale = 10.0 ** decimals
    v = x * scale
    r = math.floor(v + 0.5)
    if r - v == 0.5 and r % 2 == 1:
        r -= 1
    return r / scale


def repair_range(df: DataFrame, name: str, lo: float | None, hi: float | None,
                 basis: str = "inside", out: str | None = None,
                 fit_on: DataFrame | None = None) -> DataFrame:
    """Missing or out-of-range values become a mean; bounds are inclusive, open if None.

    ``basis="all"`` averages every present value, outliers included; ``"inside"``
    averages only the in-range values.
    """
    src = fit_on if fit_on is not None else df
    v = present_value(src, name)
    inside = F.lit(True)
    if lo is not None:
        inside = inside & (v >= F.lit(lo))
    if hi is not None:
        inside = inside & (v <= F.lit(hi))
    mean = _stat_row(src, [F.avg(v if basis == "all" else F.when(inside, v)).alias("m")])["m"]
    x = present_value(df, name)
    ok = x.isNotNull()
    if lo is not None:
        ok = ok & (x >= F.lit(lo))
    if hi is not None:
        ok = ok & (x <= F.lit(hi))
    expr = F.when(ok, x.cast("double")).otherwise(F.lit(mean).cast("double"))
    if out:
        return df.withColumn(out, expr)
    return _replace(df, {name: expr})


def iqr_bounds(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> dict[str, tuple]:
    """Per column ``(p25, p75, lower fence, upper fence, mean inside)`` from exact quartiles."""
    long = to_long(df, cols)
    quart = quantile_columns(long, "value", {"p25": 0.25, "p75": 0.75}, ["column_name"]).collect()
    bounds = {}
    for r in quart:
        iqr = r["p75"] - r["p25"]
        bounds[r["column_name"]] = (r["p25"], r["p75"], r["p25"] - k * iqr, r["p75"] + k * iqr)
    aggs = []
    for i, c in enumerate(cols):
        if c not in bounds:
            aggs.append(F.lit(None).cast("double").alias(f"m{i}"))
            continue
        lo, hi = bounds[c][2], bounds[c][3]
        v = present_value(df, c)
        aggs.append(F.avg(F.when((v >= F.lit(lo)) & (v <= F.lit(hi)), v)).alias(f"m{i}"))
    row = _stat_row(df, aggs)
    return {c: (*bounds.get(c, (None, None, None, None)), row[f"m{i}"]) for i, c in enumerate(cols)}


def repair_iqr(df: DataFrame, cols: Sequence[str], k: float = 1.5,
               fit_on: DataFrame | None = None) -> DataFrame:
    """Missing values or values outside ``[p25 - k IQR, p75 + k IQR]`` become the mean of
    the values inside the fences; output double."""
    b = iqr_bounds(fit_on if fit_on is not None else df, cols, k)
    exprs = {}
    for c in cols:
        _, _, lo, hi, mean = b[c]
        x = present_value(df, c).cast("double")
        if lo is None:
            exprs[c] = x
            continue
        ok = x.isNotNull() & (x >= F.lit(lo)) & (x <= F.lit(hi))
        exprs[c] = F.when(ok, x).otherwise(F.lit(mean).cast("double"))
    return _replace(df, exprs)


def clip(df: DataFrame, bounds: Mapping[str, tuple]) -> DataFrame:
    """Clamps to ``(lo, hi)`` (either may be None); missing stays missing."""
    exprs = {}
    for c, (lo, hi) in bounds.items():
        e = col(c)
        typ = df.schema[c].dataType
        out = e
        if lo is not None:
            out = F.when(e < F.lit(lo), F.lit(lo).cast(typ)).otherwise(out)
        if hi is not None:
            out = F.when((e > F.lit(hi)) & present(df, c), F.lit(hi).cast(typ)).otherwise(out)
        exprs[c] = out
    return _replace(df, exprs)


def fill_by_skew(df: DataFrame, cols: Sequence[str], cutoff: float = 0.5, decimals: int = 1,
                 fit_on: DataFrame | None = None) -> DataFrame:
    """Missing values become the rounded mean when |bias-corrected skew| < cutoff, else
    the median."""
    src = fit_on if fit_on is not None else df
    long = to_long(src, cols)
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.skewness("value").alias("g1"), F.stddev_samp("value").alias("sd"))
    med = quantile_columns(long, "value", {"median": 0.5}, ["column_name"])
    rows = {r["column_name"]: r for r in stats.join(med, "column_name", "left").select(
        "column_name", "mean", "median", "sd",
        skewness_corrected(F.col("g1"), F.col("n").cast("double")).alias("skew")).collect()}
    exprs = {}
    for c in cols:
        r = rows.get(c)
        fill = None
        if r is not None and r["mean"] is not None:
            skew = r["skew"] if (r["sd"] or 0) > 0 else None
            if skew is not None and abs(skew) < cutoff:
                fill = _round_half_even(r["mean"], decimals)
            else:
                fill = r["median"]
        exprs[c] = F.when(missing(df, c), F.lit(fill).cast("double")).otherwise(col(c).cast("double"))
    return _replace(df, exprs)


def filter_zscore(df: DataFrame, cols: Sequence[str], k: float = 3.0, tol: float = 0.01) -> DataFrame:
    """Keeps rows with ``|x - mean| / s - k < tol``, one column after another.

    Mean and sample std are recomputed on the survivors of the previous columns, so
    the passes are sequential by definition.  The input is persisted for the
    passes; a column whose std is zero or undefined is skipped.
    """
    current = df
    held = df.persist()
    current = held
    for c in cols:
        row = current.agg(F.avg(col(c)).alias("m"), F.stddev_samp(col(c)).alias("s")).first()
        m, s = row["m"], row["s"]
        if s is None or s == 0 or (isinstance(s, float) and math.isnan(s)):
            continue
        current = current.where(F.abs(col(c) - F.lit(m)) / F.lit(s) - F.lit(k) < F.lit(tol))
    return current


def band_rate(value: Column, bands: Sequence[tuple]) -> Column:
    """Rate of the inclusive band ``(lo, hi, rate)`` holding ``value`` (hi None = open).

    The bands are a fixed, small lookup, so the range lookup is a ``CASE`` expression
    rather than a join.  Overlapping bands are rejected.
    """
    ordered = sorted(bands, key=lambda b: b[0])
    for (lo1, hi1, _), (lo2, _, _) in zip(ordered, ordered[1:]):
        if hi1 is None or hi1 >= lo2:
            raise ValueError(f"rate bands overlap: [{lo1}, {hi1}] and one starting at {lo2}")
    expr = None
    for lo, hi, rate in bands:
        cond = value >= F.lit(lo)
        if hi is not None:
            cond = cond & (value <= F.lit(hi))
        expr = F.when(cond, F.lit(float(rate))) if expr is None else expr.when(cond, F.lit(float(rate)))
    return expr


def impute_expected(df: DataFrame, name: str, rate: Column, out: str) -> DataFrame:
    """Keeps 0 or 1; anything else (missing or invalid) becomes the rate; output double."""
    return df.withColumn(out, F.when(col(name).isin(0, 1), col(name).cast("double")).otherwise(rate))


def impute_bernoulli(df: DataFrame, name: str, rate: Column, key: Column, seed: int,
                     out: str, purpose: str = "impute") -> DataFrame:
    """Missing values become 1 with probability ``rate`` (one keyed draw per row), else 0.

    Present values (valid or not) stay; a missing rate keeps the value missing.
    """
    u = keyed_uniform(seed, purpose, key)
    draw = F.when(rate.isNotNull(), (u < rate).cast("int"))
    return df.withColumn(out, F.when(col(name).isNull(), draw).otherwise(col(name)))


def impute_any(df: DataFrame, name: str, sources: Sequence[Column], out: str) -> DataFrame:
    """Missing values become the largest present source flag; NULL if none is present."""
    return df.withColumn(out, F.coalesce(col(name), F.greatest(*sources)))


def random_flag(df: DataFrame, out: str, key: Column, p: float = 0.5, seed: int = 42,
                purpose: str = "flag") -> DataFrame:
    """Adds an independent 0/1 column, 1 with probability ``p``, keyed for reproducibility."""
    return df.withColumn(out, (keyed_uniform(seed, purpose, key) < F.lit(p)).cast("int"))


__all__ = [
    "band_rate", "clip", "dedupe_first", "drop_incomplete", "drop_sparse_columns", "fill_by_skew",
    "fill_mean", "fill_mode", "filter_zscore", "impute_any", "impute_bernoulli", "impute_expected",
    "iqr_bounds", "mode_values", "random_flag", "repair_above", "repair_domain", "repair_iqr",
    "repair_range",
]
