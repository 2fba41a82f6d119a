"""Ordering, limits, samples and splits.

Random choices use ``keyed_uniform``: a draw that depends only on the seed, a
purpose string and the row key, so samples and splits are the same under any
partitioning and after task retries.  Exact-size choices take the smallest draws: counts
per range of draws narrow down where to cut, and then every row is judged in place.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import col, keyed_uniform
from tablewright.operators.ranking import global_rank


def top_k(df: DataFrame, order: Sequence[Column], k: int | None = None) -> DataFrame:
    """Sorted rows, or the best ``k`` of them (Spark keeps only k rows per task)."""
    out = df.orderBy(*order)
    return out.limit(k) if k is not None else out


def drop_last(df: DataFrame, n: int, order_by: str) -> DataFrame:
    """Removes the last ``n`` rows in ``order_by`` order (anti-join with the top n)."""
    last = df.select(order_by).orderBy(F.col(order_by).desc()).limit(n)
    return df.join(F.broadcast(last), order_by, "left_anti")


def copy_key(df: DataFrame, key: str) -> Column:
    """A key for random draws that tells repeated rows apart.

    The first row of each ``key`` has the key itself, later ones have their number behind it.  Rows that
    share a key are numbered by their contents, so equal rows may swap numbers, which changes nothing.
    """
    number = F.row_number().over(Window.partitionBy(key).orderBy(F.xxhash64(*[col(c) for c in df.columns])))
    return F.when(number == 1, col(key).cast("string")).otherwise(F.concat_ws("#", col(key), number))


#: Keys with more copies than this are numbered before they are drawn.
COPIES_DRAWN = 16


def drawn_below(df: DataFrame, fraction: float, key: Column | str, seed: int, purpose: str) -> DataFrame:
    """Rows whose keyed draw is below ``fraction``, with the draw as ``_u`` and the key as ``_k``.

    ``key`` is an expression that differs on every row, or the name of a column whose repeated values are drawn on their own, as by
    ``copy_key``.  In that case a first filter keeps the keys of which any copy can be drawn, so only those rows are shuffled and
    numbered; it needs the largest number of copies, for which keys alone are counted.
    """
    if not isinstance(key, Column):
        copies = df.groupBy(col(key)).count().agg(F.max("count")).first()[0] or 1
        if copies <= COPIES_DRAWN:
            name = col(key).cast("string")
            keys = [name] + [F.concat_ws("#", name, F.lit(i)) for i in range(2, copies + 1)]
            df = df.where(F.least(*[keyed_uniform(seed, purpose, k) for k in keys], F.lit(1.0)) < F.lit(fraction))
        if copies > 1:
            number = F.xxhash64(*[col(c) for c in df.columns])
            df = global_rank(df.withColumn("_order", number), ["_order"], [key], "_copy").drop("_order") if copies > COPIES_DRAWN else df.withColumn(
                "_copy", F.row_number().over(Window.partitionBy(col(key)).orderBy(number)))
            key = F.when(F.col("_copy") == 1, col(key).cast("string")).otherwise(F.concat_ws("#", col(key), "_copy"))
        else:
            key = col(key).cast("string")
    return df.withColumns({"_k": key, "_u": keyed_uniform(seed, purpose, key)}).where(F.col("_u") < F.lit(fraction)).drop("_copy")


def sample_fraction(df: DataFrame, fraction: float, key: Column | str, seed: int = 42,
                    purpose: str = "sample") -> DataFrame:
    """Bernoulli sample: each row kept when its keyed draw is below ``fraction``; ``key`` as in ``drawn_below``."""
    return drawn_below(df, fraction, key, seed, purpose).drop("_u", "_k")


def sample_n(df: DataFrame, n: int, key: Column | str, seed: int = 1, purpose: str = "sample_n") -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement: the n smallest ``(draw, key)``; ``key`` as in ``drawn_below``.

    A threshold on the draw first keeps a little more than n rows in parallel;
    only those are ordered.  If too few pass (unlikely), the threshold is raised.
    """
    total = df.count()
    if total <= n:
        return df
    share = (n + 6.0 * math.sqrt(n) + 16.0) / total
    while True:
        drawn = drawn_below(df, min(2.0, share), key, seed, purpose)
        if share > 1.0 or drawn.count() >= n:
            return drawn.orderBy("_u", "_k").limit(n).drop("_u", "_k")
        share *= 2.0


def random_split(df: DataFrame, test_fraction: float, key: Column, seed: int = 42,
                 purpose: str = "split", name: str = "split") -> DataFrame:
    """Adds ``split`` = 'test' with probability ``test_fraction``, else 'train'."""
    u = keyed_uniform(seed, purpose, key)
    return df.withColumn(name, F.when(u < F.lit(test_fraction), "test").otherwise("train"))


#: A keyed draw is a whole number of this many bits, divided by their range.
DRAW_BITS = 32


def smallest_draws(df: DataFrame, quotas: Mapping, group: Column, key: Column, seed: int, purpose: str) -> Column:
    """A condition that holds for ``quotas[g]`` rows of each group ``g``: those with the smallest ``(draw, key)``.

    Groups must be few.  Draws are counted by their upper bits, and where the quota ends by their lower
    bits too, which tells the last draw to take.  Only rows that share this very draw are ever ordered.
    """
    draw = (keyed_uniform(seed, purpose, key) * F.lit(2.0 ** DRAW_BITS)).cast("long")
    draws = df.select(group.alias("g"), draw.alias("d"), key.alias("k"))
    left = {g: q for g, q in quotas.items() if q > 0}

    def narrow(rows: DataFrame, part: Column) -> dict:
        """The part of the draws in which each group's quota ends, and whether it takes in the whole part."""
        counts, ends = rows.groupBy("g", part.alias("part")).count().collect(), {}
        for g, part_, n in sorted(counts, key=lambda r: r["part"]):
            if g in left and g not in ends:
                if left[g] > n:
                    left[g] -= n
                else:
                    ends[g] = (part_, left[g] == n)
        return ends

    def any_of(ends: Mapping, part: Column) -> Column:
        same = [F.col("g").eqNullSafe(F.lit(g)) & (part == F.lit(end)) for g, (end, _) in ends.items()]
        return reduce(Column.__or__, same, F.lit(False))

    upper = F.shiftright("d", DRAW_BITS // 2)
    last = narrow(draws.where(any_of(ends, upper)), F.col("d")) if (ends := narrow(draws, upper)) else {}
    taken = F.lit(False)
    for g, (end, whole) in last.items():
        within = draw <= F.lit(end)
        if not whole:
            tied = draws.where(any_of({g: (end, False)}, F.col("d"))).orderBy("k").limit(left[g]).agg(F.max("k")).first()[0]
            within = (draw < F.lit(end)) | ((draw == F.lit(end)) & (key <= F.lit(tied)))
        taken = taken | (group.eqNullSafe(F.lit(g)) & within)
    return taken


def exact_split(df: DataFrame, test_fraction: float, key: Column, seed: int = 42,
                purpose: str = "split", name: str = "split") -> DataFrame:
    """Exactly ``ceil(n * test_fraction)`` rows go to 'test': the smallest ``(draw, key)``."""
    quota = math.ceil(df.count() * test_fraction - 1e-9)
    chosen = smallest_draws(df, {0: quota}, F.lit(0), key, seed, purpose)
    return df.withColumn(name, F.when(chosen, "test").otherwise("train"))


def largest_remainder(sizes: dict, total: int) -> dict:
    """Integer quotas proportional to ``sizes`` summing to ``total`` (largest remainder).

    Ties in the fractional part go to the smaller class value.
    """
    n = sum(sizes.values())
    if n == 0:
        return {k: 0 for k in sizes}
    raw = {k: total * v / n for k, v in sizes.items()}
    quota = {k: int(math.floor(r)) for k, r in raw.items()}
    left = total - sum(quota.values())
    order = sorted(sizes, key=lambda k: (-(raw[k] - quota[k]), k))
    for k in order[:left]:
        quota[k] += 1
    return quota


def stratified_split(df: DataFrame, label: str, test_fraction: float, key: Column,
                     seed: int = 42, purpose: str = "stratified", name: str = "split") -> DataFrame:
    """As ``exact_split``, with each class given its proportional, largest-remainder quota."""
    sizes = {r[0]: r[1] for r in df.groupBy(label).count().collect()}  # one row per class
    n = sum(sizes.values())
    n_test = math.ceil(n * test_fraction - 1e-9)
    chosen = smallest_draws(df, largest_remainder(sizes, n_test), col(label), key, seed, purpose)
    return df.withColumn(name, F.when(chosen, "test").otherwise("train"))


def fold_column(df: DataFrame, label: str | None, folds: int, key: Column, seed: int = 42,
                purpose: str = "folds", name: str = "fold") -> DataFrame:
    """Fold numbers 0..folds-1; with ``label``, rows are dealt out within each class in
    draw order, so every fold gets an even share of each class."""
    tagged = df.withColumn("_u", keyed_uniform(seed, purpose, key)).withColumn("_k", key)
    by = [label] if label else []
    ranked = global_rank(tagged, ["_u", "_k"], by=by, name="_r")
    return ranked.withColumn(name, ((F.col("_r") - 1) % folds).cast("int")).drop("_u", "_k", "_r")
