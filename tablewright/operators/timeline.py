"""Sums around a point in time, sums over a later stretch of time, and sums up to a date.

None pairs rows with rows, so many events at one time cost no more than as many at different times.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.columns import col

#: A cell of time is this many times as long as the reach, so about one row in fifty is needed in two cells.
REACHES_PER_CELL = 100


def sum_nearby(df: DataFrame, at: str, value: str, reach: int, by: Sequence[str] = (), name: str = "nearby") -> DataFrame:
    """Adds ``name``: the sum of ``value`` over rows of the same group whose ``at`` differs by at most ``reach``.

    ``at`` is a whole number, such as a minute; the row itself counts.  A group's time is cut into cells, and rows near
    a border are copied to the cell behind it, so a busy group is spread over all tasks.
    """
    length = F.lit(REACHES_PER_CELL * max(1, reach))
    place = col(at).cast("long")
    first, last = (F.floor((place + step) / length) for step in (-reach, reach))
    cells = df.withColumns({"_own": F.floor(place / length), "_cell": F.explode(F.array_distinct(F.array(first, last)))})
    around = Window.partitionBy(*[col(b) for b in by], "_cell").orderBy(place).rangeBetween(-reach, reach)
    return cells.withColumn(name, F.sum(col(value)).over(around)).where("_cell = _own").drop("_cell", "_own")


#: Groups are handled in this many bundles per cell of time, so that many small groups cost few calls.
BUNDLES = 64


def sums_ahead(points: DataFrame, asks: DataFrame, by: Sequence[str], first: int, last: int, sums: Sequence[str],
               below: str, unlike: str | None = None) -> DataFrame:
    """For each row of ``asks``, the ``sums`` over points of its group that lie ``first`` to ``last`` time units after it.

    Both tables have the columns ``by``, a whole number ``at`` and a number ``place``; the ``sums`` are of whole numbers.
    ``below_<below>`` is the sum of ``below`` over those points alone whose ``place`` is less than that of the ask; points
    without a place never are.  With ``unlike``, a column of both tables, points that agree with the ask in it don't count.

    Points are never paired with asks.  Each group's time is cut into cells, and points near a border are copied to the cell
    before it, so a busy group is spread over all tasks and each row is sent once.
    """
    length = F.lit(REACHES_PER_CELL * max(1, last - first))
    start = F.col("at").cast("long")
    bundle = F.pmod(F.xxhash64(*[col(b) for b in by]), F.lit(BUNDLES)).alias("_bundle")
    cells = F.array_distinct(F.array(F.floor((start - (last - first)) / length), F.floor(start / length)))
    keys = [*by, *([unlike] if unlike else [])]
    # Each side gets columns of its own by alias, since both may come from one table.
    near = points.where("at is not null").select(bundle, F.explode(cells).alias("_cell"), *[col(k).alias(k) for k in keys], start.alias("at"),
                         F.col("place").cast("double").alias("place"), *[col(s).cast("long").alias(s) for s in sums])
    asked = asks.where("at is not null").select(bundle, F.floor((start + first) / length).alias("_cell"), *[col(c).alias(c) for c in asks.columns])
    own, names = asks.columns, [*sums, f"below_{below}"]
    schema = T.StructType([*asks.schema.fields, *[T.StructField(n, T.LongType()) for n in names]])

    def add_up(there: pa.Table, here: pa.Table) -> pa.Table:
        found = _sums_in_cell(there, here, by, first, last, sums, below)
        if unlike:
            found = [a - b for a, b in zip(found, _sums_in_cell(there, here, keys, first, last, sums, below))]
        out = here.select(own)
        for name, values in zip(names, found):
            out = out.append_column(name, pa.array(values))
        return out

    return near.groupBy("_bundle", "_cell").cogroup(asked.groupBy("_bundle", "_cell")).applyInArrow(add_up, schema)


def _sums_in_cell(points: pa.Table, asks: pa.Table, by: Sequence[str], first: int, last: int, sums: Sequence[str],
                  below: str) -> list[np.ndarray]:
    """The columns that ``sums_ahead`` adds, for the points and asks of one cell."""
    n = len(points)
    if not n or not len(asks):
        return [np.zeros(len(asks), dtype=np.int64) for _ in range(len(sums) + 1)]
    group = np.zeros(n + len(asks), dtype=np.int64)
    for b in by:
        both = pa.chunked_array([*points[b].chunks, *asks[b].cast(points[b].type).chunks]).combine_chunks()
        codes = both.dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)
        # Numbered anew for each column, so that the numbers stay small.
        group = np.unique(group * (int(codes.max()) + 1) + codes, return_inverse=True)[1]
    at, asked = points["at"].to_numpy(), asks["at"].to_numpy().astype(np.int64)
    base = min(at.min(), asked.min() + first)
    span = max(at.max(), asked.max() + last) - base + 1
    key = group[:n] * span + at - base
    order = np.argsort(key, kind="stable")
    key, start = key[order], group[n:] * span + asked - base
    left, right = np.searchsorted(key, start + first), np.searchsorted(key, start + last, side="right")
    found, values = [], {s: points[s].fill_null(0).to_numpy()[order] for s in {*sums, below}}
    for s in sums:
        so_far = np.concatenate([[0], np.cumsum(values[s])])
        found.append(so_far[right] - so_far[left])
    # A missing place becomes NaN, which sorts last: above every place of an ask, and as an ask below none.
    place = points["place"].to_numpy()[order]
    limit = asks["place"].cast(pa.float64()).to_numpy()
    places, rank = np.unique(place, return_inverse=True)
    most = np.where(np.isnan(limit), 0, np.searchsorted(places, limit))
    return [*found, sum_of_lower(rank, values[below], left, right, most)]


def sum_of_lower(ranks: np.ndarray, weights: np.ndarray, left: np.ndarray, right: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """For each stretch ``left`` to ``right`` (excluded) of ``ranks``, the sum of ``weights`` where the rank is below ``limit``.

    Ranks are sorted by one binary digit after another, from the highest, and each stretch is followed to where its
    ranks go (a wavelet matrix), so a stretch costs a few steps however long it is.
    """
    total = np.zeros(len(left), dtype=np.int64)
    for digit in reversed(range(int(max(ranks.max(), limit.max())).bit_length())):
        low = (ranks >> digit) & 1 == 0
        lows = np.concatenate([[0], np.cumsum(low)])
        sums = np.concatenate([[0], np.cumsum(np.where(low, weights, 0))])
        high = (limit >> digit) & 1 == 1
        total += np.where(high, sums[right] - sums[left], 0)
        left, right = (np.where(high, lows[-1] + x - lows[x], lows[x]) for x in (left, right))
        ranks, weights = (np.concatenate([x[low], x[~low]]) for x in (ranks, weights))
    return total


def totals_as_of(changes: DataFrame, calendar: DataFrame, by: Sequence[str], at: str, sums: Sequence[str]) -> DataFrame:
    """For each group and date of ``calendar``, the ``sums`` over the group's changes up to and including that date.

    Returns ``by..., at, sums...`` and ``total_<sum>``, each sum over all dates.  Changes must lie on dates of the calendar.
    Only one row per group and date is ever sorted, however many changes there are.
    """
    keys = [*by, at]
    dates = calendar.select(*keys, *[F.lit(0).cast(changes.schema[s].dataType).alias(s) for s in sums])
    steps = changes.select(*keys, *sums).union(dates).groupBy(*keys).agg(*[F.sum(s).alias(s) for s in sums])
    group = Window.partitionBy(*by)
    so_far = group.orderBy(at).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return steps.select(*keys, *[F.sum(s).over(so_far).alias(s) for s in sums], *[F.sum(s).over(group).alias(f"total_{s}") for s in sums])
