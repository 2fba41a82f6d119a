"""Whitening of embeddings: uncorrelated components of unit variance along the directions of largest variance.

The mean and the covariance are summed up on the cluster, over each distinct vector once.  The covariance, one row and column per
dimension, is then small enough for one machine: Householder reflections make it tridiagonal, bisection
on Sturm counts finds its leading eigenvalues, and inverse iteration their vectors, kept at right angles to one another where
eigenvalues lie close together.  The components go back to every executor, which projects its own rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.staging import Staging
from tablewright.session import read_table

#: Numbers are counted in 256ths.
SCALE = 256
#: The covariance of this many dimensions takes 128 MB.
MOST_DIMENSIONS = 4096
EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(diagonal, off-diagonal, q)`` of ``q.T @ matrix @ q`` for a symmetric matrix, by Householder reflections."""
    a, n = matrix.astype(float), len(matrix)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        norm = np.linalg.norm(v)
        if not norm:
            continue
        v[0] += np.copysign(norm, v[0])
        v /= np.linalg.norm(v)
        rest = a[k + 1:, k + 1:]
        p = rest @ v
        w = 2 * (p - (v @ p) * v)
        rest -= np.outer(v, w) + np.outer(w, v)
        a[k + 1:, k] = a[k, k + 1:] = 0
        a[k + 1, k] = a[k, k + 1] = -np.copysign(norm, v[0])
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return a.diagonal().copy(), a.diagonal(1).copy(), q


def count_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each number: the negative terms of its Sturm sequence."""
    least = EPS * max(np.abs(diagonal).max(), np.abs(off).max(initial=0)) ** 2 * EPS + np.finfo(float).tiny
    term = np.ones_like(at)
    count = np.zeros(len(at), int)
    for d, e in zip(diagonal, np.concatenate([[0.0], off])):
        term = d - at - e * e / term
        term = np.where(np.abs(term) < least, -least, term)
        count += term < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues of a tridiagonal matrix, largest first, each by halving an interval that holds it."""
    around = np.abs(np.concatenate([[0.0], off])) + np.abs(np.concatenate([off, [0.0]]))
    low, high = np.full(k, (diagonal - around).min()), np.full(k, (diagonal + around).max())
    rank = len(diagonal) - 1 - np.arange(k)
    while True:
        middle = (low + high) / 2
        if (high - low <= 2 * EPS * np.maximum(np.abs(middle), EPS)).all():
            return middle
        above = count_below(diagonal, off, middle) <= rank
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray, least: float) -> np.ndarray:
    """Solves ``(tridiagonal - shift) x = right`` by elimination with row exchanges; zero pivots become ``least``."""
    n = len(diagonal)
    rows = np.zeros((n, 3))
    b = right.copy()
    current = np.array([diagonal[0] - shift, off[0] if n > 1 else 0.0, 0.0])
    for k in range(n - 1):
        following = np.array([off[k], diagonal[k + 1] - shift, off[k + 1] if k + 2 < n else 0.0])
        if abs(following[0]) > abs(current[0]):
            current, following = following, current
            b[k], b[k + 1] = b[k + 1], b[k]
        current[0] = current[0] or least
        factor = following[0] / current[0]
        b[k + 1] -= factor * b[k]
        rows[k] = current
        current = np.array([following[1] - factor * current[1], following[2] - factor * current[2], 0.0])
    current[0] = current[0] if abs(current[0]) > least else least
    rows[n - 1] = current
    x = np.zeros(n + 2)
    for k in range(n - 1, -1, -1):
        x[k] = (b[k] - rows[k, 1] * x[k + 1] - rows[k, 2] * x[k + 2]) / rows[k, 0]
    return x[:n]


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """``(eigenvalues, unit eigenvectors as columns)`` of the ``k`` largest eigenvalues above rounding error, largest first."""
    size = np.abs(matrix).max(initial=0)
    if not size:
        return np.zeros(0), np.zeros((len(matrix), 0))
    diagonal, off, q = tridiagonal(matrix / size)
    values = leading_eigenvalues(diagonal, off, min(k, len(matrix)))
    values = values[values > len(matrix) * EPS * values[0] * 4]
    rng, found = np.random.default_rng(0), np.zeros((len(matrix), 0))
    for n, value in enumerate(values):
        close = np.abs(values[:n] - value) <= 1e-3 * values[0]
        x = rng.standard_normal(len(matrix))
        for _ in range(5):
            x = solve_shifted(diagonal, off, value, x / np.linalg.norm(x), EPS)
            for _ in range(2):
                x -= found[:, close] @ (found[:, close].T @ x)
        found = np.column_stack([found, x / np.linalg.norm(x)])
    vectors = q @ found
    return values * size, vectors / np.linalg.norm(vectors, axis=0)


def whole_numbers(vector: Column) -> Column:
    """Each number in 256ths, rounded down; null if the vector is null or holds a null or a number that is not finite."""
    usable = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE)))


def matrix_of(column: pa.Array, dimensions: int) -> np.ndarray:
    """The rows of a list column without nulls, all of one length."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def exact_sums(rows: DataFrame, dimensions: int) -> list[int]:
    """The sum of ``x`` over all rows, per dimension.  Upper and lower halves are added apart, so nothing overflows."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        high, low = np.zeros((2, dimensions), np.int64)
        for batch in batches:
            x = matrix_of(batch.column(0), dimensions)
            high += (x >> 32).sum(axis=0)
            low += (x & 0xFFFFFFFF).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dimensions)), pa.array(high), pa.array(low)], names=["place", "high", "low"])

    halves = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low")]
    parts = rows.select("x").mapInArrow(add_up, "place long, high long, low long").groupBy("place").agg(*halves)
    return [(int(r.high) << 32) + int(r.low) for r in parts.orderBy("place").collect()]


def summed_products(rows: DataFrame, centre: np.ndarray, components: np.ndarray | None = None) -> np.ndarray:
    """The sum of ``y y.T`` over all rows, where ``y`` is ``x - centre``, projected on the components if any are given.

    Every task adds up its own rows, and Spark adds up the tasks' matrices cell by cell.
    """
    dimensions, given = len(centre), rows.sparkSession.sparkContext.broadcast((centre, components))
    k = dimensions if components is None else components.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        middle, along = given.value
        total = np.zeros((k, k))
        for batch in batches:
            y = matrix_of(batch.column(0), dimensions) - middle
            y = y if along is None else y @ along
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k * k)), pa.array(total.ravel())], names=["cell", "part"])

    cells = rows.select("x").mapInArrow(add_up, "cell long, part double").groupBy("cell").agg(F.sum("part").alias("part")).toArrow()
    total = np.zeros(k * k)
    total[cells["cell"].to_numpy()] = cells["part"].to_numpy()
    return total.reshape(k, k)


def squared_deviation(x: np.ndarray, n: int, sums: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """``(sum over dimensions of (n x - sums)^2, whether it fits 64 bits)``.

    64-bit sums wrap around, which leaves them exact wherever the true value fits; a rounded sum tells where it does.
    """
    wrapped = np.array([(s + 2**63) % 2**64 - 2**63 for s in sums], np.int64)
    with np.errstate(over="ignore"):
        exact = ((x * np.int64(n) - wrapped) ** 2).sum(axis=1)
    about = ((x.astype(float) * n - np.array(sums, float)) ** 2).sum(axis=1)
    return exact, (about < 1.5 * 2.0**63) & (exact >= 0)


def whiten(vectors: DataFrame, k: int = 4, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for each usable row and component.

    Numbers count in whole 256ths.  ``whitened`` is the row's place along a component, numbered from 1 by
    falling variance, in standard deviations from the mean; ``explained`` is the component's share of all variance.
    ``n`` counts the distinct vectors, which mean and covariance weigh alike however often each occurs.
    ``deviation`` is the sum over dimensions of ``(n x - sum of all x)^2``, null where it doesn't fit 64 bits.
    ``identity_error`` is how far the covariance of all whitened vectors is from the identity at most.

    Vectors that are null, or hold a null or a number that is not finite, give no rows; shorter ones count as if filled up with
    zeros.  Repeated rows are all returned.  There are fewer than ``k`` components where the vectors vary in fewer
    directions, and so no rows if all are alike or none is left.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    whole = vectors.select(F.col(key).alias("vec_id"), whole_numbers(F.col(vector)).alias("x")).where("x is not null")
    dimensions = whole.agg(F.max(F.size("x"))).first()[0] or 0
    if dimensions > MOST_DIMENSIONS:
        raise ValueError(f"vectors of {dimensions} numbers: the covariance of more than {MOST_DIMENSIONS} is too large for one machine")
    filled = F.when(F.size("x") == dimensions, F.col("x")).otherwise(
        F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(dimensions) - F.size("x"))))
    whole = whole.withColumn("x", filled)

    with Staging(spark, "distinct-vectors") as staging:
        fitted = staging.keep(whole.select("x").distinct())
        n = fitted.count()
        sums = exact_sums(fitted, dimensions) if n else []
        centre = np.array([s / n for s in sums])
        covariance = summed_products(fitted, centre) / n if n else np.zeros((0, 0))
        variances, components = leading_components(covariance, k)
        found = len(variances)
        scaled = components / np.sqrt(variances)
        error = float(np.abs(summed_products(fitted, centre, scaled) / n - np.eye(found)).max()) if found else 0.0
    explained = variances / np.trace(covariance) if found else variances
    given = spark.sparkContext.broadcast((centre, scaled, sums, explained))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        middle, along, totals, shares = given.value
        for batch in batches if found else ():
            x = matrix_of(batch.column("x"), dimensions)
            deviation, fits = squared_deviation(x, n, totals)
            rows = np.repeat(np.arange(len(x)), found)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(rows)), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(rows), n)), pa.array(deviation[rows], mask=~fits[rows]), pa.array(((x - middle) @ along).ravel()),
                pa.array(np.tile(shares, len(x))), pa.array(np.full(len(rows), error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = whole.schema["vec_id"].dataType.simpleString()
    return whole.mapInArrow(project, f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the four directions of largest variance."""
    return whiten(read_table(spark, tables_dir, "embeddings"), 4)
