"""Column expressions shared by the jobs.

Everything here returns a ``Column`` built from built-in Spark SQL functions, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)
INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def q(name: str) -> str:
    """Backtick-quote a column name so names such as ``ekgday(day`` or ``a*b`` work."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(q(name))


def field_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def is_float(df: DataFrame, name: str) -> bool:
    return isinstance(field_type(df, name), FLOAT_TYPES)


def columns_of_kind(df: DataFrame, kind: str, exclude: Iterable[str] = ()) -> list[str]:
    """Columns whose type is ``numeric``, ``integral``, ``float`` or ``string``."""
    kinds = {"numeric": NUMERIC_TYPES, "integral": INTEGRAL_TYPES, "float": FLOAT_TYPES,
             "string": (T.StringType,)}
    wanted = kinds[kind]
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, wanted) and f.name not in skip]


def missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN for float columns (``isnan`` is only applied to floats)."""
    c = col(name)
    if is_float(df, name):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(df: DataFrame, name: str) -> Column:
    return ~missing(df, name)


def present_value(df: DataFrame, name: str) -> Column:
    """The value, with NaN turned into NULL so that aggregates skip it."""
    c = col(name)
    if is_float(df, name):
        return F.when(~F.isnan(c), c)
    return c


def round_even(c: Column, decimals: int = 2) -> Column:
    """Half-to-even rounding of ``c * 10^d`` to an integer, divided back by ``10^d``."""
    scale = float(10 ** decimals)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def hhmm_to_hours(c: Column) -> Column:
    """Clock time written as HHMM to decimal hours: ``floor(t/100) + (t % 100)/60``."""
    return F.floor(c / 100).cast("double") + (c % 100).cast("double") / F.lit(60.0)


def rate_per_hour(amount: Column, minutes: Column) -> Column:
    """``amount / (minutes / 60)``; NULL when minutes is zero or either side is NULL."""
    return F.when(minutes != 0, amount.cast("double") / (minutes.cast("double") / F.lit(60.0)))


def map_values(c: Column, mapping: Mapping) -> Column:
    """Code to label; unmapped values pass through as their decimal string."""
    pairs = []
    for k, v in mapping.items():
        pairs.extend([F.lit(k), F.lit(v)])
    lookup = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(lookup, c), c.cast("string"))


def bin_values(c: Column, edges: Sequence[float], labels: Sequence | None = None,
               outside: str = "null") -> Column:
    """Left-closed bins ``edges[k] <= x < edges[k+1]``.

    ``outside="null"`` gives NULL beyond the edges; ``outside="clip"`` puts such values
    into the first or last bin.
    """
    labels = list(range(len(edges) - 1)) if labels is None else list(labels)
    expr = None
    for k in range(len(edges) - 1):
        cond = (c >= F.lit(edges[k])) & (c < F.lit(edges[k + 1]))
        expr = F.when(cond, F.lit(labels[k])) if expr is None else expr.when(cond, F.lit(labels[k]))
    if outside == "clip":
        expr = expr.when(c < F.lit(edges[0]), F.lit(labels[0])).when(
            c >= F.lit(edges[-1]), F.lit(labels[-1]))
    return expr


def keyed_uniform(seed: int, purpose: str, *keys: Column) -> Column:
    """A uniform draw in [0, 1) that depends only on (seed, purpose, key).

    The first 8 hex digits of ``md5("<seed>:<purpose>:<key>")`` divided by 2^32.  It
    does not depend on partitioning, ordering or task retries, and a different
    ``purpose`` gives an independent stream for each use.
    """
    parts = [F.lit(str(seed)), F.lit(purpose)] + [k.cast("string") for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def keyed_uniform_open(seed: int, purpose: str, *keys: Column) -> Column:
    """As ``keyed_uniform`` but in (0, 1): the numerator gets +0.5, so logs are finite."""
    parts = [F.lit(str(seed)), F.lit(purpose)] + [k.cast("string") for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + F.lit(0.5)) / F.lit(4294967296.0)


def keyed_normal(seed: int, purpose: str, *keys: Column) -> Column:
    """A standard normal draw by Box-Muller on two independent keyed uniforms."""
    u1 = keyed_uniform_open(seed, purpose + ":a", *keys)
    u2 = keyed_uniform_open(seed, purpose + ":b", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


# Coefficients of the rational approximation to the standard normal quantile
# function by P. J. Acklam (relative error below 1.15e-9).
_ACKLAM_A = [-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02,
             1.383577518672690e+02, -3.066479806614716e+01, 2.506628277459239e+00]
_ACKLAM_B = [-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02,
             6.680131188771972e+01, -1.328068155288572e+01]
_ACKLAM_C = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00,
             -2.549732539343734e+00, 4.374664141464968e+00, 2.938163982698783e+00]
_ACKLAM_D = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00,
             3.754408661907416e+00]
_ACKLAM_LOW = 0.02425


def _horner(coefs: Sequence[float], x: Column) -> Column:
    acc = F.lit(coefs[0])
    for c in coefs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def normal_quantile(p: Column) -> Column:
    """Standard normal quantile (inverse CDF) of ``p`` in (0, 1), as a column expression."""
    ql = F.sqrt(F.lit(-2.0) * F.log(p))
    qh = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - p))
    qc = p - F.lit(0.5)
    r = qc * qc
    low = _horner(_ACKLAM_C, ql) / (_horner(_ACKLAM_D, ql) * ql + F.lit(1.0))
    high = -_horner(_ACKLAM_C, qh) / (_horner(_ACKLAM_D, qh) * qh + F.lit(1.0))
    central = _horner(_ACKLAM_A, r) * qc / (_horner(_ACKLAM_B, r) * r + F.lit(1.0))
    return (F.when(p < F.lit(_ACKLAM_LOW), low)
            .when(p > F.lit(1.0 - _ACKLAM_LOW), high)
            .otherwise(central))


def python_tuple_repr(word: Column, n: Column) -> Column:
    """Render ``(word, n)`` the way Python prints a ``(str, int)`` tuple.

    Python quotes with single quotes unless the text holds a single quote and no
    double quote; backslash, tab, newline and carriage return are escaped.
    """
    escaped = F.regexp_replace(word, r"\\", r"\\\\")
    escaped = F.regexp_replace(escaped, "\t", r"\\t")
    escaped = F.regexp_replace(escaped, "\r", r"\\r")
    escaped = F.regexp_replace(escaped, "\n", r"\\n")
    use_double = F.instr(word, "'").cast("boolean") & ~F.instr(word, '"').cast("boolean")
    single = F.concat(F.lit("'"), F.regexp_replace(escaped, "'", r"\\'"), F.lit("'"))
    double = F.concat(F.lit('"'), escaped, F.lit('"'))
    quoted = F.when(use_double, double).otherwise(single)
    return F.concat(F.lit("("), quoted, F.lit(", "), n.cast("string"), F.lit(")"))
