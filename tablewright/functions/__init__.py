"""Column expressions: missing values, rounding, clock times, keyed random draws."""

from tablewright.functions.columns import (
    bin_values,
    col,
    columns_of_kind,
    hhmm_to_hours,
    is_float,
    keyed_normal,
    keyed_uniform,
    keyed_uniform_open,
    map_values,
    missing,
    normal_quantile,
    present,
    present_value,
    python_tuple_repr,
    q,
    rate_per_hour,
    round_even,
)

__all__ = [
    "bin_values", "col", "columns_of_kind", "hhmm_to_hours", "is_float", "keyed_normal",
    "keyed_uniform", "keyed_uniform_open", "map_values", "missing", "normal_quantile",
    "present", "present_value", "python_tuple_repr", "q", "rate_per_hour", "round_even",
]
