"""Small builders for the DuckDB statements that state what some jobs return.

The statements are used as independent checks of the Spark jobs: DuckDB runs them
over the same tables, registered as views under their own names.
"""

from __future__ import annotations

from collections.abc import Sequence


def ident(name: str) -> str:
    """A double-quoted SQL identifier."""
    return '"' + name.replace('"', '""') + '"'


def lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def present(name: str, is_float: bool) -> str:
    """SQL test that a value is present (not NULL, not NaN for floats)."""
    c = ident(name)
    return f"({c} IS NOT NULL AND NOT isnan({c}))" if is_float else f"({c} IS NOT NULL)"


def value(name: str, is_float: bool) -> str:
    """The value with NaN read as NULL."""
    c = ident(name)
    return f"(CASE WHEN NOT isnan({c}) THEN {c} END)" if is_float else c


def union_all(parts: Sequence[str]) -> str:
    return "\nUNION ALL\n".join(parts)
