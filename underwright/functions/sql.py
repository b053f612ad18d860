"""Helpers for safely building Spark SQL expression strings."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The dollar sign is escaped because Spark would substitute ${...} before parsing.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Any) -> str:
    """Format a Python value as a SQL literal. Floats keep full double precision; lists and tuples become arrays."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.translate(_STRING_ESCAPES) + "'"
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, (list, tuple, range)):
        return f"array({', '.join(map(literal, value))})"
    return str(value)


def is_one_of(value: str, choices: Iterable[Any]) -> str:
    """Build an IN predicate. It is false if ``choices`` is empty; otherwise a null value yields null."""
    in_list = ", ".join(map(literal, choices))
    return f"{value} IN ({in_list})" if in_list else "false"


def flag(condition: str) -> str:
    """Convert a condition to 1 if it is true and 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE WHEN expression from ``(condition, result)`` pairs, evaluated in order."""
    clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {clauses} ELSE {otherwise} END" if clauses else otherwise


def code_to_label(code: str, codes_by_label: Mapping[str, Iterable[Any]]) -> str:
    """Map a code to its label; null for unmapped codes."""
    return case_when(
        (is_one_of(code, codes), literal(label))
        for label, codes in codes_by_label.items()
    )


def aliased_columns(**expressions: str) -> list[Column]:
    """Build columns for ``select`` or ``agg``, aliasing each expression to its keyword."""
    return [
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns in one projection."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name
