"""Unpivot tables to long format, so that any number of variables can be processed in one scan and one shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from underwright.functions.numbers import nan_to_null
from underwright.functions.sql import literal, quoted
from underwright.operators.checks import require_columns, require_numeric


def melt(
    df: DataFrame, expressions: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and named expression, with the ``keep`` columns, ``variable`` and ``value``."""
    id_columns = [quoted(name) for name in keep]
    # Positional aliases avoid a collision when a variable has the same name as an ID column.
    wide_df = df.selectExpr(
        *id_columns,
        *(f"{expression} AS _{i}" for i, expression in enumerate(expressions.values())),
    )
    struct_fields = ", ".join(
        f"_{i} AS {quoted(name)}" for i, name in enumerate(expressions)
    )
    return wide_df.selectExpr(
        *id_columns, f"struct({struct_fields}) AS _values"
    ).unpivot(id_columns, "_values.*", "variable", "value")


def melt_numbers(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns as doubles, with null for missing values."""
    require_numeric(df, columns)
    return melt(df, {name: nan_to_null(quoted(name)) for name in columns}, keep)


def melt_levels(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    null_level: str | None = None,
) -> DataFrame:
    """Unpivot categorical columns as strings. Nulls are replaced with ``null_level``, or dropped if it is None."""
    require_columns(df, columns)
    level_exprs = {
        name: f"coalesce(CAST({quoted(name)} AS STRING), {literal(null_level)})"
        for name in columns
    }
    return melt(df, level_exprs, keep).filter("value IS NOT NULL")
