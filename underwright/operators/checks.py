"""Schema validation and data quality checks for analysis and model inputs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, NumericType

from underwright.errors import DataError
from underwright.functions.numbers import nan_to_null
from underwright.functions.sql import literal, quoted

# Each check is a pair of SQL aggregate templates over column {x}: the flagged row count and the pass condition.
_CHECKS = {
    "not_null": ("count_if({x} IS NULL)", "count_if({x} IS NULL) = 0"),
    "weight": ("count(*) - count_if({x} > 0)", "count_if({x} > 0) = count(*)"),
    "target": (
        "count_if({x} NOT IN (0, 1))",
        "count_if({x} NOT IN (0, 1)) = 0 OR count_if({x} >= 0 AND {x} <= 1) = count(*)",
    ),
    "two_classes": ("0L", "coalesce(min({x}) < max({x}), false)"),
}
ALL_CHECKS = tuple(_CHECKS)


def columns_of_type(
    df: DataFrame, data_type: type[DataType], excluding: Iterable[str] = ()
) -> list[str]:
    excluded = set(excluding)
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_type) and field.name not in excluded
    ]


def require_columns(
    df: DataFrame, columns: Iterable[str], description: str = "the input"
) -> DataFrame:
    """Return ``df`` if it has all the columns; otherwise raise ``DataError`` listing the missing ones."""
    available_cols = {name.lower() for name in df.columns}
    missing_cols = [
        name for name in dict.fromkeys(columns) if name.lower() not in available_cols
    ]
    if missing_cols:
        raise DataError(f"{description} lacks the columns {', '.join(missing_cols)}")
    return df


def select_required(
    df: DataFrame, columns: Sequence[str], description: str = "the input"
) -> DataFrame:
    return require_columns(df, columns, description).selectExpr(*map(quoted, columns))


def require_numeric(df: DataFrame, columns: Iterable[str]) -> None:
    columns = list(columns)
    numeric_cols = {
        name.lower()
        for name in columns_of_type(require_columns(df, columns), NumericType)
    }
    non_numeric_cols = [name for name in columns if name.lower() not in numeric_cols]
    if non_numeric_cols:
        raise DataError(f"the columns {', '.join(non_numeric_cols)} are not numeric")


def check_values(df: DataFrame, checks: Mapping[str, Sequence[str]]) -> DataFrame:
    """Run the named checks on each column in a single pass and return ``column_name, check_name, n_flagged, passed``.

    ``not_null`` requires no missing values, ``weight`` only positive values, and ``two_classes`` at least two distinct
    values. ``target`` requires that all values are 0, 1 or missing, or that all are non-null probabilities.
    """
    unknown_checks = {name for names in checks.values() for name in names} - set(
        _CHECKS
    )
    if unknown_checks:
        raise ValueError(
            f"unknown checks {sorted(unknown_checks)}; choose from {ALL_CHECKS}"
        )
    require_columns(df, checks)
    require_numeric(
        df,
        [
            column
            for column, names in checks.items()
            if {"weight", "target"} & set(names)
        ],
    )

    numeric_cols = columns_of_type(df, NumericType)
    value_exprs = [
        f"{nan_to_null(quoted(name)) if name in numeric_cols else quoted(name)} AS {quoted(name)}"
        for name in checks
    ]
    result_exprs = [
        f"struct({literal(column)} AS column_name, {literal(name)} AS check_name, "
        f"{flagged_sql.format(x=quoted(column))} AS n_flagged, {passed_sql.format(x=quoted(column))} AS passed)"
        for column, names in checks.items()
        for name, (flagged_sql, passed_sql) in _CHECKS.items()
        if name in names
    ]
    return (
        df.selectExpr(*value_exprs)
        .selectExpr(f"array({', '.join(result_exprs)}) AS results")
        .selectExpr("inline(results)")
    )


def enforce_checks(df: DataFrame, checks: Mapping[str, Sequence[str]]) -> None:
    """Run ``check_values`` and, if any check fails, raise ``DataError`` naming the column and the check."""
    failures = [row for row in check_values(df, checks).collect() if not row.passed]
    if failures:
        raise DataError(
            "; ".join(
                f"{row.column_name} fails the {row.check_name} check ({row.n_flagged} rows)"
                for row in failures
            )
        )
