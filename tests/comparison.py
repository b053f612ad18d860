"""Independent reference results for validating jobs, and order-insensitive table assertions."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def pairwise_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    """Compute the AUC by comparing the scores of every positive-negative pair."""
    return (
        float(np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1)
        / 2
    )


def _sort_key(row: Sequence[Any]) -> tuple:
    exact_values = [
        str(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _values_equal(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence[Any]], expected: Iterable[Sequence[Any]]
) -> None:
    """Assert that the rows match, ignoring order. Floats are compared with a tolerance; NaN never compares equal."""
    actual_rows = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:5]}"
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} instead of {right}"


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str | Path) -> None:
    columns, rows = run_sql(query, data_dir)
    assert actual.columns == columns
    assert_rows_equal(actual, rows)
