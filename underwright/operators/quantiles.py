"""Exact quantiles for any number of variables, without sorting or shuffling their values.

Spark's ``percentile`` collects all distinct values of a variable in one task. Here the first pass builds a histogram
of narrow ranges to locate the range containing each requested rank. Later passes filter to those ranges and
subdivide them. Each pass is a map-side aggregation with a bounded result, regardless of data volume or ties.
Integers and amounts take one or two passes; a trillion distinct values take four or five.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from underwright.functions.numbers import truncate_precision, nan_to_null
from underwright.functions.sql import aliased_columns, quoted, with_columns
from underwright.operators.checks import require_numeric
from underwright.operators.reshape import melt
from underwright.sources.tables import create_local_table

HALF = Fraction(1, 2)
QUARTILES = (Fraction(1, 4), HALF, Fraction(3, 4))

# Leading bits kept in the first pass: 64 ranges per power of two, and one range per integer up to 128.
_FIRST_PASS_BITS = 7

# Later passes return about this many ranges in total, but split each selected range at least _MIN_PARTS ways.
_RANGES_PER_PASS = 100_000
_MIN_PARTS = 64


def quantile_probabilities(num_bins: int) -> list[Fraction]:
    """Return the probabilities 0, 1/num_bins, ... 1 as fractions, so that integer ranks have no rounding error."""
    if num_bins < 1:
        raise ValueError("the number of parts must be at least 1")
    return [Fraction(step, num_bins) for step in range(num_bins + 1)]


def get_bounding_ranks(probability: Fraction, count: int) -> tuple[int, int, float]:
    """Return the zero-based ranks on either side of position p(n-1), and the interpolation weight."""
    position = probability * (count - 1)
    return math.floor(position), math.ceil(position), float(position % 1)


def interpolate(low: float, high: float, weight: float) -> float | None:
    """Interpolate linearly. An infinite bound propagates to the result; opposite infinities return None."""
    if low == high:
        return low
    value = (
        low + (high - low) * weight
        if math.isfinite(high - low)
        else low * (1 - weight) + high * weight
    )
    return None if math.isnan(value) else value


def _assign_buckets(values: DataFrame) -> DataFrame:
    """Add the first-pass range as ``bucket``, hashed to a single long so that it is a cheap grouping and join key."""
    bucket_expr = f"xxhash64(variable, {truncate_precision('value', _FIRST_PASS_BITS)})"
    return with_columns(values.where("value IS NOT NULL"), bucket=bucket_expr)


class OrderStatistics:
    """Counts, min/max and values at exact ranks for each variable of a long-format ``variable, value`` table.

    Nulls are ignored. ``weight`` names a column of row counts if the table is pre-aggregated.
    The table is scanned once per pass, so materialize it first if it is expensive to compute. The optional ``only``
    callback returns the same table for a subset of variables, so later passes can skip columns with resolved ranks.
    """

    def __init__(
        self,
        values: DataFrame,
        weight: str | None = None,
        only: Callable[[Iterable[str]], DataFrame] | None = None,
    ):
        self._only = only or (lambda variables: values)
        self._size = f"sum({weight})" if weight else "count(*)"
        self._ranges: dict[str, pd.DataFrame] = {}
        self._keep(self._tally(_assign_buckets(values), ["variable", "bucket"]))

    @classmethod
    def of_expressions(
        cls, df: DataFrame, expressions: Mapping[str, str]
    ) -> OrderStatistics:
        """Build statistics for named expressions over a wide table. Each must be a double, null where missing."""
        return cls(
            melt(df, expressions),
            only=lambda names: melt(df, {name: expressions[name] for name in names}),
        )

    @classmethod
    def of_columns(cls, df: DataFrame, columns: Sequence[str]) -> OrderStatistics:
        require_numeric(df, columns)
        return cls.of_expressions(
            df, {name: nan_to_null(quoted(name)) for name in columns}
        )

    @property
    def variables(self) -> list[str]:
        """The variables with at least one non-null value."""
        return list(self._ranges)

    def count(self, variable: str) -> int:
        return (
            int(self._ranges[variable]["end"].iat[-1])
            if variable in self._ranges
            else 0
        )

    def extremes(self, variable: str) -> tuple[float, float]:
        ranges = self._ranges[variable]
        return float(ranges["low"].iat[0]), float(ranges["high"].iat[-1])

    def values_if_fewer(self, limit: int) -> dict[str, list[float]]:
        """Return the sorted distinct values of each variable whose cardinality is below ``limit``."""
        while True:
            multi_valued = {
                name: set(ranges.index[ranges["low"] < ranges["high"]])
                for name, ranges in self._ranges.items()
            }
            candidates = [
                name
                for name, ranges in self._ranges.items()
                if len(ranges) + len(multi_valued[name]) < limit
            ]
            unresolved = {
                name: multi_valued[name] for name in candidates if multi_valued[name]
            }
            if not unresolved:
                return {name: self._ranges[name]["low"].tolist() for name in candidates}
            self._divide(unresolved)

    def at_ranks(
        self, variable_ranks: Iterable[tuple[str, int]]
    ) -> dict[tuple[str, int], float]:
        """Return the value at each ``(variable, rank)``. Ranks are zero-based, in ascending order."""
        resolved: dict[tuple[str, int], float] = {}
        pending = set(variable_ranks)
        while pending:
            unresolved: dict[str, set[int]] = {}
            for variable, rank in pending:
                ranges = self._ranges[variable]
                index = int(ranges["end"].searchsorted(rank, side="right"))
                low, high, size, end = (
                    ranges[column].iat[index]
                    for column in ("low", "high", "size", "end")
                )
                if low == high or rank == end - size:
                    resolved[variable, rank] = float(low)
                elif rank == end - 1:
                    resolved[variable, rank] = float(high)
                else:
                    unresolved.setdefault(variable, set()).add(index)
            pending -= resolved.keys()
            if unresolved:
                self._divide(unresolved)
        return resolved

    def quantiles(
        self, requested: Mapping[str, Sequence[Fraction]]
    ) -> dict[str, list[float | None]]:
        """Return each variable's quantiles, interpolated linearly at position p(n-1); None if it has no values."""
        counts = {name: self.count(name) for name in requested}
        bounds = {
            name: [get_bounding_ranks(p, count) for p in requested[name]]
            for name, count in counts.items()
            if count
        }
        values = self.at_ranks(
            (name, rank)
            for name in bounds
            for *ranks, _ in bounds[name]
            for rank in ranks
        )
        quantiles = {
            name: [None] * len(probabilities)
            for name, probabilities in requested.items()
        }
        for name, positions in bounds.items():
            quantiles[name] = [
                interpolate(values[name, low], values[name, high], weight)
                for low, high, weight in positions
            ]
        return quantiles

    def _tally(self, values: DataFrame, keys: Sequence[str]) -> pd.DataFrame:
        ranges = values.groupBy(*keys).agg(
            *aliased_columns(low="min(value)", high="max(value)", size=self._size)
        )
        return (
            ranges.select("variable", "bucket", "low", "high", "size")
            .toArrow()
            .to_pandas()
        )

    def _keep(self, ranges: pd.DataFrame) -> None:
        for variable, variable_ranges in ranges.groupby("variable"):
            sorted_ranges = variable_ranges.sort_values("low", ignore_index=True)
            self._ranges[variable] = sorted_ranges.assign(
                end=sorted_ranges["size"].cumsum()
            )

    def _divide(self, range_indexes: Mapping[str, set[int]]) -> None:
        """Run another pass to split the selected ranges into finer ones, or into single values if they have few rows."""
        coarse_ranges = pd.concat(
            self._ranges[name].loc[sorted(indexes)]
            for name, indexes in range_indexes.items()
        )
        unchanged_ranges = [
            self._ranges[name].drop(index=indexes)
            for name, indexes in range_indexes.items()
        ]
        num_splits = max(_MIN_PARTS, _RANGES_PER_PASS // len(coarse_ranges))
        values = _assign_buckets(self._only(sorted(range_indexes)))
        target_ranges = create_local_table(
            values.sparkSession,
            coarse_ranges[["bucket", "low", "high", "size"]].itertuples(index=False),
            "bucket bigint, _low double, _high double, _size bigint",
        )
        values_in_range = values.join(F.broadcast(target_ranges), "bucket").where(
            "value BETWEEN _low AND _high"
        )
        subrange_expr = f"IF(_size <= {num_splits}, value, rint((value - _low) / (_high - _low) * {num_splits}))"
        refined_ranges = self._tally(
            with_columns(values_in_range, _part=subrange_expr),
            ["variable", "bucket", "_low", "_part"],
        )
        self._keep(
            pd.concat(
                [
                    *(ranges for ranges in unchanged_ranges if len(ranges)),
                    refined_ranges,
                ]
            )
        )


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[Fraction]
) -> dict[str, list[float | None]]:
    """Compute the same quantiles for several numeric columns. Null and NaN are ignored; infinities are included."""
    return OrderStatistics.of_columns(df, columns).quantiles(
        dict.fromkeys(columns, probabilities)
    )
