"""Out-of-range value replacement and median imputation."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from underwright.domain import CATEGORIES, MISSING_LEVEL
from underwright.functions.numbers import is_outside, nan_to_null
from underwright.functions.sql import literal, quoted, with_columns
from underwright.operators.checks import require_numeric
from underwright.operators.quantiles import (
    HALF,
    OrderStatistics,
    interpolate,
    get_bounding_ranks,
)

# One value per column, or None if the column had no data to compute it from.
_Values = Mapping[str, float | None]


@dataclass(frozen=True)
class ValidRange:
    """The range of valid values for a column.

    Out-of-range values are replaced with the sentinel ``marker`` or the fill value of the column named by ``like``.
    If neither is set, they are replaced with the median of the raw column.
    """

    lowest: float | None = None
    highest: float | None = None
    marker: float | None = None
    like: str | None = None


@dataclass(frozen=True)
class CleaningPolicy:
    """Cleaning configuration. Rules apply first, so ``median_filled`` columns are imputed from corrected values."""

    rules: Mapping[str, ValidRange]
    median_filled: Sequence[str]
    constant_filled: Mapping[str, float] = field(default_factory=dict)
    categories: Sequence[str] = CATEGORIES

    def __post_init__(self) -> None:
        for name, rule in self.rules.items():
            if rule.like and (
                rule.like not in self.median_filled or name in self.median_filled
            ):
                raise ValueError(
                    f"{name} can only borrow from a median-filled column, and cannot be one itself"
                )

    @property
    def columns(self) -> list[str]:
        """The numeric columns that the policy applies to."""
        return list(
            dict.fromkeys([*self.rules, *self.median_filled, *self.constant_filled])
        )

    def is_implausible(self, column: str) -> str:
        """Return a SQL predicate matching out-of-range values, or ``false`` if the column has no rule."""
        rule = self.rules.get(column)
        return (
            is_outside(quoted(column), rule.lowest, rule.highest) if rule else "false"
        )

    def fit(self, df: DataFrame) -> Cleaner:
        """Fit a cleaner, computing exact medians of the raw and corrected values in a few shared passes."""
        require_numeric(df, self.columns)
        series_exprs = {
            f"raw {name}": nan_to_null(quoted(name))
            for name, rule in self.rules.items()
            if not rule.like
        }
        for name in self.median_filled:
            series_exprs[f"plausible {name}"] = (
                f"IF({self.is_implausible(name)}, NULL, {nan_to_null(quoted(name))})"
            )
        statistics = OrderStatistics.of_expressions(df, series_exprs)
        replacement_counts = {
            f"plausible {name}": statistics.count(f"raw {name}")
            - statistics.count(f"plausible {name}")
            for name in self.median_filled
            if name in self.rules
        }
        medians = _MergedMedians(
            statistics, {key: replacement_counts.get(key, 0) for key in series_exprs}
        )

        replacements = self._replacements(
            {name: medians.of(f"raw {name}") for name in self.rules}
        )
        fill_values = {
            name: medians.of(f"plausible {name}", replacements.get(name))
            for name in self.median_filled
        }
        return self._cleaner(replacements, fill_values)

    def with_medians(self, medians: Mapping[str, float]) -> Cleaner:
        """Build a cleaner from precomputed medians, so that a row's result never depends on other rows."""
        return self._cleaner(
            self._replacements(medians),
            {name: medians[name] for name in self.median_filled},
        )

    def _replacements(self, medians: _Values) -> _Values:
        return {
            name: medians.get(name) if rule.marker is None else rule.marker
            for name, rule in self.rules.items()
        }

    def _cleaner(self, replacements: _Values, fill_values: _Values) -> Cleaner:
        overrides = {
            name: fill_values[rule.like]
            for name, rule in self.rules.items()
            if rule.like
        }
        return Cleaner(
            self, {**replacements, **overrides}, {**fill_values, **self.constant_filled}
        )


class _MergedMedians:
    """Medians of series, each merged with a known number of copies of a replacement value that is supplied later.

    With k copies, the merged value at rank r is the replacement clamped to the original values at ranks r - k and r.
    """

    def __init__(
        self, statistics: OrderStatistics, replacement_counts: Mapping[str, int]
    ):
        merged_sizes = {
            series: statistics.count(series) + count
            for series, count in replacement_counts.items()
        }
        self._copies = replacement_counts
        self._middles = {
            series: get_bounding_ranks(HALF, size)
            for series, size in merged_sizes.items()
            if size
        }
        self._values = statistics.at_ranks(
            (series, rank)
            for series, (low, high, _) in self._middles.items()
            for rank in (
                low,
                high,
                low - replacement_counts[series],
                high - replacement_counts[series],
            )
            if 0 <= rank < statistics.count(series)
        )

    def of(self, series: str, replacement: float | None = None) -> float | None:
        if series not in self._middles:
            return None
        low, high, weight = self._middles[series]
        return interpolate(
            self._merged(series, low, replacement),
            self._merged(series, high, replacement),
            weight,
        )

    def _merged(self, series: str, rank: int, replacement: float | None) -> float:
        lower_bound = self._values.get((series, rank - self._copies[series]), -math.inf)
        upper_bound = self._values.get((series, rank), math.inf)
        return (
            upper_bound
            if replacement is None
            else min(max(replacement, lower_bound), upper_bound)
        )


@dataclass(frozen=True)
class Cleaner:
    """A fitted cleaning policy with its replacement and fill values."""

    policy: CleaningPolicy
    replacements: _Values
    fills: _Values

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the columns with their cleaned values. This is a plain projection, so it also supports streaming."""
        require_numeric(df, self.policy.columns)
        cleaned_exprs = {}
        for name in self.policy.columns:
            replacement = literal(self.replacements.get(name))
            corrected_expr = f"IF({self.policy.is_implausible(name)}, {replacement}, {nan_to_null(quoted(name))})"
            cleaned_exprs[name] = (
                f"coalesce({corrected_expr}, {literal(self.fills.get(name))})"
            )
        for name in self.policy.categories:
            if name in df.columns:
                cleaned_exprs[name] = (
                    f"coalesce(string({quoted(name)}), '{MISSING_LEVEL}')"
                )
        return with_columns(df, **cleaned_exprs)

    def report(self, df: DataFrame) -> DataFrame:
        """Return each column's out-of-range and missing counts, along with its replacement and fill values."""
        structs_sql = ", ".join(
            f"""struct(
                {literal(name)} AS variable,
                count_if({self.policy.is_implausible(name)}) AS n_implausible,
                double({literal(self.replacements.get(name))}) AS replacement,
                count_if({nan_to_null(quoted(name))} IS NULL) AS n_missing,
                double({literal(self.fills.get(name))}) AS fill_value)"""
            for name in self.policy.columns
        )
        return df.selectExpr(f"array({structs_sql}) AS lines").selectExpr(
            "inline(lines)"
        )


# Cleaning policy for model inputs. Out-of-range job tenure gets a sentinel value so that trees can split on it.
MODEL_POLICY = CleaningPolicy(
    rules={
        "age_tit": ValidRange(lowest=18.0, highest=85.0),
        "ancien_prof_tit": ValidRange(highest=55.0, marker=999999.0),
        "zcom_sr_cl_mimpots": ValidRange(highest=10000.0),
        "mrev_tit": ValidRange(highest=100000.0),
    },
    median_filled=(
        "mrev_tit",
        "ancien_banc_tit",
        "ancien_prof_tit",
        "ratio_ress_rav",
        "age_tit",
    ),
)

# Extends MODEL_POLICY with the variables used only in exploratory analysis.
EXPLORATION_POLICY = CleaningPolicy(
    rules={
        **MODEL_POLICY.rules,
        "dma": ValidRange(highest=3000.0),
        "mrev_cj": ValidRange(highest=100000.0, like="mrev_tit"),
    },
    median_filled=(*MODEL_POLICY.median_filled, "ancbanc_tit", "rav_rev", "tx_edt"),
    constant_filled={"nb_enf": 0.0},
)
