"""Population stability index (PSI), which measures drift from the distribution a model was trained on."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from underwright.functions.numbers import clip, nan_to_null
from underwright.functions.sql import (
    case_when,
    literal,
    aliased_columns,
    quoted,
    with_columns,
)
from underwright.functions.statistics import EMPTY_BIN_SHARE, psi_term
from underwright.operators.binning import (
    DECILES,
    Cuts,
    assign_bins,
    compute_quantile_cuts,
)
from underwright.operators.checks import require_numeric
from underwright.operators.joins import with_variable_totals
from underwright.operators.quantiles import OrderStatistics
from underwright.operators.reshape import melt
from underwright.sources import files
from underwright.sources.tables import create_local_table, materialize

# Maximum number of single-cut variables whose bins are packed into one integer and counted together.
_PATTERN_WIDTH = 12


def _count_bins(
    values: DataFrame, cuts: Cuts, by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    return (
        assign_bins(values, cuts)
        .groupBy(*by, "variable", "bin")
        .agg(*aliased_columns(n=f"sum({weight})"))
    )


def _count_bins_wide(df: DataFrame, cuts: Cuts, by: Sequence[str] = ()) -> DataFrame:
    """Count rows per bin in a wide table. Indicators are packed into a base-3 integer and unpacked after counting."""
    require_numeric(df, cuts)
    bin_exprs = {
        name: case_when(
            (f"{nan_to_null(quoted(name))} <= {literal(cut)}", str(i))
            for i, cut in enumerate([*cut_points, inf])
        )
        for name, cut_points in cuts.items()
    }

    def count_by_bin(expressions: dict[str, str]) -> DataFrame:
        return (
            melt(df, expressions, by)
            .groupBy(*by, "variable", *aliased_columns(bin="value"))
            .agg(*aliased_columns(n="count(*)"))
        )

    packed_columns = [
        name for name, cut_points in cuts.items() if len(cut_points) == 1
    ][:_PATTERN_WIDTH]
    if len(packed_columns) < 2:
        return count_by_bin(bin_exprs)
    pack_expr = " + ".join(
        f"{3**i} * coalesce({bin_exprs.pop(name)}, 2)"
        for i, name in enumerate(packed_columns)
    )
    map_entries = ", ".join(
        f"{literal(name)}, nullif(int(bin DIV {3**i} % 3), 2)"
        for i, name in enumerate(packed_columns)
    )
    unpack_expr = f"explode(IF(variable = {literal(packed_columns[0])}, map({map_entries}), map(variable, bin))) AS (variable, bin)"
    counts = count_by_bin({**bin_exprs, packed_columns[0]: pack_expr}).selectExpr(
        *by, "n", unpack_expr
    )
    return counts.groupBy(*by, "variable", "bin").agg(*aliased_columns(n="sum(n)"))


def _compute_binned_psi(
    expected: DataFrame, actual: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute PSI from counts ``n`` per ``variable`` and ``bin``. A variable has few bins, so they fit in a map."""

    def aggregate_bins(counts: DataFrame, keys: Sequence[str], side: str) -> DataFrame:
        bin_map_expr = (
            "map_from_entries(collect_list(IF(bin IS NOT NULL, struct(bin, n), NULL)))"
        )
        return counts.groupBy(*keys, "variable").agg(
            *aliased_columns(**{side: bin_map_expr, f"n_{side}": "sum(n)"})
        )

    empty_share = literal(EMPTY_BIN_SHARE)
    term = psi_term(
        f"coalesce(e / n_expected, {empty_share})",
        f"coalesce(a / n_actual, {empty_share})",
    )
    terms = (
        f"array_sort(map_values(map_zip_with(expected, actual, (bin, e, a) -> {term})))"
    )
    joined_df = aggregate_bins(actual, by, "actual").join(
        F.broadcast(aggregate_bins(expected, [], "expected")), "variable"
    )
    return with_columns(
        joined_df, psi=f"reduce({terms}, 0D, (total, term) -> total + term)"
    )


@dataclass(frozen=True)
class Baseline:
    """Reference distribution for drift monitoring: the cut points and bin counts of each variable.

    Missing values count toward the expected and actual row totals, but are not assigned to a bin.
    """

    cuts: Cuts
    counts: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        numeric_columns: Sequence[str],
        indicators: Sequence[str] = (),
        bins: int = DECILES,
    ) -> Baseline:
        """Build a baseline by binning ``numeric_columns`` at their exact quantiles and ``indicators`` at 0.5."""
        cuts = compute_quantile_cuts(
            OrderStatistics.of_columns(df, numeric_columns),
            dict.fromkeys(numeric_columns, bins),
        )
        cuts.update(dict.fromkeys(indicators, [0.5]))
        return cls(cuts, _count_bins_wide(df, cuts))

    def save(self, path: str) -> None:
        counts = sorted(map(list, self.counts.collect()), key=str)
        files.write_json(
            self.counts.sparkSession, path, {"cuts": self.cuts, "counts": counts}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Baseline:
        state = files.read_json(spark, path)
        return cls(
            state["cuts"],
            create_local_table(
                spark, state["counts"], "variable string, bin int, n bigint"
            ),
        )

    def together_with(self, other: Baseline) -> Baseline:
        """Merge the variables of both baselines into a new baseline."""
        return Baseline({**self.cuts, **other.cuts}, self.counts.union(other.counts))

    def bin_counts(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return the row count ``n`` per group, ``variable`` and ``bin``. Supports streaming for a single variable."""
        return _count_bins_wide(df, self.cuts, by)

    def stability(self, counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Compute ``n_expected``, ``n_actual`` and ``psi`` per group and variable from the output of ``bin_counts``."""
        return _compute_binned_psi(self.counts, counts, by).select(
            *by, "variable", "n_expected", "n_actual", "psi"
        )


def compute_categorical_psi(
    expected: DataFrame, actual: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``Baseline.stability`` for categoricals of any cardinality, from counts ``n`` per variable and ``value``.

    To avoid a cross join of groups and levels, each group starts from the PSI it would have if all expected levels
    were absent, which is then adjusted for each observed level. Only totals per variable and group are broadcast.
    """
    empty_share = literal(EMPTY_BIN_SHARE)
    expected_shares = (
        with_variable_totals(expected, n_expected="sum(n)")
        .selectExpr("*", "n / n_expected AS e")
        .drop("n")
    )
    expected_shares = with_columns(
        expected_shares, if_absent=psi_term("e", empty_share)
    )
    baseline = expected_shares.groupBy("variable", "n_expected").agg(
        *aliased_columns(all_absent="sum(if_absent)", levels="count(*)")
    )

    keys = [*by, "variable"]
    actual_totals = actual.groupBy(*keys).agg(*aliased_columns(n_actual="sum(n)"))
    observed_terms = (
        actual.join(F.broadcast(actual_totals), keys)
        .join(expected_shares, ["variable", "value"], "left")
        .groupBy(*keys, "n_actual")
        .agg(
            *aliased_columns(
                held=f"sum({psi_term(f'coalesce(e, {empty_share})', '(n / n_actual)')})",
                not_absent="coalesce(sum(if_absent), 0)",
                matched="count(e)",
            )
        )
    )
    psi_expr = "held + IF(matched = levels, 0, all_absent - not_absent) AS psi"
    return observed_terms.join(F.broadcast(baseline), "variable").selectExpr(
        *keys, "n_expected", "n_actual", psi_expr
    )


def compute_score_psi(
    scores: DataFrame,
    model_column: str,
    is_expected: str,
    is_actual: str,
    bins: int = DECILES,
) -> DataFrame:
    """Compute each model's PSI between two samples of its scores, selected by SQL predicates.

    Scores are clipped to 0..1 and binned at the quantiles of the expected sample, using fewer than ``bins`` bins if it
    has fewer distinct scores. Only models with scores in both samples are returned.
    """
    score_counts = materialize(
        scores.filter(f"{is_expected} OR {is_actual}")
        .groupBy(
            *aliased_columns(
                variable=quoted(model_column), value=clip("score", 0.0, 1.0)
            )
        )
        .agg(
            *aliased_columns(
                expected=f"count_if({is_expected})", actual=f"count_if({is_actual})"
            )
        )
    )
    statistics = OrderStatistics(score_counts.filter("expected > 0"), weight="expected")
    bin_overrides = {
        name: max(len(values), 2)
        for name, values in statistics.values_if_fewer(bins).items()
    }
    cuts = compute_quantile_cuts(
        statistics, {**dict.fromkeys(statistics.variables, bins), **bin_overrides}
    )

    expected, actual = (
        _count_bins(score_counts.filter(f"{side} > 0"), cuts, weight=side)
        for side in ("expected", "actual")
    )
    n_bins = case_when(
        (f"variable = {literal(name)}", str(len(cut_points) + 1))
        for name, cut_points in cuts.items()
    )
    return (
        _compute_binned_psi(expected, actual)
        .filter("size(expected) > 0 AND size(actual) > 0")
        .selectExpr(
            f"variable AS {quoted(model_column)}",
            "n_expected",
            "n_actual",
            f"int({n_bins}) AS n_bins",
            "psi",
        )
    )
