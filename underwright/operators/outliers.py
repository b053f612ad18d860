"""Detect and handle outliers: values more than twice the interquartile range (IQR) below Q1 or above Q3."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from underwright.functions.numbers import clip, is_outside, nan_to_null
from underwright.functions.sql import flag, literal, quoted, with_columns
from underwright.operators.checks import require_numeric
from underwright.operators.ordering import rank_report
from underwright.operators.quantiles import QUARTILES, exact_quantiles

IQR_FACTOR = 2.0


def _finite_or_none(value: float | None) -> float | None:
    return value if value is not None and math.isfinite(value) else None


@dataclass(frozen=True)
class Quartiles:
    """A column's quartiles and outlier bounds. The bounds are ``None`` unless both Q1 and Q3 are finite."""

    q1: float | None
    median: float | None
    q3: float | None

    @property
    def iqr(self) -> float | None:
        return (
            None
            if _finite_or_none(self.q1) is None or _finite_or_none(self.q3) is None
            else self.q3 - self.q1
        )

    @property
    def bounds(self) -> tuple[float | None, float | None]:
        if self.iqr is None:
            return None, None
        return self.q1 - IQR_FACTOR * self.iqr, self.q3 + IQR_FACTOR * self.iqr


def fit_quartiles(df: DataFrame, columns: Sequence[str]) -> dict[str, Quartiles]:
    return {
        name: Quartiles(*values)
        for name, values in exact_quantiles(df, columns, QUARTILES).items()
    }


def outlier_count_expr(quartiles: Mapping[str, Quartiles]) -> str:
    """Build a SQL expression that counts the outlier values in a row."""
    return " + ".join(
        flag(is_outside(quoted(name), *stats.bounds))
        for name, stats in quartiles.items()
    )


def clip_outliers(df: DataFrame, quartiles: Mapping[str, Quartiles]) -> DataFrame:
    """Clip outliers to the nearest bound."""
    return with_columns(
        df,
        **{
            name: clip(quoted(name), *stats.bounds) for name, stats in quartiles.items()
        },
    )


def replace_outliers_with_median(
    df: DataFrame, quartiles: Mapping[str, Quartiles]
) -> DataFrame:
    """Replace outliers with their column's median."""
    replacement_exprs = {
        name: f"IF({is_outside(quoted(name), *stats.bounds)}, {literal(stats.median)}, {nan_to_null(quoted(name))})"
        for name, stats in quartiles.items()
    }
    return with_columns(df, **replacement_exprs)


def summarize_outliers(df: DataFrame, quartiles: Mapping[str, Quartiles]) -> DataFrame:
    """Report each column's quartiles, bounds and outlier count, ranked highest first. Infinite quartiles are null."""

    def build_summary_struct(name: str, stats: Quartiles) -> str:
        lower, upper = stats.bounds
        metrics = dict(
            q1=stats.q1,
            median_value=stats.median,
            q3=stats.q3,
            iqr=stats.iqr,
            lower_bound=lower,
            upper_bound=upper,
        )
        fields = ", ".join(
            f"double({literal(_finite_or_none(value))}) AS {field}"
            for field, value in metrics.items()
        )
        count_expr = f"count_if({is_outside(quoted(name), lower, upper)})"
        return (
            f"struct({literal(name)} AS variable, {fields}, {count_expr} AS n_outliers)"
        )

    summary_structs = ", ".join(
        build_summary_struct(name, stats) for name, stats in quartiles.items()
    )
    counts_df = df.selectExpr(
        "count(*) AS n", f"array({summary_structs}) AS lines"
    ).selectExpr("n", "inline(lines)")
    report_df = with_columns(
        counts_df, pct_outliers="try_divide(100D * n_outliers, n)"
    ).drop("n")
    return rank_report(report_df, "outlier_rank", "n_outliers DESC, variable")


def estimate_outlier_bounds(
    df: DataFrame, columns: Sequence[str], rank_error: float = 2e-4
) -> DataFrame:
    """Estimate quartiles and bounds in one pass. Each quartile has a relative rank error of at most ``rank_error``."""
    require_numeric(df, columns)
    summary_structs = ", ".join(
        f"""struct(
            {literal(name)} AS variable,
            count({nan_to_null(quoted(name))}) AS n_present,
            percentile_approx({nan_to_null(quoted(name))}, array(0.25, 0.5, 0.75), {math.ceil(1 / rank_error)}) AS q)"""
        for name in columns
    )
    iqr_margin = (
        f"IF(q[2] - q[0] < double('inf'), {literal(IQR_FACTOR)} * (q[2] - q[0]), NULL)"
    )
    return (
        df.selectExpr(f"array({summary_structs}) AS lines")
        .selectExpr("inline(lines)")
        .selectExpr(
            "variable",
            "n_present",
            "q[0] AS q1",
            "q[1] AS median_value",
            "q[2] AS q3",
            f"q[0] - {iqr_margin} AS lower_bound",
            f"q[2] + {iqr_margin} AS upper_bound",
        )
    )
