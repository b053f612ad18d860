"""Volume, decision and card activation metrics by generation (the cohort of cards requested in the same month).

Every operator pre-aggregates by month and a few low-cardinality columns before exploding segments, periods and
horizons. The intermediate row count therefore depends on the date range rather than on the portfolio size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from underwright.domain import DECISION_STATUSES
from underwright.functions.sql import literal, aliased_columns, quoted, with_columns
from underwright.operators.checks import require_columns
from underwright.operators.ordering import window

WHOLE_PORTFOLIO = "ALL"
_GRAINS = {"Y": "year", "Q": "quarter", "M": "month"}


def _explode_segments(counts_df: DataFrame, segment_col: str) -> DataFrame:
    """Explode each row into one for the whole portfolio and one for its own segment, if non-null."""
    segments_expr = f"array('{WHOLE_PORTFOLIO}', string({quoted(segment_col)}))"
    return with_columns(counts_df, segment=f"explode(array_compact({segments_expr}))")


def compute_generation_volumes(df: DataFrame, segment_col: str = "entite") -> DataFrame:
    """Count requests and activations per calendar month, overall and per segment."""
    group_cols = ["gen_demande", "gen_active", segment_col]
    counts_df = _explode_segments(
        require_columns(df, group_cols).groupBy(*group_cols).count(), segment_col
    )
    events_df = counts_df.selectExpr(
        "segment",
        "stack(2, gen_demande, count, 0L, gen_active, 0L, count) AS (gen_month, requests, activations)",
    )
    return (
        events_df.filter("gen_month IS NOT NULL")
        .groupBy("segment", "gen_month")
        .agg(
            *aliased_columns(
                n_requests="sum(requests)", n_activations="sum(activations)"
            )
        )
    )


def count_decisions(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n_requests``, ``n_acp``, ``n_ss``, ``n_ref`` and ``n_undecided`` per group. Supports streaming."""
    decision_exprs = {
        f"n_{name.lower()}": f"count_if(decision_finale = '{name}')"
        for name in DECISION_STATUSES
    }
    undecided_expr = "count_if(decision_finale IS NULL)"
    return df.groupBy(*by).agg(
        *aliased_columns(
            n_requests="count(*)", **decision_exprs, n_undecided=undecided_expr
        )
    )


def compute_decision_rates(df: DataFrame, require_entity: bool = True) -> DataFrame:
    """Compute the rate of each decision per generation.

    Rates are null for a month in which any decision type is missing, since that suggests a faulty extract.
    """
    valid_df = df.dropna(
        subset=[
            "gen_demande",
            "decision_finale",
            *(["entite"] if require_entity else []),
        ]
    )
    has_all_decisions = "least(n_acp, n_ss, n_ref) > 0"
    rate_exprs = {
        f"rate_{name}": f"IF({has_all_decisions}, n_{name} / n_requests, NULL)"
        for name in ("acp", "ss", "ref")
    }
    return count_decisions(valid_df, ["gen_demande"]).select(
        "gen_demande", "n_acp", "n_ss", "n_ref", *aliased_columns(**rate_exprs)
    )


def compute_refusal_rates(
    df: DataFrame, by: Sequence[str] = ("gen_demande", "entite")
) -> DataFrame:
    """Compute the refusal rate per group among applications with a final decision."""
    counts_df = count_decisions(df.dropna(subset=[*by, "decision_finale"]), by)
    return counts_df.selectExpr(
        *by, "n_acp", "n_ss", "n_ref", "n_ref / n_requests AS refusal_rate"
    )


def compute_activation_rates(
    df: DataFrame,
    horizons: range,
    grains: Sequence[str] = ("M",),
    first_activation_by: float | None = float("inf"),
    generation_col: str = "gen_demande",
    horizon_col: str = "horizon_activ",
    segment_col: str = "entite",
) -> DataFrame:
    """Compute the share of each generation's cards activated within h months, for every h in ``horizons``.

    ``grains`` lists the time grains to aggregate by: Y, Q or M. Generations with no activation within
    ``first_activation_by`` months are excluded; pass None to keep even those without any activation.
    """
    if not horizons or horizons.start < 0 or horizons.step < 0:
        raise ValueError(
            f"horizons must be a rising, non-negative range, not {horizons}"
        )
    if not grains or not set(grains) <= set(_GRAINS):
        raise ValueError(f"grains must be among {', '.join(_GRAINS)}")
    dated_df = require_columns(df, [generation_col, horizon_col, segment_col]).filter(
        f"{quoted(generation_col)} IS NOT NULL"
    )
    counts_df = dated_df.groupBy(
        *aliased_columns(month=quoted(generation_col), delay=quoted(horizon_col)),
        quoted(segment_col),
    ).count()

    stack_args = ", ".join(
        f"'{grain}', trunc(month, '{_GRAINS[grain]}')" for grain in grains
    )
    rates_df = (
        _explode_segments(counts_df, segment_col)
        .selectExpr("*", f"stack({len(grains)}, {stack_args}) AS (grain, period_start)")
        .selectExpr("*", f"explode({literal(horizons)}) AS h")
        .groupBy("segment", "grain", "period_start", "h")
        .agg(
            *aliased_columns(
                n_total="sum(count)",
                n_activated="sum(IF(delay <= h, count, 0))",
                earliest="min(delay)",
            )
        )
    )
    if first_activation_by is not None:
        rates_df = rates_df.filter(f"earliest <= {literal(first_activation_by)}")
    return with_columns(
        rates_df.drop("earliest"), activation_rate="n_activated / n_total"
    )


def compute_cumulative_activation(
    df: DataFrame,
    threshold: float,
    include_inactive: bool = False,
    horizon_col: str = "horizon_activ",
) -> DataFrame:
    """Compute per-horizon and cumulative activations, filling gaps and flagging the first horizon to reach ``threshold``.

    The threshold applies to the share of activated cards or, with ``include_inactive``, to the share of all cards.
    The unpartitioned windows process only one row per monthly horizon.
    """
    counts_df = (
        require_columns(df, [horizon_col])
        .groupBy(*aliased_columns(delay=f"int({quoted(horizon_col)})"))
        .count()
    )
    totals_df = with_columns(counts_df, n_all="sum(count) OVER ()").filter(
        "delay IS NOT NULL"
    )
    ranges_df = with_columns(
        totals_df,
        since="coalesce(lag(delay) OVER (ORDER BY delay) + 1, least(delay, 0))",
    )
    gap_filled_df = ranges_df.selectExpr(
        "*", "explode(sequence(since, delay)) AS h"
    ).selectExpr("h", "IF(h = delay, count, 0) AS n_at", "n_all")
    curve_df = with_columns(
        gap_filled_df,
        n_cumulative=f"sum(n_at) {window([], 'h')}",
        n_active="sum(n_at) OVER ()",
    ).selectExpr(
        "h",
        "n_at",
        "n_cumulative",
        "n_cumulative / n_active AS rate_active",
        "n_cumulative / n_all AS rate_all",
    )
    rate_col = "rate_all" if include_inactive else "rate_active"
    return with_columns(
        curve_df,
        reaches_threshold=f"h <=> min(IF({rate_col} >= {literal(threshold)}, h, NULL)) OVER ()",
    )
