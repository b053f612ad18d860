"""Default counts and rates by criterion and horizon, used to select a default definition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from underwright.functions.criteria import (
    MAX_HORIZON,
    MODELLING_CRITERION,
    MODELLING_HORIZON,
    default_flag,
    event_columns,
    flag_name,
    in_default,
)
from underwright.functions.sql import literal, aliased_columns, quoted, with_columns
from underwright.functions.statistics import corrected_cramers_v, yates_chi2
from underwright.operators.checks import require_columns
from underwright.operators.ordering import rank_report, window
from underwright.sources.tables import collect_at_most, create_local_table

# The extract's dates can represent at most 200 years of monthly generations.
_MAX_GENERATIONS = 2400


def _validate_event_columns(
    df: DataFrame,
    criteria: Sequence[str],
    max_horizon: int,
    months_observed: str | None,
) -> list[str]:
    """Validate the arguments and required columns, and return the event columns used by the criteria."""
    if not criteria or max_horizon < 1:
        raise ValueError("at least one criterion and one month of horizon are needed")
    event_cols = list(
        dict.fromkeys(
            column for criterion in criteria for column in event_columns(criterion)
        )
    )
    require_columns(df, [*event_cols, *([months_observed] if months_observed else [])])
    return event_cols


def with_default_flags(
    df: DataFrame,
    criteria: Sequence[str],
    max_horizon: int = MAX_HORIZON,
    months_observed: str | None = None,
) -> DataFrame:
    """Add a 0/1 column ``H<h>_<criterion>`` for every criterion and horizon.

    With ``months_observed``, a flag is null if the account has not been observed for long enough.
    """
    _validate_event_columns(df, criteria, max_horizon, months_observed)
    flag_exprs = (
        f"{default_flag(criterion, h, months_observed)} AS {flag_name(criterion, h)}"
        for criterion in criteria
        for h in range(1, max_horizon + 1)
    )
    return df.selectExpr("*", *flag_exprs)


def count_defaults(
    df: DataFrame,
    by: Sequence[str],
    criteria: Sequence[str],
    max_horizon: int = MAX_HORIZON,
    months_observed: str | None = None,
) -> DataFrame:
    """Compute ``n_total``, ``n_observed`` and ``n_bad`` per group, ``criterion`` and horizon ``h``.

    To avoid building per-account flags, accounts are pre-aggregated by the first horizon at which each event applies
    and by months observed. Only the aggregated counts are exploded over criteria and horizons.
    """
    event_cols = _validate_event_columns(df, criteria, max_horizon, months_observed)
    no_event_sentinel = max_horizon + 1
    onset_exprs = {
        name: f"IF({name} <= {max_horizon}, int(ceil(greatest({name}, 1))), {no_event_sentinel})"
        for name in event_cols
    }
    observed_expr = (
        f"least(greatest({months_observed}, 0), {max_horizon})"
        if months_observed
        else f"int({max_horizon})"
    )
    history_counts_df = df.groupBy(
        *by, *aliased_columns(**onset_exprs, observed=observed_expr)
    ).count()

    stack_args = ", ".join(
        f"'{name}', array_min(array({', '.join(event_columns(name))}))"
        for name in criteria
    )
    return (
        history_counts_df.selectExpr(
            *by,
            "observed",
            "count",
            f"stack({len(criteria)}, {stack_args}) AS (criterion, onset)",
        )
        .groupBy(*by, "criterion", "onset", "observed")
        .agg(*aliased_columns(n="sum(count)"))
        .selectExpr("*", f"explode(sequence(1, {max_horizon})) AS h")
        .groupBy(*by, "criterion", "h")
        .agg(
            *aliased_columns(
                n_total="sum(n)",
                n_observed="sum(IF(h <= observed, n, 0))",
                n_bad="sum(IF(h BETWEEN onset AND observed, n, 0))",
            )
        )
    )


def compute_risk_tables(
    df: DataFrame,
    criteria: Sequence[str],
    max_horizon: int = MAX_HORIZON,
    months_observed: str | None = None,
    generation_col: str = "gen_demande",
) -> DataFrame:
    """Compute default counts and rates per generation, criterion and horizon.

    With ``months_observed``, a default counts only at horizons the account has reached, and ``observed_rate`` uses
    only those accounts as its denominator.
    """
    dated_df = require_columns(df, [generation_col]).filter(
        f"{quoted(generation_col)} IS NOT NULL"
    )
    counts_df = count_defaults(
        dated_df, [generation_col], criteria, max_horizon, months_observed
    )
    rates_df = with_columns(
        counts_df,
        risk_rate="n_bad / n_total",
        observed_rate="try_divide(n_bad, n_observed)",
    )
    return rates_df if months_observed else rates_df.drop("n_observed", "observed_rate")


def pivot_stability_curves(
    risk_df: DataFrame,
    max_horizon: int = MAX_HORIZON,
    generation_col: str = "gen_demande",
) -> DataFrame:
    """Pivot risk tables to one row per criterion and generation, with a rate column ``h<h>`` per horizon."""
    rate_exprs = {
        f"h{h}": f"max(IF(h = {h}, risk_rate, NULL))" for h in range(1, max_horizon + 1)
    }
    return risk_df.groupBy("criterion", generation_col).agg(
        *aliased_columns(**rate_exprs)
    )


def pivot_convergence_curves(
    risk_df: DataFrame, generation_col: str = "gen_demande"
) -> DataFrame:
    """Pivot risk tables to one row per criterion and horizon, with a rate column ``m<yyyy_MM>`` per generation."""
    labelled_df = with_columns(
        risk_df, month=f"concat('m', date_format({quoted(generation_col)}, 'yyyy_MM'))"
    )
    month_rows = collect_at_most(
        labelled_df.select("month").distinct(), _MAX_GENERATIONS, "generations"
    )
    pivot_values = sorted(row.month for row in month_rows)
    return (
        labelled_df.groupBy("criterion", "h")
        .pivot("month", pivot_values)
        .agg(F.max("risk_rate"))
    )


def _group_on_dense_grid(
    counts_df: DataFrame, criteria: Sequence[str], max_horizon: int
) -> GroupedData:
    """Group the output of ``count_defaults`` by horizon and criterion, zero-filling missing combinations."""
    zero_rows = [
        (h, name, 0, 0) for h in range(1, max_horizon + 1) for name in criteria
    ]
    grid_df = create_local_table(
        counts_df.sparkSession,
        zero_rows,
        "h int, criterion string, n_total bigint, n_bad bigint",
    )
    return counts_df.unionByName(grid_df, allowMissingColumns=True).groupBy(
        "h", "criterion"
    )


def compute_arrears_mix(
    df: DataFrame, criteria: Sequence[str], max_horizon: int = MAX_HORIZON
) -> DataFrame:
    """Compute each criterion's percentage of all defaults at each horizon."""
    grouped = _group_on_dense_grid(
        count_defaults(df, [], criteria, max_horizon), criteria, max_horizon
    )
    counts_df = grouped.agg(*aliased_columns(n_bad="sum(n_bad)"))
    return with_columns(
        counts_df, pct=f"try_divide(100D * n_bad, sum(n_bad) {window(['h'])})"
    )


def compare_criteria(
    df: DataFrame,
    criteria: Sequence[str],
    max_horizon: int = MAX_HORIZON,
    base_criterion: str = MODELLING_CRITERION,
    base_horizon: int = MODELLING_HORIZON,
    months_observed: str | None = None,
) -> DataFrame:
    """Rank every criterion and horizon by how closely its flag agrees with the base flag.

    With ``months_observed``, each pair of flags is compared on the ``n_effective`` accounts observed through both
    horizons. ``n_base`` and ``rate_base`` still cover all accounts observed through the base horizon.
    """
    _validate_event_columns(df, [base_criterion], base_horizon, months_observed)
    observed_df = df.filter(
        f"{default_flag(base_criterion, base_horizon, months_observed)} IS NOT NULL"
    )
    flagged_df = with_columns(
        observed_df, meets_base=in_default(base_criterion, base_horizon)
    )
    counts_df = count_defaults(
        flagged_df, ["meets_base"], criteria, max_horizon, months_observed
    )
    counts_df = _group_on_dense_grid(counts_df, criteria, max_horizon).agg(
        *aliased_columns(
            n_effective="coalesce(sum(n_observed), 0)",
            n_base="sum(IF(meets_base, n_total, 0))",
            n_var="sum(n_bad)",
            n_both="sum(IF(meets_base, n_bad, 0))",
            n_known="sum(n_total)",
            n_effective_base="sum(IF(meets_base, n_observed, 0))",
        )
    )
    chi2_expr = yates_chi2("n_both", "n_effective_base", "n_var", "n_effective")
    labelled_df = with_columns(
        counts_df, criterion="concat('H', h, '_', criterion)"
    ).drop("h")
    overlaps_df = labelled_df.filter(
        f"criterion <> {literal(flag_name(base_criterion, base_horizon))}"
    )
    agreement_df = with_columns(
        overlaps_df,
        rate_base="try_divide(n_base, n_known)",
        rate_var="try_divide(n_var, n_effective)",
        p_var_given_base="try_divide(n_both, n_base)",
        p_base_given_var="try_divide(n_both, n_var)",
        jaccard="try_divide(n_both, n_base + n_var - n_both)",
        cramers_v=corrected_cramers_v(chi2_expr, "n_effective", "2", "2"),
    ).drop("n_known", "n_effective_base")
    return rank_report(
        agreement_df,
        "sort_rank",
        "cramers_v DESC, jaccard DESC, p_base_given_var DESC, criterion",
    )


def compute_bad_rates(
    df: DataFrame,
    bad_condition: str,
    populations: Mapping[str, str],
    generation_col: str = "gen_demande",
) -> DataFrame:
    """Compute volume and bad rate per population and generation, along with each population's average rate.

    The average includes rows with a null generation. ``bad_condition`` and the values of ``populations`` are SQL
    predicates.
    """
    count_structs = ", ".join(
        f"struct({literal(name)} AS population, count_if({condition}) AS n_total, count_if(({condition}) AND {bad_condition}) AS n_bad)"
        for name, condition in populations.items()
    )
    monthly_df = (
        df.groupBy(generation_col)
        .agg(*aliased_columns(counts=f"array({count_structs})"))
        .selectExpr(generation_col, "inline(counts)")
    )
    rates_df = monthly_df.filter("n_total > 0").selectExpr(
        "population",
        generation_col,
        "n_total",
        "n_bad",
        "n_bad / n_total AS risk_rate",
        f"sum(n_bad) {window(['population'])} / sum(n_total) {window(['population'])} AS average_rate",
    )
    return rates_df.filter(f"{quoted(generation_col)} IS NOT NULL")
