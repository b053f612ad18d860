"""Select the modelling population using business exclusion rules and time windows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, TimestampNTZType, TimestampType

from underwright.domain import (
    DECISION_STATUSES,
    MAX_ACTIVATION_MONTHS,
    MONITORING_WINDOW,
    Period,
)
from underwright.functions.dates import in_period
from underwright.functions.sql import (
    is_one_of,
    literal,
    aliased_columns,
    quoted,
    with_columns,
)
from underwright.operators.checks import require_columns
from underwright.operators.features import derive_features

# Exclusion rules in the order they apply, as (input column, condition a row must meet to be kept).
EXCLUSIONS = {
    "not_financed": ("flag_finance", "flag_finance = 1"),
    "fraud": ("fraudeur", "fraudeur IS DISTINCT FROM 1"),
    "inactive": ("flag_actif", "flag_actif IS DISTINCT FROM 0"),
    "late_activation": ("horizon_activ", f"horizon_activ <= {MAX_ACTIVATION_MONTHS}"),
}
EXCLUSION_COLUMNS = tuple(column for column, _ in EXCLUSIONS.values())
IS_ELIGIBLE = " AND ".join(condition for _, condition in EXCLUSIONS.values())


def apply_exclusions(df: DataFrame) -> DataFrame:
    """Filter to eligible rows, skipping any exclusion rule whose column is missing."""
    conditions = [
        condition for column, condition in EXCLUSIONS.values() if column in df.columns
    ]
    return df.filter(" AND ".join(conditions) or "true")


def filter_financed(applications_df: DataFrame) -> DataFrame:
    """Filter raw applications to financed ones, using a predicate that can be pushed down to the scan."""
    return require_columns(applications_df, ["tdprcposa"]).filter(
        is_one_of("tdprcposa", DECISION_STATUSES["ACP"])
    )


def get_eligible_applications(
    applications_df: DataFrame, variables: Iterable[str] = ()
) -> DataFrame:
    """Return the raw applications in the modelling population, with the requested derived variables."""
    return apply_exclusions(
        filter_financed(
            derive_features(applications_df, [*EXCLUSION_COLUMNS, *variables])
        )
    )


def exclusion_funnel(df: DataFrame) -> DataFrame:
    """Count the rows before and after each exclusion in a single pass."""
    require_columns(df, EXCLUSION_COLUMNS)
    conditions = [condition for _, condition in EXCLUSIONS.values()]
    remaining_count_exprs = [
        f"count_if({' AND '.join(conditions[:step])})"
        for step in range(1, len(conditions) + 1)
    ]
    return (
        df.selectExpr(
            f"array(count(*), {', '.join(remaining_count_exprs)}) AS remaining"
        )
        .selectExpr(
            "remaining", f"posexplode({literal(list(EXCLUSIONS))}) AS (step, step_name)"
        )
        .selectExpr(
            "step + 1 AS step_no",
            "step_name",
            "remaining[step] AS rows_before",
            "remaining[step] - remaining[step + 1] AS rows_removed",
            "remaining[step + 1] AS rows_after",
        )
    )


def filter_period(
    df: DataFrame,
    period: Period,
    date_column: str = "gen_demande",
    date_format: str | None = None,
) -> DataFrame:
    """Filter to rows in the period. Strings and YYYYMMDD integers are parsed; invalid dates fail any bound check."""
    date_expr = quoted(date_column)
    data_type = require_columns(df, [date_column]).select(date_expr).schema[0].dataType
    if not isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        date_format = date_format or (
            "yyyyMMdd" if isinstance(data_type, IntegralType) else None
        )
        format_arg = f", {literal(date_format)}" if date_format else ""
        date_expr = f"try_to_timestamp(string({date_expr}){format_arg})"
    return df.filter(in_period(date_expr, period))


def split_windows(
    df: DataFrame,
    model_period: Period,
    monitoring_period: Period | None = MONITORING_WINDOW,
    date_column: str = "gen_demande",
    date_format: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into modelling and monitoring sets. If the date column is missing, all rows are used for modelling."""
    empty_df = df.filter(F.lit(False))
    if date_column not in df.columns:
        return df, empty_df
    monitoring_df = (
        filter_period(df, monitoring_period, date_column, date_format)
        if monitoring_period
        else empty_df
    )
    return filter_period(df, model_period, date_column, date_format), monitoring_df


def summarize_periods(
    df: DataFrame,
    periods: Mapping[str, Period],
    bad_condition: str,
    month_column: str = "gen_demande",
) -> DataFrame:
    """Summarize the months, volume and risk of each period. Periods may overlap, and empty periods are included."""
    monthly_df = df.groupBy(*aliased_columns(month=quoted(month_column))).agg(
        *aliased_columns(n="count(*)", n_bad=f"count_if({bad_condition})")
    )

    def build_summary_struct(name: str, period_condition: str) -> str:
        return f"""struct(
            {literal(name)} AS period_name,
            min(IF({period_condition}, month, NULL)) AS first_month,
            max(IF({period_condition}, month, NULL)) AS last_month,
            count(IF({period_condition}, month, NULL)) AS n_months,
            coalesce(sum(IF({period_condition}, n, 0)), 0) AS n_total,
            coalesce(sum(IF({period_condition}, n_bad, 0)), 0) AS n_bad)"""

    summary_structs = ", ".join(
        build_summary_struct(name, in_period("month", period))
        for name, period in periods.items()
    )
    summary_df = monthly_df.selectExpr(
        f"array({summary_structs}) AS periods"
    ).selectExpr("inline(periods)")
    return with_columns(summary_df, risk_rate="try_divide(n_bad, n_total)")
