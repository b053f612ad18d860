"""Marginal analysis: univariate risk statistics over the modalities (levels) of each variable.

All metrics are derived from one table of counts per ``variable`` and ``modality``, so the input is aggregated once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FractionalType, NumericType

from underwright.domain import TARGET
from underwright.functions.numbers import band_number, nan_to_null, ratio
from underwright.functions.sql import aliased_columns, quoted, with_columns
from underwright.functions.statistics import gini, weight_of_evidence
from underwright.operators.binning import (
    DECILES,
    Cuts,
    assign_bins,
    compute_band_edges,
    build_band_table,
    compute_quantile_cuts,
)
from underwright.operators.checks import columns_of_type, enforce_checks
from underwright.operators.joins import with_variable_totals
from underwright.operators.metrics import compute_auc_from_counts
from underwright.operators.ordering import (
    assign_range_buckets,
    rank_report,
    with_running_totals,
    window,
)
from underwright.operators.quantiles import OrderStatistics
from underwright.operators.reshape import melt_levels, melt_numbers
from underwright.sources.tables import create_local_table, materialize

TOTAL_LABEL = "TOTAL"

# Maps each variable to a number of quantile bands or a list of band edges.
Bands = Mapping[str, int | Sequence[float]]

_COUNT_COLUMNS = ("nb_applicants", "nb_good", "nb_bad")
_SUM_EXPRS = {name: f"sum({name})" for name in _COUNT_COLUMNS}


def count_by_modality(
    df: DataFrame,
    variables: Sequence[str],
    target: str = TARGET,
    weight: str | None = None,
    numeric: bool = False,
) -> DataFrame:
    """Compute ``nb_applicants``, ``nb_good`` and ``nb_bad`` per variable and modality, excluding null modalities.

    A row with a missing target counts only as an applicant; a fractional target counts partly as good and partly
    as bad. Modalities are strings, or doubles if ``numeric`` is set.
    """
    is_fractional = target in columns_of_type(df, FractionalType)
    weighted_df = with_columns(
        df,
        _good=nan_to_null(quoted(target)) if is_fractional else quoted(target),
        _weight=f"double({quoted(weight)})" if weight else "1",
    )
    melted_df = (melt_numbers if numeric else melt_levels)(
        weighted_df, variables, ["_good", "_weight"]
    )
    return (
        melted_df.filter("value IS NOT NULL")
        .groupBy("variable", *aliased_columns(modality="value"))
        .agg(
            *aliased_columns(
                nb_applicants="sum(_weight)",
                nb_good="coalesce(sum(_good * _weight), 0)",
                nb_bad="coalesce(sum((1 - _good) * _weight), 0)",
            )
        )
    )


def with_risk_measures(counts_df: DataFrame) -> DataFrame:
    """Add shares, risk and reject rates, odds, WoE and information value to the output of ``count_by_modality``."""
    materialized_df = materialize(counts_df)
    totals_df = with_variable_totals(
        materialized_df,
        _rows="sum(nb_applicants)",
        _good="sum(nb_good)",
        _bad="sum(nb_bad)",
    )
    measures_df = with_columns(
        totals_df,
        freq_good="try_divide(nb_good, _good)",
        freq_bad="try_divide(nb_bad, _bad)",
        freq_total="try_divide(nb_applicants, _rows)",
        risk_rate="try_divide(nb_bad, nb_good + nb_bad)",
        reject_rate="try_divide(nb_applicants - nb_good - nb_bad, nb_applicants)",
        odds=ratio("nb_good", "nb_bad"),
        woe=weight_of_evidence("nb_good", "nb_bad", "_good", "_bad"),
    )
    return with_columns(measures_df, iv="(freq_good - freq_bad) * woe").drop(
        "_rows", "_good", "_bad"
    )


def with_total_rows(measures_df: DataFrame) -> DataFrame:
    """Add a total row per variable, flagged ``is_total``. Odds and WoE are not additive, so their totals are null."""
    additive_columns = [
        *_COUNT_COLUMNS,
        "freq_good",
        "freq_bad",
        "freq_total",
        "iv",
        "p_gini",
    ]
    agg_exprs = {
        name: f"IF(grouping(modality) = 0, max({name}), NULL)"
        for name in measures_df.columns
    }
    agg_exprs.update({name: f"sum({name})" for name in additive_columns})
    agg_exprs.update(
        cum_good="max(cum_good)",
        cum_bad="max(cum_bad)",
        risk_rate="try_divide(sum(nb_bad), sum(nb_good + nb_bad))",
        reject_rate="try_divide(sum(nb_applicants - nb_good - nb_bad), sum(nb_applicants))",
    )
    measure_columns = [
        name for name in measures_df.columns if name not in ("variable", "modality")
    ]
    rollup_df = measures_df.groupingSets(
        [["variable", "modality"], ["variable"]], "variable", "modality"
    ).agg(
        *aliased_columns(
            is_total="grouping(modality) = 1",
            **{name: agg_exprs[name] for name in measure_columns},
        )
    )
    modality_expr = f"IF(is_total, '{TOTAL_LABEL}', string(modality)) AS modality"
    return rollup_df.selectExpr("variable", "is_total", modality_expr, *measure_columns)


def with_gini(counts_df: DataFrame) -> DataFrame:
    """Add ``value_no``, cumulative shares, and the partial and cumulative Gini to counts of numeric modalities.

    The sign is normalized so that a variable's Gini is positive whether risk increases or decreases with its value.
    """
    bucketed_df = assign_range_buckets(counts_df, "modality")
    cumulative_df = with_running_totals(
        bucketed_df,
        ["variable"],
        "modality",
        values="1",
        goods="nb_good",
        bads="nb_bad",
    )
    # Twice the area under the curve of good versus bad counts. Integer counts keep the sign check below exact.
    area = "double(nb_bad) * (2 * cum_goods - nb_good)"
    cumulative_df = with_running_totals(
        cumulative_df, ["variable"], "modality", area=area
    )
    cumulative_df = with_columns(
        cumulative_df, _pairs="nullif(double(all_goods) * all_bads, 0D)"
    )
    sign = "IF(all_area > _pairs, -1, 1)"
    return cumulative_df.select(
        *counts_df.columns,
        *aliased_columns(
            value_no="cum_values",
            cum_good="try_divide(cum_goods, all_goods)",
            cum_bad="try_divide(cum_bads, all_bads)",
            p_gini=f"{sign} * (try_divide(nb_bad * (2D * cum_bads - nb_bad), pow(all_bads, 2)) - {area} / _pairs) + 0D",
            gini=f"{sign} * (pow(try_divide(cum_bads, all_bads), 2) - cum_area / _pairs) + 0D",
        ),
    )


def marginal_analysis(
    df: DataFrame,
    variables: Sequence[str],
    target: str = TARGET,
    weight: str | None = None,
    totals: bool = False,
    digits: int | None = None,
) -> DataFrame:
    """Validate the target and weights, then build the marginal report, with Gini if all variables are numeric."""
    enforce_checks(df, {target: ["target"], **({weight: ["weight"]} if weight else {})})
    all_numeric = set(variables) <= set(columns_of_type(df, NumericType))
    report_df = with_risk_measures(
        count_by_modality(df, variables, target, weight, all_numeric)
    )
    if all_numeric:
        report_df = with_gini(report_df)
    if totals:
        report_df = with_total_rows(report_df)
    if digits is not None:
        double_columns = columns_of_type(report_df, DoubleType, excluding=["modality"])
        report_df = report_df.withColumns(
            {name: F.round(name, digits) for name in double_columns}
        )
    return report_df


def count_by_band(
    df: DataFrame, bands: Bands, target: str = TARGET, weight: str | None = None
) -> DataFrame:
    """Apply ``count_by_modality`` to banded variables, keeping empty bands. The modality is the 1-based band number."""
    edges = compute_band_edges(OrderStatistics.of_columns(df, list(bands)), bands)
    all_bands_df = build_band_table(df.sparkSession, edges).withColumnRenamed(
        "band_no", "modality"
    )
    banded_df = with_columns(
        df,
        **{
            name: band_number(quoted(name), column_edges)
            for name, column_edges in edges.items()
        },
    )
    counts_df = with_columns(
        count_by_modality(banded_df, list(bands), target, weight, numeric=True),
        modality="int(modality)",
    )
    # The counts have at most one row per band, so they are safe to broadcast.
    return all_bands_df.join(
        F.broadcast(counts_df), ["variable", "modality"], "left"
    ).fillna(0, list(_COUNT_COLUMNS))


def compute_risk_by_band(
    df: DataFrame, bands: Bands, target: str = TARGET, weight: str | None = None
) -> DataFrame:
    """Compute volume and risk per band of each variable, along with the variable's average risk."""
    variable_window = window(["variable"])
    return count_by_band(df, bands, target, weight).selectExpr(
        "variable",
        "modality AS band_no",
        "lower_edge",
        "upper_edge",
        "nb_applicants",
        "nb_bad",
        f"try_divide(nb_applicants, sum(nb_applicants) {variable_window}) AS volume_share",
        "try_divide(nb_bad, nb_good + nb_bad) AS risk_rate",
        f"try_divide(sum(nb_bad) {variable_window}, sum(nb_applicants) {variable_window}) AS average_risk",
    )


def compute_inner_cuts(df: DataFrame, bands: Bands) -> dict[str, list[float]]:
    """Return cut points with unbounded outer bands: the given edges, or distinct quantiles excluding min and max."""
    band_counts = {name: spec for name, spec in bands.items() if isinstance(spec, int)}
    edges = (
        compute_band_edges(
            OrderStatistics.of_columns(df, list(band_counts)), band_counts
        )
        if band_counts
        else {}
    )
    return {
        name: (
            edges[name][1:-1] if name in edges else sorted(set(map(float, bands[name])))
        )
        for name in bands
    }


def compute_band_risk_by_period(
    df: DataFrame,
    cuts: Cuts,
    period: str,
    window_condition: str,
    target: str = TARGET,
    weight: str | None = None,
) -> DataFrame:
    """Compute volume and risk per variable, period and band.

    Each row also has the period's average risk and the band's risk over the rows matching ``window_condition``.
    Bands are numbered from 1, and band 0 holds the missing values.
    """
    weighted_df = with_columns(
        df,
        _weight=f"double({quoted(weight) if weight else 1})",
        _in_window=window_condition,
    )
    weighted_df = with_columns(
        weighted_df, _bad=f"IF({quoted(target)} = 0, _weight, 0)"
    )
    binned_df = assign_bins(
        melt_numbers(
            weighted_df, list(cuts), [period, "_weight", "_bad", "_in_window"]
        ),
        cuts,
    )
    counts_df = binned_df.groupBy(
        "variable", period, *aliased_columns(band_no="coalesce(bin + 1, 0)")
    ).agg(
        *aliased_columns(
            n_rows="count(*)",
            nb_applicants="sum(_weight)",
            nb_bad="sum(_bad)",
            _window_weight="sum(_weight) FILTER (WHERE _in_window)",
            _window_bad="sum(_bad) FILTER (WHERE _in_window)",
        )
    )
    period_window = window(["variable", period])
    band_window = window(["variable", "band_no"])
    return with_columns(
        counts_df,
        volume_share=f"nb_applicants / sum(nb_applicants) {period_window}",
        risk_rate="nb_bad / nb_applicants",
        average_risk=f"sum(nb_bad) {period_window} / sum(nb_applicants) {period_window}",
        window_risk=f"sum(_window_bad) {band_window} / sum(_window_weight) {band_window}",
    ).drop("_window_weight", "_window_bad")


def rank_by_information_value(
    df: DataFrame,
    numbers: Sequence[str],
    categories: Sequence[str],
    target: str = TARGET,
) -> DataFrame:
    """Rank variables by total information value. Numeric ones are binned by decile and also get their unbinned Gini."""
    value_counts_df = materialize(
        count_by_modality(df, numbers, target, numeric=True).withColumnRenamed(
            "modality", "value"
        )
    )
    cuts = compute_quantile_cuts(
        OrderStatistics(value_counts_df, weight="nb_applicants"),
        dict.fromkeys(numbers, DECILES),
    )
    decile_counts_df = (
        assign_bins(value_counts_df, cuts)
        .groupBy("variable", *aliased_columns(modality="string(bin)"))
        .agg(*aliased_columns(**_SUM_EXPRS))
    )
    iv_df = (
        with_risk_measures(
            decile_counts_df.unionByName(count_by_modality(df, categories, target))
        )
        .groupBy("variable")
        .agg(*aliased_columns(n_present="sum(nb_applicants)", iv="sum(iv)"))
    )
    score_counts_df = value_counts_df.selectExpr(
        "variable", "value AS score", "nb_good AS n_good", "nb_bad AS n_bad"
    )
    gini_df = compute_auc_from_counts(score_counts_df, ["variable"]).selectExpr(
        "variable", f"abs({gini('auc')}) AS gini"
    )
    default_rows = [(name, 0) for name in [*numbers, *categories]]
    all_variables_df = create_local_table(
        df.sparkSession, default_rows, "variable string, n_present bigint"
    )
    report_df = (
        all_variables_df.unionByName(iv_df, allowMissingColumns=True)
        .unionByName(gini_df, allowMissingColumns=True)
        .groupBy("variable")
        .agg(
            *aliased_columns(n_present="max(n_present)", iv="max(iv)", gini="max(gini)")
        )
    )
    return rank_report(report_df, "iv_rank", "iv DESC, variable")
