"""Variable analysis jobs: univariate risk analysis and pairwise association."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from underwright.domain import MODELLING_WINDOW, TARGET, Period
from underwright.functions.dates import in_period
from underwright.functions.numbers import nan_to_null
from underwright.functions.sql import quoted, with_columns
from underwright.operators import association, marginal
from underwright.operators.checks import check_values, enforce_checks, require_columns
from underwright.operators.features import derive_features
from underwright.operators.population import apply_exclusions, get_eligible_applications
from underwright.sources.tables import Output, read_table

STAGED_CATEGORIES = ("csp_tit", "mclfchab1", "mclfcsitfam", "mdprcprodcom")
CANDIDATE_NUMBERS = (
    "age_tit",
    "mrev_tit",
    "mrev_cj",
    "ressource",
    "charge",
    "ancien_banc_tit",
    "ancien_prof_tit",
    "zcom_sr_cl_mimpots",
    "dma",
)

# Quantile band counts per variable, and the analyst-defined band edges for income and tax.
QUANTILE_BANDS: marginal.Bands = {"ressource": 5, "age_tit": 7}
MANUAL_BAND_EDGES: marginal.Bands = {
    "mclimress__1": (1000, 1700, 2500, 4000, 100000),
    "zcom_sr_cl_mimpots": (0, 500, 2000, 10000),
}

_COUNT_COLUMNS = ("nb_applicants", "nb_good", "nb_bad")


def marginal_categorical(
    spark: SparkSession,
    data_dir: str,
    *,
    variables: Sequence[str] = STAGED_CATEGORIES,
    target: str = TARGET,
) -> DataFrame:
    """Compute counts, shares, risk rate, odds, weight of evidence and information value per level, with totals."""
    table = marginal.marginal_analysis(
        read_table(spark, data_dir, "staged_features"), variables, target, totals=True
    )
    return table.drop("reject_rate")


def marginal_numeric(
    spark: SparkSession,
    data_dir: str,
    *,
    variables: Sequence[str] = ("age_tit", "ratio_ress_rav"),
    target: str = TARGET,
) -> DataFrame:
    """Compute cumulative shares and the partial and cumulative Gini for each distinct value of numeric variables."""
    staged = read_table(spark, data_dir, "staged_features")
    enforce_checks(staged, {target: ["target"]})
    counts = marginal.count_by_modality(staged, variables, target, numeric=True)
    return marginal.with_gini(counts).selectExpr(
        "variable",
        "value_no",
        "modality AS x",
        "nb_good",
        "nb_bad",
        "cum_good",
        "cum_bad",
        "p_gini",
        "gini",
    )


def marginal_banded(
    spark: SparkSession, data_dir: str, *, bands: marginal.Bands = QUANTILE_BANDS
) -> DataFrame:
    """Compute the full marginal table of banded variables, to show the information value and Gini after banding."""
    counts = marginal.count_by_band(
        read_table(spark, data_dir, "staged_features"), bands
    )
    table = marginal.with_gini(marginal.with_risk_measures(counts))
    return table.drop("value_no", "reject_rate").withColumnRenamed(
        "modality", "band_no"
    )


def marginal_weighted(
    spark: SparkSession,
    data_dir: str,
    *,
    variables: Sequence[str] = ("csp_tit", "mclfchab1"),
    weight: str = "weight",
    strict: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Run the marginal analysis with sampling weights to produce population estimates.

    Rows without a positive weight are excluded and counted in ``set_aside.json``; ``strict`` raises an error instead.
    """
    staged = read_table(spark, data_dir, "staged_features")
    if strict:
        enforce_checks(staged, {weight: ["weight"]})
    Output(spark, output, "marginal_weighted").report_rows(
        "set_aside", check_values(staged, {weight: ["weight"]})
    )
    counts = marginal.count_by_modality(
        _filter_positive_weights(staged, weight), variables, weight=weight
    )
    return marginal.with_risk_measures(counts).selectExpr(
        "variable",
        "modality",
        *_COUNT_COLUMNS,
        "freq_total",
        "risk_rate",
        "odds",
        "woe",
        "iv",
    )


def reject_rate_analysis(
    spark: SparkSession,
    data_dir: str,
    *,
    variables: Sequence[str] = ("csp_tit", "entite", "mclfchab1"),
) -> DataFrame:
    """Report the reject rate alongside the risk rate per level, since only financed applications have an outcome."""
    applications = derive_features(
        read_table(spark, data_dir, "applications"),
        [*variables, "flag_finance", TARGET],
    )
    outcomes = with_columns(
        applications, outcome=f"IF(flag_finance = 1, {TARGET}, NULL)"
    )
    table = marginal.with_risk_measures(
        marginal.count_by_modality(outcomes, variables, "outcome")
    )
    return table.selectExpr(
        "variable", "modality", *_COUNT_COLUMNS, "reject_rate", "risk_rate", "woe", "iv"
    )


def _filter_positive_weights(rows: DataFrame, weight: str | None) -> DataFrame:
    return (
        require_columns(rows, [weight]).filter(f"{nan_to_null(quoted(weight))} > 0")
        if weight
        else rows
    )


def risk_by_quantile(
    spark: SparkSession,
    data_dir: str,
    *,
    bands: marginal.Bands = QUANTILE_BANDS,
    weight: str | None = None,
) -> DataFrame:
    """Compute the volume and risk rate per quantile band of staged variables, against the average risk.

    If a ``weight`` column is given, rows are weighted by it and those without a positive weight are excluded.
    """
    staged = _filter_positive_weights(
        read_table(spark, data_dir, "staged_features"), weight
    )
    return marginal.compute_risk_by_band(staged, bands, weight=weight)


def risk_by_edges(
    spark: SparkSession,
    data_dir: str,
    *,
    bands: marginal.Bands = MANUAL_BAND_EDGES,
    weight: str | None = None,
) -> DataFrame:
    """Compute the volume and risk rate per analyst-defined band in the modelling population, against the average risk.

    If a ``weight`` column is given, such as the credit limit ``dma``, rows are weighted by it and those without a
    positive weight are excluded.
    """
    variables = [TARGET, *bands, *([weight] if weight else [])]
    eligible = get_eligible_applications(
        read_table(spark, data_dir, "applications"), variables
    )
    return marginal.compute_risk_by_band(
        _filter_positive_weights(eligible, weight), bands, weight=weight
    )


def band_risk_over_time(
    spark: SparkSession,
    data_dir: str,
    *,
    bands: marginal.Bands = QUANTILE_BANDS,
    weight: str | None = "weight",
    window: Period = MODELLING_WINDOW,
    output: str | None = None,
) -> DataFrame:
    """Track weighted volume and risk per band and quarter, to check whether a variable still rank-orders risk.

    Uses the eligible staged rows before cleaning, with bands fitted on ``window``. Writes the cut points to
    ``cuts.json`` and the number of rows excluded for lacking a positive weight to ``set_aside.json``.
    """
    out = Output(spark, output, "band_risk_over_time")
    eligible = apply_exclusions(read_table(spark, data_dir, "staged_features")).filter(
        "gen_demande IS NOT NULL"
    )
    if weight:
        out.report_rows("set_aside", check_values(eligible, {weight: ["weight"]}))
    valid_rows = _filter_positive_weights(eligible, weight)
    in_window = in_period("gen_demande", window)
    cut_points = marginal.compute_inner_cuts(valid_rows.filter(in_window), bands)
    out.report("cuts", cut_points)
    with_quarter = with_columns(
        valid_rows, quarter_start="trunc(gen_demande, 'quarter')"
    )
    return marginal.compute_band_risk_by_period(
        with_quarter, cut_points, "quarter_start", in_window, weight=weight
    )


def variable_power_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    numbers: Sequence[str] = CANDIDATE_NUMBERS,
    categories: Sequence[str] = STAGED_CATEGORIES,
) -> DataFrame:
    """Screen candidate variables by their total information value and Gini among the eligible staged rows."""
    eligible = apply_exclusions(read_table(spark, data_dir, "staged_features"))
    return marginal.rank_by_information_value(eligible, numbers, categories)


def contingency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the holder's occupation against the housing code, with the counts expected under independence."""
    applications = derive_features(
        read_table(spark, data_dir, "applications"), ["csp_tit", "mclfchab1"]
    )
    pairs = applications.selectExpr("csp_tit AS occupation", "mclfchab1 AS housing")
    return association.contingency_table(pairs, rows="occupation", columns="housing")


def cramers_v_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    variables: Sequence[str] = (TARGET, "flag_finance", "fraudeur", *STAGED_CATEGORIES),
) -> DataFrame:
    """Compute pairwise Cramér's V for staged categorical variables, to detect redundancy and target association."""
    return association.cramers_v(
        read_table(spark, data_dir, "staged_features"), variables
    )
