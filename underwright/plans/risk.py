"""Default analysis jobs by generation (cohort), criterion and horizon, used to choose the default definition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from underwright.functions.criteria import (
    MAX_HORIZON,
    MAX_STAGE,
    MODELLING_CRITERION,
    MODELLING_HORIZON,
    all_criteria,
    arrears_criteria,
    combined_criteria,
    default_flag_columns,
    in_default,
)
from underwright.operators import defaults
from underwright.operators.features import derive_features
from underwright.operators.population import (
    EXCLUSION_COLUMNS,
    IS_ELIGIBLE,
    get_eligible_applications,
)
from underwright.sources.tables import Output, materialize, read_table

# Predicates that select the portfolio before and after the business exclusions.
POPULATIONS = {"all": "true", "eligible": IS_ELIGIBLE}

# Maximum number of unpaid instalments for a criterion to be considered as the target.
CANDIDATE_STAGES = 4


def _load_applications_with_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive_features(read_table(spark, data_dir, "applications"), ["gen_demande"])


def bad_rate_by_generation(
    spark: SparkSession,
    data_dir: str,
    *,
    criterion: str = MODELLING_CRITERION,
    horizon: int = MODELLING_HORIZON,
) -> DataFrame:
    """Compute the bad count and bad rate per application month against the average, before and after exclusions."""
    applications = derive_features(
        read_table(spark, data_dir, "applications"), ["gen_demande", *EXCLUSION_COLUMNS]
    )
    return defaults.compute_bad_rates(
        applications, in_default(criterion, horizon), POPULATIONS
    )


def default_flags(
    spark: SparkSession,
    data_dir: str,
    *,
    max_stage: int = MAX_STAGE,
    max_horizon: int = MAX_HORIZON,
    observed: bool = True,
) -> DataFrame:
    """Compute each application's default flags per criterion and horizon, as candidate targets ``H<h>_<criterion>``.

    With ``observed``, a flag is null where the account is younger than the horizon.
    """
    applications = read_table(spark, data_dir, "applications")
    months_observed = "nb_obs" if observed else None
    flagged = defaults.with_default_flags(
        applications, all_criteria(max_stage), max_horizon, months_observed
    )
    return flagged.selectExpr("app_id", *default_flag_columns(flagged.columns))


def risk_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    max_stage: int = MAX_STAGE,
    max_horizon: int = MAX_HORIZON,
    output: str | None = None,
) -> DataFrame:
    """Count defaults per application month, criterion and horizon; write ``risk_tables`` partitioned by criterion."""
    tables = defaults.compute_risk_tables(
        _load_applications_with_generation(spark, data_dir),
        all_criteria(max_stage),
        max_horizon,
    )
    return Output(spark, output, "risk_tables").table(
        "risk_tables", tables, partition_by=["criterion"]
    )


def risk_tables_observed(
    spark: SparkSession,
    data_dir: str,
    *,
    max_stage: int = MAX_STAGE,
    max_horizon: int = MAX_HORIZON,
) -> DataFrame:
    """Compute risk tables for the modelling population, counting a default only at horizons the account has reached."""
    eligible = get_eligible_applications(
        read_table(spark, data_dir, "applications"), ["gen_demande"]
    )
    return defaults.compute_risk_tables(
        eligible, all_criteria(max_stage), max_horizon, months_observed="nb_obs"
    )


def risk_stability_curves(
    spark: SparkSession,
    data_dir: str,
    *,
    max_stage: int = CANDIDATE_STAGES,
    max_horizon: int = MAX_HORIZON,
) -> DataFrame:
    """Pivot the candidate criteria's default rates to one column per horizon, to compare generations.

    ``risk_convergence_curves`` returns the transposed layout.
    """
    tables = defaults.compute_risk_tables(
        _load_applications_with_generation(spark, data_dir),
        combined_criteria(max_stage),
        max_horizon,
    )
    return defaults.pivot_stability_curves(tables, max_horizon)


def risk_convergence_curves(
    spark: SparkSession,
    data_dir: str,
    *,
    max_stage: int = CANDIDATE_STAGES,
    max_horizon: int = MAX_HORIZON,
) -> DataFrame:
    """Pivot the candidate criteria's default rates to one column per generation, to show where risk converges."""
    tables = defaults.compute_risk_tables(
        _load_applications_with_generation(spark, data_dir),
        combined_criteria(max_stage),
        max_horizon,
    )
    return defaults.pivot_convergence_curves(materialize(tables))


def arrears_mix_by_horizon(
    spark: SparkSession,
    data_dir: str,
    *,
    max_horizon: int = MAX_HORIZON,
    litigation: bool = True,
) -> DataFrame:
    """Break down the defaults of activated cards by arrears stage and litigation at each horizon."""
    activated = derive_features(
        read_table(spark, data_dir, "applications"), ["gen_active"]
    ).filter("gen_active IS NOT NULL")
    return defaults.compute_arrears_mix(
        activated, [*arrears_criteria(), *(["CTX"] if litigation else [])], max_horizon
    )


def criterion_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    criterion: str = MODELLING_CRITERION,
    horizon: int = MODELLING_HORIZON,
    observed: bool = False,
) -> DataFrame:
    """Rank the alternative default definitions by their agreement with the modelling criterion.

    With ``observed``, each comparison excludes accounts that are younger than either horizon.
    """
    applications = read_table(spark, data_dir, "applications")
    months_observed = "nb_obs" if observed else None
    return defaults.compare_criteria(
        applications,
        combined_criteria(),
        MAX_HORIZON,
        criterion,
        horizon,
        months_observed=months_observed,
    )
