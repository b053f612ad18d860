"""Portfolio reporting jobs: application volumes, decisions, activation, exclusions and candidate periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from underwright.domain import CANDIDATE_PERIODS
from underwright.functions.criteria import in_default
from underwright.operators import generations, population
from underwright.operators.features import derive_features
from underwright.sources.tables import read_table


def _load_applications(
    spark: SparkSession, data_dir: str, *variables: str
) -> DataFrame:
    return derive_features(read_table(spark, data_dir, "applications"), variables)


def generation_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications and activations per month, overall and per entity."""
    return generations.compute_generation_volumes(
        _load_applications(spark, data_dir, "gen_demande", "gen_active", "entite")
    )


def decision_rates(
    spark: SparkSession, data_dir: str, *, require_entity: bool = True
) -> DataFrame:
    """Compute the acceptance, cancellation and refusal rates per application month."""
    applications = _load_applications(
        spark, data_dir, "gen_demande", "decision_finale", "entite"
    )
    return generations.compute_decision_rates(applications, require_entity)


def refusal_rate_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the refusal rate per application month and entity."""
    return generations.compute_refusal_rates(
        _load_applications(spark, data_dir, "gen_demande", "decision_finale", "entite")
    )


def activation_by_generation(
    spark: SparkSession, data_dir: str, *, first: int = 0, last: int = 18, step: int = 3
) -> DataFrame:
    """Compute the card activation rate per monthly generation (cohort) at horizons of ``first`` to ``last`` months."""
    applications = _load_applications(
        spark, data_dir, "gen_demande", "horizon_activ", "entite"
    )
    rates = generations.compute_activation_rates(
        applications, range(first, last + 1, step)
    )
    return rates.drop("grain").withColumnRenamed("period_start", "gen_demande")


def activation_by_horizon(
    spark: SparkSession,
    data_dir: str,
    *,
    first: int = 0,
    last: int = 18,
    grains: Sequence[str] = ("Y", "M"),
) -> DataFrame:
    """Compute the month-by-month activation curves of yearly and monthly generations.

    Generations with no activation by month ``last + 1`` are omitted.
    """
    applications = _load_applications(
        spark, data_dir, "gen_demande", "horizon_activ", "entite"
    )
    return generations.compute_activation_rates(
        applications, range(first, last + 1), grains, first_activation_by=last + 1
    )


def cumulative_activation(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.75,
    include_inactive: bool = False,
) -> DataFrame:
    """Compute cumulative activations by months since application, and flag the first month to reach the threshold."""
    applications = _load_applications(spark, data_dir, "horizon_activ")
    return generations.compute_cumulative_activation(
        applications, threshold, include_inactive
    )


def exclusion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the applications removed by each business exclusion when building the modelling population."""
    return population.exclusion_funnel(
        _load_applications(spark, data_dir, *population.EXCLUSION_COLUMNS)
    )


def period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the candidate modelling and monitoring periods by eligible volume and risk rate."""
    eligible = population.get_eligible_applications(
        read_table(spark, data_dir, "applications"), ["gen_demande"]
    )
    return population.summarize_periods(eligible, CANDIDATE_PERIODS, in_default())
