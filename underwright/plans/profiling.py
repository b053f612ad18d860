"""Data profiling and data quality jobs to run before modelling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType

from underwright.domain import DOSSIER_KEY, RARE_SHARE
from underwright.operators import encoding, outliers, profile
from underwright.operators.checks import (
    ALL_CHECKS,
    check_values,
    columns_of_type,
    enforce_checks,
)
from underwright.operators.cleaning import MODEL_POLICY
from underwright.operators.features import derive_features
from underwright.sources.tables import read_table


def value_checks(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = (
        "bp",
        "fraudeur",
        "weight",
        "ressource",
        "tx_edt",
        "nb_enf",
    ),
    checks: Sequence[str] = ALL_CHECKS,
    strict: bool = False,
) -> DataFrame:
    """Validate staged columns for use as a target or weight. With ``strict``, a failed check raises an error."""
    staged = read_table(spark, data_dir, "staged_features")
    checks_by_column = dict.fromkeys(columns, checks)
    if strict:
        enforce_checks(staged, checks_by_column)
    return check_values(staged, checks_by_column)


def missing_value_summary(
    spark: SparkSession, data_dir: str, *, table: str = "applications"
) -> DataFrame:
    """Count and rank the missing values of every column. Placeholders such as ``**`` do not count as missing."""
    return profile.count_missing_values(read_table(spark, data_dir, table))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the extract's numeric measures: count, mean, dispersion, min, max and exact quartiles."""
    applications = read_table(spark, data_dir, "applications")
    measure_columns = [
        *columns_of_type(applications, DoubleType),
        "mdcomdma",
        "mdprmdeco",
        "nb_obs",
    ]
    return profile.describe(applications, measure_columns)


def top_values(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Profile the extract's text and code columns by their k most frequent values and their exact distinct count."""
    applications = read_table(spark, data_dir, "applications")
    code_columns = ["tdprnfoy", "zcom_se_nsoc", "mcliccsp__1", "mcliccsp__2"]
    return profile.top_values(
        applications, [*columns_of_type(applications, StringType), *code_columns], k
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct household, dossier and product counts per application year and overall, in one pass."""
    applications = derive_features(
        read_table(spark, data_dir, "applications"), ["request_year"]
    )
    keys_by_metric = {
        "n_households": ["tdprnfoy"],
        "n_dossiers": DOSSIER_KEY,
        "n_products": ["mdprcprodcom"],
    }
    return profile.estimate_distinct_counts(
        applications, "request_year", keys_by_metric
    )


def plausibility_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many staged values plausibility rules and median imputation would change, and their replacements."""
    staged = read_table(spark, data_dir, "staged_features")
    return MODEL_POLICY.fit(staged).report(staged)


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact quartiles, bounds, outliers and replacement median of each staged measure."""
    staged = read_table(spark, data_dir, "staged_features")
    return outliers.summarize_outliers(
        staged, outliers.fit_quartiles(staged, _get_measure_columns(staged))
    )


def approx_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each staged measure's quartiles and outlier bounds in a single scan."""
    staged = read_table(spark, data_dir, "staged_features")
    return outliers.estimate_outlier_bounds(staged, _get_measure_columns(staged))


def rare_level_report(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = (
        "mclfchab1",
        "mclfcsitfam",
        "mdprcprodcom",
        "mdprctypeprod",
        "tdprcposa",
    ),
    rare_share: float = RARE_SHARE,
) -> DataFrame:
    """Report the rare levels of each categorical column in the extract, and the levels remaining after grouping."""
    return encoding.summarize_rare_levels(
        read_table(spark, data_dir, "applications"), columns, rare_share
    )


def _get_measure_columns(df: DataFrame) -> list[str]:
    return columns_of_type(df, DoubleType, excluding=["weight"])
