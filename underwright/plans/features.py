"""Jobs that derive features from raw applications and build the modelling datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from underwright.domain import MODELLING_WINDOW, MONITORING_YEAR, TARGET, Period
from underwright.functions.dates import in_months_of, in_period
from underwright.functions.sql import with_columns
from underwright.operators.features import derive_features, build_feature_table
from underwright.operators.population import (
    EXCLUSION_COLUMNS,
    get_eligible_applications,
    exclusion_funnel,
)
from underwright.sources.extracts import read_applications
from underwright.sources.tables import Output

_FLAGS = (
    "nodos",
    "entite",
    "decision_finale",
    "acp",
    "ss",
    "ref",
    "flag_ctx",
    "defaut_b",
    "defaut_c",
    "mp",
    "bp",
)
_EXPLORATION_VARIABLES = (
    "csp_cj",
    "mrev_cj",
    "age_cj",
    "ancien_prof_cj",
    "ancien_banc_cj",
    "ancien_habit",
    "nb_enf",
    "rav",
    "tx_edt",
    "rav_rev",
    "dma",
    "mdecouvert",
)


def application_features(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Build the feature table, including the good-payer target, and write it as ``features`` for downstream stages."""
    features = build_feature_table(read_applications(spark, data_dir, source))
    return Output(spark, output, "application_features").table("features", features)


def application_flags(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Derive each application's dossier number, entity, decision and default flags, and write them as ``flags``."""
    columns = ["app_id", *_FLAGS]
    flags = derive_features(
        read_applications(spark, data_dir, source), columns
    ).selectExpr(*columns)
    return Output(spark, output, "application_flags").table("flags", flags)


def exploration_features(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Derive the spouse, housing and affordability features used in exploratory analysis.

    Writes ``enriched``, which contains the source columns and all derived features and feeds the cleaning stage.
    """
    enriched_df = derive_features(read_applications(spark, data_dir, source))
    output_df = Output(spark, output, "exploration_features").table(
        "enriched", enriched_df
    )
    return output_df.selectExpr("app_id", *_EXPLORATION_VARIABLES)


def export_modelling_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    model_window: Period = MODELLING_WINDOW,
    monitoring_window: Period = MONITORING_YEAR,
    source: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Apply the business exclusions and write the modelling and monitoring datasets.

    Both are written to ``sets`` with all source columns, partitioned by ``set_name`` and request month. A rerun
    overwrites both. The row count after each exclusion is reported in ``exclusions.json``.
    """
    writer = Output(spark, output, "export_modelling_sets")
    applications = read_applications(spark, data_dir, source)
    writer.report_rows(
        "exclusions", exclusion_funnel(derive_features(applications, EXCLUSION_COLUMNS))
    )

    periods = {"model": model_window, "monitoring": monitoring_window}
    in_period_df = applications.filter(
        " OR ".join(in_months_of("tdprdcreat", period) for period in periods.values())
    )
    set_name_exprs = ", ".join(
        f"IF({in_period('gen_demande', period)}, '{name}', NULL)"
        for name, period in periods.items()
    )
    eligible_df = get_eligible_applications(in_period_df, ["gen_demande", TARGET])
    sets_df = with_columns(eligible_df, set_name=f"explode(array({set_name_exprs}))")
    output_df = writer.table(
        "sets",
        sets_df.filter("set_name IS NOT NULL"),
        partition_by=["set_name", "gen_demande"],
    )
    return output_df.select(
        "app_id", "set_name", "gen_demande", "horizon_activ", TARGET
    )
