"""Jobs that backtest model scores against observed application outcomes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from underwright.domain import (
    DECISION_THRESHOLD,
    EVALUATION_THRESHOLD,
    MODELLING_WINDOW,
    MONITORING_WINDOW,
    PRODUCTION_VERSION,
    TARGET,
)
from underwright.functions.criteria import MODELLING_HORIZON
from underwright.functions.dates import in_period
from underwright.models import evaluation
from underwright.models.store import open_store
from underwright.models.trees import decision_expr
from underwright.operators import metrics, stability
from underwright.operators.binning import DECILES
from underwright.operators.population import get_eligible_applications
from underwright.operators.score_log import (
    align_scores,
    join_entries_to_outcomes,
    get_earliest_scores,
    join_scores_to_outcomes,
)
from underwright.session import run_concurrently
from underwright.sources.tables import Output, read_table, scratch

BENCHMARK_VERSION = "0.7.0"


def _load_scores_with_outcomes(
    spark: SparkSession, data_dir: str, **details: str
) -> DataFrame:
    score_log = read_table(spark, data_dir, "score_log")
    applications = read_table(spark, data_dir, "applications")
    return join_scores_to_outcomes(score_log, applications, **details)


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    benchmark: str = BENCHMARK_VERSION,
    output: str | None = None,
) -> DataFrame:
    """Compare the logged models by exact AUC and Gini, and by their gain over the benchmark.

    Writes ``comparison``, which also includes each model's score PSI.
    """
    score_log = read_table(spark, data_dir, "score_log")
    applications = read_table(spark, data_dir, "applications")
    period_filters = [
        in_period("scored_at", period)
        for period in (MODELLING_WINDOW, MONITORING_WINDOW)
    ]
    with scratch(spark) as checkpoint:
        entries = checkpoint(
            score_log.select(
                "log_id", "app_id", "model_version", "scored_at", "score"
            ).distinct()
        )
        auc_df, psi_df = run_concurrently(
            spark,
            lambda: metrics.compute_auc(
                join_entries_to_outcomes(entries, applications), ["model_version"]
            ),
            lambda: stability.compute_score_psi(
                entries, "model_version", *period_filters
            ),
        )
    ranked_df = metrics.compare_to_benchmark(auc_df, "model_version", benchmark)
    comparison = ranked_df.join(
        psi_df.select("model_version", "psi"), "model_version", "left"
    )
    return (
        Output(spark, output, "model_comparison")
        .table("comparison", comparison)
        .drop("psi")
    )


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each logged model's AUC and Gini per scoring year, to within 0.001, without ranking the log."""
    scored_df = _load_scores_with_outcomes(
        spark, data_dir, scored_year="year(scored_at)"
    )
    return metrics.estimate_auc(scored_df, ["model_version", "scored_year"])


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve of each logged model, with one point per distinct score."""
    return metrics.compute_roc_curve(
        _load_scores_with_outcomes(spark, data_dir), ["model_version"]
    )


def confusion_at_thresholds(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: Sequence[float] = (EVALUATION_THRESHOLD, DECISION_THRESHOLD),
) -> DataFrame:
    """Compute each logged model's confusion matrix and rates at the evaluation and deployed thresholds."""
    return metrics.compute_confusion_matrix(
        _load_scores_with_outcomes(spark, data_dir), thresholds, ["model_version"]
    )


def score_band_risk(
    spark: SparkSession, data_dir: str, *, bands: int = DECILES
) -> DataFrame:
    """Compare observed and predicted risk per score decile to check each model's rank ordering and calibration."""
    return metrics.compute_score_band_risk(
        _load_scores_with_outcomes(spark, data_dir), "model_version", bands
    )


def monthly_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = DECISION_THRESHOLD,
    months_observed: int = MODELLING_HORIZON,
) -> DataFrame:
    """Compute each model's AUC, acceptance rate and accepted bad rate per request month with mature outcomes.

    Only an application's earliest score is used, since later scores may be affected by target leakage.
    """
    mature_applications = read_table(spark, data_dir, "applications").filter(
        f"nb_obs >= {months_observed:d}"
    )
    outcomes = get_eligible_applications(
        mature_applications, ["gen_demande", TARGET]
    ).select("app_id", "gen_demande", TARGET)
    group_keys = ["model_version", "gen_demande"]
    totals = metrics.compute_auc_from_counts(
        metrics.count_by_score(
            get_earliest_scores(read_table(spark, data_dir, "score_log")).join(
                outcomes, "app_id"
            ),
            group_keys,
        ),
        group_keys,
        accepted=f"(n_good + n_bad) * {decision_expr(threshold)}",
        accepted_bad=f"n_bad * {decision_expr(threshold)}",
    )
    return totals.selectExpr(
        *group_keys,
        "n_good + n_bad AS n_scored",
        "n_bad",
        "auc",
        "accepted / (n_good + n_bad) AS accept_rate",
        "try_divide(accepted_bad, accepted) AS accepted_risk",
    )


def align_model_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    old: str = "0.8.0",
    new: str = "0.9.0",
    strict: bool = False,
) -> DataFrame:
    """Align two models' scores by application and flag unmatched rows.

    With ``strict``, raise ``DataError`` unless both models cover the same applications.
    """
    aligned_df = align_scores(
        read_table(spark, data_dir, "score_log"), old, new, strict
    )
    application_ids = read_table(spark, data_dir, "applications").selectExpr(
        "app_id", "true AS in_applications"
    )
    return aligned_df.join(application_ids, "app_id", "left").fillna(
        {"in_applications": False}
    )


def stored_model_evaluation(
    spark: SparkSession,
    data_dir: str,
    *,
    reference_version: str = PRODUCTION_VERSION,
    registry: str | None = None,
) -> DataFrame:
    """Score one labelled reference set with every stored model and report the standard evaluation metrics."""
    model_store = open_store(spark, data_dir, registry)
    reference_df = model_store.reference_set(reference_version)
    return reduce(
        DataFrame.union,
        (
            evaluation.evaluate_versions(reference_df, models)
            for models in model_store.model_groups()
        ),
    )


def early_stopping_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    version: str = PRODUCTION_VERSION,
    patience: int = evaluation.EARLY_STOPPING_PATIENCE,
    tolerance: float = evaluation.EARLY_STOPPING_TOLERANCE,
    registry: str | None = None,
) -> DataFrame:
    """Evaluate a stored model after each boosting iteration and find where early stopping would have triggered."""
    model_store = open_store(spark, data_dir, registry)
    return evaluation.compute_learning_curve(
        model_store.reference_set(version),
        model_store.model(version),
        patience,
        tolerance,
    )
