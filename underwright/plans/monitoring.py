"""Model monitoring jobs: release audits, feature drift and score drift."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from underwright.domain import (
    CATEGORIES,
    DRIFT_PSI,
    MISSING_LEVEL,
    MODELLING_WINDOW,
    MONITORING_WINDOW,
    NUMERIC_FEATURES,
    PRODUCTION_VERSION,
    Period,
)
from underwright.functions.dates import in_period
from underwright.functions.sql import literal
from underwright.models.audit import audit_releases
from underwright.models.store import open_store
from underwright.operators import stability
from underwright.operators.population import apply_exclusions, filter_period
from underwright.operators.profile import value_counts
from underwright.sources.requests import (
    deduplicate_requests,
    parse_requests,
    explode_request_records,
)
from underwright.sources.tables import Output, read_with_declared_schema, read_table


def model_release_audit(
    spark: SparkSession, data_dir: str, *, registry: str | None = None
) -> DataFrame:
    """Check each stored version for complete files, a compatible schema and sufficient quality, and find the latest."""
    store = open_store(spark, data_dir, registry)
    return audit_releases(store.versions(), store.trees())


def score_stability(
    spark: SparkSession,
    data_dir: str,
    *,
    expected: Period = MODELLING_WINDOW,
    actual: Period = MONITORING_WINDOW,
) -> DataFrame:
    """Compute the population stability index (PSI) of each logged model's scores between two scoring periods."""
    in_expected = in_period("scored_at", expected)
    in_actual = in_period("scored_at", actual)
    score_log = read_table(spark, data_dir, "score_log")
    entries = score_log.select(
        "log_id", "model_version", "scored_at", "score"
    ).distinct()
    return stability.compute_score_psi(entries, "model_version", in_expected, in_actual)


def feature_stability(
    spark: SparkSession, data_dir: str, *, window: Period = MODELLING_WINDOW
) -> DataFrame:
    """Compute each feature's population stability index between the modelling window and every subsequent month.

    Eligible staged rows are compared before cleaning, so data quality changes are also detected.
    """
    if window.end is None:
        raise ValueError(
            "the modelling window needs an end for months to come after it"
        )
    eligible = apply_exclusions(read_table(spark, data_dir, "staged_features"))
    expected = filter_period(eligible, window)
    actual = filter_period(eligible, Period(window.end + timedelta(days=1)))
    group_by = ["gen_demande"]

    baseline = stability.Baseline.of(expected, NUMERIC_FEATURES)
    numeric_psi = baseline.stability(baseline.bin_counts(actual, group_by), group_by)
    categorical_psi = stability.compute_categorical_psi(
        value_counts(expected, CATEGORIES, MISSING_LEVEL),
        value_counts(actual, CATEGORIES, MISSING_LEVEL, group_by),
        group_by,
    )
    return numeric_psi.unionByName(categorical_psi).drop("n_expected")


def production_drift_report(
    spark: SparkSession,
    data_dir: str,
    *,
    version: str = PRODUCTION_VERSION,
    registry: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compare each month's request features and scores with the model's reference set, and flag drift.

    Writes ``drift`` partitioned by month. A rerun overwrites only the partitions for months that have requests.
    """
    store = open_store(spark, data_dir, registry)
    model = store.model(version)
    baseline = store.baseline(version, model)

    timestamped = read_with_declared_schema(spark, data_dir, "score_requests").filter(
        "sent_at IS NOT NULL"
    )
    requests = deduplicate_requests(
        timestamped.selectExpr(
            "request_id", "trunc(date(sent_at), 'month') AS sent_month", "body"
        )
    )
    scored = model.score(
        explode_request_records(parse_requests(requests), ["sent_month"])
    )
    drift = baseline.stability(
        baseline.bin_counts(scored, ["sent_month"]), ["sent_month"]
    ).selectExpr(
        "sent_month",
        "variable",
        "n_actual AS n_records",
        "psi",
        f"psi >= {literal(DRIFT_PSI)} AS drifted",
    )
    out = Output(spark, output, "production_drift_report")
    return out.table(
        "drift", drift, partition_by=["sent_month"], keep_other_partitions=True
    )
