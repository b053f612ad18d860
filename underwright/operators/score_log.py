"""Deduplicate and align logged model scores, and join them to application outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from underwright.domain import TARGET
from underwright.errors import DataError
from underwright.functions.numbers import nan_to_null
from underwright.functions.sql import is_one_of, literal, aliased_columns
from underwright.operators.features import derive_features
from underwright.operators.joins import find_hot_keys, lookup_join
from underwright.operators.population import filter_financed

_IS_VALID_ENTRY = "app_id IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)"


def join_scores_to_outcomes(
    score_log: DataFrame, applications: DataFrame, **extra_columns: str
) -> DataFrame:
    """Return ``model_version``, ``score`` and the label for each valid, deduplicated entry of a financed application.

    Keyword arguments add named expressions over the log. Either table may be large, and an application may have been
    scored any number of times.
    """
    valid_entries = score_log.filter(_IS_VALID_ENTRY)
    distinct_entries = valid_entries.select(
        "log_id", "app_id", "model_version", "score", *aliased_columns(**extra_columns)
    ).distinct()
    return join_entries_to_outcomes(
        distinct_entries, applications, find_hot_keys(valid_entries, ["app_id"])
    )


def join_entries_to_outcomes(
    entries: DataFrame, applications: DataFrame, hot_keys: Sequence[int] | None = None
) -> DataFrame:
    """Join already deduplicated log entries to outcomes, as in ``join_scores_to_outcomes``."""
    outcomes = derive_features(filter_financed(applications), [TARGET]).select(
        "app_id", TARGET
    )
    joined_df = lookup_join(
        entries.filter(_IS_VALID_ENTRY),
        outcomes,
        ["app_id"],
        spread_by=["log_id"],
        hot=hot_keys,
    )
    return joined_df.drop("app_id", "log_id")


def get_earliest_scores(score_log: DataFrame) -> DataFrame:
    """Return the earliest score per application and model, which is the one a decision could have been based on."""
    earliest_score = "min_by(score, struct(scored_at, log_id))"
    return (
        score_log.filter(_IS_VALID_ENTRY)
        .groupBy("app_id", "model_version")
        .agg(*aliased_columns(score=earliest_score))
    )


def align_scores(
    score_log: DataFrame, old_version: str, new_version: str, strict: bool = False
) -> DataFrame:
    """Return both models' latest scores per application. ``presence`` indicates which models have an entry.

    With ``strict``, raise ``DataError`` unless both models cover the same applications.
    """

    def latest_entry_expr(version: str) -> str:
        return f"max(IF(model_version = {literal(version)}, struct(scored_at, log_id, score), NULL))"

    aligned_df = (
        score_log.filter(
            f"app_id IS NOT NULL AND {is_one_of('model_version', [old_version, new_version])}"
        )
        .groupBy("app_id")
        .agg(
            *aliased_columns(
                old=latest_entry_expr(old_version), new=latest_entry_expr(new_version)
            )
        )
        .selectExpr(
            "app_id",
            f"{nan_to_null('old.score')} AS score_old",
            f"{nan_to_null('new.score')} AS score_new",
            "CASE WHEN new IS NULL THEN 'old_only' WHEN old IS NULL THEN 'new_only' ELSE 'both' END AS presence",
        )
    )
    if strict and (unmatched_count := aligned_df.filter("presence <> 'both'").count()):
        raise DataError(
            f"{unmatched_count} applications were scored by only one of the versions {old_version} and {new_version}"
        )
    return aligned_df
