"""Duplicate key detection, deduplication and upserts for dossier records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from underwright.domain import DOSSIER_KEY
from underwright.functions.numbers import nan_to_null
from underwright.functions.sql import aliased_columns, with_columns
from underwright.operators.checks import require_columns
from underwright.operators.features import derive_features
from underwright.sources.extracts import OK, quarantine_entries
from underwright.sources.schemas import EXTRACT_FIELDS

NO_KEY = "no_key"
HAS_KEY = "(" + " AND ".join(f"{key_col} IS NOT NULL" for key_col in DOSSIER_KEY) + ")"

# Broadcast the keys of an incoming batch with up to this many rows (64 MB of keys).
MAX_BROADCAST_KEYS = 2_000_000

# Aggregate function for each column computed over all of a dossier's records rather than taken from the latest one.
_HISTORY_AGGREGATES = {
    "in_applications": "max",
    "n_lines": "sum",
    "first_extracted_on": "min",
}


def find_duplicate_dossiers(applications: DataFrame) -> DataFrame:
    """Return duplicate dossier keys with their row count, ``app_id`` range and number of distinct statuses."""
    status_counts_df = applications.groupBy(*DOSSIER_KEY, "tdprcposa").agg(
        *aliased_columns(n="count(*)", first_id="min(app_id)", last_id="max(app_id)")
    )
    key_counts_df = status_counts_df.groupBy(*DOSSIER_KEY).agg(
        *aliased_columns(
            n_rows="sum(n)",
            first_app_id="min(first_id)",
            last_app_id="max(last_id)",
            n_statuses="count(*)",
        )
    )
    duplicates_df = derive_features(key_counts_df.filter("n_rows > 1"), ["nodos"])
    return duplicates_df.select(
        "nodos", "n_rows", "first_app_id", "last_app_id", "n_statuses"
    )


def applications_to_records(applications: DataFrame) -> DataFrame:
    """Convert applications with a complete key to dossier records.

    ``extracted_on`` is null, so any record from an extract takes precedence.
    """
    require_columns(applications, ["app_id", *EXTRACT_FIELDS], "the application table")
    field_exprs = (
        f"{nan_to_null(name)} AS {name}" if dtype == "double" else name
        for name, dtype in EXTRACT_FIELDS.items()
    )
    return applications.filter(HAS_KEY).selectExpr(
        *field_exprs, "date(NULL) AS extracted_on", "app_id AS source_id"
    )


def lines_to_records(parsed_df: DataFrame) -> DataFrame:
    """Convert valid lines with a complete key to dossier records carrying their extract date."""
    valid_df = parsed_df.filter(f"status = '{OK}' AND {HAS_KEY}")
    return valid_df.selectExpr(*EXTRACT_FIELDS, "extracted_on", "line_id AS source_id")


def get_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines excluded by ``lines_to_records``, with the rejection reason in ``status``."""
    rejected_df = with_columns(
        parsed_df.filter(f"NOT {HAS_KEY}"),
        status=f"IF(status = '{OK}', '{NO_KEY}', status)",
    )
    return quarantine_entries(rejected_df)


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each dossier by ``extracted_on``, breaking ties on the highest ``source_id``.

    The result is independent of arrival order. Partial aggregation reduces skewed keys before the shuffle.
    """
    history_exprs = {
        name: f"{agg_func}({name})"
        for name, agg_func in _HISTORY_AGGREGATES.items()
        if name in records.columns
    }
    value_cols = [
        name
        for name in records.columns
        if name not in DOSSIER_KEY and name not in history_exprs
    ]
    latest_expr = (
        f"max_by(struct({', '.join(value_cols)}), struct(extracted_on, source_id))"
    )
    latest_df = records.groupBy(*DOSSIER_KEY).agg(
        *aliased_columns(winner=latest_expr, **history_exprs)
    )
    return latest_df.select(*DOSSIER_KEY, "winner.*", *history_exprs)


def upsert(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Merge ``updates_df`` into ``target_df``, keeping the latest record per dossier (see ``get_latest_records``).

    ``target_df`` must already be unique by dossier key. If ``updates_df`` is small, its keys are broadcast so that
    unmatched target rows are neither sorted nor shuffled.
    """
    if updates_df.count() > MAX_BROADCAST_KEYS:
        return get_latest_records(target_df.unionByName(updates_df))
    keys_df = F.broadcast(updates_df.select(*DOSSIER_KEY).distinct())
    matched_df, unmatched_df = (
        target_df.join(keys_df, list(DOSSIER_KEY), how)
        for how in ("left_semi", "left_anti")
    )
    return get_latest_records(matched_df.unionByName(updates_df)).unionByName(
        unmatched_df
    )
