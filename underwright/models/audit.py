"""Validation checks that a saved model must pass before release."""

from __future__ import annotations

from pyspark.sql import DataFrame

from underwright.domain import DRIFT_PSI, MODEL_FEATURES
from underwright.functions.json import json_number, parse_strict_json
from underwright.functions.sql import literal, aliased_columns, with_columns

REQUIRED_FILES = ("model", "preprocessor", "metrics", "schema", "reference")
MIN_AUC = 0.70
MIN_GINI = 0.30

_METRIC_NAMES = ("auc", "gini", "psi")


def _contains_all_expr(required: tuple[str, ...], array_expr: str) -> str:
    return f"coalesce(array_size(array_except({literal(required)}, {array_expr})) = 0, false)"


def audit_releases(versions: DataFrame, trees: DataFrame) -> DataFrame:
    """Check each model version's required files, feature schema and metric thresholds, and flag the latest version."""
    tree_counts = trees.groupBy("model_version").agg(
        *aliased_columns(n_trees="count(*)")
    )
    parsed = with_columns(
        versions.join(tree_counts, "model_version", "left"),
        n_trees="coalesce(n_trees, 0)",
        metrics=parse_strict_json(
            "metrics_json", dict.fromkeys(_METRIC_NAMES, "VARIANT")
        ),
        inputs=parse_strict_json("schema_json", {"dtypes": "MAP<STRING, STRING>"}),
        numbers=r"CAST(split(model_version, r'\.') AS ARRAY<DECIMAL(38, 0)>)",
    )
    is_discriminative = f"auc >= {literal(MIN_AUC)} AND gini >= {literal(MIN_GINI)}"
    is_stable = f"psi >= 0 AND psi < {literal(DRIFT_PSI)}"
    metric_exprs = {
        name: f"IF(metrics.lossy, NULL, {json_number(f'metrics.value.{name}')})"
        for name in _METRIC_NAMES
    }
    checked = with_columns(
        with_columns(parsed, **metric_exprs),
        files_ok=_contains_all_expr(REQUIRED_FILES, "files"),
        schema_ok=_contains_all_expr(
            MODEL_FEATURES, "IF(inputs.lossy, NULL, map_keys(inputs.value.dtypes))"
        ),
        metrics_ok=f"coalesce({is_discriminative} AND {is_stable}, false)",
    )
    return checked.selectExpr(
        "model_version",
        *_METRIC_NAMES,
        "n_trees",
        "files_ok",
        "schema_ok",
        "metrics_ok",
        "files_ok AND schema_ok AND metrics_ok AND n_trees > 0 AS releasable",
        "model_version = max(model_version) OVER () AS last_by_text",
        "numbers = max(numbers) OVER () AS last_by_number",
    )
