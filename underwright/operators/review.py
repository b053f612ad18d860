"""Prepare scored rows for manual review: a paginated queue and example cases."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame

from underwright.domain import (
    EVALUATION_THRESHOLD,
    MODEL_FEATURES,
    NUMERIC_FEATURES,
    SEED,
    TARGET,
)
from underwright.functions.sql import flag, literal, aliased_columns, quoted
from underwright.operators.encoding import decode
from underwright.operators.ordering import assign_range_buckets, with_running_totals

# Labels displayed to credit officers for each indicator and each target class.
DISPLAY_LABELS = {
    "housing": {
        "mclfchab1_l": "Locataire",
        "mclfchab1_p": "Propriétaire",
        "mclfchab1_f": "Hébergé par famille",
    },
    "family": {"mclfcsitfam_k": "Concubinage", "mclfcsitfam_m": "Mariage"},
    "occupation": {
        "csp_tit_worker": "Employé",
        "csp_tit_managerial_position": "Position managériale",
        "csp_tit_retired": "Retraité",
    },
}
OTHER_LABEL = "Autre"
GOOD_LABEL = "Bon Payeur"
BAD_LABEL = "Mauvais Payeur"


def build_review_queue(
    decisions: DataFrame, key: str, refusals_first: int = 2
) -> DataFrame:
    """Add ``queue_index``, ``has_more`` and display labels to rows with a ``pred`` decision column.

    The queue is ordered by the numeric key. The first ``refusals_first`` refusals are moved to the front if there are
    at least that many, so that a credit officer sees examples of refusals early.
    """
    totals_df = with_running_totals(
        assign_range_buckets(decisions, quoted(key)),
        [],
        quoted(key),
        rows="1",
        refused="1 - pred",
    )
    num_prioritized = f"IF(all_refused >= {refusals_first}, {refusals_first}, 0)"
    index_expr = f"IF(pred = 0 AND cum_refused <= {num_prioritized}, cum_refused, cum_rows + greatest({num_prioritized} - cum_refused, 0)) - 1"
    label_exprs = {
        name: decode(indicators, OTHER_LABEL)
        for name, indicators in DISPLAY_LABELS.items()
    }
    return totals_df.select(
        *decisions.columns,
        *aliased_columns(
            queue_index=index_expr,
            has_more=f"{index_expr} < all_rows - 1",
            **label_exprs,
        ),
    )


def get_queue_entry(queue: DataFrame, index: int) -> dict[str, Any]:
    """Return a queue entry's display values and features, or just ``index`` and ``has_more=False`` past the end."""
    if index < 0:
        raise ValueError("the queue starts at index 0")
    row = queue.filter(f"queue_index = {index:d}").first()
    if row is None:
        return {"index": index, "has_more": False}
    return {
        "index": index,
        "has_more": row.has_more,
        "display": {name: row[name] for name in [*NUMERIC_FEATURES, *DISPLAY_LABELS]},
        "features": {name: row[name] for name in MODEL_FEATURES},
    }


def select_example_cases(
    scored_df: DataFrame,
    key: str,
    threshold: float = EVALUATION_THRESHOLD,
    seed: int = SEED,
) -> DataFrame:
    """Return the lowest-scoring row, the highest-scoring row and a random row, with predicted and true labels."""
    case_struct = f"struct({quoted(key)}, score, {TARGET})"
    cases_expr = f"""map(
        'proba_min', min_by({case_struct}, struct(score, {quoted(key)})),
        'proba_max', min_by({case_struct}, struct(-score, {quoted(key)})),
        'random', min_by({case_struct}, xxhash64({seed}, {quoted(key)}))) AS cases"""
    is_accepted = f"found.score >= {literal(threshold)}"
    return (
        scored_df.selectExpr(cases_expr)
        .selectExpr("explode(cases) AS (kind, found)")
        .filter("found IS NOT NULL")
        .selectExpr(
            "kind",
            f"found.{quoted(key)}",
            "found.score AS proba",
            f"{flag(is_accepted)} AS prediction",
            f"found.{TARGET}",
            f"IF({is_accepted}, '{GOOD_LABEL}', '{BAD_LABEL}') AS prediction_label",
            f"IF(found.{TARGET} = 1, '{GOOD_LABEL}', '{BAD_LABEL}') AS {TARGET}_label",
        )
    )
