"""Model evaluation metrics on labelled data."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from underwright.domain import (
    DECISION_THRESHOLD,
    EVALUATION_THRESHOLD,
    MODEL_FEATURES,
    TARGET,
)
from underwright.functions.numbers import logistic
from underwright.functions.sql import literal, aliased_columns, quoted, with_columns
from underwright.functions.statistics import gini
from underwright.models.trees import (
    Tree,
    TreeEnsemble,
    as_doubles,
    decision_expr,
    to_feature_matrix,
    with_missing_as_null,
)
from underwright.operators.checks import require_columns
from underwright.operators.metrics import compute_auc_from_counts, count_by_score
from underwright.operators.ordering import window
from underwright.operators.reshape import melt
from underwright.operators.splits import IS_TEST, IS_TRAIN
from underwright.operators.stability import Baseline, compute_score_psi
from underwright.sources.tables import materialize, ensure_min_partitions

# Training stops after this many consecutive trees fail to reduce the log loss by more than the tolerance.
EARLY_STOPPING_PATIENCE = 10
EARLY_STOPPING_TOLERANCE = 1e-4


def find_early_stopping_round(
    losses: Sequence[float],
    patience: int = EARLY_STOPPING_PATIENCE,
    tolerance: float = EARLY_STOPPING_TOLERANCE,
) -> int | None:
    """Return the first round (1-based) at which the loss has not improved for ``patience`` rounds, or None."""
    best_round, best_loss = 0, np.inf
    for round_no, loss in enumerate(losses, start=1):
        if loss < best_loss - tolerance:
            best_round, best_loss = round_no, loss
        elif round_no - best_round >= patience:
            return round_no
    return None


def compute_classification_metrics(
    score_counts: DataFrame, group_cols: Sequence[str], log_odds: bool = False
) -> DataFrame:
    """Compute metrics per group from ``count_by_score`` output. Scores are probabilities unless ``log_odds`` is set."""
    score, min_score, max_score = (
        logistic(name) if log_odds else name
        for name in ("score", "min_score", "max_score")
    )
    totals = compute_auc_from_counts(
        score_counts,
        group_cols,
        good_passed=f"n_good * {decision_expr(EVALUATION_THRESHOLD, score)}",
        all_passed=f"(n_good + n_bad) * {decision_expr(EVALUATION_THRESHOLD, score)}",
        all_accepted=f"(n_good + n_bad) * {decision_expr(DECISION_THRESHOLD, score)}",
    )
    return totals.selectExpr(
        *group_cols,
        "n_good + n_bad AS n_rows",
        "auc",
        f"{gini('auc')} AS gini",
        "coalesce(try_divide(good_passed, all_passed), 0) AS precision_good",
        "coalesce(try_divide(good_passed, n_good), 0) AS recall_good",
        "all_accepted / (n_good + n_bad) AS accept_rate",
        f"{min_score} AS min_score",
        f"{max_score} AS max_score",
    )


def evaluate_versions(
    df: DataFrame,
    models: Mapping[str, TreeEnsemble],
    features: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Compute AUC, Gini, precision, recall and acceptance rate for several boosted models in a single scan."""
    margin_cols = {version: f"margin_{i}" for i, version in enumerate(models)}
    margins = {
        margin_cols[version]: model.margin() for version, model in models.items()
    }
    wide_df = with_missing_as_null(df, features).withColumns(margins)
    scored_df = melt(wide_df, margin_cols, keep=[TARGET]).withColumnRenamed(
        "variable", "model_version"
    )
    return compute_classification_metrics(
        count_by_score(scored_df, ["model_version"], score="value"),
        ["model_version"],
        log_odds=True,
    )


def evaluate_holdout(scored_df: DataFrame, score_cols: Mapping[str, str]) -> DataFrame:
    """Compute test metrics, training AUC and Gini, and the train-to-test score PSI for each ``model``.

    ``scored_df`` must have a ``subset`` column. ``score_cols`` maps each model name to its score column.
    """
    long_df = melt(
        scored_df,
        {name: quoted(column) for name, column in score_cols.items()},
        keep=["subset", TARGET],
    )
    long_df = long_df.withColumnsRenamed({"variable": "model", "value": "score"})

    def subset_metric(subset_filter: str, metric: str) -> str:
        return f"max(IF({subset_filter}, {metric}, NULL))"

    metrics_df = (
        compute_classification_metrics(
            count_by_score(long_df, ["model", "subset"]), ["model", "subset"]
        )
        .groupBy("model")
        .agg(
            *aliased_columns(
                auc=subset_metric(IS_TEST, "auc"),
                gini=subset_metric(IS_TEST, "gini"),
                precision=subset_metric(IS_TEST, "precision_good"),
                recall=subset_metric(IS_TEST, "recall_good"),
                threshold=literal(EVALUATION_THRESHOLD),
                train_auc=subset_metric(IS_TRAIN, "auc"),
                train_gini=subset_metric(IS_TRAIN, "gini"),
            )
        )
    )
    psi_df = compute_score_psi(long_df, "model", IS_TRAIN, IS_TEST)
    return metrics_df.join(psi_df.select("model", "psi"), "model", "left")


def compute_holdout_metrics(scored_df: DataFrame) -> dict[str, float | None]:
    """Return the ``evaluate_holdout`` metrics as a dict for a single model's ``score`` column."""
    return (
        evaluate_holdout(scored_df, {"model": "score"}).drop("model").first().asDict()
    )


def fit_score_baseline(df: DataFrame, model: TreeEnsemble) -> Baseline:
    """Fit the baseline distribution of the model's ``score``, materializing it so that rows are scored only once."""
    return Baseline.of(materialize(model.score(df).select("score")), ["score"])


def _count_scores_by_round(
    df: DataFrame, trees: Sequence[Tree], features: Sequence[str]
) -> DataFrame:
    """Count labels by margin, like ``count_by_score``, and sum the log ``loss`` for each boosting ``round_no``.

    A single-leaf tree shifts all margins equally without changing their ranking, so its round collapses to one row.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch[0].to_numpy()
            matrix = to_feature_matrix(batch.columns[1:])
            margins = np.zeros(len(labels))
            for round_no, tree in enumerate(trees, start=1):
                margins = margins + tree.leaf_values(matrix, features)
                scores, score_indices = np.unique(
                    margins * (not tree.is_constant), return_inverse=True
                )
                n_good = np.bincount(score_indices[labels == 1], minlength=len(scores))
                yield pa.record_batch(
                    {
                        "round_no": np.full(len(scores), round_no, np.int32),
                        "score": scores,
                        "n_good": n_good,
                        "n_bad": np.bincount(score_indices) - n_good,
                        "loss": np.bincount(
                            score_indices, np.logaddexp(0, margins * (1 - 2 * labels))
                        ),
                    }
                )

    return (
        ensure_min_partitions(
            require_columns(df, [TARGET, *features]).select(
                TARGET, *as_doubles(features)
            )
        )
        .mapInArrow(
            count_batches,
            "round_no int, score double, n_good bigint, n_bad bigint, loss double",
        )
        .groupBy("round_no", "score")
        .agg(
            *aliased_columns(n_good="sum(n_good)", n_bad="sum(n_bad)", loss="sum(loss)")
        )
    )


def compute_learning_curve(
    df: DataFrame,
    model: TreeEnsemble,
    patience: int = EARLY_STOPPING_PATIENCE,
    tolerance: float = EARLY_STOPPING_TOLERANCE,
    features: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Compute exact AUC and log loss after each boosting round, and flag where early stopping would end training."""
    round_metrics = compute_auc_from_counts(
        _count_scores_by_round(df, model.trees, features), ["round_no"], loss="loss"
    )

    # From here on there is one row per tree. Forward-fill the AUC for single-leaf trees.
    has_valid_auc = f"round_no = 1 OR NOT {literal([tree.is_constant for tree in model.trees])}[round_no - 1]"
    curve = round_metrics.selectExpr(
        "round_no",
        f"last(IF({has_valid_auc}, auc, NULL), true) {window([], 'round_no')} AS auc",
        "loss / (n_good + n_bad) AS log_loss",
    )
    within_patience = f"next.round_no <= best.round_no + {patience:d}"
    improves_loss = f"next.log_loss < best.log_loss - {literal(tolerance)}"
    best_round = f"""aggregate(
        sort_array(collect_list(struct(round_no, log_loss)) OVER ()),
        named_struct('round_no', 0, 'log_loss', double('inf')),
        (best, next) -> IF({within_patience} AND {improves_loss}, next, best)).round_no"""
    return with_columns(
        curve,
        stops_here=f"round_no = least({best_round} + {patience:d}, {len(model.trees)})",
    )
