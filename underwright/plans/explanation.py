"""Jobs that explain a stored model on its reference set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from underwright.domain import PRODUCTION_VERSION, SEED
from underwright.models import effects, importance, shapley
from underwright.models.store import open_store
from underwright.models.trees import TreeEnsemble
from underwright.operators.review import select_example_cases
from underwright.sources.tables import Output

STUDIED_FEATURES = ("age_tit", "ancien_banc_tit", "ratio_ress_rav")


def _load_reference_and_model(
    spark: SparkSession, data_dir: str, version: str, registry: str | None
) -> tuple[DataFrame, TreeEnsemble]:
    model_store = open_store(spark, data_dir, registry)
    return model_store.reference_set(version), model_store.model(version)


def prediction_extremes(
    spark: SparkSession,
    data_dir: str,
    *,
    version: str = PRODUCTION_VERSION,
    seed: int = SEED,
    registry: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Return the lowest- and highest-scoring applicants. Writes ``cases``, which also includes a random applicant."""
    reference_df, model = _load_reference_and_model(spark, data_dir, version, registry)
    cases = select_example_cases(model.score(reference_df), "row_id", seed=seed)
    return (
        Output(spark, output, "prediction_extremes")
        .table("cases", cases)
        .filter("kind <> 'random'")
    )


def tree_split_importance(
    spark: SparkSession, data_dir: str, *, registry: str | None = None
) -> DataFrame:
    """Rank the features of each stored model by number of splits, gain and cover."""
    return importance.split_importance(open_store(spark, data_dir, registry).trees())


def partial_dependence(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = STUDIED_FEATURES,
    points: int = 100,
    version: str = PRODUCTION_VERSION,
    registry: str | None = None,
) -> DataFrame:
    """Compute partial dependence: the mean score over all applicants with one feature fixed at each grid value."""
    return effects.partial_dependence(
        *_load_reference_and_model(spark, data_dir, version, registry), features, points
    )


def accumulated_local_effects(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = STUDIED_FEATURES,
    bins: int = 20,
    version: str = PRODUCTION_VERSION,
    registry: str | None = None,
) -> DataFrame:
    """Compute each feature's accumulated local effect (ALE) on the score, which is robust to correlated features."""
    return effects.accumulated_local_effects(
        *_load_reference_and_model(spark, data_dir, version, registry), features, bins
    )


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    repeats: int = 40,
    seed: int = SEED,
    version: str = PRODUCTION_VERSION,
    registry: str | None = None,
) -> DataFrame:
    """Measure the drop in AUC when each feature is permuted, with a 95% interval across repeats."""
    return importance.permutation_importance(
        *_load_reference_and_model(spark, data_dir, version, registry),
        "row_id",
        repeats,
        seed,
    )


def shapley_attributions(
    spark: SparkSession,
    data_dir: str,
    *,
    version: str = PRODUCTION_VERSION,
    registry: str | None = None,
) -> DataFrame:
    """Decompose each applicant's log-odds into a base value plus one exact Shapley contribution per feature."""
    return shapley.shapley_values(
        *_load_reference_and_model(spark, data_dir, version, registry), "row_id"
    )


def shapley_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    version: str = PRODUCTION_VERSION,
    registry: str | None = None,
) -> DataFrame:
    """Rank the features by their mean absolute Shapley contribution over all applicants."""
    return shapley.shapley_importance(
        *_load_reference_and_model(spark, data_dir, version, registry), "row_id"
    )
