"""Credit decision jobs: score pending applications and run swap-set analysis on challenger models."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from underwright.domain import (
    CATEGORIES,
    DECISION_THRESHOLD,
    DOSSIER_KEY,
    MODEL_FEATURES,
    NUMERIC_FEATURES,
    PRODUCTION_VERSION,
    TARGET,
)
from underwright.functions.sql import literal, aliased_columns, with_columns
from underwright.models.shapley import explain_rows
from underwright.models.store import ModelStore, open_store
from underwright.models.trees import TreeEnsemble, decision_expr
from underwright.operators import dossiers
from underwright.operators.checks import select_required
from underwright.operators.features import derive_features, get_source_columns
from underwright.operators.ordering import window
from underwright.operators.population import apply_exclusions
from underwright.operators.reshape import melt
from underwright.sources.extracts import OK, parse_lines, read_applications
from underwright.sources.tables import (
    Output,
    Store,
    create_local_table,
    materialize,
    read_with_declared_schema,
    read_table,
    scratch,
    ensure_min_partitions,
)

_INPUT_COLUMNS = (*NUMERIC_FEATURES, *CATEGORIES)

# Indexed by 2 * deployed decision + challenger decision (0 = refuse, 1 = accept).
_SWAP_GROUPS = ("both_refuse", "swap_in", "swap_out", "both_accept")


def _load_pending_records(
    data_dir: str, source: str | None, writer: Output, persist: Store
) -> DataFrame:
    """Return the latest record for each undecided dossier, reading only the columns needed for scoring."""
    spark = writer.spark
    columns = [*DOSSIER_KEY, "tdprcposa", *get_source_columns(_INPUT_COLUMNS)]
    applications = read_applications(spark, data_dir, source)
    if "tdprcposa" not in applications.columns:
        applications = with_columns(applications, tdprcposa="string(NULL)")
    records = select_required(
        applications, [*columns, "app_id"], "the application table"
    )
    records = records.selectExpr(
        *columns, "date(NULL) AS extracted_on", "app_id AS source_id"
    )
    if source is None:
        valid_lines = parse_lines(
            ensure_min_partitions(
                read_with_declared_schema(spark, data_dir, "extract_lines")
            )
        ).filter(f"status = '{OK}'")
        records = records.unionByName(
            persist(
                valid_lines.selectExpr(*columns, "extracted_on", "line_id AS source_id")
            )
        )
    count_exprs = aliased_columns(
        applications="count_if(extracted_on IS NULL)", lines="count(extracted_on)"
    )
    writer.report(
        "set_aside",
        records.filter(f"NOT {dossiers.HAS_KEY}").agg(*count_exprs).first().asDict(),
    )
    latest_records = dossiers.get_latest_records(records.filter(dossiers.HAS_KEY))
    return derive_features(latest_records, ["decision_finale"]).filter(
        "decision_finale IS NULL"
    )


def decide_pending_applications(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    version: str = PRODUCTION_VERSION,
    threshold: float = DECISION_THRESHOLD,
    registry: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Score every undecided dossier and report the main reason for each refusal.

    Dossiers come from the applications merged with updates from the delivered extracts, or from ``source`` if given.
    ``source`` does not need status, first-use or outcome columns. Only the stored preprocessor is used, so each dossier
    is scored independently. The main reason is the feature with the lowest Shapley contribution relative to the model's
    reference set. Writes the ``decisions`` table, and the counts of records with an incomplete key to ``set_aside.json``.
    """
    model_store = open_store(spark, data_dir, registry)
    model = model_store.model(version)
    preprocessor = model_store.preprocessor(version)
    prediction_expr = decision_expr(threshold)
    writer = Output(spark, output, "decide_pending_applications")
    with scratch(spark) as persist:
        pending = derive_features(
            _load_pending_records(data_dir, source, writer, persist), _INPUT_COLUMNS
        )
        scored = model.score(
            preprocessor.model_inputs(preprocessor.cleaner.apply(pending))
        )
        result_struct = (
            f"struct({', '.join(DOSSIER_KEY)}, score, {prediction_expr} AS prediction)"
        )
        decisions = persist(
            scored.select(*aliased_columns(row_id=result_struct), *MODEL_FEATURES)
        )

        explained = explain_rows(
            decisions.filter("row_id.prediction = 0"),
            model,
            "row_id",
            model_store.reference_set(version),
        )
        reason_expr = f"{literal(MODEL_FEATURES)}[int(array_position(contributions, array_min(contributions))) - 1]"
        refused = explained.selectExpr("row_id.*", f"{reason_expr} AS main_reason")
        accepted = decisions.filter("row_id.prediction = 1").selectExpr(
            "row_id.*", "string(NULL) AS main_reason"
        )
        audit_columns = {
            "model_version": literal(version),
            "threshold": literal(float(threshold)),
        }
        return writer.table(
            "decisions", with_columns(accepted.union(refused), **audit_columns)
        ).drop(*audit_columns)


def _score_with_models(
    rows: DataFrame, model_store: ModelStore, models: Mapping[str, TreeEnsemble]
) -> DataFrame:
    """Return the key, label and a ``score_<n>`` column per model in one projection, using each model's preprocessor."""
    scored = rows.select(
        "stage_id", TARGET, *aliased_columns(raw=f"struct({', '.join(_INPUT_COLUMNS)})")
    )
    for index, (version, model) in enumerate(models.items()):
        preprocessor = model_store.preprocessor(version)
        score_column = f"score_{index}"
        inputs = preprocessor.model_inputs(
            preprocessor.cleaner.apply(scored.select("*", "raw.*"))
        )
        scored = model.score(inputs, score_column).select(*scored.columns, score_column)
    return scored.drop("raw")


def model_swap_analysis(
    spark: SparkSession,
    data_dir: str,
    *,
    deployed: str = PRODUCTION_VERSION,
    threshold: float = DECISION_THRESHOLD,
    registry: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compare each challenger's decisions with the deployed model's and report the risk rate per swap group.

    Every other stored version is a challenger. Eligible staged rows fall into four groups per challenger: accepted by
    both, refused by both, swapped in and swapped out. Swapped rows are written to ``changed`` with both scores.
    """
    model_store = open_store(spark, data_dir, registry)
    deployed_model = model_store.model(deployed)
    writer = Output(spark, output, "model_swap_analysis")
    eligible = apply_exclusions(read_table(spark, data_dir, "staged_features"))
    schema = f"stage_id bigint, {TARGET} int, score_deployed double, model_version string, score_challenger double"
    score_dfs, challenger_versions = [create_local_table(spark, [], schema)], []
    for challengers in model_store.model_groups(excluding=deployed):
        wide_scores = materialize(
            _score_with_models(
                eligible, model_store, {deployed: deployed_model, **challengers}
            )
        )
        score_columns = {
            version: f"score_{index}" for index, version in enumerate(challengers, 1)
        }
        score_dfs.append(
            melt(wide_scores, score_columns, keep=["stage_id", TARGET, "score_0"])
        )
        challenger_versions += challengers

    group_index_expr = f"2 * {decision_expr(threshold, 'score_deployed')} + {decision_expr(threshold, 'score_challenger')}"
    comparison = with_columns(
        reduce(DataFrame.union, score_dfs),
        swap_group=f"{literal(_SWAP_GROUPS)}[{group_index_expr}]",
    )
    writer.table("changed", comparison.filter("swap_group IN ('swap_in', 'swap_out')"))

    group_keys = [
        (version, group) for version in challenger_versions for group in _SWAP_GROUPS
    ]
    all_groups = create_local_table(
        spark, group_keys, "model_version string, swap_group string"
    )
    grouped = comparison.unionByName(all_groups, allowMissingColumns=True).groupBy(
        *all_groups.columns
    )
    mean_exprs = {
        f"mean_{column}": f"avg({column})"
        for column in ("score_deployed", "score_challenger")
    }
    return grouped.agg(
        *aliased_columns(
            n_rows="count(score_deployed)",
            n_bad=f"count_if({TARGET} = 0)",
            **mean_exprs,
        )
    ).selectExpr(
        *all_groups.columns,
        "n_rows",
        "n_bad",
        f"try_divide(n_rows, sum(n_rows) {window(['model_version'])}) AS row_share",
        "try_divide(n_bad, n_rows) AS risk_rate",
        *mean_exprs,
    )
