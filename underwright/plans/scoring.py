"""Jobs that score applicants with a stored model: raw applications, JSON requests and the reference set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from underwright.domain import DECISION_THRESHOLD, MODEL_FEATURES, PRODUCTION_VERSION
from underwright.functions.sql import literal, aliased_columns, with_columns
from underwright.models.store import open_store
from underwright.models.trees import decision_expr, with_missing_as_null
from underwright.operators.features import build_feature_table
from underwright.operators.population import apply_exclusions
from underwright.operators.review import DISPLAY_LABELS, build_review_queue
from underwright.sources.extracts import read_applications
from underwright.sources.requests import (
    deduplicate_requests,
    parse_requests,
    get_invalid_requests,
    explode_request_records,
)
from underwright.sources.tables import (
    Output,
    materialize,
    read_with_declared_schema,
    scratch,
)


def score_raw_applications(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    version: str = PRODUCTION_VERSION,
    threshold: float = DECISION_THRESHOLD,
    own_medians: bool = True,
    exclusions: bool = True,
    registry: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Derive and clean features from raw applications, apply a stored preprocessor and model, and write ``scores``.

    Missing values are imputed with the batch's medians if ``own_medians`` is set, otherwise with the stored medians.
    Disable ``exclusions`` to score applications that have not been decided yet.
    """
    store = open_store(spark, data_dir, registry)
    model = store.model(version)
    preprocessor = store.preprocessor(version)
    features = build_feature_table(read_applications(spark, data_dir, source))
    cleaner = preprocessor.cleaner
    with scratch(spark) as persist:
        if own_medians:
            features = persist(features)
            cleaner = cleaner.policy.fit(features)
        inputs = preprocessor.model_inputs(
            cleaner.apply(apply_exclusions(features) if exclusions else features)
        )
        scores = model.score(inputs).select(
            "app_id", "score", *aliased_columns(prediction=decision_expr(threshold))
        )
        return Output(spark, output, "score_raw_applications").table("scores", scores)


def _validate_requests(
    spark: SparkSession, data_dir: str, out: Output, **rules: bool
) -> DataFrame:
    """Deduplicate and parse the requests, and write invalid ones to ``quarantine``."""
    parsed = materialize(
        parse_requests(
            deduplicate_requests(
                read_with_declared_schema(spark, data_dir, "score_requests")
            ),
            **rules,
        )
    )
    out.table("quarantine", get_invalid_requests(parsed))
    return parsed


def validate_requests(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Validate every scoring request against the model's input schema, and write invalid ones to ``quarantine``."""
    parsed = _validate_requests(
        spark, data_dir, Output(spark, output, "validate_requests")
    )
    missing_features_expr = "IF(status = 'missing_features', array_join(faulty_features, ','), NULL) AS absent_features"
    return parsed.selectExpr("request_id", "status", "n_records", missing_features_expr)


def predict_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    version: str = PRODUCTION_VERSION,
    threshold: float = DECISION_THRESHOLD,
    registry: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Predict the probability and decision for each record of every valid request.

    Records are scored as is, without imputation or clipping. Writes ``predictions`` and ``quarantine``.
    """
    out = Output(spark, output, "predict_requests")
    model = open_store(spark, data_dir, registry).model(version)
    output_columns = aliased_columns(
        y_proba="score",
        y_pred=decision_expr(threshold),
        threshold=literal(float(threshold)),
    )
    records = explode_request_records(
        _validate_requests(spark, data_dir, out), ["request_id"]
    )
    return out.table(
        "predictions",
        model.score(records).select("request_id", "record_no", *output_columns),
    )


def predict_batch_latest_model(
    spark: SparkSession,
    data_dir: str,
    *,
    by_number: bool = False,
    registry: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Score the requests with the latest stored model, casting inputs to its schema and using its decision threshold.

    Every record must include every feature, and numeric strings are accepted. Versions are compared lexicographically,
    or numerically with ``by_number``. Writes ``predictions``, and ``quarantine`` with the invalid features.
    """
    out = Output(spark, output, "predict_batch_latest_model")
    store = open_store(spark, data_dir, registry)
    model_card = store.latest(by_number)
    model = store.model(model_card.version)

    parsed = _validate_requests(
        spark, data_dir, out, complete_records=True, decimal_text=True
    )
    int_casts = {
        name: f"try_cast({name} AS BIGINT)"
        for name in MODEL_FEATURES
        if model_card.dtypes.get(name) == "int"
    }
    records = with_columns(explode_request_records(parsed, ["request_id"]), **int_casts)
    output_columns = aliased_columns(
        model_version=literal(model_card.version),
        threshold=literal(model_card.threshold),
        probability_good_payer="score",
        prediction=decision_expr(model_card.threshold),
    )
    return out.table(
        "predictions",
        model.score(records).select("request_id", "record_no", *output_columns),
    )


def reference_review_queue(
    spark: SparkSession,
    data_dir: str,
    *,
    version: str = PRODUCTION_VERSION,
    threshold: float = DECISION_THRESHOLD,
    registry: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Score the reference set and build a review queue with display labels, starting with two refused applications.

    Writes ``queue`` with all features; use ``underwright.operators.review.get_queue_entry`` to read an entry by index.
    """
    store = open_store(spark, data_dir, registry)
    reference_set = with_missing_as_null(store.reference_set(version), MODEL_FEATURES)
    predictions = with_columns(
        store.model(version).score(reference_set), pred=decision_expr(threshold)
    )
    queue = Output(spark, output, "reference_review_queue").table(
        "queue", build_review_queue(predictions, "row_id")
    )
    return queue.selectExpr(
        "row_id", "score", "pred", "queue_index", "has_more", *DISPLAY_LABELS
    )
