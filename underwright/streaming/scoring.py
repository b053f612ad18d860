"""Streaming jobs for the scoring service: request and application scoring, and volume and drift monitoring."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from underwright.domain import DECISION_THRESHOLD, DRIFT_PSI, PRODUCTION_VERSION
from underwright.functions.sql import literal, aliased_columns, with_columns
from underwright.models.evaluation import fit_score_baseline
from underwright.models.store import open_store
from underwright.models.trees import TreeEnsemble, decision_expr
from underwright.operators.population import apply_exclusions
from underwright.sources.requests import (
    deduplicate_requests,
    parse_requests,
    get_invalid_requests,
    explode_request_records,
)
from underwright.sources.tables import Output, materialize
from underwright.streaming.runner import (
    computed_once,
    publish_snapshots,
    read_stream,
    run,
    write_batch,
)


def _build_responses(
    parsed: DataFrame, model: TreeEnsemble, threshold: float, key: str
) -> DataFrame:
    """Return one scored row per record of a valid request, and one row with ``record_no`` -1 per invalid request."""
    return model.score(
        explode_request_records(parsed, [key], keep_invalid=True)
    ).select(
        key,
        *aliased_columns(
            record_no="coalesce(record_no, -1)",
            is_valid="record_no IS NOT NULL",
            y_proba="IF(record_no IS NULL, NULL, score)",
            y_pred=f"IF(record_no IS NULL, NULL, {decision_expr(threshold)})",
        ),
    )


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    version: str = PRODUCTION_VERSION,
    threshold: float = DECISION_THRESHOLD,
    registry: str | None = None,
    files_per_batch: int | None = None,
    follow: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Write each incoming request's response to ``answers`` exactly once, and invalid requests to ``quarantine``."""
    out = Output(spark, output, "stream_score_requests")
    model = open_store(spark, data_dir, registry).model(version)
    requests = parse_requests(
        deduplicate_requests(
            read_stream(spark, data_dir, "score_requests", files_per_batch)
        )
    )

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        with computed_once(batch) as parsed:
            write_batch(
                out,
                "answers",
                _build_responses(parsed, model, threshold, "request_id"),
                batch_id,
            )
            write_batch(out, "quarantine", get_invalid_requests(parsed), batch_id)

    run(requests.writeStream.foreachBatch(score_batch), out, follow)
    return out.read(
        "answers",
        "request_id bigint, record_no int, is_valid boolean, y_proba double, y_pred int",
    )


def stream_score_applications(
    spark: SparkSession,
    data_dir: str,
    *,
    version: str = PRODUCTION_VERSION,
    threshold: float = DECISION_THRESHOLD,
    registry: str | None = None,
    files_per_batch: int | None = None,
    follow: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Score incoming staged applications into ``scores``, using only the stored preprocessor and model."""
    out = Output(spark, output, "stream_score_applications")
    store = open_store(spark, data_dir, registry)
    model = store.model(version)
    preprocessor = store.preprocessor(version)
    eligible = apply_exclusions(
        read_stream(spark, data_dir, "staged_features", files_per_batch)
    )
    inputs = preprocessor.model_inputs(preprocessor.cleaner.apply(eligible))
    scores = model.score(inputs).select(
        "stage_id", "score", *aliased_columns(prediction=decision_expr(threshold))
    )
    run(
        scores.writeStream.format("parquet").option("path", out.path("scores")),
        out,
        follow,
    )
    return out.read("scores", scores.schema.toDDL())


def stream_daily_acceptance(
    spark: SparkSession,
    data_dir: str,
    *,
    version: str = PRODUCTION_VERSION,
    threshold: float = DECISION_THRESHOLD,
    registry: str | None = None,
    files_per_batch: int | None = None,
    follow: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Maintain the service's request volume, error count and acceptance rate by sent date in ``daily``."""
    model = open_store(spark, data_dir, registry).model(version)
    requests = deduplicate_requests(
        read_stream(spark, data_dir, "score_requests", files_per_batch)
    )
    dated_requests = with_columns(
        requests, request_day="date(coalesce(sent_at, received_at))"
    )
    daily = (
        _build_responses(
            parse_requests(dated_requests), model, threshold, "request_day"
        )
        .groupBy("request_day")
        .agg(
            *aliased_columns(
                n_requests="count_if(record_no <= 0)",
                n_invalid="count_if(NOT is_valid)",
                n_records="count_if(is_valid)",
                n_accepted="count_if(y_pred = 1)",
                accept_rate="avg(y_pred)",
                mean_score="avg(y_proba)",
            )
        )
    )
    return publish_snapshots(
        daily, Output(spark, output, "stream_daily_acceptance"), "daily", follow
    )


def stream_score_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    version: str = PRODUCTION_VERSION,
    registry: str | None = None,
    files_per_batch: int | None = None,
    follow: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Track the drift (PSI) of live scores against the reference set in ``weekly``, with an alert flag per week."""
    store = open_store(spark, data_dir, registry)
    model = store.model(version)
    baseline = fit_score_baseline(store.reference_set(version), model)
    baseline = replace(baseline, counts=materialize(baseline.counts))

    dated_requests = read_stream(
        spark, data_dir, "score_requests", files_per_batch
    ).filter("sent_at IS NOT NULL")
    requests = deduplicate_requests(
        dated_requests.selectExpr(
            "request_id", "trunc(date(sent_at), 'week') AS week_start", "body"
        )
    )
    counts = baseline.bin_counts(
        model.score(explode_request_records(parse_requests(requests), ["week_start"])),
        ["week_start"],
    )

    def compute_drift(running_counts: DataFrame) -> DataFrame:
        psi_df = baseline.stability(running_counts, ["week_start"])
        return psi_df.selectExpr(
            "week_start",
            "n_actual AS n_records",
            "psi",
            f"psi >= {literal(DRIFT_PSI)} AS alert",
        )

    return publish_snapshots(
        counts,
        Output(spark, output, "stream_score_drift"),
        "weekly",
        follow,
        compute_drift,
    )
