"""Parsing and validation of scoring requests: JSON arrays of records keyed by model feature name."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from underwright.domain import MODEL_FEATURES
from underwright.functions.json import json_number, parse_strict_json
from underwright.functions.sql import (
    case_when,
    literal,
    aliased_columns,
    quoted,
    with_columns,
)

OK = "ok"


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(batch["request_id"].to_numpy(), return_index=True)
        yield (
            batch if len(first_indices) == batch.num_rows else batch.take(first_indices)
        )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by ``request_id``. Streaming queries keep the ids already seen in the state store.

    Spark drops duplicates before the shuffle only in batch jobs. For streams, each task first deduplicates its own
    Arrow batches, so that a retry storm does not skew the shuffle partition for that request id.
    """
    pre_deduped = (
        requests.mapInArrow(_deduplicate_within_batches, requests.schema)
        if requests.isStreaming
        else requests
    )
    return pre_deduped.dropDuplicates(["request_id"])


def _parse_body_expr(features: Sequence[str], data_type: str) -> str:
    """Build a SQL expression that parses ``body`` into ``struct(rows, lossy)``.

    ``rows`` holds an array of values per record, or is null if the body is not an array of objects.
    """
    rows_expr = f"transform(j.value, r -> array({', '.join(f'r.{quoted(name)}' for name in features)}))"
    struct = f"named_struct('rows', IF(forall(j.value, r -> r IS NOT NULL), {rows_expr}, NULL), 'lossy', j.lossy)"
    return f"transform(array({parse_strict_json('body', dict.fromkeys(features, data_type), array=True)}), j -> {struct})[0]"


def parse_requests(
    requests: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    complete_records: bool = False,
    decimal_text: bool = False,
) -> DataFrame:
    """Parse and validate requests, adding ``status``, ``n_records``, ``faulty_features`` and ``records``.

    For valid requests, ``records`` holds the numeric values and ``body`` is set to null.
    The status is the first match among ``malformed``, ``empty``, ``missing_features``, ``bad_value`` and ``ok``.
    A feature is missing if it is absent from every record or, with ``complete_records``, from any record.
    Values must be numbers or null; ``decimal_text`` also accepts plain decimal strings.
    """
    quantifier = "forall" if complete_records else "exists"
    parsed = with_columns(requests, _numbers=_parse_body_expr(features, "DOUBLE"))

    # Parsing as DOUBLE cannot distinguish a missing key, a null and a wrong type. Only the few bodies where that
    # matters are parsed again as VARIANT, where a missing key is SQL null and an explicit null is JSON null.
    is_unambiguous = f"NOT _numbers.lossy AND {quantifier}(_numbers.rows, r -> forall(r, v -> v IS NOT NULL))"
    parsed = with_columns(
        parsed,
        _raw=f"IF({is_unambiguous}, NULL, {_parse_body_expr(features, 'VARIANT')})",
    )
    converted = f"transform(_raw.rows, r -> transform(r, v -> {json_number('v', decimal_text)}))"
    parsed = with_columns(
        parsed, _values=f"IF(_numbers.lossy, {converted}, _numbers.rows)"
    )

    names = literal(list(features))
    cast_failed = (
        "_values[n][i] IS NULL AND r[i] IS NOT NULL AND NOT is_variant_null(r[i])"
    )
    parsed = with_columns(
        parsed,
        _absent=f"filter({names}, (f, i) -> NOT {quantifier}(_raw.rows, r -> r[i] IS NOT NULL))",
        _bad=f"filter({names}, (f, i) -> _numbers.lossy AND size(filter(_raw.rows, (r, n) -> {cast_failed})) > 0)",
    )
    status_expr = case_when(
        [
            ("_values IS NULL", "'malformed'"),
            ("size(_values) = 0", "'empty'"),
            (
                "_raw.lossy",
                "IF(json_array_length(body) IS NULL, 'malformed', 'bad_value')",
            ),
            ("size(_absent) > 0", "'missing_features'"),
            ("size(_bad) > 0", "'bad_value'"),
        ],
        otherwise=literal(OK),
    )
    faulty_features_expr = "CASE status WHEN 'missing_features' THEN _absent WHEN 'bad_value' THEN _bad END"
    # Explode a one-element array so that a downstream filter on status does not parse the body again.
    return parsed.selectExpr("*", f"explode(array({status_expr})) AS status").select(
        *(name for name in requests.columns if name != "body"),
        "status",
        *aliased_columns(
            n_records="array_size(_values)",
            faulty_features=f"sort_array({faulty_features_expr})",
            records=f"IF(status = '{OK}', _values, NULL)",
            body=f"IF(status = '{OK}', NULL, body)",
        ),
    )


def explode_request_records(
    parsed: DataFrame,
    keep_cols: Sequence[str],
    features: Sequence[str] = MODEL_FEATURES,
    keep_invalid: bool = False,
) -> DataFrame:
    """Explode valid requests into one row per record: ``keep_cols``, a zero-based ``record_no`` and the features.

    With ``keep_invalid``, each invalid request produces one row with null ``record_no`` and features.
    """
    explode_fn = "posexplode_outer" if keep_invalid else "posexplode"
    records = parsed.selectExpr(
        *keep_cols, f"{explode_fn}(records) AS (record_no, _record)"
    )
    feature_exprs = (
        f"_record[{index}] AS {quoted(name)}" for index, name in enumerate(features)
    )
    return records.selectExpr(*keep_cols, "record_no", *feature_exprs)


def get_invalid_requests(parsed: DataFrame) -> DataFrame:
    """Return the requests to quarantine, with their bodies and validation errors."""
    return parsed.filter(f"status <> '{OK}'").select(
        "request_id", "received_at", "status", "faulty_features", "body"
    )
