"""Test the published model lifecycle: training, storage, auditing, verification and scoring."""

import json
import shutil

import numpy as np
import pytest

from tests.comparison import assert_rows_equal
from underwright.cli import main
from underwright.domain import MODEL_FEATURES, Period
from underwright.errors import DataError
from underwright.models import store as store_module
from underwright.models.audit import audit_releases
from underwright.models.store import ModelRegistry, ModelStore, ModelTables, Release
from underwright.operators import preprocessor as preprocessor_module
from underwright.plans import backtesting, monitoring, scoring
from underwright.sources.tables import read_table
from underwright.streaming.scoring import stream_score_applications

FIRST_RELEASE = "model_v1.9.0/release-0000000000"


def test_evaluation_is_independent_of_model_grouping(spark, tiny_data, monkeypatch):
    expected = backtesting.stored_model_evaluation(spark, tiny_data).collect()
    monkeypatch.setattr(store_module, "NODES_PER_GROUP", 1)
    assert [len(group) for group in ModelTables(spark, tiny_data).model_groups()] == [
        1
    ] * 4
    assert_rows_equal(backtesting.stored_model_evaluation(spark, tiny_data), expected)


def test_scoring_raises_when_model_is_missing(spark, tiny_data, tmp_path):
    with pytest.raises(DataError, match="no model 0.7.0"):
        scoring.score_raw_applications(spark, tiny_data, version="0.7.0")
    with pytest.raises(DataError, match="lacks the features"):
        ModelTables(spark, tiny_data).preprocessor("0.7.0")
    with pytest.raises(DataError, match="no model"):
        scoring.predict_batch_latest_model(spark, tiny_data, registry=str(tmp_path))


def test_audit_rejects_invalid_metrics_json(spark, tiny_data):
    # The corrupt metrics files are synthetic test data.
    valid_json = '{"auc": 0.7, "gini": 0.3, "psi": 0}'
    payloads = [valid_json, valid_json[:-1], valid_json + "}", f"[{valid_json}]"]
    payloads += [
        valid_json.replace("0.7", '"0.7"'),
        valid_json.replace(": 0}", ": NaN}"),
    ]
    rows = [
        (f"1.{i}.0", None, payload, ["model"]) for i, payload in enumerate(payloads)
    ]
    schema = "model_version string, schema_json string, metrics_json string, files array<string>"
    versions_df = spark.createDataFrame(rows, schema)
    audit_df = audit_releases(
        versions_df, ModelTables(spark, tiny_data).trees()
    ).orderBy("model_version")
    unparsed_row = (None, None, False)
    expected = [
        (0.7, 0.3, True),
        unparsed_row,
        unparsed_row,
        unparsed_row,
        (None, 0.3, False),
        unparsed_row,
    ]
    assert [
        tuple(row) for row in audit_df.select("auc", "gini", "metrics_ok").collect()
    ] == expected
    assert_rows_equal(audit_df.select("releasable").distinct(), [(False,)])
