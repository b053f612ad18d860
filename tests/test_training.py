"""Tests for training, tuning, stacking and feature selection on synthetic data with known ground truth."""

import json
from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import pairwise_auc
from tests.tables import append_table_file, columns
from underwright.domain import INDICATOR_FEATURES, NUMERIC_FEATURES
from underwright.models.evaluation import (
    compute_learning_curve,
    find_early_stopping_round,
)
from underwright.sources.tables import read_table

PREDICTIVE_FEATURES = {"age_tit", "ressource", "zcom_sr_cl_mimpots"}


@pytest.fixture(scope="module")
def made_up_data(tmp_path_factory):
    """Write synthetic model rows where risk depends on age, income and whether the tax amount is missing."""
    rng, n_rows = np.random.default_rng(10), 2500
    features = {name: rng.normal(size=n_rows) for name in NUMERIC_FEATURES}
    features.update(
        {name: rng.integers(0, 2, n_rows).astype(float) for name in INDICATOR_FEATURES}
    )
    features["charge"] = np.zeros(n_rows)
    is_tax_missing = rng.random(n_rows) < 0.3
    margin = (
        2 + 1.5 * features["age_tit"] + 1.5 * features["ressource"] - 3 * is_tax_missing
    )
    features["zcom_sr_cl_mimpots"][is_tax_missing] = nan
    features["ratio_ress_rav"][:40] = [inf, -inf] * 20
    labels = (rng.logistic(size=n_rows) < margin).astype(np.int32)
    data_dir = tmp_path_factory.mktemp("made_up")
    append_table_file(
        data_dir,
        "model_rows",
        pa.table({"row_id": np.arange(n_rows), **features, "bp": labels}),
    )
    return str(data_dir)


def held_out_auc(scores_pdf):
    test_pdf = scores_pdf[scores_pdf.subset == "test"]
    return pairwise_auc(test_pdf.score.to_numpy(), test_pdf.bp.to_numpy())


def test_early_stopping_tolerates_temporary_loss_increase():
    assert find_early_stopping_round([0.5, 0.6, 0.4, 0.3]) is None
    assert find_early_stopping_round([0.5, *[0.6] * 9, 0.4, *[0.39995] * 12]) == 21
