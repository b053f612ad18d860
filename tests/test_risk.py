"""Tests for activation, default and marginal analysis edge cases that the large comparison does not cover."""

import json
from datetime import date
from math import inf, nan

import numpy as np
import pytest

from tests.comparison import assert_rows_equal
from tests.tables import columns, make_input_df, read_arrow
from underwright.errors import DataError
from underwright.functions.criteria import all_criteria, event_columns
from underwright.operators import defaults, generations, marginal
from underwright.operators.features import derive_features
from underwright.plans import portfolio, risk, variables


def test_default_flags_match_pandas_reference(spark, tiny_data):
    applications_pdf = (
        read_arrow(tiny_data, "applications").to_pandas().sort_values("app_id")
    )
    flags_pdf = (
        risk.default_flags(spark, tiny_data).toArrow().to_pandas().sort_values("app_id")
    )
    assert flags_pdf.shape == (len(applications_pdf), 1 + 13 * 24)
    for criterion in all_criteria():
        for h in range(1, 25):
            is_default = (applications_pdf[event_columns(criterion)] <= h).any(axis=1)
            np.testing.assert_array_equal(
                flags_pdf[f"H{h}_{criterion}"],
                np.where(applications_pdf.nb_obs >= h, is_default, nan),
            )


def test_counts_defaults_only_within_observation_window(spark):
    rows = [
        {"hmin_r1_min": 1.5, "nb_obs": 3},
        {"hmin_r1_min": -2.0, "nb_obs": 1},
        {"hmin_r1_min": 1.0, "nb_obs": None},
        {"hmin_r1_min": nan, "nb_obs": 99},
    ]
    counts_df = defaults.count_defaults(
        make_input_df(spark, "applications", rows),
        [],
        ["R1"],
        4,
        months_observed="nb_obs",
    )
    assert_rows_equal(
        counts_df,
        [
            ("R1", 1, 4, 3, 1),
            ("R1", 2, 4, 2, 1),
            ("R1", 3, 4, 2, 1),
            ("R1", 4, 4, 1, 0),
        ],
    )


def test_convergence_curves_match_transposed_stability_curves(spark, tiny_data):
    by_horizon = {
        (row.criterion, row.h): row
        for row in risk.risk_convergence_curves(spark, tiny_data).collect()
    }
    by_month = risk.risk_stability_curves(spark, tiny_data).collect()
    assert len(by_horizon) == 4 * 24 and 4 * (len(by_horizon["CTX_R1", 1]) - 2) == len(
        by_month
    )
    for row in by_month:
        assert [
            by_horizon[row.criterion, h][f"m{row.gen_demande:%Y_%m}"]
            for h in range(1, 25)
        ] == list(row[2:])


@pytest.mark.parametrize(
    "horizons",
    [{"first": -1}, {"first": 6, "last": 3}, {"first": 6, "last": 0, "step": -1}],
)
def test_rejects_invalid_horizon_range(spark, tiny_data, horizons):
    with pytest.raises(ValueError, match="horizons"):
        portfolio.activation_by_generation(spark, tiny_data, **horizons)


def test_generations_without_activation(spark):
    rows = [{"tdprdcreat": 20150101, "activite_date_min": 99999999}]
    cards_df = derive_features(
        make_input_df(spark, "applications", rows),
        ["gen_demande", "horizon_activ", "entite"],
    )
    assert generations.compute_activation_rates(cards_df, range(1)).isEmpty()
    assert generations.compute_cumulative_activation(cards_df, 0.75).isEmpty()
    unfiltered_rates_df = generations.compute_activation_rates(
        cards_df, range(1), first_activation_by=None
    )
    assert_rows_equal(
        unfiltered_rates_df, [("ALL", "M", date(2015, 1, 1), 0, 1, 0, 0.0)]
    )
    with pytest.raises(DataError, match="horizon_activ"):
        generations.compute_activation_rates(cards_df.drop("horizon_activ"), range(1))


def test_cumulative_activation_has_no_gaps(spark):
    curve_df = generations.compute_cumulative_activation(
        columns(spark, horizon_activ=[2, 4, 4, None]), 0.8, include_inactive=True
    )
    expected = [
        (0, 0, False),
        (1, 0, False),
        (2, 1, False),
        (3, 1, False),
        (4, 3, False),
    ]
    assert_rows_equal(
        curve_df.select("h", "n_cumulative", "reaches_threshold"), expected
    )


def test_marginal_analysis_of_numeric_column_with_totals(spark):
    df = columns(
        spark,
        x=[1.0, 1.0, 2.0, 2.0, inf, 0.0, -0.0, nan],
        bp=[1, 0, 1, None, 1, 0, 0, 1],
    )
    result_df = marginal.marginal_analysis(df, ["x"], totals=True, digits=3)
    expected = [
        ("0.0", 2, 1.0, 0.0, 0.0, 0.444, 0.444),
        ("1.0", 2, 0.5, 0.0, 1.0, 0.444, 0.889),
        ("2.0", 2, 0.0, 0.5, inf, 0.0, 0.889),
        ("Infinity", 1, 0.0, 0.0, inf, 0.0, 0.889),
        ("TOTAL", 7, 0.5, 0.143, None, 0.889, None),
    ]
    metrics_df = result_df.select(
        "modality",
        "nb_applicants",
        "risk_rate",
        "reject_rate",
        "odds",
        "p_gini",
        "gini",
    )
    assert_rows_equal(metrics_df, expected)


def test_weights_are_equivalent_to_repeated_rows(spark):
    weighted_df = columns(
        spark, x=["a", "a", "b", "b"], bp=[1, 0, 1, 0], w=[3.0, 1.0, 1.0, 2.0]
    )
    repeated_df = columns(spark, x=list("aaaabbb"), bp=[1, 1, 1, 0, 1, 0, 0])
    aggregated_df = columns(spark, x=["a", "b"], bp=[3 / 4, 1 / 3], w=[4, 3])
    expected = marginal.marginal_analysis(repeated_df, ["x"]).collect()
    assert_rows_equal(
        marginal.marginal_analysis(weighted_df, ["x"], weight="w"), expected
    )
    assert_rows_equal(
        marginal.marginal_analysis(aggregated_df, ["x"], weight="w"), expected
    )


@pytest.mark.parametrize(
    ("target", "weight", "message"),
    [
        ([0, 2], [1, 1], "bp fails"),
        ([0.4, None], [1, 1], "bp fails"),
        ([0, 1], [1, 0], "w fails"),
        ([0, 1], ["1", "2"], "numeric"),
    ],
)
def test_rejects_invalid_targets_and_weights(spark, target, weight, message):
    with pytest.raises(DataError, match=message):
        marginal.marginal_analysis(
            columns(spark, x=["a", "b"], bp=target, w=weight), ["x"], weight="w"
        )


def test_invalid_weights_are_reported_or_raise_in_strict_mode(
    spark, rough_data, tmp_path
):
    weights = read_arrow(rough_data, "staged_features")["weight"].to_numpy()
    variables.marginal_weighted(spark, rough_data, output=str(tmp_path))
    assert json.loads((tmp_path / "set_aside.json").read_text())[0][
        "n_flagged"
    ] == np.sum(~(weights > 0))
    with pytest.raises(DataError, match="weight"):
        variables.marginal_weighted(spark, rough_data, strict=True)


def test_banded_gini_matches_pairwise_gini_of_band_indices(spark, rough_data):
    staged_pdf = (
        read_arrow(rough_data, "staged_features").to_pandas().dropna(subset="age_tit")
    )
    band_indices = np.searchsorted([30, 45, 60], staged_pdf.age_tit)
    pairwise_gini = np.sign(
        band_indices[staged_pdf.bp == 1][:, None] - band_indices[staged_pdf.bp == 0]
    ).mean()
    rows = (
        variables.marginal_banded(spark, rough_data, bands={"age_tit": [30, 45, 60]})
        .orderBy("band_no")
        .collect()
    )
    assert [row.nb_applicants for row in rows] == np.bincount(band_indices).tolist()
    assert rows[-1].gini == pytest.approx(abs(pairwise_gini))
