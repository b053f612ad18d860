"""Test AUC, population stability index (PSI) and sketch-based estimates against reference calculations."""

from math import log, nan

import numpy as np
import pytest

from tests.comparison import assert_rows_equal, pairwise_auc, run_sql
from tests.tables import columns, read_arrow
from underwright.errors import DataError
from underwright.operators import metrics, stability
from underwright.operators.profile import value_counts
from underwright.operators.score_log import join_scores_to_outcomes
from underwright.plans import backtesting, profiling
from underwright.sources.tables import read_table


def make_scored_groups(size):
    rng = np.random.default_rng(4)
    labels = (rng.random(size) < 0.9).astype(int)
    signal = rng.normal(size=size) + labels
    groups = {
        "smooth": signal,
        "tied": signal.round(),
        "crowded": 1 - np.exp(-signal) * 1e-12,
        "flat": signal * 0,
    }
    return groups, labels


def make_scores_df(spark, groups, labels):
    names = np.repeat(list(groups), len(labels))
    return columns(
        spark,
        model=names,
        score=np.concatenate(list(groups.values())),
        bp=np.tile(labels, len(groups)),
    )


def test_auc_matches_pairwise_reference_across_partitions(spark, many_tasks):
    groups, labels = make_scored_groups(1500)
    auc_df = metrics.compute_auc(
        make_scores_df(spark, groups, labels), ["model"]
    ).select("model", "auc")
    assert_rows_equal(
        auc_df,
        [
            (name, float(pairwise_auc(scores, labels)))
            for name, scores in groups.items()
        ],
    )


def test_approximate_auc_is_accurate_for_clustered_and_tied_scores(spark):
    scored_df = make_scores_df(spark, *make_scored_groups(60_000))
    exact_by_model = {
        row.model: row for row in metrics.compute_auc(scored_df, ["model"]).collect()
    }
    for row in metrics.estimate_auc(scored_df, ["model"]).collect():
        assert row[:3] == exact_by_model[row.model][:3]
        assert row.auc == pytest.approx(exact_by_model[row.model].auc, abs=6e-4)


def test_approximate_auc_matches_exact_auc_on_score_log(spark, rough_data):
    score_log_df, applications_df = (
        read_table(spark, rough_data, name) for name in ("score_log", "applications")
    )
    scored_df = join_scores_to_outcomes(
        score_log_df, applications_df, scored_year="year(scored_at)"
    )
    exact_rows = sorted(
        metrics.compute_auc(scored_df, ["model_version", "scored_year"]).collect()
    )
    for estimate, expected in zip(
        sorted(backtesting.approx_auc(spark, rough_data).collect()),
        exact_rows,
        strict=True,
    ):
        assert estimate[:4] == expected[:4] and estimate.auc == pytest.approx(
            expected.auc, abs=1e-3
        )


def test_undefined_metrics_are_null_for_single_class(spark):
    scored_df = columns(spark, score=[0.2, 0.4], bp=[1, 1])
    assert_rows_equal(metrics.compute_auc(scored_df), [(2, 0, None, None)])
    assert_rows_equal(metrics.estimate_auc(scored_df, []), [(2, 0, None, None)])
    assert_rows_equal(
        metrics.compute_confusion_matrix(scored_df, [0.5]),
        [(0.5, 0, 0, 0, 2, 0.0, None, 0.0, None, None)],
    )
    points = [
        (0, None, 0, 0, 0.0, None),
        (1, 0.4, 1, 0, 0.5, None),
        (2, 0.2, 2, 0, 1.0, None),
    ]
    assert_rows_equal(metrics.compute_roc_curve(scored_df), points)


def reference_psi_term(expected, actual):
    return (expected - actual) * log(expected / actual)


def test_score_psi_with_few_distinct_scores(spark):
    samples_by_model = {
        "constant": ([0.5, 0.5], [0.1, 7.0]),
        "three": ([0.1, 0.1, 0.5, 0.5, 0.5, 0.9, 0.9], [0.5, nan]),
        "unscored": ([0.5], [None]),
    }
    rows = [
        (name, i == 0, score)
        for name, samples in samples_by_model.items()
        for i, scores in enumerate(samples)
        for score in scores
    ]
    scores = spark.createDataFrame(rows, "model string, old boolean, score double")
    expected = [
        ("constant", 2, 2, 1, 0.0),
        (
            "three",
            7,
            2,
            2,
            reference_psi_term(5 / 7, 1 / 2) + reference_psi_term(2 / 7, 1e-6),
        ),
    ]
    assert_rows_equal(
        stability.compute_score_psi(scores, "model", "old", "NOT old"), expected
    )


def test_categorical_psi_includes_missing_and_new_levels(spark):
    baseline_df = value_counts(columns(spark, c=list("aab")), ["c"])
    current_df = value_counts(
        columns(spark, c=list("aabaz"), month=[1, 1, 1, 2, 2]), ["c"], by=["month"]
    )
    expected_psi = (
        reference_psi_term(2 / 3, 1 / 2)
        + reference_psi_term(1 / 3, 1e-6)
        + reference_psi_term(1e-6, 1 / 2)
    )
    assert_rows_equal(
        stability.compute_categorical_psi(baseline_df, current_df, ["month"]).select(
            "month", "psi"
        ),
        [(1, 0.0), (2, expected_psi)],
    )


def test_strict_alignment_raises_on_unmatched_applications(spark, tiny_data):
    with pytest.raises(DataError, match="only one of"):
        backtesting.align_model_scores(spark, tiny_data, strict=True)
    assert not backtesting.align_model_scores(
        spark, tiny_data, old="0.9.0", strict=True
    ).isEmpty()


def test_strict_value_checks_report_failing_column(spark, rough_data):
    with pytest.raises(DataError, match="weight fails the weight check"):
        profiling.value_checks(
            spark, rough_data, columns=["weight"], checks=["weight"], strict=True
        )
    assert (
        profiling.value_checks(
            spark, rough_data, columns=["bp"], checks=["target"], strict=True
        )
        .first()
        .passed
    )


def test_approximate_quartiles_are_within_rank_error(spark, rough_data):
    staged_features = read_arrow(rough_data, "staged_features").to_pandas()
    estimates = profiling.approx_outlier_bounds(spark, rough_data).collect()
    assert len(estimates) == 14
    for row in estimates:
        values = staged_features[row.variable].dropna()
        assert row.n_present == len(values) and row.upper_bound == row.q3 + 2 * (
            row.q3 - row.q1
        )
        for p, estimate in ((0.25, row.q1), (0.5, row.median_value), (0.75, row.q3)):
            assert (values < estimate).mean() <= p + 0.001 and (
                values <= estimate
            ).mean() >= p - 0.001


def test_approximate_distinct_counts_are_within_tolerance(spark, rough_data):
    exact_query = """
        SELECT count(*), count(DISTINCT tdprnfoy),
            count(DISTINCT tdprnfoy || ' ' || tdprncont || ' ' || tdprncarte || ' ' || tdprndt),
            count(DISTINCT mdprcprodcom)
        FROM applications"""
    estimates = {
        row.period: row[1:]
        for row in profiling.approx_distinct_counts(spark, rough_data).collect()
    }
    assert sorted(estimates) == ["2013", "2014", "2015", "2016", "ALL"]
    for period, predicate in (
        ("ALL", "true"),
        ("2015", "tdprdcreat BETWEEN 20150100 AND 20151299"),
    ):
        (expected,) = run_sql(f"{exact_query} WHERE {predicate}", rough_data)[1]
        assert estimates[period][0] == expected[0] and estimates[
            period
        ] == pytest.approx(expected, rel=0.03)
