"""Test tree ensemble scoring and explanations against a row-by-row reference implementation."""

from itertools import permutations
from math import inf, isnan, nan

import numpy as np
import pytest
from tests.tables import columns, read_arrow
from underwright.domain import MODEL_FEATURES
from underwright.errors import DataError
from underwright.models import trees as trees_module
from underwright.models.evaluation import compute_learning_curve
from underwright.models.store import ModelTables
from underwright.models.trees import Tree, TreeEnsemble
from underwright.plans import explanation

FEATURES = ["a", "b", "c", "unused"]


def random_tree(rng, depth):
    nodes = []

    def build_subtree(remaining_depth):
        node_index = len(nodes)
        nodes.append(["", float(rng.normal()), -1, -1, False])
        if remaining_depth and (node_index == 0 or rng.random() < 0.8):
            split = [FEATURES[rng.integers(3)], float(rng.integers(1, 5))]
            nodes[node_index] = [
                *split,
                build_subtree(remaining_depth - 1),
                build_subtree(remaining_depth - 1),
                bool(rng.integers(2)),
            ]
        return node_index

    build_subtree(depth)
    return Tree(*map(list, zip(*nodes)))


def random_model(seed):
    rng = np.random.default_rng(seed)
    return TreeEnsemble([random_tree(rng, depth) for depth in (3, 0, 5, 1, 4)])


def random_rows(size):
    return np.random.default_rng(6).choice(
        [0, 1, 2, 2.5, 3, 4, inf, -inf, nan], (size, len(FEATURES))
    )


def make_features_df(spark, matrix, **extra_columns):
    return columns(
        spark, id=range(len(matrix)), **dict(zip(FEATURES, matrix.T)), **extra_columns
    )


def reference_margin(model, row, features=FEATURES):
    margin = 0.0
    for tree in model.trees:
        node = 0
        while tree.left_children[node] != -1:
            value = row[features.index(tree.features[node])]
            goes_left = (
                tree.default_left[node]
                if isnan(value)
                else value < tree.conditions[node]
            )
            node = tree.left_children[node] if goes_left else tree.right_children[node]
        margin += tree.conditions[node]
    return margin


def reference_scores(model, matrix, features=FEATURES):
    return 1 / (
        1 + np.exp([-reference_margin(model, row, features) for row in matrix.tolist()])
    )


def with_column(matrix, column_index, values):
    updated = matrix.copy()
    updated[:, column_index] = values
    return updated


@pytest.mark.parametrize("compiled_nodes", [4000, 20, 0])
def test_scores_match_reference_across_compiled_node_limits(
    spark, monkeypatch, compiled_nodes
):
    monkeypatch.setattr(trees_module, "MAX_COMPILED_NODES", compiled_nodes)
    model, matrix = random_model(0), random_rows(300)
    features_df = (
        make_features_df(spark, matrix).repartition(2).replace(nan, None, subset=["a"])
    )
    actual = [row.score for row in model.score(features_df).orderBy("id").collect()]
    np.testing.assert_allclose(actual, reference_scores(model, matrix), rtol=1e-14)
    with pytest.raises(DataError, match="lacks the columns b"):
        model.score(features_df.drop("b"))


def test_large_model_scores_without_python_udfs(spark):
    rng = np.random.default_rng(0)
    matrix = random_rows(50)
    model = TreeEnsemble([random_tree(rng, 5) for _ in range(1600)])
    scored_df = model.score(make_features_df(spark, matrix).repartition(2))
    plan = scored_df._jdf.queryExecution().executedPlan().toString()
    assert (
        sum(len(tree.conditions) for tree in model.trees) > 40_000
        and "Python" not in plan
    )
    np.testing.assert_allclose(
        [row.score for row in sorted(scored_df.collect())],
        reference_scores(model, matrix),
        rtol=1e-13,
    )


def exact_shapley(output, row, background):
    """Return each feature's mean marginal contribution over all feature orderings.

    ``output`` maps a feature matrix to one model output per row.
    """
    orderings = list(permutations(range(len(FEATURES))))
    coalitions = {
        frozenset(order[:size])
        for order in orderings
        for size in range(len(FEATURES) + 1)
    }
    coalition_values = {
        subset: output(with_column(background, list(subset), row[list(subset)])).mean()
        for subset in coalitions
    }
    contributions = np.zeros(len(FEATURES))
    for order in orderings:
        contributions[list(order)] += np.diff(
            [
                coalition_values[frozenset(order[:size])]
                for size in range(len(FEATURES) + 1)
            ]
        )
    return contributions / len(orderings)


def test_shapley_attributions_are_additive_and_match_feature_importance(
    spark, rough_data
):
    attributions = (
        explanation.shapley_attributions(spark, rough_data).toArrow().to_pandas()
    )
    by_row = attributions.groupby("row_id")
    assert len(attributions) == 19 * read_arrow(rough_data, "model_rows").num_rows
    np.testing.assert_allclose(
        by_row.contribution.sum(),
        by_row.margin.first() - attributions.margin.mean(),
        atol=1e-9,
    )
    means = (
        attributions.contribution.abs()
        .groupby(attributions.feature)
        .mean()
        .sort_values(ascending=False, kind="stable")
    )
    ranked = (
        explanation.shapley_importance(spark, rough_data)
        .orderBy("importance_rank")
        .collect()
    )
    assert [row.feature for row in ranked] == list(means.index)
    np.testing.assert_allclose(
        [row.mean_abs_contribution for row in ranked], means, atol=1e-9
    )


def test_stored_model_partial_dependence_matches_reference(spark, tiny_data):
    model = ModelTables(spark, tiny_data).model("1.0.0")
    matrix = (
        read_arrow(tiny_data, "model_rows")
        .select(MODEL_FEATURES)
        .to_pandas()
        .to_numpy()
    )
    curves = (
        explanation.partial_dependence(spark, tiny_data)
        .orderBy("feature", "point_no")
        .toPandas()
    )
    for feature, curve in curves.groupby("feature"):
        feature_index = MODEL_FEATURES.index(feature)
        distinct = np.unique(matrix[:, feature_index])
        grid = (
            distinct
            if len(distinct) < 100
            else np.linspace(*np.quantile(matrix[:, feature_index], [0.05, 0.95]), 100)
        )
        np.testing.assert_allclose(curve.grid_value, grid)
        means = [
            reference_scores(
                model, with_column(matrix, feature_index, value), MODEL_FEATURES
            ).mean()
            for value in grid[::9]
        ]
        np.testing.assert_allclose(curve.mean_score[::9], means)
