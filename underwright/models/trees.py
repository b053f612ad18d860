"""Tree ensemble representation and DataFrame scoring."""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields
from functools import cached_property
from itertools import accumulate
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from underwright.functions.numbers import logistic, nan_to_null
from underwright.functions.sql import flag, literal, quoted, with_columns
from underwright.operators.checks import require_columns

LEAF = -1

# Limits on compiling trees to SQL. Beyond them planning takes longer than execution, so further trees are interpreted.
MAX_COMPILED_NODES = 10_000
_MAX_COMPILED_TREES = 200
_TREE_ARRAY_TYPE = """array<struct<
    depth: int, nodes: array<struct<feature: int, condition: double, left: int, right: int, default_left: boolean>>>>"""

# Evaluates to zero, but the lambda excludes the projection from whole-stage codegen, where all trees would form one
# method too large for the JVM to compile. The projection is instead split into small methods and runs six times faster.
_CODEGEN_BARRIER = "aggregate(array(0D), 0D, (total, term) -> total)"


def to_feature_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Stack Arrow double columns into an ``(n_features, n_rows)`` matrix, converting nulls to NaN."""
    return np.stack([column.to_numpy(zero_copy_only=False) for column in columns])


def as_doubles(features: Sequence[str]) -> list[Column]:
    return [F.expr(f"double({quoted(name)}) AS {quoted(name)}") for name in features]


def decision_expr(threshold: float, score: str = "score") -> str:
    """Return a SQL expression that is 1 if the score is at or above the threshold, and 0 otherwise."""
    if not 0 <= threshold <= 1:
        raise ValueError(f"a threshold is a probability, which {threshold} is not")
    return flag(f"{score} >= {literal(float(threshold))}")


@dataclass(frozen=True)
class Tree:
    """A binary decision tree stored as parallel arrays indexed by node, with the root at index 0.

    A row goes left if its feature value is below the node's condition. Missing values follow ``default_left``.
    A leaf has ``LEAF`` as its left child and stores its value in ``conditions``.
    """

    features: Sequence[str]
    conditions: Sequence[float]
    left_children: Sequence[int]
    right_children: Sequence[int]
    default_left: Sequence[bool]

    @classmethod
    def of_row(cls, row: Row) -> Tree:
        return cls(*(row[field.name] for field in fields(cls)))

    @property
    def is_constant(self) -> bool:
        return self.left_children[0] == LEAF

    def sql(self, node: int = 0) -> str:
        """Return the leaf value as a SQL expression. Missing features must be null so that no comparison matches."""
        condition = literal(self.conditions[node])
        if self.left_children[node] == LEAF:
            return condition
        feature = quoted(self.features[node])
        left = self.sql(self.left_children[node])
        right = self.sql(self.right_children[node])
        if self.default_left[node]:
            return f"IF({feature} >= {condition}, {right}, {left})"
        return f"IF({feature} < {condition}, {left}, {right})"

    def leaf_values(self, matrix: np.ndarray, features: Sequence[str]) -> np.ndarray:
        """Return the leaf value for each sample in a matrix built by ``to_feature_matrix``."""
        values = np.empty(matrix.shape[1])
        stack = [(0, np.arange(matrix.shape[1]))]
        while stack:
            node, rows = stack.pop()
            if self.left_children[node] == LEAF:
                values[rows] = self.conditions[node]
            elif len(rows):
                x = matrix[features.index(self.features[node]), rows]
                goes_left = (
                    ~(x >= self.conditions[node])
                    if self.default_left[node]
                    else x < self.conditions[node]
                )
                stack += [
                    (self.left_children[node], rows[goes_left]),
                    (self.right_children[node], rows[~goes_left]),
                ]
        return values

    def paths(
        self, node: int = 0, path: tuple[tuple[int, bool], ...] = ()
    ) -> Iterator[tuple[float, tuple]]:
        """Yield each leaf's value and its decision path as ``(node, goes_left)`` pairs."""
        if self.left_children[node] == LEAF:
            yield self.conditions[node], path
        else:
            yield from self.paths(self.left_children[node], (*path, (node, True)))
            yield from self.paths(self.right_children[node], (*path, (node, False)))


def _add_leaf_values(
    margin: Column, trees: Sequence[Tree], features: Sequence[str]
) -> Column:
    """Add each tree's leaf value to the margin in order, traversing a single literal that holds all nodes."""
    feature_indices = {name: i for i, name in enumerate(features)}

    def serialize_tree(tree: Tree) -> dict:
        nodes = zip(
            tree.features,
            tree.conditions,
            tree.left_children,
            tree.right_children,
            tree.default_left,
        )
        return {
            "depth": max(len(path) for _, path in tree.paths()),
            "nodes": [
                dict(
                    feature=feature_indices.get(name),
                    condition=condition,
                    left=left,
                    right=right,
                    default_left=default,
                )
                for name, condition, left, right, default in nodes
            ],
        }

    def get_leaf_value(tree: Column, row: Column) -> Column:
        def descend(node: Column, _: Column) -> Column:
            goes_left = F.coalesce(
                F.get(row, node["feature"]) < node["condition"], node["default_left"]
            )
            child = F.get(
                tree["nodes"], F.when(goes_left, node["left"]).otherwise(node["right"])
            )
            return F.when(node["left"] == LEAF, node).otherwise(child)

        return F.aggregate(
            F.array_repeat(F.lit(0), tree["depth"]), tree["nodes"][0], descend
        )["condition"]

    tree_array = F.from_json(
        F.lit(json.dumps([serialize_tree(tree) for tree in trees])), _TREE_ARRAY_TYPE
    )

    def sum_leaf_values(row: Column) -> Column:
        return F.aggregate(
            tree_array, margin, lambda acc, tree: acc + get_leaf_value(tree, row)
        )

    # Wrap the feature vector in a single-element array so that it is built once per row rather than at every node.
    return F.transform(
        F.array(F.array(*map(quoted, features)).cast("array<double>")), sum_leaf_values
    )[0]


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble whose leaf values sum to a margin: the log-odds of a good payer or, for a forest, the probability."""

    trees: Sequence[Tree]
    log_odds: bool = True
    intercept: ClassVar[float] = 0.0

    @classmethod
    def of_rows(cls, rows: Sequence[Row], log_odds: bool = True) -> TreeEnsemble:
        return cls(
            [Tree.of_row(row) for row in sorted(rows, key=lambda row: row.tree_no)],
            log_odds,
        )

    @cached_property
    def features(self) -> list[str]:
        """The features that the trees split on."""
        splits = (zip(tree.features, tree.left_children) for tree in self.trees)
        return sorted(
            {name for nodes in splits for name, left in nodes if left != LEAF}
        )

    @property
    def members(self) -> list[TreeEnsemble]:
        """The ensembles that contribute to the score. A blend has several; see ``probability``."""
        return [self]

    @property
    def terms(self) -> list[tuple[float, TreeEnsemble, bool]]:
        return [(1.0, self, False)]

    def probability(self, margins: Sequence[np.ndarray]) -> np.ndarray:
        """Convert the margins of the ``members`` to probabilities."""
        return 1 / (1 + np.exp(-margins[0])) if self.log_odds else margins[0]

    def margin(self) -> Column:
        """Return the margin column, computed in the JVM regardless of model size. Missing features must be null."""
        cumulative_nodes = list(
            accumulate(
                len(tree.conditions) for tree in self.trees[:_MAX_COMPILED_TREES]
            )
        )
        n_compiled = bisect_right(cumulative_nodes, MAX_COMPILED_NODES)
        margin = F.expr(
            " + ".join(
                [*(tree.sql() for tree in self.trees[:n_compiled]), _CODEGEN_BARRIER]
            )
        )
        return (
            _add_leaf_values(margin, self.trees[n_compiled:], self.features)
            if n_compiled < len(self.trees)
            else margin
        )

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the predicted probability of a good payer. This is a plain projection, so it also supports streaming."""
        margins_df = with_missing_as_null(df, self.features).withColumn(
            output_col, self.margin()
        )
        return (
            with_columns(margins_df, **{output_col: logistic(quoted(output_col))})
            if self.log_odds
            else margins_df
        )


def with_missing_as_null(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Cast the features to double and replace NaN with null. Raise ``DataError`` if a feature column is missing."""
    require_columns(df, features, "the table to score")
    return with_columns(df, **{name: nan_to_null(quoted(name)) for name in features})
