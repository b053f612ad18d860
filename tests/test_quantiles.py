"""Test exact quantiles, running totals and salted joins against reference implementations."""

from fractions import Fraction
from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.tables import columns
from underwright.operators import quantiles
from underwright.operators.joins import lookup_join
from underwright.operators.ordering import assign_range_buckets, with_running_totals
from underwright.operators.quantiles import (
    HALF,
    QUARTILES,
    OrderStatistics,
    quantile_probabilities,
    exact_quantiles,
)


def make_edge_case_series(size=3001):
    rng = np.random.default_rng(1)
    return {
        "normal": rng.normal(size=size),
        "crowded": 1 - rng.random(size) * 1e-13,
        "tied": np.where(
            rng.random(size) < 0.4, 1500.0, rng.integers(1000, 2000, size)
        ),
        "wide": rng.choice([-1, 1], size) * 10.0 ** rng.uniform(-320, 307, size),
        "constant": np.full(size, 2.5),
    }


@pytest.mark.parametrize("ranges_per_pass", [100_000, 1])
def test_exact_quantiles_match_numpy(spark, monkeypatch, ranges_per_pass):
    monkeypatch.setattr(quantiles, "_RANGES_PER_PASS", ranges_per_pass)
    monkeypatch.setattr(quantiles, "_MIN_PARTS", 8)
    series = make_edge_case_series()
    probabilities = quantile_probabilities(7)
    actual = exact_quantiles(columns(spark, **series), list(series), probabilities)
    for name, values in series.items():
        np.testing.assert_allclose(
            actual[name],
            np.quantile(values, list(map(float, probabilities))),
            rtol=1e-11,
        )


def test_order_statistics_are_exact_at_every_rank(spark):
    series = make_edge_case_series(400)
    statistics = OrderStatistics.of_columns(columns(spark, **series), list(series))
    actual = statistics.at_ranks((name, rank) for name in series for rank in range(400))
    for name, values in series.items():
        assert [actual[name, rank] for rank in range(400)] == sorted(values)


def test_missing_and_infinite_values(spark):
    df = columns(
        spark,
        top=[1.0, 2.0, inf, nan],
        both=[-inf, inf, None, None],
        none=[nan, None, nan, None],
    )
    assert exact_quantiles(df, ["top"], QUARTILES) == {"top": [1.5, 2.0, inf]}
    assert exact_quantiles(df, ["both", "none"], [HALF]) == {
        "both": [None],
        "none": [None],
    }
    assert exact_quantiles(df.filter("false"), ["top"], [HALF]) == {"top": [None]}


def test_quantiles_support_frequency_weights(spark):
    counts_df = columns(
        spark,
        variable=["x"] * 4,
        value=[1000.0, 1000.5, 1001.0, 1001.5],
        n=[3, 10**12, 4, 10**12],
    )
    statistics = OrderStatistics(counts_df, weight="n")
    assert statistics.quantiles({"x": [Fraction(0), HALF]}) == {"x": [1000.0, 1001.0]}
    assert statistics.values_if_fewer(5) == {"x": [1000.0, 1000.5, 1001.0, 1001.5]}
    assert statistics.values_if_fewer(4) == {}


def test_running_totals_accumulate_across_range_buckets(spark, many_tasks):
    rng = np.random.default_rng(2)
    groups = [
        ("a", "b", None)[index] for index in rng.choice(3, 900, p=[0.8, 0.15, 0.05])
    ]
    sort_keys = [-inf, inf, *rng.normal(size=898).tolist()]
    counts = rng.integers(0, 9, 900).tolist()
    bucketed_df = assign_range_buckets(
        columns(spark, g=groups, x=sort_keys, n=counts), "x"
    )
    rows = list(zip(groups, sort_keys, counts))
    expected = [
        (
            g,
            x,
            sum(n for h, y, n in rows if h == g and y <= x),
            sum(n for h, _, n in rows if h == g),
        )
        for g, x, _ in rows
    ]
    assert_rows_equal(
        with_running_totals(bucketed_df, ["g"], "x", n="n").select(
            "g", "x", "cum_n", "all_n"
        ),
        expected,
    )
    assert bucketed_df.groupBy("_slice").count().agg(F.max("count")).first()[0] < 90


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salting_hot_key_reduces_skew_and_preserves_join_result(spark, many_tasks, how):
    facts_df = spark.range(4000).selectExpr(
        "id", "CASE WHEN id < 2000 THEN 7 WHEN id < 3990 THEN id END AS key"
    )
    lookup_df = spark.range(3000).selectExpr("id AS key", "-id AS found")
    joined_df = lookup_join(facts_df, lookup_df, ["key"], spread_by=["id"], how=how)
    assert_rows_equal(joined_df, facts_df.join(lookup_df, "key", how).collect())
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 1500
    )


@pytest.mark.parametrize(
    ("fact_type", "lookup_type"),
    [("int", "bigint"), ("bigint", "int"), ("int", "double")],
)
def test_hot_key_matches_across_join_key_types(spark, fact_type, lookup_type):
    facts_df = spark.range(4000).selectExpr(
        "id", f"CAST(IF(id % 2 = 0, 1, id % 500) AS {fact_type}) AS key"
    )
    keys_df = (
        spark.range(500)
        .selectExpr("double(id) AS key")
        .union(spark.sql("VALUES (1.5D), (4294967297D)"))
    )
    lookup_df = keys_df.filter(f"try_cast(key AS {lookup_type}) = key").selectExpr(
        f"try_cast(key AS {lookup_type}) AS key"
    )
    assert lookup_join(facts_df, lookup_df, ["key"], spread_by=["id"]).count() == 4000
