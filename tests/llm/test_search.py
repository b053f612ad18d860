import random

import pytest
from pyspark.errors import PythonException

from tests.comparison import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns
from underwright.llm.search import quantise, top_k
from underwright.sources.tables import create_local_table


def make_sparse_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_local_table(
            spark, rows, "id long, terms array<long>, weights array<long>"
        )
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_entries": 300, "block_entries": 80}])
def test_top_k_matches_brute_force_on_sparse_vectors_with_ties(spark, sizes):
    rng = random.Random(0)
    vectors = [
        {term * 10**12: rng.randint(-2, 2) for term in rng.sample(range(30), i % 7)}
        for i in range(200)
    ]
    expected = []
    for query_id in range(0, 200, 10):
        scores = [
            sum(
                weight * vector.get(term, 0)
                for term, weight in vectors[query_id].items()
            )
            for vector in vectors
        ]
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:15], 1)
        ]
    vectors_df = make_sparse_vectors_df(
        spark,
        [
            (vec_id, list(vector), list(vector.values()))
            for vec_id, vector in enumerate(vectors)
        ],
    )
    assert_rows_equal(
        top_k(
            vectors_df.filter("id % 10 = 0"),
            vectors_df,
            15,
            exclude_own_id=True,
            **sizes,
        ),
        expected,
    )


def test_edge_case_vectors(spark):
    rows = [
        (0, [1.0, -0.0001]),
        (0, [1.0, -0.0001]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (3, [-1.0] * 100_000),
    ]
    rows += [
        (4, None),
        (5, [1.0, None]),
        (6, [float("nan")]),
        (7, [float("-inf")]),
        (None, [9.0]),
    ]
    vectors_df = quantise(
        with_conflicting_columns(
            create_local_table(spark, rows, "vec_id long, embedding array<float>")
        )
    )
    result_df = top_k(vectors_df.filter("id = 0"), vectors_df, exclude_own_id=True)
    assert_rows_equal(
        result_df,
        [
            (0, 1, 1, 1024 * 512),
            (0, 2, 1, 1024 * 512),
            (0, 3, 2, 0),
            (0, 4, 3, -1024 * 1023),
        ],
    )


def test_null_entries_and_empty_tables(spark):
    df = make_sparse_vectors_df(
        spark, [(1, [1, None, 3], [2, 5, None]), (2, [1], [1, 2]), (3, None, None)]
    )
    assert_rows_equal(top_k(df, df), [(1, 1, 1, 4)])
    assert (
        top_k(df, make_sparse_vectors_df(spark, [])).collect()
        == top_k(make_sparse_vectors_df(spark, []), df).collect()
        == []
    )


def test_scores_are_exact_beyond_double_precision_and_raise_on_overflow(spark):
    large_weight_df = make_sparse_vectors_df(spark, [(1, [0], [2**31 + 1])])
    assert top_k(large_weight_df, large_weight_df).first().score == (2**31 + 1) ** 2
    with pytest.raises(PythonException, match="64 bits"):
        top_k(
            large_weight_df, make_sparse_vectors_df(spark, [(1, [0], [2**33])])
        ).collect()
