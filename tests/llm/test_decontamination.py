import random

import numpy as np
import pytest

from tests.llm.corpus import make_documents_df, prose, with_conflicting_columns, words
from underwright.llm import decontamination
from underwright.llm.decontamination import (
    LatentSearchConfig,
    common_subsequence_lengths,
    drop_contaminated,
    find_contamination,
)
from underwright.llm.svd import right_singular_vectors
from underwright.sources.tables import create_local_table


def make_benchmark_df(spark, rows, extra_schema=""):
    return with_conflicting_columns(
        create_local_table(spark, rows, f"item_id long, text string{extra_schema}")
    )


def lcs_length(left, right) -> int:
    previous = [0] * (len(right) + 1)
    for word in left:
        current = [0]
        for i, candidate in enumerate(right):
            current.append(
                previous[i] + 1
                if word == candidate
                else max(previous[i + 1], current[i])
            )
        previous = current
    return previous[-1]


def make_paraphrase(item: list[str], interval: int) -> list[str]:
    """Build a synthetic paraphrase by replacing one in every ``interval`` words with two filler words."""
    return " ".join(
        "put differently" if i % interval == 1 else word for i, word in enumerate(item)
    ).split()


def test_subsequence_lengths_match_dynamic_programming():
    rng = np.random.default_rng(0)
    passages = rng.integers(0, 6, (30, 64))
    regions = rng.integers(-1, 6, (30, 100))
    passages[::2, 20:] = -2
    expected = [
        lcs_length(passage, region)
        for passage, region in zip(passages.tolist(), regions.tolist())
    ]
    assert common_subsequence_lengths(passages, regions).tolist() == expected


def test_randomised_svd_finds_top_singular_vectors(spark):
    rng = np.random.default_rng(0)
    matrix = (
        rng.normal(size=(300, 60))
        * 0.8 ** np.arange(60)
        * (rng.random((300, 60)) < 0.3)
    )
    matrix[0] = 0
    rows = [(np.flatnonzero(row).tolist(), row[row != 0].tolist()) for row in matrix]
    actual = right_singular_vectors(
        create_local_table(spark, rows, "columns array<long>, values array<double>"),
        60,
        5,
    )
    np.testing.assert_allclose(
        np.abs(np.linalg.svd(matrix)[2][:5] @ actual), np.eye(5), atol=1e-4
    )


@pytest.mark.parametrize(
    "search",
    [
        LatentSearchConfig(rank=32),
        LatentSearchConfig(block_chars=5000, sample_passages=100),
    ],
)
def test_paraphrase_recall_against_brute_force(spark, search):
    rng = random.Random(0)
    items = [words(f"item{i}", rng.randint(14, 60)) for i in range(50)]
    texts = [
        words(i, i % 23) + make_paraphrase(item, 6) + words(-i, 20)
        for i, item in enumerate(items)
    ]
    texts += [words(f"clean{i}", 70) for i in range(30)]
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if lcs_length(item, text) >= 0.7 * len(item)
    }
    docs_df = make_documents_df(
        spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    )
    result = find_contamination(
        docs_df, make_benchmark_df(spark, enumerate(map(" ".join, items))), search
    ).collect()
    actual = {(row.doc_id, item_id) for row in result for item_id in row.item_ids}
    assert len(result) == len(texts) and len(expected) == 50
    assert actual <= expected and len(actual) >= 0.95 * len(expected)


@pytest.mark.parametrize("blocks_per_scan, scans", [(1, 6), (2, 3)])
def test_benchmark_blocks_share_corpus_scans(spark, blocks_per_scan, scans):
    items = [
        (item_id, " ".join(f"i{item_id}w{i}" for i in range(10)))
        for item_id in range(10)
    ]
    docs_df = make_documents_df(
        spark, [(item_id, f"{prose(item_id, 30)} {text}") for item_id, text in items]
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    search = LatentSearchConfig(block_chars=300, blocks_per_scan=blocks_per_scan)
    result_df = find_contamination(
        docs_df.mapInArrow(count_rows, docs_df.schema),
        make_benchmark_df(spark, items),
        search,
    )
    assert rows_read.value == scans * len(items)
    assert sorted((row.doc_id, row.item_ids) for row in result_df.collect()) == [
        (i, [i]) for i, _ in items
    ]


def test_latent_space_is_fitted_on_all_passages(spark, monkeypatch):
    fitted_counts = []

    def svd_spy(df, width, rank):
        fitted_counts.append(df.filter("size(columns) > 0").count())
        return right_singular_vectors(df, width, rank)

    monkeypatch.setattr(decontamination, "right_singular_vectors", svd_spy)
    item = " ".join(f"q{i}" for i in range(10))
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", f"IF(id = 7, '{item}', concat('q', id % 10)) AS text"
    )
    contaminated_df = find_contamination(
        docs_df, make_benchmark_df(spark, [(1, item)])
    ).filter("contaminated")
    assert fitted_counts == [30_000 + 1] and [
        row.doc_id for row in contaminated_df.collect()
    ] == [7]


def test_flags_loose_paraphrase_only_when_answer_is_nearby(spark):
    question = [f"q{i}" for i in range(30)]
    paraphrase = " ".join(make_paraphrase(question, 3))
    rows = [
        (1, f"{paraphrase}? {prose(1, 20)} It is Forty-Two."),
        (2, f"{paraphrase}? {prose(2, 20)} Nobody knows."),
    ]
    rows += [(3, f"{prose(3, 80)} forty two")]
    items_df = make_benchmark_df(
        spark, [(7, " ".join(question), "forty two")], ", answer string"
    )
    actual = (
        find_contamination(
            make_documents_df(spark, rows), items_df, answer_column="answer"
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.contaminated, row.answer_found) for row in actual] == [
        (True, True),
        (False, False),
        (False, False),
    ]
    assert actual[0].overlap == pytest.approx(2 / 3)


def test_flags_long_verbatim_excerpt_at_any_offset(spark):
    short = [f"s{i}" for i in range(59)]
    long = [f"l{i}" for i in range(128)]
    excerpts = [
        (short[:41], [1]),
        (long[20:108], [2, 3]),
        (short[9:21], []),
        (long[58:70], []),
    ]
    excerpts += [(long[i : i + 13], [2, 3]) for i in range(116)]
    cases = [
        (words(i, i % 37) + excerpt + words(-i, i % 3), ids)
        for i, (excerpt, ids) in enumerate(excerpts)
    ]
    # An n-gram match must not cross document or benchmark item boundaries.
    cases += [
        (short[:7], []),
        (short[7:14], []),
        (short[-7:] + long[:7], []),
        (long[-7:] + long[:7], []),
    ]
    docs_df = make_documents_df(
        spark, [(doc_id, " ".join(text)) for doc_id, (text, _) in enumerate(cases)]
    )
    items_df = make_benchmark_df(
        spark, enumerate(map(" ".join, (short, long, long)), 1)
    )
    actual = find_contamination(docs_df, items_df).orderBy("doc_id").collect()
    assert [row.item_ids for row in actual] == [ids for _, ids in cases]
    assert actual[0].overlap == pytest.approx(41 / 59)
    assert actual[0].cosine == pytest.approx((41 / 59) ** 0.5, abs=0.05)
    assert {row.overlap for row in actual[4:120]} == {13 / 64}
    assert sorted(
        row.doc_id for row in drop_contaminated(docs_df, items_df).collect()
    ) == [2, 3, 120, 121, 122, 123]


def test_flags_paraphrase_from_middle_of_long_item(spark):
    item = [f"q{i}" for i in range(128)]
    docs_df = make_documents_df(
        spark, [(1, " ".join(make_paraphrase(item[20:108], 6))), (2, prose(2, 100))]
    )
    actual = (
        find_contamination(docs_df, make_benchmark_df(spark, [(7, " ".join(item))]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.item_ids for row in actual] == [[7], []]


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    short = prose("short", 15)
    long = words("long", 200)
    items = [
        (1, short),
        (2, short),
        (2, short),
        (3, " ".join(long)),
        (4, None),
        (5, ""),
        (6, "the"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, short.upper().replace(" ", ",\n")),
        (3, prose(3, 50)),
    ]
    rows += [
        (4, f"{prose(4, 200_000)} {' '.join(long[100:])}"),
        (None, short),
        (None, short),
        (5, prose(5, 100_000)),
    ]
    docs_df, items = with_conflicting_columns(
        make_documents_df(spark, rows)
    ), make_benchmark_df(spark, items)
    actual = sorted(
        (row.doc_id or 0, row.item_ids)
        for row in find_contamination(docs_df, items).collect()
    )
    assert actual == [
        (0, [1, 2]),
        (0, [1, 2]),
        (1, []),
        (2, []),
        (3, []),
        (3, [1, 2]),
        (4, [3]),
        (5, []),
    ]
    clean_df = drop_contaminated(docs_df, items)
    assert clean_df.columns == docs_df.columns and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [1, 2, 3, 5]


def test_handles_empty_inputs(spark):
    result_df = find_contamination(
        make_documents_df(spark, [(1, "text")]), make_benchmark_df(spark, [])
    )
    assert result_df.collect() == [(1, False, [], 0, 0, False)]
    assert (
        find_contamination(
            make_documents_df(spark, []),
            make_benchmark_df(spark, [(None, prose(0, 20))]),
        ).collect()
        == []
    )
