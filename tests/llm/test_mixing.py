import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import with_conflicting_columns
from underwright.llm import mixing
from underwright.llm.mixing import (
    capped_targets,
    sample_hypergeometric,
    mix_sources,
    shard_quotas,
)
from underwright.sources.tables import create_local_table


def table(spark, rows):
    return with_conflicting_columns(
        create_local_table(spark, rows, "doc_id long, text string, source string")
    )


def make_numbered_text(doc_id: int, num_words: int) -> str:
    return " ".join(f"{doc_id}:{i}" for i in range(num_words))


def test_redistributes_excess_from_capped_sources():
    assert capped_targets([10, 100, 1000, 0], [3, 1, 2, 3], 1.5, 2) == [
        20,
        200,
        1445,
        0,
    ]
    assert capped_targets([100, 100, 100], [1, 2, 0], 1, 5) == [100, 200, 0]
    assert capped_targets([10, 20], [1, 1], 9, 2) == [20, 40]


def test_sampling_is_hypergeometric_and_supports_large_counts():
    rng = np.random.default_rng(0)
    counts = np.array([2, 3, 5])
    frequencies = Counter(
        tuple(sample_hypergeometric(counts, 4, rng)) for _ in range(10_000)
    )
    for sample, freq in frequencies.items():
        assert freq / 10_000 == pytest.approx(
            math.prod(map(math.comb, counts, sample)) / math.comb(10, 4), abs=0.015
        )
    assert (
        sample_hypergeometric(np.array([10**12, 3 * 10**12]), 10**12, rng).sum()
        == 10**12
    )


def test_shard_quotas_assign_each_sample_once_to_balanced_shards():
    quotas = np.array([500, 0, 37, 1])
    offsets, counts = map(
        np.array, zip(*(shard_quotas(quotas, shard, 13, seed=5) for shard in range(13)))
    )
    assert (counts.sum(axis=0) == quotas).all() and (
        offsets == counts.cumsum(axis=0) - counts
    ).all()
    assert np.ptp(counts.sum(axis=1)) <= 1


def test_mix_meets_word_targets_regardless_of_partitioning(spark):
    rows = [
        (
            i,
            make_numbered_text(i, 1 + i * 7 % 90),
            ["a", "b", "b", "b", "c", "c", None][i % 7],
        )
        for i in range(140)
    ]
    source_by_doc = {doc_id: source for doc_id, _, source in rows}
    docs_df = table(spark, rows)
    options = {
        "weights": {"a": 5, "b": 1, "c": 2},
        "share": 1.0,
        "block_words": 32,
        "shard_blocks": 20,
    }
    mix = mix_sources(docs_df, **options)
    usage = mix.uptake().collect()
    chunks = mix.texts().collect()

    word_counts = Counter(word for chunk in chunks for word in chunk.text.split())
    words_per_doc = Counter(
        int(word.partition(":")[0]) for word in word_counts.elements()
    )
    assert words_per_doc == Counter({row.doc_id: row.taken for row in usage}) and len(
        usage
    ) == len(rows)
    for source, expected_repeats in {
        "a": {2},
        "b": {0, 1},
        "c": {1, 2},
        None: {0},
    }.items():
        source_rows = [row for row in usage if source_by_doc[row.doc_id] == source]
        assert abs(sum(row.taken for row in source_rows) - source_rows[0].target) <= 0.5
        assert {
            word_counts[f"{row.doc_id}:{i}"]
            for row in source_rows
            for i in range(row.size)
        } == expected_repeats

    assert all(
        chunk.text.split()[0] == f"{chunk.doc_id}:{chunk.place.first_word}"
        for chunk in chunks
    )
    shards = {chunk.place.shard for chunk in chunks}
    assert len(shards) > 5
    for shard in shards:
        shard_chunks = [chunk for chunk in chunks if chunk.place.shard == shard]
        assert (
            shard_chunks == sorted(shard_chunks, key=lambda c: c.place)
            and len({c.source for c in shard_chunks}) > 1
        )
    assert sorted(
        mix_sources(docs_df.repartition(5), **options).texts().collect()
    ) == sorted(chunks)
    assert sorted(mix_sources(docs_df, seed=1, **options).uptake().collect()) != sorted(
        usage
    )


def test_output_files_are_size_bounded_and_in_read_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(mixing, "_TASK_WORDS", 200)
    docs_df = table(
        spark,
        [
            (doc_id, make_numbered_text(doc_id, 50), "ab"[doc_id % 2])
            for doc_id in range(50)
        ],
    )
    mix_sources(docs_df, (1,), block_words=10, shard_blocks=10).texts().write.parquet(
        str(tmp_path / "mix")
    )
    places_per_file = [
        pq.read_table(path)["place"].to_pylist()
        for path in sorted(tmp_path.glob("mix/*.parquet"))
    ]
    assert [
        sum(place["n_words"] for place in places) for places in places_per_file
    ] == [200] * 12 + [100]
    order = [
        (place["shard"], place["position"])
        for places in places_per_file
        for place in places
    ]
    assert order == [divmod(block, 10) for block in range(250)]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, " ", "empty"),
        (3, "x y", "a"),
        (3, "x y", "a"),
        (None, "z", None),
    ]
    rows += [(4, make_numbered_text(4, 100_000), "é")]
    mix = mix_sources(table(spark, rows), (3, 1, 2), share=2)
    actual = sorted(
        (row.doc_id or 0, row.size, row.source_size, row.taken)
        for row in mix.uptake().collect()
    )
    assert actual == [
        (0, 1, 1, 2),
        (1, 0, 4, 0),
        (2, 0, 0, 0),
        *[(3, 2, 4, 4)] * 2,
        (4, 100_000, 100_000, 200_000),
    ]
    chunks = mix.texts().collect()
    assert [chunk.text for chunk in chunks if chunk.doc_id == 3] == ["x y"] * 4
    assert sum(len(chunk.text.split()) for chunk in chunks) == 200_010 and {
        chunk.key for chunk in chunks
    } == {"extra"}


def test_empty_input_produces_empty_mix(spark):
    mix = mix_sources(table(spark, []), (1,))
    assert mix.uptake().collect() == mix.texts().collect() == []
