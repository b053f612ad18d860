import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import make_documents_df, prose, with_conflicting_columns, words
from underwright.llm import near_dedup
from underwright.llm.components import connected_components
from underwright.llm.minhash import shingle_sets, minhash_signatures
from underwright.llm.near_dedup import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from underwright.sources.tables import create_local_table, scratch


def shingles(text: str) -> set[tuple]:
    tokens = text.lower().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}


def reference_components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for src, dst in edges:
        min_label, max_label = sorted((labels[src], labels[dst]))
        labels = {
            node: min_label if label == max_label else label
            for node, label in labels.items()
        }
    return labels


def apply_random_edits(
    tokens: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    edited = list(tokens)
    for _ in range(num_edits):
        edited[rng.randrange(len(edited))] = f"edit{rng.randrange(10**6)}"
    return edited


@pytest.mark.parametrize("length", [12, 60, 3000])
def test_minhash_estimates_jaccard_similarity_even_with_mostly_empty_bins(length):
    errors = []
    for seed in range(40):
        pair = (
            prose(seed, length),
            f"{prose(seed, length * 3 // 4)} {prose(-seed - 1, length // 4)}",
        )
        signature_a, signature_b = minhash_signatures(
            *shingle_sets(pa.array(pair), 5), 192
        )
        shingles_a, shingles_b = map(shingles, pair)
        errors.append(
            (signature_a == signature_b).mean()
            - len(shingles_a & shingles_b) / len(shingles_a | shingles_b)
        )
        assert signature_a.all()
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.06


def test_connected_components_on_long_shuffled_chains(spark):
    nodes = random.Random(0).sample(range(1000), 120)
    edges = [pair for i, pair in enumerate(zip(nodes, nodes[1:])) if i % 60 != 59] + [
        (nodes[0], nodes[0])
    ]
    with scratch(spark) as store:
        actual = dict(
            connected_components(
                create_local_table(spark, edges, "a long, b long"), store
            ).collect()
        )
    assert actual == {
        node: label
        for node, label in reference_components(nodes, edges).items()
        if label != node
    }


@pytest.mark.parametrize("tile_bytes", [12_000, 2 << 20])
def test_clusters_near_threshold_match_brute_force(spark, tile_bytes):
    rng = random.Random(1)
    texts = [
        apply_random_edits(words(cluster, 120), rng.randrange(1, 4), rng)
        for cluster in range(3)
        for _ in range(30)
    ]
    texts += [words(0, 120)] * 3 + [
        apply_random_edits(text, 1, rng) for text in texts[::2]
    ]
    for _ in range(15):
        texts.append(apply_random_edits(texts[-1], 1, rng))
    rng.shuffle(texts)
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    sets = [shingles(text) for _, text in rows]
    pairs = combinations(range(len(sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    expected = reference_components(range(len(sets)), edges)
    actual = find_near_duplicates(
        make_documents_df(spark, rows), MinHashConfig(0.85, tile_bytes=tile_bytes)
    ).collect()
    assert sorted(actual) == [
        (node, len(sets[node]), label, node == label)
        for node, label in expected.items()
    ]


def test_templated_pages_cluster_exactly_without_all_pairs_comparison(
    spark, monkeypatch
):
    rng = random.Random(2)
    template = words("template", 150)
    texts = [template + words(page, rng.randrange(30, 60)) for page in range(400)]
    texts += [
        text + words(-i, rng.randrange(25, 60)) for i, text in enumerate(texts[:100], 1)
    ]
    texts += [template + words(f"brief{page}", 8 + page) for page in range(24)]
    rng.shuffle(texts)
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    sets = [shingles(text) for _, text in rows]
    pairs = combinations(range(len(sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    candidate_counts = []
    original_confirmed_links = near_dedup._confirmed_links

    def confirmed_links_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_confirmed_links(candidates_df, *args)

    monkeypatch.setattr(near_dedup, "_confirmed_links", confirmed_links_spy)
    actual = find_near_duplicates(
        make_documents_df(spark, rows), MinHashConfig(tile_bytes=10_000)
    ).collect()
    assert {row.doc_id: row.component_id for row in actual} == reference_components(
        range(len(sets)), edges
    )
    assert len(edges) > 100 and sum(candidate_counts) < 10 * len(rows)


def test_edge_case_rows_and_threshold_boundary(spark):
    tokens = [f"t{i}" for i in range(104)]
    long_text = prose("long", 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two\tWORDS"),
        (6, "É a"),
        (7, "é a"),
    ]
    rows += [
        (8, " ".join(tokens)),
        (9, " ".join(tokens[:89])),
        (10, " ".join(tokens[16:])),
    ]
    rows += [
        (11, long_text),
        (12, f"other start {long_text}"),
        (13, long_text[: len(long_text) // 2]),
    ]
    rows += [(14, "twice"), (14, "twice"), (None, "twice"), (None, "alone")]
    actual = find_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows)), MinHashConfig(0.85)
    ).collect()
    duplicate_of = {5: 4, 9: 8, 12: 11}
    expected = [
        (doc_id, duplicate_of.get(doc_id, doc_id), doc_id not in duplicate_of)
        for doc_id, _ in rows[:-2]
    ]
    expected += [(None, 14, False), (None, None, True)]
    assert Counter(
        (row.doc_id, row.component_id, row.kept) for row in actual
    ) == Counter(expected)
    assert [size for _, size in sorted(row[:2] for row in actual if row.doc_id)][
        :8
    ] == [0, 0, 0, 1, 1, 1, 1, 100]


def test_dedup_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [
        (3, prose(0, 200)),
        (3, prose(0, 200)),
        (5, prose(0, 201)),
        (6, prose(1, 200)),
        (7, None),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted((row.doc_id, row._key) for row in deduped_df.collect()) == [
        (3, "extra"),
        (6, "extra"),
        (7, "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []
