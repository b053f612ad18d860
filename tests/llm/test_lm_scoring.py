import math
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.llm.corpus import prose, with_conflicting_columns
from underwright.llm.lm_scoring import cross_entropy_difference
from underwright.sources.tables import create_local_table

PRIOR = 20.0


def score(spark, rows, **options):
    docs_df = with_conflicting_columns(
        create_local_table(spark, rows, "doc_id long, text string, good boolean")
    )
    return cross_entropy_difference(docs_df, F.col("good"), prior=PRIOR, **options)


def brute_force_scores(rows):
    """Yield leave-one-out reference scores by retraining both models for each row on all other rows."""
    tokenized = [(text or "").lower().split() for _, text, _ in rows]
    word_counts = Counter(
        word for tokens, row in zip(tokenized, rows) if row[2] for word in tokens
    )
    vocab_size = sum(count > 1 for count in word_counts.values()) + 2
    bigrams = [
        (
            list(pairwise([0, *(w if word_counts[w] > 1 else 1 for w in tokens), 0]))
            if tokens
            else []
        )
        for tokens in tokenized
    ]
    for i, (doc_id, _, is_target) in enumerate(rows):
        train_indices = [j for j in range(len(rows)) if j != i]
        target = [pair for j in train_indices if rows[j][2] for pair in bigrams[j]]
        losses = []
        for training in (target, [pair for j in train_indices for pair in bigrams[j]]):
            bigram_counts, unigram_counts, scale = (
                Counter(training),
                Counter(w for _, w in training),
                len(target) / len(training),
            )
            unigram_probs = {
                w: (scale * unigram_counts[w] + 1) / (len(target) + vocab_size)
                for _, w in bigrams[i]
            }
            probs = [
                (scale * bigram_counts[v, w] + PRIOR * unigram_probs[w])
                / (scale * unigram_counts[v] + PRIOR)
                for v, w in bigrams[i]
            ]
            losses.append(
                -math.fsum(map(math.log2, probs)) / len(probs) if probs else None
            )
        yield doc_id, bool(is_target), len(bigrams[i]), *losses, (
            losses[0] - losses[1] if bigrams[i] else None
        )


@pytest.mark.parametrize("chunk_bytes", [600, 4 << 20])
def test_scores_match_leave_one_out_reference(spark, many_tasks, chunk_bytes):
    rows = [
        (doc_id, prose(doc_id, 20 + 9 * doc_id), doc_id % 3 == 0)
        for doc_id in range(20)
    ]
    rows += [
        (30, None, True),
        (31, " ", False),
        (None, "THE\nOf", None),
        rows[3],
        (32, prose("long", 30_000), False),
    ]
    assert_rows_equal(
        score(spark, rows, chunk_bytes=chunk_bytes), brute_force_scores(rows)
    )


@pytest.mark.parametrize("vocabulary_size, chunk_bytes", [(3, 600), (12, 4 << 20)])
def test_preserves_counts_for_words_outside_broadcast_vocabulary(
    spark, many_tasks, vocabulary_size, chunk_bytes
):
    rows = [
        (doc_id, prose(doc_id, 20 + 9 * doc_id), doc_id % 3 == 0)
        for doc_id in range(20)
    ]
    rows += [(30, None, True), (31, "the " * 400, False), rows[3]]
    assert_rows_equal(
        score(spark, rows, vocabulary_size=vocabulary_size, chunk_bytes=chunk_bytes),
        brute_force_scores(rows),
    )


def test_distinguishes_rare_from_corrupted_words_in_large_vocabulary(spark):
    frequent_words = " ".join(f"f{i}" for i in range(66_000))
    rows = [(doc_id, frequent_words, True) for doc_id in range(3)] + [
        (3, "rare words rare words", True)
    ]
    # The corrupted words are synthetic.
    rows += [(4, "rare words", False), (5, "rare&&& words&&&", False)]
    actual = {row.doc_id: row for row in score(spark, rows).collect()}
    assert actual[4].target_loss < actual[5].target_loss


def test_separates_unlabelled_texts_by_word_order_in_small_vocabulary(spark):
    def make_sequence_text(start: int, step: int) -> str:
        return " ".join(f"n{(start + step * i) % 50}" for i in range(100))

    rows = [
        (doc_id, make_sequence_text(doc_id, 1 if doc_id < 30 else -1), doc_id < 20)
        for doc_id in range(90)
    ]
    scores = {
        row.doc_id: row.score
        for row in score(spark, rows, vocabulary_size=42).collect()
    }
    assert (
        max(scores[doc_id] for doc_id in range(20, 30))
        < 0
        < min(scores[doc_id] for doc_id in range(30, 90))
    )


def test_handles_empty_target_set_and_empty_input(spark):
    assert [
        row.score
        for row in score(spark, [(1, "a b a", False), (2, "a c", None)]).collect()
    ] == [0, 0]
    assert score(spark, [(1, None, True)]).collect() == [(1, True, 0, None, None, None)]
    assert score(spark, []).collect() == []
