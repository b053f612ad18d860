import random
from collections import Counter

import pytest

from tests.llm.corpus import make_documents_df, prose, with_conflicting_columns, words
from underwright.llm.substring_dedup import (
    find_duplicate_substrings,
    remove_duplicate_substrings,
)


def brute_force_removal_masks(
    texts: list[str | None], window: int
) -> dict[str | None, list[bool]]:
    tokenized = [(text or "").split() for text in texts]
    ngram_counts = Counter(
        tuple(tokens[i : i + window])
        for tokens in tokenized
        for i in range(len(tokens) - window + 1)
    )
    masks = {}
    for text, tokens in zip(texts, tokenized):
        masks[text] = [False] * len(tokens)
        for i in range(len(tokens) - window + 1):
            if ngram_counts[tuple(tokens[i : i + window])] > 1:
                masks[text][i : i + window] = [True] * window
    return masks


def assert_matches_brute_force(docs, rows, window, **options):
    expected_masks = brute_force_removal_masks([text for _, text in rows], window)
    actual = find_duplicate_substrings(docs, window, **options).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        tokens, mask = (row.text or "").split(), expected_masks[row.text]
        assert (row.repeats.n_words, row.repeats.n_removed) == (len(tokens), sum(mask))
        assert (row.repeats.text or "").split() == [
            token for token, is_removed in zip(tokens, mask) if not is_removed
        ]
        span_positions = [i for span in row.repeats.spans for i in range(*span)]
        assert span_positions == [i for i, is_removed in enumerate(mask) if is_removed]
        assert any(mask) or row.repeats.text == row.text


@pytest.mark.parametrize(
    ("window", "anchor_words", "block_passages"),
    [(12, 3, 4), (12, 5, 2048), (9, 9, 16)],
)
def test_two_word_vocabulary_matches_brute_force_across_block_sizes(
    spark, many_tasks, window, anchor_words, block_passages
):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(2 ** (window - 5)))))
        for doc_id in range(40)
    ]
    assert_matches_brute_force(
        make_documents_df(spark, rows),
        rows,
        window,
        anchor_words=anchor_words,
        block_passages=block_passages,
    )


def test_edge_case_rows_and_windows_crossing_factor_boundaries(spark):
    shared_words = words("shared", 50)
    short_passage = prose("short", 34)
    texts = [
        *(None, "", " \n\t", "one"),
        *(
            " ".join(shared_words),
            " ".join(shared_words[:40]),
            "\n\t".join(["x", *shared_words[12:], "y"]),
        ),
        *(f"a {short_passage} b", f"c {short_passage} d"),
        *("la " * 35, "na " * 36, "tic tac " * 300),
        f"{prose(1, 40)} between\n\nthem {prose(1, 40)}",
        f" {prose(2, 150_000)} {prose(3, 35)}\n",
        f"{prose(3, 35)} {prose(3, 35).upper()}",
    ]
    rows = [
        *enumerate(texts),
        (50, prose(4, 60)),
        (50, prose(4, 60)),
        (50, prose(5, 60)),
        (None, prose(1, 45)),
    ]
    assert_matches_brute_force(
        with_conflicting_columns(make_documents_df(spark, rows)), rows, 35
    )


def test_removal_preserves_columns_and_drops_only_fully_duplicated_documents(spark):
    passage = prose(0, 40)
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [(1, passage), (2, f"a\nb {passage}\nc"), (3, None), (4, "")]
        )
    )
    deduped_df = remove_duplicate_substrings(docs)
    assert deduped_df.columns == docs.columns
    assert {
        row.doc_id: (row.text, row.key, row._repeats) for row in deduped_df.collect()
    } == {
        2: ("a\nb c", "extra", "extra"),
        3: (None, "extra", "extra"),
        4: ("", "extra", "extra"),
    }


def test_empty_input_returns_no_rows(spark):
    assert find_duplicate_substrings(make_documents_df(spark, [])).collect() == []
