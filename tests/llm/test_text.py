import re
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from underwright.llm.arrays import from_blobs, to_blobs, rebatch_by_group
from underwright.llm.text import split_terms, split_words, text_slices

TEXTS = st.lists(
    st.none() | st.text("ab \t\n\x0b\x00\x1f\xa0é😀", max_size=60), max_size=6
)


def to_word_lists(tokenized) -> list[list[str]]:
    positions = np.arange(len(tokenized.starts))
    all_words = tokenized.excerpts(positions, positions + 1).to_pylist()
    return [all_words[start:stop] for start, stop in pairwise(tokenized.bounds)]


@given(TEXTS)
@settings(deadline=None, database=None)
def test_words_are_split_on_ascii_whitespace_and_hashed_by_content(texts):
    tokenized = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [re.findall(r"[^\x20\x09-\x0d]+", text or "") for text in texts]
    assert to_word_lists(tokenized) == expected
    all_words = [word for doc_words in expected for word in doc_words]
    hashes = tokenized.hashes().tolist()
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


def test_long_word_hashes_depend_on_every_byte_and_on_chunk_order():
    long_words = ["x" * i + "y" + "x" * (70 - i) for i in range(71)]
    long_words += ["h" * 8 + "a" * 8 + "b" * 8, "h" * 8 + "b" * 8 + "a" * 8]
    assert len(set(split_words(pa.array(long_words)).hashes())) == len(long_words)


def test_terms_ignore_case_and_punctuation():
    assert to_word_lists(split_terms(pa.array(["¿Qué? “ÉTÉ”—it’s\xa042, ok."]))) == [
        ["qué", "été", "it", "s", "42", "ok"]
    ]


def test_slices_cover_all_texts_in_order():
    texts = pa.array([None, "x" * 5000, "", "y" * 300, "z"] * 5)
    assert [
        text for text_slice in text_slices(texts, 1000) for text in texts[text_slice]
    ] == list(texts)


def test_blobs_round_trip_after_slicing():
    values, offsets = from_blobs(
        to_blobs(np.arange(6, dtype=np.uint16), np.array([0, 1, 1, 4, 6]))[1:],
        np.uint16,
    )
    assert (values.tolist(), offsets.tolist()) == ([1, 2, 3, 4, 5], [0, 0, 3, 5])


def test_rebatching_keeps_groups_intact_except_for_null_keys():
    keys = [1] * 7 + [2, 3, 3] + [None] * 9 + [0, 0, 4]
    batches = [
        pa.record_batch({"k": pa.array(keys[i : i + 3], pa.int64())})
        for i in range(0, len(keys), 3)
    ]
    keys_per_batch = [
        batch["k"].to_pylist() for batch in rebatch_by_group(batches, "k", 2)
    ]
    assert sum(keys_per_batch, []) == keys
    group_keys = [
        key
        for batch_keys in keys_per_batch
        for key, _ in groupby(batch_keys)
        if key is not None
    ]
    assert group_keys == [1, 2, 3, 0, 4]
    assert max(batch_keys.count(None) for batch_keys in keys_per_batch) <= 3
