"""Vectorized tokenization and word hashing for Arrow batches, without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from underwright.functions.permutations import GOLDEN_GAMMA, mix64
from underwright.llm.arrays import (
    lengths_to_offsets,
    from_blobs,
    to_numpy,
    chunk_row_ranges,
    concat_ranges,
)

# Small enough for a slice's intermediate arrays to fit in the CPU cache.
_SLICE_BYTES = 1 << 19

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_IS_TERM_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_SPACE_PADDING = np.full(8, ord(" "), np.uint8)


@dataclass(frozen=True)
class WordSpans:
    """A batch of tokenized texts. Word ``i`` is ``data[starts[i]:ends[i]]``; ``bounds`` holds per-text word offsets."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes in 8-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        heads = uint64_view[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        hashes = mix64(heads + lengths.view(np.uint64) * GOLDEN_GAMMA)
        long_word_ids = np.flatnonzero(lengths > 8)
        if len(long_word_ids):
            tail_counts = (lengths[long_word_ids] - 1) // 8
            word_ids = np.repeat(long_word_ids, tail_counts)
            offsets = 8 * concat_ranges(1, tail_counts)
            tails = uint64_view[self.starts[word_ids] + offsets] & _LOW_BYTE_MASKS.take(
                lengths[word_ids] - offsets, mode="clip"
            )
            tail_hashes = mix64(mix64(tails) + offsets.view(np.uint64))
            hashes[long_word_ids] = mix64(
                hashes[long_word_ids]
                + np.add.reduceat(tail_hashes, lengths_to_offsets(tail_counts)[:-1])
            )
        return hashes

    def excerpts(self, starts: np.ndarray, stops: np.ndarray) -> pa.StringArray:
        """Return the text of each word range ``[start, stop)``, preserving the whitespace between words."""
        content = self.data.tobytes()
        byte_ranges = zip(self.starts[starts].tolist(), self.ends[stops - 1].tolist())
        return pa.array(
            [content[start:end] for start, end in byte_ranges], pa.binary()
        ).view(pa.string())


def _pack_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts into one buffer, with a space before each and trailing padding for 8-byte reads."""
    data, bounds = from_blobs(
        pc.binary_join_element_wise("", texts.cast(pa.string()).fill_null(""), " "),
        np.uint8,
    )
    return np.concatenate((data, _SPACE_PADDING)), bounds


def _find_word_spans(
    data: np.ndarray, text_bounds: np.ndarray, in_word: np.ndarray
) -> WordSpans:
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = edges[0::2] + 1, edges[1::2] + 1
    return WordSpans(data, starts, ends, np.searchsorted(starts, text_bounds))


def split_words(texts: pa.Array) -> WordSpans:
    """Split on ASCII whitespace (space, and tab through carriage return). A null text has no words."""
    data, bounds = _pack_texts(texts)
    return _find_word_spans(
        data, bounds, (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    )


def split_terms(texts: pa.Array) -> WordSpans:
    """Lowercase and split on whitespace and punctuation, including typographic quotes and dashes."""
    data, bounds = _pack_texts(pc.utf8_lower(texts))
    in_word = _IS_TERM_BYTE.take(data)
    # In UTF-8, Latin-1 symbols start with C2, and general punctuation with E2 80 or E2 81.
    c2_positions = np.flatnonzero(data == 0xC2)
    e2_positions = np.flatnonzero(data == 0xE2)
    in_word[c2_positions[:, None] + np.arange(2)] = False
    in_word[e2_positions[data[e2_positions + 1] <= 0x81, None] + np.arange(3)] = False
    return _find_word_spans(data, bounds, in_word)


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Combine word hashes into one hash per sliding window of ``ngram_size`` words."""
    count = max(len(hashes) - ngram_size + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, ngram_size):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + count]
    return mix64(combined)


def text_slices(texts: pa.Array, target_bytes: int = _SLICE_BYTES) -> list[slice]:
    """Return consecutive row slices of about ``target_bytes`` each, or one empty slice for empty input."""
    bounds = lengths_to_offsets(to_numpy(pc.binary_length(texts).fill_null(0)) + 64)
    return [
        slice(start, stop) for start, stop in chunk_row_ranges(bounds, target_bytes)
    ] or [slice(0, 0)]


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the ``text`` column of each holds about ``target_bytes``."""
    for batch in batches:
        if batch.num_rows:
            yield from (
                batch[row_slice]
                for row_slice in text_slices(batch["text"], target_bytes)
            )
