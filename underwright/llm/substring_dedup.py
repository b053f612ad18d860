"""Substring deduplication by relative Lempel-Ziv parsing, using the corpus as its own reference.

Factorizing every document against every reference block would be quadratic, so blocks are partitioned by content. A
window's *anchor* is its minimizer (the smallest hash among its short word n-grams), and a *passage* is a run of windows
with the same anchor. Identical windows have identical anchors. Passages are partitioned into blocks by anchor, so a
passage can only have a long factor in its own block, and a passage with a unique anchor has none.

Each block is indexed by a suffix array and its passages are factorized greedily against it. A greedy parse skips
windows that cross a factor boundary, so those are looked up too. An anchor too frequent for one block is salted across
several, whose distinct windows are then shuffled by fingerprint to find cross-block duplicates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from underwright.functions.sql import unique_column_name
from underwright.llm.arrays import (
    lengths_to_offsets,
    run_starts,
    from_lists,
    to_numpy,
    row_indices,
    concat_ranges,
    to_lists,
    to_structs,
    rebatch_by_group,
)
from underwright.llm.tables import (
    KEY_TYPE,
    select_keyed_texts,
    apply_text_kernel,
    row_key,
    steps,
    string_column,
)
from underwright.llm.text import ngram_hashes, split_batches, split_words
from underwright.sources.tables import materialize

_SPANS_TYPE = "array<struct<start: int, stop: int>>"
_RESULT_SCHEMA = f"text string, n_words bigint, n_removed bigint, spans {_SPANS_TYPE}"
_ANCHORED_SCHEMA = (
    f"key {KEY_TYPE}, passages array<struct<anchor: bigint, start: int, stop: int>>"
)
_PASSAGES_SCHEMA = f"key {KEY_TYPE}, start int, anchor bigint, salt int, text string"
_FACTORS_SCHEMA = (
    f"key {KEY_TYPE}, start int, stop int, anchor bigint, fingerprint bigint"
)


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of ``width`` values."""
    positions = np.arange(len(values), dtype=np.int32)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        right_is_smaller = values[step:] < values[:-step]
        positions = positions[:-step] + right_is_smaller * (
            positions[step:] - positions[:-step]
        )
        values = np.minimum(values[step:], values[:-step])
        covered += step
    return positions


def _anchor_passages(
    batches: Iterable[pa.RecordBatch], window: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Group each text's windows into passages by anchor. A passage never contains two identical windows."""
    for batch in split_batches(batches):
        words = split_words(batch["text"])
        ngrams = ngram_hashes(words.hashes(), anchor_words)
        window_starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - window + 1, 0)
        )
        anchor_positions = _sliding_argmin(ngrams, window - anchor_words + 1)[
            window_starts
        ]
        passage_starts = np.flatnonzero(run_starts(anchor_positions))
        bounds = np.searchsorted(window_starts[passage_starts], words.bounds)
        start = window_starts[passage_starts] - words.bounds[row_indices(bounds)]
        stop = start + np.diff(passage_starts, append=len(window_starts)) + window - 1
        anchor = ngrams[anchor_positions[passage_starts]].view(np.int64)
        passages = to_structs(
            anchor=anchor, start=start.astype(np.int32), stop=stop.astype(np.int32)
        )
        yield pa.record_batch(
            {"key": batch["key"], "passages": to_lists(passages, bounds)}
        )


def _extract_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = split_words(batch["text"])
        passages, bounds = from_lists(batch["passages"])
        row_ids = row_indices(bounds)
        starts, stops = (
            words.bounds[row_ids] + to_numpy(passages.field(name))
            for name in ("start", "stop")
        )
        fields = {name: passages.field(name) for name in ("start", "anchor", "salt")}
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_ids),
                **fields,
                "text": words.excerpts(starts, stops),
            }
        )


class _ReferenceBlock:
    """A suffix array over the deduplicated passages of one block.

    ``longest[position]`` is the length of the longest word sequence starting at ``position`` that also occurs elsewhere
    in the block. Only positions with at least one full window remaining in their passage are indexed.
    """

    def __init__(self, passages: pa.Array, window: int):
        encoded = passages.dictionary_encode()
        words = split_words(encoded.dictionary)
        dict_indices = to_numpy(encoded.indices)
        self.window, self.hashes = window, words.hashes()
        self.begins = words.bounds[dict_indices]
        self.ends = words.bounds[dict_indices + 1]

        # Terminate each passage with a unique sentinel so that matches cannot cross passage boundaries.
        passage_ids = row_indices(words.bounds)
        width = int(words.counts.max()) + 1
        symbols = -1 - np.arange(
            len(passage_ids) + len(words.counts) + width, dtype=np.int32
        )
        symbols[np.arange(len(passage_ids)) + passage_ids] = to_numpy(
            pa.array(self.hashes).dictionary_encode().indices
        )
        suffix_starts = concat_ranges(words.bounds[:-1], words.counts - window + 1)
        suffixes = sliding_window_view(symbols, width)[
            suffix_starts + passage_ids[suffix_starts]
        ]
        order = np.argsort(suffixes.view(f"S{suffixes.itemsize * width}").ravel())
        suffixes = suffixes[order]
        lcp = np.pad((suffixes[1:] != suffixes[:-1]).argmax(axis=1), 1)
        self.longest = np.zeros(len(passage_ids), np.int64)
        self.longest[suffix_starts[order]] = np.maximum(lcp[:-1], lcp[1:])
        duplicate_starts = suffix_starts[
            np.bincount(dict_indices)[passage_ids[suffix_starts]] > 1
        ]
        self.longest[duplicate_starts] = (
            words.bounds[passage_ids[duplicate_starts] + 1] - duplicate_starts
        )

    def long_factors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Parse all passages at once. Return passage id, offset and length of factors at least one window long."""
        passage_ids = np.arange(len(self.begins))
        cursor = self.begins
        factors = []
        while len(passage_ids):
            lengths = self.longest[cursor]
            is_long = lengths >= self.window
            factors.append(
                (
                    passage_ids[is_long],
                    (cursor - self.begins[passage_ids])[is_long],
                    lengths[is_long],
                )
            )
            # Resume at the first window that crosses the factor's end rather than at the end itself.
            cursor = cursor + np.maximum(lengths - self.window, 0) + 1
            is_active = cursor + self.window <= self.ends[passage_ids]
            passage_ids = passage_ids[is_active]
            cursor = cursor[is_active]
        return tuple(np.concatenate(part) for part in zip(*factors))

    def distinct_windows(
        self, passages: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return passage id, offset and fingerprint for one occurrence of each distinct window in ``passages``."""
        passages = passages[np.unique(self.begins[passages], return_index=True)[1]]
        counts = self.ends[passages] - self.begins[passages] - self.window + 1
        passage_ids = np.repeat(passages, counts)
        offsets = concat_ranges(0, counts)
        fingerprints = ngram_hashes(self.hashes, self.window)[
            self.begins[passage_ids] + offsets
        ]
        fingerprints, first_indices = np.unique(fingerprints, return_index=True)
        return (
            passage_ids[first_indices],
            offsets[first_indices],
            fingerprints.view(np.int64),
        )


def _factorize_blocks(
    batches: Iterable[pa.RecordBatch], window: int, block_passages: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's duplicate spans, plus fingerprinted windows of salted anchors for cross-block matching."""

    def build_span_batch(
        block: pa.RecordBatch,
        passage_ids: np.ndarray,
        offsets: np.ndarray,
        length,
        fingerprints=None,
    ):
        start = (to_numpy(block["start"])[passage_ids] + offsets).astype(np.int32)
        span = {
            "key": block["key"].take(passage_ids),
            "start": start,
            "stop": (start + length).astype(np.int32),
        }
        if fingerprints is None:
            return pa.record_batch(
                span
                | dict.fromkeys(
                    ("anchor", "fingerprint"), pa.nulls(len(start), pa.int64())
                )
            )
        return pa.record_batch(
            span
            | {"anchor": block["anchor"].take(passage_ids), "fingerprint": fingerprints}
        )

    for block in rebatch_by_group(batches, "together", block_passages):
        reference = _ReferenceBlock(block["text"], window)
        yield build_span_batch(block, *reference.long_factors())
        salted_ids = np.flatnonzero(to_numpy(block["salt"].is_valid()))
        if len(salted_ids):
            passage_ids, offsets, fingerprints = reference.distinct_windows(salted_ids)
            yield build_span_batch(block, passage_ids, offsets, window, fingerprints)


def _duplicate_spans(
    texts: DataFrame, window: int, anchor_words: int, block_passages: int
) -> DataFrame:
    """Return ``(key, spans)`` for each text that has duplicate spans. The spans may overlap."""
    with steps(texts.sparkSession) as store:
        anchored = texts.mapInArrow(
            partial(_anchor_passages, window=window, anchor_words=anchor_words),
            _ANCHORED_SCHEMA,
        )
        passages = store(anchored).select("key", F.inline("passages"))
        duplicate_anchors = store(
            passages.groupBy("anchor").count().filter("count > 1")
        )

        n_blocks = F.ceil(F.col("count") / block_passages)
        salt = (
            F.when(n_blocks > 1, F.pmod(F.xxhash64("key", "start"), n_blocks))
            .cast("int")
            .alias("salt")
        )
        candidates = (
            passages.join(duplicate_anchors.hint("shuffle_hash"), "anchor")
            .groupBy("key")
            .agg(
                F.collect_set(F.struct("anchor", salt, "start", "stop")).alias(
                    "passages"
                )
            )
        )
        factors = store(
            texts.join(store(candidates).hint("shuffle_hash"), "key")
            .mapInArrow(_extract_passages, _PASSAGES_SCHEMA)
            .repartition("anchor", "salt")
            .sortWithinPartitions("anchor", "salt")
            .withColumn("together", F.when(F.col("salt").isNull(), F.col("anchor")))
            .mapInArrow(
                partial(
                    _factorize_blocks, window=window, block_passages=block_passages
                ),
                _FACTORS_SCHEMA,
            )
        )

        salted_windows = factors.filter("fingerprint IS NOT NULL")
        duplicate_fingerprints = store(
            salted_windows.groupBy("anchor", "fingerprint").count().filter("count > 1")
        )
        cross_block_spans = salted_windows.join(
            duplicate_fingerprints, ["anchor", "fingerprint"], "left_semi"
        )
        spans = factors.filter("fingerprint IS NULL").unionByName(cross_block_spans)
        return materialize(
            spans.groupBy("key").agg(
                F.collect_set(F.struct("start", "stop")).alias("spans")
            )
        )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    flat_spans, bounds = from_lists(spans)
    text_offsets, total_words = words.bounds[row_indices(bounds)], len(words.starts)
    start_counts, stop_counts = (
        np.bincount(
            text_offsets + to_numpy(flat_spans.field(name)), minlength=total_words + 1
        )
        for name in ("start", "stop")
    )
    is_removed = np.cumsum(start_counts - stop_counts) > 0

    is_run_start = run_starts(is_removed)
    is_run_start[words.bounds] = True
    run_bounds = np.flatnonzero(is_run_start)
    starts = run_bounds[:-1]
    stops = run_bounds[1:]
    drop_mask = is_removed[run_bounds[:-1]]
    retained_segments = to_lists(
        words.excerpts(starts[~drop_mask], stops[~drop_mask]),
        np.searchsorted(starts[~drop_mask], words.bounds),
    )
    span_bounds = np.searchsorted(starts[drop_mask], words.bounds)
    text_offsets = words.bounds[row_indices(span_bounds)]
    merged_spans = to_structs(
        start=(starts[drop_mask] - text_offsets).astype(np.int32),
        stop=(stops[drop_mask] - text_offsets).astype(np.int32),
    )
    n_removed = np.diff(lengths_to_offsets((stops - starts)[drop_mask])[span_bounds])
    text = pc.if_else(n_removed > 0, pc.binary_join(retained_segments, " "), texts)
    return to_structs(
        text=text,
        n_words=words.counts,
        n_removed=n_removed,
        spans=to_lists(merged_spans, span_bounds),
    )


def find_duplicate_substrings(
    docs: DataFrame,
    window: int = 35,
    *,
    anchor_words: int = 10,
    block_passages: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
    output: str = "repeats",
) -> DataFrame:
    """Find every sequence of ``window`` words that occurs more than once, within or across documents.

    Adds the struct column ``output`` with ``n_words``, ``n_removed``, the removed ``spans`` as word offsets (``stop``
    exclusive), and the deduplicated ``text``, in which each interior span is replaced by one space. All occurrences are
    removed, so no tie-breaking is needed. Words are split on ASCII whitespace and compared by 64-bit hash without
    normalization. ``anchor_words`` and ``block_passages`` affect performance only.

    Texts with no duplicates, including null and empty ones, are returned unchanged. Long texts are not truncated.
    Null and duplicate ids are supported, and identical rows count as duplicates of each other. An existing ``output``
    column is overwritten, all other columns are preserved, and empty input produces empty output.
    """
    if min(window, anchor_words, block_passages) < 1:
        raise ValueError("window, anchor_words and block_passages must be positive")
    texts = select_keyed_texts(docs, id_column, text_column)
    key_column = unique_column_name(docs, f"{output}_key")
    spans_column = unique_column_name(docs, f"{output}_spans")
    spans_df = _duplicate_spans(
        texts, window, min(anchor_words, window), block_passages
    ).toDF(key_column, spans_column)
    joined = docs.join(
        spans_df.hint("shuffle_hash"),
        row_key(id_column, text_column) == spans_df[0],
        "left",
    )
    return joined.withColumn(
        output,
        apply_text_kernel(
            _remove_spans, _RESULT_SCHEMA, string_column(text_column), spans_df[1]
        ),
    ).drop(key_column, spans_column)


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 35,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the spans found by ``find_duplicate_substrings`` from each document.

    Documents with all their words removed are dropped. Documents that had no words to begin with are kept.
    """
    result_column = unique_column_name(docs, "repeats")
    annotated = find_duplicate_substrings(
        docs, window, id_column=id_column, text_column=text_column, output=result_column
    )
    result = F.col(result_column)
    retained = annotated.filter(
        (result["n_removed"] == 0) | (result["n_removed"] < result["n_words"])
    )
    return retained.withColumn(text_column, result["text"]).drop(result_column)
