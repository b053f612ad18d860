"""Cross-entropy difference scoring (Moore and Lewis, 2010): how much closer a text is to the target than to the corpus.

Two word-bigram models share the same vocabulary, smoothing and total count. The target model is trained on the target
documents and the background model on all documents. The vocabulary and bigram counts grow with the corpus, so only the
vocabulary head (the most frequent words) is broadcast. The corpus is encoded once, in chunks. Counts of the remaining
(tail) words are pre-aggregated per chunk, hash-partitioned into shards, summed and joined back to the chunks, which use
them to find the words that occur more than once in the target. Bigrams are counted the same way. Pre-aggregation limits
skew: a shard receives each word or bigram at most once per chunk, regardless of its frequency. All counts are exact up
to 64-bit hash collisions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from underwright.functions.permutations import mix64
from underwright.llm.arrays import (
    lengths_to_offsets,
    run_starts,
    from_blobs,
    from_lists,
    to_numpy,
    row_indices,
    concat_ranges,
    to_blobs,
    to_lists,
    to_structs,
)
from underwright.llm.tables import column, steps, string_column
from underwright.llm.text import WordSpans, split_batches, split_words, text_slices
from underwright.session import get_shuffle_partitions
from underwright.sources.tables import materialize

# Reserved token IDs for text boundaries and out-of-vocabulary words. Vocabulary IDs start after them.
_BOUNDARY, _UNKNOWN, _FIRST_WORD = 0, 1, 2

_SHARD_TOKENS = 1 << 21
_MODELS = ("target", "background")
_DOCS_TYPE = "array<struct<id: bigint, is_target: boolean, n_tokens: bigint>>"
_CHUNKS_SCHEMA = f"chunk bigint, docs {_DOCS_TYPE}, tokens binary, words binary"
_RESOLVED_CHUNKS_SCHEMA = f"{_CHUNKS_SCHEMA}, target binary, background binary"
_LOCAL_COUNTS_SCHEMA = (
    "chunk bigint, shard bigint, keys binary, target binary, background binary"
)
_CORPUS_COUNTS_SCHEMA = "chunk bigint, shard bigint, target binary, background binary"
_SCORES_SCHEMA = "id bigint, is_target boolean, n_tokens bigint, target_loss double, background_loss double"


def _tokenize(texts: pa.Array) -> WordSpans:
    return split_words(pc.utf8_lower(texts))


def _count_words(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, chunk_bytes):
        words, counts = np.unique(_tokenize(batch["text"]).hashes(), return_counts=True)
        yield pa.record_batch({"word": words.view(np.int64), "n": counts})


def _pack(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.BinaryArray:
    """Serialize to one blob per row (a single blob without ``offsets``), byte-shuffled so high bytes compress well."""
    byte_matrix = values.view(np.uint8).reshape(-1, values.itemsize)
    row_offsets = [0, len(values)] if offsets is None else offsets.tolist()
    return pa.array(
        [byte_matrix[start:stop].T.tobytes() for start, stop in pairwise(row_offsets)],
        pa.binary(),
    )


def _unpack(
    blobs: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    packed, offsets = from_blobs(blobs, dtype)
    byte_matrix = np.empty((len(packed), packed.itemsize), np.uint8)
    for start, stop in pairwise(offsets.tolist()):
        byte_matrix[start:stop] = (
            packed[start:stop].view(np.uint8).reshape(packed.itemsize, stop - start).T
        )
    return byte_matrix.ravel().view(dtype), offsets


@dataclass(frozen=True)
class _VocabularyLayout:
    """The sizes of the vocabulary and its head, and the hash partitioning of words and bigrams into shards."""

    size: int
    head: int
    shards: int

    def shard(self, keys: np.ndarray) -> np.ndarray:
        return (mix64(keys.astype(np.uint64)) % np.uint64(self.shards)).astype(
            np.min_scalar_type(self.shards)
        )


class _Chunk:
    """One row of the encoded corpus. Each non-blank text ends with a boundary token, which also starts the next text.

    Head token IDs are global. Higher IDs are local to the chunk and refer to the word hashes in ``words``.
    """

    def __init__(self, row: pa.RecordBatch | pa.Table, layout: _VocabularyLayout):
        self.number = row["chunk"][0]
        self.docs, _ = from_lists(row["docs"])
        self.tokens = _unpack(row["tokens"], np.uint32)[0].astype(np.int64)
        self.words, _ = _unpack(row["words"], np.uint64)
        self.lengths = to_numpy(self.docs.field("n_tokens"))
        self.doc = row_indices(lengths_to_offsets(self.lengths))
        self.in_target = to_numpy(self.docs.field("is_target"))[self.doc]
        self.layout = layout

    def distinct_bigrams(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct bigram keys, which are consistent across chunks, and each token's index into them."""
        pairs, inverse = np.unique(
            np.roll(self.tokens, 1) << 32 | self.tokens, return_inverse=True
        )
        head_ids = np.arange(self.layout.head, dtype=np.uint64)
        left_keys = np.concatenate((head_ids << 32, mix64(self.words)))
        right_keys = np.concatenate((head_ids, self.words))
        return left_keys[pairs >> 32] + right_keys[pairs & 0xFFFFFFFF], inverse

    def local_counts(
        self, keys: np.ndarray, key_indices: np.ndarray, in_target: np.ndarray
    ) -> pa.RecordBatch:
        """Count each key's occurrences in ``key_indices`` and return one row of keys and counts per shard."""
        shard_ids = self.layout.shard(keys)
        order = np.argsort(shard_ids, kind="stable")
        starts = np.flatnonzero(run_starts(shard_ids[order]))
        offsets = np.append(starts, len(order))
        counts = {
            name: _pack(
                np.bincount(indices, minlength=len(order))[order].astype(np.uint32),
                offsets,
            )
            for name, indices in zip(_MODELS, (key_indices[in_target], key_indices))
        }
        grouping_keys = {
            "chunk": pa.repeat(self.number, len(starts)),
            "shard": shard_ids[order[starts]].astype(np.int64),
        }
        return pa.record_batch(
            {**grouping_keys, "keys": _pack(keys[order], offsets), **counts}
        )

    def corpus_counts(self, keys: np.ndarray, answers: pa.Table) -> np.ndarray:
        """Return each key's target count (row 0) and corpus count (row 1) from the shard totals in ``answers``."""
        answers = answers.sort_by("shard")
        order = np.argsort(self.layout.shard(keys), kind="stable")
        counts = np.empty((2, len(keys)), np.int64)
        for model, name in enumerate(_MODELS):
            counts[model, order] = _unpack(answers[name], np.int64)[0]
        return counts

    def within_document(self, values: np.ndarray) -> np.ndarray:
        """For each token, count the tokens in its document that have the same value."""
        _, inverse, counts = np.unique(
            self.doc << 32 | values, return_inverse=True, return_counts=True
        )
        return counts[inverse]


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(batch.num_rows))


def _encode(
    batches: Iterable[pa.RecordBatch], head: Broadcast, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    head_index = pd.Index(head.value)

    def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = _tokenize(texts)
        return words.hashes(), words.counts

    for chunk_index, batch in enumerate(split_batches(batches, chunk_bytes)):
        parts = [
            hash_words(batch["text"][text_slice])
            for text_slice in text_slices(batch["text"])
        ]
        hashes, counts = (np.concatenate(values) for values in zip(*parts))
        word_ids = head_index.get_indexer(hashes.view(np.int64))
        tail_ids, tail_hashes = pd.factorize(hashes[word_ids < 0])
        word_ids[word_ids < 0] = len(head_index) + tail_ids
        lengths = counts + (counts > 0)
        tokens = np.full(lengths.sum(), _BOUNDARY, np.uint32)
        tokens[concat_ranges(lengths_to_offsets(lengths)[:-1], counts)] = (
            word_ids + _FIRST_WORD
        )
        docs = to_structs(
            id=batch["id"], is_target=batch["is_target"], n_tokens=lengths
        )
        yield pa.record_batch(
            {
                "chunk": [TaskContext.get().partitionId() << 32 | chunk_index],
                "docs": to_lists(docs, lengths_to_offsets([len(docs)])),
                "tokens": _pack(tokens),
                "words": _pack(tail_hashes),
            }
        )


def _count_tail_words(
    batches: Iterable[pa.RecordBatch], layout: _VocabularyLayout
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        chunk = _Chunk(row, layout)
        is_tail = chunk.tokens >= layout.head
        yield chunk.local_counts(
            chunk.words, chunk.tokens[is_tail] - layout.head, chunk.in_target[is_tail]
        )


def _resolve_tail_words(
    row: pa.Table, answers: pa.Table, layout: _VocabularyLayout
) -> pa.Table:
    """Keep tail words seen at least twice in the target, with their global counts. Map the rest to ``_UNKNOWN``."""
    chunk = _Chunk(row, layout)
    counts = chunk.corpus_counts(chunk.words, answers)
    in_vocab = counts[0] > 1
    token_map = np.append(
        np.arange(layout.head),
        np.where(in_vocab, layout.head + np.cumsum(in_vocab) - 1, _UNKNOWN),
    )
    encoded = {
        "tokens": _pack(token_map.astype(np.uint32)[chunk.tokens]),
        "words": _pack(chunk.words[in_vocab]),
    }
    totals = {name: _pack(values[in_vocab]) for name, values in zip(_MODELS, counts)}
    return pa.table({"chunk": row["chunk"], "docs": row["docs"], **encoded, **totals})


def _count_tokens(
    batches: Iterable[pa.RecordBatch], layout: _VocabularyLayout
) -> Iterator[pa.RecordBatch]:
    target, background = np.zeros((2, layout.head + 1), np.int64)
    for row in _iter_rows(batches):
        chunk = _Chunk(row, layout)
        tokens = np.minimum(chunk.tokens, layout.head)
        target += np.bincount(tokens[chunk.in_target], minlength=len(target))
        background += np.bincount(tokens, minlength=len(background))
    seen = np.flatnonzero(background)
    yield pa.record_batch(
        {"token": seen, "target": target[seen], "background": background[seen]}
    )


def _count_bigrams(
    batches: Iterable[pa.RecordBatch], layout: _VocabularyLayout
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        chunk = _Chunk(row, layout)
        yield chunk.local_counts(*chunk.distinct_bigrams(), chunk.in_target)


def _sum_shard_counts(shard: pa.Table) -> pa.Table:
    """Sum a shard's partial counts and return the global counts for each chunk, preserving its key order."""
    keys, offsets = _unpack(shard["keys"], np.uint64)
    key_ids, _ = pd.factorize(keys)
    totals = {
        name: _pack(
            np.bincount(key_ids, _unpack(shard[name], np.uint32)[0]).astype(np.int64)[
                key_ids
            ],
            offsets,
        )
        for name in _MODELS
    }
    return pa.table({"chunk": shard["chunk"], "shard": shard["shard"], **totals})


def _exchange_counts(
    chunks: DataFrame,
    count_fn: Callable,
    finalize_fn: Callable,
    layout: _VocabularyLayout,
    schema: str,
) -> DataFrame:
    """Aggregate the partial counts from ``count_fn`` by shard, then call ``finalize_fn`` per chunk with its totals."""
    local_counts = chunks.mapInArrow(
        partial(count_fn, layout=layout), _LOCAL_COUNTS_SCHEMA
    )
    corpus_counts = local_counts.groupBy("shard").applyInArrow(
        _sum_shard_counts, _CORPUS_COUNTS_SCHEMA
    )
    cogrouped = chunks.groupBy("chunk").cogroup(corpus_counts.groupBy("chunk"))
    return cogrouped.applyInArrow(
        lambda row, counts: finalize_fn(row, counts, layout), schema
    )


def _score_chunk(
    row: pa.Table,
    answers: pa.Table,
    layout: _VocabularyLayout,
    unigrams: Broadcast,
    prior: float,
) -> pa.Table:
    chunk = _Chunk(row, layout)
    bigrams, bigram_indices = chunk.distinct_bigrams()
    bigram_counts = chunk.corpus_counts(bigrams, answers)
    totals = unigrams.value.sum(axis=1)
    prev_tokens = np.roll(chunk.tokens, 1)
    doc_bigram_counts = chunk.within_document(bigram_indices)
    doc_token_counts = chunk.within_document(chunk.tokens)
    doc_context_counts = np.where(
        prev_tokens == _BOUNDARY, 1, np.roll(doc_token_counts, 1)
    )
    doc_lengths = chunk.lengths[chunk.doc]
    target_total = totals[0] - chunk.in_target * doc_lengths

    def compute_loss(model: int, in_training: np.ndarray | bool) -> pa.Array:
        token_counts = np.append(
            unigrams.value[model, :-1], _unpack(row[_MODELS[model]], np.int64)[0]
        )
        scale = target_total / np.maximum(totals[model] - in_training * doc_lengths, 1)
        unigram_prob = (
            scale * (token_counts[chunk.tokens] - in_training * doc_token_counts) + 1
        ) / (target_total + layout.size)
        pair_count = scale * (
            bigram_counts[model, bigram_indices] - in_training * doc_bigram_counts
        )
        context_count = scale * (
            token_counts[prev_tokens] - in_training * doc_context_counts
        )
        bits = np.bincount(
            chunk.doc,
            -np.log2((pair_count + prior * unigram_prob) / (context_count + prior)),
            len(chunk.lengths),
        )
        return pa.array(bits / np.maximum(chunk.lengths, 1), mask=chunk.lengths == 0)

    doc_columns = {
        name: chunk.docs.field(name) for name in ("id", "is_target", "n_tokens")
    }
    return pa.table(
        {
            **doc_columns,
            "target_loss": compute_loss(0, chunk.in_target),
            "background_loss": compute_loss(1, True),
        }
    )


def _build_vocabulary(
    target: DataFrame, head_size: int, chunk_bytes: int
) -> tuple[int, np.ndarray]:
    """Return the number of words seen at least twice in the target, and hashes of the ``head_size`` most frequent."""
    local_counts = target.select("text").mapInArrow(
        partial(_count_words, chunk_bytes=chunk_bytes), "word bigint, n bigint"
    )
    with steps(target.sparkSession) as store:
        vocabulary = store(
            local_counts.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")
        )
        return vocabulary.count(), to_numpy(
            vocabulary.orderBy(F.desc("n"), "word").limit(head_size).toArrow()["word"]
        )


def _shard_count(chunks: DataFrame) -> int:
    n_tokens = (
        chunks.select(F.explode("docs.n_tokens").alias("n")).agg(F.sum("n")).first()[0]
        or 0
    )
    return max(get_shuffle_partitions(chunks.sparkSession), n_tokens // _SHARD_TOKENS)


def _unigram_counts(chunks: DataFrame, layout: _VocabularyLayout) -> np.ndarray:
    """Return target (row 0) and corpus (row 1) counts per head token, with the tail total in the last column."""
    local_counts = chunks.mapInArrow(
        partial(_count_tokens, layout=layout),
        "token bigint, target bigint, background bigint",
    )
    token_ids, *sums = (
        local_counts.groupBy("token").sum("target", "background").toArrow().columns
    )
    counts = np.zeros((2, layout.head + 1), np.int64)
    counts[:, to_numpy(token_ids)] = [to_numpy(values) for values in sums]
    return counts


def cross_entropy_difference(
    docs: DataFrame,
    is_target: Column,
    *,
    vocabulary_size: int = 65_536,
    prior: float = 1000.0,
    chunk_bytes: int = 4 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score each document as its loss under the target model minus its loss under the background model.

    Returns each row's ID, ``is_target``, ``n_tokens`` (words plus the end token), ``target_loss`` and
    ``background_loss`` in bits per token, and their difference ``score``. Lower scores are closer to the target.

    Text is lowercased and split on whitespace. The vocabulary has every word seen at least twice in the target, a
    boundary token, and an unknown token used to count and score all other words. The probability of ``w`` after ``v``
    is ``(count(v w) + prior * p(w)) / (count(v) + prior)``, where ``p`` is the add-one smoothed unigram model.
    Background counts are scaled to the target total. Scoring is leave-one-out: a row's own counts are excluded, so
    target rows have no advantage. ``vocabulary_size`` is the number of tokens to broadcast. The rest are looked up in
    shards, so it affects performance but not results.

    Texts without words have zero tokens and null losses; other texts are scored without truncation. A null
    ``is_target`` is treated as false, and all scores are 0 if there are no target rows. IDs are only passed through, so
    they may be null or duplicated. Duplicate rows are each counted and returned. Other columns are not read, and empty
    input gives empty output.
    """
    if vocabulary_size <= _FIRST_WORD or prior <= 0:
        raise ValueError(
            "the vocabulary needs room for a word, and the prior must be positive"
        )
    spark = docs.sparkSession
    corpus = docs.select(
        column(id_column).cast("long").alias("id"),
        F.coalesce(is_target, F.lit(False)).alias("is_target"),
        string_column(text_column).alias("text"),
    )
    n_words, head_words = _build_vocabulary(
        corpus.where("is_target"), vocabulary_size - _FIRST_WORD, chunk_bytes
    )
    encode = partial(
        _encode, head=spark.sparkContext.broadcast(head_words), chunk_bytes=chunk_bytes
    )
    with steps(spark) as store:
        with steps(spark) as store_temp:
            encoded = store_temp(corpus.mapInArrow(encode, _CHUNKS_SCHEMA))
            layout = _VocabularyLayout(
                n_words + _FIRST_WORD,
                len(head_words) + _FIRST_WORD,
                _shard_count(encoded),
            )
            chunks = store(
                _exchange_counts(
                    encoded,
                    _count_tail_words,
                    _resolve_tail_words,
                    layout,
                    _RESOLVED_CHUNKS_SCHEMA,
                )
            )

        unigrams = spark.sparkContext.broadcast(_unigram_counts(chunks, layout))
        score_fn = partial(_score_chunk, unigrams=unigrams, prior=prior)
        losses = materialize(
            _exchange_counts(chunks, _count_bigrams, score_fn, layout, _SCORES_SCHEMA)
        )
    scored = losses.withColumn("score", F.col("target_loss") - F.col("background_loss"))
    return scored.withColumnRenamed("id", id_column)
