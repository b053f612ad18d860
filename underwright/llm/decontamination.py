"""Detect verbatim and paraphrased benchmark contamination in a corpus using latent semantic retrieval.

Benchmark items are split into passages and weighted by TF-IDF, with frequencies computed over the whole corpus. A
randomised SVD of the benchmark and corpus passages defines a latent space. Sliding windows over each document are
projected into it and compared with the items by cosine similarity. Candidates are verified by word-level longest common
subsequence (LCS), with a lower threshold if the item's answer appears nearby. An excerpt may cover too little of its
passage to pass either check, so long exact n-grams are also looked up by hash and match at any position in an item.

The benchmark is processed in blocks of bounded size, each with its own latent space. A group of blocks shares three
corpus scans, one each for frequencies, weights and search. The corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from underwright.functions.sql import unique_column_name
from underwright.llm.arrays import (
    lengths_to_offsets,
    run_starts,
    to_numpy,
    row_indices,
    chunk_row_ranges,
    concat_ranges,
    to_lists,
)
from underwright.llm.svd import right_singular_vectors
from underwright.llm.tables import (
    KEY_TYPE,
    column,
    with_join_hint,
    select_keyed_texts,
    row_key,
    steps,
    string_column,
)
from underwright.llm.text import WordSpans, ngram_hashes, split_batches, split_terms
from underwright.sources.tables import Store, create_local_table, materialize

# The bit-parallel LCS uses one bit per word, so an item passage must fit in a 64-bit integer.
_ITEM_PASSAGE_WORDS = 64
_CORPUS_PASSAGE_WORDS = 32
# Windows consist of fixed-size cells and span one more cell than the passage they are compared with.
_CELL_WORDS = 16
_MAX_WINDOW_CELLS = _ITEM_PASSAGE_WORDS // _CELL_WORDS + 1
# Number of words around a window to search for the answer. Items without an answer use their last words instead.
_ANSWER_SEARCH_WORDS = 64
_CLOSING_WORDS = 3

_CELLS_PER_BATCH = 512
_CANDIDATES_PER_BATCH = 2048
_NGRAMS_PER_BATCH = 1 << 18
_SPARSE_ROWS_SCHEMA = "columns array<int>, values array<float>"
_BLOCK_ROWS_SCHEMA = f"{_SPARSE_ROWS_SCHEMA}, block bigint"
_MATCHES_SCHEMA = f"key {KEY_TYPE}, item_id bigint, cosine double, overlap double, answer_found boolean"


@dataclass(frozen=True)
class LatentSearchConfig:
    """Settings for candidate retrieval and verification.

    A window is a candidate if its cosine similarity to a passage is at least ``min_cosine``. The window's latent norm
    is floored at the passage's norm so that a few shared stop words do not produce a candidate. A candidate is
    confirmed if it contains ``min_overlap`` of the passage's words in order, or ``answered_overlap`` of them plus the
    answer. Both cases require at least ``min_words`` matching words. A text containing ``min_run`` consecutive words of
    an item is confirmed regardless of cosine similarity and overlap.

    Each latent space has ``rank`` dimensions and is fitted on ``block_chars`` characters of the benchmark plus the
    whole corpus, or about ``sample_passages`` corpus passages if set. Each task holds ``blocks_per_scan`` latent
    spaces, which affects performance but not results.
    """

    rank: int = 128
    sample_passages: int | None = None
    block_chars: int = 128_000
    min_cosine: float = 0.35
    min_overlap: float = 0.7
    answered_overlap: float = 0.5
    min_words: int = 6
    blocks_per_scan: int = 8
    min_run: int = 13

    def __post_init__(self) -> None:
        if min(self.rank, self.block_chars, self.blocks_per_scan, self.min_run) < 1:
            raise ValueError(
                "rank, block_chars, blocks_per_scan and min_run must be positive"
            )


class _BenchmarkBlock:
    """A tokenized benchmark block: its vocabulary, and its passages as rows of term ids padded with -2."""

    def __init__(self, block: pa.Table):
        words, answers = (
            split_terms(block[name].combine_chunks()) for name in ("text", "answer")
        )
        hashes = words.hashes()
        self.ids = block["item_id"].combine_chunks()
        self.vocabulary = pd.Index(np.unique(hashes))
        pairs = zip(
            np.split(hashes, words.bounds[1:-1]),
            np.split(answers.hashes(), answers.bounds[1:-1]),
        )
        self.answers = [
            answer if len(answer) else text[-_CLOSING_WORDS:] for text, answer in pairs
        ]
        chunk_counts = -(-words.counts // _ITEM_PASSAGE_WORDS)
        # Use a stride of half a chunk so that every chunk boundary is covered by a passage.
        passage_counts = np.maximum(2 * chunk_counts - 1, 0)
        self.item = row_indices(lengths_to_offsets(passage_counts))
        num_words = words.counts[self.item]
        index = concat_ranges(0, passage_counts)
        num_strides = 2 * chunk_counts[self.item]
        self.lengths = (
            num_words * (index + 2) // num_strides - num_words * index // num_strides
        )
        self.starts = words.bounds[self.item] + num_words * index // num_strides
        self.hashes, self.bounds = hashes, words.bounds
        terms = self.vocabulary.get_indexer(hashes)
        self.passages = np.full((len(self.item), _ITEM_PASSAGE_WORDS), -2, np.int32)
        self.passages[np.arange(_ITEM_PASSAGE_WORDS) < self.lengths[:, None]] = terms[
            concat_ranges(self.starts, self.lengths)
        ]

    def term_counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return _term_counts(
            self.passages, np.arange(len(self.item))[:, None], len(self.item)
        )


def _term_counts(
    terms: np.ndarray, passage_idx: np.ndarray, num_passages: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count in-vocabulary terms per passage, returning term ids, counts and row offsets in CSR layout."""
    pairs, counts = np.unique(
        (passage_idx << 32 | terms)[terms >= 0], return_counts=True
    )
    return (
        pairs & 0xFFFFFFFF,
        counts,
        np.searchsorted(pairs, np.arange(num_passages + 1) << 32),
    )


def _corpus_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    """Split texts into passages, returning each word's hash and passage index, and the number of passages."""
    words = split_terms(texts)
    offsets = lengths_to_offsets(-(-words.counts // _CORPUS_PASSAGE_WORDS))
    passage_idx = (
        concat_ranges(offsets[:-1] * _CORPUS_PASSAGE_WORDS, words.counts)
        // _CORPUS_PASSAGE_WORDS
    )
    return words.hashes(), passage_idx, offsets[-1]


def _count_passages(
    batches: Iterable[pa.RecordBatch], hashes: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Count the passages containing each term. The total passage count is emitted as term -1."""
    vocabulary = pd.Index(hashes.value)
    counts = np.zeros(len(vocabulary) + 1, np.int64)
    for batch in split_batches(batches):
        word_hashes, *passages = _corpus_passages(batch["text"])
        terms, _, offsets = _term_counts(vocabulary.get_indexer(word_hashes), *passages)
        counts += np.bincount(terms + 1, minlength=len(counts))
        counts[0] += len(offsets) - 1
    nonzero_idx = np.flatnonzero(counts)
    yield pa.record_batch({"term": nonzero_idx - 1, "n": counts[nonzero_idx]})


def _tf_idf(
    terms: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
    idf: np.ndarray,
    norm: float,
) -> pa.RecordBatch:
    values = counts * idf[terms]
    row_idx = row_indices(offsets)
    values *= norm / np.sqrt(np.bincount(row_idx, values**2))[row_idx]
    entries = {"columns": terms.astype(np.int32), "values": values.astype(np.float32)}
    return pa.record_batch(
        {name: to_lists(array, offsets) for name, array in entries.items()}
    )


def _passage_frequencies(
    texts: DataFrame, blocks: Sequence[pa.Table]
) -> tuple[pd.Series, float]:
    """Return the number of corpus passages containing each block term, indexed by hash, and the total passage count."""
    hashes = _BenchmarkBlock(pa.concat_tables(blocks)).vocabulary.to_numpy()
    broadcast_hashes = texts.sparkSession.sparkContext.broadcast(hashes)
    partial_counts = texts.select("text").mapInArrow(
        partial(_count_passages, hashes=broadcast_hashes), "term bigint, n bigint"
    )
    terms, sums = partial_counts.groupBy("term").sum("n").toArrow().columns
    broadcast_hashes.destroy()
    counts = np.zeros(len(hashes) + 1)
    counts[to_numpy(terms)] = to_numpy(sums)
    return pd.Series(counts[:-1], hashes), max(counts[-1], 1)


def _sample_texts(texts: DataFrame, share: float) -> DataFrame:
    """Sample a fraction of whole texts deterministically by key hash, or return all of them if ``share`` is 1."""
    return (
        texts
        if share == 1
        else texts.where(
            F.pmod(F.xxhash64("key"), F.lit(1 << 40)) < float(share * (1 << 40))
        )
    )


def _idf(items: _BenchmarkBlock, frequencies: pd.Series, total: float) -> np.ndarray:
    # Include the benchmark passages to down-weight wording that all items share.
    doc_freqs = frequencies.loc[items.vocabulary].to_numpy() + np.bincount(
        items.term_counts()[0]
    )
    return np.log((total + len(items.item) + 2) / (doc_freqs + 1))


def _with_block_id(rows: pa.RecordBatch, block: int) -> pa.RecordBatch:
    return rows.append_column("block", pa.array(np.full(rows.num_rows, block)))


def _term_vectors(
    texts: DataFrame, blocks: Sequence[pa.Table], config: LatentSearchConfig
) -> list[np.ndarray]:
    """Fit a matrix of latent term vectors per block. The last row is zero and represents out-of-vocabulary words."""
    spark = texts.sparkSession
    tokenized_blocks = [_BenchmarkBlock(block) for block in blocks]
    frequencies, total = _passage_frequencies(texts, blocks)
    sample_size = (
        total if config.sample_passages is None else min(config.sample_passages, total)
    )
    idfs = [_idf(items, frequencies, total) for items in tokenized_blocks]
    # Scale the corpus rows so that their total weight equals that of the block's items.
    weights = [
        (items.vocabulary, idf, np.sqrt(len(items.item) / max(sample_size, 1)))
        for items, idf in zip(tokenized_blocks, idfs)
    ]

    def vectorize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            hashes, *passages = _corpus_passages(batch["text"])
            for block_id, (vocabulary, idf, norm) in enumerate(weights):
                yield _with_block_id(
                    _tf_idf(
                        *_term_counts(vocabulary.get_indexer(hashes), *passages),
                        idf,
                        norm,
                    ),
                    block_id,
                )

    vectors = []
    with steps(spark) as store:
        corpus = store(
            _sample_texts(texts, sample_size / total)
            .select("text")
            .mapInArrow(vectorize, _BLOCK_ROWS_SCHEMA)
        )
        for block_id, (items, idf) in enumerate(zip(tokenized_blocks, idfs)):
            item_rows = spark.createDataFrame(
                pa.table(_tf_idf(*items.term_counts(), idf, 1.0)), _SPARSE_ROWS_SCHEMA
            )
            rows = (
                corpus.where(F.col("block") == block_id)
                .drop("block")
                .union(item_rows.coalesce(1))
            )
            vectors.append(
                idf[:, None] * right_singular_vectors(rows, len(idf), config.rank)
            )
    return [np.pad(matrix, ((0, 1), (0, 0))).astype(np.float32) for matrix in vectors]


def common_subsequence_lengths(passages: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """Compute the LCS length between each 64-term passage and its region, using a bit-parallel algorithm."""
    equal = regions.T[:, :, None] == passages
    unmatched = np.full(len(passages), ~np.uint64(0))
    for mask in np.ascontiguousarray(
        np.packbits(equal, axis=2, bitorder="little")
    ).view("<u8")[:, :, 0]:
        unmatched = (unmatched + (unmatched & mask)) | (unmatched & ~mask)
    return (
        np.unpackbits((~unmatched).view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=1, dtype=np.int64)
    )


def _extract_regions(
    terms: np.ndarray, cell_idx: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Return the terms of the ``widths`` cells starting at each ``cell_idx``, as rows padded with -1."""
    regions = sliding_window_view(terms, widths.max() * _CELL_WORDS)[
        cell_idx * _CELL_WORDS
    ]
    regions[np.arange(regions.shape[1]) >= widths[:, None] * _CELL_WORDS] = -1
    return regions


class _NgramIndex:
    """Inverted index from each ``width``-word n-gram in a block's items to the last passage starting at or before it."""

    def __init__(self, items: _BenchmarkBlock, width: int):
        positions = concat_ranges(
            items.bounds[:-1], np.maximum(np.diff(items.bounds) - width + 1, 0)
        )
        hashes = ngram_hashes(items.hashes, width)
        positions = positions[np.argsort(hashes[positions])]
        offsets = np.flatnonzero(run_starts(hashes[positions]))
        self.width = width
        self.known = pd.Index(hashes[positions[offsets]])
        self.bounds = np.append(offsets, len(positions))
        self.passage = np.searchsorted(items.starts, positions, "right") - 1
        self.offset = positions - items.starts[self.passage]

    def quoted_in(
        self, words: WordSpans, ngrams: np.ndarray, first_cells: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield start cell and passage indices of windows with an exact n-gram match, aligned to the passage start."""
        ngram_idx = self.known.get_indexer(ngrams)
        positions = np.flatnonzero(ngram_idx >= 0)
        text_idx = np.searchsorted(words.bounds, positions, "right") - 1
        in_bounds = positions + self.width <= words.bounds[text_idx + 1]
        ngram_idx, positions, text_idx = (
            x[in_bounds]
            for x in (
                ngram_idx[positions],
                positions - words.bounds[text_idx],
                text_idx,
            )
        )
        posting_counts = self.bounds[ngram_idx + 1] - self.bounds[ngram_idx]
        for start, stop in chunk_row_ranges(
            lengths_to_offsets(posting_counts), _NGRAMS_PER_BATCH
        ):
            hit_idx = np.repeat(np.arange(start, stop), posting_counts[start:stop])
            posting_idx = concat_ranges(
                self.bounds[ngram_idx[start:stop]], posting_counts[start:stop]
            )
            cell_idx = (
                first_cells[text_idx[hit_idx]]
                + np.maximum(positions[hit_idx] - self.offset[posting_idx], 0)
                // _CELL_WORDS
            )
            yield np.divmod(
                np.unique(cell_idx << 32 | self.passage[posting_idx]), 1 << 32
            )


class _Retriever:
    """Searches texts for the passages of one benchmark block."""

    def __init__(
        self,
        items: _BenchmarkBlock,
        term_vectors: np.ndarray,
        config: LatentSearchConfig,
    ):
        self.items = items
        self.term_vectors = term_vectors
        self.search = config
        vectors = self._project(np.maximum(items.passages, -1))
        self.norms = np.maximum(np.linalg.norm(vectors, axis=1), 1e-12)
        widths = -(-items.lengths // _CELL_WORDS) + 1
        passages_by_width = (
            np.flatnonzero(widths == width) for width in range(2, _MAX_WINDOW_CELLS + 1)
        )
        self.widths = widths
        self.vectors = vectors
        self.runs = _NgramIndex(items, config.min_run)
        self.directions = [
            (idx, (vectors[idx] / self.norms[idx, None]).T.copy())
            for idx in passages_by_width
        ]

    def _project(self, rows: np.ndarray) -> np.ndarray:
        vectors = self.term_vectors[rows[:, 0]]
        for terms in rows.T[1:]:
            vectors += self.term_vectors.take(terms, axis=0)
        return vectors

    def _candidates(
        self, cells: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the start cell, passage index and cosine similarity of windows that meet the similarity threshold."""
        for start in range(0, len(cells) - _MAX_WINDOW_CELLS + 1, _CELLS_PER_BATCH):
            vectors = self._project(
                cells[start : start + _CELLS_PER_BATCH + _MAX_WINDOW_CELLS - 1]
            )
            num_windows = len(vectors) - _MAX_WINDOW_CELLS + 1
            windows = vectors[:num_windows].copy()
            for offset, (passages, unit_vectors) in enumerate(self.directions, 1):
                windows += vectors[offset : offset + num_windows]
                projections = windows @ unit_vectors
                hit_idx = np.flatnonzero(
                    projections >= self.search.min_cosine * self.norms[passages]
                )
                window_idx, passage_idx = np.divmod(hit_idx, max(len(passages), 1))
                norms = np.sqrt(np.einsum("ij,ij->i", windows, windows))
                cosine = projections[window_idx, passage_idx] / norms[window_idx]
                is_similar = cosine >= self.search.min_cosine
                yield start + window_idx[is_similar], passages[
                    passage_idx[is_similar]
                ], cosine[is_similar]

    def _has_answer(self, hashes: np.ndarray, cell_idx: int, passage_idx: int) -> bool:
        answer = self.items.answers[self.items.item[passage_idx]]
        stop = (
            (cell_idx + self.widths[passage_idx]) * _CELL_WORDS
            + _ANSWER_SEARCH_WORDS
            + len(answer)
        )
        return (
            answer.tobytes()
            in hashes[
                max(cell_idx * _CELL_WORDS - _ANSWER_SEARCH_WORDS, 0) : stop
            ].tobytes()
        )

    def _cosines(
        self, terms: np.ndarray, cell_idx: np.ndarray, passage_idx: np.ndarray
    ) -> np.ndarray:
        windows = self._project(
            _extract_regions(terms, cell_idx, self.widths[passage_idx])
        )
        norms = (
            np.maximum(np.linalg.norm(windows, axis=1), 1e-12) * self.norms[passage_idx]
        )
        return np.einsum("ij,ij->i", windows, self.vectors[passage_idx]) / norms

    def matches(
        self, keys: pa.Array, words: WordSpans, hashes: np.ndarray, ngrams: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        # Pad each text with one empty cell before and a full window after, so that no window spans two texts.
        items, config = self.items, self.search
        cell_offsets = lengths_to_offsets(
            -(-words.counts // _CELL_WORDS) + _MAX_WINDOW_CELLS + 1
        )
        terms = np.full(cell_offsets[-1] * _CELL_WORDS, -1, np.int32)
        terms[concat_ranges((cell_offsets[:-1] + 1) * _CELL_WORDS, words.counts)] = (
            items.vocabulary.get_indexer(hashes)
        )
        cell_to_text = row_indices(cell_offsets)
        local_cell_idx = concat_ranges(-1, np.diff(cell_offsets))

        def verify(
            cell_idx: np.ndarray,
            passage_idx: np.ndarray,
            cosine: np.ndarray,
            is_exact: bool,
        ) -> pa.RecordBatch:
            text_idx = cell_to_text[cell_idx]
            regions = _extract_regions(
                terms, cell_idx - 1, self.widths[passage_idx] + 2
            )
            lcs_lengths = common_subsequence_lengths(
                items.passages[passage_idx], regions
            )
            overlap = np.where(
                (lcs_lengths >= config.min_words) | is_exact,
                lcs_lengths / items.lengths[passage_idx],
                0,
            )
            answer_found = np.zeros(len(cell_idx), bool)
            for i in np.flatnonzero(
                overlap >= min(config.answered_overlap, config.min_overlap)
            ):
                word_start, word_stop = words.bounds[text_idx[i] :][:2]
                answer_found[i] = self._has_answer(
                    hashes[word_start:word_stop],
                    local_cell_idx[cell_idx[i]],
                    passage_idx[i],
                )
            match_keys = {
                "key": keys.take(text_idx),
                "item_id": items.ids.take(items.item[passage_idx]),
            }
            scores = {
                "cosine": cosine.astype(float).clip(0, 1),
                "overlap": overlap,
                "answer_found": answer_found,
            }
            return pa.record_batch(match_keys | scores).filter(
                (overlap >= config.min_overlap) | answer_found | is_exact
            )

        candidates = [
            np.concatenate(part)
            for part in zip(*self._candidates(terms.reshape(-1, _CELL_WORDS)))
        ]
        has_words = (local_cell_idx >= 0) & (
            local_cell_idx * _CELL_WORDS < words.counts[cell_to_text]
        )
        valid_idx = np.flatnonzero(has_words[candidates[0]])
        for start in range(0, len(valid_idx), _CANDIDATES_PER_BATCH):
            yield verify(
                *(
                    values[valid_idx[start : start + _CANDIDATES_PER_BATCH]]
                    for values in candidates
                ),
                is_exact=False,
            )
        for exact_matches in self.runs.quoted_in(words, ngrams, cell_offsets + 1):
            for start in range(0, len(exact_matches[0]), _CANDIDATES_PER_BATCH):
                cell_idx, passage_idx = (
                    values[start : start + _CANDIDATES_PER_BATCH]
                    for values in exact_matches
                )
                yield verify(
                    cell_idx,
                    passage_idx,
                    self._cosines(terms, cell_idx, passage_idx),
                    is_exact=True,
                )


def _search_blocks(
    texts: DataFrame,
    latent_spaces: Sequence[tuple[pa.Table, np.ndarray]],
    config: LatentSearchConfig,
    store: Store,
) -> DataFrame:
    """Search for several blocks, each paired with its term vectors, in a single corpus scan."""
    broadcast_spaces = texts.sparkSession.sparkContext.broadcast(latent_spaces)

    def retrieve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        retrievers = [
            _Retriever(_BenchmarkBlock(block), vectors, config)
            for block, vectors in broadcast_spaces.value
        ]
        for batch in split_batches(batches):
            words = split_terms(batch["text"])
            hashes = words.hashes()
            ngrams = ngram_hashes(hashes, config.min_run)
            for retriever in retrievers:
                yield from retriever.matches(batch["key"], words, hashes, ngrams)

    matches = store(texts.mapInArrow(retrieve, _MATCHES_SCHEMA))
    broadcast_spaces.destroy()
    return matches


def _iter_benchmark_blocks(
    items: DataFrame, config: LatentSearchConfig
) -> Iterator[pa.Table]:
    """Yield the materialized items in blocks of about ``block_chars`` characters, skipping any too short to match."""
    total_chars = (
        items.agg(F.sum(F.length(F.concat_ws(" ", "text", "answer")) + 1)).first()[0]
        or 0
    )
    num_blocks = -(-total_chars // config.block_chars)
    for block_id in range(num_blocks):
        block = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        ).toArrow()
        block = block.filter(
            split_terms(block["text"].combine_chunks()).counts
            >= max(config.min_words, 1)
        )
        if block.num_rows:
            yield block


def _find_matches(
    texts: DataFrame,
    benchmark: DataFrame,
    config: LatentSearchConfig,
    answer_column: str | None,
) -> DataFrame:
    """Return one row per matching (text, item) pair, with the maximum of each score."""
    spark = texts.sparkSession
    answer = (
        string_column(answer_column) if answer_column else F.lit(None).cast("string")
    )
    items = benchmark.select(
        column("item_id").cast("long"), string_column("text"), answer.alias("answer")
    ).distinct()
    with steps(spark) as store:
        matches = [create_local_table(spark, [], _MATCHES_SCHEMA)]
        for blocks in batched(
            _iter_benchmark_blocks(store(items.where("text IS NOT NULL")), config),
            config.blocks_per_scan,
        ):
            vectors = _term_vectors(texts, blocks, config)
            matches.append(
                _search_blocks(texts, list(zip(blocks, vectors)), config, store)
            )
        max_scores = (
            F.max(name).alias(name) for name in ("overlap", "answer_found", "cosine")
        )
        return materialize(
            reduce(DataFrame.union, matches).groupBy("key", "item_id").agg(*max_scores)
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LatentSearchConfig = LatentSearchConfig(),
    *,
    answer_column: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find the items of ``benchmark`` (``item_id``, ``text``) that each document contains, verbatim or paraphrased.

    Returns the id, ``contaminated``, the sorted ``item_ids``, and the best scores across those items: ``overlap`` (the
    fraction of a passage's words found in order), ``cosine`` and ``answer_found`` (0, 0 and false for a clean row).
    Case and punctuation are ignored. Items over 64 words are split into equal passages with 50% overlap, any of which
    can match. Any ``min_run`` consecutive words of an item also match, even if other items share them. If
    ``answer_column`` is unset or null, the item is treated as a completion task whose answer is its last three words.

    Texts are never truncated, and null or empty texts are clean. Items that are null or shorter than ``min_words``
    never match, and tied items are all listed. Ids may be null or duplicated, and each duplicate row gets its own
    result. Other columns are not read. An empty corpus returns no rows, and an empty benchmark leaves every row clean.
    """
    texts = select_keyed_texts(docs, id_column, text_column)
    matches = (
        _find_matches(texts, benchmark, config, answer_column)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list("item_id")).alias("item_ids"),
            *(
                F.max(name).alias(name)
                for name in ("overlap", "cosine", "answer_found")
            ),
        )
    )
    return (
        texts.select("key")
        .join(matches, "key", "left")
        .select(
            F.col("key.id").alias(id_column),
            F.col("overlap").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array().cast("array<bigint>")).alias("item_ids"),
            F.coalesce("overlap", F.lit(0.0)).alias("overlap"),
            F.coalesce(F.round("cosine", 2), F.lit(0.0)).alias("cosine"),
            F.coalesce("answer_found", F.lit(False)).alias("answer_found"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LatentSearchConfig = LatentSearchConfig(),
    *,
    answer_column: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag and return the rest unchanged."""
    key_column = unique_column_name(docs, "key")
    matches = _find_matches(
        select_keyed_texts(docs, id_column, text_column),
        benchmark,
        config,
        answer_column,
    )
    contaminated_keys = with_join_hint(matches.select(F.col("key").alias(key_column)))
    return docs.join(
        contaminated_keys,
        row_key(id_column, text_column) == F.col(key_column),
        "left_anti",
    )
