"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. All filters use the same hash functions and are stored
slot by slot, one bit per language, so the bitwise AND of an n-gram's slots is a bitmask of the languages that contain
it. The predicted language is the one with the highest hit rate, corrected for its filter's false positive rate.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from underwright.functions.permutations import GOLDEN_GAMMA
from underwright.functions.sql import unique_column_name
from underwright.llm.arrays import lengths_to_offsets, to_numpy, row_indices, to_structs
from underwright.llm.tables import apply_text_kernel, steps, string_column
from underwright.llm.text import split_batches
from underwright.sources.tables import collect_at_most, create_local_table

UNDETERMINED = "und"

# The filters take 1 MiB per eight languages, so this limit bounds the broadcast size.
MAX_LANGUAGES = 2048
_SLOTS = 1 << 20
# An n-gram's slot indices are two non-overlapping bit fields of its hash.
_SLOT_SHIFTS = (44, 24)

_MAX_NGRAM_LENGTH = 5
_STRIDE = 1 << 16
_SEPARATOR = ord(" ")
_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters, most frequent first. Bit ``b`` of ``slices[p, slot]`` is for language ``8p + b``."""

    languages: tuple[str, ...]
    slices: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's filter from its fill ratio."""
        set_bits = np.ravel(
            [np.bincount(plane, minlength=256) @ _BITS for plane in self.slices]
        )
        return (set_bits[: len(self.languages)] / _SLOTS) ** len(_SLOT_SHIFTS)


def _normalize_code_points(code_points: np.ndarray) -> np.ndarray:
    """Lowercase letters and combining marks, and map all other code points to the separator."""
    lookup = np.bincount(code_points)
    present = np.flatnonzero(lookup)
    characters = map(chr, present.tolist())
    lookup[present] = [
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else _SEPARATOR
        for c in characters
    ]
    return lookup.view(np.uint64).take(code_points)


def _iter_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (text indices, hashes) for all n-grams of two or more characters with no interior separator."""
    texts = texts.fill_null("")
    offsets = lengths_to_offsets(to_numpy(pc.utf8_length(texts)) + 1)
    stream = " " + " ".join(texts.to_pylist()) + " " * _MAX_NGRAM_LENGTH
    for start in range(0, offsets[-1], _STRIDE):
        count = min(_STRIDE, offsets[-1] - start)
        code_points = _normalize_code_points(
            np.frombuffer(
                stream[start : start + count + _MAX_NGRAM_LENGTH].encode("utf-32-le"),
                "<u4",
            )
        )
        in_word = code_points != _SEPARATOR
        text_indices = row_indices(np.clip(offsets - start, 0, count))
        hashes = code_points[:count] * GOLDEN_GAMMA
        valid = in_word[:count] | in_word[1 : count + 1]
        for last in range(1, _MAX_NGRAM_LENGTH):
            hashes = (
                hashes ^ (hashes >> np.uint64(29)) ^ code_points[last : last + count]
            ) * GOLDEN_GAMMA
            valid_indices = np.flatnonzero(valid)
            yield text_indices.take(valid_indices), hashes.take(valid_indices).view(
                np.int64
            )
            valid &= in_word[last : last + count]


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            ngrams, counts = np.unique(
                np.concatenate([hashes for _, hashes in _iter_ngrams(texts)]),
                return_counts=True,
            )
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(ngrams)),
                    "gram": ngrams,
                    "n": counts,
                }
            )


def learn_languages(
    docs: DataFrame,
    *,
    sample_documents: int = 2000,
    min_rate: float = 1e-6,
    min_relative_rate: float = 0.25,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageFilters:
    """Train the filters on a hash-based sample of about ``sample_documents`` distinct full texts per language.

    An n-gram is added to a language's filter if its relative frequency there is at least ``min_rate`` and at least
    ``min_relative_rate`` times its highest in any language. This filters out foreign quotations in the training data.
    Rows with a null label or text are skipped and duplicates count once. With no valid rows, no languages are learned.
    """
    spark = docs.sparkSession
    labelled = docs.select(
        string_column(label_column).alias("label"),
        string_column(text_column).alias("text"),
    ).dropna()
    doc_counts = collect_at_most(
        labelled.groupBy("label").agg(F.approx_count_distinct("text")),
        MAX_LANGUAGES,
        "languages",
    )
    doc_counts.sort(key=lambda row: (-row[1], row[0]))
    fractions = [
        (label, index, sample_documents / max(count, 1))
        for index, (label, count) in enumerate(doc_counts)
    ]
    sample = (
        labelled.join(
            F.broadcast(
                create_local_table(
                    spark, fractions, "label string, language int, share double"
                )
            ),
            "label",
        )
        .filter(F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < F.col("share") * (1 << 40))
        .select("language", "text")
        .distinct()
    )
    with steps(spark) as store:
        ngrams = sample.mapInArrow(_count_ngrams, "language int, gram bigint, n bigint")
        counts = store(ngrams.groupBy("language", "gram").agg(F.sum("n").alias("n")))
        totals = F.broadcast(counts.groupBy("language").agg(F.sum("n").alias("total")))
        rate = F.col("n") / F.col("total")
        threshold = F.greatest(
            F.max(rate).over(Window.partitionBy("gram")) * min_relative_rate,
            F.lit(min_rate),
        )
        typical_ngrams = (
            counts.join(totals, "language")
            .withColumn("typical", rate >= threshold)
            .filter("typical")
        )
        slots = F.array(
            *(
                F.shiftright("gram", shift).bitwiseAND(_SLOTS - 1)
                for shift in _SLOT_SHIFTS
            )
        )
        cells = (
            typical_ngrams.select("language", F.explode(slots).alias("slot"))
            .groupBy(
                (F.shiftright("language", 3) * _SLOTS + F.col("slot"))
                .cast("int")
                .alias("cell")
            )
            .agg(F.expr("smallint(bit_or(shiftleft(1, language % 8))) AS mask"))
            .toArrow()
        )
    slices = np.zeros((-(-len(doc_counts) // 8), _SLOTS), np.uint8)
    slices.ravel()[to_numpy(cells["cell"])] = to_numpy(cells["mask"])
    return LanguageFilters(tuple(label for label, _ in doc_counts), slices)


def _predict_languages(
    texts: pa.Array,
    languages: tuple[str, ...],
    slices: np.ndarray,
    fp_rates: np.ndarray,
) -> pa.StructArray:
    n_texts = len(texts)
    if not languages:
        return to_structs(
            lang=pa.repeat(UNDETERMINED, n_texts), score=np.zeros(n_texts)
        )
    hits = np.zeros((n_texts, len(slices), 8))
    ngram_counts = np.zeros(n_texts)
    for text_indices, hashes in _iter_ngrams(texts):
        if not len(text_indices):
            continue
        slots = [(hashes >> shift) & (_SLOTS - 1) for shift in _SLOT_SHIFTS]
        rows = slice(text_indices[0], text_indices[-1] + 1)
        bin_offsets = (text_indices - text_indices[0]) << 8
        for plane_index, plane in enumerate(slices):
            masks = np.bitwise_and.reduce([plane.take(slot) for slot in slots])
            mask_counts = np.bincount(
                bin_offsets + masks, minlength=bin_offsets[-1] + 256
            ).reshape(-1, 256)
            hits[rows, plane_index] += mask_counts @ _BITS
        ngram_counts[rows] += mask_counts.sum(axis=1)

    hit_rates = (
        hits.reshape(n_texts, 8 * len(slices))[:, : len(languages)]
        / np.maximum(ngram_counts, 1)[:, None]
    )
    scores = (hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9)
    has_letter = to_numpy(pc.match_substring_regex(texts, r"\pL").fill_null(False))
    labels = pa.array([*languages, UNDETERMINED]).take(
        np.where(has_letter, scores.argmax(axis=1), len(languages))
    )
    return to_structs(
        lang=labels, score=np.where(has_letter, scores.max(axis=1).clip(0, 1), 0.0)
    )


def identify_languages(
    docs: DataFrame,
    filters: LanguageFilters,
    *,
    text_column: str = "text",
    output: str = "language",
) -> DataFrame:
    """Add a struct column ``output`` with the predicted ``lang`` and its ``score``, the fraction of n-grams matched.

    Predictions depend only on the text, which is never truncated, so duplicate rows get the same result. Ties go to the
    language that was more frequent in training. The result is ``und`` with score 0 if the text is null or has no
    letters, or if no languages were learned. An existing ``output`` column is replaced, other columns are preserved,
    and empty input gives empty output.
    """
    languages = filters.languages
    fp_rates = filters.false_positive_rates()
    slices = docs.sparkSession.sparkContext.broadcast(filters.slices)

    def predict(texts: pa.Array) -> pa.Array:
        return _predict_languages(texts, languages, slices.value, fp_rates)

    return docs.withColumn(
        output,
        apply_text_kernel(
            predict, "lang string, score double", string_column(text_column)
        ),
    )


def keep_known_languages(
    docs: DataFrame,
    filters: LanguageFilters,
    min_score: float = 0.2,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Filter to rows whose text contains a letter and scores at least ``min_score`` for a learned language.

    If no languages were learned, texts cannot be scored, so only rows without a letter are dropped.
    """
    if not filters.languages:
        return docs.filter(string_column(text_column).rlike(r"\p{L}"))
    temp_column = unique_column_name(docs, "language")
    identified = identify_languages(
        docs, filters, text_column=text_column, output=temp_column
    )
    return identified.filter(
        (F.col(temp_column)["lang"] != UNDETERMINED)
        & (F.col(temp_column)["score"] >= min_score)
    ).drop(temp_column)
