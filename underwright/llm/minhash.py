"""Task-local shingling, one-permutation MinHash, and exact Jaccard clustering of a bounded number of sets."""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from underwright.functions.permutations import GOLDEN_GAMMA, mix64
from underwright.llm.arrays import (
    lengths_to_offsets,
    run_starts,
    row_indices,
    concat_ranges,
)
from underwright.llm.text import ngram_hashes, split_words, text_slices


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, and the per-text offsets.

    Only ASCII letters are lowercased. A text under ``width`` words gives one shingle, or none if it has no words.
    """
    sets, sizes = [], []
    for text_slice in text_slices(texts):
        words = split_words(pc.ascii_lower(texts[text_slice]))
        starts = lengths_to_offsets(words.counts + width - 1)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
        counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
        shingles = ngram_hashes(padded, width)[concat_ranges(starts[:-1], counts)]
        offsets = lengths_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        distinct = run_starts(shingles)
        distinct[offsets[:-1][counts > 0]] = True
        sets.append(shingles[distinct])
        sizes.append(np.diff(lengths_to_offsets(distinct)[offsets]))
    return np.concatenate(sets), lengths_to_offsets(np.concatenate(sizes))


def minhash_signatures(
    shingles: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    """Compute a MinHash signature of ``n_bins`` values for each set.

    Uses one-permutation hashing with optimal densification (Shrivastava, 2017). The hash range is split into bins, and
    each bin keeps its minimum hash. An empty bin copies the first non-empty bin in its own random probe sequence, which
    is the same for all sets. The probability that two sets match in a bin equals their Jaccard similarity. Empty sets
    get an all-zero signature.
    """
    cells = row_indices(offsets) * n_bins + (
        (shingles >> np.uint64(32)).view(np.int64) * n_bins >> 32
    )
    is_min = run_starts(cells)
    signatures = np.zeros((len(offsets) - 1) * n_bins, np.uint64)
    filled = np.zeros(len(signatures), bool)
    signatures[cells[is_min]], filled[cells[is_min]] = shingles[is_min], True

    probes = (
        mix64(np.arange(1, n_bins * n_bins + 1, dtype=np.uint64) * GOLDEN_GAMMA)
        .reshape(n_bins, n_bins)
        .argsort()
        .T
    )
    empty_cells = np.flatnonzero(~filled & np.repeat(np.diff(offsets) > 0, n_bins))
    empty_bins = empty_cells % n_bins
    for probe in probes:
        if not len(empty_cells):
            break
        probed_cells = empty_cells - empty_bins + probe[empty_bins]
        found = filled[probed_cells]
        signatures[empty_cells[found]] = signatures[probed_cells[found]]
        empty_cells = empty_cells[~found]
        empty_bins = empty_bins[~found]
    return signatures.reshape(-1, n_bins)


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each band of each signature to an LSH bucket key, salted by position to keep different bands separate."""
    n_sets, n_bins = signatures.shape
    salted_hashes = mix64(
        signatures + np.arange(n_bins, dtype=np.uint64) * GOLDEN_GAMMA
    )
    return (
        salted_hashes.reshape(n_sets, n_bands, n_bins // n_bands)
        .sum(axis=2)
        .view(np.int64)
    )


def _majority_differences(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (set IDs, shingle IDs) where a set has an extra or missing shingle relative to the majority."""
    n_sets = len(offsets) - 1
    set_ids = row_indices(offsets)
    _, shingle_ids, frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    in_majority = 2 * frequencies > n_sets
    is_common = in_majority[shingle_ids]
    is_missing = np.ones((n_sets, in_majority.sum()), bool)
    is_missing[
        set_ids[is_common], (np.cumsum(in_majority) - 1)[shingle_ids[is_common]]
    ] = False
    missing_rows, missing_cols = np.nonzero(is_missing)
    diff_shingle_ids = np.concatenate(
        (shingle_ids[~is_common], np.flatnonzero(in_majority)[missing_cols])
    )
    return np.concatenate((set_ids[~is_common], missing_rows)), diff_shingle_ids


def cluster_similar_sets(
    shingles: np.ndarray, offsets: np.ndarray, labels: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Assign each set the smallest label in its connected component.

    Sets are connected if they share a label or their exact Jaccard similarity is at least ``threshold``. The first set
    is a pivot that is compared with all others. Later sets become pivots only if they are still outside its component.
    Two sets differ on a shingle when exactly one of them differs from the majority, so the cost per pivot scales with
    the number of these differences, which is small for near-duplicates.
    """
    n_sets = len(labels)
    sizes = np.diff(offsets)
    labels = labels.copy()
    set_ids, shingle_ids = _majority_differences(shingles, offsets)
    diffs_per_set = np.bincount(set_ids, minlength=n_sets)
    diffs_per_shingle = np.bincount(shingle_ids)
    shingles_by_set = shingle_ids[np.argsort(set_ids)]
    set_offsets = lengths_to_offsets(diffs_per_set)
    sets_by_shingle = set_ids[np.argsort(shingle_ids)]
    shingle_offsets = lengths_to_offsets(diffs_per_shingle)
    for pivot in range(n_sets):
        if pivot and labels[pivot] == labels[0]:
            continue
        pivot_diffs = shingles_by_set[set_offsets[pivot] : set_offsets[pivot + 1]]
        n_shared_diffs = np.bincount(
            sets_by_shingle[
                concat_ranges(
                    shingle_offsets[pivot_diffs], diffs_per_shingle[pivot_diffs]
                )
            ],
            minlength=n_sets,
        )
        n_differing = diffs_per_set[pivot] + diffs_per_set - 2 * n_shared_diffs
        size_sums = sizes[pivot] + sizes
        matched_labels = labels[
            (size_sums - n_differing) * threshold.denominator
            >= (size_sums + n_differing) * threshold.numerator
        ]
        if matched_labels.min() != matched_labels.max():
            labels[np.isin(labels, matched_labels)] = matched_labels.min()
    return labels
