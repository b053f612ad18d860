"""Randomised SVD (Halko, Martinsson and Tropp, 2011) of a tall sparse matrix stored in a DataFrame."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from underwright.llm.arrays import (
    lengths_to_offsets,
    run_starts,
    from_blobs,
    from_lists,
    to_numpy,
    row_indices,
    chunk_row_ranges,
    to_blobs,
)

_OVERSAMPLING = 16
_ENTRIES_PER_BATCH = 1 << 17
_GATHER_BATCH_SIZE = 1 << 10
_BAND_CELLS = 1 << 16
_BANDS_SCHEMA = "band bigint, cells binary"


def _sparse_product(
    indptr: np.ndarray, indices: np.ndarray, values: np.ndarray, dense: np.ndarray
) -> np.ndarray:
    """Multiply a CSR matrix by a dense matrix, processing equal-length rows together in cache-sized batches."""
    order = np.argsort(np.diff(indptr), kind="stable")
    lengths = np.diff(indptr)[order]
    product = np.empty((len(order), dense.shape[1]), dense.dtype)
    batch_starts = np.flatnonzero(
        run_starts(lengths) | run_starts(lengths.cumsum() // _GATHER_BATCH_SIZE)
    )
    for rows, length in zip(np.split(order, batch_starts[1:]), lengths[batch_starts]):
        entries = indptr[rows, None] + np.arange(length)
        product[rows] = (
            values[entries][:, None] @ dense.take(indices[entries], axis=0)
        )[:, 0]
    return product


def _gram_product(matrix_df: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Compute ``A.T @ A @ basis`` by summing per-partition partial products in fixed-size chunks (bands)."""
    broadcast_basis = matrix_df.sparkSession.sparkContext.broadcast(basis)

    def multiply_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros(broadcast_basis.value.shape)
        for batch in batches:
            for start, stop in chunk_row_ranges(
                from_lists(batch["columns"])[1], _ENTRIES_PER_BATCH
            ):
                columns, bounds = from_lists(batch["columns"][start:stop])
                columns = to_numpy(columns).astype(np.min_scalar_type(len(product)))
                values = to_numpy(batch["values"][start:stop].flatten()).astype(
                    broadcast_basis.value.dtype
                )
                projected = _sparse_product(
                    bounds, columns, values, broadcast_basis.value
                )
                order = np.argsort(columns, kind="stable")
                column_starts = np.flatnonzero(run_starts(columns[order]))
                transposed = (
                    np.append(column_starts, len(order)),
                    row_indices(bounds)[order],
                    values[order],
                )
                product[columns[order[column_starts]]] += _sparse_product(
                    *transposed, projected
                )
        bounds = np.append(np.arange(0, product.size, _BAND_CELLS), product.size)
        yield pa.record_batch(
            {
                "band": np.arange(len(bounds) - 1),
                "cells": to_blobs(product.ravel(), bounds),
            }
        )

    def sum_band(band: pa.Table) -> pa.Table:
        total = (
            from_blobs(band["cells"], float)[0].reshape(band.num_rows, -1).sum(axis=0)
        )
        return pa.table(
            {
                "band": band["band"][:1],
                "cells": to_blobs(total, lengths_to_offsets([len(total)])),
            }
        )

    bands = (
        matrix_df.filter("size(columns) > 0")
        .mapInArrow(multiply_partition, _BANDS_SCHEMA)
        .groupBy("band")
        .applyInArrow(sum_band, _BANDS_SCHEMA)
    )
    cells, _ = from_blobs(bands.toArrow().sort_by("band")["cells"], float)
    broadcast_basis.destroy()
    return cells.reshape(basis.shape)


def right_singular_vectors(
    matrix_df: DataFrame, n_cols: int, rank: int, n_iter: int = 2, seed: int = 0
) -> np.ndarray:
    """Return up to ``rank`` leading right singular vectors as the columns of a matrix with ``n_cols`` rows.

    ``matrix_df`` must be materialized and non-empty, with each row's entries in the arrays ``columns`` and ``values``.
    Only matrices of ``n_cols`` by ``rank`` plus oversampling are broadcast or collected. ``n_iter`` power iterations
    approximate the leading subspace from a random basis, and one more pass extracts the singular vectors from it.
    """
    basis = np.random.default_rng(seed).standard_normal(
        (n_cols, min(rank + _OVERSAMPLING, n_cols))
    )
    for _ in range(n_iter):
        # Single precision is sufficient for the power iterations.
        basis = np.linalg.qr(_gram_product(matrix_df, basis.astype(np.float32)))[0]
    eigenvalues, eigenvectors = np.linalg.eigh(
        basis.T @ _gram_product(matrix_df, basis)
    )
    top_indices = np.flatnonzero(eigenvalues > 1e-10 * eigenvalues[-1])[::-1][:rank]
    return basis @ eigenvectors[:, top_indices]
