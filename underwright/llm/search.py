"""Exact top-k search by inner product, with exhaustive term-at-a-time accumulation.

Candidates are partitioned into shards and queries into blocks, both of bounded size. Each task builds an inverted index
of one shard and scores one block against it. Each query accumulates its terms' weighted postings into a dense score
array and selects its top k; Spark then merges the per-shard results. Nothing is broadcast or collected.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from underwright.llm.arrays import from_lists, to_numpy, row_indices
from underwright.llm.tables import column

_HITS_SCHEMA = "query_id bigint, id bigint, score bigint"


def quantise(
    vectors: DataFrame,
    scale: float = 1024,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Convert dense vectors to rows for ``top_k``. Each position is a term with weight ``floor(scale * component)``.

    Null vectors and vectors with a null or non-finite component are dropped. Vectors may differ in length.
    """
    vector = column(vector_column).cast("array<double>")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    return vectors.filter(is_finite).select(
        column(id_column).cast("long").alias("id"),
        F.transform(vector, lambda _, position: position.cast("long")).alias("terms"),
        F.transform(vector, lambda x: F.floor(x * scale)).alias("weights"),
    )


def _nonzero_entries(
    table: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Return the row indices, terms and weights of the nonzero entries, and the maximum L2 norm of any row."""
    terms, offsets = from_lists(table["terms"])
    weights = to_numpy(from_lists(table["weights"])[0].fill_null(0))
    mask = (weights != 0) & to_numpy(terms.is_valid())
    rows = row_indices(offsets)[mask]
    weights = weights[mask]
    max_norm = np.sqrt(np.bincount(rows, weights.astype(float) ** 2).max(initial=0))
    return rows, to_numpy(terms.fill_null(0))[mask], weights, max_norm


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    cutoff = np.partition(scores, -k)[-k]
    above_cutoff = np.flatnonzero(scores > cutoff)
    return np.concatenate(
        (above_cutoff, np.flatnonzero(scores == cutoff)[: k - len(above_cutoff)])
    )


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    shard = shard.sort_by("id")
    ids = to_numpy(shard["id"])
    query_ids = to_numpy(queries["id"])
    rows, terms, weights, max_norm = _nonzero_entries(shard)
    query_rows, query_terms, query_weights, max_query_norm = _nonzero_entries(queries)
    if max_norm * max_query_norm >= 2.0**63:
        raise OverflowError("the weights are so large that a score may not fit 64 bits")
    term_order = np.argsort(terms, kind="stable")
    rows = rows[term_order]
    terms = terms[term_order]
    weights = weights[term_order]
    posting_ranges = np.column_stack(
        (terms.searchsorted(query_terms), terms.searchsorted(query_terms, "right"))
    )

    hits = [np.zeros((3, 0), np.int64)]
    for query_id, (start, stop) in zip(
        query_ids, pairwise(query_rows.searchsorted(np.arange(len(query_ids) + 1)))
    ):
        scores = np.zeros(len(ids), np.int64)
        for (begin, end), weight in zip(
            posting_ranges[start:stop].tolist(), query_weights[start:stop]
        ):
            np.add.at(scores, rows[begin:end], weight * weights[begin:end])
        eligible_rows = np.flatnonzero((ids != query_id) | (not exclude_own_id))
        top_rows = eligible_rows[_top_k_indices(scores[eligible_rows], k)]
        hits.append(
            np.stack(
                (np.full(len(top_rows), query_id), ids[top_rows], scores[top_rows])
            )
        )
    return pa.table(list(np.hstack(hits)), names=["query_id", "id", "score"])


def _sparse_rows(df: DataFrame) -> DataFrame:
    typed = df.selectExpr(
        "bigint(id) AS id",
        *(f"CAST({c} AS array<bigint>) AS {c}" for c in ("terms", "weights")),
    )
    return typed.filter("id IS NOT NULL AND array_size(terms) = array_size(weights)")


def _partition_count(df: DataFrame, entries_per_partition: int) -> int:
    return (
        df.agg(F.sum(F.size("terms") + 8)).first()[0] or 0
    ) // entries_per_partition + 1


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    exclude_own_id: bool = False,
    shard_entries: int = 1 << 19,
    block_entries: int = 1 << 18,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product: ``query_id``, ``rank`` (1-based), ``id``, ``score``.

    Both inputs hold sparse integer vectors: ``id``, and the arrays ``terms`` (distinct) and ``weights``. Every
    candidate is scored, those with no shared terms score 0, and ties go to the smaller id. If there are fewer than
    ``k`` candidates, all are returned. The job fails if a score could overflow, rather than return a wrong ranking.

    Rows with a null id, a null array or mismatched array lengths are ignored; null entries count as zero. Duplicate
    candidates are ranked once per occurrence. Queries are deduplicated, and different queries with the same id share
    a ranking. Other columns are not read, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = _sparse_rows(queries).distinct()
    candidates = _sparse_rows(candidates)
    n_blocks = _partition_count(queries, block_entries)
    n_shards = _partition_count(candidates, shard_entries)

    def hash_partition(n_partitions: int) -> str:
        return f"int(pmod(xxhash64(id, weights), {n_partitions}))"

    def replicate(n_partitions: int) -> str:
        return f"explode(sequence(0, {n_partitions - 1}))"

    query_blocks = queries.selectExpr(
        "*", f"{hash_partition(n_blocks)} AS block", f"{replicate(n_shards)} AS shard"
    )
    shards = candidates.selectExpr(
        "*", f"{replicate(n_blocks)} AS block", f"{hash_partition(n_shards)} AS shard"
    )
    shard_hits = (
        query_blocks.groupBy("block", "shard")
        .cogroup(shards.groupBy("block", "shard"))
        .applyInArrow(
            lambda block, shard: _search_shard(block, shard, k, exclude_own_id),
            _HITS_SCHEMA,
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return shard_hits.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )
