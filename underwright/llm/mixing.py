"""Weighted source mixing into shuffled output shards, using a multivariate hypergeometric splitting tree.

Each source's documents are concatenated in a seeded order and split into blocks of words. The source's target word
count sets its quota of draws. Draw ``j`` selects a block through a per-epoch permutation, so no block repeats until all
have been sampled. The root of a binary tree over the shards holds all quotas, and each node splits its quotas between
its children by sampling without replacement. A task finds its shard's draws by traversing the tree from the root, then
shuffles them locally. The result is equivalent to a global shuffle, with no coordination between tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from underwright.functions.permutations import permute_indices, mix64
from underwright.functions.sql import unique_column_name
from underwright.llm.arrays import (
    lengths_to_offsets,
    from_lists,
    to_numpy,
    row_indices,
    concat_ranges,
    to_lists,
)
from underwright.llm.tables import apply_text_kernel, row_key, steps, string_column
from underwright.llm.text import split_words
from underwright.session import get_shuffle_partitions
from underwright.sources.tables import (
    Store,
    collect_at_most,
    create_local_table,
    materialize,
)

# Bounds memory use: each tree node, and the collected and broadcast data, has one entry per source.
MAX_SOURCES = 1_000_000

# Approximate number of words per write task. Consecutive shards are grouped up to this size.
_TASK_WORDS = 1 << 24

_SOURCES_SCHEMA = (
    "name string, source_no int, source_size bigint, target double, slice_bits int"
)
_DRAWS_SCHEMA = "shard bigint, position bigint, source_no int, block bigint, start bigint, stop bigint"


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], share: float, max_epochs: float
) -> list[Fraction]:
    """Allocate ``share`` of all words by weight, capping sources at ``max_epochs`` and redistributing the excess."""
    weights = [Fraction(weight) for weight in weights]
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    remaining_words = Fraction(share) * sum(sizes)
    remaining_weight = sum(weights)
    targets = [Fraction(0)] * len(sizes)
    for source in sorted(
        (i for i in range(len(sizes)) if weights[i]),
        key=lambda i: sizes[i] / weights[i],
    ):
        targets[source] = min(
            remaining_words * weights[source] / remaining_weight,
            Fraction(max_epochs) * sizes[source],
        )
        remaining_words = remaining_words - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def sample_hypergeometric(
    counts: np.ndarray, n_draws: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``n_draws`` items without replacement from a population of any size and return the count per category.

    Takes a Bernoulli sample, then corrects any shortfall or surplus with further rounds. Each round treats all items
    equally, so every subset of the requested size is equally likely. NumPy's own sampler is limited to a billion items.
    """
    sampled = np.zeros_like(counts)
    while shortfall := n_draws - sampled.sum():
        pool = counts - sampled if shortfall > 0 else sampled
        sampled += np.sign(shortfall) * rng.binomial(pool, abs(shortfall) / pool.sum())
    return sampled


def shard_quotas(
    quotas: np.ndarray, shard: int, n_shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each source, the start index and number of the draws assigned to ``shard``."""
    total = int(quotas.sum())
    starts = np.zeros_like(quotas)
    low = 0
    high = n_shards
    while high - low > 1:
        middle = (low + high) // 2
        left_capacity = total * middle // n_shards - total * low // n_shards
        left_quotas = sample_hypergeometric(
            quotas, left_capacity, np.random.default_rng([seed, low, high])
        )
        if shard < middle:
            quotas, high = left_quotas, middle
        else:
            quotas = quotas - left_quotas
            starts = starts + left_quotas
            low = middle
    return starts, quotas


def _sample_shard_blocks(
    shard: int,
    n_shards: int,
    sizes: np.ndarray,
    target_words: np.ndarray,
    block_words: int,
    seed: int,
) -> pa.RecordBatch:
    """Sample a shard's blocks. A source's partial block ends each epoch; its last draw is truncated to the target."""
    starts, counts = shard_quotas(
        _block_quotas(sizes, target_words, block_words), shard, n_shards, seed
    )
    source = row_indices(lengths_to_offsets(counts))
    size = sizes[source]
    epoch, block = np.divmod(concat_ranges(starts, counts), -(-size // block_words))
    length = np.minimum(
        np.minimum(size, target_words[source] - epoch * size) - block * block_words,
        block_words,
    )
    is_full = block < size // block_words
    keys = mix64((source << 32 | epoch).astype(np.uint64)) + np.uint64(seed)
    block[is_full] = permute_indices(
        block[is_full], size[is_full] // block_words, keys[is_full]
    )
    return pa.record_batch(
        {
            "shard": np.full(len(block), shard),
            "position": np.random.default_rng([seed, shard, shard]).permutation(
                len(block)
            ),
            "source_no": source.astype(np.int32),
            "block": block,
            "start": block * block_words,
            "stop": block * block_words + length,
        }
    )


def _block_quotas(
    sizes: np.ndarray, target_words: np.ndarray, block_words: int
) -> np.ndarray:
    epochs, remainder = np.divmod(target_words, np.maximum(sizes, 1))
    return epochs * -(-sizes // block_words) - (-remainder // block_words)


def _with_offsets(doc_sizes: DataFrame, seed: int, store: Store) -> DataFrame:
    """Add each document's starting word offset within its source.

    A source with ``n`` documents is split into about ``sqrt(n)`` slices. This keeps the window partitions small, both
    within a slice and over the slice totals, even when the corpus is heavily skewed towards one source.
    """
    hashed = doc_sizes.withColumn("order", F.xxhash64("key", F.lit(seed)))
    sliced = hashed.withColumn("slice", F.expr("shiftright(order, 64 - slice_bits)"))
    totals = sliced.groupBy("source_no", "slice").agg(F.sum("size").alias("size"))

    def sum_preceding(*partition_by: str, order_by: Sequence[str]):
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - F.col("size")

    slice_offsets = store(
        totals.select(
            "source_no",
            "slice",
            sum_preceding("source_no", order_by=["slice"]).alias("base"),
        )
    )
    offset = F.col("base") + sum_preceding(
        "source_no", "slice", order_by=["order", "key"]
    )
    doc_offsets = sliced.join(slice_offsets, ["source_no", "slice"]).withColumn(
        "offset", offset
    )
    return doc_offsets.drop("order", "slice", "slice_bits", "base")


def _extract_segments(texts: pa.Array, pieces: pa.Array) -> pa.Array:
    words = split_words(texts)
    segments, offsets = from_lists(pieces)
    starts = words.bounds[row_indices(offsets)] + to_numpy(segments.field("first_word"))
    return to_lists(
        words.excerpts(starts, starts + to_numpy(segments.field("n_words"))), offsets
    )


@dataclass(frozen=True)
class Mix:
    """A mixing plan. ``placed`` has one row per document, and ``pieces`` one per document segment in a sampled block.

    The output has ``shards`` shards of at most ``shard_words`` words each.
    """

    docs: DataFrame
    placed: DataFrame
    pieces: DataFrame
    shards: int
    shard_words: int
    id_column: str
    text_column: str
    source_column: str

    def uptake(self) -> DataFrame:
        """Return each input row's ID, ``size``, ``source_size``, source ``target`` and sampled word count ``taken``."""
        join_keys = ["source_no", "offset", "size"]
        sampled_counts = self.pieces.groupBy(*join_keys).agg(
            F.sum("n_words").alias("taken")
        )
        return self.placed.join(sampled_counts, join_keys, "left").select(
            F.col("key.id").alias(self.id_column),
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
        )

    def texts(self, output: str = "place") -> DataFrame:
        """Return one row per sampled segment in read order, with a few complete, consecutive shards per partition.

        Each row has its document's columns, with the segment as the text, plus a struct column ``output`` containing
        ``shard``, the block's ``position`` in the shard, and the segment's ``word_in_block``, ``first_word`` in the
        document and ``n_words``. Rows with the same ID, source and text all take their other columns from one of the
        duplicates. An existing ``output`` column is replaced.
        """
        key_column, segments_column, texts_column = (
            unique_column_name(self.docs, f"{output}_{suffix}")
            for suffix in ("key", "pieces", "texts")
        )
        location = F.struct(
            "shard", "position", "word_in_block", "first_word", "n_words"
        )
        doc_segments = self.pieces.groupBy(F.col("key").alias(key_column)).agg(
            F.collect_list(location).alias(segments_column)
        )
        keyed = self.docs.withColumn(
            key_column, row_key(self.id_column, self.source_column, self.text_column)
        )
        joined = (
            keyed.dropDuplicates([key_column])
            .join(doc_segments, key_column)
            .drop(key_column)
        )
        segment_texts = apply_text_kernel(
            _extract_segments,
            "array<string>",
            string_column(self.text_column),
            F.col(segments_column),
        )
        exploded = joined.withColumn(texts_column, segment_texts).withColumn(
            key_column, F.explode(F.arrays_zip(segments_column, texts_column))
        )
        exploded = exploded.withColumns(
            {
                self.text_column: F.col(key_column)[texts_column],
                output: F.col(key_column)[segments_column],
            }
        )
        location = F.col(output)
        shards_per_task = max(
            min(
                _TASK_WORDS // self.shard_words,
                self.shards // get_shuffle_partitions(exploded.sparkSession),
            ),
            1,
        )
        n_partitions = max(-(-self.shards // shards_per_task), 1)
        partition_id = F.floor(location["shard"] / shards_per_task).cast("int")
        return (
            exploded.drop(key_column, segments_column, texts_column)
            .repartitionById(n_partitions, partition_id)
            .sortWithinPartitions(location["shard"], location)
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    share: float = 1.0,
    max_epochs: float = 2.0,
    *,
    block_words: int = 2048,
    shard_blocks: int = 512,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> Mix:
    """Plan a mix of ``share`` times the corpus word count, matching the source weights to the nearest word.

    ``weights`` maps sources to weights; unlisted sources get 0. A list is cycled over the sources in code point order,
    nulls last. No word is sampled more than ``ceil(max_epochs)`` times; see ``capped_targets``. Shards have at most
    ``shard_blocks`` blocks and differ by at most one block. Documents of any length are split into segments at block
    boundaries. The result is deterministic for the same rows and seed, regardless of partitioning.

    Null is treated as a separate source. Null or blank texts have size 0 and are never sampled. IDs may be null or
    duplicated, and duplicate rows count as separate documents. Empty input gives an empty mix.
    """
    if (
        min(share, max_epochs, seed) < 0
        or min(block_words, shard_blocks) < 1
        or not weights
    ):
        raise ValueError(
            "a mix needs weights, positive block and shard sizes, and no negative share, epochs or seed"
        )
    spark = docs.sparkSession
    word_count = apply_text_kernel(
        lambda texts: pa.array(split_words(texts).counts),
        "bigint",
        string_column(text_column),
    )
    key = row_key(id_column, source_column, text_column)
    with steps(spark) as store:
        doc_sizes = store(
            docs.select(
                key.alias("key"),
                string_column(source_column).alias("source"),
                word_count.alias("size"),
            )
        )
        sources = collect_at_most(
            doc_sizes.groupBy("source").agg(F.sum("size"), F.count("*")),
            MAX_SOURCES,
            "sources",
        )
        sources.sort(key=lambda row: (row[0] is None, row[0]))
        sizes = [n_words for _, n_words, _ in sources]
        if isinstance(weights, Mapping):
            source_weights = [weights.get(name, 0) for name, _, _ in sources]
        else:
            source_weights = [weight for _, weight in zip(sources, cycle(weights))]
        targets = capped_targets(sizes, source_weights, share, max_epochs)

        source_rows = [
            (name, index, n_words, float(target), max(n_docs.bit_length() // 2, 1))
            for index, ((name, n_words, n_docs), target) in enumerate(
                zip(sources, targets)
            )
        ]
        source_lookup = create_local_table(spark, source_rows, _SOURCES_SCHEMA)
        joined = doc_sizes.join(
            F.broadcast(source_lookup), F.col("source").eqNullSafe(F.col("name"))
        ).drop("source", "name")
        doc_offsets = materialize(_with_offsets(joined, seed, store))
        target_words = [math.floor(target + Fraction(1, 2)) for target in targets]
        sizes_and_targets = np.array([sizes, target_words], np.int64)
        n_shards = -(
            -int(_block_quotas(*sizes_and_targets, block_words).sum()) // shard_blocks
        )
        segments = materialize(
            _pieces(doc_offsets, sizes_and_targets, block_words, n_shards, seed)
        )
    return Mix(
        docs,
        doc_offsets,
        segments,
        n_shards,
        shard_blocks * block_words,
        id_column,
        text_column,
        source_column,
    )


def _pieces(
    doc_offsets: DataFrame,
    sizes_and_targets: np.ndarray,
    block_words: int,
    n_shards: int,
    seed: int,
) -> DataFrame:
    """Sample all shards' blocks and split documents at block boundaries. Sizes and targets are in words per source."""
    spark = doc_offsets.sparkSession
    broadcast_counts = spark.sparkContext.broadcast(sizes_and_targets)

    def sample_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                yield _sample_shard_blocks(
                    shard, n_shards, *broadcast_counts.value, block_words, seed
                )

    draws = spark.range(
        n_shards, numPartitions=max(min(n_shards, get_shuffle_partitions(spark)), 1)
    ).mapInArrow(sample_blocks, _DRAWS_SCHEMA)
    blocks = F.expr(
        f"sequence(offset DIV {block_words}, (offset + size - 1) DIV {block_words})"
    )
    segment_start = F.greatest("offset", "start")
    segment_stop = F.least(F.col("offset") + F.col("size"), "stop")
    overlaps = (
        doc_offsets.filter("size > 0")
        .withColumn("block", F.explode(blocks))
        .join(draws, ["source_no", "block"])
    )
    return overlaps.filter(segment_start < segment_stop).select(
        *("key", "source_no", "offset", "size", "shard", "position"),
        (segment_start - F.col("start")).alias("word_in_block"),
        (segment_start - F.col("offset")).alias("first_word"),
        (segment_stop - segment_start).alias("n_words"),
    )
