"""Near-duplicate detection using one-permutation MinHash, LSH banding and star-shaped candidate graphs.

Documents with identical shingle sets are first collapsed into one *node*. Each bucket then selects a hub, the member
with the most bucket collisions, and generates candidate edges only from its members to that hub. Each node keeps the
edge to its most central hub, so the edge count never exceeds the node count, regardless of bucket size. The stars are
partitioned into tiles of bounded size and verified against the full shingle sets.

A star can miss an edge between two of its leaves, or to another star. Buckets that still span multiple components are
therefore resolved by pairwise comparison, in tiles that skip pairs within the same large component.

Pages that share a template can form a hot bucket without being near duplicates, and resolving it would compare all
pairs. Its nodes are instead re-bucketed by their rarest shingles (prefix filtering, which loses no edges), and the star
pass is repeated.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from underwright.functions.permutations import mix64
from underwright.functions.sql import unique_column_name
from underwright.llm.arrays import run_starts, to_numpy, to_lists, rebatch_by_group
from underwright.llm.components import connected_components
from underwright.llm.minhash import (
    band_keys,
    cluster_similar_sets,
    shingle_sets,
    minhash_signatures,
)
from underwright.llm.tables import (
    KEY_TYPE,
    with_join_hint,
    select_keyed_texts,
    row_key,
    steps,
)
from underwright.llm.text import split_batches
from underwright.sources.tables import Store, materialize

_SKETCHES_SCHEMA = f"key {KEY_TYPE}, n_bytes int, n_shingles bigint, set_low bigint, set_high bigint, buckets array<bigint>"
_SHINGLES_SCHEMA = "node bigint, size bigint, shingles array<bigint>"
_SET_HASH_COLUMNS = ["set_low", "set_high"]

# Fixed overhead added to each text's size, so the tile byte budget also limits the number of texts per tile.
_BYTES_PER_TEXT = 1024
_TEXTS_PER_BATCH = 256
# A bucket is hot if pairwise comparison would replicate each text to more than this many tiles on average.
_HOT_BUCKET_REPLICATION = 16


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no bucket with probability about ``(1 - s ** band_bins) ** bands``: by default
    6 in 100,000 at 0.8, and 3 in 10 million at 0.85. ``tile_bytes`` is the approximate text size compared per tile.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_bins: int = 6
    tile_bytes: int = 2 << 20

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if min(self.shingle_words, self.bands, self.band_bins, self.tile_bytes) < 1:
            raise ValueError(
                "shingle_words, bands, band_bins and tile_bytes must be positive"
            )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], method: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(np.pad(np.cumsum(values), (1, 0))[offsets]).view(np.int64)

    for batch in split_batches(batches):
        shingles, offsets = shingle_sets(batch["text"], method.shingle_words)
        buckets = band_keys(
            minhash_signatures(shingles, offsets, method.bands * method.band_bins),
            method.bands,
        )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int32()),
                "n_shingles": np.diff(offsets),
                "set_low": segment_sums(shingles, offsets),
                "set_high": segment_sums(mix64(shingles), offsets),
                "buckets": to_lists(
                    buckets.ravel(), np.arange(len(offsets)) * method.bands
                ),
            }
        )


def _list_shingles(
    batches: Iterable[pa.RecordBatch], method: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingles, offsets = shingle_sets(batch["text"], method.shingle_words)
        shingle_lists = to_lists(shingles.view(np.int64), offsets)
        yield pa.record_batch(
            {"node": batch["node"], "size": np.diff(offsets), "shingles": shingle_lists}
        )


def _verify_tile_candidates(
    batches: Iterable[pa.RecordBatch], method: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    """Yield edges that span the connected components of each tile, at most one per member."""
    threshold = method.exact_threshold
    for batch in rebatch_by_group(batches, "tile", _TEXTS_PER_BATCH):
        shingles, offsets = shingle_sets(batch["text"], method.shingle_words)
        labels = to_numpy(batch["component"])
        new_labels = labels.copy()
        for start, stop in pairwise(
            [*np.flatnonzero(run_starts(to_numpy(batch["tile"]))), batch.num_rows]
        ):
            tile_sets = (
                shingles[offsets[start] : offsets[stop]],
                offsets[start : stop + 1] - offsets[start],
            )
            new_labels[start:stop] = cluster_similar_sets(
                *tile_sets, labels[start:stop], threshold
            )
        yield pa.record_batch(
            {
                "one": labels[labels != new_labels],
                "other": new_labels[labels != new_labels],
            }
        )


def _confirmed_links(
    seats: DataFrame, texts: DataFrame, method: MinHashConfig
) -> DataFrame:
    """Return the verified edges within each tile.

    ``seats`` holds the tile assignments: ``tile``, ``node``, ``component`` and ``centrality``.
    """
    return (
        texts.join(seats.hint("shuffle_hash"), "node")
        .repartition("tile")
        .sortWithinPartitions("tile", F.desc("centrality"), "node")
        .select("tile", "component", "text")
        .mapInArrow(
            partial(_verify_tile_candidates, method=method), "one bigint, other bigint"
        )
    )


def _prefix_filter_buckets(
    texts: DataFrame, method: MinHashConfig, store: Store
) -> DataFrame:
    """Return ``(node, bucket)`` rows keyed by shingle, such that any two near duplicates share a bucket.

    Uses positional prefix filtering (Xiao et al., 2008). The overlap of two sets is limited to their rarest shared
    shingle and the more frequent ones. A node is assigned to a shingle's bucket only if that maximum overlap could meet
    the threshold against the smallest set containing the shingle. The join is salted by node, and each shingle's count
    is replicated only to the salts in which it occurs.
    """
    sets = texts.select("node", "text").mapInArrow(
        partial(_list_shingles, method=method), _SHINGLES_SCHEMA
    )
    postings = store(sets).selectExpr(
        "node",
        "size",
        "int(xxhash64(node) & 63) AS salt",
        "explode(shingles) AS bucket",
    )
    shingle_stats = postings.groupBy("bucket").agg(
        F.count("*").alias("holders"),
        F.min("size").alias("smallest"),
        F.expr("bit_or(shiftleft(1L, salt)) AS salts"),
    )
    salts = F.expr("explode(filter(sequence(0, 63), salt -> getbit(salts, salt) = 1))")
    salted_stats = store(shingle_stats.filter("holders > 1")).withColumn("salt", salts)
    shared_postings = postings.join(
        salted_stats.hint("shuffle_hash"), ["bucket", "salt"]
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "bucket")
    ranked = shared_postings.withColumn(
        "common", F.row_number().over(frequency_window).cast("long")
    )
    overlap = F.col("common")
    threshold = method.exact_threshold
    union = F.col("size") + F.greatest(F.col("smallest") - overlap, F.lit(0))
    return store(
        ranked.filter(
            overlap * threshold.denominator >= union * threshold.numerator
        ).select("node", "bucket")
    )


def _shared_buckets(entries: DataFrame, store: Store) -> DataFrame:
    """Return the entries of buckets with multiple nodes. ``centrality`` is the total size of a node's shared buckets."""
    bucket_sizes = store(entries.groupBy("bucket").count().filter("count > 1"))
    shared = entries.join(bucket_sizes.hint("shuffle_hash"), "bucket")
    return store(
        shared.select(
            "bucket",
            "node",
            F.sum("count").over(Window.partitionBy("node")).alias("centrality"),
        )
    )


def _star_edges(entries: DataFrame, store: Store) -> DataFrame:
    """Return one edge per node, pointing to the most central hub among its buckets."""
    rank = F.struct(
        (-F.col("centrality")).alias("remoteness"), F.col("node").alias("hub")
    )
    hubs = store(entries.groupBy("bucket").agg(F.min(rank).alias("best")))
    best_hubs = (
        entries.join(hubs, "bucket")
        .groupBy("node", "centrality")
        .agg(F.min("best").alias("best"))
    )
    return best_hubs.select(
        "node",
        "centrality",
        "best.hub",
        (-F.col("best.remoteness")).alias("hub_centrality"),
    )


def _partition_groups(
    members: DataFrame, group_key: str, method: MinHashConfig, store: Store
) -> DataFrame:
    """Hash each group into ``parts`` partitions of about ``tile_bytes``; ``part`` is unique across groups."""
    counts = store(
        members.groupBy(group_key).agg(
            F.ceil(F.sum("weight") / method.tile_bytes).alias("parts")
        )
    )
    return members.join(counts, group_key).withColumn(
        "part", F.xxhash64(group_key, F.pmod(F.xxhash64("node"), "parts"))
    )


def _assign_star_tiles(members: DataFrame) -> DataFrame:
    """Assign each partition of a star to its own tile and replicate the hub to all of them."""
    leaves = members.select(F.col("part").alias("tile"), "node", "centrality")
    hubs = members.select("part", "hub", "hub_centrality")
    return leaves.union(hubs).distinct().withColumn("component", F.col("node"))


def _unresolved_entries(
    entries: DataFrame, members: DataFrame, store: Store
) -> DataFrame:
    """Return the entries of buckets that span multiple components and were not compared within a single tile."""
    labelled = entries.join(members.select("node", "component", "part"), "node")
    is_unresolved = (F.min("component") != F.max("component")) & (
        F.min("part") != F.max("part")
    )
    buckets = store(
        labelled.groupBy("bucket").agg(is_unresolved.alias("open")).filter("open")
    )
    return store(entries.join(buckets, "bucket", "left_semi").select("bucket", "node"))


def _assign_groups(
    entries: DataFrame, members: DataFrame, method: MinHashConfig, store: Store
) -> DataFrame:
    """Add ``group`` and ``part`` to each entry, grouping by component if it fills a tile and by star otherwise."""
    members = members.drop("part", "parts").join(entries, "node", "left_semi")
    size_flags = store(
        members.groupBy("component").agg(
            (F.sum("weight") >= method.tile_bytes).alias("large")
        )
    )
    group_id = F.xxhash64(
        "large", F.when(F.col("large"), F.col("component")).otherwise(F.col("hub"))
    )
    grouped = store(members.join(size_flags, "component").withColumn("group", group_id))
    return store(
        entries.join(_partition_groups(grouped, "group", method, store), "node")
    )


def _bucket_group_counts(assignments: DataFrame, store: Store) -> DataFrame:
    """Count ``nodes`` per bucket and group, and record their component if they all belong to the same one."""
    only_component = F.when(
        F.min("component") == F.max("component"), F.min("component")
    )
    group_counts = assignments.groupBy("bucket", "group", "parts").agg(
        only_component, F.count("*")
    )
    return store(
        group_counts.toDF(
            "bucket", "other_group", "other_parts", "only_component", "nodes"
        )
    )


def _find_hot_buckets(group_counts: DataFrame, store: Store) -> DataFrame:
    skipped_parts = F.when(
        F.col("only_component").isNotNull(), F.col("other_parts").cast("double")
    ).otherwise(0)
    replication = F.sum("other_parts") - F.sum(skipped_parts * F.col("nodes")) / F.sum(
        "nodes"
    )
    return store(
        group_counts.groupBy("bucket")
        .agg((replication > _HOT_BUCKET_REPLICATION).alias("crowded"))
        .filter("crowded")
    )


def _assign_pairwise_tiles(
    assignments: DataFrame, group_counts: DataFrame
) -> DataFrame:
    """Assign tiles so that every pair of nodes in a bucket is compared, unless already in the same component.

    A tile pairs two partitions and contains the nodes of each that share a bucket with the other's group. Partitions of
    the same component do not need to be compared.
    """
    comparisons = (
        assignments.join(group_counts, "bucket")
        .filter(~F.col("component").eqNullSafe(F.col("only_component")))
        .select("node", "component", "centrality", "part", "other_group", "other_parts")
        .distinct()
        .withColumn(
            "number",
            F.explode(F.sequence(F.lit(0).cast("long"), F.col("other_parts") - 1)),
        )
    )
    other_part = F.xxhash64("other_group", "number")
    tile = F.xxhash64(F.least("part", other_part), F.greatest("part", other_part))
    return comparisons.select(tile.alias("tile"), "node", "component", "centrality")


def _find_components(
    buckets: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    method: MinHashConfig,
    store: Store,
    known_components: DataFrame | None = None,
) -> DataFrame:
    """Return ``(node, component)`` for nodes connected to a smaller node id by edges within ``buckets``.

    Hot buckets are refined once, by a recursive call that receives the results so far as ``known_components``.
    """
    entries = _shared_buckets(buckets, store)
    weights = nodes.select(
        "node", "key", (F.col("n_bytes").cast("long") + _BYTES_PER_TEXT).alias("weight")
    )
    stars = store(_star_edges(entries, store).join(weights, "node"))
    candidates = store(texts.join(with_join_hint(stars.select("key", "node")), "key"))
    members = store(_partition_groups(stars.drop("key"), "hub", method, store))
    edges = _confirmed_links(_assign_star_tiles(members), candidates, method)
    components = connected_components(
        edges if known_components is None else known_components.union(edges), store
    )

    members = members.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    unresolved = _unresolved_entries(entries, members, store)
    if unresolved.isEmpty():
        return components
    assignments = _assign_groups(unresolved, members, method, store)
    group_counts = _bucket_group_counts(assignments, store)
    if (
        known_components is None
        and not (hot_buckets := _find_hot_buckets(group_counts, store)).isEmpty()
    ):
        hot_nodes = store(
            assignments.join(hot_buckets, "bucket", "left_semi")
            .select("node")
            .distinct()
        )
        prefix_buckets = _prefix_filter_buckets(
            candidates.join(with_join_hint(hot_nodes), "node", "left_semi"),
            method,
            store,
        )
        components = _find_components(
            prefix_buckets, nodes, candidates.drop("node"), method, store, components
        )
        group_counts = store(group_counts.join(hot_buckets, "bucket", "left_anti"))
    pairwise_edges = _confirmed_links(
        _assign_pairwise_tiles(assignments, group_counts), candidates, method
    )
    return connected_components(components.union(pairwise_edges), store)


def _assign_components(
    docs: DataFrame, method: MinHashConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return ``key``, ``n_shingles`` and ``component_id`` for each input row."""
    texts = select_keyed_texts(docs, id_column, text_column)
    with steps(docs.sparkSession) as store:
        sketches = store(
            texts.mapInArrow(
                partial(_compute_sketches, method=method), _SKETCHES_SCHEMA
            )
        )
        nodes = store(
            sketches.filter("n_shingles > 0 AND key.id IS NOT NULL")
            .groupBy(*_SET_HASH_COLUMNS)
            .agg(
                F.min("key").alias("key"),
                F.max("n_bytes").alias("n_bytes"),
                F.first("buckets").alias("buckets"),
            )
            .withColumn("node", F.col("key.id"))
        )
        buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
        set_labels = nodes.select(*_SET_HASH_COLUMNS, "node").join(
            _find_components(buckets, nodes, texts, method, store), "node", "left"
        )
        component = F.coalesce("component", "node", "key.id").alias("component_id")
        return materialize(
            sketches.join(set_labels, _SET_HASH_COLUMNS, "left").select(
                "key", "n_shingles", component
            )
        )


def find_near_duplicates(
    docs: DataFrame,
    method: MinHashConfig = MinHashConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents into connected components of pairs whose shingle sets meet the Jaccard threshold.

    Returns each row's id, ``n_shingles``, ``component_id`` (the smallest id in its component) and ``kept`` (whether
    the two ids match). The threshold is inclusive. Every edge is verified against the full sets of 64-bit shingle
    hashes, regardless of text length. Other columns are not read, and empty input produces an empty result.

    Null or blank texts have no shingles and remain singletons. Duplicate rows each produce a result row, and different
    texts with the same id may merge their components. A row with a null id joins a component only if it contains an
    identical shingle set; otherwise the row has a null component and is kept.
    """
    return _assign_components(docs, method, id_column, text_column).select(
        F.col("key.id").alias(id_column),
        "n_shingles",
        "component_id",
        F.col("key.id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    method: MinHashConfig = MinHashConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates`` with all their columns, deduplicated on id and text."""
    memberships = _assign_components(docs, method, id_column, text_column)
    key_column = unique_column_name(docs, "key")
    key = row_key(id_column, text_column)
    duplicate_keys = memberships.filter("NOT key.id <=> component_id").select(
        F.col("key").alias(key_column)
    )
    retained_docs = docs.join(
        with_join_hint(duplicate_keys), key == F.col(key_column), "left_anti"
    )
    if memberships.groupBy("key").count().filter("count > 1").isEmpty():
        return retained_docs
    return (
        retained_docs.withColumn(key_column, key)
        .dropDuplicates([key_column])
        .drop(key_column)
    )
