"""Order-dependent operations: running totals, ranking and deterministic row ordering.

An ordered window processes each group in a single task. For tables that grow with the data, the sort key is split
into range buckets instead: each bucket is summed independently, then offset by the totals of the preceding buckets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from underwright.functions.numbers import bin_index
from underwright.functions.sql import literal, aliased_columns, quoted, with_columns
from underwright.session import get_shuffle_partitions
from underwright.sources.tables import materialize

# Use more buckets than tasks so that hash partitioning balances the load.
_BUCKETS_PER_TASK = 4

# Deterministic repartitioning uses up to the base partition count once each partition has enough rows to justify a
# task, and adds more only when partitions reach the row limit. The limit is well below what a task could normally
# hold because random forest training keeps state for every row and tree.
_BASE_PARTITION_COUNT = 8
_MIN_PARTITION_ROWS = 2_000
_MAX_PARTITION_ROWS = 100_000


def window(partition_by: Sequence[str], order_by: str | None = None) -> str:
    """Build an OVER clause spanning the whole partition or, with ``order_by``, its first row to the current row."""
    partition = (
        f"PARTITION BY {', '.join(map(quoted, partition_by))}" if partition_by else ""
    )
    frame = (
        f"ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
        if order_by
        else ""
    )
    return f"OVER ({partition} {frame})"


def rank_report(
    report_df: DataFrame, rank_column: str, order_by: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based rank. Use on reports with one row per variable, model or criterion, never on record-level data."""
    return with_columns(
        report_df, **{rank_column: f"row_number() {window(group_by, order_by)}"}
    )


def repartition_deterministically(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Hash-partition the rows by a unique key and sort each partition by that key.

    The partition count depends only on ``row_count``, so operations seeded per partition or batch are
    reproducible on any cluster, regardless of the storage layout.
    """
    num_partitions = max(
        math.ceil(row_count / _MAX_PARTITION_ROWS),
        min(row_count // _MIN_PARTITION_ROWS, _BASE_PARTITION_COUNT),
        1,
    )
    return df.repartition(num_partitions, key).sortWithinPartitions(key)


def assign_range_buckets(df: DataFrame, order_by: str) -> DataFrame:
    """Add the bucket index ``_slice`` for ``with_running_totals``. It is non-decreasing in the numeric ``order_by``.

    Boundaries come from approximate quantiles, whose error affects bucket sizes but not the totals. The sort key must
    be unique within a group: aggregate by it first, which also removes skew caused by very frequent values.
    """
    materialized_df = materialize(df)
    num_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    probabilities = literal([i / num_buckets for i in range(1, num_buckets)])
    sort_key = f"CAST({order_by} AS DOUBLE)"
    cuts = sorted(
        set(
            materialized_df.selectExpr(
                f"percentile_approx({sort_key}, {probabilities}, {4 * num_buckets})"
            ).first()[0]
            or [0.0]
        )
    )
    bucketed_df = with_columns(
        with_columns(materialized_df, _cuts=literal(cuts)),
        _slice=bin_index(sort_key, "_cuts", len(cuts)),
    )
    return bucketed_df.drop("_cuts")


def with_running_totals(
    bucketed_df: DataFrame, group_by: Sequence[str], order_by: str, **measures: str
) -> DataFrame:
    """Add ``cum_<name>`` (running total including the current row) and ``all_<name>`` (group total) per measure."""
    keyed_df = with_columns(
        bucketed_df, _part=f"struct({', '.join([*map(quoted, group_by), '_slice'])})"
    )
    bucket_totals_df = keyed_df.groupBy(*group_by, "_slice", "_part").agg(
        *aliased_columns(
            **{f"_{name}": f"sum({measure})" for name, measure in measures.items()}
        )
    )
    offsets_df = bucket_totals_df.select(
        "_part",
        *aliased_columns(
            **{
                f"cum_{name}": f"sum(_{name}) {window(group_by, '_slice')} - _{name}"
                for name in measures
            }
        ),
        *aliased_columns(
            **{f"all_{name}": f"sum(_{name}) {window(group_by)}" for name in measures}
        ),
    )
    bucket_window = window(["_part"], order_by)
    cumulative_exprs = {
        f"cum_{name}": f"cum_{name} + sum({measure}) {bucket_window}"
        for name, measure in measures.items()
    }
    return with_columns(keyed_df.join(offsets_df, "_part"), **cumulative_exprs).drop(
        "_part"
    )
