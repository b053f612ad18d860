"""Spark helpers shared by the operators: row keys, materialized steps and joins that avoid shuffling text."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from underwright.functions.sql import quoted
from underwright.llm.text import text_slices
from underwright.operators.joins import lookup_join
from underwright.session import tuned
from underwright.sources.tables import Store, scratch

KEY_TYPE = "struct<id: bigint, digest: bigint>"

# Assumes a few numeric columns per row, which caps the hash table at about 30 MB.
MAX_BROADCAST_ROWS = 250_000

_STEP_SETTINGS = {
    # A step's shuffle files are no longer needed once its result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def column(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as nested field access."""
    return F.col(quoted(name))


def string_column(name: str) -> Column:
    return column(name).cast("string")


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a composite key from the id and a content hash, to distinguish rows with null or duplicate ids."""
    digest = F.xxhash64(
        *(
            part
            for name in content_columns
            for part in (string_column(name), column(name).isNull())
        )
    )
    return F.struct(column(id_column).cast("long").alias("id"), digest.alias("digest"))


def select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(
        row_key(id_column, text_column).alias("key"),
        string_column(text_column).alias("text"),
    )


@contextmanager
def steps(spark: SparkSession) -> Iterator[Store]:
    """Provide scratch storage for an operator's intermediate results. Shuffle files are cleaned up after each step."""
    with tuned(spark, _STEP_SETTINGS), scratch(spark) as store:
        yield store


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a join hint to a materialized table of keys and numbers: broadcast if small, otherwise shuffle hash."""
    return (
        F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df.hint("shuffle_hash")
    )


def skew_safe_left_join(
    rows: DataFrame,
    lookup: DataFrame,
    lookup_size: int,
    key: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Left join on a potentially skewed key. Broadcast the lookup if it is small, otherwise salt the hot keys."""
    if lookup_size <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), key, "left")
    return lookup_join(rows, lookup, [key], spread_by, "left")


def apply_text_kernel(
    kernel: Callable[..., pa.Array],
    result_type: str,
    texts: Column,
    *extra_columns: Column,
) -> Column:
    """Apply ``kernel(texts, *extra_columns)`` as an Arrow UDF over slices of bounded size.

    The UDF is deterministic, but is marked nondeterministic so that filtering on its result does not evaluate it twice.
    """

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(*(values[row_slice] for values in columns))
                for row_slice in text_slices(columns[0])
            ]
        )

    return F.arrow_udf(apply_in_slices, result_type).asNondeterministic()(
        texts, *extra_columns
    )
