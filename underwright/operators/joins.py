"""Join helpers that handle data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from underwright.functions.sql import (
    is_one_of,
    aliased_columns,
    quoted,
    unique_column_name,
    with_columns,
)
from underwright.session import get_shuffle_partitions

# Fraction of rows at which a key is salted. Milder skew is left to adaptive query execution.
_HOT_KEY_THRESHOLD = 0.01


def _key_hash_expr(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, columns))})"


def find_hot_keys(df: DataFrame, join_keys: Sequence[str]) -> list[int]:
    """Return up to 100 key hashes, including those of all keys with over 1% of the rows. Scans the key columns once."""
    if df.isStreaming:
        raise ValueError(
            "the hot keys of a stream cannot be found beforehand; name them"
        )
    return (
        df.selectExpr(f"{_key_hash_expr(join_keys)} AS fingerprint")
        .freqItems(["fingerprint"], _HOT_KEY_THRESHOLD)
        .first()[0]
    )


def _cast_join_keys(
    lookup_df: DataFrame, facts_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Cast the lookup's join keys to the fact table's types, since equal numbers of different types hash differently.

    Lookup rows whose key cannot be cast losslessly are dropped, as they cannot match any fact row.
    """
    for key in join_keys:
        target_type = facts_df.schema[key].dataType
        if lookup_df.schema[key].dataType != target_type:
            key_col = F.col(quoted(key))
            lookup_df = lookup_df.filter(
                key_col.try_cast(target_type) == key_col
            ).withColumn(key, key_col.try_cast(target_type))
    return lookup_df


def lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Perform a salted inner or left join to a lookup table of any size with one row per key.

    Fact rows with a hot key are salted across the shuffle partitions by a hash of ``spread_by``, and only the lookup
    rows for hot keys are replicated. Pass precomputed key hashes as ``hot`` if they are cheaper to find on another
    table with the same key types as ``facts_df``.
    """
    if how not in ("inner", "left"):
        raise ValueError("a lookup join is either 'inner' or 'left'")
    is_hot = is_one_of(
        _key_hash_expr(join_keys),
        find_hot_keys(facts_df, join_keys) if hot is None else hot,
    )
    salt_col = unique_column_name(facts_df, "salt")
    num_salts = get_shuffle_partitions(facts_df.sparkSession)
    salted_df = with_columns(
        facts_df,
        **{
            salt_col: f"IF({is_hot}, int(pmod({_key_hash_expr(spread_by)}, {num_salts})), 0)"
        },
    )
    lookup_salt_expr = f"explode(IF({is_hot}, sequence(0, {num_salts - 1}), array(0)))"
    replicated_df = with_columns(
        _cast_join_keys(lookup_df, facts_df, join_keys), **{salt_col: lookup_salt_expr}
    )
    return salted_df.join(replicated_df, [*join_keys, salt_col], how).drop(salt_col)


def with_variable_totals(counts_df: DataFrame, **agg_exprs: str) -> DataFrame:
    """Add per-``variable`` aggregates to each row, avoiding a window that would shuffle each variable to one partition.

    The aggregates are safe to broadcast because they have only one row per analysed variable.
    """
    return counts_df.join(
        F.broadcast(counts_df.groupBy("variable").agg(*aliased_columns(**agg_exprs))),
        "variable",
    )
