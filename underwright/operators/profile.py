"""Data profiling: missing values, summary statistics, frequent values and distinct counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from underwright.functions.numbers import nan_to_null
from underwright.functions.sql import literal, aliased_columns, quoted, with_columns
from underwright.operators.checks import columns_of_type
from underwright.operators.ordering import rank_report, window
from underwright.operators.quantiles import QUARTILES, OrderStatistics
from underwright.operators.reshape import melt_levels, melt_numbers
from underwright.sources.schemas import to_ddl
from underwright.sources.tables import create_local_table

_SUMMARY_COLUMNS = ("min_value", "q1", "median_value", "q3", "max_value")

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count the null or NaN values in each column and rank the columns by descending count."""
    fractional_columns = columns_of_type(df, FractionalType)
    value_exprs = {
        name: nan_to_null(quoted(name)) if name in fractional_columns else quoted(name)
        for name in df.columns
    }
    count_entries = ", ".join(
        f"{literal(name)}, count({expr})" for name, expr in value_exprs.items()
    )
    summary_df = (
        df.selectExpr("count(*) AS n", f"map({count_entries}) AS filled")
        .selectExpr("n", "explode(filled) AS (column_name, n_filled)")
        .selectExpr(
            "column_name",
            "n - n_filled AS nb_na",
            "try_divide(100D * (n - n_filled), n) AS pct_na",
        )
    )
    return rank_report(summary_df, "na_rank", "nb_na DESC, column_name")


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each numeric column."""
    melted_df = melt_numbers(df, columns)
    statistics = OrderStatistics(melted_df)
    five_number_summaries = statistics.quantiles(
        dict.fromkeys(columns, (0, *QUARTILES, 1))
    )
    quantiles_df = create_local_table(
        df.sparkSession,
        [
            (name, statistics.count(name), *five_number_summaries[name])
            for name in columns
        ],
        to_ddl(
            {
                "variable": "string",
                "n_present": "bigint",
                **dict.fromkeys(_SUMMARY_COLUMNS, "double"),
            }
        ),
    )
    moments_df = melted_df.groupBy("variable").agg(
        *aliased_columns(mean_value="avg(value)", std_value="stddev_samp(value)")
    )
    return quantiles_df.join(F.broadcast(moments_df), "variable", "left").selectExpr(
        "variable AS column_name",
        "n_present",
        "mean_value",
        "std_value",
        *_SUMMARY_COLUMNS,
    )


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    null_level: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count rows as ``n`` per group, ``variable`` and string ``value``. Nulls map to ``null_level`` or are dropped."""
    return (
        melt_levels(df, columns, by, null_level)
        .groupBy(*by, "variable", "value")
        .agg(*aliased_columns(n="count(*)"))
    )


def top_values(df: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """Return the k most frequent values of each column, with their share and the column's exact distinct count."""
    counts_df = value_counts(df, columns)
    totals_df = counts_df.groupBy("variable").agg(
        *aliased_columns(n_present="sum(n)", n_distinct="count(*)")
    )
    # Filtering directly on the rank lets Spark keep only k rows per variable and task before the shuffle.
    ranked_df = with_columns(
        counts_df, value_rank=f"row_number() {window(['variable'], 'n DESC, value')}"
    )
    top_df = ranked_df.filter(f"value_rank <= {k:d}").join(
        F.broadcast(totals_df), "variable"
    )
    return top_df.selectExpr(
        "variable AS column_name",
        "value_rank",
        "value AS value_text",
        "n AS n_rows",
        "n / n_present AS share",
        "n_distinct",
    )


def estimate_distinct_counts(
    df: DataFrame, period: str, keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count rows and estimate distinct keys per ``period`` value, with an ``ALL`` row for the whole table.

    ``keys`` maps each output column to its key columns. Keys containing a null are ignored. The overall estimates
    are computed by merging the per-period HyperLogLog sketches.
    """

    def build_sketch_expr(columns: Sequence[str]) -> str:
        quoted_columns = [quoted(name) for name in columns]
        all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in quoted_columns)
        return f"hll_sketch_agg(IF({all_not_null}, xxhash64({', '.join(quoted_columns)}), NULL), {_SKETCH_BITS})"

    sketches_df = df.groupBy(*aliased_columns(own=quoted(period))).agg(
        *aliased_columns(
            n_rows="count(*)",
            **{name: build_sketch_expr(columns) for name, columns in keys.items()},
        )
    )
    estimate_exprs = {
        name: f"hll_sketch_estimate(hll_union_agg({name}, true))" for name in keys
    }
    default_total_df = create_local_table(
        df.sparkSession, [("ALL", 0)], "period string, n_rows bigint"
    )
    return (
        with_columns(
            sketches_df, period="explode(array_compact(array('ALL', string(own))))"
        )
        .unionByName(default_total_df, allowMissingColumns=True)
        .groupBy("period")
        .agg(*aliased_columns(n_rows="sum(n_rows)", **estimate_exprs))
    )
