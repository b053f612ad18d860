"""Binning of numeric variables into right-closed intervals, using quantiles or user-defined edges."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from underwright.functions.numbers import bin_index
from underwright.functions.sql import case_when, literal, with_columns
from underwright.operators.quantiles import OrderStatistics, quantile_probabilities
from underwright.sources.tables import create_local_table

DECILES = 10

# Sorted cut points, by variable.
Cuts = Mapping[str, Sequence[float]]


def compute_band_edges(
    statistics: OrderStatistics, band_specs: Mapping[str, int | Sequence[float]]
) -> dict[str, list[float]]:
    """Return sorted, distinct edges per variable, including its min and max, or an empty list if it has no values.

    Each spec is either a number of quantile bands or a list of explicit edges.
    """
    quantiles = statistics.quantiles(
        {
            name: quantile_probabilities(spec if isinstance(spec, int) else 1)
            for name, spec in band_specs.items()
        }
    )
    edges = {}
    for name, spec in band_specs.items():
        explicit_edges = (
            [] if isinstance(spec, int) or not statistics.count(name) else spec
        )
        edges[name] = sorted(
            {
                float(edge)
                for edge in [*quantiles[name], *explicit_edges]
                if edge is not None
            }
        )
    return edges


def build_band_table(spark: SparkSession, edges: Cuts) -> DataFrame:
    """Build a DataFrame with one row per variable and band. Bands span adjacent edges and are numbered from 1."""
    bands = [
        (name, band_no, *bounds)
        for name, points in edges.items()
        for band_no, bounds in enumerate(pairwise(points), start=1)
    ]
    return create_local_table(
        spark,
        bands,
        "variable string, band_no int, lower_edge double, upper_edge double",
    )


def compute_quantile_cuts(
    statistics: OrderStatistics, n_bins: Mapping[str, int]
) -> dict[str, list[float]]:
    """Return the distinct finite quantiles strictly between each variable's min and max. Outer bins are open-ended."""
    return {
        name: list(filter(math.isfinite, edges[1:-1]))
        for name, edges in compute_band_edges(statistics, n_bins).items()
    }


def assign_bins(long_df: DataFrame, cuts: Cuts) -> DataFrame:
    """Add ``bin``, the number of the variable's cut points below the value, to a long ``variable, value`` DataFrame."""
    cuts_expr = case_when(
        (
            (f"variable = {literal(name)}", literal(list(points)))
            for name, points in cuts.items()
            if points
        ),
        otherwise="CAST(array() AS ARRAY<DOUBLE>)",
    )
    max_cuts = max(map(len, cuts.values()), default=0)
    return with_columns(
        with_columns(long_df, _cuts=cuts_expr),
        bin=bin_index("value", "_cuts", max_cuts),
    ).drop("_cuts")
