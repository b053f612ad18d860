"""Numeric SQL expressions with explicit handling of missing values, division by zero and bin edges."""

from __future__ import annotations

from collections.abc import Sequence

from underwright.functions.sql import case_when, literal

_MAX_UNROLLED_CUTS = 40


def nan_to_null(value: str) -> str:
    """Cast to double and replace NaN with null. Spark would otherwise order NaN above every number."""
    return f"nanvl(CAST({value} AS DOUBLE), NULL)"


def sum_ignoring_missing(*terms: str) -> str:
    """Sum the terms, treating null and NaN as zero."""
    return (
        "(" + " + ".join(f"coalesce({nan_to_null(term)}, 0D)" for term in terms) + ")"
    )


def ratio(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning signed infinity for x/0 and null for 0/0."""
    signed_infinity = f"nullif(sign({numerator}), 0D) * double('inf')"
    return f"IF(({denominator}) = 0, {signed_infinity}, try_divide({numerator}, {denominator}))"


def is_outside(value: str, lower: float | None, upper: float | None) -> str:
    """Check whether a value is strictly outside the bounds; false for missing values. A bound of None is ignored."""
    return f"coalesce({nan_to_null(value)} < {literal(lower)} OR {nan_to_null(value)} > {literal(upper)}, false)"


def clip(value: str, lower: float | None, upper: float | None) -> str:
    """Clip a value to the bounds; null for missing values."""
    value_expr = nan_to_null(value)
    lower_expr = literal(lower)
    upper_expr = literal(upper)
    return case_when(
        [
            (f"{value_expr} < {lower_expr}", lower_expr),
            (f"{value_expr} > {upper_expr}", upper_expr),
        ],
        otherwise=value_expr,
    )


def logistic(margin: str) -> str:
    """Convert a log-odds margin to a probability."""
    return f"(1D / (1D + exp(-({margin}))))"


def bin_index(value: str, cuts: str, max_cuts: int) -> str:
    """Count the elements of the sorted array ``cuts`` that are strictly less than the value; null for a null value.

    The result is a zero-based index into right-closed bins: a value equal to a cut point falls in the lower bin.
    """
    if max_cuts <= _MAX_UNROLLED_CUTS:
        count = (
            " + ".join(f"IF(get({cuts}, {i}) < {value}, 1, 0)" for i in range(max_cuts))
            or "0"
        )
    else:
        steps = literal([2**power for power in reversed(range(max_cuts.bit_length()))])
        count = f"aggregate({steps}, 0, (_at, _step) -> IF(get({cuts}, _at + _step - 1) < {value}, _at + _step, _at))"
    return f"IF({value} IS NULL, NULL, {count})"


def band_number(value: str, edges: Sequence[float]) -> str:
    """Return the value's one-based band number. Bands are right-closed; the first also includes its lower edge."""
    cuts = list(edges[1:-1])
    return f"(1 + {bin_index(nan_to_null(value), literal(cuts), len(cuts))})"


def truncate_precision(value: str, bits: int) -> str:
    """Build a monotonically non-decreasing key by reducing the value to ``bits`` significant bits.

    Uses Veltkamp's floating-point splitting. The value is scaled down first to prevent the product from overflowing.
    """
    scaled = f"({value} * {literal(2.0**-64)})"
    product = f"({scaled} * {literal(2.0 ** (53 - bits) + 1)})"
    return f"nanvl({product} - ({product} - {scaled}), {value})"
