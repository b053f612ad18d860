"""Test row-level functions on boundary values."""

from datetime import date
from math import inf, nan

import numpy as np
import pytest

from tests.tables import columns
from underwright.domain import Period
from underwright.functions import criteria, dates, numbers
from underwright.functions.permutations import permute_indices
from underwright.functions.sql import literal, quoted


def evaluate(spark, expression, **inputs):
    return [row[0] for row in columns(spark, **inputs).selectExpr(expression).collect()]


def test_literals_round_trip_through_sql_parser(spark):
    strings = ["it's", "back\\slash", "${spark.app.name}", "é\n", ""]
    values = [*strings, 0.1 + 0.2, 5e-324, -inf, 7, date(2016, 2, 29), [1.5]]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_quoted_escapes_special_characters_in_column_names(spark):
    assert evaluate(spark, quoted("a `b`.c"), **{"a `b`.c": [3]}) == [3]


def test_month_of_validates_year_and_month_but_ignores_day(spark):
    raw_dates = [
        20150312,
        20150399,
        19000100,
        20991231,
        20151301,
        20150001,
        18991231,
        21000101,
        201503,
        99999999,
        -1,
        None,
    ]
    expected = [
        date(2015, 3, 1),
        date(2015, 3, 1),
        date(1900, 1, 1),
        date(2099, 12, 1),
        *[None] * 8,
    ]
    assert evaluate(spark, dates.month_of("x"), x=raw_dates) == expected


def test_months_between_may_be_negative(spark):
    end_dates = [20160201, 20151101, 20150930, 99999999, None]
    assert evaluate(
        spark, dates.months_between("a", "b"), a=[20151130] * 5, b=end_dates
    ) == [3, 0, -2, None, None]


def test_birth_year_requires_four_ascii_digits(spark):
    years = [
        "1900",
        "2099",
        "1899",
        "2100",
        "1980 ",
        " 1980",
        "+1980",
        "01980",
        "198",
        "19x0",
        "١٩٨٠",
        "1980\n",
        "",
    ]
    birth_dates = [f"31.13.{year}" for year in years]
    assert evaluate(spark, dates.birth_year("x"), x=[*birth_dates, None]) == [
        1900,
        2099,
        *[None] * 12,
    ]


def test_two_digit_years_pivot_after_23(spark):
    raw_years = [
        "23",
        "24",
        "0",
        "07",
        "99",
        "**",
        "",
        " 5",
        "5 ",
        "-1",
        "+1",
        "100",
        "5.",
        "٥",
        None,
    ]
    years = evaluate(
        spark, dates.full_year(dates.parse_two_digit_int("x")), x=raw_years
    )
    assert years == [2023, 1924, 2000, 2007, 1999, *[None] * 10]


def test_ratio_handles_division_by_zero(spark):
    numerators = [1.0, -1.0, 1.0, 0.0, 4.0, None]
    divisors = [0.0, 0.0, -0.0, 0.0, 2.0, 0.0]
    actual = evaluate(spark, numbers.ratio("a", "b"), a=numerators, b=divisors)
    assert actual == [inf, -inf, inf, None, 2.0, None]


def test_clip_returns_null_for_missing_values(spark):
    values = [-inf, 0.5, inf, nan, None]
    assert evaluate(spark, numbers.clip("x", 0.0, 1.0), x=values) == [
        0.0,
        0.5,
        1.0,
        None,
        None,
    ]
    assert evaluate(spark, numbers.clip("x", None, None), x=values) == [
        -inf,
        0.5,
        inf,
        None,
        None,
    ]


@pytest.mark.parametrize("n_cuts", [1, 9, 64, 100])
def test_value_on_bin_edge_falls_in_lower_bin(spark, n_cuts):
    bin_edges = np.arange(float(n_cuts)).tolist()
    values = [-inf, *np.arange(-1, n_cuts + 1, 0.5).tolist(), inf]
    actual = evaluate(
        spark, numbers.bin_index("x", literal(bin_edges), n_cuts), x=[*values, None]
    )
    assert actual == [*np.searchsorted(bin_edges, values).tolist(), None]


def test_truncate_precision_is_monotonic(spark):
    rng = np.random.default_rng(0)
    random_floats = rng.integers(0, 2**64, 5000, dtype=np.uint64).view(float)
    near_midpoints = (np.arange(64.0, 256.0) + 0.5)[:, None] * (
        1 + np.arange(-3, 4) * 2.0**-52
    )
    values = np.sort(
        [
            *random_floats[~np.isnan(random_floats)],
            *near_midpoints.ravel(),
            0.0,
            5e-324,
            1.7e308,
            inf,
            -inf,
        ]
    )
    keys = evaluate(spark, numbers.truncate_precision("x", 7), x=values)
    assert keys == sorted(keys) and keys.count(inf) == keys.count(-inf) == 1


def test_default_flags_are_sorted_by_stage_and_horizon():
    names = [
        "H2_CTX",
        "bp",
        "H10_R1",
        "H1_CTX_R2",
        "H2_R1",
        "H1_R2",
        "H12_R",
        "H3_CTX_R1",
    ]
    assert criteria.default_flag_columns(names) == [
        "H2_R1",
        "H10_R1",
        "H1_R2",
        "H3_CTX_R1",
        "H1_CTX_R2",
        "H2_CTX",
    ]
    assert criteria.parse_flag_name("H12_CTX_R3") == ("CTX_R3", 12)
    with pytest.raises(ValueError, match="R0"):
        criteria.event_columns("R0")


def test_period_includes_entire_end_month():
    assert Period.parse("2016-01..2016-02") == Period(
        date(2016, 1, 1), date(2016, 2, 29)
    )
    assert Period.parse("..2016-02-03") == Period(None, date(2016, 2, 3))
    for text in ("2016-02..2016-01", "2016-01", "2016-13.."):
        with pytest.raises(ValueError):
            Period.parse(text)


@pytest.mark.parametrize("size", [1, 2, 5, 64, 65, 1000])
def test_permutations_are_bijective_and_uniform(size):
    permuted = permute_indices(np.arange(size), size, np.array([7], np.uint64)).tolist()
    assert sorted(permuted) == list(range(size)) and (
        size < 10 or permuted != sorted(permuted)
    )
    position_counts = np.bincount(
        permute_indices(np.zeros(1), size, np.arange(500 * size, dtype=np.uint64)),
        minlength=size,
    )
    assert 380 < position_counts.min() and position_counts.max() < 620
