"""Rare-level grouping and one-hot encoding for categorical columns."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from underwright.domain import MISSING_LEVEL, OTHERS_LEVEL, RARE_SHARE
from underwright.functions.sql import (
    case_when,
    flag,
    is_one_of,
    literal,
    aliased_columns,
    quoted,
    with_columns,
)
from underwright.operators.joins import with_variable_totals
from underwright.operators.profile import value_counts
from underwright.sources.tables import create_local_table


def build_level_table(
    df: DataFrame,
    columns: Sequence[str],
    rare_share: float = RARE_SHARE,
    null_level: str | None = MISSING_LEVEL,
) -> DataFrame:
    """Return one row per level (``variable``, ``value``) with its count ``n``, ``is_rare`` and ``encoded_as``."""
    if not 0 < rare_share <= 1:
        raise ValueError("the rare share must lie above 0 and at most at 1")
    counts_df = with_variable_totals(
        value_counts(df, columns, null_level), total="sum(n)"
    )
    levels_df = counts_df.selectExpr(
        "variable", "value", "n", f"n / total < {literal(rare_share)} AS is_rare"
    )
    return with_columns(levels_df, encoded_as=f"IF(is_rare, '{OTHERS_LEVEL}', value)")


def summarize_rare_levels(
    df: DataFrame, columns: Sequence[str], rare_share: float = RARE_SHARE
) -> DataFrame:
    """Report each column's cardinality before and after grouping, and list its rare levels. Nulls are excluded.

    The list is collected into a single array. For a column with millions of levels, use ``build_level_table`` instead.
    """
    is_others = f"encoded_as = '{OTHERS_LEVEL}'"
    summary_df = (
        build_level_table(df, columns, rare_share, null_level=None)
        .groupBy("variable")
        .agg(
            *aliased_columns(
                levels_before="count(*)",
                levels_after=f"count_if(NOT {is_others}) + max({flag(is_others)})",
                n_rows_grouped="sum(IF(is_rare, n, 0))",
                grouped_levels="sort_array(collect_list(IF(is_rare, value, NULL)))",
            )
        )
    )
    variables_df = create_local_table(
        df.sparkSession, [(name,) for name in columns], "variable string"
    )
    report_df = variables_df.join(summary_df, "variable", "left").fillna(0)
    return with_columns(report_df, grouped_levels="coalesce(grouped_levels, array())")


@dataclass(frozen=True)
class OneHotEncoding:
    """One-hot encoding defined by the sorted levels of each categorical column after rare-level grouping.

    The first level is the reference level and has no indicator. At most 1/rare_share levels per column remain
    ungrouped, so the encoding stays small regardless of input cardinality.
    """

    levels: Mapping[str, Sequence[str]]

    @classmethod
    def of_levels(cls, levels_df: DataFrame, columns: Sequence[str]) -> OneHotEncoding:
        """Create an encoding from the output of ``build_level_table``."""
        level_rows = levels_df.select("variable", "encoded_as").distinct().collect()
        return cls(
            {
                name: sorted(
                    row.encoded_as for row in level_rows if row.variable == name
                )
                for name in columns
            }
        )

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], rare_share: float = RARE_SHARE
    ) -> OneHotEncoding:
        return cls.of_levels(build_level_table(df, columns, rare_share), columns)

    @property
    def indicators(self) -> dict[str, tuple[str, str]]:
        """Mapping from each indicator name, ``<column>_<level>``, to its source column and level.

        Spark column names are case-insensitive, so a name that collides with an earlier one gets a numeric suffix.
        """
        name_counts: Counter[str] = Counter()
        indicators = {}
        for column, levels in self.levels.items():
            for level in levels[1:]:
                name = f"{column}_{level}"
                name_counts[name.lower()] += 1
                indicators[
                    (
                        name
                        if name_counts[name.lower()] == 1
                        else f"{name}#{name_counts[name.lower()]}"
                    )
                ] = (column, level)
        return indicators

    def group(self, df: DataFrame) -> DataFrame:
        """Replace nulls with ``Missing``, then map rare and unseen levels to ``others``."""
        grouping_exprs = {}
        for column, levels in self.levels.items():
            level_expr = f"coalesce(string({quoted(column)}), '{MISSING_LEVEL}')"
            grouping_exprs[column] = (
                f"IF({is_one_of(level_expr, levels)}, {level_expr}, '{OTHERS_LEVEL}')"
            )
        return with_columns(df, **grouping_exprs)

    def encode(self, grouped_df: DataFrame) -> DataFrame:
        """Add the 0/1 indicator columns and an ``indicators`` array with the names of those set to 1."""
        indicator_exprs = {
            name: flag(f"{quoted(column)} = {literal(level)}")
            for name, (column, level) in self.indicators.items()
        }
        active_names_sql = ", ".join(
            f"IF({is_one_of(quoted(column), levels[1:])}, concat({literal(column)}, '_', {quoted(column)}), NULL)"
            for column, levels in self.levels.items()
        )
        return with_columns(
            grouped_df,
            **indicator_exprs,
            indicators=f"array_compact(array({active_names_sql}))",
        )


def decode(labels: Mapping[str, str], otherwise: str) -> str:
    """Build a CASE expression that returns the label of the first listed indicator column set to 1."""
    return case_when(
        ((f"{quoted(name)} = 1", literal(label)) for name, label in labels.items()),
        literal(otherwise),
    )
