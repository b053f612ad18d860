"""Transform the feature table into model inputs: cleaning, exclusions, outlier handling and one-hot encoding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from underwright.domain import (
    CATEGORIES,
    MISSING_LEVEL,
    NUMERIC_FEATURES,
    OTHERS_LEVEL,
    RARE_SHARE,
)
from underwright.functions.numbers import clip
from underwright.functions.sql import (
    case_when,
    is_one_of,
    literal,
    quoted,
    with_columns,
)
from underwright.operators.checks import require_columns
from underwright.operators.cleaning import (
    MODEL_POLICY,
    Cleaner,
    CleaningPolicy,
    ValidRange,
)
from underwright.operators.encoding import OneHotEncoding, build_level_table
from underwright.operators.joins import find_hot_keys, lookup_join
from underwright.operators.outliers import (
    Quartiles,
    clip_outliers,
    fit_quartiles,
    replace_outliers_with_median,
)
from underwright.operators.population import apply_exclusions
from underwright.session import run_concurrently
from underwright.sources import files
from underwright.sources.tables import create_local_table, materialize

# Maximum number of known levels to inline in the query plan. Above this, a lookup join is used.
MAX_INLINE_LEVELS = 2000

_LEVELS_SCHEMA = "variable string, value string, encoded_as string"


def fit_transform(
    df: DataFrame,
    numbers: Sequence[str] = NUMERIC_FEATURES,
    categories: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Preprocess ``df`` statelessly using its own statistics. Keep all rows and replace outliers with the median."""

    def preprocess_numeric() -> DataFrame:
        cleaned_df = MODEL_POLICY.fit(df).apply(df)
        return replace_outliers_with_median(
            cleaned_df, fit_quartiles(cleaned_df, numbers)
        )

    preprocessed_df, encoding = run_concurrently(
        df.sparkSession, preprocess_numeric, lambda: OneHotEncoding.fit(df, categories)
    )
    return encoding.encode(encoding.group(preprocessed_df)).drop(*categories)


@dataclass(frozen=True)
class Preprocessor:
    """Preprocessor fitted on the modelling window. Levels stay in a DataFrame, as their cardinality is unbounded."""

    cleaner: Cleaner
    quartiles: Mapping[str, Quartiles]
    encoding: OneHotEncoding
    levels: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numbers: Sequence[str] = NUMERIC_FEATURES,
        categories: Sequence[str] = CATEGORIES,
        rare_share: float = RARE_SHARE,
        policy: CleaningPolicy = MODEL_POLICY,
    ) -> Preprocessor:
        """Fit medians on all rows, and outlier bounds and categorical levels on the eligible rows."""

        def fit_numeric() -> tuple[Cleaner, dict[str, Quartiles]]:
            cleaner = policy.fit(df)
            return cleaner, fit_quartiles(apply_exclusions(cleaner.apply(df)), numbers)

        def fit_categorical() -> tuple[OneHotEncoding, DataFrame]:
            levels_df = materialize(
                build_level_table(apply_exclusions(df), categories, rare_share).drop(
                    "n", "is_rare"
                )
            )
            return OneHotEncoding.of_levels(levels_df, categories), levels_df

        numeric_state, categorical_state = run_concurrently(
            df.sparkSession, fit_numeric, fit_categorical
        )
        return cls(*numeric_state, *categorical_state)

    def transform(
        self, df: DataFrame, own_medians: bool = True, exclusions: bool = True
    ) -> DataFrame:
        """Clean the data, filter to eligible rows, clip numeric columns and one-hot encode categorical columns.

        Cleaning uses the batch's own medians by default. Set ``own_medians=False`` to use the fitted medians.
        """
        cleaned_df = (
            self.cleaner.policy.fit(df) if own_medians else self.cleaner
        ).apply(df)
        return self._clip_and_encode(
            apply_exclusions(cleaned_df) if exclusions else cleaned_df
        )

    def model_inputs(self, cleaned_df: DataFrame) -> DataFrame:
        """Clip and encode cleaned rows, renaming indicators to model feature names (lowercase, ``_`` for spaces)."""
        encoded_df = self._clip_and_encode(cleaned_df).drop("indicators")
        feature_names = {
            name: name.lower().replace(" ", "_") for name in self.encoding.indicators
        }
        features_df = with_columns(
            encoded_df, **{name: f"double({quoted(name)})" for name in feature_names}
        )
        return features_df.withColumnsRenamed(feature_names)

    def _clip_and_encode(self, df: DataFrame) -> DataFrame:
        clipped_df = clip_outliers(
            df,
            {
                name: stats
                for name, stats in self.quartiles.items()
                if name in df.columns
            },
        )
        level_exprs = {
            name: f"coalesce(string({quoted(name) if name in df.columns else 'NULL'}), '{MISSING_LEVEL}')"
            for name in self.encoding.levels
        }
        return self.encoding.encode(
            self._group(with_columns(clipped_df, **level_exprs))
        ).drop(*self.encoding.levels)

    def _group(self, df: DataFrame) -> DataFrame:
        """Map each level to its encoded level. Levels not seen during fitting become null, not ``others``."""
        known_levels = self.levels.take(MAX_INLINE_LEVELS + 1)
        if len(known_levels) <= MAX_INLINE_LEVELS:
            mapping_exprs = {}
            for name, encoded_levels in self.encoding.levels.items():
                rare_levels = [
                    row.value
                    for row in known_levels
                    if row.variable == name and row.encoded_as == OTHERS_LEVEL
                ]
                frequent_levels = [
                    level for level in encoded_levels if level != OTHERS_LEVEL
                ]
                level = quoted(name)
                branches = [
                    (is_one_of(level, frequent_levels), level),
                    (is_one_of(level, rare_levels), literal(OTHERS_LEVEL)),
                ]
                mapping_exprs[name] = case_when(branches)
            return with_columns(df, **mapping_exprs)

        joined_df = df
        for name, encoded_levels in self.encoding.levels.items():
            lookup_df = self.levels.filter(f"variable = {literal(name)}").selectExpr(
                f"value AS {quoted(name)}", "encoded_as"
            )
            # A stream cannot be sampled up front, so use the levels that were frequent during fitting as its hot keys.
            hot_keys = find_hot_keys(
                (
                    lookup_df.filter(is_one_of(quoted(name), encoded_levels))
                    if df.isStreaming
                    else df
                ),
                [name],
            )
            joined_df = lookup_join(
                joined_df,
                lookup_df,
                [name],
                spread_by=df.columns,
                how="left",
                hot=hot_keys,
            )
            joined_df = joined_df.drop(name).withColumnRenamed("encoded_as", name)
        return joined_df

    def describe(self) -> DataFrame:
        """Return the fitted state: one row per numeric column with its bounds and median, and one per known level."""
        numeric_df = create_local_table(
            self.levels.sparkSession,
            [
                (name, "", *stats.bounds, stats.median)
                for name, stats in self.quartiles.items()
            ],
            "variable string, modality string, lower_bound double, upper_bound double, median_value double",
        )
        reference_level = case_when(
            (f"variable = {literal(name)}", literal(encoded_levels[0]))
            for name, encoded_levels in self.encoding.levels.items()
            if encoded_levels
        )
        indicator_expr = f"IF(encoded_as <> {reference_level}, concat(variable, '_', encoded_as), NULL) AS indicator"
        levels_df = self.levels.selectExpr(
            "variable", "value AS modality", "encoded_as", indicator_expr
        )
        return numeric_df.unionByName(levels_df, allowMissingColumns=True)

    def save(self, folder: str) -> None:
        self.levels.write.mode("overwrite").parquet(f"{folder}/levels")
        state = {
            "cleaner": asdict(self.cleaner),
            "quartiles": {
                name: asdict(stats) for name, stats in self.quartiles.items()
            },
            "encoding": self.encoding.levels,
        }
        files.write_json(self.levels.sparkSession, f"{folder}/state.json", state)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Preprocessor:
        state = files.read_json(spark, f"{folder}/state.json")
        cleaner_state = state["cleaner"]
        rules = {
            name: ValidRange(**rule)
            for name, rule in cleaner_state["policy"]["rules"].items()
        }
        return cls(
            Cleaner(
                CleaningPolicy(**{**cleaner_state["policy"], "rules": rules}),
                cleaner_state["replacements"],
                cleaner_state["fills"],
            ),
            {name: Quartiles(**stats) for name, stats in state["quartiles"].items()},
            OneHotEncoding(state["encoding"]),
            spark.read.schema(_LEVELS_SCHEMA).parquet(f"{folder}/levels"),
        )


@dataclass(frozen=True)
class ModelInput:
    """Definition of a model feature: a clipped numeric column, or an indicator for given levels of another column."""

    feature: str
    source_column: str
    lower_bound: float
    upper_bound: float
    fill_value: float
    levels: Sequence[str]

    @property
    def expression(self) -> str:
        if self.feature == self.source_column:
            return clip(quoted(self.source_column), self.lower_bound, self.upper_bound)
        level_expr = f"coalesce({quoted(self.source_column)}, '{MISSING_LEVEL}')"
        return f"IF({is_one_of(level_expr, self.levels)}, 1D, 0D)"


@dataclass(frozen=True)
class InputTable:
    """A preprocessor that was stored as one row per model feature."""

    inputs: Sequence[ModelInput]

    @property
    def cleaner(self) -> Cleaner:
        return MODEL_POLICY.with_medians(
            {entry.feature: entry.fill_value for entry in self.inputs}
        )

    def model_inputs(self, cleaned_df: DataFrame) -> DataFrame:
        """Add or replace the model's features. This is a plain projection, so it also supports streaming DataFrames."""
        require_columns(cleaned_df, [entry.source_column for entry in self.inputs])
        return with_columns(
            cleaned_df, **{entry.feature: entry.expression for entry in self.inputs}
        )
