"""Data preparation jobs for modelling: cleaning, outlier clipping, encoding and splitting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from underwright.domain import (
    CATEGORIES,
    MODELLING_WINDOW,
    MONITORING_WINDOW,
    NUMERIC_FEATURES,
    RARE_SHARE,
    SEED,
    TARGET,
    TEST_SHARE,
    Period,
)
from underwright.functions.sql import with_columns
from underwright.operators import outliers
from underwright.operators.cleaning import EXPLORATION_POLICY
from underwright.operators.encoding import OneHotEncoding
from underwright.operators.population import filter_period
from underwright.operators.preprocessor import Preprocessor, fit_transform
from underwright.operators.profile import count_missing_values
from underwright.operators.splits import class_shares, with_folds, with_subset
from underwright.sources.tables import Output, read_table

RAW_AMOUNTS = (
    "mclimress__1",
    "mclimress__2",
    "mclfmallocfam",
    "mcpfmmensres1",
    "zcom_sr_cl_mimpots",
)

_CLEANED_NUMBERS = (
    "dma",
    "age_tit",
    "zcom_sr_cl_mimpots",
    "mrev_tit",
    "mrev_cj",
    "ancien_prof_tit",
    "ancbanc_tit",
    "ancien_banc_tit",
    "ratio_ress_rav",
    "rav_rev",
    "tx_edt",
    "nb_enf",
)


def clean_feature_stage(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Replace implausible values and median-impute missing ones in the staged portfolio or Parquet table ``source``.

    Writes all columns to ``cleaned`` and the pre-imputation missing value counts to ``missing_values.json``. Returns
    the table's key (its first column) and the cleaned columns.
    """
    out = Output(spark, output, "clean_feature_stage")
    features = (
        spark.read.parquet(source)
        if source
        else read_table(spark, data_dir, "staged_features")
    )
    out.report_rows("missing_values", count_missing_values(features))
    cleaned = out.table("cleaned", EXPLORATION_POLICY.fit(features).apply(features))
    return cleaned.selectExpr(features.columns[0], *_CLEANED_NUMBERS, *CATEGORIES)


def clip_outliers(
    spark: SparkSession, data_dir: str, *, columns: Sequence[str] = RAW_AMOUNTS
) -> DataFrame:
    """Clip the extract's amounts to their 2 * IQR outlier bounds, and flag the rows that contained an outlier."""
    applications = read_table(spark, data_dir, "applications")
    quartiles = outliers.fit_quartiles(applications, columns)
    with_counts = applications.selectExpr(
        "app_id", *columns, f"{outliers.outlier_count_expr(quartiles)} AS n_clipped"
    )
    return with_columns(
        outliers.clip_outliers(with_counts, quartiles), has_outlier="n_clipped > 0"
    )


def one_hot_encode(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = ("mclfchab1", "mclfcsitfam", "mdprcprodcom"),
    rare_share: float = RARE_SHARE,
    output: str | None = None,
) -> DataFrame:
    """Group rare levels in the extract's categorical columns, one-hot encode the columns and write ``encoded``."""
    applications = read_table(spark, data_dir, "applications").select(
        "app_id", *columns
    )
    encoder = OneHotEncoding.fit(applications, columns, rare_share)
    encoded = Output(spark, output, "one_hot_encode").table(
        "encoded", encoder.encode(encoder.group(applications))
    )
    return encoded.selectExpr(
        "app_id", *columns, "indicators", f"{len(encoder.indicators)} AS n_indicators"
    )


def preprocess_one_pass(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fit and transform the staged portfolio without saving the fitted state, and write the result to ``prepared``."""
    prepared = fit_transform(read_table(spark, data_dir, "staged_features"))
    stored = Output(spark, output, "preprocess_one_pass").table("prepared", prepared)
    return stored.selectExpr("stage_id", *NUMERIC_FEATURES, "indicators")


def preprocessor_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    window: Period = MODELLING_WINDOW,
    output: str | None = None,
) -> DataFrame:
    """Fit bounds, medians, rare levels and indicator names on the modelling window; save them as ``preprocessor``."""
    preprocessor = Preprocessor.fit(
        filter_period(read_table(spark, data_dir, "staged_features"), window)
    )
    preprocessor.save(Output(spark, output, "preprocessor_fit").path("preprocessor"))
    return preprocessor.describe()


def preprocessor_transform(
    spark: SparkSession,
    data_dir: str,
    *,
    model_window: Period = MODELLING_WINDOW,
    monitoring_window: Period = MONITORING_WINDOW,
    state: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Apply a saved preprocessor to both windows, imputing each with its own medians, and write them to ``windows``.

    ``state`` is a directory written by ``preprocessor_fit``. If omitted, the job first fits and saves a preprocessor.
    """
    out = Output(spark, output, "preprocessor_transform")
    staged = read_table(spark, data_dir, "staged_features")
    model_rows = filter_period(staged, model_window)
    monitoring_rows = filter_period(staged, monitoring_window)
    if state is None:
        Preprocessor.fit(model_rows).save(out.path("preprocessor"))
    preprocessor = Preprocessor.load(spark, state or out.path("preprocessor"))

    # A preprocessor fitted in this run already has the modelling window's medians.
    model_features = with_columns(
        preprocessor.transform(model_rows, own_medians=state is not None),
        window_name="'model'",
    )
    monitoring_features = with_columns(
        preprocessor.transform(monitoring_rows), window_name="'monitoring'"
    )
    stored = out.table("windows", model_features.unionByName(monitoring_features))
    return stored.selectExpr(
        "stage_id", "window_name", TARGET, *NUMERIC_FEATURES, "indicators"
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Split the model rows at random into training and test rows of equal class balance, shown in ``subsets.json``."""
    labels = read_table(spark, data_dir, "model_rows").select("row_id", TARGET)
    split = with_subset(labels, "row_id", test_share=test_share, seed=seed)
    Output(spark, output, "stratified_split").report_rows(
        "subsets", class_shares(split, "subset")
    )
    return split


def stratified_folds(
    spark: SparkSession, data_dir: str, *, folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Randomly assign the model rows to stratified cross-validation folds of equal size."""
    labels = read_table(spark, data_dir, "model_rows").select("row_id", TARGET)
    return with_folds(labels, "row_id", folds=folds, seed=seed)
