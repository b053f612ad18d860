"""Test cleaning, encoding, the fitted preprocessor and stratified splits."""

import json
from math import inf, nan

import numpy as np
import pytest

from tests.comparison import assert_rows_equal
from tests.tables import columns
from underwright.operators import preprocessor as preprocessor_module
from underwright.operators.cleaning import CleaningPolicy, ValidRange
from underwright.operators.encoding import OneHotEncoding, summarize_rare_levels
from underwright.operators.outliers import fit_quartiles, summarize_outliers
from underwright.operators.preprocessor import Preprocessor
from underwright.plans.preparation import stratified_folds, stratified_split


def test_imputation_uses_medians_after_range_correction(spark):
    rng = np.random.default_rng(3)
    values = {
        f"x{i}": np.where(rng.random(12) < 0.2, nan, rng.integers(0, 20, 12))
        for i in range(18)
    }
    rules = {
        name: ValidRange(
            float(i % 9), float(17 - i // 2), marker=(None, 99.0, -99.0)[i % 3]
        )
        for i, name in enumerate(values)
    }
    values["all_out"], rules["all_out"] = np.arange(12.0), ValidRange(highest=-1.0)
    df = columns(spark, **values)
    cleaned = (
        CleaningPolicy(rules, median_filled=list(values)).fit(df).apply(df).toArrow()
    )
    for name, raw in values.items():
        rule = rules[name]
        out_of_range = (raw < (rule.lowest or -inf)) | (raw > rule.highest)
        corrected = np.where(out_of_range, rule.marker or np.nanmedian(raw), raw)
        assert (
            cleaned[name].to_pylist()
            == np.where(np.isnan(raw), np.nanmedian(corrected), corrected).tolist()
        )


def test_all_missing_column_stays_null(spark):
    df = columns(spark, x=[nan, None])
    assert_rows_equal(
        CleaningPolicy({"x": ValidRange(highest=1.0)}, ["x"]).fit(df).apply(df),
        [(None,), (None,)],
    )


def test_infinite_quartiles_produce_null_bounds(spark):
    df = columns(
        spark, open=[1.0, 2.0, 3.0, inf, inf], closed=[1.0, 2.0, 3.0, 4.0, inf]
    )
    report_df = summarize_outliers(df, fit_quartiles(df, df.columns))
    expected = [("open", None, None, 0), ("closed", 4.0, 8.0, 1)]
    assert_rows_equal(
        report_df.select("variable", "q3", "upper_bound", "n_outliers"), expected
    )


def test_level_at_exactly_five_percent_is_not_rare(spark):
    df = columns(
        spark,
        kept=["a"] * 95 + ["b"] * 5,
        merged=["a"] * 80 + ["others"] * 16 + ["b"] * 4,
    ).selectExpr("*", "string(NULL) AS empty")
    expected = [
        ("kept", 2, 2, 0, []),
        ("merged", 3, 2, 4, ["b"]),
        ("empty", 0, 0, 0, []),
    ]
    assert_rows_equal(summarize_rare_levels(df, df.columns), expected)


def test_levels_differing_only_in_case_get_distinct_columns(spark, tmp_path):
    df = columns(spark, c=["A", "L", "l", "it's `x`.y", None])
    encoding = OneHotEncoding.fit(df, ["c"])
    encoding.encode(encoding.group(df)).write.parquet(str(tmp_path / "encoded"))
    encoded_df = spark.read.parquet(str(tmp_path / "encoded"))
    assert encoded_df.columns == [
        "c",
        "c_L",
        "c_Missing",
        "c_it's `x`.y",
        "c_l#2",
        "indicators",
    ]
    assert_rows_equal(
        encoded_df.where("c IN ('A', 'l')"),
        [("A", 0, 0, 0, 0, []), ("l", 0, 0, 0, 1, ["c_l"])],
    )


@pytest.mark.parametrize("inline_levels", [2000, 1])
def test_reloaded_preprocessor_distinguishes_rare_and_unseen_levels(
    spark, tmp_path, monkeypatch, inline_levels
):
    monkeypatch.setattr(preprocessor_module, "MAX_INLINE_LEVELS", inline_levels)
    train_df = columns(
        spark,
        x=np.arange(101.0),
        home=["F", "L"] * 50 + ["Z"],
        job=["A", None] * 50 + ["A"],
    )
    policy = CleaningPolicy(
        {"x": ValidRange(highest=1000.0)}, ["x"], categories=["home", "job"]
    )
    Preprocessor.fit(train_df, ["x"], ["home", "job"], policy=policy).save(
        str(tmp_path)
    )
    preprocessor = Preprocessor.load(spark, str(tmp_path))

    test_df = columns(
        spark, x=[-500.0, 999.0, 5000.0, None], home=["F", "L", "Z", "others"]
    )
    job_col = "job_Missing"
    expected = [
        (-75.0, 0, 0, 1, [job_col]),
        (175.0, 1, 0, 1, ["home_L", job_col]),
        (50.0, 0, 1, 1, ["home_others", job_col]),
    ]
    prepared_df = preprocessor.transform(test_df, own_medians=False).select(
        "x", "home_L", "home_others", job_col, "indicators"
    )
    assert_rows_equal(prepared_df, [*expected, (50.0, 0, 0, 1, [job_col])])
    assert_rows_equal(
        preprocessor.transform(test_df).select("x"),
        [(-75.0,), (175.0,), (175.0,), (175.0,)],
    )


def test_stratified_split_is_proportional_shuffled_and_reports_counts(
    spark, small_data, tmp_path
):
    split = stratified_split(spark, small_data, output=str(tmp_path)).toPandas()
    for _, stratum in split.groupby("bp"):
        assert abs((stratum.subset == "test").sum() - 0.3 * len(stratum)) < 1
    non_defaults = split[split.bp == 1]
    assert (
        0.45
        < (
            non_defaults[non_defaults.subset == "test"].row_id
            < non_defaults.row_id.median()
        ).mean()
        < 0.55
    )
    assert sum(
        entry["n_rows"] for entry in json.loads((tmp_path / "subsets.json").read_text())
    ) == len(split)


def test_folds_are_independent_of_storage_layout(spark, small_data, rough_data):
    folds = stratified_folds(spark, small_data).collect()
    assert_rows_equal(stratified_folds(spark, rough_data), folds)
    assert len(
        set(folds) & set(stratified_folds(spark, small_data, seed=1).collect())
    ) < 0.25 * len(folds)
