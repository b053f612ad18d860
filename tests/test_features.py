"""Test derived features, population exclusions and time windows."""

import json
from math import inf, nan

import pytest

from tests.comparison import assert_rows_equal
from tests.tables import columns, make_input_df
from underwright.domain import Period
from underwright.errors import DataError
from underwright.operators.features import derive_features, build_feature_table
from underwright.operators.population import (
    apply_exclusions,
    get_eligible_applications,
    filter_period,
    split_windows,
)
from underwright.plans.features import exploration_features, export_modelling_sets
from underwright.plans.preparation import clean_feature_stage
from underwright.sources.schemas import EXTRACT_FIELDS
from underwright.sources.tables import read_table


def derive_feature_rows(spark, rows, *names):
    return [
        tuple(row)
        for row in derive_features(make_input_df(spark, "applications", rows), names)
        .select(*names)
        .collect()
    ]


def test_default_definitions_differ_on_missing_and_boundary_values(spark):
    rows = [
        {"hmin_r3_min": months}
        for months in (None, nan, -1.0, 0.0, 1.0, 12.0, 12.5, 13.0)
    ]
    assert derive_feature_rows(spark, rows, "bp", "defaut_c") == [
        (1, 0),
        (1, 0),
        (1, 1),
        (1, 1),
        (0, 1),
        (0, 1),
        (0, 0),
        (1, 0),
    ]


def test_household_budget_features_handle_missing_values(spark):
    rows = [
        {
            "mcliccsp__1": 89,
            "mclimress__1": 900.0,
            "mclimress__2": 300.0,
            "mcpfmmensres1": 300.0,
        },
        {
            "mcliccsp__1": None,
            "mclimress__1": 900.0,
            "mclimress__2": nan,
            "mclfmalloclog": nan,
            "mcpfmmensres1": 450.0,
        },
        {},
    ]
    actual = derive_feature_rows(
        spark, rows, "mrev_tit", "ressource", "ratio_ress_rav", "rav_rev"
    )
    assert actual == [
        (0.0, 300.0, inf, 0.0),
        (900.0, 900.0, 2.0, None),
        (None, 0.0, None, None),
    ]


def test_spouse_occupation(spark):
    rows = [{"mcliccsp__2": code} for code in (0, 90, 3, None)]
    assert derive_feature_rows(spark, rows, "csp_cj") == [
        (None,),
        ("Retired",),
        ("Else",),
        ("Else",),
    ]


def test_error_lists_all_missing_source_columns(spark):
    with pytest.raises(DataError) as exc_info:
        build_feature_table(
            make_input_df(spark, "applications", [{}]).drop(
                "mclimress__2", "hmin_ctx_min", "mclfchab1", "nb_obs"
            )
        )
    assert set(str(exc_info.value).split("columns ")[1].split(", ")) == {
        "mclimress__2",
        "hmin_ctx_min",
        "mclfchab1",
    }


def test_exclusions_keep_null_fraud_flag_and_drop_null_horizon(spark):
    df = columns(
        spark, horizon_activ=[None, -2, 0, 4, 5, 1], fraudeur=[0, 0, None, 0, 0, 1]
    )
    assert_rows_equal(apply_exclusions(df).select("horizon_activ"), [(-2,), (0,), (4,)])


def test_period_filter_handles_string_dates(spark):
    df = columns(
        spark,
        day=["30/04/2014", "01/05/2014", "31/12/2015", "01/01/2016", "never", None],
    )
    filtered_df = filter_period(
        df, Period.parse("2014-05..2015-12"), "day", "dd/MM/yyyy"
    )
    assert_rows_equal(filtered_df, [("01/05/2014",), ("31/12/2015",)])
    assert filter_period(df, Period(), "day").count() == 6
    assert [
        window_df.count()
        for window_df in split_windows(df, Period.parse("2014-05..2015-12"))
    ] == [6, 0]


def test_rerun_overwrites_both_exported_sets(spark, tiny_data, tmp_path):
    january, march, empty_period = (
        Period.parse(f"{month}..{month}") for month in ("2015-01", "2015-03", "2030-01")
    )
    export_modelling_sets(
        spark,
        tiny_data,
        model_window=january,
        monitoring_window=march,
        output=str(tmp_path),
    )
    export_modelling_sets(
        spark,
        tiny_data,
        model_window=march,
        monitoring_window=empty_period,
        output=str(tmp_path),
    )
    partition_dirs = [
        path.relative_to(tmp_path).as_posix() for path in tmp_path.glob("sets/*/*")
    ]
    assert partition_dirs == ["sets/set_name=model/gen_demande=2015-03-01"]
    assert set(EXTRACT_FIELDS) <= set(
        spark.read.parquet(str(tmp_path / "sets")).columns
    )
    assert [
        step["step_no"]
        for step in json.loads((tmp_path / "exclusions.json").read_text())
    ] == [1, 2, 3, 4]


def test_cleaning_stage_reads_exploration_output(spark, tiny_data, tmp_path):
    exploration_df = exploration_features(spark, tiny_data, output=str(tmp_path))
    cleaned_df = clean_feature_stage(
        spark, tiny_data, source=str(tmp_path / "enriched"), output=str(tmp_path)
    )
    assert cleaned_df.columns[0] == "app_id"
    assert (
        cleaned_df.filter("age_tit BETWEEN 18 AND 85 AND nb_enf IS NOT NULL").count()
        == exploration_df.count()
    )


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, tiny_data, capsys):
    get_eligible_applications(read_table(spark, tiny_data, "applications")).select(
        "horizon_activ"
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "In(tdprcposa" in plan
    assert (
        "struct<tdprdcreat:int,activite_date_min:int,tdprcposa:string,mouch_atena_fraudcode:string>"
        in plan
    )
