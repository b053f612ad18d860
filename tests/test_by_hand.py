"""Test reports against hand-calculated results on small synthetic datasets."""

from datetime import date, datetime
from math import log, sqrt

import pytest

from tests.comparison import assert_rows_equal
from tests.tables import append_table_file, make_arrow_table, columns, make_input_df
from underwright.errors import DataError
from underwright.operators.defaults import compare_criteria
from underwright.operators.metrics import compute_score_band_risk
from underwright.operators.stability import Baseline
from underwright.plans import backtesting, portfolio, variables

ELIGIBLE = {"flag_finance": 1, "fraudeur": 0, "flag_actif": 1, "horizon_activ": 0}


def write_data_dir(folder, **tables) -> str:
    for name, rows in tables.items():
        id_column = make_arrow_table(name, []).column_names[0]
        append_table_file(
            folder,
            name,
            make_arrow_table(
                name, [{id_column: i, **row} for i, row in enumerate(rows)]
            ),
        )
    return str(folder)


def make_financed_application(day: int, **overrides) -> dict:
    return {
        "tdprdcreat": day,
        "activite_date_min": day,
        "tdprcposa": "ENC",
        **overrides,
    }


def test_compare_criteria_with_and_without_immature_accounts(spark):
    histories = (
        [(1, 9)] * 4
        + [(3, 9)] * 2
        + [(None, 9)] * 6
        + [(1, 2), (None, 2), (1, 0), (None, None)]
    )
    accounts_df = make_input_df(
        spark,
        "applications",
        [{"hmin_r1_min": month, "nb_obs": age} for month, age in histories],
    )
    metric_columns = "n_effective n_base n_var n_both rate_base p_var_given_base p_base_given_var jaccard cramers_v".split()

    def compute_h3_metrics(months_observed):
        comparison_df = compare_criteria(
            accounts_df, ["R1"], 3, "R1", 1, months_observed
        )
        return comparison_df.filter("criterion = 'H3_R1'").select(metric_columns)

    def corrected_cramers_v(chi2, n):
        return sqrt((chi2 / n - 1 / (n - 1)) / (1 - 1 / (n - 1)))

    # The 2x2 contingency tables are (6, 0, 2, 8) for all accounts and (4, 0, 2, 6) for mature accounts.
    chi2_all = 16 * (48 - 8) ** 2 / (6 * 10 * 8 * 8)
    chi2_mature = 12 * (24 - 6) ** 2 / (4 * 8 * 6 * 6)
    assert_rows_equal(
        compute_h3_metrics(None),
        [(16, 6, 8, 6, 6 / 16, 1.0, 6 / 8, 6 / 8, corrected_cramers_v(chi2_all, 16))],
    )
    assert_rows_equal(
        compute_h3_metrics("nb_obs"),
        [
            (
                12,
                5,
                6,
                4,
                5 / 14,
                4 / 5,
                4 / 6,
                4 / 7,
                corrected_cramers_v(chi2_mature, 12),
            )
        ],
    )


def test_decision_rates(spark, tmp_path):
    statuses = {20150105: ["ENC", "SOL", "ANN", "RAG", "enc"], 20150228: ["ENC", "REF"]}
    rows = [
        {"tdprdcreat": day, "tdprcposa": code, "zcom_se_nsoc": 236}
        for day in statuses
        for code in statuses[day]
    ]
    result_df = portfolio.decision_rates(
        spark,
        write_data_dir(
            tmp_path, applications=[*rows, make_financed_application(20150101)]
        ),
    )
    assert_rows_equal(
        result_df,
        [
            (date(2015, 1, 1), 2, 1, 1, 0.5, 0.25, 0.25),
            (date(2015, 2, 1), 1, 0, 1, None, None, None),
        ],
    )


def test_period_summary(spark, tmp_path):
    rows = [
        make_financed_application(20140430),
        make_financed_application(20140501, hmin_r3_min=12),
        make_financed_application(20150430, hmin_r3_min=13),
    ]
    rows += [
        make_financed_application(20151231, hmin_ctx_min=2),
        make_financed_application(20151201),
        make_financed_application(20151201, mouch_atena_fraudcode="CG1"),
    ]
    may = date(2014, 5, 1)
    april = date(2015, 4, 1)
    december = date(2015, 12, 1)
    expected = [("DF1", may, december, 3, 4, 2, 0.5), ("DF2", may, april, 2, 2, 1, 0.5)]
    expected += [
        ("DF3", april, december, 2, 3, 1, 1 / 3),
        ("DF4", None, None, 0, 0, 0, None),
    ]
    assert_rows_equal(
        portfolio.period_summary(spark, write_data_dir(tmp_path, applications=rows)),
        expected,
    )


def test_monthly_backtest(spark, tmp_path):
    accounts = [
        make_financed_application(20150110, nb_obs=12, hmin_r3_min=month)
        for month in (None, None, 5, 5)
    ]
    data_dir = write_data_dir(
        tmp_path,
        applications=[*accounts, make_financed_application(20150110, nb_obs=11)],
    )
    score_log = dict(
        log_id=range(6),
        app_id=[0, 1, 2, 3, 2, 4],
        score=[0.99, 0.5, 0.95, 0.5, 0.1, 0.99],
    )
    timestamps = [datetime(2015, 1, day) for day in range(1, 7)]
    columns(
        spark, **score_log, model_version=["1"] * 6, scored_at=timestamps
    ).write.parquet(f"{data_dir}/score_log.parquet")
    assert_rows_equal(
        backtesting.monthly_backtest(spark, data_dir),
        [("1", date(2015, 1, 1), 4, 2, 2.5 / 4, 0.5, 0.5)],
    )


def test_score_bands(spark):
    scored_df = columns(
        spark, model=["m"] * 5, score=[0.2, 0.4, 0.6, 0.8, 1.5], bp=[0, 0, 1, 0, 1]
    )
    expected = [
        ("m", 1, 0.2, 0.6, 3, 2, 2 / 3, 0.6, 2 / 3),
        ("m", 2, 0.8, 1.0, 2, 1, 0.5, 0.1, 1.0),
    ]
    assert_rows_equal(compute_score_band_risk(scored_df, "model", bands=2), expected)


def test_variable_power(spark, tmp_path):
    applicants = [(20.0, 0), (20.0, 0), (20.0, 1), (60.0, 1), (60.0, 1), (None, 0)]
    rows = [
        {**ELIGIBLE, "age_tit": age, "bp": label, "csp_tit": "worker"}
        for age, label in applicants
    ]
    data_dir = write_data_dir(tmp_path, staged_features=rows)
    information_value = (1 / 3 - 1) * log(1.5 / 3.5) + 2 / 3 * log(
        (2.5 / 3.5) / (0.5 / 2.5)
    )
    result_df = variables.variable_power_ranking(
        spark, data_dir, numbers=["age_tit"], categories=["csp_tit"]
    )
    assert_rows_equal(
        result_df,
        [("age_tit", 5, information_value, 2 / 3, 1), ("csp_tit", 6, 0.0, None, 2)],
    )


def test_weighted_band_risk_overall_and_over_time(spark, tmp_path):
    in_time = date(2015, 2, 1)
    out_of_time = date(2016, 6, 1)
    applicants = [
        (in_time, 20.0, 0, 1.0),
        (in_time, 30.0, 1, 3.0),
        (in_time, 40.0, 1, 4.0),
        (in_time, 90.0, 0, 0.0),
    ]
    applicants += [(out_of_time, 10.0, 0, 2.0), (out_of_time, None, 1, 6.0)]
    rows = [
        {**ELIGIBLE, "gen_demande": month, "age_tit": age, "bp": bp, "weight": w}
        for month, age, bp, w in applicants
    ]
    data_dir = write_data_dir(tmp_path, staged_features=rows)
    q1_2015 = date(2015, 1, 1)
    q2_2016 = date(2016, 4, 1)
    assert_rows_equal(
        variables.band_risk_over_time(spark, data_dir, bands={"age_tit": 2}).drop(
            "variable"
        ),
        [
            (q1_2015, 1, 2, 4.0, 1.0, 0.5, 0.25, 0.125, 0.25),
            (q1_2015, 2, 1, 4.0, 0.0, 0.5, 0.0, 0.125, 0.0),
            (q2_2016, 0, 1, 6.0, 0.0, 0.75, 0.0, 0.25, None),
            (q2_2016, 1, 1, 2.0, 2.0, 0.25, 1.0, 0.25, 0.25),
        ],
    )
    weighted_df = variables.risk_by_quantile(
        spark, data_dir, bands={"age_tit": 2}, weight="weight"
    )
    assert_rows_equal(
        weighted_df.select("upper_edge", "nb_applicants", "risk_rate"),
        [(25.0, 3.0, 1.0), (40.0, 7.0, 0.0)],
    )
    with pytest.raises(DataError, match="weight fails the target check"):
        variables.marginal_numeric(spark, data_dir, target="weight")


def test_baseline_bin_counts_include_missing_indicator_values(spark):
    df = columns(
        spark, x=[1.0, 2.0, 3.0], a=[0.0, 1.0, 1.0], b=[None, 0.0, float("nan")]
    )
    expected = [
        ("x", 0, 2),
        ("x", 1, 1),
        ("a", 0, 1),
        ("a", 1, 2),
        ("b", 0, 1),
        ("b", None, 2),
    ]
    assert_rows_equal(Baseline.of(df, ["x"], ["a", "b"], bins=2).counts, expected)
