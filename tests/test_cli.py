"""Tests for the CLI and the user-facing outputs written by jobs."""

import json
from datetime import datetime

import pytest

from tests.tables import (
    MODEL_TABLES,
    append_table_file,
    make_arrow_table,
    columns,
    copy_tables,
    make_json_record,
)
from underwright.cli import build_parser, discover_jobs, main
from underwright.operators.review import DISPLAY_LABELS, build_review_queue
from underwright.plans.explanation import prediction_extremes
from underwright.plans.monitoring import production_drift_report
from underwright.plans.scoring import reference_review_queue


def test_every_job_has_help(capsys):
    parser = build_parser()
    for argv in (["--help"], *([name, "--help"] for name in discover_jobs())):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args(argv)
    assert "--model-window START..END" in capsys.readouterr().out


def test_result_is_printed_or_saved(spark, tiny_data, tmp_path, capsys):
    assert main(["exclusion_funnel", "--data", tiny_data]) == 0
    assert "late_activation" in capsys.readouterr().out
    assert (
        main(
            [
                "top_values",
                "--data",
                tiny_data,
                "--k",
                "1",
                "--save",
                str(tmp_path / "top.csv"),
            ]
        )
        == 0
    )
    assert spark.read.csv(str(tmp_path / "top.csv"), header=True).count() == 15


def test_invalid_option_value_prints_error_and_returns_exit_code_1(
    spark, tiny_data, capsys
):
    assert main(["predict_requests", "--data", tiny_data, "--threshold", "91.5"]) == 1
    assert "probability" in capsys.readouterr().err


def test_output_directory_with_unrelated_files_is_not_overwritten(
    spark, tiny_data, tmp_path, capsys
):
    (tmp_path / "flags").mkdir()
    (tmp_path / "flags" / "notes.txt").write_text("keep me")
    assert (
        main(["application_flags", "--data", tiny_data, "--output", str(tmp_path)]) == 1
    )
    assert (
        "no job wrote" in capsys.readouterr().err
        and (tmp_path / "flags" / "notes.txt").exists()
    )


def test_review_command_reads_queue_by_index(spark, tiny_data, tmp_path, capsys):
    size = reference_review_queue(spark, tiny_data, output=str(tmp_path)).count()

    def read_entry(index):
        assert main(["review", str(tmp_path / "queue"), str(index)]) == 0
        return json.loads(capsys.readouterr().out)

    first_entry = read_entry(0)
    assert (
        first_entry["has_more"]
        and len(first_entry["features"]) == 19
        and len(first_entry["display"]) == 11
    )
    assert not read_entry(size - 1)["has_more"] and read_entry(size) == {
        "index": size,
        "has_more": False,
    }


@pytest.mark.parametrize(
    ("decisions", "order"),
    [([1, 1, 0, 1], [0, 1, 2, 3]), ([1, 0, 1, 0, 0], [1, 3, 0, 2, 4])],
)
def test_queue_puts_refusals_first_only_when_at_least_two_exist(
    spark, decisions, order
):
    indicators = {
        name: [0.0] * len(decisions)
        for labels in DISPLAY_LABELS.values()
        for name in labels
    }
    queue_df = build_review_queue(
        columns(spark, id=range(len(decisions)), pred=decisions, **indicators), "id"
    )
    assert [row.id for row in queue_df.orderBy("queue_index").collect()] == order


def test_prediction_extremes_writes_min_max_and_random_cases(
    spark, tiny_data, tmp_path
):
    prediction_extremes(spark, tiny_data, output=str(tmp_path))
    cases = spark.read.parquet(str(tmp_path / "cases")).orderBy("proba").collect()
    assert [row.kind for row in cases] == ["proba_min", "random", "proba_max"]


def test_drift_report_rerun_overwrites_only_months_in_its_input(
    spark, tiny_data, tmp_path
):
    def run_report(run_name, months):
        copy_tables(tiny_data, tmp_path / run_name, [*MODEL_TABLES, "model_rows"])
        requests = [
            {
                "request_id": i,
                "sent_at": datetime(2017, month, 9),
                "body": f"[{make_json_record()}]",
            }
            for i, month in enumerate(months)
        ]
        append_table_file(
            tmp_path / run_name,
            "score_requests",
            make_arrow_table("score_requests", requests),
        )
        drift_df = production_drift_report(
            spark, str(tmp_path / run_name), output=str(tmp_path / "out")
        )
        return sorted(
            (row.sent_month.month, row.n_records)
            for row in drift_df.filter("variable = 'score'").collect()
        )

    assert run_report("first", [1, 2]) == [(1, 1), (2, 1)]
    assert run_report("second", [2, 2, 3]) == [(1, 1), (2, 2), (3, 1)]
