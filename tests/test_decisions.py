"""Test pending-application decisions and model swap analysis against their underlying jobs."""

import json
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.comparison import assert_rows_equal
from tests.tables import (
    MODEL_TABLES,
    append_table_file,
    make_arrow_table,
    columns,
    copy_tables,
    make_csv_line,
    make_extract_lines,
    read_arrow,
)
from underwright.domain import DECISION_STATUSES, DOSSIER_KEY
from underwright.models import store as store_module
from underwright.plans.decisions import decide_pending_applications, model_swap_analysis
from underwright.plans.ingestion import merge_extracts
from underwright.plans.scoring import score_raw_applications
from underwright.sources.tables import read_table
from underwright.streaming.scoring import stream_score_applications


def test_every_pending_application_is_scored(spark, small_data):
    decided = sum(DECISION_STATUSES.values(), ())
    pending_pdf = (
        merge_extracts(spark, small_data).toPandas().query("tdprcposa not in @decided")
    )
    result_pdf = decide_pending_applications(spark, small_data).toPandas()
    joined_pdf = result_pdf.merge(
        pending_pdf, on=list(DOSSIER_KEY), validate="one_to_one"
    )
    assert len(joined_pdf) == len(result_pdf) == len(pending_pdf)
    assert (
        list(result_pdf.main_reason.isna())
        == list(result_pdf.prediction == 1)
        == list(result_pdf.score >= 0.915)
    )

    scores_pdf = score_raw_applications(
        spark, small_data, own_medians=False, exclusions=False
    ).toPandas()
    kept_pdf = joined_pdf[joined_pdf.outcome == "kept"]
    assert len(kept_pdf) > 0
    np.testing.assert_allclose(
        kept_pdf.score, scores_pdf.set_index("app_id").score[kept_pdf.source_id]
    )


def test_refusal_reason_is_the_top_contributing_feature(spark, tiny_data, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    copy_tables(tiny_data, data_dir, [*MODEL_TABLES[1:], "model_rows"])
    # Synthetic model that lowers the log-odds by 3 for age below 25 and by 5 for income below 500.
    stumps = dict(
        features=[["age_tit", "", ""], ["ressource", "", ""]],
        conditions=[[25.0, -1, 2], [500.0, -3, 2]],
    )
    tree_structure = dict(
        left_children=[[1, -1, -1]] * 2,
        right_children=[[2, -1, -1]] * 2,
        default_left=[[True] * 3] * 2,
    )
    trees_df = columns(
        spark, model_version=["1.0.0"] * 2, tree_no=[1, 2], **stumps, **tree_structure
    )
    trees_df.write.parquet(f"{data_dir}/model_trees.parquet")

    applicants = [
        (1, 1970, 3000.0, None),
        (2, 1995, 3000.0, "enc"),
        (3, 1995, 100.0, None),
        (4, 1970, 3000.0, None),
    ]
    base_row = {"tdprnfoy": 1, "tdprncont": 1, "tdprncarte": 1, "tdprdcreat": 20160101}
    fields = ("app_id", "tdprndt", "mclidnais__1", "mclimress__1", "tdprcposa")
    rows = [
        base_row
        | dict(
            zip(fields, (app_id, drawdown_no, f"01.01.{birth_year}", income, status))
        )
        for app_id, (drawdown_no, birth_year, income, status) in enumerate(
            [*applicants, (None, 1970, 1.0, None)]
        )
    ]
    append_table_file(data_dir, "applications", make_arrow_table("applications", rows))
    append_table_file(
        data_dir,
        "extract_lines",
        make_extract_lines(
            "a.csv", date(2017, 1, 1), 1, [make_csv_line(tdprndt=4, tdprcposa="REF")]
        ),
    )

    result_df = decide_pending_applications(
        spark, str(data_dir), output=str(output_dir)
    )
    expected = [(1, 4.0, 1, None), (2, 1.0, 0, "age_tit"), (3, -4.0, 0, "ressource")]
    select_exprs = ["tdprndt", "ln(score / (1 - score))", "prediction", "main_reason"]
    assert_rows_equal(result_df.selectExpr(*select_exprs), expected)
    assert json.loads((output_dir / "set_aside.json").read_text()) == {
        "applications": 1,
        "lines": 0,
    }

    new_applications_df = read_table(spark, str(data_dir), "applications").drop(
        "tdprcposa", "activite_date_min", "hmin_r3_min", "nb_obs"
    )
    new_applications_df.write.parquet(source_path := str(tmp_path / "new"))
    decide_pending_applications(
        spark, str(data_dir), source=source_path, threshold=0.5, output=str(output_dir)
    )
    stored_df = spark.read.parquet(f"{output_dir}/decisions").select(
        "tdprndt", "prediction", "model_version", "threshold"
    )
    assert_rows_equal(
        stored_df,
        [
            (drawdown_no, int(drawdown_no != 3), "1.0.0", 0.5)
            for drawdown_no in (1, 2, 3, 4)
        ],
    )


def test_swap_groups_match_per_version_scores(spark, tiny_data, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "NODES_PER_GROUP", 1500)

    def compute_scores(version):
        return (
            stream_score_applications(spark, tiny_data, version=version)
            .toPandas()
            .set_index("stage_id")
            .score
        )

    baseline_scores = compute_scores("1.0.0")
    expected = []
    labels = (
        read_arrow(tiny_data, "staged_features")
        .to_pandas()
        .set_index("stage_id")
        .bp[baseline_scores.index]
    )
    for version in ("1.2.0", "1.9.0", "1.10.0"):
        scores_pdf = pd.DataFrame(
            {"bad": 1 - labels, "old": baseline_scores, "new": compute_scores(version)}
        )
        for swap_group, decisions in dict(
            both_accept=(1, 1), both_refuse=(0, 0), swap_in=(0, 1), swap_out=(1, 0)
        ).items():
            group_pdf = scores_pdf[
                ((scores_pdf[["old", "new"]] >= 0.915) == decisions).all(axis=1)
            ]
            means = group_pdf.mean().tolist() if len(group_pdf) else [None] * 3
            expected.append(
                (
                    version,
                    swap_group,
                    len(group_pdf),
                    int(group_pdf.bad.sum()),
                    len(group_pdf) / len(scores_pdf),
                    *means,
                )
            )
    assert_rows_equal(
        model_swap_analysis(spark, tiny_data, output=str(tmp_path)), expected
    )
    swapped_count = sum(row[2] for row in expected if row[1].startswith("swap"))
    assert spark.read.parquet(str(tmp_path / "changed")).count() == swapped_count > 0

    empty_groups = (
        model_swap_analysis(spark, tiny_data, threshold=1.0)
        .where("swap_group <> 'both_refuse'")
        .collect()
    )
    assert [row[2:] for row in empty_groups] == [
        (0, 0, pytest.approx(0), None, None, None)
    ] * 9
