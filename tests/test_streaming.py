"""Tests that streaming jobs match batch results under incremental input, restarts and replay."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import numpy as np
import pytest

from tests.comparison import assert_rows_equal
from tests.tables import (
    append_table_file,
    make_arrow_table,
    make_csv_line,
    make_extract_lines,
)
from underwright.cli import discover_jobs
from underwright.operators.dossier_table import DossierTable
from underwright.plans.ingestion import load_csv_extracts
from underwright.plans.scoring import validate_requests
from underwright.sources.snapshots import SnapshotTable
from underwright.streaming.portfolio import (
    stream_generation_decisions,
    stream_merge_extracts,
)
from underwright.streaming.scoring import stream_score_requests

STREAMS = {
    "stream_score_requests": ("score_requests", {}),
    "stream_daily_acceptance": ("score_requests", {}),
    "stream_score_drift": ("score_requests", {}),
    "stream_score_applications": ("staged_features", {}),
    "stream_merge_extracts": ("extract_lines", {"batches_per_compaction": 2}),
    "stream_generation_decisions": ("applications", {}),
}


def test_follow_mode_ingests_new_files_until_stopped(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    monthly_table = SnapshotTable(spark, str(output_dir / "monthly"))
    application = make_arrow_table(
        "applications", [{"app_id": 1, "tdprdcreat": 20150101}]
    )

    def wait_for_snapshot(snapshot_number):
        deadline = time.monotonic() + 120
        while monthly_table.latest_number() < snapshot_number:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    append_table_file(data_dir, "applications", application)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_generation_decisions,
            spark,
            str(data_dir),
            follow=True,
            output=str(output_dir),
        )
        try:
            wait_for_snapshot(0)
            append_table_file(data_dir, "applications", application)
            wait_for_snapshot(1)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert_rows_equal(future.result().select("entite", "n_requests"), [("none", 2)])


def test_commits_are_visible_while_streaming_merge_is_running(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    table = DossierTable(spark, str(output_dir / "dossiers"))

    def append_extract(month):
        append_table_file(
            data_dir,
            "extract_lines",
            make_extract_lines(
                "a.csv", date(2017, month, 1), 10 * month, [make_csv_line(nb_obs=month)]
            ),
        )

    def read_after_commits(min_commits):
        deadline = time.monotonic() + 120
        while len(table.folders_in_force()) < min_commits:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)
        return table.read().select("nb_obs", "n_lines")

    append_extract(4)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_merge_extracts,
            spark,
            str(data_dir),
            follow=True,
            output=str(output_dir),
        )
        try:
            assert_rows_equal(read_after_commits(1), [(4, 1)])
            append_extract(5)
            assert_rows_equal(read_after_commits(2), [(5, 2)])
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert future.result().count() == 1


def test_invalid_requests_are_quarantined_with_their_bodies(
    spark, small_data, tmp_path
):
    stream_score_requests(spark, small_data, output=str(tmp_path / "stream"))
    validate_requests(spark, small_data, output=str(tmp_path / "batch"))
    stream_df, batch_df = (
        spark.read.parquet(str(tmp_path / mode / "quarantine"))
        for mode in ("stream", "batch")
    )
    assert batch_df.filter("body IS NOT NULL").count() > 0
    assert_rows_equal(stream_df.drop("batch_id"), batch_df.collect())


def test_every_line_is_either_merged_or_quarantined(spark, small_data, tmp_path):
    merged_count = (
        stream_merge_extracts(spark, small_data, output=str(tmp_path))
        .selectExpr("sum(n_lines)")
        .first()[0]
    )
    quarantined_count = spark.read.parquet(str(tmp_path / "quarantine")).count()
    assert (
        quarantined_count > 0
        and merged_count + quarantined_count
        == load_csv_extracts(spark, small_data).count()
    )
