"""Test parsing, loading and merging of CSV extracts. The malformed lines are synthetic test data."""

import csv
from datetime import date

import pytest

from tests.comparison import assert_rows_equal
from tests.tables import (
    append_table_file,
    make_arrow_table,
    make_csv_line,
    make_extract_lines,
)
from underwright.cli import main
from underwright.operators import dossiers
from underwright.operators.dossier_table import DossierTable
from underwright.plans.ingestion import load_csv_extracts, merge_extracts
from underwright.sources.schemas import EXTRACT_FIELDS
from underwright.sources.snapshots import SnapshotTable
from underwright.sources.tables import read_table

SEPTEMBER = date(2017, 9, 1)
OCTOBER = date(2017, 10, 1)


def test_reloading_a_file_is_idempotent(spark, tmp_path):
    data_dir = tmp_path / "data"
    output = str(tmp_path / "out")
    lines = [make_csv_line(), make_csv_line(), "cut"]
    append_table_file(
        data_dir, "extract_lines", make_extract_lines("a.csv", SEPTEMBER, 1, lines)
    )
    load_csv_extracts(spark, str(data_dir), output=output)

    append_table_file(
        data_dir, "extract_lines", make_extract_lines("a.csv", SEPTEMBER, 11, lines)
    )
    append_table_file(
        data_dir,
        "extract_lines",
        make_extract_lines(
            "b.csv", OCTOBER, 21, [make_csv_line()], ",".join(list(EXTRACT_FIELDS)[:-1])
        ),
    )
    load_csv_extracts(spark, str(data_dir), output=output)

    records_df, quarantine_df = (
        spark.read.parquet(f"{output}/{name}") for name in ("records", "quarantine")
    )
    assert_rows_equal(
        records_df.select("file_name", "line_no"),
        [("a.csv", 2), ("a.csv", 3), ("b.csv", 2)],
    )
    assert_rows_equal(
        quarantine_df.drop("line_hash"),
        [(4, "a.csv", 4, "bad_shape", "cut", SEPTEMBER)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/faulty_headers"), [("b.csv", ["nb_obs"])]
    )


def test_reused_file_name_keeps_new_lines_and_deduplicates_redeliveries(
    spark, tmp_path
):
    data_dir = tmp_path / "data"
    load_dir = str(tmp_path / "loaded")
    merge_dir = str(tmp_path / "merged")
    append_table_file(data_dir, "applications", make_arrow_table("applications", []))
    for first_id, month in ((1, SEPTEMBER), (21, OCTOBER)):
        lines = [make_csv_line(tdprndt=month.month), f"cut in month {month.month}"]
        append_table_file(
            data_dir,
            "extract_lines",
            make_extract_lines("a.csv", month, first_id, lines),
        )
        append_table_file(
            data_dir,
            "extract_lines",
            make_extract_lines("a.csv", month, first_id + 10, lines),
        )
        load_result_df = load_csv_extracts(spark, str(data_dir), output=load_dir)
        merged_df = merge_extracts(spark, str(data_dir), output=merge_dir)
    assert load_result_df.count() == 8
    assert_rows_equal(
        spark.read.parquet(f"{load_dir}/records").select("line_id", "tdprndt"),
        [(2, 9), (22, 10)],
    )
    assert_rows_equal(merged_df.select("tdprndt", "source_id"), [(9, 12), (10, 32)])
    for quarantine_path in (f"{load_dir}/quarantine", f"{merge_dir}/quarantined_lines"):
        assert_rows_equal(
            spark.read.parquet(quarantine_path).select("line_id"), [(3,), (23,)]
        )


def test_merge_writes_incrementally(spark, tmp_path):
    data_dir = tmp_path / "data"
    output = tmp_path / "out"
    key = {"tdprnfoy": 1, "tdprncont": 1, "tdprncarte": 1}
    append_table_file(
        data_dir,
        "applications",
        make_arrow_table(
            "applications", [{"app_id": n, **key, "tdprndt": n} for n in range(12)]
        ),
    )

    def merge(*drawdown_ids: int) -> tuple[list[int], int]:
        """Merge one line per drawdown; return row counts per active directory and the number of new directories."""
        if drawdown_ids:
            lines = [
                make_csv_line(tdprndt=drawdown_id, nb_obs=7)
                for drawdown_id in drawdown_ids
            ]
            append_table_file(
                data_dir,
                "extract_lines",
                make_extract_lines(
                    f"{drawdown_ids}.csv", OCTOBER, 100 * drawdown_ids[0], lines
                ),
            )
        mtimes_before = {
            path: path.stat().st_mtime_ns
            for path in output.glob("dossiers/*/*.parquet")
        }
        merge_extracts(spark, str(data_dir), runs_per_compaction=2, output=str(output))
        mtimes_after = {
            path: path.stat().st_mtime_ns
            for path in output.glob("dossiers/*/*.parquet")
        }
        assert mtimes_before.items() <= mtimes_after.items()
        row_counts = [
            spark.read.parquet(folder).count() for folder in table.folders_in_force()
        ]
        return row_counts, len(
            {path.parent for path in mtimes_after.keys() - mtimes_before.keys()}
        )

    table = DossierTable(spark, str(output / "dossiers"))
    assert [merge(1), merge(2), merge()] == [([12], 1), ([12, 1], 1), ([12, 1], 0)]
    assert [merge(3), merge(4, 20)] == [([12, 2], 2), ([13], 2)]
    assert_rows_equal(
        table.read().filter("nb_obs = 7").select("tdprndt"),
        [(1,), (2,), (3,), (4,), (20,)],
    )


@pytest.mark.parametrize("broadcast_keys", [1000, 0])
def test_late_arriving_extract_does_not_overwrite_newer_records(
    spark, tmp_path, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(dossiers, "MAX_BROADCAST_KEYS", broadcast_keys)
    key = {"tdprnfoy": 1, "tdprncarte": 1, "tdprndt": 1}
    applications = [
        {"app_id": 900, **key, "tdprncont": 1, "tdprcposa": "ENC", "nb_obs": 5},
        {"app_id": 901, **key, "tdprncont": 2, "tdprcposa": "REF"},
        {"app_id": 902, **key, "tdprncont": 2, "tdprcposa": "ANN"},
        {"app_id": 903, **key},
    ]
    initial_dir = tmp_path / "first"
    late_dir = tmp_path / "second"
    output = str(tmp_path / "out")
    append_table_file(
        initial_dir, "applications", make_arrow_table("applications", applications)
    )
    append_table_file(
        initial_dir,
        "extract_lines",
        make_extract_lines(
            "new.csv",
            OCTOBER,
            1,
            [make_csv_line(tdprcposa="SOL"), make_csv_line(tdprndt="")],
        ),
    )
    append_table_file(
        late_dir,
        "extract_lines",
        make_extract_lines(
            "old.csv",
            SEPTEMBER,
            11,
            [make_csv_line(nb_obs=9), make_csv_line(tdprncont=3)],
        ),
    )

    merge_extracts(spark, str(initial_dir), output=output)
    expected = [
        (1, "updated", 2, "SOL", None),
        (2, "kept", 902, "ANN", None),
        (3, "inserted", 13, None, None),
    ]
    for _ in range(2):
        merged_df = merge_extracts(spark, str(late_dir), output=output)
        assert_rows_equal(
            merged_df.select(
                "tdprncont", "outcome", "source_id", "tdprcposa", "nb_obs"
            ),
            expected,
        )

    assert set(EXTRACT_FIELDS) <= set(
        DossierTable(spark, f"{output}/dossiers").read().columns
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/quarantined_applications").select("app_id"),
        [(903,)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/quarantined_lines").select("line_id", "status"),
        [(3, "no_key")],
    )


def test_failed_write_keeps_previous_snapshot_active(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    assert table.read() is None
    table.publish(spark.range(3))
    with pytest.raises(Exception, match="stopped midway"):
        table.publish(
            spark.range(9).selectExpr(
                "IF(id < 8, id, raise_error('stopped midway')) AS id"
            )
        )
    assert table.read().count() == 3
    table.publish(spark.range(5))
    assert table.read().count() == 5
