"""Helpers for building small test input tables. All applicants, extract lines and requests are synthetic."""

from __future__ import annotations

import json
import shutil
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from underwright.domain import DOSSIER_KEY, MODEL_FEATURES, NUMERIC_FEATURES
from underwright.sources.schemas import EXTRACT_FIELDS, STAGED_MEASURES, TABLE_FIELDS

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
MODEL_TABLES = ("model_trees", "model_inputs", "model_versions")

# Table name -> (columns to inject missing values into, columns to skew with a hot value in about a third of the rows).
_NOISE_COLUMNS = {
    "applications": (list(EXTRACT_FIELDS), [*DOSSIER_KEY, "mclimress__1"]),
    "extract_lines": (["line"], ["line"]),
    "staged_features": (
        [*STAGED_MEASURES, "gen_demande", "horizon_activ", "csp_tit", "weight"],
        ["ressource"],
    ),
    "model_rows": (NUMERIC_FEATURES, MODEL_FEATURES),
    "score_requests": (["sent_at", "body"], ["sent_at"]),
    "score_log": (["app_id", "score"], ["app_id"]),
}
_DUPLICATED_TABLE_ID_COLUMNS = {"score_requests": "request_id", "score_log": "log_id"}


def make_arrow_table(name: str, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Omitted columns are null."""
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in TABLE_FIELDS[name].items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_input_df(
    spark: SparkSession, name: str, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Build a DataFrame with the named input table's schema. The first column defaults to the 1-based row number."""
    id_column = next(iter(TABLE_FIELDS[name]))
    return spark.createDataFrame(
        make_arrow_table(name, ({id_column: i, **row} for i, row in enumerate(rows, 1)))
    )


def columns(spark: SparkSession, **values: Any) -> DataFrame:
    """Build a DataFrame from lists or arrays, preserving the distinction between NaN and null."""
    return spark.createDataFrame(pa.table(values))


def append_table_file(folder: Path, name: str, table: pa.Table) -> None:
    """Atomically append a Parquet file to a table, so a running stream never reads a partial file."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, folder / "_incoming")
    (folder / "_incoming").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def read_arrow(folder: str | Path, name: str) -> pa.Table:
    return pq.read_table(Path(folder, f"{name}.parquet"))


def copy_tables(source_dir: str | Path, target_dir: Path, names: Iterable[str]) -> None:
    target_dir.mkdir(parents=True, exist_ok=True)
    for name in names:
        shutil.copyfile(
            Path(source_dir, f"{name}.parquet"), target_dir / f"{name}.parquet"
        )


def make_csv_line(**fields: Any) -> str:
    """Build a CSV extract line with dossier key fields defaulting to 1. Values are written verbatim, quotes included."""
    values = {**dict.fromkeys(DOSSIER_KEY, 1), **fields}
    return ",".join(str(values.get(name, "")) for name in EXTRACT_FIELDS)


def make_extract_lines(
    file_name: str,
    extracted_on: date,
    first_id: int,
    lines: list[str],
    header: str = "",
) -> pa.Table:
    """Build the ``extract_lines`` rows for one delivered file, including its header."""
    all_lines = [header or ",".join(EXTRACT_FIELDS).upper(), *lines]
    metadata = {
        "file_name": file_name,
        "extracted_on": extracted_on,
        "delivered_at": datetime(2018, 1, 1),
    }
    rows = [
        {**metadata, "line_id": first_id + i, "line_no": i + 1, "line": line}
        for i, line in enumerate(all_lines)
    ]
    return make_arrow_table("extract_lines", rows)


def make_json_record(*omitted: str, **overrides: Any) -> str:
    """Build one JSON record for a scoring request. Each model feature is 1 unless omitted or overridden."""
    return json.dumps(
        {**{name: 1 for name in MODEL_FEATURES if name not in omitted}, **overrides}
    )


def copy_with_noise(source_dir: Path, target_dir: Path) -> None:
    """Copy a data directory, injecting nulls, NaNs, skew and duplicates, and shuffling rows across three files."""
    rng = np.random.default_rng(7)
    copy_tables(source_dir, target_dir, MODEL_TABLES)
    for name, (nullable_columns, skewed_columns) in _NOISE_COLUMNS.items():
        table = read_arrow(source_dir, name)
        rows = table.to_pylist()
        if name in _DUPLICATED_TABLE_ID_COLUMNS:
            rows = list(
                {row[_DUPLICATED_TABLE_ID_COLUMNS[name]]: row for row in rows}.values()
            )
        hot_values = {column: rows[1][column] for column in skewed_columns}
        for row in rows:
            if rng.random() < 1 / 3:
                row.update(hot_values)
            for column, sample in zip(
                nullable_columns, rng.random(len(nullable_columns))
            ):
                if sample < 0.03:
                    row[column] = (
                        float("nan")
                        if isinstance(row[column], float) and sample < 0.015
                        else None
                    )
        if name in _DUPLICATED_TABLE_ID_COLUMNS:
            rows += rows[:50] + [rows[3]] * 100
        noisy_table = pa.Table.from_pylist(rows, table.schema)
        for row_indices in np.array_split(rng.permutation(len(rows)), 3):
            append_table_file(target_dir, name, noisy_table.take(row_indices))
