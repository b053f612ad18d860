"""Jobs that ingest delivered extracts and keep the application table up to date."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from underwright.domain import DOSSIER_KEY
from underwright.functions.sql import with_columns
from underwright.operators import dossiers
from underwright.operators.dossier_table import DossierTable
from underwright.session import run_concurrently
from underwright.sources.extracts import (
    DELIVERY,
    LINE_IDENTITY,
    OK,
    copied_lines,
    deliveries,
    faulty_headers,
    parse_lines,
    quarantine_entries,
    with_line_hash,
)
from underwright.sources.schemas import EXTRACT_FIELDS
from underwright.sources.snapshots import SnapshotTable
from underwright.sources.tables import (
    Output,
    materialize,
    read_with_declared_schema,
    read_table,
    scratch,
    ensure_min_partitions,
)

log = logging.getLogger(__name__)


def load_csv_extracts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load delivered CSV lines into a typed table and quarantine malformed lines.

    Appends to ``records`` and ``quarantine``. Lines are deduplicated by extract, position and text, so reloading a file
    is idempotent. Files whose header is missing a column are listed in ``faulty_headers``. Returns every line with its
    status.
    """
    out = Output(spark, output, "load_csv_extracts")
    lines = read_with_declared_schema(spark, data_dir, "extract_lines")
    parsed = materialize(with_line_hash(parse_lines(ensure_min_partitions(lines))))
    deduplicated = parsed.join(
        materialize(copied_lines(parsed)), "line_id", "left_anti"
    )
    valid_lines = deduplicated.filter(f"status = '{OK}'")
    invalid_lines = deduplicated.filter(f"status <> '{OK}'")
    invalid_header_count, *_ = run_concurrently(
        spark,
        lambda: out.table("faulty_headers", faulty_headers(lines)).count(),
        lambda: out.append_new(
            "records", valid_lines.drop("line", "status"), LINE_IDENTITY
        ),
        lambda: out.append_new(
            "quarantine", quarantine_entries(invalid_lines), LINE_IDENTITY
        ),
    )
    if invalid_header_count:
        log.warning(
            "%d headers lack required columns, see %s",
            invalid_header_count,
            out.path("faulty_headers"),
        )
    return parsed.selectExpr("line_id", "status", *EXTRACT_FIELDS)


def _merge_lines(
    out: Output, table: DossierTable, lines: DataFrame, applications: DataFrame | None
) -> None:
    with scratch(out.spark) as persist:
        parsed = persist(parse_lines(lines))
        records = with_columns(
            dossiers.lines_to_records(parsed), in_applications="false"
        )
        invalid_lines = dossiers.get_invalid_lines(parsed)
        deduplicated = invalid_lines.join(
            copied_lines(invalid_lines), "line_id", "left_anti"
        )
        if applications is not None:
            seed_records = with_columns(
                dossiers.applications_to_records(applications), in_applications="true"
            )
            records = seed_records.unionByName(records)
            out.table(
                "quarantined_applications",
                applications.filter(f"NOT {dossiers.HAS_KEY}"),
            )
        run_concurrently(
            out.spark,
            lambda: out.append_new("quarantined_lines", deduplicated, LINE_IDENTITY),
            lambda: table.merge(records),
        )


def merge_extracts(
    spark: SparkSession,
    data_dir: str,
    *,
    runs_per_compaction: int = 20,
    output: str | None = None,
) -> DataFrame:
    """Upsert the delivered lines into the ``dossiers`` table, which the first run seeds from the applications.

    The latest extract of a dossier takes precedence, regardless of arrival order. Files recorded as merged in
    ``deliveries`` are not parsed again, and a run writes only the affected dossiers; a failed run leaves the table
    unchanged. Invalid lines and rows with an incomplete key are quarantined. Returns the outcome for each dossier:
    ``kept``, ``inserted`` or ``updated``.
    """
    out = Output(spark, output, "merge_extracts")
    table = DossierTable(spark, out.path("dossiers"))
    delivery_log = SnapshotTable(spark, out.path("deliveries"))
    lines = read_with_declared_schema(spark, data_dir, "extract_lines")
    # Write the delivery log last: merging a file is idempotent, but skipping one would lose data.
    if (merged_deliveries := delivery_log.read()) is None:
        seed_applications = (
            read_table(spark, data_dir, "applications")
            if table.read() is None
            else None
        )
        _merge_lines(out, table, ensure_min_partitions(lines), seed_applications)
        delivery_log.publish(deliveries(lines))
    elif not (
        new_deliveries := materialize(deliveries(lines).subtract(merged_deliveries))
    ).isEmpty():
        _merge_lines(
            out,
            table,
            ensure_min_partitions(lines).join(
                new_deliveries, list(DELIVERY), "left_semi"
            ),
            None,
        )
        delivery_log.publish(merged_deliveries.union(new_deliveries).hint("rebalance"))
    table.compact(runs_per_compaction)

    outcome_expr = "CASE WHEN extracted_on IS NULL THEN 'kept' WHEN in_applications THEN 'updated' ELSE 'inserted' END"
    return table.read().selectExpr(
        *DOSSIER_KEY,
        f"{outcome_expr} AS outcome",
        "source_id",
        "tdprcposa",
        "tdprdcreat",
        "hmin_r1_min",
        "nb_obs",
    )


def duplicate_dossiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate dossier keys in the extract and flag those with conflicting statuses."""
    return dossiers.find_duplicate_dossiers(read_table(spark, data_dir, "applications"))
