"""Streaming portfolio jobs that maintain the latest state of each dossier and the running decision mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from underwright.domain import DOSSIER_KEY
from underwright.functions.sql import with_columns
from underwright.operators.dossier_table import DossierTable
from underwright.operators.dossiers import lines_to_records, get_invalid_lines
from underwright.operators.features import derive_features
from underwright.operators.generations import count_decisions
from underwright.sources.extracts import parse_lines
from underwright.sources.tables import Output, create_local_table
from underwright.streaming.runner import (
    computed_once,
    publish_snapshots,
    read_stream,
    run,
    write_batch,
)


def _to_records_with_history(parsed: DataFrame) -> DataFrame:
    return with_columns(
        lines_to_records(parsed), n_lines="1L", first_extracted_on="extracted_on"
    )


def stream_merge_extracts(
    spark: SparkSession,
    data_dir: str,
    *,
    batches_per_compaction: int = 20,
    files_per_batch: int | None = None,
    follow: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Upsert extract lines, which may arrive out of order, to maintain the latest state of each dossier.

    Each micro-batch commits one full row per affected dossier to ``dossiers``, so its cost does not grow with the
    table size. Commits are immediately visible to readers. Invalid lines and lines with an incomplete key are written
    to ``quarantine``.
    """
    out = Output(spark, output, "stream_merge_extracts")
    table = DossierTable(spark, out.path("dossiers"))

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        with computed_once(parse_lines(batch)) as parsed:
            write_batch(out, "quarantine", get_invalid_lines(parsed), batch_id)
            table.merge(_to_records_with_history(parsed), batch_id)
        table.compact(batches_per_compaction)

    lines = read_stream(spark, data_dir, "extract_lines", files_per_batch)
    run(lines.writeStream.foreachBatch(upsert_batch), out, follow)
    if (dossiers := table.read()) is None:
        dossiers = _to_records_with_history(
            parse_lines(create_local_table(spark, [], lines.schema.toDDL()))
        )
    history_cols = [
        "n_lines",
        "first_extracted_on",
        "source_id AS line_id",
        "extracted_on",
    ]
    return dossiers.selectExpr(
        *DOSSIER_KEY, *history_cols, "tdprcposa", "hmin_r1_min", "nb_obs"
    )


def stream_generation_decisions(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    follow: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Maintain the running application volume and decision mix per request month and entity in ``monthly``."""
    applications = read_stream(spark, data_dir, "applications", files_per_batch)
    features = derive_features(
        applications, ["gen_demande", "entite", "decision_finale"]
    )
    dated_applications = with_columns(
        features.filter("gen_demande IS NOT NULL"), entite="coalesce(entite, 'none')"
    )
    counts = count_decisions(dated_applications, ["gen_demande", "entite"])
    monthly = with_columns(
        counts, accept_rate="try_divide(n_acp, n_requests - n_undecided)"
    )
    return publish_snapshots(
        monthly, Output(spark, output, "stream_generation_decisions"), "monthly", follow
    )
