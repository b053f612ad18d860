"""Helpers for reading tables as streams and writing streaming output with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from underwright.session import tuned
from underwright.sources.schemas import TABLE_FIELDS, to_ddl
from underwright.sources.snapshots import SnapshotTable
from underwright.sources.tables import Output, create_local_table, write_table


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``<name>.parquet`` as a file stream using its declared schema."""
    reader = spark.readStream.schema(to_ddl(TABLE_FIELDS[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path must be a folder, so use a glob pattern to also support a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def run(writer: DataStreamWriter, out: Output, follow: bool = False) -> None:
    """Run a query from its checkpoint in the output folder until it catches up, or indefinitely with ``follow``."""
    writer = writer.option("checkpointLocation", out.path("checkpoint"))
    with tuned(out.spark):
        query = (writer if follow else writer.trigger(availableNow=True)).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def write_batch(out: Output, name: str, batch: DataFrame, batch_id: int) -> None:
    """Write a micro-batch by overwriting its ``batch_id`` partition, so that replays after a failure are idempotent."""
    write_table(batch, f"{out.path(name)}/batch_id={batch_id}", "overwrite")


@contextmanager
def computed_once(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch while it is written to several tables."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def publish_snapshots(
    aggregate: DataFrame,
    out: Output,
    name: str,
    follow: bool = False,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply ``transform`` to a streaming aggregate and publish the result as a new snapshot after each micro-batch.

    Intended for metrics grouped by calendar period. There is no watermark, so late data always updates its period.
    """
    table = SnapshotTable(out.spark, out.path(name))

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        table.publish(transform(batch).hint("rebalance"), batch_id)

    run(
        aggregate.writeStream.outputMode("complete").foreachBatch(publish_batch),
        out,
        follow,
    )
    snapshot = table.read()
    return (
        transform(create_local_table(out.spark, [], aggregate.schema.toDDL()))
        if snapshot is None
        else snapshot
    )
