"""Parquet I/O for job inputs, outputs and intermediate results."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from underwright.errors import DataError
from underwright.functions.sql import quoted
from underwright.session import get_shared_folder, tuned
from underwright.sources import files
from underwright.sources.schemas import TABLE_FIELDS, to_ddl

log = logging.getLogger(__name__)

Store = Callable[[DataFrame], DataFrame]

_OUTPUT_MARKER = "_UNDERWRIGHT"
_MAX_REPORT_LINES = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``. The table may be a single file or a folder of files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_with_declared_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table like ``read_table``, using its declared schema instead of inferring it from the files."""
    return spark.read.schema(to_ddl(TABLE_FIELDS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if ``df`` has fewer partitions. Otherwise, skip the shuffle."""
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows as a local relation, so that the optimizer knows its size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver. Above ``limit`` rows, raise ``DataError`` without fetching the rest."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise DataError(f"more than {limit} {description}")
    return rows


def write_table(
    df: DataFrame,
    path: str,
    mode: str,
    partition_by: Sequence[str] = (),
    **options: str,
) -> None:
    """Write Parquet, rebalancing on any partition columns to avoid small files and split skewed partitions."""
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    with tuned(df.sparkSession):
        output_df.write.options(**options).mode(mode).partitionBy(
            *partition_by
        ).parquet(path)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    write_table(df, path, "append")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and reload it, so that it is computed once and survives executor loss."""
    return _write_and_reload(df, files.make_scratch_folder(df.sparkSession))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``materialize`` whose tables are deleted on exit. Results must not depend on them."""
    with files.temporary_folder(spark) as folder:
        yield lambda df: _write_and_reload(df, f"{folder}/{uuid.uuid4().hex}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Unlike ``materialize``, this preserves the exact partitioning and row order."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


class Output:
    """The output folder for a job's tables and reports.

    By default, each run gets a new folder under the shared folder. An explicit folder must be new, empty or the output
    of an earlier job, so that overwriting a table can never delete unrelated files.
    """

    def __init__(self, spark: SparkSession, folder: str | None, job: str):
        self.spark = spark
        self.folder = (
            folder.rstrip("/")
            if folder
            else f"{get_shared_folder(spark)}/{job}-{uuid.uuid4().hex}"
        )
        contents = files.list_names(spark, self.folder)
        if _OUTPUT_MARKER not in contents:
            if contents:
                raise DataError(
                    f"{self.folder} holds files that no job wrote; choose a new or empty output folder"
                )
            files.write_text(spark, self.path(_OUTPUT_MARKER), "")
        log.info("%s writes to %s", job, self.folder)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        keep_other_partitions: bool = False,
    ) -> DataFrame:
        """Overwrite an output table and read it back from storage."""
        overwrite_mode = "dynamic" if keep_other_partitions else "static"
        write_table(
            df,
            self.path(name),
            "overwrite",
            partition_by,
            partitionOverwriteMode=overwrite_mode,
        )
        return self.read(name, df.schema.toDDL())

    def append_new(self, name: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only rows whose key is not already in the table, making repeated or resumed loads idempotent."""
        new_rows = df
        if files.exists(self.spark, self.path(name)):
            # Filter on the range of the leading key column so that the scan can skip data from earlier loads.
            min_key, max_key = df.agg(F.min(keys[0]), F.max(keys[0])).first()
            existing = self.read(name, df.select(*keys).schema.toDDL()).where(
                F.col(keys[0]).between(min_key, max_key)
            )
            new_rows = df.join(existing, list(keys), "left_anti").selectExpr(
                *map(quoted, df.columns)
            )
        write_table(new_rows, self.path(name), "append")

    def read(self, name: str, schema: str) -> DataFrame:
        """Read the columns in ``schema`` from an output table, or return an empty DataFrame if it does not exist."""
        if not files.exists(self.spark, self.path(name)):
            return create_local_table(self.spark, [], schema)
        columns = map(quoted, StructType.fromDDL(schema).names)
        return (
            self.spark.read.schema(schema).parquet(self.path(name)).selectExpr(*columns)
        )

    def report(self, name: str, content: Any) -> None:
        """Log summary metrics and write them to ``<name>.json``."""
        log.info("%s: %s", name, json.dumps(content, default=str))
        files.write_json(self.spark, self.path(f"{name}.json"), content)

    def report_rows(self, name: str, summary: DataFrame) -> None:
        """Collect a small DataFrame and pass its rows to ``report``."""
        self.report(
            name,
            [
                row.asDict()
                for row in collect_at_most(
                    summary, _MAX_REPORT_LINES, f"lines in {name}"
                )
            ],
        )
