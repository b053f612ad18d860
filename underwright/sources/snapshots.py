"""Versioned storage for data that is fully replaced on each write and must stay readable during the write."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from underwright.sources import files
from underwright.sources.tables import write_table

_COMMIT_MARKER = "_COMPLETE"


class VersionedFolders:
    """Folders named ``<prefix>-<version>``, where the highest committed version is the current one.

    A version is committed only once its marker file exists, so a failed write leaves the previous version current.
    Cleanup of old versions is left to the storage retention policy, since readers may still be scanning them.
    """

    def __init__(self, spark: SparkSession, folder: str, prefix: str):
        self.spark = spark
        self._folder = folder
        self._prefix = prefix

    def path(self, version: int) -> str:
        return f"{self._folder}/{self._prefix}-{version:010d}"

    def _numbers(self) -> list[int]:
        names = files.list_names(self.spark, self._folder)
        return [
            int(match[1])
            for name in names
            if (match := re.fullmatch(rf"{self._prefix}-([0-9]{{10}})", name))
        ]

    def latest_number(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        committed = (
            n
            for n in reversed(self._numbers())
            if files.exists(self.spark, f"{self.path(n)}/{_COMMIT_MARKER}")
        )
        return next(committed, -1)

    def unused_number(self) -> int:
        """Return the next version number after all existing versions, including uncommitted ones."""
        return max(self._numbers(), default=-1) + 1

    def commit(self, version: int) -> None:
        files.write_text(self.spark, f"{self.path(version)}/{_COMMIT_MARKER}", "")


class SnapshotTable(VersionedFolders):
    """A small table published as a series of full Parquet snapshots."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, "snapshot")

    def read(
        self, schema: StructType | None = None, version: int | None = None
    ) -> DataFrame | None:
        """Read the given snapshot version. By default, read the latest committed one, or return None if none exists."""
        version = self.latest_number() if version is None else version
        if version < 0:
            return None
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(version))

    def publish(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write and commit a snapshot as the given version, defaulting to the next one."""
        version = self.latest_number() + 1 if version is None else version
        write_table(df, self.path(version), "overwrite")
        self.commit(version)
        return self.read(df.schema, version)
