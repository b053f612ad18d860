"""Merge-on-read dossier table: write cost depends only on the incoming batch, and reads return the latest state."""

from __future__ import annotations

from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from underwright.operators.dossiers import get_latest_records, upsert
from underwright.sources import files
from underwright.sources.snapshots import VersionedFolders
from underwright.sources.tables import write_table

_MANIFEST = "_manifest.json"

# Compaction rewrites the base only once the deltas reach this fraction of its row count.
_COMPACTION_RATIO = 0.25


@dataclass(frozen=True)
class _Manifest:
    """Table metadata: the schema, the active commits (base first) and the last committed streaming batch ID."""

    schema: str = ""
    commits: list[int] = field(default_factory=list)
    batch_id: int = -1


class DossierTable:
    """A base snapshot with one record per dossier, plus delta commits that are merged on read.

    Each commit is a folder containing its records and a manifest of the active commits. Files are immutable.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._commits = VersionedFolders(spark, folder, "commit")

    def _manifest(self) -> _Manifest:
        version = self._commits.latest_number()
        if version < 0:
            return _Manifest()
        return _Manifest(
            **files.read_json(self._spark, f"{self._commits.path(version)}/{_MANIFEST}")
        )

    def _records(self, manifest: _Manifest, commits: list[int]) -> DataFrame:
        return self._spark.read.schema(manifest.schema).parquet(
            *map(self._commits.path, commits)
        )

    def _commit(
        self, records: DataFrame, retained_commits: list[int], batch_id: int
    ) -> None:
        version = self._commits.unused_number()
        write_table(records, self._commits.path(version), "errorifexists")
        manifest = _Manifest(
            records.schema.toNullable().toDDL(), [*retained_commits, version], batch_id
        )
        files.write_json(
            self._spark, f"{self._commits.path(version)}/{_MANIFEST}", asdict(manifest)
        )
        self._commits.commit(version)

    def folders_in_force(self) -> list[str]:
        """Return the folders of the active commits. A retention policy may delete the others."""
        return [self._commits.path(version) for version in self._manifest().commits]

    def read(self) -> DataFrame | None:
        """Return the latest record for each dossier, or None if nothing has been merged yet."""
        manifest = self._manifest()
        if not manifest.commits:
            return None
        base_df = self._records(manifest, manifest.commits[:1])
        delta_commits = manifest.commits[1:]
        return (
            upsert(base_df, self._records(manifest, delta_commits))
            if delta_commits
            else base_df
        )

    def merge(self, records: DataFrame, batch_id: int | None = None) -> None:
        """Deduplicate and commit records without reading existing data. Skip streaming batches already committed."""
        manifest = self._manifest()
        if batch_id is None or batch_id > manifest.batch_id:
            self._commit(
                get_latest_records(records),
                manifest.commits,
                manifest.batch_id if batch_id is None else batch_id,
            )

    def compact(self, max_delta_commits: int) -> None:
        """Compact the deltas once there are at least ``max_delta_commits`` of them.

        They are merged into a single delta commit, or into the base if they are large relative to it.
        """
        manifest = self._manifest()
        base_commits = manifest.commits[:1]
        delta_commits = manifest.commits[1:]
        if len(delta_commits) < max(max_delta_commits, 1):
            return
        delta_df = self._records(manifest, delta_commits)
        if (
            delta_df.count()
            < _COMPACTION_RATIO * self._records(manifest, base_commits).count()
        ):
            self._commit(get_latest_records(delta_df), base_commits, manifest.batch_id)
        else:
            self._commit(self.read(), [], manifest.batch_id)
