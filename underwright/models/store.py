"""Model storage backends: tables in a data folder, or a registry with one folder per version.

Both implement the same interface, so every scoring, monitoring and explanation job runs on either.
"""

from __future__ import annotations

import json
import re
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, fields
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from underwright.domain import (
    EVALUATION_THRESHOLD,
    INDICATOR_FEATURES,
    MODEL_FEATURES,
    NUMERIC_FEATURES,
)
from underwright.errors import DataError
from underwright.functions.sql import is_one_of, literal, aliased_columns
from underwright.models.evaluation import fit_score_baseline
from underwright.models.trees import TreeEnsemble
from underwright.operators.checks import require_columns
from underwright.operators.preprocessor import InputTable, ModelInput, Preprocessor
from underwright.operators.stability import Baseline
from underwright.session import run_concurrently
from underwright.sources import files
from underwright.sources.snapshots import VersionedFolders
from underwright.sources.tables import collect_at_most, create_local_table, read_table

# Models are shipped to every task, so their size is checked on load. The largest hyperparameter search fits 1,600 trees.
MAX_TREES_PER_MODEL = 100_000

# Maximum total node count for a group of versions that are scored together.
NODES_PER_GROUP = 20_000

_VERSION_PATTERN = r"[0-9]+\.[0-9]+\.[0-9]+"
_JSON_ARTIFACTS = ("meta", "schema", "metrics")
_OTHER_ARTIFACTS = ("model", "preprocessor", "reference", "baseline.json")


def validate_version(version: str) -> str:
    if not re.fullmatch(_VERSION_PATTERN, version):
        raise ValueError(
            f"a version is three dot-separated numbers, which {version!r} is not"
        )
    return version


def _get_json_field(
    text: str | None, key: str, kind: type | tuple[type, ...], default: Any
) -> Any:
    try:
        value = json.loads(text, parse_constant=str)[key]
    except (TypeError, ValueError, KeyError):
        return default
    return value if isinstance(value, kind) and not isinstance(value, bool) else default


@dataclass(frozen=True)
class ModelCard:
    """Metadata and input schema of a model version. Missing or malformed fields fall back to defaults."""

    version: str
    threshold: float
    dtypes: Mapping[str, str]


def _fit_drift_baseline(reference: DataFrame, model: TreeEnsemble) -> Baseline:
    feature_baseline, score_baseline = run_concurrently(
        reference.sparkSession,
        lambda: Baseline.of(reference, NUMERIC_FEATURES, INDICATOR_FEATURES),
        lambda: fit_score_baseline(reference, model),
    )
    return feature_baseline.together_with(score_baseline)


class ModelStore(ABC):
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @abstractmethod
    def versions(self) -> DataFrame:
        """Return ``model_version``, ``meta_json``, ``schema_json``, ``metrics_json`` and ``files`` for each version."""

    @abstractmethod
    def trees(self) -> DataFrame:
        """Return one row per ``model_version`` and ``tree_no``, with the tree's node attributes as arrays."""

    @abstractmethod
    def preprocessor(self, version: str) -> Preprocessor | InputTable:
        """Load the preprocessor that transforms cleaned rows into the version's features."""

    @abstractmethod
    def _reference_rows(self, version: str) -> DataFrame: ...

    def reference_set(self, version: str) -> DataFrame:
        """Return the labelled, preprocessed rows, keyed by ``row_id``, that production data is compared against."""
        return require_columns(
            self._reference_rows(version), MODEL_FEATURES, "the reference set"
        )

    def baseline(self, version: str, model: TreeEnsemble) -> Baseline:
        """Compute the feature and score distributions on the version's reference set."""
        return _fit_drift_baseline(self.reference_set(version), model)

    def _models(self, versions: Sequence[str]) -> dict[str, TreeEnsemble]:
        trees_df = (
            self.trees()
            .filter(is_one_of("model_version", versions))
            .drop("gains", "covers")
        )
        rows = collect_at_most(trees_df, MAX_TREES_PER_MODEL, "trees in one model")
        if not rows:
            raise DataError(
                f"{self.folder} holds no model {', '.join(versions) or 'at all'}"
            )
        return {
            version: TreeEnsemble.of_rows(
                [row for row in rows if row.model_version == version]
            )
            for version in versions
        }

    def model(self, version: str) -> TreeEnsemble:
        """Load the model for a version. Raise ``DataError`` if it does not exist."""
        return self._models([version])[version]

    def model_groups(
        self, excluding: str | None = None
    ) -> Iterator[dict[str, TreeEnsemble]]:
        """Yield models in size-limited groups. Raise ``DataError`` if there are none and ``excluding`` is unset."""
        node_counts = (
            self.trees()
            .groupBy("model_version")
            .agg(*aliased_columns(nodes="sum(size(conditions))"))
        )
        group, total_nodes = [], 0
        for version, n_nodes in node_counts.filter(
            f"NOT model_version <=> {literal(excluding)}"
        ).toLocalIterator():
            if group and total_nodes + n_nodes > NODES_PER_GROUP:
                yield self._models(group)
                group, total_nodes = [], 0
            group = [*group, version]
            total_nodes = total_nodes + n_nodes
        if group or excluding is None:
            yield self._models(group)

    def latest(self, numeric_order: bool = False) -> ModelCard:
        """Return the latest model's card. Versions sort as strings (1.9.0 > 1.10.0) unless ``numeric_order`` is set."""
        sort_key = (
            "CAST(split(model_version, '[.]') AS ARRAY<DECIMAL(38)>)"
            if numeric_order
            else "model_version"
        )
        versions_df = self.versions().filter("array_contains(files, 'model')")
        (row,) = versions_df.selectExpr(
            f"max_by(struct(model_version, meta_json, schema_json), {sort_key})"
        ).first()
        if row is None:
            raise DataError(f"{self.folder} holds no model at all")
        threshold = _get_json_field(
            row.meta_json, "threshold", (int, float), EVALUATION_THRESHOLD
        )
        return ModelCard(
            row.model_version,
            float(threshold),
            _get_json_field(row.schema_json, "dtypes", dict, {}),
        )


class ModelTables(ModelStore):
    """A store backed by the ``model_versions``, ``model_trees``, ``model_inputs`` and ``model_rows`` tables."""

    def versions(self) -> DataFrame:
        return read_table(self.spark, self.folder, "model_versions")

    def trees(self) -> DataFrame:
        return read_table(self.spark, self.folder, "model_trees")

    def preprocessor(self, version: str) -> InputTable:
        inputs_df = read_table(self.spark, self.folder, "model_inputs").filter(
            f"model_version = {literal(version)}"
        )
        columns = [field.name for field in fields(ModelInput)]
        rows = collect_at_most(
            inputs_df.select(*columns),
            len(MODEL_FEATURES),
            f"inputs of model {version}",
        )
        missing_features = sorted(set(MODEL_FEATURES) - {row.feature for row in rows})
        if missing_features:
            raise DataError(
                f"the preprocessor of model {version} lacks the features {', '.join(missing_features)}"
            )
        return InputTable([ModelInput(*row) for row in rows])

    def _reference_rows(self, version: str) -> DataFrame:
        return read_table(self.spark, self.folder, "model_rows")


@dataclass(frozen=True)
class Release:
    """A release of a model version, stored in its own folder. It is not served until it is committed."""

    version: str
    folders: VersionedFolders
    number: int

    def path(self, artifact: str = "") -> str:
        return f"{self.folders.path(self.number)}/{artifact}".rstrip("/")

    def _model(self) -> TreeEnsemble:
        return TreeEnsemble.of_rows(
            self.folders.spark.read.parquet(self.path("model")).collect()
        )

    def save_model(
        self, trees_df: DataFrame, preprocessor: Preprocessor
    ) -> TreeEnsemble:
        """Write the trees and preprocessor, and return the model reloaded from storage."""
        trees_df.selectExpr(
            f"{literal(self.version)} AS model_version", "*"
        ).write.parquet(self.path("model"))
        preprocessor.save(self.path("preprocessor"))
        return self._model()

    def complete(self, metrics: Mapping[str, Any], reference: DataFrame) -> None:
        """Write the metadata, input schema, metrics, reference set, drift baseline and checksums, then commit."""
        meta = {
            "model_type": "boosted_trees",
            "model_version": self.version,
            "created_at": datetime.now(UTC).isoformat(timespec="seconds"),
            "var_model": list(MODEL_FEATURES),
            "threshold": EVALUATION_THRESHOLD,
        }
        dtypes = dict(reference.dtypes)
        schema = {
            "dtypes": {
                name: "int" if dtypes[name].endswith("int") else "float"
                for name in MODEL_FEATURES
            }
        }
        for artifact, content in zip(_JSON_ARTIFACTS, (meta, schema, metrics)):
            files.write_json(self.folders.spark, self.path(f"{artifact}.json"), content)
        reference.write.parquet(self.path("reference"))
        _fit_drift_baseline(reference, self._model()).save(self.path("baseline.json"))
        self.checksums().write.json(self.path("checksums"))
        self.folders.commit(self.number)

    def checksums(self) -> DataFrame:
        """Compute the SHA-256 checksum of every artifact file on the executors."""
        spark = self.folders.spark
        paths = [
            self.path(artifact)
            for artifact in (
                *_OTHER_ARTIFACTS,
                *(f"{name}.json" for name in _JSON_ARTIFACTS),
            )
        ]
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        files_df = reader.load([path for path in paths if files.exists(spark, path)])
        relative_path = (
            f"substring_index(path, '/{self.path().rpartition('/')[2]}/', -1)"
        )
        return files_df.selectExpr(
            f"{relative_path} AS file", "sha2(content, 256) AS sha256"
        )


class ModelRegistry(ModelStore):
    """A store with one ``model_v<version>`` folder of releases per version. The latest committed release is active."""

    def _releases(self, version: str) -> VersionedFolders:
        return VersionedFolders(
            self.spark, f"{self.folder}/model_v{validate_version(version)}", "release"
        )

    def new_release(self, version: str) -> Release:
        """Return a new release for a version. The previous release stays active until this one is committed."""
        releases = self._releases(version)
        return Release(version, releases, releases.unused_number())

    def release(self, version: str) -> Release:
        """Return the active release. Raise ``DataError`` if the version has none."""
        releases = self._releases(version)
        if (release_no := releases.latest_number()) < 0:
            raise DataError(f"{self.folder} holds no model {version}")
        return Release(version, releases, release_no)

    def _published(self) -> Iterator[tuple[Release, list[str]]]:
        """Yield each version's active release and the names of its artifacts."""
        for name in files.list_names(self.spark, self.folder):
            match = re.fullmatch(f"model_v({_VERSION_PATTERN})", name)
            if match and self._releases(match[1]).latest_number() >= 0:
                release = self.release(match[1])
                yield release, [
                    entry.removesuffix(".json")
                    for entry in files.list_names(self.spark, release.path())
                ]

    def versions(self) -> DataFrame:
        def read_artifact(release: Release, name: str) -> str:
            return files.read_text(self.spark, release.path(f"{name}.json"))

        rows = [
            (
                release.version,
                *(
                    read_artifact(release, name) if name in artifacts else None
                    for name in _JSON_ARTIFACTS
                ),
                artifacts,
            )
            for release, artifacts in self._published()
        ]
        schema = "model_version string, meta_json string, schema_json string, metrics_json string, files array<string>"
        return create_local_table(self.spark, rows, schema)

    def trees(self) -> DataFrame:
        paths = [
            release.path("model")
            for release, artifacts in self._published()
            if "model" in artifacts
        ]
        if not paths:
            raise DataError(f"{self.folder} holds no model at all")
        return self.spark.read.parquet(*paths)

    def preprocessor(self, version: str) -> Preprocessor:
        return Preprocessor.load(self.spark, self.release(version).path("preprocessor"))

    def _reference_rows(self, version: str) -> DataFrame:
        return self.spark.read.parquet(self.release(version).path("reference")).drop(
            "score"
        )

    def baseline(self, version: str, model: TreeEnsemble) -> Baseline:
        """Load the drift baseline computed when the version was published."""
        return Baseline.load(self.spark, self.release(version).path("baseline.json"))

    def altered_files(self, version: str) -> DataFrame:
        """Return the files modified, added or deleted since the version was published."""
        release = self.release(version)
        recorded_df = self.spark.read.schema("file string, sha256 string").json(
            release.path("checksums")
        )
        joined_df = recorded_df.withColumnRenamed("sha256", "recorded").join(
            release.checksums(), "file", "full"
        )
        return joined_df.filter("recorded IS DISTINCT FROM sha256")


def open_store(
    spark: SparkSession, data_dir: str, registry: str | None = None
) -> ModelStore:
    """Open the registry at ``registry`` if given, otherwise the model tables in ``data_dir``."""
    return ModelRegistry(spark, registry) if registry else ModelTables(spark, data_dir)
