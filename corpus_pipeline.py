"""Five-stage pipeline that turns raw documents into a shuffled training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The first four preserve
their input columns, including any extra ones. Null, empty and duplicate rows are handled as each operator documents:
the first stage drops texts with no letters, and the second drops duplicate rows. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from underwright.llm.decontamination import drop_contaminated
from underwright.llm.jobs import training_mix
from underwright.llm.language_id import keep_known_languages, learn_languages
from underwright.llm.near_dedup import drop_near_duplicates
from underwright.llm.substring_dedup import remove_duplicate_substrings
from underwright.llm.tables import steps
from underwright.sources.tables import materialize, read_table


def _with_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language filters on the labelled documents and drop documents that match no known language."""
    return keep_known_languages(docs, learn_languages(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at a similarity threshold of 0.8 and keep the lowest-id document in each cluster."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every duplicated 35-word span and drop documents that end up empty."""
    return _with_char_count(remove_duplicate_substrings(docs))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix in read order: one row per document chunk, with its shard position in ``place``."""
    return _with_char_count(training_mix(docs).texts())


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with steps(spark) as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
