"""Synthetic text and DataFrame helpers for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from underwright.sources.tables import create_local_table

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key",
    "_key",
    "id",
    "count",
    "node",
    "spans",
    "size",
    "score",
    "_salt",
    "_repeats",
    "_language",
    "a.b",
)

_FUNCTION_WORDS = "the of and to in is that it was for".split()


def words(seed: object, num_words: int) -> list[str]:
    """Generate seeded random words, about a third of which are function words."""
    rng = random.Random(str(seed))
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 1 / 3
            else f"w{int(20_000 ** rng.random())}"
        )
        for _ in range(num_words)
    ]


def prose(seed: object, num_words: int) -> str:
    return " ".join(words(seed, num_words))


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_table(spark, rows, "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )
