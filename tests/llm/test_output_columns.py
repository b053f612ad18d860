"""Tests for input columns whose names collide with an operator's output, as in a previously annotated table."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.llm.corpus import make_documents_df, prose
from underwright.llm.html_extraction import extract_main_text
from underwright.llm.language_id import (
    identify_languages,
    keep_known_languages,
    learn_languages,
)
from underwright.llm.mixing import mix_sources
from underwright.llm.substring_dedup import (
    find_duplicate_substrings,
    remove_duplicate_substrings,
)

TEXTS = {doc_id: prose(doc_id, 40) for doc_id in (1, 2)}


@pytest.fixture(scope="module")
def docs(spark):
    constants = {"lang": "xx", "source": "web", "url": "http://a.example/"}
    constants |= dict.fromkeys(("main", "repeats", "language", "place"), "earlier")
    return make_documents_df(spark, TEXTS.items()).withColumns(
        {name: F.lit(value) for name, value in constants.items()}
    )


@pytest.fixture(scope="module")
def filters(docs):
    return learn_languages(docs)


def assert_only_replaced(
    docs, result_df, field_path: str, expected_by_id: dict
) -> None:
    output_column = field_path.partition(".")[0]
    assert result_df.columns == docs.columns
    expected = [
        (row.asDict() | {output_column: expected_by_id[row.doc_id]}).values()
        for row in docs.collect()
    ]
    assert_rows_equal(result_df.withColumn(output_column, F.col(field_path)), expected)


def test_extract_main_text_overwrites_only_its_output_column(docs):
    assert_only_replaced(
        docs, extract_main_text(docs, html_column="text"), "main.text", TEXTS
    )


def test_find_duplicate_substrings_overwrites_only_its_output_column(docs):
    assert_only_replaced(docs, find_duplicate_substrings(docs), "repeats.text", TEXTS)


def test_identify_languages_overwrites_only_its_output_column(docs, filters):
    assert_only_replaced(
        docs,
        identify_languages(docs, filters),
        "language.lang",
        dict.fromkeys(TEXTS, "xx"),
    )


def test_mix_sources_overwrites_only_its_output_column(docs):
    assert_only_replaced(
        docs, mix_sources(docs, [1]).texts(), "place.n_words", dict.fromkeys(TEXTS, 40)
    )


def test_filters_preserve_conflicting_columns(docs, filters):
    for filtered_df in (
        keep_known_languages(docs, filters),
        remove_duplicate_substrings(docs),
    ):
        assert filtered_df.columns == docs.columns
        assert_rows_equal(filtered_df, docs.collect())
