import random

import numpy as np
import pytest

from tests.llm.corpus import make_documents_df, with_conflicting_columns
from underwright.llm.language_id import (
    LanguageFilters,
    identify_languages,
    keep_known_languages,
    learn_languages,
)
from underwright.sources.tables import create_local_table

LANGUAGES = [f"l{i:02}" for i in range(11)]


def generate_text(language: str, seed: int, num_words: int) -> str:
    """Generate text in a synthetic language. All languages share an alphabet, but each has its own syllable set."""
    language_rng = random.Random(language)
    syllables = [
        language_rng.choice("bdfgklmnprstvz") + language_rng.choice("aeiouéø")
        for _ in range(12)
    ]
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def filters(spark):
    quotation = generate_text("l00", -1, 8)
    rows = [
        (lang, f"{generate_text(lang, seed, 120)} {quotation}")
        for lang in LANGUAGES
        for seed in range(20)
    ]
    rows += [
        (None, generate_text("other", 0, 100)),
        ("l01", None),
        ("l02", ""),
        rows[0],
    ]
    return learn_languages(
        with_conflicting_columns(
            create_local_table(spark, rows, "lang string, text string")
        )
    )


def test_classifies_held_out_texts_with_more_than_eight_languages(spark, filters):
    rows = [
        (doc_id, generate_text(LANGUAGES[doc_id % 11], 100 + doc_id, 12).title())
        for doc_id in range(220)
    ]
    actual = identify_languages(make_documents_df(spark, rows), filters).collect()
    assert [row.language.lang for row in actual] == [
        LANGUAGES[row.doc_id % 11] for row in actual
    ]
    assert all(0.6 < row.language.score <= 1 for row in actual)


def test_handles_edge_case_rows_and_long_mixed_language_text(spark, filters):
    long_text = f"{generate_text('l03', 0, 20_000)} {generate_text('l09', 0, 80_000)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 … 34!"),
        (4, long_text),
        (None, generate_text("l05", 0, 9)),
        (None, generate_text("l05", 0, 9)),
    ]
    actual = identify_languages(
        with_conflicting_columns(make_documents_df(spark, rows)), filters
    ).collect()
    assert [row.language.lang for row in actual] == [
        "und",
        "und",
        "und",
        "l09",
        "l05",
        "l05",
    ]
    assert [row.language.score for row in actual[:3]] == [0, 0, 0] and actual[
        4
    ] == actual[5]


def test_saturated_filter_false_positives_do_not_change_prediction(spark, filters):
    noisy_slices = filters.slices.copy()
    noisy_slices[0] |= np.random.default_rng(0).random(noisy_slices.shape[1]) < 0.9
    language = filters.languages[1]
    text = f"{generate_text(language, 0, 300)} {generate_text('unheard', 0, 300)}"
    actual = identify_languages(
        make_documents_df(spark, [(1, text)]),
        LanguageFilters(filters.languages, noisy_slices),
    ).first()
    assert actual.language.lang == language and actual.language.score < 0.75


def test_breaks_ties_by_language_frequency(spark):
    rows = [("rare", "same words"), ("usual", "same words"), ("usual", "words same")]
    trained_filters = learn_languages(
        create_local_table(spark, rows, "lang string, text string")
    )
    assert (
        identify_languages(make_documents_df(spark, [(1, "same")]), trained_filters)
        .first()
        .language.lang
        == "usual"
    )


def test_drops_unknown_scripts_and_texts_without_letters(spark, filters):
    rows = [
        (1, generate_text("l04", 7, 30)),
        (2, "совсем другой язык"),
        (3, "123"),
        (4, None),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    assert keep_known_languages(docs_df, filters).collect() == docs_df.take(1)


def test_handles_empty_inputs(spark, filters):
    empty_filters = learn_languages(
        create_local_table(spark, [], "lang string, text string")
    )
    docs_df = make_documents_df(spark, [(1, "text"), (2, None)])
    assert {
        tuple(row.language)
        for row in identify_languages(docs_df, empty_filters).collect()
    } == {("und", 0)}
    assert keep_known_languages(docs_df, empty_filters).collect() == docs_df.take(1)
    assert identify_languages(make_documents_df(spark, []), filters).collect() == []
