import pytest

import corpus_pipeline
from tests.llm.corpus import prose, with_conflicting_columns
from underwright.sources.tables import create_local_table, materialize, read_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = prose("item", 25)
PASSAGE = prose("passage", 60)
CLEAN_TEXTS = {
    doc_id: f"{prose(doc_id, 100)}\n{prose(-doc_id, 50)}" for doc_id in range(1, 13)
}
DIRTY_TEXTS = {
    20: None,
    21: "1234 ...",
    22: CLEAN_TEXTS[1],
    23: f"{CLEAN_TEXTS[2]} and more",
    24: f"{prose(24, 70)} {PASSAGE}",
    25: f"{PASSAGE}\n{prose(25, 70)}",
    26: f"{prose(26, 70)} {ITEM} {prose(-26, 70)}",
}


def write_data_dir(spark, folder, rows) -> str:
    with_conflicting_columns(create_local_table(spark, rows, SCHEMA)).coalesce(
        2
    ).write.parquet(f"{folder}/documents.parquet")
    create_local_table(spark, [(0, ITEM)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_removes_only_the_expected_content(spark, tmp_path):
    texts = CLEAN_TEXTS | DIRTY_TEXTS
    rows = [
        (i, text, "xx" if i % 4 else None, "ab"[i % 2] if i % 5 else None, None)
        for i, text in texts.items()
    ]
    data_dir = write_data_dir(spark, tmp_path, [*rows, rows[3]])
    docs = read_table(spark, data_dir, "documents")
    input_columns = docs.columns
    dropped_ids = {
        "language_id": {20, 21},
        "near_dedup": {22, 23},
        "substring_dedup": set(),
        "decontamination": {26},
    }
    *filter_stages, (_, mixing_stage) = corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(dropped_ids)
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, data_dir))
        texts = {
            doc_id: text
            for doc_id, text in texts.items()
            if doc_id not in dropped_ids[name]
        }
        if name == "substring_dedup":
            texts |= {24: prose(24, 70), 25: prose(25, 70)}
        assert (
            docs.columns == input_columns
            and {row.doc_id: row.text for row in docs.collect()} == texts
        )
    assert sorted((row.doc_id, row.n_chars) for row in docs.collect()) == [
        (i, len(text)) for i, text in texts.items()
    ]

    chunks = mixing_stage(spark, docs, data_dir).collect()
    assert all(
        chunk.text in texts[chunk.doc_id] and chunk.n_chars == len(chunk.text)
        for chunk in chunks
    )
    total_words = sum(len(text.split()) for text in texts.values())
    assert sum(len(chunk.text.split()) for chunk in chunks) == pytest.approx(
        1.5 * total_words, abs=2
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, []))
    assert result_df.collect() == [] and {"doc_id", "text", "place"} <= set(
        result_df.columns
    )
