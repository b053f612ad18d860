"""Test the jobs on the supplied tables against reference SQL and expected values derived from the input data."""

import base64
import hashlib
import html
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_matches_sql, assert_rows_equal, pairwise_auc
from underwright.cli import main
from underwright.llm import jobs, statements
from underwright.llm.__main__ import build_parser
from underwright.sources.tables import read_table


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(
            jobs.repeated_passages,
            statements.REPEATED_PASSAGES_SQL,
            id="repeated_passages",
        ),
        pytest.param(
            jobs.near_duplicates, statements.NEAR_DUPLICATES_SQL, id="near_duplicates"
        ),
        pytest.param(
            jobs.nearest_embeddings,
            statements.NEAREST_EMBEDDINGS_SQL,
            id="nearest_embeddings",
        ),
    ],
)
def test_exact_jobs_match_reference_sql(spark, small_data, job, statement):
    assert_matches_sql(job(spark, small_data), statement, small_data)


def test_page_texts_match_article_content(spark, small_data):
    def extract_article(page: str) -> str:
        blocks = re.split(
            r"</?(?:h1|p|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        cleaned = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        return "\n".join(filter(None, cleaned))

    texts = [
        (row["page_id"], row["url"], extract_article(row["html"]))
        for row in read_rows(small_data, "pages")
    ]
    assert_rows_equal(
        jobs.page_texts(spark, small_data).drop("by_consensus"),
        [(*row, len(row[2])) for row in texts],
    )


def test_language_id_accuracy_on_held_out_documents(spark, small_data):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(small_data, "documents")}
    actual = jobs.document_languages(spark, small_data).collect()
    assert {row.doc_id: row.held_out for row in actual} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in actual if row.held_out])
        > 0.97
    )


def test_high_quality_documents_score_lower_than_low_quality(spark, small_data):
    scores = {
        row.doc_id: row.score
        for row in jobs.quality_scores(spark, small_data).collect()
    }
    labelled = np.array(
        [
            (-scores[row["doc_id"]], row["quality"])
            for row in read_rows(small_data, "labels")
        ]
    )
    assert (
        len(scores) == len(read_rows(small_data, "documents"))
        and pairwise_auc(*labelled.T) > 0.7
    )


def test_contamination_flags_match_benchmark_ngram_overlap(spark, small_data):
    def get_ngrams(text: str) -> set[tuple]:
        tokens = re.findall(r"\w+", text.lower())
        return {tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)}

    benchmark_ngrams = set().union(
        *(get_ngrams(row["text"]) for row in read_rows(small_data, "benchmark"))
    )
    expected = [
        (row["doc_id"], bool(get_ngrams(row["text"]) & benchmark_ngrams))
        for row in read_rows(small_data, "documents")
    ]
    assert any(flagged for _, flagged in expected)
    assert_rows_equal(
        jobs.benchmark_contamination(spark, small_data).select(
            "doc_id", "contaminated"
        ),
        expected,
    )


def test_archive_index_has_entry_for_every_page(spark, tmp_path):
    pages = [
        (3, "http://a/", "é"),
        (1, "http://b/", "é"),
        (2, "http://c/", None),
        (4, None, ""),
    ]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    accent_digest, empty_digest = (
        base64.b32encode(hashlib.sha1(payload.encode()).digest()).decode()
        for payload in ("é", "")
    )
    expected = [
        (1, 2, accent_digest, "response", None),
        (3, 2, accent_digest, "revisit", 1),
    ]
    expected += [
        (2, 0, empty_digest, "response", None),
        (4, 0, empty_digest, "revisit", 2),
    ]
    assert_rows_equal(jobs.archive_pages(spark, str(tmp_path)), expected)


def test_cli_writes_archives_and_index(spark, tiny_data, tmp_path):
    path_args = [
        "--data",
        tiny_data,
        "--output",
        str(tmp_path / "warc"),
        "--save",
        str(tmp_path / "index"),
    ]
    assert main(["archive_pages", *path_args], build_parser()) == 0
    assert list(tmp_path.glob("warc/*.warc.gz"))
    assert pq.read_table(tmp_path / "index").num_rows == len(
        read_rows(tiny_data, "pages")
    )


def test_transcripts_round_trip_to_original_turns(spark, small_data):
    chats = {}
    for row in sorted(
        read_rows(small_data, "conversations"), key=lambda row: row["turn"]
    ):
        chats.setdefault(row["conv_id"], []).append((row["role"], row["text"]))

    def compute_digests(chat: list[tuple[str, str]]) -> tuple:
        lines = "".join(f"{role}\n{text}\n" for role, text in chat)
        masked = "".join(text for role, text in chat if role == "assistant")
        return (
            hashlib.sha256(lines.encode()).hexdigest(),
            len(masked),
            hashlib.sha256(masked.encode()).hexdigest(),
        )

    result_df = jobs.transcript_digests(
        read_table(spark, small_data, "conversations")
    ).drop("formatted_chars")
    assert_rows_equal(
        result_df,
        [
            (conv_id, len(chat), *compute_digests(chat))
            for conv_id, chat in chats.items()
        ],
    )


def test_cli_writes_segmented_transcripts(spark, tiny_data, tmp_path):
    output_path = str(tmp_path / "chats")
    args = [
        "chat_transcripts",
        "--data",
        tiny_data,
        "--segment-turns",
        "2",
        "--save",
        output_path,
    ]
    assert main(args, parser=build_parser()) == 0
    assistant_turn_counts = Counter()
    for row in read_rows(tiny_data, "conversations"):
        assistant_turn_counts[row["conv_id"], row["turn"] // 2] += (
            row["role"] == "assistant"
        )
    result_df = spark.read.parquet(output_path).selectExpr(
        "conv_id", "segment", "size(loss_spans)"
    )
    assert_rows_equal(
        result_df,
        [(*segment_key, count) for segment_key, count in assistant_turn_counts.items()],
    )


def test_each_source_meets_its_sampling_target(spark, small_data):
    docs = {row["doc_id"]: row for row in read_rows(small_data, "documents")}
    usage = jobs.source_usage(spark, small_data).collect()
    sampled_words = Counter()
    targets = {}
    for row in usage:
        assert (
            row.size == len(docs[row.doc_id]["text"].split())
            and row.taken <= 2 * row.size
        )
        sampled_words[docs[row.doc_id]["source"]] += row.taken
        targets[docs[row.doc_id]["source"]] = row.target, row.source_size
    assert all(
        abs(sampled_words[source] - target) <= 0.5
        for source, (target, _) in targets.items()
    )
    assert sum(target for target, _ in targets.values()) == pytest.approx(
        1.5 * sum(row.size for row in usage)
    )
    weighted_targets = [
        (*targets[source], (3, 1, 2)[i % 3]) for i, source in enumerate(sorted(targets))
    ]
    assert (
        np.ptp(
            [
                target / weight
                for target, size, weight in weighted_targets
                if target < 2 * size
            ]
        )
        < 1e-6
    )
