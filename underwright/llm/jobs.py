"""Jobs that run each operator with its production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from underwright.llm.chat import ChatTemplate, format_chats
from underwright.llm.decontamination import find_contamination
from underwright.llm.html_extraction import extract_main_text
from underwright.llm.language_id import identify_languages, learn_languages
from underwright.llm.lm_scoring import cross_entropy_difference
from underwright.llm.mixing import Mix, mix_sources
from underwright.llm.near_dedup import MinHashConfig, find_near_duplicates
from underwright.llm.search import quantise, top_k
from underwright.llm.substring_dedup import find_duplicate_substrings
from underwright.llm.tables import with_join_hint
from underwright.llm.warc import read_warc, write_warc
from underwright.sources import files
from underwright.sources.tables import materialize, read_table, ensure_min_partitions


def _read(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, table).select(*columns))


def _sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, with its length in code points and whether host consensus selected it."""
    extracted = extract_main_text(
        _read(spark, data_dir, "pages", "page_id", "url", "html")
    )
    n_chars = F.length("main.text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "main.text", n_chars, "main.by_consensus")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed per document by 35-word substring deduplication and hash the whitespace-normalized rest."""
    deduplicated = find_duplicate_substrings(
        _read(spark, data_dir, "documents", "doc_id", "text"), window=35
    )
    normalized_text = F.trim(F.regexp_replace("repeats.text", r"[\t-\r]\s*| \s+", " "))
    return deduplicated.select(
        "doc_id",
        "repeats.n_words",
        "repeats.n_removed",
        _sha256(normalized_text).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training by id checksum."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    docs = _read(spark, data_dir, "documents", "doc_id", "text", "lang").withColumn(
        "held_out", held_out
    )
    predictions = identify_languages(docs, learn_languages(docs.filter("NOT held_out")))
    return predictions.select(
        "doc_id",
        "held_out",
        F.col("language.lang").alias("lang_pred"),
        "language.score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference, using those labelled high-quality and non-toxic as the target."""
    labels = read_table(spark, data_dir, "labels").filter(
        "quality = 1 AND NOT toxic <=> 1"
    )
    target_ids = materialize(
        labels.select("doc_id", F.lit(True).alias("good")).distinct()
    )
    docs = _read(spark, data_dir, "documents", "doc_id", "text").join(
        with_join_hint(target_ids), "doc_id", "left"
    )
    return cross_entropy_difference(docs, F.col("good"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 0.85 similarity over five-word shingles and flag the one to keep in each cluster."""
    return find_near_duplicates(
        _read(spark, data_dir, "documents", "doc_id", "text"),
        MinHashConfig(threshold=0.85),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and match scores."""
    docs = _read(spark, data_dir, "documents", "doc_id", "text")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark"))


def archive_pages(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read them back, verify them and return an index of their records.

    If ``output`` is not set, the files go to a temporary directory that lasts only as long as the application.
    """
    output_dir = output or files.make_scratch_folder(spark)
    write_warc(_read(spark, data_dir, "pages", "page_id", "url", "html"), output_dir)
    return read_warc(spark, output_dir, strict=True).selectExpr(
        "bigint(headers['page-id']) AS page_id",
        "IF(record_type = 'revisit', bigint(http_headers['content-length']), length(payload)) AS payload_bytes",
        "payload_digest",
        "record_type",
        "bigint(headers['refers-to-page-id']) AS refers_to",
    )


def chat_transcripts(
    spark: SparkSession, data_dir: str, *, segment_turns: int | None = None
) -> DataFrame:
    """Format each conversation as a training transcript, with a loss mask covering the assistant's messages.

    If ``segment_turns`` is set, conversations are split into transcripts that each span that many turn numbers.
    """
    return format_chats(
        read_table(spark, data_dir, "conversations"), segment_turns=segment_turns
    )


def transcript_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations, then hash the turns and loss-masked text parsed back from each transcript."""
    parsed = format_chats(turns, template).select(
        "conv_id",
        template.parse(F.col("transcript")).alias("turns"),
        template.masked_text(F.col("transcript"), F.col("loss_spans")).alias("masked"),
        F.length("transcript").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _sha256(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"),
        _sha256(F.col("masked")).alias("loss_sha256"),
        "formatted_chars",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th vector, excluding itself, by inner product after integer quantisation."""
    vectors = quantise(read_table(spark, data_dir, "embeddings"), scale=1024)
    return top_k(
        vectors.filter("id % 100 = 0"), vectors, 10, exclude_own_id=True
    ).withColumnRenamed("id", "vec_id")


def training_mix(docs: DataFrame) -> Mix:
    """Build the production mix: 1.5x the corpus size, source weights cycling through 3, 1, 2, and at most two epochs."""
    return mix_sources(docs, weights=(3, 1, 2), share=1.5, max_epochs=2)


def source_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix uses from each document, with its source's size and target."""
    return training_mix(
        _read(spark, data_dir, "documents", "doc_id", "text", "source")
    ).uptake()
