"""Queries that run each corpus operator, with its production settings, on a full table from an input folder."""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palimpsest.llm.chat import ChatFormat, digest_conversations
from palimpsest.llm.contamination import find_contamination
from palimpsest.llm.frames import split_words
from palimpsest.llm.jaccard import JaccardJoin
from palimpsest.llm.language import fit_language_model, identify_languages
from palimpsest.llm.mixing import Mix
from palimpsest.llm.passages import remove_repeated_passages
from palimpsest.llm.quality import evaluate_quality
from palimpsest.llm.repeated_bytes import remove_repeated_bytes
from palimpsest.llm.urls import Rule, filter_urls
from palimpsest.llm.warc import Archive, resolve_revisits
from palimpsest.operators.joins import salted_join
from palimpsest.sources.workspace import new_scratch_path, stage

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

MIX_RECIPE = {"weights": (5, 2, 1), "share": 1.5, "max_epochs": 2}

CHAT_VOCABULARY = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the input folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 20% ``held_out`` split."""
    held_out = (
        F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5, F.lit(0))
        == 0
    )
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    predictions = identify_languages(
        docs, fit_language_model(docs.filter("not held_out"))
    )
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        F.size("lang_spans").alias("n_spans"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages found in earlier documents; return word counts and a hash of the remaining words."""
    deduped = remove_repeated_passages(
        read_table(spark, folder, "documents").select("doc_id", "text"), width=50
    )
    kept_words = F.array_join(split_words("kept_text"), " ")
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2(kept_words, 256).alias("kept_sha256")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality filter for its language and source."""
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scored = evaluate_quality(read_table(spark, folder, "documents"))
    return scored.select("doc_id", *stat_cols, "base_failed", "kept", "distance")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a WARC archive in the shared scratch folder, then read back each record's metadata."""
    archive = Archive(spark, new_scratch_path(spark, "archive"))
    archive.write(read_table(spark, folder, "pages"), fetched_at=datetime.now(UTC))
    with_sizes = archive.records().withColumn(
        "payload_bytes", F.octet_length("payload").cast("bigint")
    )
    records = resolve_revisits(
        stage(with_sizes.drop("payload", "url")), "payload_bytes", "payload_digest"
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return connected components of documents linked by Jaccard similarity >= 0.85 on four-word shingles."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return JaccardJoin(docs, shingle_words=4, threshold=0.85).components()


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every page as allowed or blocked.

    A page whose path ends in the id of a labelled document inherits its label: bad if toxic or low quality.
    """
    is_bad = F.bool_or((F.col("quality") == 0) | (F.col("toxic") == 1))
    labels = (
        read_table(spark, folder, "labels").groupBy("doc_id").agg(is_bad.alias("bad"))
    )
    doc_id = F.regexp_extract(
        "url", r"^[^?#]*/([0-9]+)(\.html)?/?([?#]|$)", 1
    ).try_cast("bigint")
    pages = read_table(spark, folder, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    return filter_urls(
        salted_join(pages, labels, ["doc_id"], "left", spread_by=["page_id"]), URL_RULES
    ).drop("url")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's word 10-gram overlap with benchmark items, and summarize the matching items."""
    overlap = find_contamination(
        read_table(spark, folder, "documents"),
        read_table(spark, folder, "benchmark"),
        width=10,
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the mix samples from each document."""
    return Mix(read_table(spark, folder, "documents"), **MIX_RECIPE).usage()


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 100-byte substrings seen earlier in the corpus; return counts and a hash of the remaining bytes."""
    deduped = remove_repeated_bytes(
        read_table(spark, folder, "documents").select("doc_id", "text"), width=100
    )
    n_spans = F.size("removed_spans").cast("bigint").alias("n_spans")
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def chat_round_trip(turns: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Encode conversations as training sequences, decode the tokens and masks, and return digests of the result.

    The vocabulary is loaded from ``tokenizer_folder``, falling back to the ``TOKENIZER_DIR`` environment variable.
    """
    vocab_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], CHAT_VOCABULARY
    )
    chat_format = ChatFormat(turns.sparkSession, vocab_path)
    return digest_conversations(chat_format.decode(chat_format.encode(turns)))
