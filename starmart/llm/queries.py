"""Queries that run each corpus operator on its full input table, given ``(spark, data_dir)``.

When an operator's output is as large as the corpus, the query returns counts and digests instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    length,
    lit,
    sha2,
    size,
    transform,
)

from starmart.llm import (
    bpe,
    chat,
    decontamination,
    language,
    near_duplicates,
    pii,
    quality,
    repeats,
    training_order,
    warc,
)
from starmart.llm.chat_audit import compute_conversation_digests
from starmart.llm.pii_rules import DETERMINISTIC_KINDS
from starmart.llm.tokenizer import BpeTokenizer, get_tokenizer_path
from starmart.sources.scratch import materialize, run_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each benchmark item with the documents that contain at least half of its shingles."""
    docs, benchmark_items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark_items)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC archives and summarise each page's payload."""
    pages = read_corpus_table(spark, data_dir, "pages")
    records = warc.read_archives(
        warc.write_archives(pages, run_folder(spark, "archives"))
    )
    payload_metrics = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    metadata_columns = ("record_id", "record_type", "page_id", "refers_to", "problem")
    summaries = materialize(
        records.withColumns(payload_metrics).select(
            *metadata_columns, *payload_metrics
        ),
        "records",
    )
    return warc.resolve_revisits(summaries, list(payload_metrics)).select(
        "page_id",
        *payload_metrics,
        "record_type",
        col("original_page_id").alias("refers_to"),
        "problem",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% similarity and flag the one to keep in each group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicates.find_near_duplicate_groups(
        docs, near_duplicates.Similarity(percent=85)
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    tokenizer = BpeTokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    docs = read_corpus_table(spark, data_dir, "documents")
    return bpe.encode_documents(docs, tokenizer, with_decoded=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of 50+ bytes; return per-document counts and a digest of the rest."""
    removed_bytes = aggregate(
        "spans", lit(0), lambda total, span: total + (span.end - span.start)
    )
    return repeats.remove_duplicate_spans(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.cast("long").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the PII detected in each document.

    Returns counts by deterministic kind, a digest of the spans flagged ``certain``, and all spans
    formatted as ``kind:start:end``.
    """

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    return pii.find_personal_data(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            count_spans(kind.name).alias(f"n_{kind.name}")
            for kind in DETERMINISTIC_KINDS
        ),
        sha2(format_spans(F.filter("spans", lambda span: span.certain)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the ``held_out`` third."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations and return digests of the turns and loss masks parsed back out."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return compute_conversation_digests(chat.format_conversations(turns))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a line model on the rated documents and return per-document quality metrics."""
    docs, ratings = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored_docs = quality.assess_quality(docs, quality.fit_line_model(docs, ratings))
    boilerplate_count = size("boilerplate_lines").cast("long")
    return scored_docs.withColumn("n_boilerplate_lines", boilerplate_count).drop(
        "boilerplate_lines"
    )


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled token shards, read them back and summarise each slot."""
    tokenizer = BpeTokenizer.from_file(
        get_tokenizer_path(BYTE_TOKENIZER), special_as_text=True
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    shards = training_order.write_shards(
        docs, tokenizer, run_folder(spark, "shards"), "epoch-0"
    )
    slot = col("slot")
    return training_order.read_shards(spark, shards).select(
        "slot",
        floor(slot / shards.sequences_per_shard).alias("shard"),
        (slot % shards.sequences_per_shard * shards.stride).alias("byte_offset"),
        "sequence",
        "n_tokens",
        sha2("tokens", 256).alias("tokens_sha256"),
    )


QUERIES = {
    query.__name__: query
    for query in (
        benchmark_contamination,
        archived_pages,
        near_duplicate_documents,
        encoded_documents,
        repeated_passages,
        personal_data,
        document_languages,
        formatted_conversations,
        document_quality,
        training_shards,
    )
}
