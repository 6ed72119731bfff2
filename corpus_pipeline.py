"""Corpus pipeline: language ID, deduplication, decontamination, PII masking and tokenization.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve the input columns, including any extra ones. No stage truncates
long texts, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from starmart.llm import bpe, decontamination, language, near_duplicates, pii
from starmart.llm.queries import WORD_TOKENIZER, read_corpus_table
from starmart.llm.tokenizer import BpeTokenizer, get_tokenizer_path
from starmart.sources.scratch import run_folder
from starmart.sources.tables import save_and_read_parquet


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Label documents with their predicted language and drop low-confidence predictions.

    The model is trained on the documents that already have a language label. If there are none,
    all documents are kept. Otherwise, texts that are null or contain no letters are dropped, ties
    are broken by language name, and duplicate rows get the same prediction.
    """
    model = language.fit_language_model(docs)
    return language.filter_by_language_score(docs, model) if model.languages else docs


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster.

    Rows with a null ID or no words never match other rows. Only one row is kept per ID.
    """
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Null and empty texts never match. Matching uses only the text, so duplicate rows are all kept
    or all dropped.
    """
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder naming its type, and recompute ``n_chars``.

    All rows are kept, including duplicates. Null text stays null and gets a null ``n_chars``.
    """
    return pii.mask_personal_data(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its ``doc_id``, token ``ids`` and ``n_tokens``.

    Null and empty texts produce no tokens. Null and duplicate document IDs are passed through.
    """
    encoded = bpe.encode_documents(
        docs, BpeTokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    )
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", mask_personal_data),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = run_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = save_and_read_parquet(
            stage(spark, docs, sf_dir), f"{scratch_dir}/{name}"
        )
    return docs
