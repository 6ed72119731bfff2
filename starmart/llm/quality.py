"""Score document quality using word statistics and the share of non-boilerplate content.

A linear-chain conditional random field (:mod:`starmart.llm.crf`) labels each line as content or
boilerplate, so ambiguous lines tend to take the label of their neighbours.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, try_divide, xxhash64

from starmart.llm.columns import select_id_and_text
from starmart.llm.crf import Crf
from starmart.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    run_offsets,
    to_struct_array,
)
from starmart.llm.shingles import (
    find_word_boundaries,
    hash_spans,
    is_in_byte_set,
    mix64,
)
from starmart.llm.tasks import map_batches, make_text_udf, slice_batches

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

FEATURES = (
    "constant",
    "log_words",
    "word_length",
    "symbols",
    "capitals",
    "digits",
    "exclamations",
    "repeated_words",
    "ends_sentence",
    "starts_in_lower_case",
    "is_duplicate",
    "is_notice",
)
# Common phrases in legal notices and site navigation.
NOTICE_PATTERN = (
    "all rights reserved|copyright |©|licensed under|privacy policy|terms of (?:use|service)"
    "|uses? cookies|subscribe to|sign in|log in|click here|read more|skip to|share this"
)

_RUN_LINES = 8
_MEAN_RUN_LINES = 3
_RUNS_PER_CHAIN = 8
_MAX_NOTICE_WORDS = 20
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class LineFeatures:
    """Zero-based line ``numbers``, counts and features for the non-blank lines in a text batch."""

    numbers: RaggedArray
    counts: dict[str, np.ndarray]
    features: np.ndarray

    @classmethod
    def of(cls, texts: RaggedArray) -> LineFeatures:
        data = texts.values
        word_starts, word_ends = find_word_boundaries(texts)
        word_hashes = RaggedArray(
            hash_spans(data, word_starts, word_ends),
            word_starts.searchsorted(texts.offsets),
        )
        line_offsets = np.union1d(np.flatnonzero(data == ord("\n")) + 1, texts.offsets)
        word_offsets = word_starts.searchsorted(line_offsets)
        non_blank = np.flatnonzero(np.diff(word_offsets))
        line_words = RaggedArray(
            word_hashes.values, np.append(word_offsets[non_blank], len(word_starts))
        )
        line_starts, line_ends = line_offsets[non_blank], line_offsets[non_blank + 1]
        line_ends -= data[line_ends - 1] == ord("\n")
        line_hashes = RaggedArray(
            hash_spans(data, line_starts, line_ends),
            line_starts.searchsorted(texts.offsets),
        )

        def count_bytes(byte_set: bytes) -> np.ndarray:
            positions = np.flatnonzero(is_in_byte_set(data, byte_set))
            return positions.searchsorted(line_ends) - positions.searchsorted(
                line_starts
            )

        is_duplicate = np.ones(len(line_starts), bool)
        is_duplicate[
            np.unique(_salt_hashes_by_row(line_hashes), return_index=True)[1]
        ] = False
        n_words = line_words.lengths
        n_symbols = count_bytes(SYMBOLS)
        n_repeated = line_words.sums(_in_repeated_trigram(word_hashes))
        n_chars = line_words.sums(word_ends - word_starts) - count_bytes(
            bytes(range(0x80, 0xC0))
        )

        is_notice = n_words <= _MAX_NOTICE_WORDS
        short_lines = (
            RaggedArray(data, line_offsets)
            .to_binary()
            .take(non_blank[is_notice])
            .cast(pa.string())
        )
        is_notice[is_notice] = pc.match_substring_regex(
            short_lines, rf"(?i)(?:^|\W)(?:{NOTICE_PATTERN})"
        )
        features = (
            np.ones(len(line_starts)),
            np.log(n_words) / 4,
            np.minimum(n_chars / n_words / 10, 3),
            np.minimum(n_symbols / n_words, 1),
            count_bytes(string.ascii_uppercase.encode()) / n_chars,
            count_bytes(string.digits.encode()) / n_chars,
            np.minimum(count_bytes(b"!") / n_words, 1),
            n_repeated / n_words,
            is_in_byte_set(data[word_ends[line_words.offsets[1:] - 1] - 1], b".?!\"'"),
            is_in_byte_set(
                data[word_starts[line_words.starts]], string.ascii_lowercase.encode()
            ),
            is_duplicate,
            is_notice,
        )
        line_numbers = (
            non_blank - line_offsets.searchsorted(texts.starts)[line_hashes.owners]
        )
        counts = dict(
            zip(_COUNT_COLUMNS, (n_words, n_chars, n_symbols, is_duplicate, n_repeated))
        )
        return cls(
            RaggedArray(line_numbers, line_hashes.offsets),
            counts,
            np.column_stack(features),
        )


def _salt_hashes_by_row(hashes: RaggedArray) -> np.ndarray:
    """Salt each hash with its row index so that equal values only match within a row."""
    return mix64(hashes.values + hashes.owners.view(np.uint64))


def _in_repeated_trigram(word_hashes: RaggedArray) -> np.ndarray:
    """Return a mask of the words in any trigram that occurs more than once in the same text."""
    keys = _salt_hashes_by_row(word_hashes)
    row_indices = word_hashes.owners
    starts = np.flatnonzero(row_indices[:-2] == row_indices[2:])
    trigrams = pc.dictionary_encode(
        mix64(mix64(keys[starts]) + keys[starts + 1]) + keys[starts + 2]
    )
    trigram_ids = trigrams.indices.to_numpy()
    is_repeated = np.zeros(len(keys), bool)
    is_repeated[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True
    return is_repeated


def fit_line_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_documents: int = 4_000,
    max_lines: int = 64_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Crf:
    """Train a line classifier from document-level ``ratings`` (``doc_id``, ``quality``).

    Lines in documents rated above 0 are labelled as content, except for notices and duplicate
    lines. All other lines in rated documents are labelled as boilerplate. Short runs of lines from
    different documents are concatenated into training sequences, so the CRF sees transitions both
    between and within labels.

    Training uses at most ``max_lines`` lines from ``max_documents`` documents, both sampled by
    hash. Null ratings are ignored, and a document with several ratings gets the lowest. With no
    ratings, the model labels every line as content.
    """
    labels = ratings.select(col("doc_id").cast("long"), "quality").dropna()
    labels = labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
    texts = select_id_and_text(docs, id_column, text_column)
    labels = (
        labels.join(texts, "doc_id", "semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )

    def split_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            lines = LineFeatures.of(RaggedArray.of_bytes(batch["text"]))
            row_indices = lines.numbers.owners
            positions = np.arange(len(row_indices)) - lines.numbers.starts[row_indices]
            seeds = mix64(batch["doc_id"].to_numpy().view(np.uint64))
            random_values = mix64(seeds[row_indices] + positions.view(np.uint64))
            run_bounds = run_offsets(
                row_indices,
                positions // _RUN_LINES,
                np.cumsum(random_values % _MEAN_RUN_LINES == 0),
            )
            features = RaggedArray(
                lines.features.ravel(), run_bounds * len(FEATURES)
            ).to_lists()
            run_labels = batch.select(["doc_id", "good"]).take(
                row_indices[run_bounds[:-1]]
            )
            yield run_labels.append_column("features", features)

    schema = "doc_id bigint, good boolean, features array<double>"
    runs = map_batches(texts.join(broadcast(labels), "doc_id"), split_into_runs, schema)
    runs = (
        runs.orderBy(xxhash64("doc_id", "features"))
        .limit(max_lines // _RUN_LINES)
        .toArrow()
    )
    run_features = RaggedArray.of_lists(runs["features"].combine_chunks())
    features = run_features.values.reshape(-1, len(FEATURES))
    offsets = run_features.offsets // len(FEATURES)
    is_duplicate_or_notice = features[
        :, [FEATURES.index("is_duplicate"), FEATURES.index("is_notice")]
    ].any(axis=1)
    is_content = (
        np.repeat(runs["good"].to_numpy(), np.diff(offsets)) & ~is_duplicate_or_notice
    )
    return Crf.fit(
        features,
        RaggedArray(is_content, np.append(offsets[:-1:_RUNS_PER_CHAIN], offsets[-1])),
    )


def assess_quality(
    docs: DataFrame,
    model: Crf,
    min_content_share: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, counts, quality flags and ``boilerplate_lines`` (line numbers) per row.

    Words are split on ASCII whitespace and lines on line feeds. The counts are ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (duplicates of an earlier
    line) and ``n_repeat_words`` (words in repeated trigrams). ``base_failed`` is true if a text has
    fewer than ``MIN_WORDS`` words or more than ``MAX_REPEAT_PERCENT`` percent are repeated. Any
    other text is ``kept`` if its ``content_share``, the fraction of ``word_chars`` in content
    lines, is at least ``min_content_share``.

    Null or empty texts have no words and fail. Long texts are not truncated. Null and duplicate
    IDs are passed through, other columns are ignored, and empty input produces empty output.
    """

    def compute_metrics(texts: pa.Array) -> pa.Array:
        lines = LineFeatures.of(RaggedArray.of_bytes(texts))
        line_numbers = lines.numbers
        is_content = model.decode(lines.features, line_numbers.offsets)
        boilerplate = RaggedArray(
            line_numbers.values[~is_content],
            lengths_to_offsets(line_numbers.sums(~is_content)),
        )
        return to_struct_array(
            **{
                name: line_numbers.sums(counts) for name, counts in lines.counts.items()
            },
            content_chars=line_numbers.sums(lines.counts["word_chars"] * is_content),
            boilerplate_lines=boilerplate.to_lists(),
        )

    count_fields = ", ".join(
        f"{name} bigint" for name in (*_COUNT_COLUMNS, "content_chars")
    )
    metrics_udf = make_text_udf(
        docs.sparkSession,
        compute_metrics,
        f"{count_fields}, boilerplate_lines array<long>",
    )
    texts = select_id_and_text(docs, id_column, text_column)
    metrics = texts.select("doc_id", metrics_udf("text").alias("found")).select(
        "doc_id", "found.*"
    )
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    content_share = coalesce(try_divide("content_chars", "word_chars"), lit(0.0))
    return metrics.select(
        "doc_id",
        *_COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & (content_share >= min_content_share)).alias("kept"),
        content_share.alias("content_share"),
        "boilerplate_lines",
    )
