"""BPE encoding and decoding, with an encoding cache for passages repeated across documents.

Content-defined chunking with a rolling hash splits a passage the same way wherever it appears.
Chunks are counted across the corpus, and shared chunks are encoded once. A chunk boundary may fall
inside a token, so a growing window around each boundary is re-encoded until it exactly matches the
chunks on both sides. Only fingerprints and shared chunks are shuffled, never the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, desc

from starmart.llm.columns import select_id_and_text
from starmart.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from starmart.llm.shingles import sliding_uint64, hash_spans
from starmart.llm.tasks import map_batches, slice_batches
from starmart.llm.tokenizer import TOKEN_IDS_TYPE, BpeTokenizer, interleave

MEAN_CHUNK_BYTES = 256
# Together with ``max_shared_chunks``, this bounds the size of the broadcast chunk cache.
MAX_SHARED_CHUNK_BYTES = 768


def encode_documents(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    with_decoded: bool = False,
    max_shared_chunks: int = 16_384,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids`` and, optionally, round-trip ``decoded`` text.

    The ``max_shared_chunks`` chunks that save the most work are encoded once and cached. Other
    chunks are encoded once per batch they appear in, so the limit never affects the result.

    Null and empty texts produce no tokens, and long texts are not truncated. Rows with null or
    duplicate IDs are encoded normally. Other columns are ignored. Empty input produces empty output.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    sc = docs.sparkSession.sparkContext
    tokenizer_bc = sc.broadcast(tokenizer)
    cache_bc = sc.broadcast(build_chunk_cache(texts, tokenizer_bc, max_shared_chunks))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            ids = encode_by_chunks(
                RaggedArray.of_bytes(batch["text"]), tokenizer_bc.value, cache_bc.value
            )
            decoded = (
                {"decoded": tokenizer_bc.value.decode(ids)} if with_decoded else {}
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids, **decoded})

    schema = "doc_id bigint, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return map_batches(texts, encode, schema)


def decode_documents(encoded_df: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Return ``doc_id`` and the text ``decoded`` from ``ids``, skipping null and unknown IDs."""
    tokenizer_bc = encoded_df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = tokenizer_bc.value.decode(batch["ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    ids = coalesce(array_compact("ids"), array()).cast("array<int>").alias("ids")
    ids_df = encoded_df.select(col("doc_id").cast("long"), ids)
    return map_batches(ids_df, decode, "doc_id bigint, decoded string")


def split_into_chunks(texts: RaggedArray) -> RaggedArray:
    """Split texts at UTF-8 boundaries where the previous eight bytes hash below a threshold."""
    data = texts.values
    rolling_hashes = sliding_uint64(data)[: max(len(data) - 8, 0)] * np.uint64(
        0x9E3779B97F4A7C15
    )
    cut_points = (
        np.flatnonzero(rolling_hashes < np.uint64(2**64 // MEAN_CHUNK_BYTES)) + 8
    )
    return RaggedArray(
        data, np.union1d(cut_points[data[cut_points] & 0xC0 != 0x80], texts.offsets)
    )


def _fingerprint_chunks(chunks: RaggedArray) -> np.ndarray:
    return hash_spans(chunks.values, chunks.starts, chunks.offsets[1:]).view(np.int64)


@dataclass(frozen=True)
class ChunkCache:
    """Cached chunks and their per-segment token IDs, sorted by ascending fingerprint."""

    fingerprints: np.ndarray
    texts: pa.Array
    segment_ids: pa.Array

    def encode(self, chunks: RaggedArray, tokenizer: BpeTokenizer) -> pa.ListArray:
        """Return each chunk's per-segment token IDs, using the cache only on exact byte matches."""
        texts = chunks.to_binary()
        indices = self.fingerprints.searchsorted(_fingerprint_chunks(chunks))
        candidates = self.texts.take(pa.array(indices, mask=indices == len(self.texts)))
        is_hit = (
            pc.equal(candidates, texts).fill_null(False).to_numpy(zero_copy_only=False)
        )
        misses = pc.dictionary_encode(texts.filter(~is_hit))
        encoded = tokenizer.encode_segments(RaggedArray.of_bytes(misses.dictionary))
        return interleave(
            is_hit, self.segment_ids.take(indices[is_hit]), encoded.take(misses.indices)
        )


def build_chunk_cache(
    texts: DataFrame, tokenizer_bc: Broadcast, limit: int
) -> ChunkCache:
    """Encode and cache the top ``limit`` chunks, ranked by total duplicate bytes."""

    def emit_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            chunks = split_into_chunks(RaggedArray.of_bytes(batch["text"]))
            chunk_metadata = pa.record_batch(
                {"fingerprint": _fingerprint_chunks(chunks), "size": chunks.lengths}
            )
            yield chunk_metadata.filter(chunks.lengths <= MAX_SHARED_CHUNK_BYTES)

    texts = texts.select("text")
    top_chunks_df = (
        map_batches(texts, emit_fingerprints, "fingerprint bigint, size bigint")
        .groupBy("fingerprint", "size")
        .count()
        .filter("count > 1")
        .orderBy(desc((col("count") - 1) * col("size")), "fingerprint")
        .limit(limit)
    )
    top_fingerprints = np.array(
        [row.fingerprint for row in top_chunks_df.collect()], np.int64
    )

    def extract_top_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = set(top_fingerprints.tolist())
        for batch in slice_batches(batches):
            chunks = split_into_chunks(RaggedArray.of_bytes(batch["text"]))
            candidates = enumerate(_fingerprint_chunks(chunks).tolist())
            matches = {
                fingerprint: i
                for i, fingerprint in candidates
                if fingerprint in pending
            }
            pending.difference_update(matches)
            indices = np.array(list(matches.values()), np.int64)
            yield pa.record_batch({"text": chunks.take(indices).to_binary()})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            ids = tokenizer_bc.value.encode_segments(
                RaggedArray.of_bytes(batch["text"])
            )
            yield pa.record_batch({"text": batch["text"], "ids": ids})

    distinct_chunks_df = map_batches(
        texts, extract_top_chunks, "text binary"
    ).distinct()
    table = map_batches(
        distinct_chunks_df, encode, "text binary, ids array<array<int>>"
    ).toArrow()
    chunks = table["text"].combine_chunks()
    ids = table["ids"].combine_chunks().cast(pa.list_(TOKEN_IDS_TYPE))
    fingerprints = _fingerprint_chunks(RaggedArray.of_bytes(chunks))
    order = fingerprints.argsort()
    return ChunkCache(fingerprints[order], chunks.take(order), ids.take(order))


def encode_by_chunks(
    texts: RaggedArray, tokenizer: BpeTokenizer, cache: ChunkCache
) -> pa.ListArray:
    """Assemble each text's token IDs from its chunks, re-encoding around chunk boundaries."""
    chunks = split_into_chunks(texts)
    segments = RaggedArray(texts.values, tokenizer.borders(chunks))
    initial_ids = RaggedArray.of_lists(cache.encode(chunks, tokenizer).flatten())
    text_boundaries = segments.offsets.searchsorted(texts.offsets)
    chunk_boundaries = segments.offsets.searchsorted(
        np.setdiff1d(chunks.offsets, texts.offsets)
    )
    window_starts, window_ends, window_ids = _reencode_boundaries(
        chunk_boundaries, text_boundaries, segments, initial_ids, tokenizer
    )

    # Assign all of a window's tokens to its first segment and leave its other segments empty.
    starts = initial_ids.starts.copy()
    lengths = initial_ids.lengths
    lengths[concat_ranges(window_starts, window_ends - window_starts)] = 0
    starts[window_starts], lengths[window_starts] = (
        len(initial_ids.values) + window_ids.starts,
        window_ids.lengths,
    )
    ids = np.concatenate([initial_ids.values, window_ids.values])[
        concat_ranges(starts, lengths)
    ]
    return RaggedArray(ids, lengths_to_offsets(lengths)[text_boundaries]).to_lists()


def _reencode_boundaries(
    chunk_boundaries: np.ndarray,
    text_boundaries: np.ndarray,
    segments: RaggedArray,
    initial_ids: RaggedArray,
    tokenizer: BpeTokenizer,
) -> tuple[np.ndarray, np.ndarray, RaggedArray]:
    """Re-encode segment windows around ``chunk_boundaries``; return their starts, ends and tokens.

    Each side of a window expands until its outermost segment's tokens match ``initial_ids`` or it
    reaches a text boundary. Overlapping windows are merged.
    """
    text_indices = text_boundaries.searchsorted(chunk_boundaries)
    text_starts = text_boundaries[text_indices - 1]
    text_ends = text_boundaries[text_indices]
    starts = chunk_boundaries - 1
    ends = chunk_boundaries + 1
    step = 1
    while True:
        is_group_start = np.ones(len(starts), bool)
        is_group_start[1:] = (
            np.minimum.accumulate(starts[::-1])[-2::-1]
            >= np.maximum.accumulate(ends)[:-1]
        )
        group_starts = np.flatnonzero(is_group_start)
        starts = np.minimum.reduceat(starts, group_starts)
        ends = np.maximum.reduceat(ends, group_starts)
        text_starts = text_starts[group_starts]
        text_ends = text_ends[group_starts]

        sizes = segments.offsets[ends] - segments.offsets[starts]
        window_bytes = segments.values[concat_ranges(segments.offsets[starts], sizes)]
        ids = tokenizer.encode(RaggedArray(window_bytes, lengths_to_offsets(sizes)))
        expand_left = (starts > text_starts) & ~_has_prefix_or_suffix(
            ids, initial_ids.take(starts), at_end=False
        )
        expand_right = (ends < text_ends) & ~_has_prefix_or_suffix(
            ids, initial_ids.take(ends - 1), at_end=True
        )
        if not (expand_left.any() or expand_right.any()):
            return starts, ends, ids
        starts = np.maximum(starts - step * expand_left, text_starts)
        ends = np.minimum(ends + step * expand_right, text_ends)
        step *= 2


def _has_prefix_or_suffix(
    rows: RaggedArray, affixes: RaggedArray, at_end: bool
) -> np.ndarray:
    """Check whether each row starts with its corresponding affix, or ends with it if ``at_end``."""
    starts = rows.offsets[1:] - affixes.lengths if at_end else rows.starts
    actual = rows.values.take(concat_ranges(starts, affixes.lengths), mode="clip")
    return (affixes.lengths <= rows.lengths) & (
        affixes.sums(actual != affixes.values) == 0
    )
